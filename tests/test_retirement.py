"""Products that may be retired, undone corrections and frequent keys in joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from invlint.operators.checks import duplicate_values, reference_state
from invlint.plans import remediation
from invlint.plans.detectors import run_detector
from invlint.sources.store import read_stored
from invlint.sources.tables import ENTITY_COLUMNS, ddl, load_tables

AS_OF = "2026-07-01T00:00:00Z"


def _needed(tables) -> set[str]:
    found = set()
    for orders, lines in (("purchase_orders", "purchase_order_lines"), ("sales_orders", "sales_order_lines")):
        still_open = {r[0] for r in tables[orders].collect() if r.status in ("Draft", "Issued", "Partial")}
        found |= {r.product_id for r in tables[lines].collect() if r[1] in still_open}
    parts = {}
    for r in tables["item_boms"].collect():
        parts.setdefault(r.product_id, []).append(r.child_product_id)
    todo = list(found - {None})
    found = set(todo)
    while todo:
        fresh = {p for p in parts.get(todo.pop(), []) if p is not None} - found
        found |= fresh
        todo += fresh
    return found


def test_undo_spares_what_has_changed_since(spark, tmp_path):
    schema = ddl(ENTITY_COLUMNS["inventory_lines"])
    before = spark.createDataFrame([(i, None, "l", "-3") for i in "abcd"], schema)
    fixes = [(i, "quantity_on_hand", "0") for i in "abcd"] + [("a", "location_id", None), ("b", "product_id", "p")]
    fixed = remediation.apply_fixes(before, "inventory_line_id", spark.createDataFrame(fixes, remediation.FIX_SCHEMA))
    log = remediation.changelog(before, fixed, "inventory_line_id", AS_OF)
    now = spark.createDataFrame([("a", None, None, "0"), ("b", "p", "m", "7"), ("d", "q", "l", None), ("e", None, None, "0")], schema)
    store = str(tmp_path)
    outcomes = remediation.revert_fixes(spark, now, "inventory_line_id", log, store, "lines", AS_OF)
    assert sorted(map(tuple, outcomes.collect())) == [
        ("a", "location_id", None, "l", "reverted"),
        ("a", "quantity_on_hand", "0", "-3", "reverted"),
        ("b", "product_id", "p", None, "reverted"),
        ("b", "quantity_on_hand", "7", "7", "changed_since"),
        ("c", "quantity_on_hand", None, None, "record_deleted"),
        ("d", "quantity_on_hand", None, None, "changed_since"),
    ]
    want = [("a", None, "l", "-3"), ("b", None, "m", "7"), ("d", "q", "l", None), ("e", None, None, "0")]
    assert sorted(map(tuple, read_stored(spark, store, "lines").collect())) == want
    assert read_stored(spark, store, remediation.CHANGELOG_TABLE).count() == 3
    again = remediation.revert_fixes(spark, read_stored(spark, store, "lines"), "inventory_line_id", log, store, "lines", AS_OF)
    assert again.where("outcome = 'reverted'").isEmpty()
    assert sorted(map(tuple, read_stored(spark, store, "lines").collect())) == want


@pytest.fixture()
def small_limits(spark):
    """Limits at which a few thousand rows already count as too many for one task."""
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in limits}
    for k, v in limits.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_frequent_value_is_spread_over_several_tasks(spark, small_limits, tmp_path):
    name = F.when(F.col("id") % 3 == 0, F.lit("New Product")).otherwise(F.concat(F.lit("n"), F.floor(F.col("id") / 6)))
    rows = spark.range(0, 40_000, 1, 16).select(F.col("id").cast("string"), name.alias("name"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    found = duplicate_values(rows, "name")
    assert found.count() == 40_000
    known = rows.where("name <> 'n1'").select(F.col("name").alias("key"))
    states = reference_state(rows, "name", known, "key")
    assert states.where("ref_state = 'unknown'").count() == 4
    for k, joined in enumerate((found, states)):
        joined.select("name", "text", F.spark_partition_id().alias("task")).write.parquet(f"{tmp_path}/{k}")
        stored = spark.read.parquet(f"{tmp_path}/{k}").where("name = 'New Product'")
        tasks = [r["count"] for r in stored.groupBy("task").count().collect()]
        assert len(tasks) > 1 and sum(tasks) == 13_334
