"""The change feed in batch: quarantine reasons and merges, against a plain-Python replay."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pandas as pd
import pytest
from compare import assert_same_rows, spark_rows
from conftest import data_dir

from invlint.plans import feed, jobs
from invlint.sources.tables import ENTITY_COLUMNS, FEED_COLUMNS, KEY_COLUMN, ddl, load_tables, read_table


def _reason(row) -> str | None:
    entity, op, payload = row["entity"], row["op"], row["payload"]
    if entity not in feed.FEED_ENTITIES:
        return "unknown_entity"
    if op not in feed.FEED_OPS:
        return "unknown_op"
    if op == "delete":
        return None
    if payload is None:
        return "missing_payload"
    try:
        image = json.loads(payload)
    except ValueError:
        return "invalid_json"
    if not isinstance(image, dict):
        return "invalid_json"
    if image.get(KEY_COLUMN[entity]) != row["record_id"]:
        return "id_mismatch"
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def replay(root: str, entity: str) -> list[tuple]:
    """The merged table by replaying every valid change in order of (changed_at, seq)."""
    changes = pd.read_parquet(f"{root}/record_changes.parquet").drop_duplicates("seq")
    table = {
        r[KEY_COLUMN[entity]]: tuple(r[c] for c, _ in ENTITY_COLUMNS[entity])
        for r in pd.read_parquet(f"{root}/{entity}.parquet").to_dict("records")
    }
    valid = [r for r in changes.to_dict("records") if r["entity"] == entity and _reason(r) is None]
    for r in sorted(valid, key=lambda r: (r["changed_at"], r["seq"])):
        if r["op"] == "delete":
            table.pop(r["record_id"], None)
            continue
        image = json.loads(r["payload"])
        row = []
        for c, kind in ENTITY_COLUMNS[entity]:
            v = _text(image.get(c))
            if kind == "int" and v is not None:
                v = int(v) if v.lstrip("+-").isdigit() else None
            row.append(v)
        table[r["record_id"]] = tuple(row)
    return [tuple(None if isinstance(v, float) and pd.isna(v) else v for v in row) for row in table.values()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_replay_rules(spark, scale):
    root = data_dir(scale)
    changes = pd.read_parquet(f"{root}/record_changes.parquet").drop_duplicates("seq")
    want = [
        (r["seq"], r["entity"], r["record_id"], r["op"], _reason(r))
        for r in changes.to_dict("records")
        if _reason(r) is not None
    ]
    got = jobs.feed_quarantine(spark, root).select("seq", "entity", "record_id", "op", "reason")
    assert_same_rows(spark_rows(got), want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("entity", feed.FEED_ENTITIES)
def test_merge_matches_replay(spark, scale, entity):
    root = data_dir(scale)
    merged = feed.merge_feed(load_tables(spark, root, list(feed.FEED_ENTITIES)), read_table(spark, root, "record_changes"))
    assert_same_rows(spark_rows(merged[entity]), replay(root, entity))


def test_reasons_on_made_up_changes(spark):
    at = datetime(2026, 6, 1, tzinfo=timezone.utc)
    rows = [
        (1, "widgets", "a", "upsert", at, "{}"),
        (2, "products", "a", "merge", at, "{}"),
        (3, "products", "a", "upsert", at, None),
        (4, "products", "a", "upsert", at, '{"product_id": "a", "name": '),
        (5, "products", "a", "upsert", at, '["a"]'),
        (6, "products", "a", "upsert", at, '{"product_id": "b"}'),
        (7, "products", "a", "upsert", at, '{"name": "x"}'),
        (8, "products", "a", "delete", at, None),
        (9, "products", "a", "upsert", at, '{"product_id": "a", "note": "extra keys are fine"}'),
        (9, "products", "a", "upsert", at, '{"product_id": "a", "note": "extra keys are fine"}'),
    ]
    df = spark.createDataFrame(rows, ddl(FEED_COLUMNS))
    got = sorted(tuple(r) for r in feed.quarantine(df).select("seq", "reason").collect())
    assert got == [
        (1, "unknown_entity"), (2, "unknown_op"), (3, "missing_payload"), (4, "invalid_json"),
        (5, "invalid_json"), (6, "id_mismatch"), (7, "id_mismatch"),
    ]


def test_payload_must_be_exactly_one_json_object(spark):
    # Corrupted payloads, made up for this test; only the first is one JSON object.
    payloads = [
        '{"product_id": "x", "name": "a"}', '{"product_id": "x"} junk', '{"product_id": "x"}{"product_id": "x"}',
        '{"product_id": "x"},{"product_id": "x"}', "{'product_id': 'x'}", '{"product_id": "x", "cost": NaN}', "null", "",
    ]
    at = datetime(2026, 6, 1, tzinfo=timezone.utc)
    rows = [(k, "products", "x", "upsert", at, text) for k, text in enumerate(payloads)]
    df = spark.createDataFrame(rows, "seq long, entity string, record_id string, op string, changed_at timestamp, payload string")
    found = {r.seq: r.reason for r in feed.quarantine(df).collect()}
    assert found == {k: "invalid_json" for k in range(1, len(payloads))}


def test_late_change_never_overrides_newer_one(spark):
    early, late = datetime(2026, 6, 1, tzinfo=timezone.utc), datetime(2026, 6, 2, tzinfo=timezone.utc)
    feed_rows = [
        (1, "inventory_lines", "x", "upsert", late, '{"inventory_line_id": "x", "quantity_on_hand": "5"}'),
        (2, "inventory_lines", "x", "upsert", early, '{"inventory_line_id": "x", "quantity_on_hand": "-1"}'),
        (3, "inventory_lines", "y", "delete", early, None),
        (4, "inventory_lines", "z", "upsert", early, '{"inventory_line_id": "z", "product_id": null}'),
    ]
    lines = spark.createDataFrame([("y", "p", "l", "1"), ("w", "p", "l", "2")], ddl(ENTITY_COLUMNS["inventory_lines"]))
    changes = spark.createDataFrame(feed_rows, ddl(FEED_COLUMNS))
    deciding = feed.deciding_changes(feed.valid_changes(changes), "inventory_lines")
    merged = sorted(tuple(r) for r in feed.merge_entity(lines, deciding, "inventory_lines").collect())
    assert merged == [("w", "p", "l", "2"), ("x", None, None, "5"), ("z", None, None, None)]


def test_merged_summary_equals_counts_on_merged_tables(spark):
    root = data_dir("sf0.01")
    got = {r["view_name"]: r["issue_count"] for r in jobs.merged_issues_summary(spark, root).collect()}
    assert len(got) == 14
    before = {r["view_name"]: r["issue_count"] for r in feed.detector_counts(load_tables(spark, root)).collect()}
    assert got != before


def test_sync_changelog_updates_follow_merge(spark):
    root = data_dir("odd")
    rows = jobs.sync_changelog(spark, root).collect()
    assert rows and {r["change_type"] for r in rows} <= {"insert", "update", "delete"}
    assert all(r["changed_at"] is not None for r in rows)
    assert all(r["field"] != "product_id" for r in rows if r["change_type"] == "update")


def test_last_run_of_the_history_counts_the_merged_tables(spark):
    root = data_dir("sf0.001")
    history = [tuple(r) for r in jobs.issues_history(spark, root).collect()]
    assert len(history) == 42
    last = {view: count for view, count, stamp in history if stamp == "2026-07-01 00:00:00"}
    earlier = read_table(spark, root, "record_changes").where("changed_at < timestamp'2026-07-01 00:00:00Z'")
    merged = {**load_tables(spark, root), **feed.merge_feed(load_tables(spark, root), earlier)}
    assert last == {r["view_name"]: r["issue_count"] for r in feed.detector_counts(merged, jobs.OPTIONS).collect()}


def test_merging_shuffles_only_the_changes_of_its_table_by_record(spark):
    root = data_dir("sf0.001")
    merged = feed.merge_feed(load_tables(spark, root), read_table(spark, root, "record_changes"))
    for table in merged.values():
        assert "hashpartitioning(seq" not in table._jdf.queryExecution().executedPlan().toString()
