"""Cross-detector reports: exact ones against reference SQL, estimates against exact values."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from compare import assert_same_rows, duck_rows, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from invlint.plans import jobs, reports, snapshot
from invlint.plans.detectors import DETECTOR_NAMES
from invlint.plans.reference_sql import reference_sql
from invlint.sources.tables import load_tables

EXACT = [
    "product_net_stock",
    "products_negative_net_stock",
    "record_issue_matrix",
    "entity_quality_scorecard",
    "vendor_cost_spread",
    "open_orders_for_inactive_products",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_report_matches_reference_sql(spark, scale, name):
    root = data_dir(scale)
    assert_same_rows(spark_rows(getattr(jobs, name)(spark, root)), duck_rows(root, reference_sql(name)))


def test_cost_spread_compares_different_vendors_only(spark):
    costs = [
        (1, 1, "1"), (1, 1, "9"), (1, 2, "9"),  # vendor 2 asks nine times vendor 1's lowest cost
        (2, 1, "4"), (2, 1, "10"), (2, 2, "6"),  # only vendor 1's own costs differ by a factor of two
        (3, 1, "1"), (3, 1, "10"), (3, 2, "3"),  # vendor 1 has both ends; its 10 against 3 is widest
    ]
    tables = {
        "vendor_items": spark.createDataFrame(costs, "product_id int, vendor_id int, cost string"),
        "products": spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "product_id int, name string"),
    }
    found = reports.vendor_cost_spread(tables).orderBy("product_id").collect()
    assert [(r.name, r.vendor_count, r.min_cost, r.max_cost) for r in found] == [("a", 2, 1.0, 9.0), ("c", 2, 3.0, 10.0)]


def test_distinct_name_estimates_within_five_percent(spark):
    root = data_dir("sf0.01")
    for r in jobs.approx_distinct_names(spark, root).collect():
        names = pd.read_parquet(f"{root}/{r['table_name']}.parquet").name
        exact = names.dropna().nunique()
        assert abs(r["estimated_distinct"] - exact) <= 0.05 * exact
        assert r["row_count"] == len(names)


def test_order_age_quantiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    sql = f"SELECT order_type, status, (epoch_ms(TIMESTAMP '2026-07-01 00:00:00') - instant_ms) / 86400000.0 AS age FROM ({reference_sql('order_instants')}) WHERE instant_ms <= epoch_ms(TIMESTAMP '2026-07-01 00:00:00')"
    groups: dict = {}
    for kind, status, age in duck_rows(root, sql):
        groups.setdefault((kind, status), []).append(age)
    got = {(r["order_type"], r["status"]): r for r in jobs.approx_order_age_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for key, ages in groups.items():
        ages.sort()
        n = len(ages)
        assert got[key]["order_count"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")):

            def exact(p):
                p = min(max(p, 0.0), 1.0)
                return next(a for i, a in enumerate(ages, 1) if i >= p * n)

            est = round(got[key][col], 6)
            lo, hi = exact(q - 0.01), exact(q + 0.01)
            assert lo <= est <= hi or abs(est - exact(q)) <= 0.05 * abs(exact(q)), (key, col)


def test_hot_products_have_at_least_one_percent(spark):
    root = data_dir("sf0.01")
    refs = pd.concat(
        [pd.read_parquet(f"{root}/{t}.parquet").product_id for t in ("purchase_order_lines", "sales_order_lines")]
    ).dropna()
    counts = refs.value_counts()
    want = {p for p, c in counts.items() if c >= 0.01 * len(refs)}
    got = {r["product_id"]: r["line_count"] for r in jobs.approx_hot_products(spark, root).collect()}
    assert want and set(got) == want
    assert all(abs(got[p] - counts[p]) <= 0.001 * len(refs) for p in got)


def test_review_sample_laws(spark, tmp_path_factory):
    root = data_dir("odd")
    tables = load_tables(spark, root)
    first = spark_rows(reports.review_sample(tables, k=5, seed=7))
    again = spark_rows(reports.review_sample({k: v.repartition(3) for k, v in tables.items()}, k=5, seed=7))
    assert Counter(first) == Counter(again)
    store = str(tmp_path_factory.mktemp("sample"))
    snapshot.write_snapshots(tables, store)
    findings = Counter(
        spark_rows(snapshot.snapshot_findings(spark, store).select("view_name", "record_id", "issue_description"))
    )
    picked = Counter(first)
    per_view = Counter(v for v, _, _ in first)
    for name in DETECTOR_NAMES:
        n = sum(c for (v, _, _), c in findings.items() if v == name)
        assert per_view.get(name, 0) == min(5, n), name
    assert all(picked[row] <= findings[row] for row in picked)


def test_scorecard_shares_lie_between_zero_and_one(spark):
    rows = jobs.entity_quality_scorecard(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 9
    assert all(0 <= r["flagged_share"] <= 1 for r in rows)
