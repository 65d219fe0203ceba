"""The fourteen detectors: agreement with reference SQL, report order, edge cases and laws."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck_rows, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from invlint.plans.detectors import BY_NAME, DEFAULT_OPTIONS, DETECTOR_NAMES, Options, run_detector
from invlint.plans.reference_sql import reference_sql
from invlint.sources.tables import ENTITY_COLUMNS, ddl, empty_tables, load_tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", DETECTOR_NAMES)
def test_detector_matches_reference_sql(spark, scale, name):
    root = data_dir(scale)
    got = spark_rows(run_detector(name, load_tables(spark, root)))
    want = duck_rows(root, reference_sql(name))
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", DETECTOR_NAMES)
def test_detector_on_empty_tables(spark, name):
    found = run_detector(name, empty_tables(spark))
    assert found.count() == 0
    assert found.columns[-1] == "issue_description"


def test_output_columns_and_types(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    d1 = run_detector("products_missing_cost", tables)
    assert d1.columns == [
        "product_id", "name", "sku", "item_type", "is_active", "max_vendor_cost", "issue_description"
    ]
    assert dict(d1.dtypes)["max_vendor_cost"] == "double"
    d11 = run_detector("orders_stale_draft", tables)
    assert d11.columns == [
        "order_id", "order_type", "order_number", "status", "order_date", "counterparty_name",
        "days_old", "issue_description",
    ]
    assert dict(d11.dtypes)["days_old"] == "bigint"


@pytest.mark.parametrize(
    "name,id_col",
    [
        ("products_duplicate_names", "product_id"),
        ("vendors_duplicate_names", "vendor_id"),
        ("customers_duplicate_names", "customer_id"),
    ],
)
def test_duplicate_names_report_order(spark, name, id_col):
    rows = run_detector(name, load_tables(spark, data_dir("odd"))).collect()
    keys = [(r["name"], r["last_modified_date_time"], r[id_col]) for r in rows]
    for a, b in zip(keys, keys[1:]):
        assert a[0] <= b[0]
        if a[0] == b[0]:
            # Last-modified text descending, NULL last.
            assert a[1] is not None or b[1] is None
            if a[1] is not None and b[1] is not None:
                assert a[1] >= b[1]


def _tables(spark, **rows):
    tables = empty_tables(spark)
    for name, data in rows.items():
        tables[name] = spark.createDataFrame(data, ddl(ENTITY_COLUMNS[name]))
    return tables


def test_missing_cost_is_maximum_equal_to_zero(spark):
    products = [(p, p, None, "Stocked", 1, "ea", None) for p in ["a", "b", "c", "d", "e", "f"]]
    items = [
        ("1", "v", "a", "-5"),  # maximum -5: not reported
        ("2", "v", "b", "-5"),
        ("3", "v", "b", "0"),  # maximum 0: reported
        ("4", "v", "c", None),  # NULL cost: reported
        ("5", "v", "d", "n/a"),  # reads as 0: reported
        ("6", "v", "f", "12.5 USD"),  # reads as 12.5: not reported
    ]
    tables = _tables(spark, products=products, vendor_items=items)
    found = {r["product_id"]: r["max_vendor_cost"] for r in run_detector("products_missing_cost", tables).collect()}
    assert found == {"b": 0.0, "c": 0.0, "d": 0.0, "e": 0.0}


def test_flags_null_is_neither_active_nor_inactive(spark):
    products = [
        ("p", "parent", None, "Kit", 1, "ea", None),
        ("c0", "inactive", None, "Stocked", 0, "ea", None),
        ("cn", "unknown", None, "Stocked", None, "ea", None),
    ]
    boms = [("b1", "p", "c0", "ea"), ("b2", "p", "cn", "ea"), ("b3", "p", None, "ea"), ("b4", "p", "gone", "ea")]
    tables = _tables(spark, products=products, item_boms=boms)
    rows = {r["item_bom_id"]: r["issue_description"] for r in run_detector("products_orphaned_boms", tables).collect()}
    assert rows == {
        "b1": "Child product inactive",
        "b3": "Child product deleted",
        "b4": "Child product deleted",
    }


def test_stale_draft_day_boundary_in_two_time_zones(spark):
    as_of = "2026-07-01T00:00:00Z"
    orders = [
        ("exact", "v", "PO-1", "Draft", "2026-06-01T00:00:00Z"),  # exactly 30 days: kept out
        ("over", "v", "PO-2", "Draft", "2026-05-31T23:59:59Z"),  # 30 days and a second
        ("offset", "v", "PO-3", "Draft", "2026-06-01T08:59:59+09:00"),  # same instant as 'over'
        ("plain", "v", "PO-4", "Draft", "2026-05-01"),  # date only reads as UTC midnight
        ("future", "v", "PO-5", "Draft", "2026-08-01"),
        ("bad", "v", "PO-6", "Draft", "31/12/2025"),
        ("issued", "v", "PO-7", "Issued", "2020-01-01"),
    ]
    vendors = [("v", "Vendor", "V1", 1, None)]
    tables = _tables(spark, purchase_orders=orders, vendor_accounts=vendors)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = run_detector("orders_stale_draft", tables, Options(as_of=as_of)).collect()
            days = {r["order_id"]: r["days_old"] for r in rows}
            assert days == {"over": 30, "offset": 30, "plain": 61}, zone
            assert {r["counterparty_name"] for r in rows} == {"Vendor"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_inconsistent_units_keeps_identical_rows(spark):
    products = [("p", "Kit", None, "Kit", 1, "ea", None), ("c", "Part", None, "Stocked", 1, "ea", None)]
    boms = [("b1", "p", "c", "EA"), ("b2", "p", "c", "EA"), ("b3", "p", "c", "ea")]
    tables = _tables(spark, products=products, item_boms=boms)
    assert run_detector("products_inconsistent_units", tables).count() == 2


def test_no_vendor_is_subset_of_missing_cost(spark):
    tables = load_tables(spark, data_dir("odd"))
    no_vendor = run_detector("products_no_vendor", tables).select("product_id")
    missing = run_detector("products_missing_cost", tables).select("product_id")
    assert no_vendor.subtract(missing).count() == 0


def test_inactive_usage_counts_equal_inactive_orphan_rows(spark):
    tables = load_tables(spark, data_dir("sf0.01"))
    used = run_detector("products_inactive_in_active_boms", tables).agg(F.sum("bom_usage_count")).first()[0]
    orphaned = (
        run_detector("products_orphaned_boms", tables)
        .where(F.col("issue_description") == "Child product inactive")
        .count()
    )
    assert (used or 0) == orphaned


def test_stock_detectors_share_no_line(spark):
    tables = load_tables(spark, data_dir("odd"))
    neg = run_detector("inventory_negative_stock", tables).select("inventory_line_id")
    phantom = run_detector("inventory_phantom_stock", tables).select("inventory_line_id")
    assert neg.intersect(phantom).count() == 0


def test_duplicate_groups_have_duplicate_count_members(spark):
    found = run_detector("products_duplicate_names", load_tables(spark, data_dir("odd")))
    sizes = found.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.max("duplicate_count").alias("d"))
    assert sizes.where(F.col("n") != F.col("d")).count() == 0


@pytest.mark.parametrize("name", ["orders_orphaned_lines", "products_inactive_in_active_boms"])
def test_repartitioned_input_gives_same_result(spark, name):
    tables = load_tables(spark, data_dir("sf0.01"))
    shuffled = {k: v.repartition(5) for k, v in tables.items()}
    assert_same_rows(spark_rows(run_detector(name, shuffled)), spark_rows(run_detector(name, tables)))


def test_detector_plans_have_no_python_or_cartesian_product(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    for name in DETECTOR_NAMES:
        plan = run_detector(name, tables)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "CartesianProduct" not in plan, name


@pytest.mark.parametrize("name", DETECTOR_NAMES)
def test_findings_are_those_of_the_rule_on_ids_as_written(spark, name):
    tables = load_tables(spark, data_dir("odd"))
    assert_same_rows(spark_rows(run_detector(name, tables, short_ids=True)), spark_rows(BY_NAME[name].run(tables, DEFAULT_OPTIONS)))


def test_rules_join_ids_in_their_short_form(spark):
    plan = run_detector("products_no_vendor", load_tables(spark, data_dir("sf0.001")), short_ids=True)._jdf.queryExecution().analyzed().toString()
    assert "unhex" in plan
