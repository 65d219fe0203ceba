"""Item-type imputation quality and the stock-quantity outlier score."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F

from invlint.plans import jobs, learning, reports
from invlint.sources.tables import ENTITY_COLUMNS, ddl, empty_tables


def test_imputation_held_out_accuracy(spark):
    result = jobs.item_type_imputation(spark, data_dir("sf0.01"))
    assert result.count() == result.select("product_id").distinct().count()
    assert result.where(~F.col("predicted_item_type").isin(*learning.ITEM_TYPES)).count() == 0
    held = result.where("held_out").agg(
        F.avg((F.col("item_type") == F.col("predicted_item_type")).cast("double")).alias("acc"), F.count(F.lit(1)).alias("n")
    ).first()
    assert held["n"] > 50 and held["acc"] >= 0.8


def test_held_out_labels_do_not_train(spark):
    # Made-up products: the only 'Service' example is held out, so nothing can learn it.
    rows = [
        ("a3", "Repair Service", None, "Service", 1, "ea", None),
        ("b3", "Steel Bolt", None, "Stocked", 1, "ea", None),
        ("c3", "Steel Nut", None, "Stocked", 1, "ea", None),
        ("d0", "Repair Service", None, "Service", 1, "ea", None),
        ("e", "Repair Service", None, None, 1, "ea", None),
    ]
    products = empty_tables(spark)["products"].sparkSession.createDataFrame(rows, ddl(ENTITY_COLUMNS["products"]))
    with_service = {r[0]: r[3] for r in learning.item_type_imputation(products).collect()}
    assert with_service["e"] == "Service"
    held = {r[0]: r[2] for r in learning.item_type_imputation(products).collect()}
    assert held == {"a3": False, "b3": False, "c3": False, "d0": True, "e": False}
    only_held = products.where(F.col("product_id") != "a3")
    assert {r[3] for r in learning.item_type_imputation(only_held).collect()} == {"Stocked"}


def test_outliers_flag_far_and_negative_lines(spark):
    lines = [
        ("l1", "p", "x", "10"), ("l2", "p", "x", "11"), ("l3", "p", "x", "9"), ("l4", "p", "x", "10"),
        ("l5", "p", "x", "900"), ("l6", "p", "x", "0"), ("l7", "p", "x", "-4"),
        ("m1", "q", "x", "5"), ("m2", "q", "x", "0"), ("n1", "r", "x", "1000000"),
    ]
    tables = empty_tables(spark)
    tables["inventory_lines"] = spark.createDataFrame(lines, ddl(ENTITY_COLUMNS["inventory_lines"]))
    tables["locations"] = spark.createDataFrame([("x", "Store", 1)], ddl(ENTITY_COLUMNS["locations"]))
    got = {r["inventory_line_id"]: r["reason"] for r in reports.stock_quantity_outliers(tables).collect()}
    assert got == {"l5": "far from typical", "l7": "negative", "n1": "far from typical"}
