"""Merge-review reports: repeated names, codes, links and order numbers, clusters and near names.

All of them group on the repeated value with Spark aggregates, which combine map-side, so a
placeholder value held by a large share of the rows is counted in partial aggregates per task
before it meets one reducer. Nothing compares rows pairwise within a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invlint.functions.parsing import lenient_real
from invlint.functions.text import normalize_name, trigrams
from invlint.operators.checks import duplicate_values, present_text, union_all
from invlint.operators.graph import connected_components
from invlint.operators.similar_sets import may_be_similar
from invlint.plans.detectors import Tables
from invlint.sources.store import cut_lineage

# Parties whose names are compared: table, id column, code column.
PARTY_TABLES = (
    ("products", "product_id", "sku"),
    ("vendor_accounts", "vendor_id", "vendor_code"),
    ("customers", "customer_id", "customer_code"),
)

# Least Jaccard similarity of trigram sets for two names to count as near: 4/5.
NEAR_NUM, NEAR_DEN = 4, 5


def duplicate_name_groups(t: Tables) -> DataFrame:
    """One row per exactly repeated non-empty name per party table, with counts and member ids."""
    parts = []
    for table, id_col, _ in PARTY_TABLES:
        parts.append(
            t[table]
            .where(present_text(F.col("name")))
            .groupBy("name")
            .agg(
                F.count(F.lit(1)).alias("member_count"),
                F.count(F.when(F.col("is_active") == 1, True)).alias("active_count"),
                F.array_sort(F.collect_set(id_col)).alias("member_ids"),
            )
            .where(F.col("member_count") > 1)
            .select(F.lit(table).alias("table_name"), "name", "member_count", "active_count", "member_ids")
        )
    return union_all(parts)


def normalized_duplicate_names(t: Tables) -> DataFrame:
    """Rows whose name matches another row's once case, spacing and Unicode form are ignored."""
    parts = []
    for table, id_col, _ in PARTY_TABLES:
        named = t[table].where(F.col("name").isNotNull()).select(
            F.col(id_col).alias("record_id"), "name", normalize_name("name").alias("normalized_name")
        ).where(F.col("normalized_name") != "")
        found = duplicate_values(named, "normalized_name", "group_size")
        parts.append(
            found.select(
                F.lit(table).alias("table_name"), "record_id", "name", "normalized_name", "group_size"
            )
        )
    return union_all(parts)


def products_duplicate_skus(t: Tables) -> DataFrame:
    """Products sharing a non-empty stock code with another product."""
    found = duplicate_values(t["products"].select("product_id", "sku", "name", "is_active"), "sku")
    return found.select("product_id", "sku", "name", "is_active", "duplicate_count")


def duplicate_party_codes(t: Tables) -> DataFrame:
    """Vendors and customers sharing their code with another row of the same table."""
    parts = []
    for table, id_col, code in PARTY_TABLES[1:]:
        rows = t[table].select(F.col(id_col).alias("record_id"), F.col(code).alias("code"), "name")
        found = duplicate_values(rows, "code")
        parts.append(
            found.select(F.lit(table).alias("table_name"), "record_id", "code", "name", "duplicate_count")
        )
    return union_all(parts)


def duplicate_vendor_links(t: Tables) -> DataFrame:
    """(vendor, product) pairs linked by more than one vendor item."""
    return (
        t["vendor_items"]
        .where(F.col("vendor_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("vendor_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("link_count"),
            F.array_sort(F.collect_list("vendor_item_id")).alias("vendor_item_ids"),
            F.count_distinct(lenient_real("cost")).alias("distinct_costs"),
        )
        .where(F.col("link_count") > 1)
    )


def duplicate_order_numbers(t: Tables) -> DataFrame:
    """Order numbers held by more than one purchase order, or more than one sales order."""
    parts = []
    for table, id_col, kind in (
        ("purchase_orders", "purchase_order_id", "PO"),
        ("sales_orders", "sales_order_id", "SO"),
    ):
        parts.append(
            t[table]
            .where(present_text(F.col("order_number")))
            .groupBy("order_number")
            .agg(
                F.count(F.lit(1)).alias("order_count"),
                F.array_sort(F.collect_list(id_col)).alias("order_ids"),
            )
            .where(F.col("order_count") > 1)
            .select(F.lit(kind).alias("order_type"), "order_number", "order_count", "order_ids")
        )
    return union_all(parts)


def duplicate_entity_clusters(spark: SparkSession, t: Tables) -> DataFrame:
    """Products linked by a shared exact name or stock code, grouped transitively.

    Each product is a member of its name group and its sku group; components of that
    bipartite graph are the clusters, labelled by their smallest product id.
    """
    products = t["products"]
    membership = union_all(
        [
            products.where(present_text(F.col(c))).select(
                F.col("product_id").alias("item"), F.concat(F.lit(prefix), F.col(c)).alias("grp")
            )
            for c, prefix in (("name", "n:"), ("sku", "s:"))
        ]
    )
    labels = connected_components(spark, membership)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes.where(F.col("cluster_size") > 1), "label")
        .select(F.col("item").alias("product_id"), F.col("label").alias("cluster_id"), "cluster_size")
    )


def near_duplicate_names(t: Tables, num: int = NEAR_NUM, den: int = NEAR_DEN) -> DataFrame:
    """Each product's most similar other product name, when trigram Jaccard is at least num/den.

    Exact, not sampled: names are compared once per distinct normalized name, and only where
    ``may_be_similar`` finds a common signature, which it does for every pair that near. These
    pairs are verified on 64-bit gram hashes. Ties go to the smallest product id.
    """
    products = t["products"].where(F.col("name").isNotNull()).select(
        "product_id", normalize_name("name").alias("norm")
    )
    names = (
        products.groupBy("norm")
        .agg(F.min("product_id").alias("min_pid"))
        .withColumn("grams", trigrams("norm"))
        .where(F.size("grams") > 0)
        .select(
            F.xxhash64("norm").alias("id"),
            "norm",
            "min_pid",
            F.transform("grams", lambda g: F.xxhash64(g)).alias("hashes"),
        )
    )
    names = cut_lineage(products.sparkSession, names)
    candidates = may_be_similar(names.select("id", F.col("hashes").alias("elements")), num, den)
    ga = names.select(F.col("id").alias("a"), F.col("norm").alias("norm_a"), F.col("hashes").alias("ha"), F.col("min_pid").alias("pa"))
    gb = names.select(F.col("id").alias("b"), F.col("norm").alias("norm_b"), F.col("hashes").alias("hb"), F.col("min_pid").alias("pb"))
    scored = (
        candidates.join(ga, "a")
        .join(gb, "b")
        .withColumn("inter", F.size(F.array_intersect("ha", "hb")))
        .withColumn("uni", F.size(F.array_union("ha", "hb")))
        .where(F.col("inter") * den >= F.col("uni") * num)
        .withColumn("similarity", F.col("inter") / F.col("uni"))
    )
    both = union_all(
        [
            scored.select(F.col("norm_a").alias("norm"), F.col("pb").alias("other"), "similarity"),
            scored.select(F.col("norm_b").alias("norm"), F.col("pa").alias("other"), "similarity"),
        ]
    )
    best = both.groupBy("norm").agg(
        F.min(F.struct((-F.col("similarity")).alias("neg"), F.col("other").alias("pid"))).alias("m")
    )
    return products.join(best, "norm").select(
        "product_id",
        F.col("m.pid").alias("nearest_product_id"),
        (-F.col("m.neg")).alias("similarity"),
    )
