"""Item-type imputation: multinomial naive Bayes over product-name words, trained with Spark.

Features of a product are its name's words and adjacent word pairs (case-folded, split on
anything that is not a letter or digit) and its unit. Training is two grouped counts (per class,
and per feature and class); prediction joins each product's features to the per-feature counts
and sums log-probabilities per class. Only the five class totals reach the driver, as the
constants of the scoring expression; every per-feature and per-product step is distributed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The item types a product may have.
ITEM_TYPES = ("Stocked", "Serialized", "Lot Tracked", "Non-Stocked", "Service")
# Labelled products whose id ends in one of these characters are held out from training.
HELD_OUT_SUFFIXES = ("0", "1", "2")


def features(name: Column, uom: Column) -> Column:
    """Distinct words, adjacent word pairs and the unit of a product, as an array of strings."""
    words = F.filter(F.split(F.lower(F.coalesce(name, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))),
        lambda i: F.when(F.size(words) > 1, F.concat(words[i - 1], F.lit(" "), words[i])),
    )
    unit = F.array(F.concat(F.lit("uom:"), F.coalesce(uom, F.lit(""))))
    return F.array_distinct(F.filter(F.concat(words, pairs, unit), lambda f: f.isNotNull()))


def item_type_imputation(products: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """product_id, item_type as stored, held_out, predicted_item_type (one of ITEM_TYPES)."""
    labelled = F.col("item_type").isin(*ITEM_TYPES)
    held_out = labelled & F.substring(F.col("product_id"), -1, 1).isin(*HELD_OUT_SUFFIXES)
    rows = products.select(
        "product_id",
        "item_type",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(labelled, F.lit(False)).alias("_labelled"),
        features(F.col("name"), F.col("standard_uom_name")).alias("_f"),
    )
    train = rows.where(F.col("_labelled") & ~F.col("held_out"))
    feature_counts = (
        train.select("item_type", F.explode("_f").alias("feature"))
        .groupBy("feature", "item_type")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    classes = {
        r["item_type"]: (r["docs"], r["tokens"])
        for r in train.groupBy("item_type")
        .agg(F.count(F.lit(1)).alias("docs"), F.sum(F.size("_f")).alias("tokens"))
        .collect()
    }
    vocabulary = feature_counts.select("feature").distinct()
    v = vocabulary.count()
    docs = sum(d for d, _ in classes.values())

    exploded = rows.select("product_id", F.explode("_f").alias("feature"))
    known = exploded.join(vocabulary, "feature")
    known_count = known.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    evidence = (
        known.join(feature_counts, "feature")
        .groupBy("product_id", "item_type")
        .agg(F.sum(F.log(F.col("c") + F.lit(smoothing))).alias("_s"))
        .groupBy("product_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("item_type", "_s"))).alias("_e"))
    )
    scored = rows.join(known_count, "product_id", "left").join(evidence, "product_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    candidates = []
    for label in ITEM_TYPES:
        d, tokens = classes.get(label, (0, 0))
        prior = math.log((d + smoothing) / (docs + smoothing * len(ITEM_TYPES)))
        denominator = math.log((tokens or 0) + smoothing * max(v, 1))
        score = F.lit(prior) - n * F.lit(denominator) + F.coalesce(F.col("_e").getItem(label), F.lit(0.0))
        candidates.append(F.struct(score.alias("score"), F.lit(-ITEM_TYPES.index(label)).alias("rank"), F.lit(label).alias("label")))
    return scored.select(
        "product_id", "item_type", "held_out", F.greatest(*candidates).getField("label").alias("predicted_item_type")
    )
