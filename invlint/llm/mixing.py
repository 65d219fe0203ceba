"""Mixing sources to target weights: how often each document is taken, without sorting documents.

A source that must give more words than it has is repeated whole as often as fits. The rest of
its target is met by one more copy of the documents whose hash lies under a threshold. The
threshold is found from histograms of words by hash bucket: only the bucket in which the budget
runs out is looked at more closely. Thresholds are nested: a larger budget keeps every document
that a smaller one took. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invlint.sources.store import cut_lineage

_WORD = "[^\\x20\\x09-\\x0D]+"
#: Bits of the hash in each of the two histogram levels.
_BITS = 12


def count_words(text: Column) -> Column:
    """Number of runs without white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _draw(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """An even number of 24 bits for each row, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(docs[id_col], docs[text_col]), 64 - 2 * _BITS)


def _boundary(sizes: DataFrame, bucket: Column) -> DataFrame:
    """Per source the hash bucket in which its ``budget`` runs out, with the words before it."""
    running = Window.partitionBy("source").orderBy("bucket")
    return (
        sizes.groupBy("source", "budget", bucket.alias("bucket"))
        .agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(running))
        .where((F.col("upto") > F.col("budget")) & (F.col("upto") - F.col("words") <= F.col("budget")))
        .withColumn("rest", F.col("budget") - F.col("upto") + F.col("words"))
        .select("source", "bucket", "words", "rest")
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has (source, size). Sources in code point order, NULL last, take the ``weights``
    in turn and share all words by them. No target exceeds ``max_repeats`` times the source's
    own words; what is over is shared again by weight. That ends with target =
    min(cap, level * weight) for one common level, which is the largest of (words left after the
    first k caps) / (weight left), over sources in order of cap / weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("cap", F.lit(float(max_repeats)) * F.col("source_size"))
        .withColumn(
            "level",
            (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
        )
        .withColumn("target", F.least("cap", F.max("level").over(every) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def plan_mix(spark: SparkSession, sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Per source: source_size, target, whole copies of all its documents, and a hash threshold.

    ``sizes`` has (source, size, draw). Documents with ``draw`` under ``threshold`` are taken
    once more. The result has one small row per source and is stored, so joins with it know
    its size.
    """
    targets = cut_lineage(
        spark,
        source_targets(sizes, weights, max_repeats)
        .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")),
    )
    budgets = targets.select(F.col("source").alias("of"), "budget")
    same = F.col("source").eqNullSafe(F.col("of"))
    coarse = cut_lineage(spark, _boundary(sizes.join(budgets, same).drop("of"), F.shiftright("draw", _BITS)))
    inside = coarse.select(F.col("source").alias("of"), F.col("bucket").alias("top"), F.col("rest").alias("budget"))
    fine = _boundary(
        sizes.join(inside, same & (F.shiftright("draw", _BITS) == F.col("top"))).drop("of"), F.col("draw")
    )
    # The last bucket is taken when that comes nearer to the target than leaving it.
    nearer = (F.col("words") - F.col("rest") < F.col("rest")).cast("long")
    edges = fine.select(F.col("source").alias("of"), (F.col("bucket") + nearer).alias("threshold"))
    return cut_lineage(
        spark,
        targets.join(edges, same, "left").select(
            "source", "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold")
        ),
    )


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    max_repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document: (id, source, size, source_size, target, copies).

    ``size`` counts words. The copies of a source's documents hold about ``target`` words. Rows
    that repeat an id and text share one hash, so they are taken equally often. Empty and NULL
    texts have size 0 and change nothing; an empty table gives an empty result.
    """
    sizes = cut_lineage(
        spark,
        docs.select(
            docs[id_col].alias("id"),
            docs[source_col].alias("source"),
            count_words(docs[text_col]).alias("size"),
            _draw(docs, id_col, text_col).alias("draw"),
        ),
    )
    plan = plan_mix(spark, sizes, weights, max_repeats).withColumnRenamed("source", "of")
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", "source_size", "target", (F.col("whole") + _extra()).alias("copies")
    )


def _extra() -> Column:
    return (F.col("draw") < F.col("threshold")).cast("long")


def take_mix(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    max_repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mixed documents with their columns unchanged, each row as often as the mix takes it."""
    sizes = docs.select(
        docs[source_col].alias("source"),
        count_words(docs[text_col]).alias("size"),
        _draw(docs, id_col, text_col).alias("draw"),
    )
    plan = plan_mix(spark, cut_lineage(spark, sizes), weights, max_repeats)
    plan = plan.select(F.struct("source", "whole", "threshold").alias("_plan"))
    rows = docs.select(F.struct("*").alias("_doc"), _draw(docs, id_col, text_col).alias("draw"))
    copies = F.col("_plan.whole") + (F.col("draw") < F.col("_plan.threshold")).cast("long")
    return (
        rows.join(plan, F.col("_doc")[source_col].eqNullSafe(F.col("_plan.source")))
        .select("_doc", F.explode(F.array_repeat(F.lit(True), copies.cast("int"))))
        .select("_doc.*")
    )
