"""Reusable record checks, each a DataFrame-to-DataFrame function with no inventory knowledge.

The fourteen detectors are thin bindings of these shapes. Each check is written so that a hot
key (one value holding a large share of the rows) does not land whole in one task: repeated
values and reference keys are pre-aggregated (partial, map-side aggregation) before they meet
the large side, and the remaining joins are equi-joins that adaptive query execution can split
or broadcast from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def present_text(c: Column) -> Column:
    """True for text that is neither NULL nor ''."""
    return c.isNotNull() & (c != "")


def dealt_anew(c: Column | str) -> Column:
    """A text key that Spark does not recognise as the one its rows are already partitioned by.

    Joined with an aggregate on the same key, a table would be dealt out like the aggregate, and a value
    held by a third of the rows would be one task's. With this key on the aggregate's side the join deals
    out both sides itself, and adaptive execution splits the parts that turn out too large.
    """
    return F.concat(F.col(c) if isinstance(c, str) else c, F.lit(""))


def duplicate_values(df: DataFrame, column: str, count_name: str = "duplicate_count") -> DataFrame:
    """Rows whose value in ``column`` is not NULL, not '' and held by at least one other row.

    Adds ``count_name``, the number of rows holding that value. Matching is exact text.
    The repeated values are found with a grouped count, which combines map-side, so a value
    held by a third of all rows costs one partial count per task rather than one hot task, and
    the join back to the rows is split where a value is that frequent.
    """
    value = F.col(column)
    counts = (
        df.where(present_text(value))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
        .withColumn(column, dealt_anew(column))
    )
    return df.join(counts, column, "inner")


def unreferenced(df: DataFrame, links: DataFrame, on: str, link_on: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` value no row of ``links`` holds (in ``link_on``).

    The referencing keys are de-duplicated before the anti-join, which both shrinks a hot key
    to one row per task and leaves the keys hash-partitioned for the join.
    """
    link_on = link_on or on
    keys = links.select(F.col(link_on).alias(on)).where(F.col(on).isNotNull()).distinct()
    return df.join(keys, on, "left_anti")


def referenced_status(
    df: DataFrame,
    target: DataFrame,
    ref: str,
    target_key: str,
    target_cols: dict[str, str],
    flag: str = "is_active",
    flag_alias: str | None = None,
) -> DataFrame:
    """Left-join ``target`` onto ``df`` by ``df[ref] == target[target_key]``.

    Adds ``target_cols`` (target column -> output name), the target's flag under
    ``flag_alias`` and a boolean ``_found`` marker that is true when the reference matched.
    """
    picked = [F.col(src).alias(dst) for src, dst in target_cols.items()]
    if flag_alias:
        picked.append(F.col(flag).alias(flag_alias))
    right = target.select(F.col(target_key).alias("_target_key"), *picked, F.lit(True).alias("_found"))
    joined = df.join(right, df[ref] == right["_target_key"], "left").drop("_target_key")
    return joined.withColumn("_found", F.coalesce(F.col("_found"), F.lit(False)))


def reference_state(df: DataFrame, ref: str, target: DataFrame, target_key: str, out: str = "ref_state") -> DataFrame:
    """Add ``out``: 'missing' when ``df[ref]`` is NULL, 'unknown' when it matches no target key.

    NULL when the reference resolves. The target keys are de-duplicated before the left join,
    so each row of ``df`` appears exactly once in the result.
    """
    keys = target.select(F.col(target_key).alias("_ref_key")).where(F.col("_ref_key").isNotNull()).distinct()
    keys = keys.select(dealt_anew("_ref_key").alias("_ref_key"))
    joined = df.join(keys.withColumn("_ref_hit", F.lit(True)), df[ref] == F.col("_ref_key"), "left")
    state = F.when(F.col(ref).isNull(), F.lit("missing")).when(F.col("_ref_hit").isNull(), F.lit("unknown"))
    return joined.withColumn(out, state).drop("_ref_key", "_ref_hit")


def broken_reference_reason(found: Column, flag: Column, missing: str, inactive: str) -> Column:
    """``missing`` when the reference matched nothing, ``inactive`` when its flag is 0, else NULL.

    A NULL flag is neither active nor inactive and gives NULL.
    """
    return F.when(~found, F.lit(missing)).when(flag == 0, F.lit(inactive))


def max_measure_is_zero(
    df: DataFrame, details: DataFrame, key: str, value: Column, out: str
) -> DataFrame:
    """Rows of ``df`` whose details' maximum ``value`` is absent or exactly zero.

    The details are aggregated to one maximum per key before the join (partial aggregation
    bounds the work on a hot key); rows with no details, or only NULL values, count as absent.
    ``out`` holds the maximum with absent read as 0.0.
    """
    maxima = details.groupBy(key).agg(F.max(value).alias("_max"))
    joined = df.join(maxima, key, "left")
    return joined.where(F.coalesce(F.col("_max"), F.lit(0.0)) == 0.0).withColumn(
        out, F.coalesce(F.col("_max"), F.lit(0.0))
    ).drop("_max")


def attribute_mismatch(left: Column, right: Column) -> Column:
    """Both attributes present (non-NULL) and different as exact text."""
    return left.isNotNull() & right.isNotNull() & (left != right)


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of same-shaped frames, matched by column name."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
