"""Neighbours in time of rows that share a key, without gathering all rows of a key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbour(df: DataFrame, key: str, at: str, value: Column, out: str, span: Column, later: bool = False) -> DataFrame:
    """Add ``out``: ``value`` of the row with the same key just before in order of ``at``, or just after.

    ``at`` must differ between the rows of a key; NULL comes first. ``span`` must rise with it, and rows
    of one key and span are ordered together. What lies across the edge of a span comes from one row for
    each key and span, so a key with a large share of the rows is split among many tasks. NULL where
    there is no such row.
    """
    rows = df.withColumn("_span", F.coalesce(span.cast("long"), F.lit(-(2**62)))).withColumn("_value", F.struct(value.alias("v")))
    edge = F.min_by if later else F.max_by
    # NULL times sort first, which min_by and max_by leave out, so they are told by a flag.
    place = F.struct(F.col(at).isNotNull(), F.col(at))
    edges = rows.groupBy(key, "_span").agg(edge("_value", place).alias("_edge"))
    across = Window.partitionBy(key).orderBy(F.desc("_span") if later else F.asc("_span"))
    edges = edges.select(F.col(key).alias("_key"), F.col("_span").alias("_of"), F.lag("_edge").over(across).alias("_edge"))
    within = Window.partitionBy(key, "_span").orderBy(F.desc(at) if later else F.asc(at))
    rows = rows.withColumn("_near", F.lag("_value").over(within))
    joined = rows.join(edges, (F.col(key) == F.col("_key")) & (F.col("_span") == F.col("_of")))
    return joined.withColumn(out, F.coalesce("_near", "_edge")["v"]).select(*df.columns, out)
