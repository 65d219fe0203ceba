"""Dealing documents into shards by rendezvous hashing: few rows move when shards are added."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slots are counted in this many hash ranges of each shard, so no task orders a whole shard.
_RANGES_BITS = 12


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard with the highest score for this key, from 0.

    Each shard draws an even number u from its own hash of the key and scores -weight / ln(u), so
    it wins with a chance in proportion to its weight. A shard's score does not depend on the
    others: a new shard takes keys only into itself, and the keys of a removed one spread out.
    """
    share = F.array(*[F.lit(float(w)) for w in weights])

    def score(number: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, number), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-F.element_at(share, number + 1) / F.log(even)).alias("score"), number.alias("shard"))

    return F.array_max(F.transform(F.sequence(F.lit(0), F.lit(len(weights) - 1)), score))["shard"]


def stable_key(df: DataFrame, id_col: str, text_col: str) -> Column:
    """A row's key: its id, or its text's hash where the id is NULL."""
    return F.coalesce(df[id_col].cast("string"), F.concat(F.lit("text:"), F.xxhash64(df[text_col]).cast("string")))


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without a gap, in the order of ``place``.

    ``rows`` has ``shard`` and ``place``, an even 64-bit hash. Rows are counted by shard and range
    of ``place``; running totals of those few counts say where each range begins.
    """
    rows = rows.withColumn("_range", F.shiftrightunsigned("place", 64 - _RANGES_BITS))
    earlier = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        rows.groupBy("shard", "_range")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("shard", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_begin"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "_range").orderBy(F.shiftrightunsigned("place", 1), "place"))
    return (
        rows.withColumn("_nth", within)
        .join(begins, ["shard", "_range"])
        .withColumn("slot", F.col("_begin") + F.col("_nth") - 1)
        .drop("_range", "_nth", "_begin", "place")
    )


def deal_documents(
    docs: DataFrame, weights: Sequence[float], grown: float | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The shard and slot of every document: (id_col, size, text_crc32, shard, slot, grown_shard).

    ``size`` is the text's UTF-8 length plus 8 bytes for its frame. ``grown_shard`` is where the
    row lies once a shard of weight ``grown`` is added (NULL if not asked). Rows with one id
    share a shard; a NULL id is placed by its text. NULL texts count as empty.
    """
    key = stable_key(docs, id_col, text_col)
    text = F.coalesce(docs[text_col], F.lit("")).cast("binary")
    more = rendezvous_shard(key, [*weights, grown]) if grown else F.lit(None).cast("int")
    return with_slots(
        docs.select(
            docs[id_col],
            (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            rendezvous_shard(key, weights).alias("shard"),
            more.alias("grown_shard"),
            F.xxhash64(key, text).alias("place"),
        )
    )


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the documents, columns unchanged, to one folder ``shard=<n>`` per shard.

    Tasks write what they hold to every shard's folder, so a shard is never gathered in one task.
    ValueError if the documents have a column ``shard``, which the folders would hide.
    """
    if "shard" in map(str.lower, docs.columns):
        raise ValueError("the documents have a column shard; rename it")
    shard = rendezvous_shard(stable_key(docs, id_col, text_col), weights)
    docs.withColumn("shard", shard).write.partitionBy("shard").parquet(path)
