"""Hard negatives for contrastive training: near rows of another label, scored in exact integers.

Vectors are scaled to integers, so that scores and ties are the same on every machine. Their products
are computed by residues: both matrices modulo several small primes, multiplied in 32-bit floats, which
stays exact, and put together by the Chinese remainder theorem.

Rows and anchors are dealt into a grid of cells, each a bounded part of both. A cell returns only its
best rows for each of its anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invlint.sources.store import cut_lineage

#: Components multiplied at once, and the largest prime for which their sum stays exact in a float.
_SLICE = 64
_LARGEST_PRIME = 1021
#: Most rows and anchors in a cell, rows below which more cells are not worth it, scores held at once.
_CELL_ROWS, _CELL_ANCHORS, _FEW_ROWS, _SCORES = 200_000, 20_000, 5_000, 4_000_000

_NEAR = "anchor_id bigint, id bigint, score bigint"
_NEGATIVES = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"


def primes_for(bound: int) -> list[int]:
    """Primes whose product tells all integers from ``-bound`` to ``bound`` apart."""
    found, product, p = [], 1, _LARGEST_PRIME
    while product <= 2 * bound:
        if all(p % d for d in range(2, int(p**0.5) + 1)):
            found.append(p)
            product *= p
        p -= 1
    return found


def centred(values: np.ndarray, p: int) -> np.ndarray:
    """The residues modulo an odd ``p`` that lie nearest to 0."""
    return (values + p // 2) % p - p // 2


def exact_products(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """The inner product of every row of ``a`` with every row of ``b``, as 64-bit integers.

    Each prime adds a digit, from nearest to 0, so the sum takes the right sign by itself.
    """
    total, modulus = np.zeros((len(a), len(b)), np.int64), 1
    for p in primes:
        left, right = (centred(m, p).astype(np.float32) for m in (a, b))
        rest = -total
        for k in range(0, a.shape[1], _SLICE):
            rest += (left[:, k : k + _SLICE] @ right[:, k : k + _SLICE].T).astype(np.int64)
        total += modulus * centred(rest % p * pow(modulus, -1, p), p)
        modulus *= p
    return total


def best(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``most`` highest allowed scores, highest first, ties by column."""
    masked = np.where(allowed, scores, np.iinfo(np.int64).min)
    if most < scores.shape[1]:
        allowed = allowed & (masked >= np.partition(masked, -most, axis=1)[:, -most, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -masked[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[first], column[first]


def percent_of(scores: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """So many per cent of each score, rounded up or down, without passing 64 bits."""
    whole, rest = np.divmod(scores, 100)
    return whole * percent + (-(-rest * percent // 100) if up else rest * percent // 100)


def _matrix(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """(rows whose vectors are complete and finite, their scaled components); short ones end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    row = np.repeat(np.arange(len(vectors)), lengths)
    sound = np.asarray(vectors.is_valid())
    sound[row[~np.isfinite(values)]] = False
    out = np.zeros((len(vectors), max(int(lengths.max(initial=0)), 1)))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return np.flatnonzero(sound), out[sound]


def _measure(scale: float):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, values = _matrix(batch.column(0), scale)
            yield pa.RecordBatch.from_pydict({"square": [float((values**2).sum(axis=1).max(initial=0))]})

    return measure


def _rows(table: pa.Table, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
    """Ids, labels and components in order of id. Of rows that share an id the least (label, vector) counts."""
    sound, values = _matrix(table["vector"], scale)
    table = table.take(pa.array(sound))
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    order = np.lexsort((labels, ids))
    if (np.diff(ids[order]) == 0).any():
        order = np.array(sorted(range(len(ids)), key=lambda k: (ids[k], labels[k], values[k].tolist())))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
    return ids[order], labels[order], values[order].astype(np.int64), table.take(pa.array(order))


def _cell(scale: float, primes: list[int], select: Callable[..., dict], schema: pa.Schema):
    """Scores a cell's anchors with all its rows, some anchors at a time."""

    def score(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not rows.num_rows or not anchors.num_rows:
            return schema.empty_table()
        ids, labels, values, _ = _rows(rows, scale)
        anchor_ids, anchor_labels, anchor_values, anchors = _rows(anchors, scale)
        width = max(values.shape[1], anchor_values.shape[1])
        values, anchor_values = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (values, anchor_values))
        out = []
        step = max(1, _SCORES // max(len(ids), 1))
        for k in range(0, len(anchor_ids) if len(ids) else 0, step):
            some = slice(k, k + step)
            same = anchor_labels[some, None] == labels
            scores = exact_products(anchor_values[some], values, primes)
            found = select(scores, same, ids, anchor_ids[some], anchors.slice(k, step))
            out += [pa.Table.from_pydict(part, schema) for part in found]
        return pa.concat_tables([schema.empty_table(), *out])

    return score


def _positives(most: int):
    def select(scores: np.ndarray, same: np.ndarray, ids: np.ndarray, anchor_ids: np.ndarray, _: pa.Table) -> Iterator[dict]:
        a, j = best(scores, same & (ids != anchor_ids[:, None]), most)
        yield {"anchor_id": anchor_ids[a], "id": ids[j], "score": scores[a, j]}

    return select


def _negatives(most: int, low: int, high: int):
    def select(scores: np.ndarray, same: np.ndarray, ids: np.ndarray, anchor_ids: np.ndarray, anchors: pa.Table) -> Iterator[dict]:
        positives = anchors["positives"].to_pylist()
        for nth in range(max(map(len, positives))):
            some = np.array([k for k, of in enumerate(positives) if len(of) > nth])
            positive = np.array([[positives[k][nth]["id"], positives[k][nth]["score"]] for k in some], np.int64)
            least, greatest = percent_of(positive[:, 1], low, True), percent_of(positive[:, 1], high, False)
            part = scores[some]
            a, j = best(part, ~same[some] & (part >= least[:, None]) & (part <= greatest[:, None]), most)
            yield {
                "anchor_id": anchor_ids[some][a],
                "positive_id": positive[a, 0],
                "positive_score": positive[a, 1],
                "negative_id": ids[j],
                "negative_score": part[a, j],
            }

    return select


def _schema(ddl: str) -> pa.Schema:
    return pa.schema([(column.split()[0], pa.int64()) for column in ddl.split(", ")])


def mine_hard_negatives(
    spark: SparkSession,
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: float = 256.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels
    whose score lies between ``low`` and ``high`` per cent of that positive's.

    ``anchors`` is a condition on the columns of ``vectors``. A score is the inner product of both
    vectors, their components being floor(scale * x). Higher scores are nearer, then smaller ids. Rows
    with a NULL id or label, or a NULL or not finite vector or component, take no part; a shorter
    vector ends in zeros. Of rows that share an id the one with the least label, then vector, counts.
    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score), all rows where
    there are fewer than asked for. Raises ValueError if a score could pass 61 bits.
    """
    rows = vectors.select(
        vectors[id_col].cast("long").alias("id"),
        vectors[label_col].cast("long").alias("label"),
        vectors[vector_col].alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    ).where("id is not null and label is not null and vector is not null")
    square = rows.select("vector").mapInArrow(_measure(scale), "square double").agg(F.max("square")).first()[0] or 0.0
    if square >= 2.0**61:
        raise ValueError(f"scores of up to {square:.3g} do not fit 64 bits; use a smaller scale")
    # A double sums squares exactly up to 2^53 only, hence the margin.
    primes = primes_for(int(square * 1.001) + 1)
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).first()
    shares = max(size.rows // _CELL_ROWS, min(size.rows // _FEW_ROWS, spark.sparkContext.defaultParallelism)) + 1
    groups = size.anchors // _CELL_ANCHORS + 1

    def dealt(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    shared = rows.select("id", "label", "vector", dealt(shares, 1).alias("share"), every(groups).alias("group")).toDF("id", "label", "vector", "share", "group")
    grouped = rows.where("anchor").select("id", "label", "vector", dealt(groups, 2).alias("group"), every(shares).alias("share"))

    def scored(of: DataFrame, select: Callable, ddl: str) -> DataFrame:
        cells = shared.groupBy("share", "group").cogroup(of.groupBy("share", "group"))
        return cells.applyInArrow(_cell(scale, primes, select, _schema(ddl)), ddl)

    near = scored(grouped, _positives(positives), _NEAR)
    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = near.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= positives)
    near = cut_lineage(spark, near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    found = scored(grouped.join(near.withColumnRenamed("anchor_id", "id"), "id"), _negatives(negatives, low, high), _NEGATIVES)
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
