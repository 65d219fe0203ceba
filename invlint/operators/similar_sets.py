"""Pairs of small sets that may be similar, found without comparing every set with every other.

Two sets of Jaccard similarity num/den or more differ in few elements, at most k. The domain of
elements is cut into groups, so that one group holds at most k / groups of the differing ones, and
each group into two parts more than that: in this group, two parts of both sets are equal. Every two
parts of a group make a signature, and similar sets share one. Signatures cover elements of all kinds,
so sets that have one common word, and little else, rarely meet.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with its functions, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Differing elements that the best group of a pair may hold. More make signatures rarer, and more of them.
_IN_GROUP = 4


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _bands(largest: int, num: int, den: int) -> np.ndarray:
    """The smallest set size of each band, to past ``largest``. Similar sets are in one band or in two that meet."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, starts[-1] * den // num))
    return np.array(starts)


def _signed(num: int, den: int):
    """A function over Arrow batches of (id, elements): one row for each signature of a set."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, sets = batch.column(0).to_numpy(), batch.column(1)
            size = sets.value_lengths().to_numpy().astype(np.int64)
            value = _mix(sets.flatten().to_numpy().view(np.uint64))
            begin = np.cumsum(size) - size
            # Bits that an odd number of elements fall on: sets that differ in k elements differ in k bits at most.
            bit, word = np.uint64(1) << (value & np.uint64(63)), (value >> np.uint64(6)) & np.uint64(3)
            bits = [np.bitwise_xor.reduceat(np.where(word == w, bit, np.uint64(0)), begin).view(np.int64) for w in range(4)]
            starts = _bands(int(size.max()) * den // num, num, den)
            first = np.searchsorted(starts, size, "right") - 1
            last = np.searchsorted(starts, size * den // num, "right") - 1  # the band of the largest similar set
            for band in range(int(first.min()), int(last.max()) + 1):
                chosen = (first <= band) & (band <= last)
                if not chosen.any():
                    continue
                differ = 2 * (int(starts[band + 1]) - 1) * (den - num) // (den + num)
                groups = differ // (_IN_GROUP + 1) + 1
                parts = differ // groups + 2
                mine = np.repeat(chosen, size)
                row = np.repeat(np.arange(int(chosen.sum())), size[chosen])
                part = ((value[mine] >> np.uint64(32)) * np.uint64(groups * parts)) >> np.uint64(32)
                sums = np.zeros(int(chosen.sum()) * groups * parts, dtype=np.uint64)
                np.add.at(sums, row * groups * parts + part.astype(np.int64), _mix(value[mine] + np.uint64(1)))
                sums = sums.reshape(-1, groups * parts)
                pairs = np.array([(g * parts + i, g * parts + j) for g in range(groups) for i, j in combinations(range(parts), 2)])
                place = _mix(np.uint64(band << 40) + (pairs[:, 0] << 20).astype(np.uint64) + pairs[:, 1].astype(np.uint64))
                found = _mix(_mix(sums[:, pairs[:, 0]] ^ place) + sums[:, pairs[:, 1]]).view(np.int64)
                columns = [found.ravel(), *(np.repeat(c[chosen], len(pairs)) for c in (ids, size.astype(np.int32), *bits))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["signature", "id", "n", "w0", "w1", "w2", "w3"])

    return over


def may_be_similar(sets: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs (a, b) of ids, a < b, among which is every pair with Jaccard similarity num/den or more.

    ``sets`` has a distinct ``id`` and ``elements``, a non-empty array of distinct 64-bit hashes.
    """
    signed = sets.select("id", "elements").mapInArrow(
        _signed(num, den), "signature bigint, id bigint, n int, w0 bigint, w1 bigint, w2 bigint, w3 bigint"
    )
    # There are many signatures to a set, which Spark does not foresee: it would send them all to every task.
    a, b = signed.alias("a"), signed.hint("merge").alias("b")
    apart = reduce(add, (F.bit_count(F.col(f"a.w{w}").bitwiseXOR(F.col(f"b.w{w}"))) for w in range(4)))
    near = (
        (F.col("a.id") < F.col("b.id"))
        & (apart * (den + num) <= (F.col("a.n") + F.col("b.n")) * (den - num))
        & (F.least("a.n", "b.n") * den >= F.greatest("a.n", "b.n") * num)
    )
    return a.join(b, (F.col("a.signature") == F.col("b.signature")) & near).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
