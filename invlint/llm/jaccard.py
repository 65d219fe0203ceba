"""Similarity join of documents on their n-gram sets, with signatures that miss no similar pair.

Sets are put into bands of about equal size. Two similar sets of one band differ in at most k
n-grams. The domain of n-grams is cut into k // 2 + 1 groups of three parts each, so in one group
at most one n-gram differs, and two of its three parts agree. Each pair of parts is a signature:
similar sets share one, and sets that share none need no look. Sets that do are compared exactly.

Parts without n-grams would be alike in many sets. With some spare groups, similar sets agree on
more groups than a set has with such parts, so those signatures are left out. Only a set with more
of them than spare groups keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invlint.llm import textbytes as tb
from invlint.operators.checks import union_all
from invlint.operators.graph import link_components
from invlint.sources.store import cut_lineage

_PARTS = 3
#: Sets that share a signature are compared in blocks of about so many.
_BLOCK = 1000
#: Signatures are handled in so many equal passes, so that shuffles take that share of the disk at a time.
_PASSES = 4
#: Cells over which a set's sketch counts its n-grams, a byte each.
_CELLS = 512


@lru_cache
def _band_starts(percent: int) -> np.ndarray:
    """The smallest set size of each band, for sets alike to at least ``percent`` in a hundred.

    Wider bands hold fewer sets that must also be signed for the next band, but need more
    signatures for their smaller sets; this width makes the fewest.
    """
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(max(starts[-1] + 1, starts[-1] * (300 - 2 * percent) // percent))
    return np.array(starts, dtype=np.int64)


def ngram_sets(texts: pa.Array, n: int):
    """For runs of texts: (number of texts, hashes of their distinct n-grams, the text of each).

    Words are runs without white space, A-Z in lower case. A text of fewer than n words has its
    whole word sequence as its one n-gram; a text without words has none.
    """
    for first, end, data, offsets in tb.slices(texts):
        rows = end - first
        starts, ends, text = tb.spans(~tb.WHITE_SPACE[data], offsets)
        words = tb.hash_spans(data, starts, ends, tb.LOWER)
        grams, seen = [], []
        gram = words
        for size in range(1, n + 1):
            if size > 1:
                gram = gram[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[size - 1 :] if len(gram) else gram
            at = text[: len(gram)]
            if size < n:  # texts of just this many words
                bounds = tb.runs_per_text(text, rows)
                short = np.flatnonzero(np.diff(bounds) == size)
                grams.append(tb.mix(gram[bounds[short]] + np.uint64(size)))
                seen.append(short)
            else:
                whole = np.flatnonzero(at == text[n - 1 :]) if len(gram) else np.zeros(0, np.int64)
                grams.append(tb.mix(gram[whole] + np.uint64(n)))
                seen.append(at[whole])
        gram, at = np.concatenate(grams), np.concatenate(seen)
        order = np.argsort(gram)
        order = order[np.argsort(at[order].astype(np.uint16 if rows < 65536 else np.int64), kind="stable")]
        gram, at = gram[order], at[order]
        new = np.ones(len(gram), dtype=bool)
        new[1:] = (gram[1:] != gram[:-1]) | (at[1:] != at[:-1])
        yield rows, gram[new], at[new]


def _set_keys(gram: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each whole set; 0 for an empty one."""
    sums = np.zeros(len(gram) + 1, dtype=np.uint64)
    np.cumsum(tb.mix(gram ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    sizes = np.diff(bounds).astype(np.uint64)
    return np.where(sizes > 0, tb.mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes), np.uint64(0))


def _signatures(gram: np.ndarray, at: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(signatures, the text of each), ordered by text."""
    bands = _band_starts(percent)
    band = np.searchsorted(bands, sizes, "right") - 1
    last = np.searchsorted(bands, sizes * 100 // percent, "right") - 1  # bands of similar larger sets
    high, low = (gram >> np.uint64(32)), gram & np.uint64(0xFFFFFFFF)
    part = ((low * np.uint64(_PARTS)) >> np.uint64(32)).astype(np.int64)
    value = tb.mix(gram + np.uint64(0x9E3779B97F4A7C15))
    found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    while True:
        differ = 2 * (bands[band + 1] - 1) * (100 - percent) // (100 + percent)
        needed = differ // 2 + 1
        spare = 1 + needed // 10
        groups = np.where((band <= last) & (sizes > 0) & (differ > 0), needed + spare, 0)
        if not groups.any():
            if not (band < last).any():
                break
            band = band + 1
            continue
        begin = np.concatenate([[0], np.cumsum(groups)])
        mine = groups[at] > 0
        rows = at[mine]
        group = begin[rows] + ((high[mine] * groups[rows].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(begin[-1] * _PARTS, dtype=np.uint64)
        np.add.at(sums, group * _PARTS + part[mine], value[mine])
        sums = sums.reshape(-1, _PARTS)
        owner = np.repeat(np.arange(len(sizes)), groups)
        place = (band[owner] << 40) + ((np.arange(begin[-1]) - begin[owner]) << 2)
        place = tb.mix((place[:, None] + np.arange(_PARTS)).astype(np.uint64))
        rest = sums.sum(axis=1, dtype=np.uint64)[:, None] - sums
        empty = rest == 0
        bare = np.bincount(owner[empty.any(axis=1)], minlength=len(sizes)) > spare
        emitted = (~empty | bare[owner][:, None]).ravel()
        found.append(tb.mix(rest ^ place).ravel()[emitted])
        owners.append(np.repeat(owner, _PARTS)[emitted])
        band = band + 1
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], owner[order]


def _sketches(gram: np.ndarray, at: np.ndarray, rows: int) -> np.ndarray:
    """For each text how many of its n-grams fall on each cell, 255 at most.

    Sets that differ in d n-grams have sketches that differ by d at most in all.
    """
    cells = at * _CELLS + (tb.mix(gram) & np.uint64(_CELLS - 1)).astype(np.int64)
    return np.minimum(np.bincount(cells, minlength=rows * _CELLS), 255).astype(np.uint8)


def _cells(sketches: pa.Array) -> np.ndarray:
    """One row of counts for each sketch."""
    if isinstance(sketches, pa.ChunkedArray):
        sketches = sketches.combine_chunks()
    _, offsets, data = sketches.buffers()
    first = np.frombuffer(offsets, np.int32)[sketches.offset]
    return np.frombuffer(data, np.uint8)[first : first + len(sketches) * _CELLS].reshape(-1, _CELLS)


def _near(one: np.ndarray, two: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """False only for sets whose sketches differ too much for them to be similar."""
    apart = np.abs(one.astype(np.int16) - two).sum(axis=1, dtype=np.int64)
    return (100 + percent) * apart <= (100 - percent) * sizes


def _lists(values: list[np.ndarray], sizes: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))])
    flat = np.concatenate([np.zeros(0, np.uint64), *(v.view(np.uint64) for v in values)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))


def set_signatures(text: Column, n: int, percent: int) -> Column:
    """struct(size, key, sketch, signatures) of each text's n-gram set; NULL reads as ''."""

    @F.arrow_udf("struct<size:bigint,key:bigint,sketch:binary,signatures:array<bigint>>")
    def of(texts: pa.Array) -> pa.Array:
        size, key, sketch, found, counts = [], [], [], [], []
        for rows, gram, at in ngram_sets(texts, n):
            bounds = tb.runs_per_text(at, rows)
            size.append(np.diff(bounds))
            key.append(_set_keys(gram, bounds))
            sketch.append(_sketches(gram, at, rows))
            signatures, owner = _signatures(gram, at, size[-1], percent)
            found.append(signatures)
            counts.append(np.bincount(owner, minlength=rows))
        keys = np.concatenate([np.zeros(0, np.uint64), *key]).view(np.int64)
        sizes = np.concatenate([np.zeros(0, np.int64), *size])
        cells = np.concatenate([np.zeros(0, np.uint8), *sketch])
        places = np.arange(len(sizes) + 1, dtype=np.int32) * _CELLS
        columns = {
            "size": pa.array(sizes),
            "key": pa.array(keys),
            "sketch": pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(places), pa.py_buffer(cells)]),
            "signatures": _lists(found, counts),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return of.asNondeterministic()(text)


def _whole_sets(text: Column, n: int) -> Column:
    """struct(key, grams): the n-gram set itself, as hashes."""

    @F.arrow_udf("struct<key:bigint,grams:array<bigint>>")
    def of(texts: pa.Array) -> pa.Array:
        key, grams, counts = [], [], []
        for rows, gram, at in ngram_sets(texts, n):
            bounds = tb.runs_per_text(at, rows)
            key.append(_set_keys(gram, bounds))
            grams.append(gram)
            counts.append(np.diff(bounds))
        keys = np.concatenate([np.zeros(0, np.uint64), *key]).view(np.int64)
        return pa.StructArray.from_arrays([pa.array(keys), _lists(grams, counts)], ["key", "grams"])

    return of.asNondeterministic()(text)


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """False only for sets that are too different in size or sketch."""

    @F.arrow_udf("boolean")
    def near(one: pa.Array, two: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array(_near(_cells(one), _cells(two), sizes.to_numpy(), percent))

    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    alike = 100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)
    return alike & near(F.col(f"{a}.sketch"), F.col(f"{b}.sketch"), size_a + size_b)


def _compare_runs(percent: int):
    """A function over Arrow batches: pairs within each run of equal (signature, one, two).

    Rows come in runs. Pairs in different groups whose sizes and sketches allow it are returned.
    """

    def compare(rows: pa.Table) -> pa.RecordBatch:
        get = lambda name: rows[name].combine_chunks().to_numpy(zero_copy_only=False)
        key, label, size, block, run = get("key"), get("label"), get("size"), get("block"), _runs(rows)
        cells = _cells(rows["sketch"])
        odd = np.packbits(cells & 1, axis=1).view(np.uint64)
        same = get("one") == get("two")
        end = np.searchsorted(run, run, "right")
        at, step, found = np.arange(len(run)), 0, [np.zeros((2, 0), np.int64)]
        while len(at):
            step += 1
            at = at[at + step < end[at]]
            to = at + step
            left = (label[at] != label[to]) & (same[at] | (block[at] != block[to]))
            a, b = at[left], to[left]
            a, b = np.where(key[a] < key[b], a, b), np.where(key[a] < key[b], b, a)
            bits = np.bitwise_count(odd[a] ^ odd[b]).sum(axis=1, dtype=np.int64)
            alike = 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
            alike &= (100 + percent) * bits <= (100 - percent) * (size[a] + size[b])
            a, b = a[alike], b[alike]
            near = _near(cells[a], cells[b], size[a] + size[b], percent)
            found.append(np.stack([a[near], b[near]]))
        a, b = np.concatenate(found, axis=1)
        ids = rows["id"].combine_chunks()
        values = [pa.array(key[a]), pa.array(key[b]), ids.take(pa.array(a)), ids.take(pa.array(b))]
        return pa.RecordBatch.from_arrays(values, ["a", "b", "id_a", "id_b"])

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting = pa.concat_tables([waiting, pa.table(batch)]) if waiting else pa.table(batch)
            last = int(np.searchsorted(run := _runs(waiting), run[-1]))  # the last run may go on
            if last:
                yield compare(waiting.slice(0, last))
                waiting = waiting.slice(last)
        if waiting:
            yield compare(waiting)

    return over


def _runs(rows: pa.Table) -> np.ndarray:
    """The number of the run of equal (signature, one, two) that each row is in."""
    new = np.zeros(rows.num_rows, dtype=np.int64)
    for name in ("signature", "one", "two"):
        values = rows[name].combine_chunks().to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def _passes(rows: DataFrame) -> list[DataFrame]:
    """``rows`` cut into parts that share no signature."""
    return [rows.where(F.pmod("signature", F.lit(_PASSES)) == k) for k in range(_PASSES)]


def _shared_signatures(spark: SparkSession, signed: DataFrame) -> DataFrame:
    """(signature, key, hub) of the signatures that different sets have; ``hub`` is the smallest key."""
    shared = signed.groupBy("signature").agg(F.min("key").alias("hub"), F.max("key").alias("top"))
    shared = cut_lineage(spark, shared.where("hub < top").select("signature", "hub"))
    return cut_lineage(spark, signed.join(shared, "signature").distinct())


def _pairs_within(rest: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, id_a, id_b) that share a signature and may be similar.

    A signature of many sets is cut into blocks, and each two blocks meet in a run of their own,
    so that no task holds all its sets. The sketches in ``nodes`` join last and move only once.
    """
    blocks = rest.groupBy("signature").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("blocks"))
    rows = rest.join(blocks, "signature").withColumn("block", F.pmod("key", "blocks").cast("int"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select(
        "signature", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"), "block", "key", "label"
    )
    rows = rows.join(nodes, "key").select(*rows.columns, "set.size", "set.sketch", "set.id")
    kind = nodes.schema["set"].dataType["id"].dataType.simpleString()
    return (
        rows.repartition("signature", "one", "two")
        .sortWithinPartitions("signature", "one", "two")
        .mapInArrow(_compare_runs(percent), f"a bigint, b bigint, id_a {kind}, id_b {kind}")
        .distinct()
    )


def _linked(spark: SparkSession, pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) of set keys whose sets are alike to at least ``percent`` in a hundred.

    ``pairs`` also has ``id_a`` and ``id_b``, documents that have the sets. ``docs`` is (id, text).
    """
    pairs = cut_lineage(spark, pairs)
    ids = pairs.select(F.explode(F.array("id_a", "id_b")).alias("of")).distinct()
    texts = docs.join(ids, F.col("id").eqNullSafe(F.col("of")), "left_semi")
    sets = texts.select(_whole_sets(F.col("text"), n).alias("s")).select("s.*").dropDuplicates(["key"])
    sets = cut_lineage(spark, sets)
    side = lambda name: sets.select(F.col("key").alias(name), F.col("grams").alias(f"{name}_grams"))
    both = F.size(F.array_intersect("a_grams", "b_grams"))
    either = F.size("a_grams") + F.size("b_grams") - both
    joined = pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a")
    return cut_lineage(spark, joined.where(100 * both >= percent * either).select("a", "b"))


def similar_groups(
    spark: SparkSession, docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The group of every document: (id, place, size, key, group).

    Documents are linked when the Jaccard similarity of their sets of ``n``-word shingles is at
    least ``percent`` / 100; a group is what can be reached by links. ``size`` is the number of
    distinct shingles, ``place`` a hash of the text, ``key`` a 64-bit hash of the set and ``group`` the smallest key in the
    group. Texts without words, NULL included, have key NULL and group NULL. Repeated rows stay.

    Equal sets are one node from the start. Where sets share a signature, all are compared with
    one of them, and then only those that are still in different groups with each other.
    """
    docs = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    measured = cut_lineage(spark, docs.select("id", F.xxhash64("text").alias("place"), set_signatures(F.col("text"), n, percent).alias("s")).select("id", "place", "s.*"))
    measured = measured.withColumn("key", F.when(F.col("size") > 0, F.col("key")))
    signed = measured.select("key", F.explode("signatures").alias("signature"))
    members = union_all([_shared_signatures(spark, some) for some in _passes(signed)])

    involved = members.select("key").distinct()
    nodes = measured.join(involved, "key").groupBy("key").agg(F.min(F.struct("id", "size", "sketch")).alias("set"))
    nodes = cut_lineage(spark, nodes)
    hubs = nodes.select(F.col("key").alias("hub"), F.col("set").alias("hub_set"))

    stars = members.where("hub <> key").select("hub", "key").distinct().join(nodes, "key").join(hubs, "hub")
    stars = stars.where(_may_be_similar("hub_set", "set", percent)).select(
        F.col("hub").alias("a"), F.col("key").alias("b"), F.col("hub_set.id").alias("id_a"), F.col("set.id").alias("id_b")
    )
    links = _linked(spark, stars, docs, n, percent)
    labels = link_components(spark, links)

    placed = members.join(labels.withColumnRenamed("node", "key"), "key", "left")
    placed = cut_lineage(spark, placed.withColumn("label", F.coalesce("label", "key")))
    split = placed.groupBy("signature").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    rest = placed.join(split.where("low < high").select("signature"), "signature").where("key <> hub")
    rest = cut_lineage(spark, rest.select("signature", "key", "label"))
    pairs = union_all([cut_lineage(spark, _pairs_within(some, nodes, percent)) for some in _passes(rest)])
    links = links.union(_linked(spark, pairs.distinct(), docs, n, percent))
    labels = link_components(spark, links).select(F.col("node").alias("key"), F.col("label").alias("group"))
    return measured.join(labels, "key", "left").select("id", "place", "size", "key", F.coalesce("group", "key").alias("group"))


def keep_one(
    spark: SparkSession, docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of every group of similar documents, its columns unchanged.

    The row with the smallest id stays, NULL first; of rows with the same id and text any one.
    Texts without words are in no group and stay.
    """
    found = cut_lineage(spark, similar_groups(spark, docs, n, percent, id_col, text_col).where("group is not null"))
    first = cut_lineage(spark, found.groupBy("group").agg(F.min(F.struct("id", "place")).alias("first")))
    judged = found.join(first, "group").select("id", "place", (F.col("first") == F.struct("id", "place")).alias("stays"))
    rows = judged.groupBy("id", "place").agg(F.max("stays").alias("stays"), F.count(F.lit(1)).alias("n"))
    rows = cut_lineage(spark, rows.where("n > 1 or not stays"))
    same = docs[id_col].eqNullSafe(F.col("judged_rows.id")) & F.xxhash64(docs[text_col]).eqNullSafe(F.col("judged_rows.place"))
    kept = docs.join(rows.alias("judged_rows"), same, "left_anti")
    repeated = rows.where("stays")
    if repeated.isEmpty():
        return kept
    return kept.union(docs.join(repeated.alias("judged_rows"), same, "left_semi").dropDuplicates([id_col, text_col]))
