"""Removal of long byte strings that occurred before, in any document, by sorted suffix buckets.

Documents are packed in order into blocks. Suffixes are dealt into buckets by a hash of their
start, and each bucket is sorted by itself, so memory is bounded by a bucket, not by the text.

Only a difference cover of the positions is looked at first: of any two positions, both moved on
by the same small number of bytes fall on the cover. So if a long string occurs twice, a shorter
string that starts inside it on the cover occurs twice as well. Where that is so, and only there,
whole strings are compared.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invlint.llm import textbytes as tb
from invlint.sources.store import cut_lineage, shuffles_freed

#: Perfect difference covers: every difference modulo the first number occurs among the others.
_COVERS = {7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (0, 1, 3, 8, 12, 18), 57: (0, 1, 3, 13, 32, 36, 43, 52)}
_BLOCK_BYTES = 1 << 20
#: Text bytes for each suffix bucket.
_BUCKET_BYTES = 16 << 20


def _string_keys(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes at each position."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(tb._BYTE_VALUES[data] * tb.powers(tb._BASE, len(data)), out=sums[1:])
    return tb.mix((sums[at + length] - sums[at]) * tb.powers(tb._BASE_INVERSE, len(data) + 1)[at])


class _Block:
    """The bytes of a block's texts and what is asked about them."""

    def __init__(self, texts: pa.Array, length: int):
        self.length = length
        self.modulus = max((m for m in _COVERS if 7 * m <= 4 * length), default=7)
        self.rows = len(texts)
        self.data, self.offsets = tb.whole(texts)
        self.ends = np.repeat(self.offsets[1:], np.diff(self.offsets))

    def text_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """(a key for each text that is long enough, the text)."""
        some = np.flatnonzero(np.diff(self.offsets) >= self.length)
        return tb.hash_spans(self.data, self.offsets[:-1][some], self.offsets[1:][some]), some

    def cover_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """(the key of the string at each cover position, the position)."""
        member = np.zeros(self.modulus, dtype=bool)
        member[list(_COVERS[self.modulus])] = True
        at = np.flatnonzero(np.resize(member, len(self.data)))
        short = self.length - self.modulus + 1
        at = at[at + short <= self.ends[at]]
        return _string_keys(self.data, at, short), at

    def candidates(self, seen: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(the key of every whole string that may repeat, its position), outside ``copies``."""
        edges = np.zeros(len(self.data) + 1, dtype=np.int32)
        np.add.at(edges, np.maximum(seen - self.modulus + 1, 0), 1)
        np.add.at(edges, seen + 1, -1)
        at = np.flatnonzero(np.cumsum(edges)[:-1] > 0)
        at = at[at + self.length <= self.ends[at]]
        if len(copies):
            gone = np.zeros(self.rows, dtype=bool)
            gone[copies] = True
            at = at[~gone[np.searchsorted(self.offsets, at, "right") - 1]]
        return _string_keys(self.data, at, self.length), at


def _deal(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and where each bucket begins among them."""
    found = np.unique(keys)
    bounds = np.arange(buckets + 1, dtype=np.float64) * (2.0**64 / buckets)
    starts = np.searchsorted(found, np.minimum(bounds, 2.0**64 - 2048).astype(np.uint64))
    starts[-1] = len(found)
    return found, starts


def _squeeze(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, first bytes first, so that compression finds the zeros."""
    steps = np.diff(keys, prepend=keys.dtype.type(0))
    return steps.view(np.uint8).reshape(len(keys), -1).T.tobytes()


def _expand(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel(), dtype=kind)


def _sorted_flags(kind: str):
    """For one bucket: which keys of each block occur elsewhere, or in an earlier block."""

    def flag(rows: pa.Table) -> pa.Table:
        blocks = rows["block"].to_numpy()
        blobs = [_expand(blob, np.uint32 if kind == "any" else np.uint64) for blob in rows["keys"].to_pylist()]
        order = np.argsort(blocks)
        keys = np.concatenate([blobs[k] for k in order])
        by_key = np.argsort(keys, kind="stable")
        same = np.zeros(len(keys) + 1, dtype=bool)
        same[1:-1] = keys[by_key][1:] == keys[by_key][:-1]
        flags = np.zeros(len(keys), dtype=bool)
        flags[by_key] = same[:-1] | same[1:] if kind == "any" else same[:-1]
        ends = np.cumsum([len(blobs[k]) for k in order])
        packed = [np.packbits(part).tobytes() for part in np.split(flags, ends[:-1])]
        return pa.table({"block": blocks[order], "bucket": rows["bucket"].take(pa.array(order)), "flags": pa.array(packed, pa.binary())})

    return flag


def _flags(spark: SparkSession, keys: DataFrame, kind: str) -> DataFrame:
    """Per block the flags of its keys, by bucket."""
    flagged = keys.groupBy("bucket").applyInArrow(_sorted_flags(kind), "block bigint, bucket int, flags binary")
    return cut_lineage(spark, flagged.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "flags"))).alias(kind)))


def _unpack(flags: list[dict] | None, starts: np.ndarray, first_bucket: int) -> np.ndarray:
    """One flag for each distinct key of a block."""
    out = np.zeros(starts[-1], dtype=bool)
    for part in flags or ():
        if 0 <= (k := part["bucket"] - first_bucket) < len(starts) - 1:
            n = starts[k + 1] - starts[k]
            out[starts[k] : starts[k + 1]] = np.unpackbits(np.frombuffer(part["flags"], np.uint8), count=n)
    return out


def _rows_of(batch: pa.RecordBatch, length: int) -> Iterator[tuple[dict, _Block]]:
    for k in range(batch.num_rows):
        row = {name: batch.column(name)[k].as_py() for name in batch.schema.names if name != "texts"}
        yield row, _Block(batch.column("texts")[k].values, length)


def _emit(block: int, keys: np.ndarray, buckets: int, first_bucket: int, kind: type) -> pa.RecordBatch:
    found, starts = _deal(keys, buckets)
    full = np.flatnonzero(np.diff(starts))
    if kind is np.uint32:  # the bits that tell keys of one bucket apart, still in order
        found = found * np.uint64(buckets) >> np.uint64(32)
    blobs = [_squeeze(found[starts[k] : starts[k + 1]].astype(kind)) for k in full]
    columns = [pa.array(np.full(len(full), block)), pa.array((full + first_bucket).astype(np.int32)), pa.array(blobs, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["block", "bucket", "keys"])


_KEYS = "block bigint, bucket int, keys binary"


def _first_keys(length: int, buckets: int, what: str):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in _rows_of(batch, length):
                if what == "texts":
                    yield _emit(row["block"], block.text_keys()[0], buckets, 0, np.uint64)
                else:
                    yield _emit(row["block"], block.cover_keys()[0], buckets, 0, np.uint32)

    return emit


def _later(keys: np.ndarray, flags: list[dict] | None, buckets: int) -> np.ndarray:
    """Which of a block's keys occurred before, in the block or in an earlier one."""
    found, starts = _deal(keys, buckets)
    known = _unpack(flags, starts, 0)[np.searchsorted(found, keys)]
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return known | ~first


def _whole_strings(row: dict, block: _Block, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(texts that are copies, keys of strings that may repeat, their positions)."""
    text_keys, texts = block.text_keys()
    copies = texts[_later(text_keys, row["texts_before"], buckets)]
    keys, at = block.cover_keys()
    found, starts = _deal(keys, buckets)
    twice = np.bincount(np.searchsorted(found, keys), minlength=len(found)) > 1
    seen = at[(_unpack(row["any"], starts, 0) | twice)[np.searchsorted(found, keys)]]
    return copies, *block.candidates(seen, copies)


def _second_keys(length: int, buckets: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in _rows_of(batch, length):
                yield _emit(row["block"], _whole_strings(row, block, buckets)[1], buckets, 0, np.uint64)

    return emit


def _cut(length: int, buckets: int, id_type: pa.DataType):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in _rows_of(batch, length):
                copies, keys, at = _whole_strings(row, block, buckets)
                at = at[_later(keys, row["before"], buckets)]
                edges = np.zeros(len(block.data) + 1, dtype=np.int32)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + length, -1)
                np.add.at(edges, block.offsets[copies], 1)
                np.add.at(edges, block.offsets[copies + 1], -1)
                gone = np.cumsum(edges)[:-1] > 0
                _, _, owner = tb.spans(gone, block.offsets)
                sizes = np.diff(block.offsets)
                removed = tb.totals(gone, block.offsets)
                kept = block.data[~gone].tobytes()
                ends = np.cumsum(sizes - removed)
                parts = [kept[a:b] for a, b in zip([0, *ends[:-1]], ends)]
                spans = np.bincount(owner, minlength=block.rows)
                columns = [pa.array(row["ids"], id_type), pa.array(sizes), pa.array(removed), pa.array(spans), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def _pack(id_type: pa.DataType):
    """Pack the ordered documents of a task into blocks, numbered in the order of all tasks."""
    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(id_type)), ("texts", pa.list_(pa.string()))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        close = lambda: pa.RecordBatch.from_pylist([{"block": number, "ids": ids, "texts": texts}], schema)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc)
                texts.append(text or "")
                size += len(texts[-1])
                if size >= _BLOCK_BYTES:
                    yield close()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield close()

    return pack


def cut_repeats(
    spark: SparkSession, docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document without the bytes of ``length``-byte strings that started earlier.

    Earlier means in a document with a smaller id, or before it in the same document; strings are
    judged on the input and may overlap. Returns (id, n_bytes, n_removed, n_spans, kept): ``kept``
    has the remaining bytes and ``n_spans`` counts the removed runs. NULL ids come first, repeated
    ids are ordered by a hash of the text, and a NULL text is empty. ``length`` is 12 or more.
    """
    id_type = pa.string() if dict(docs.dtypes)[id_col] == "string" else pa.int64()
    kind = "string" if id_type == pa.string() else "bigint"
    rows = docs.select(docs[id_col].cast(kind).alias("id"), docs[text_col].alias("text"), F.xxhash64(docs[text_col]).alias("place"))
    rows = rows.repartitionByRange("id", "place").sortWithinPartitions("id", "place").select("id", "text")
    packed = rows.mapInArrow(_pack(id_type), f"block bigint, ids array<{kind}>, texts array<string>")
    # Stored by block, so that joins with small tables of flags leave the texts where they are.
    name = "text_blocks_" + uuid.uuid4().hex
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with shuffles_freed(spark):
        packed.select("*").write.bucketBy(parts, "block").option("maxRecordsPerFile", 64).format("parquet").saveAsTable(name)
    try:
        blocks = spark.table(name)
        size = rows.select(F.sum(F.octet_length("text"))).first()[0] or 0
        buckets = max(8, size // _BUCKET_BYTES)
        texts = _flags(spark, blocks.mapInArrow(_first_keys(length, buckets, "texts"), _KEYS), "before")
        cover = _flags(spark, blocks.mapInArrow(_first_keys(length, buckets, "cover"), _KEYS), "any")
        texts = texts.withColumnRenamed("before", "texts_before").hint("shuffle_hash")
        known = blocks.join(texts, "block", "left").join(cover.hint("shuffle_hash"), "block", "left")
        before = _flags(spark, known.mapInArrow(_second_keys(length, buckets), _KEYS), "before").hint("shuffle_hash")
        out = f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
        return cut_lineage(spark, known.join(before, "block", "left").mapInArrow(_cut(length, buckets, id_type), out))
    finally:
        spark.sql(f"DROP TABLE {name}")
