"""Token ids of documents as binary record files with an offset index.

A record is framed so that a reader finds its end and notices damage: its length in 8 bytes, a
masked checksum of the length, the content, and a masked checksum of the content. The content is
a flag for a known document id, the bytes of each token id (2 or 4), the document id in 8 bytes and
the token ids, all little-endian. Beside each file lies an index with the offset of every record,
so records can be read in any order.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from invlint.sources.store import cut_lineage

_PARTS = "path string, first_id bigint, first_text bigint, documents bigint, tokens bigint"
#: Where a space follows and precedes a visible character a new word begins, whatever came before.
_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")
#: Words whose ids a Python worker remembers, about 170 MB.
REMEMBERED = 1_000_000


def masked(data: bytes) -> int:
    """A checksum that stays sound when the data itself holds checksums: rotated, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(content: bytes) -> bytes:
    length = struct.pack("<Q", len(content))
    return b"".join([length, struct.pack("<I", masked(length)), content, struct.pack("<I", masked(content))])


def unframe(data: memoryview, at: int) -> tuple[bytes, int]:
    """The content of the record at an offset, and the offset after it. ValueError if damaged."""
    head = bytes(data[at : at + 12])
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked(head[:8]):
        raise ValueError(f"damaged record length at {at}")
    end = at + 12 + struct.unpack("<Q", head[:8])[0]
    content = bytes(data[at + 12 : end])
    if len(data) < end + 4 or struct.unpack("<I", data[end : end + 4])[0] != masked(content):
        raise ValueError(f"damaged record content at {at}")
    return content, end + 4


class WordEncoder:
    """Encodes whole texts with a byte-level tokenizer, each distinct word once."""

    def __init__(self, model: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        self.tokenizer = Tokenizer.from_str(model)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.tab = self._ids(["\t"])[0]
        self.known: dict[str, bytes] = {}
        self.unsplit: set[str] = set()

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words that follow a space. Joined by tabs they are encoded faster."""
        self.unsplit.update(w for w in words if not w or w[0].isspace() or w[-1].isspace())
        plain = [w for w in words if "\t" not in w]
        groups = [plain[k : k + 200] for k in range(0, len(plain), 200)]
        for group, ids in zip(groups, self._ids([" " + "\t ".join(group) for group in groups])):
            ends = np.flatnonzero(ids == self.tab[0]).tolist()
            if len(ends) != len(group) - 1:
                found = [i.tobytes() for i in self._ids([" " + w for w in group])]
            else:
                data, size = ids.tobytes(), ids.itemsize
                found = [data[a * size : b * size] for a, b in zip([0, *[e + 1 for e in ends]], [*ends, len(ids)])]
            self.known.update(zip(group, found))
        other = [w for w in words if "\t" in w]
        self.known.update(zip(other, [i.tobytes() for i in self._ids([" " + w for w in other])]))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text as little-endian integers of ``kind``."""
        split = [text.split(" ") if text else [] for text in texts]
        if len(self.known) > self.remembered:
            self.known.clear()
        self._learn(list(set().union(*(words[1:] for words in split)).difference(self.known)))
        begun = self._ids([words[0] if words else "" for words in split])
        out = []
        for text, words, first in zip(texts, split, begun):
            if words and (not words[0] or words[0][-1].isspace() or not self.unsplit.isdisjoint(words)):
                out.append(b"".join(i.tobytes() for i in self._ids(_BOUNDARY.split(text))))
            else:
                out.append(first.tobytes() + b"".join(map(self.known.__getitem__, words[1:])))
        return out


@lru_cache(maxsize=1)
def _encoder(model: str, remembered: int) -> WordEncoder:
    return WordEncoder(model, remembered)


def _writer(folder: str, model: str, end_id: int, file_bytes: int, remembered: int):
    """Writes the rows of a task to files; returns a row for each finished file."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = pyarrow.fs.FileSystem.from_uri(folder)
        storage.create_dir(base)
        encoder = _encoder(model, remembered)
        end = np.array([end_id], encoder.kind).tobytes()
        out = None

        def close() -> pa.RecordBatch:
            out.close()
            with storage.open_output_stream(path + ".index") as index:
                index.write(np.array(offsets, "<u8").tobytes())
            name = folder + path[len(base) :]
            row = {"path": name, "first_id": first[0], "first_text": first[1], "documents": len(offsets), "tokens": tokens}
            return pa.RecordBatch.from_pylist([row], pa.schema([(k, pa.string() if k == "path" else pa.int64()) for k in row]))

        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                ids, texts, places = (c.to_pylist() for c in batch.slice(begin, 200).columns)
                for doc, tokens_of, place in zip(ids, encoder.encode(texts), places):
                    if out is None:
                        path = f"{base}/{uuid.uuid4().hex}.records"
                        out, offsets, size, tokens, first = storage.open_output_stream(path), [], 0, 0, (doc, place)
                    record = frame(struct.pack("<?Bq", doc is not None, len(end), doc or 0) + tokens_of + end)
                    out.write(record)
                    offsets.append(size)
                    size += len(record)
                    tokens += len(tokens_of) // len(end) + 1
                    if size >= file_bytes:
                        yield close()
                        out = None
        if out is not None:
            yield close()

    return write


def write_tokens(
    spark: SparkSession,
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_bytes: int = 64 << 20,
    remembered: int = REMEMBERED,
) -> DataFrame:
    """Write every document's token ids and ``end_id`` to record files in ``folder``.

    Files hold documents in ascending order of their integer id, NULL first, repeated ids by a
    hash of the text. Returns one row for each file with the number of its first token. Only
    files in that list count: a task that is run again writes new ones. NULL reads as ''.
    ``folder`` must lie in storage that every task reaches. Workers keep the ids of up to about
    ``remembered`` words, also for later jobs: fewer take less memory and more time.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"), F.xxhash64(docs[text_col]).alias("place"))
    ordered = rows.repartitionByRange("id", "place").sortWithinPartitions("id", "place")
    files = cut_lineage(spark, ordered.mapInArrow(_writer(folder, model, end_id, file_bytes, remembered), _PARTS))
    before = Window.orderBy("first_id", "first_text").rowsBetween(Window.unboundedPreceding, -1)
    return cut_lineage(spark, files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))))


def read_file(path: str, shuffle_seed: int | None = None) -> Iterator[tuple[int, int | None, bytes]]:
    """(number in the file, document id, token ids) of each record, in file or shuffled order."""
    storage, base = pyarrow.fs.FileSystem.from_uri(path)
    with storage.open_input_stream(base + ".index") as index:
        offsets = np.frombuffer(index.read(), "<u8")
    with storage.open_input_file(base) as file:
        data = memoryview(file.read_buffer())
    order = range(len(offsets)) if shuffle_seed is None else np.random.default_rng(shuffle_seed).permutation(len(offsets))
    for nth in order:
        content, _ = unframe(data, int(offsets[nth]))
        known, width, doc = struct.unpack("<?Bq", content[:10])
        yield int(nth), doc if known else None, np.frombuffer(content[10:], f"<u{width}").astype("<u4").tobytes()


def read_tokens(files: DataFrame, shuffle_seed: int | None = None) -> DataFrame:
    """The documents in the listed files: (path, id, nth, ids); ``ids`` are 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("id", pa.int64()), ("nth", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows: list[dict] = []
                for nth, doc, ids in read_file(path, shuffle_seed):
                    rows.append({"path": path, "id": doc, "nth": nth, "ids": ids})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    # Spark merges small partitions unless their number is given: a row here stands for a whole file.
    return files.select("path").repartition(min(max(1, files.count()), 10_000), "path").mapInArrow(read, "path string, id bigint, nth bigint, ids binary")
