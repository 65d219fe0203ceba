"""Packing of documents into training sequences by powers of two, so that none crosses documents.

The tokens of a document are cut like the binary digits of their number: into as many sequences of
full length as fit, then one for each smaller power of two that the rest is made of. Sequences of one
length are stored together, so batches need no padding and no mask between documents.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from invlint.llm import textbytes as tb
from invlint.sources.store import shuffles_freed

_PIECES = "id bigint, start bigint, doc_tokens bigint, length int, ids binary"
#: Words whose tokens are remembered in a task.
_MEMORY = 1_500_000
_LETTERS = tb.byte_set(bytes(range(65, 91)) + bytes(range(97, 123)))
_MARKS = tb.byte_set(b".,;:!?")


class WordTokens:
    """Encodes texts word by word, each distinct word once.

    That is right for tokenizers that drop white space and never join what it separates. Whether one
    does so, and whether it also keeps letters apart from marks and ignores their case, is tried out on
    a few words; texts of other tokenizers are encoded whole.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.model = self.tokenizer.model
        self.by_word = self._same("It is, word\n \tby Word", ["It", "is,", "word", "by", "Word"]) and not self._ids([" "])[0]
        self.by_part = self._same("Hello?! wORDs.", ["hello", "?!", "words", "."]) and self._plain("words") == self._ids(["words"])[0]
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _same(self, text: str, parts: list[str]) -> bool:
        return self._ids([text])[0] == sum(self._ids(parts), [])

    def _plain(self, word: str) -> list[int]:
        """The tokens of a word that needs no preparation, which is faster."""
        return [token.id for token in self.model.tokenize(word)]

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > _MEMORY:
            self.known.clear()
        fresh = [w for w in words if w not in self.known]
        plain = [self.by_part and w.isascii() and w.isalpha() for w in fresh]
        other = iter(self._ids([w for w, p in zip(fresh, plain) if not p]))
        for word, p in zip(fresh, plain):
            ids = self._plain(word.lower()) if p else next(other)
            self.known[word] = array("I", ids).tobytes()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of texts given as bytes with offsets, and how many each text has."""
        if not self.by_word:
            ids = self._ids([data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:])])
            return np.array(sum(ids, []), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))
        inside = ~tb.WHITE_SPACE[data]
        starts, stops, _ = tb.spans(inside, offsets)
        if self.by_part:
            marks = np.flatnonzero(_LETTERS[data[:-1]] & _MARKS[data[1:]]) + 1
            starts, stops = (_merged(edges, marks, len(data)) for edges in (starts, stops))
        bounds = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[inside])).dictionary_encode()
        names = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(names)
        tokens = pa.array([self.known[w] for w in names], pa.binary()).take(words.indices)
        if not len(tokens):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        ends = np.frombuffer(tokens.buffers()[1], np.int32, len(tokens) + 1) // 4
        ids = np.frombuffer(tokens.buffers()[2], np.uint32, int(ends[-1]))
        return ids, np.diff(ends[np.searchsorted(starts, offsets)]).astype(np.int64)


def _merged(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The numbers up to ``size`` that are in either array, in order."""
    found = np.zeros(size + 1, dtype=bool)
    found[a] = found[b] = True
    return np.flatnonzero(found)


@lru_cache(maxsize=1)
def _encoder(model: str) -> WordTokens:
    return WordTokens(model)


def binary_pieces(tokens: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(text of each piece, its length) for texts of so many tokens; ``most`` is a power of two."""
    whole = tokens // most
    powers = most >> np.arange(1, most.bit_length())
    times = np.column_stack([whole, (tokens[:, None] & powers) > 0]).astype(np.int64)
    lengths = np.tile(np.append(most, powers), len(tokens))
    return np.repeat(np.arange(len(tokens)), times.sum(axis=1)), np.repeat(lengths, times.ravel())


def _cut(model: str, end_id: int, most: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for first, stop, data, offsets in tb.slices(batch.column(1)):
                tokens, n = encoder.encode(data, offsets)
                tokens = np.insert(tokens, np.cumsum(n), end_id).astype("<u4")
                n = n + 1
                text, length = binary_pieces(n, most)
                ends = np.cumsum(length)
                start = ends - length - (np.cumsum(n) - n)[text]
                ids = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(0, ends * 4)), pa.py_buffer(tokens)]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, stop - first).take(pa.array(text)),
                        pa.array(start),
                        pa.array(n[text]),
                        pa.array(length.astype(np.int32)),
                        ids.cast(pa.binary()),
                    ],
                    ["id", "start", "doc_tokens", "length", "ids"],
                )

    return cut


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, most: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's tokens and ``end_id`` as sequences of at most ``most``, a power of two.

    Returns (id, start, doc_tokens, length, ids): ``start`` counts the document's tokens before the
    sequence, ``ids`` are 32-bit little-endian integers. A NULL text reads as '', which gives one
    sequence with the end id alone. Repeated rows are packed each; a NULL id stays NULL.
    """
    if most < 1 or most & (most - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {most}")
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    return rows.mapInArrow(_cut(model, end_id, most), _PIECES)


def write_sequences(spark: SparkSession, packed: DataFrame, folder: str) -> DataFrame:
    """Store packed sequences in ``folder``, one subfolder for each length, and read them back.

    Adds ``sequence_id``, which no other sequence has. A batch taken from one subfolder has no padding.
    """
    numbered = packed.withColumn("sequence_id", F.monotonically_increasing_id())
    with shuffles_freed(spark):
        numbered.write.partitionBy("length").option("compression", "zstd").parquet(folder)
    return spark.read.schema(numbered.schema).parquet(folder)
