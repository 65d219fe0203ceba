"""A quality score for texts by the votes of their nearest labelled neighbours.

A text is described by its form, not its vocabulary: triples of neighbouring characters, with all
letters of a case alike, words that repeat the word before, and whether it is too short for any
triple. Latent semantic analysis of labelled texts turns that into short vectors. Every document is
compared with every labelled vector, in blocks of exact cosine products, and its nearest neighbours
vote by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invlint.llm import textbytes as tb

_TRIPLES = 2048
_FEATURES = _TRIPLES + 2
#: A text with less of its description in the latent vectors than this is like no labelled text.
_KNOWN = 0.01
_BLOCK = 1000


def _classes() -> np.ndarray:
    """Bytes in 32 classes: letters by case, digits, space, line break, and symbols."""
    kinds = np.full(256, 1, dtype=np.int64)  # a-z and non-ASCII
    symbols = [b for b in range(33, 127) if not chr(b).isalnum()]
    kinds[symbols] = 6 + np.arange(len(symbols)) % 26
    kinds[65:91], kinds[48:58], kinds[:33], kinds[10] = 2, 3, 4, 5
    return kinds


_CLASS = _classes()


def describe(texts: pa.Array) -> np.ndarray:
    """One row of damped feature counts for each text; NULL counts as ''."""
    blocks = [np.zeros((0, _FEATURES), np.float32)]
    for first, end, data, offsets in tb.slices(texts):
        rows = end - first
        counts = np.zeros((rows, _FEATURES), dtype=np.float32)
        if len(data):
            kinds = _CLASS[data]
            triple = (kinds[:-2] << 10) + (kinds[1:-1] << 5) + kinds[2:]
            owner = np.repeat(np.arange(rows), np.diff(offsets))
            whole = owner[:-2] == owner[2:]
            cell = owner[:-2] * _TRIPLES + (triple * 40503 >> 4) % _TRIPLES
            counts[:, :_TRIPLES] = np.bincount(cell[whole], minlength=rows * _TRIPLES).reshape(rows, -1)
            starts, ends, text = tb.spans(~tb.WHITE_SPACE[data], offsets)
            words = tb.hash_spans(data, starts, ends)
            again = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
            counts[:, _TRIPLES] = 10 * np.bincount(text[1:][again], minlength=rows)
        counts[:, _TRIPLES + 1] = np.diff(offsets) < 3
        blocks.append(np.sqrt(counts))
    return np.concatenate(blocks)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Neighbours:
    """Labelled latent vectors. Its size is bounded by the number of labelled texts it was fit on."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    good: np.ndarray
    nearest: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """The share of good neighbours' votes for each text, from 0 to 1; 0.5 if no labelled text is like it."""
        if not len(self.good):
            return np.full(len(texts), 0.5)
        latent = _unit(describe(texts) * self.weights) @ self.axes
        unknown = np.linalg.norm(latent, axis=1) < _KNOWN
        latent = _unit(latent).astype(np.float32)
        out = [np.zeros(0)]
        for first in range(0, len(latent), _BLOCK):
            alike = latent[first : first + _BLOCK] @ self.vectors.T
            k = min(self.nearest, alike.shape[1])
            near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(alike, near, axis=1), 1e-6).astype(np.float64) ** 8
            out.append((votes * self.good[near]).sum(axis=1) / votes.sum(axis=1))
        return np.where(unknown, 0.5, np.concatenate(out))


def fit_neighbours(texts: list[str | None], good: list[int], dimensions: int = 48, nearest: int = 15) -> Neighbours:
    """Latent vectors of the labelled texts, whatever their order: ties between neighbours go by text."""
    pairs = sorted((text or "", label) for text, label in zip(texts, good))
    texts, good = [text for text, _ in pairs], [label for _, label in pairs]
    counts = describe(pa.array(texts, pa.string()))
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    rows = _unit(counts * weights)
    values, axes = np.linalg.eigh(rows.T.astype(np.float64) @ rows)
    axes = axes[:, np.argsort(-values)[:dimensions]].astype(np.float32)
    return Neighbours(weights, axes, _unit(rows @ axes).astype(np.float32), np.array(good, dtype=np.float64), nearest)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = 2000, label_col: str = "quality") -> DataFrame:
    """(text, good) of at most ``per_label`` documents of either label, chosen by a hash of doc_id.

    Equal numbers keep the rarer label from being outvoted. NULL labels and ids are left out.
    """
    known = labels.select("doc_id", F.col(label_col).alias("good")).where("good in (0, 1)").distinct()
    some = [known.where(F.col("good") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), "doc_id").select("text", "good")


def quality_score(text: Column, model: Neighbours) -> Column:
    """The score of each whole text: 0 to 1, higher when its neighbours are good."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text)
