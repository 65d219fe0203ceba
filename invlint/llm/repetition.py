"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invlint.llm import textbytes as tb

_NEWLINE = tb.byte_set("\n")
_SYMBOLS = tb.byte_set("#*$%&|<>")
#: Bytes measured at once. Its arrays take about 35 times as many.
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class Limits:
    """The largest share of a text's word characters that may lie inside repeated parts.

    ``ngrams`` maps a number of words to its limit and ``lines`` is the limit for repeated lines.
    ``symbols`` is the limit of symbol characters for each word. Lower n-gram limits (0.10 to
    0.15 are common for web text) cost about 1% of the documents that people labelled good and
    catch no more of the bad ones.
    """

    min_words: int = 10
    repeated_words: float = 0.20
    ngrams: tuple[tuple[int, float], ...] = ((5, 0.20), (7, 0.20), (10, 0.20))
    lines: float = 0.20
    symbols: float = 0.10


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs twice or more."""
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    found = np.zeros(len(keys), dtype=bool)
    if len(again):
        low = np.uint64(0xFFFF)
        seen = np.zeros(1 << 16, dtype=bool)
        seen[again & low] = True
        maybe = np.flatnonzero(seen[keys & low])
        at = np.minimum(np.searchsorted(again, keys[maybe]), len(again) - 1)
        found[maybe] = again[at] == keys[maybe]
    return found


def _covered(hits: np.ndarray, n: int) -> np.ndarray:
    """True for each of the n positions from every hit on."""
    edges = np.zeros(len(hits) + n + 1, dtype=np.int32)
    edges[: len(hits)] += hits
    edges[n : len(hits) + n] -= hits
    return np.cumsum(edges)[: len(hits)] > 0


def measure(texts: pa.Array, lengths: tuple[int, ...]) -> pa.StructArray:
    """Word, symbol and repetition counts of each text; see ``repetition``."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words"]
    names += [f"dup_{n}gram_chars" for n in lengths]
    parts: dict[str, list] = {name: [np.zeros(0, np.int64)] for name in names}
    for _, _, data, offsets in tb.slices(texts, _SLICE_BYTES):
        rows = len(offsets) - 1
        starts, ends, text = tb.spans(~tb.WHITE_SPACE[data], offsets)
        bounds = tb.runs_per_text(text, rows)
        points = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(~tb.CONTINUATION[data], out=points[1:])
        chars = points[ends] - points[starts]
        own = tb.mix(text.astype(np.uint64) + np.uint64(1))
        out = {"n_words": np.diff(bounds), "word_chars": tb.totals(chars, bounds)}
        out["n_symbols"] = tb.totals(_SYMBOLS[data], offsets)

        line_from, line_to, line_text = tb.spans(~_NEWLINE[data], offsets)
        word_sums = np.concatenate([[0], np.cumsum(chars)])
        first_word, end_word = np.searchsorted(starts, line_from), np.searchsorted(starts, line_to)
        full = end_word > first_word
        line_chars = (word_sums[end_word] - word_sums[first_word])[full]
        line_text = line_text[full]
        keys = tb.hash_spans(data, line_from, line_to)[full] ^ tb.mix(line_text.astype(np.uint64) + np.uint64(1))
        later = np.ones(len(keys), dtype=bool)
        later[np.unique(keys, return_index=True)[1]] = False
        line_bounds = tb.runs_per_text(line_text, rows)
        out["n_dup_lines"] = tb.totals(later, line_bounds)
        out["dup_line_chars"] = tb.totals(line_chars * later, line_bounds)

        words = tb.hash_spans(data, starts, ends)
        gram, size = words ^ own, 1
        for n in sorted({5, *lengths}):
            for k in range(size, n):  # roll on: each step adds the next word to every n-gram
                gram = gram[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[k:] if len(gram) else gram
            size = n
            whole = text[n - 1 :] == text[: len(gram)] if len(gram) else np.zeros(0, bool)
            hits = np.zeros(len(words), dtype=bool)
            at = np.flatnonzero(whole)
            hits[at] = _repeated(tb.mix(gram[at]))
            inside = _covered(hits, n)
            if n == 5:
                out["n_repeat_words"] = tb.totals(inside, bounds)
            if n in lengths:
                out[f"dup_{n}gram_chars"] = tb.totals(chars * inside, bounds)
        for name in names:
            parts[name].append(out[name])
    return pa.StructArray.from_arrays([pa.array(np.concatenate(parts[n]), pa.int64()) for n in names], names)


def repetition(text: Column, lengths: tuple[int, ...] = (5, 7, 10)) -> Column:
    """A struct of repetition counts for each text.

    Words are runs without white space. ``n_repeat_words`` counts words inside 5-word windows
    that occur twice or more in the text, ``dup_<n>gram_chars`` the characters of words inside
    repeated n-word windows, the first occurrence included. ``n_dup_lines`` and
    ``dup_line_chars`` count lines that hold a word and equal an earlier line of the text.
    NULL and texts without words give zeros.
    """
    fields = "n_words,word_chars,n_symbols,n_dup_lines,dup_line_chars,n_repeat_words".split(",")
    fields += [f"dup_{n}gram_chars" for n in lengths]
    schema = "struct<" + ",".join(f"{f}:bigint" for f in fields) + ">"

    @F.arrow_udf(schema)
    def counts(texts: pa.Array) -> pa.Array:
        return measure(texts, lengths)

    return counts.asNondeterministic()(text)  # so that a filter on the result runs it once


def verdict(counts: Column, limits: Limits = Limits()) -> tuple[Column, Column]:
    """(base_failed, kept) from a ``repetition`` struct that measured the limits' n-grams.

    ``base_failed``: fewer than ``min_words`` words, or more than ``repeated_words`` of them in
    repeated windows. ``kept``: not so, and every limit on repeated characters and on symbols holds.
    """
    n_words, chars = counts["n_words"], counts["word_chars"]
    failed = (n_words < limits.min_words) | (100 * counts["n_repeat_words"] > round(100 * limits.repeated_words) * n_words)
    within = (counts["dup_line_chars"] <= limits.lines * chars) & (counts["n_symbols"] <= limits.symbols * n_words)
    for n, most in limits.ngrams:
        within &= counts[f"dup_{n}gram_chars"] <= most * chars
    return failed, ~failed & within


def keep_varied(docs: DataFrame, limits: Limits = Limits(), text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with their columns unchanged.

    A NULL or empty text has too few words and goes. Repeated rows are judged alike.
    """
    name = "_counts"
    while name in docs.columns:
        name = "_" + name
    measured = docs.withColumn(name, repetition(F.col(text_col), tuple(n for n, _ in limits.ngrams)))
    return measured.where(verdict(F.col(name), limits)[1]).drop(name)
