"""Finding and removing passages of test items in documents with a suffix automaton of the items."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from invlint.llm import textbytes as tb
from invlint.sources.store import cut_lineage

#: Keeps digits, a-z and all non-ASCII bytes, lower-cases A-Z and blanks the rest.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_IN_WORD = np.frombuffer(_NORMAL, np.uint8) != 32

_RESULT = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<first:int,end:int>>>"
_SPAN_ARROW = pa.struct([("first", pa.int32()), ("end", pa.int32())])
_RESULT_ARROW = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(_SPAN_ARROW))]
)


def words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.encode().translate(_NORMAL).split() if text else []


class ItemAutomaton:
    """A generalised suffix automaton over the words of test items.

    While a document's words stream through it, it knows the longest run ending at the current
    word that occurs in some item. Any run of ``window`` words found in an item is a hit; an item
    with fewer words must occur whole.
    """

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = 10):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.step: dict[tuple[int, int], int] = {}
        self.length, self.link, arrows = [0], [-1], [[]]
        self.found: dict[int, dict[int, set]] = {}
        texts = []
        for name, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            if ids:
                texts.append((name, ids))
                state = 0
                for word in ids:
                    state = self._extend(state, word, arrows)
        self.least = min((min(window, len(ids)) for _, ids in texts), default=window)
        for name, ids in texts:
            size = min(window, len(ids))
            state = length = 0
            for word in ids:
                state, length = self._follow(state, length, word)
                if length >= size:
                    at = self._holder(state, size)
                    self.found.setdefault(at, {}).setdefault(size, set()).add(name)
        # Whether a state or one it links to, hence a shorter run, ends a hit.
        order = sorted(range(len(self.length)), key=self.length.__getitem__)
        self.ends_hit = [False] * len(order)
        for state in order:
            self.ends_hit[state] = state in self.found or (state > 0 and self.ends_hit[self.link[state]])

    def _extend(self, last: int, word: int, arrows: list[list[int]]) -> int:
        """Add one word after the state ``last`` and return the new last state."""
        step, length, link = self.step, self.length, self.link

        def split(state: int, target: int) -> int:
            copy = len(length)
            length.append(length[state] + 1)
            link.append(link[target])
            arrows.append(list(arrows[target]))
            for w in arrows[target]:
                step[copy, w] = step[target, w]
            while state != -1 and step.get((state, word)) == target:
                step[state, word] = copy
                state = link[state]
            link[target] = copy
            return copy

        target = step.get((last, word))
        if target is not None:
            return target if length[target] == length[last] + 1 else split(last, target)
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        arrows.append([])
        state = last
        while state != -1 and (state, word) not in step:
            step[state, word] = new
            arrows[state].append(word)
            state = link[state]
        if state != -1:
            target = step[state, word]
            link[new] = target if length[target] == length[state] + 1 else split(state, target)
        return new

    def _follow(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The longest matching run after one more word."""
        while (nxt := self.step.get((state, word))) is None:
            if state == 0:
                return 0, 0
            state = self.link[state]
            length = self.length[state]
        return nxt, length + 1

    def _holder(self, state: int, size: int) -> int:
        """The state that stands for the last ``size`` words of ``state``'s run."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def scan(self, text: str | None) -> tuple[int, list[list[int]], set]:
        """(number of words, word ranges inside hits, names of the items hit)."""
        found = words(text)
        n = len(found)
        spans: list[list[int]] = []
        names: set = set()
        if n < self.least:
            return n, spans, names
        ids = np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.int32, n)
        gaps = np.concatenate([[-1], np.flatnonzero(ids == 0), [n]])
        for k in np.flatnonzero(np.diff(gaps) > self.least):  # no other stretch can hold a hit
            begin, end = int(gaps[k]) + 1, int(gaps[k + 1])
            state = length = 0
            for at, word in enumerate(ids[begin:end].tolist(), begin + 1):
                state, length = self._follow(state, length, word)
                if length < self.least or not self.ends_hit[state]:
                    continue
                up, widest = state, 0
                while up > 0:
                    for size, owners in self.found.get(up, {}).items():
                        if size <= length:
                            names |= owners
                            widest = max(widest, size)
                    up = self.link[up]
                if widest:
                    first = at - widest
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append([first, at])
        return n, spans, names


def _without(text: str, spans: list[dict]) -> str:
    """The text without the words in ``spans``; what stands around them stays."""
    data = text.encode()
    starts, ends, _ = tb.spans(_IN_WORD[np.frombuffer(data, np.uint8)], np.array([0, len(data)]))
    kept, at = [], 0
    for span in spans:
        kept.append(data[at : starts[span["first"]]])
        at = ends[span["end"] - 1]
    return b"".join([*kept, data[at:]]).decode()


def _parts(window: int, part_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts items into parts that share ``window - 1`` words, so that each window lies in one part."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, text in zip(*(column.to_pylist() for column in batch.columns)):
                found = words(text)
                for at in range(0, max(len(found) - window + 1, min(len(found), 1)), part_words):
                    part = found[at : at + part_words + window - 1]
                    rows.append({"id": name, "text": b" ".join(part).decode(), "n": len(part)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("id", pa.string()), ("text", pa.string()), ("n", pa.int64())]))

    return cut


def item_blocks(items: DataFrame, id_col: str, text_col: str, window: int, block_words: int) -> Iterator[tuple]:
    """All items as blocks of about ``block_words`` words: tuples of (id, text), one block at a time.

    Long items are cut into parts, so neither a large test set nor a long item makes a block larger.
    """
    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    part_words = max(1, block_words // 10)
    parts = cut_lineage(items.sparkSession, rows.mapInArrow(_parts(window, part_words), "id string, text string, n bigint").distinct())
    blocks = -(-(parts.agg(F.sum("n")).first()[0] or 0) // block_words) or 1
    for k in range(blocks):
        block = parts.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k)
        yield tuple((row.id, row.text) for row in block.toLocalIterator())


@lru_cache(maxsize=1)
def _automaton(block: tuple, window: int) -> ItemAutomaton:
    """A worker process keeps the automaton of the block that it works on, and no other."""
    return ItemAutomaton(block, window)


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([first, end])
    return out


def _scanner(block: tuple, window: int):
    """A function of (text, result of earlier blocks) that adds one block's hits."""

    @F.arrow_udf(_RESULT)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        automaton, out = _automaton(block, window), []
        for text, earlier in zip(texts.to_pylist(), before.to_pylist()):
            n, spans, names = automaton.scan(text)
            if earlier and earlier["spans"]:
                spans = _merged(spans + [[s["first"], s["end"]] for s in earlier["spans"]])
                names |= set(earlier["items"])
            hits = [{"first": a, "end": b} for a, b in spans]
            listed = sorted(names, key=lambda name: (name is None, name))
            out.append({"n_words": n, "n_hit": sum(b - a for a, b in spans), "items": listed, "spans": hits})
        return pa.array(out, _RESULT_ARROW)

    return scan.asNondeterministic()


@F.arrow_udf(StringType())
def _cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), hits.field("spans").to_pylist())
    return pa.array([_without(text, spans) if spans else text for text, spans in pairs], pa.string())


def _free_name(docs: DataFrame, name: str) -> str:
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = "_" + name
    return name


def _scan(docs: DataFrame, blocks: Iterable[tuple], result_col: str, text_col: str, window: int) -> DataFrame:
    """``docs`` with their hits in all blocks; between two blocks the hits so far are stored."""
    found = None
    for block in blocks:
        if found is not None:
            docs = cut_lineage(docs.sparkSession, docs)
        found = F.lit(None).cast(_RESULT) if found is None else F.col(result_col)
        docs = docs.withColumn(result_col, _scanner(block, window)(F.col(text_col), found))
    return docs


def find_items(
    docs: DataFrame,
    items: DataFrame,
    result_col: str = "hits",
    window: int = 10,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_words: int = 100_000,
) -> DataFrame:
    """``docs`` with a struct of what they share with the items.

    ``n_words`` of the document, ``n_hit`` of them inside hits, the ``items`` hit (their ids as
    sorted strings) and the word ranges as ``spans``. A hit is ``window`` consecutive item words,
    or a whole shorter item. NULL and empty texts, on either side, hit nothing. Items of one id
    count as one; those without an id count as one too, listed last as NULL. ValueError if
    ``docs`` has a column ``result_col``.
    """
    if _free_name(docs, result_col.lower()) != result_col.lower():
        raise ValueError(f"the documents have a column {result_col}; choose another result_col")
    return _scan(docs, item_blocks(items, item_id, item_text, window, block_words), result_col, text_col, window)


def remove_items(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_words: int = 100_000,
) -> DataFrame:
    """``docs`` with every passage of an item cut out of its text.

    A document goes as a whole if more than ``max_coverage`` of its words are such passages, of all
    items together. Cutting may bring words together that form a new passage, so documents that
    were cut are searched again until none is left. Other documents, NULL and empty texts
    included, stay as they are.
    """
    spark, columns = docs.sparkSession, docs.columns
    hits, total, removed = (_free_name(docs, name) for name in ("_hits", "_total", "_removed"))
    left = docs.withColumn(total, F.lit(None).cast("long")).withColumn(removed, F.lit(0).cast("long"))
    clean = None
    while clean is None or not left.isEmpty():
        found = _scan(left, item_blocks(items, item_id, item_text, window, block_words), hits, text_col, window)
        found = cut_lineage(spark, found)
        done = found.where(F.col(hits)["n_hit"] == 0).select(*columns)
        clean = done if clean is None else clean.union(done)
        cut = found.where(F.col(hits)["n_hit"] > 0)
        cut = cut.withColumn(total, F.coalesce(total, F.col(hits)["n_words"])).withColumn(removed, F.col(removed) + F.col(hits)["n_hit"])
        cut = cut.where(F.col(removed) <= F.lit(max_coverage) * F.col(total))
        left = cut.withColumn(text_col, _cut(F.col(text_col), F.col(hits))).drop(hits)
    return clean
