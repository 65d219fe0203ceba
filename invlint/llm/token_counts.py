"""Counting tokens with a finite-state transducer compiled from a BPE vocabulary.

The last token of a text's encoding depends only on the last tokens of its shorter prefixes, and
no further back than the longest vocabulary entry. So a deterministic machine can read characters
and write, on each transition, by how much the token count changes. Its states are compiled when
a text first needs them.

No entry of the vocabulary continues past the start of a new word. A chunk that begins there
leads to the same states whatever came before: its state map is constant, and composing the maps
of all chunks is a running sum of their counts. Equal chunks are counted once.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How SentencePiece writes a space.
_SPACE = "▁"
_CHUNK = re.compile(" *[^ ]+| +")
#: Chunks and transitions that are remembered; beyond that they are compiled anew.
_MEMORY = 600_000


class TokenCounter:
    """The transducer of one SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [
            i
            for i in range(source.vocab_size())
            if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))
        ]
        entries = [source.id_to_piece(i).replace(_SPACE, " ") for i in plain]
        if any(" " in e.lstrip(" ") for e in entries):
            raise ValueError("a vocabulary entry runs on into the next word")
        self.score = {e: source.get_score(i) for e, i in zip(entries, plain)}
        self.alphabet = set("".join(entries))
        self.openings = {e[:k] for e in entries for k in range(1, len(e))}
        self.edges: dict[str, tuple[list, list] | None] = {}
        self.chunks: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        """Start with the initial state alone. A state maps a character to (next state, count)."""
        self.size = 0
        self.borders: dict[tuple, tuple] = {}
        self.initial: dict = {None: ("", (((), 0),))}
        self.states = {self.initial[None]: self.initial}

    def _edges(self, text: str) -> tuple[list, list] | None:
        """How the outermost parts of a vocabulary entry grow while BPE builds it.

        BPE joins the best scored neighbours until none can be joined. For each end of ``text``:
        every part that stood there and the score of the join that swallowed it, in order. None
        if BPE does not build the entry from these characters.
        """
        if text not in self.edges:
            parts, left, right = list(text), [], []
            while len(parts) > 1:
                scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
                best = max(scores)
                if best == -np.inf:
                    break
                k = scores.index(best)
                if k == 0:
                    left.append((parts[0], best))
                if k == len(scores) - 1:
                    right.append((parts[-1], best))
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            left.append((parts[0], -np.inf))
            right.append((parts[-1], -np.inf))
            self.edges[text] = (left, right) if len(parts) == 1 else None
        return self.edges[text]

    def _border(self, left: tuple, begun: str) -> tuple:
        """What of the parts at a token's end can still be joined with a next token.

        ``left`` has the parts and the scores of the joins that swallow them; ``begun`` is how
        the next token starts. Parts that no entry continues that way are blanked, which lets
        states that differ only in them be one.
        """
        key = (left, begun)
        if key not in self.borders:
            out: list = []
            for part, join in left:
                if part is not None and not (
                    part + begun in self.openings
                    or any(part + begun[:k] in self.score for k in range(1, len(begun) + 1))
                ):
                    part = None
                if part is None and out and out[-1][0] is None:
                    out.pop()
                out.append((part, join))
            self.borders[key] = () if out == [(None, -np.inf)] else tuple(out)
        return self.borders[key]

    def _stays(self, before: tuple, right: str) -> bool:
        """Whether ``right`` can be a token after one that ends in the parts ``before``.

        It can if no join across their border is better than the next join on either side of it.
        """
        edges = self._edges(right)
        if edges is None or not before:
            return edges is not None
        after = edges[0]
        i = j = 0
        while True:
            (a, join_a), (b, join_b) = before[i], after[j]
            across = None if a is None else self.score.get(a + b)
            if across is not None and across > join_a and across >= join_b:
                return False
            if join_a >= join_b:
                if join_a == -np.inf:
                    return True
                i += 1
            else:
                j += 1

    def _compile(self, state: dict, char: str) -> tuple[dict, int]:
        """The transition for ``char``.

        A state knows the latest characters that may open a longer entry and, for each place
        among them, the end of the token before it and the count up to there, relative to now.
        """
        tail, back = state[None]
        if char not in self.alphabet:
            found = (self.initial, len(char.encode()))  # spelled in bytes; nothing joins across it
        else:
            tail += char
            for size in range(len(tail), 0, -1):
                token = tail[-size:]
                if (size == 1 or token in self.score) and self._stays(back[size - 1][0], token):
                    break
            count = back[size - 1][1]
            added = count + (1 if token in self.score else len(token.encode()))
            while tail and tail not in self.openings:
                tail = tail[1:]
            size = len(tail)
            back = ((self._border(tuple(self._edges(token)[1]), ""), 0),) + tuple(
                (self._border(back[k][0], tail[size - k - 1 :]), back[k][1] - added)
                if back[k] and tail[size - k - 1 :] in self.openings
                else None
                for k in range(size)
            )
            found = (self.states.setdefault((tail, back), {None: (tail, back)}), added)
        state[char] = found
        self.size += 1
        return found

    def count_chunk(self, chunk: str) -> int:
        """Tokens of a text that starts with a space or follows a word boundary."""
        state, total = self.initial, 0
        for char in chunk:
            found = state.get(char)
            state, added = found if found else self._compile(state, char)
            total += added
        if self.size > _MEMORY:
            self._forget()
        return total

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text, without begin or end tokens; 0 for None and ''."""
        chunks, bounds = [], np.zeros(len(texts) + 1, dtype=np.int64)
        for k, text in enumerate(texts):
            if text:
                chunks += _CHUNK.findall(" " + text.replace(_SPACE, " "))
            bounds[k + 1] = len(chunks)
        known = self.chunks
        if len(known) > _MEMORY:
            known.clear()
        for chunk in set(chunks).difference(known):
            known[chunk] = self.count_chunk(chunk)
        running = np.zeros(len(chunks) + 1, dtype=np.int64)
        np.cumsum(np.fromiter(map(known.__getitem__, chunks), np.int64, len(chunks)), out=running[1:])
        return running[bounds[1:]] - running[bounds[:-1]]


@lru_cache(maxsize=1)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(text: Column, model_path: str) -> Column:
    """The number of tokens of each whole text under a SentencePiece BPE model.

    The model file is read where this is called and sent to the tasks. NULL and '' have none.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @F.arrow_udf("bigint")
    def counts(texts: pa.Array) -> pa.Array:
        counter, out = _counter(model), []
        for first in range(0, len(texts), 500):
            out.append(counter.count(texts.slice(first, 500).to_pylist()))
        return pa.array(np.concatenate(out) if out else [], pa.int64())

    return counts.asNondeterministic()(text)
