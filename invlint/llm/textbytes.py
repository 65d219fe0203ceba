"""Vectorised work on the UTF-8 bytes of many texts at once, for Arrow functions in Spark tasks.

An Arrow string column is one byte buffer plus offsets. The helpers here find words or lines in
that buffer and hash them with numpy, so no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes worked on at once; a longer text is a slice of its own, hashed in pieces of this size.
SLICE_BYTES = 1 << 20

_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def byte_set(members: str | bytes) -> np.ndarray:
    """A lookup table that is True for the given single-byte characters."""
    table = np.zeros(256, dtype=bool)
    table[list(members.encode() if isinstance(members, str) else members)] = True
    return table


#: Space and the control characters tab to carriage return.
WHITE_SPACE = byte_set(b" \t\n\v\f\r")
#: Bytes that continue a multi-byte character, so that the others count code points.
CONTINUATION = (np.arange(256) & 0xC0) == 0x80
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def whole(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its offsets, from 0. A null reads as ''."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts: (first row, end row, bytes, offsets).

    A run has at most ``size`` bytes, unless it is one longer text. ``offsets`` has one entry more than
    there are rows and starts at 0. A null reads as ''.
    """
    data, offsets = whole(texts)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of True that stay within one text: their starts, their ends, their text."""
    change = np.empty(len(inside) + 1, dtype=bool)
    change[0] = change[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    kept = inside[starts] if len(starts) else np.zeros(0, bool)
    starts, ends = starts[kept], ends[kept]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of ``base`` modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        _powers[base] = known if n <= 4 * SLICE_BYTES else _powers.get(base, known[: SLICE_BYTES + 1])
    return known[:n]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and do not overlap.

    ``fold`` maps bytes first, for example to lower case. Each hash is a polynomial of the
    span's bytes, read off running sums, so the cost does not depend on how many spans there are.
    """
    values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        end = max(int(np.searchsorted(ends, low + SLICE_BYTES, "right")), first + 1)
        block = data[low : ends[end - 1]]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(values[block] * powers(_BASE, len(block)), out=sums[1:])
        at, to = starts[first:end] - low, ends[first:end] - low
        out[first:end] = (sums[to] - sums[at]) * powers(_BASE_INVERSE, len(block) + 1)[at]
        first = end
    return mix(out + (ends - starts).astype(np.uint64))


def runs_per_text(texts_of: np.ndarray, n_texts: int) -> np.ndarray:
    """Where each text's entries begin in an array that is ordered by text; one entry more."""
    return np.searchsorted(texts_of, np.arange(n_texts + 1))


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``bounds``."""
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
