"""Array helpers for tasks that read whole texts as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Units (bytes or words) hashed at a time; keeps every temporary array within the processor's cache.
BLOCK = 1 << 18

_ODD_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers: dict[str, np.ndarray] = {}


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as UTF-8 bytes one after another, and each text's offset in them. A null text is empty."""
    column = texts.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


#: Text bytes that a task works on at a time. Its arrays take up to 40 times as much.
SLICE_BYTES = 4 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", rows: int = 1 << 62, size: int = SLICE_BYTES,
                text: Callable[[pa.RecordBatch], pa.Array] | None = None) -> Iterator[pa.RecordBatch]:
    """All rows in order, in slices of at most `rows` rows and `size` bytes of text; a longer text has a slice of its own.

    `text` gets the texts from a batch if they are no column of it.
    """
    for batch in batches:
        texts = text(batch) if text else batch.column(column)
        ends = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)), dtype=np.int64)
        at = 0
        while at < len(batch):
            done = ends[at - 1] if at else 0
            to = min(max(at + 1, int(np.searchsorted(ends, done + size, "right"))), at + rows)
            yield batch.slice(at, to - at)
            at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _power(inverse: bool, n: int) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse, modulo 2**64."""
    name = "inverse" if inverse else "base"
    if len(_powers.get(name, ())) < n:
        base = np.uint64(pow(int(_ODD_BASE), -1, 1 << 64)) if inverse else _ODD_BASE
        steps = np.full(max(n, BLOCK + 4096), base, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


class RangeHash:
    """64-bit hashes of any range of a code sequence, from one pass over it."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes * _power(False, n), out=self._sums[1:])
        self._back = _power(True, n + 1)

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all ranges of this length."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._back[:n])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts] + (ends - starts).astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every range, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (bytes between space, tab, line feed, vertical tab, form feed and carriage return) of texts.

    Returns 64-bit hashes, start and end bytes of all words, and each text's offset among the words.
    """
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    bounds = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[bounds] = inside[bounds]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[bounds[1:] - 1] = inside[bounds[1:] - 1]
    ends = np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, "right")))
        base = starts[at]
        part = RangeHash(BYTE_CODES[data[base:ends[to - 1]]])
        hashes[at:to] = part.ranges(starts[at:to] - base, ends[at:to] - base)
        at = to
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; all other bytes as they are."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
