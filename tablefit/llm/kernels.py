"""Vectorised text helpers that work on the raw UTF-8 bytes of an Arrow string column.

All functions take whole columns or blocks of rows and do their work in numpy,
so a task spends a few nanoseconds a byte and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; bounds the arrays below to a few tens of megabytes.
BLOCK_BYTES = 1 << 20

WHITE_SPACE = (0x20, *range(0x09, 0x0E))

_ODD = np.uint64(0x9E3779B97F4A7C15)
_POSITIONS = 4096


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_class(members: str | bytes | tuple[int, ...], inverse: bool = False) -> np.ndarray:
    """A 256-entry membership table of bytes."""
    table = np.zeros(256, bool)
    table[list(members.encode() if isinstance(members, str) else members)] = True
    return ~table if inverse else table


WORD_BYTES = byte_class(WHITE_SPACE, inverse=True)
UPPER = byte_class(tuple(range(0x41, 0x5B)))

LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[UPPER] += 32

_BYTE_CODES = _mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
_POWERS = np.cumprod(np.full(_POSITIONS, _ODD, np.uint64), dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in one array, and the row bounds in it (nulls are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``text_bytes`` in runs of rows of about ``limit`` bytes; a longer row is a run of its own."""
    data, bounds = text_bytes(column)
    at, rows = 0, len(bounds) - 1
    while at < rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run of ``inside`` bytes, and each row's bounds among the runs."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    mask = inside[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = mask[1:] != mask[:-1]
    cut[bounds] = True
    edges = np.flatnonzero(cut)
    runs = mask[edges[:-1]]
    starts = edges[:-1][runs]
    return starts, edges[1:][runs], np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; equal bytes give equal hashes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum()), dtype=np.int64) - np.repeat(first, lengths)
    codes = _BYTE_CODES[data[np.repeat(starts, lengths) + place]]
    codes *= _POWERS[place & (_POSITIONS - 1)]
    return _mixed(np.add.reduceat(codes, first) + lengths.astype(np.uint64))


def run_hashes(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` consecutive words of a row, and each row's bounds among them.

    A row with fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    out = np.zeros(int(out_bounds[-1]), np.uint64)
    long = counts >= length
    if long.any():
        every = np.zeros(len(words) - length + 1, np.uint64)
        for k in range(length):
            every = every * _ODD + words[k : k + len(every)]
        starts = np.repeat(bounds[:-1][long] - out_bounds[:-1][long], runs[long])
        slots = np.flatnonzero(np.repeat(long, runs))
        out[slots] = _mixed(every[slots + starts] + np.uint64(length))
    for row in np.flatnonzero((counts > 0) & ~long):
        value = np.uint64(0)
        with np.errstate(over="ignore"):
            for word in words[bounds[row] : bounds[row + 1]]:
                value = value * _ODD + word
        out[out_bounds[row]] = _mixed(np.array([value + np.uint64(counts[row])], np.uint64))[0]
    return out, out_bounds


def distinct_shingles(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``length``-word shingles, with A-Z in lower case."""
    for data, bounds in blocks(column):
        data = LOWERED[data]
        starts, ends, rows = word_spans(data, bounds)
        runs, run_bounds = run_hashes(span_hashes(data, starts, ends), rows, length)
        for at, to in zip(run_bounds[:-1], run_bounds[1:]):
            yield np.unique(runs[at:to])


def sums_by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each row's bounds."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
