"""Word and shingle hashes of whole text columns, by array operations.

Texts arrive as Arrow columns inside tasks.  Words are runs of bytes between
separator bytes; all separators used here are ASCII, so cutting the UTF-8
bytes cuts between characters.  A word's 64-bit hash is a polynomial in its
bytes, taken from running sums over the column instead of a loop over words.
NULL texts count as empty.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte but digits and letters; upper case counts as lower case.
NON_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

#: Bytes hashed at once.
_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix, so that low and high bits are both usable."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@functools.cache
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@functools.cache
def _byte_values() -> np.ndarray:
    """A random 64-bit value per byte; A-Z share those of a-z."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and, per row, where its text begins (one more entry at the end)."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at.astype(np.int64) - at[0]


def _segments(data: np.ndarray, at: np.ndarray, is_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about _SEGMENT bytes that cut no word."""
    start = 0
    while start < len(data):
        end = min(start + _SEGMENT, len(data))
        while end < len(data) and is_word[data[end]] and is_word[data[end - 1]]:
            near = np.flatnonzero(~is_word[data[end : end + 4096]])
            step = int(near[0]) if len(near) else 4096
            border = np.searchsorted(at, end)
            end = min(end + step, int(at[border]) if border < len(at) else len(data), len(data))
            if border < len(at) and end == at[border]:
                break
        yield start, end
        start = end


class Words(NamedTuple):
    """The words of a column: row i has the entries bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    lengths: np.ndarray
    #: For each asked length, the hash of the word's first bytes; 0 if it has no more than those.
    prefixes: list[np.ndarray]


def hashed_words(column: pa.Array, separators: bytes = SPACES, prefixes: tuple[int, ...] = ()) -> Words:
    """Hashes and byte lengths of all words in order.  A-Z count as a-z."""
    data, at = text_bytes(column)
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inverse = pow(_BASE, -1, 1 << 64)
    starts, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    hashes = [[np.zeros(0, np.uint64)] for _ in (None, *prefixes)]
    for a, b in _segments(data, at, is_word):
        part = data[a:b]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = is_word[part]
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        borders = at[np.searchsorted(at, a, "right") : np.searchsorted(at, b)] - a
        first[borders] = inside[borders + 1]
        last[borders - 1] = inside[borders]
        size = max(_SEGMENT, 1 << int(len(part)).bit_length())
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_byte_values()[part] * _powers(_BASE, size)[: len(part)], out=sums[1:])
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        shift = _powers(inverse, size)[begin]
        hashes[0].append(mixed((sums[end] - sums[begin]) * shift))
        for i, n in enumerate(prefixes, 1):
            longer = end - begin > n
            cut = np.where(longer, begin + n, begin)
            hashes[i].append(np.where(longer, mixed((sums[cut] - sums[begin]) * shift + np.uint64(n)), np.uint64(0)))
        starts.append(begin + a)
        lengths.append(end - begin)
    joined = [np.concatenate(parts) for parts in hashes]
    return Words(joined[0], np.searchsorted(np.concatenate(starts), at), np.concatenate(lengths), joined[1:])


def shingled(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and the rows' bounds in them.

    A row with fewer words, but at least one, has its whole sequence as one
    shingle; a row without words has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    if not out_bounds[-1]:
        return np.zeros(0, np.uint64), out_bounds
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    begin = np.repeat(bounds[:-1] - out_bounds[:-1], runs) + np.arange(out_bounds[-1])
    short = np.repeat(np.where(counts < size, counts, size), runs)
    total = np.zeros(len(begin), np.uint64)
    for i in range(size):
        total = mixed(total + np.uint64(_BASE)) + np.where(i < short, padded[begin + i], np.uint64(i + 1))
    return mixed(total), out_bounds


def distinct_in_rows(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and the rows' bounds in them."""
    parts = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    counts = [len(part) for part in parts]
    return (np.concatenate(parts) if parts else values[:0]), np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in pieces whose texts hold about `most_bytes`, so that temporary arrays stay small."""
    _, at = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + most_bytes, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end
