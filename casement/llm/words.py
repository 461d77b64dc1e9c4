"""Vectorised word and n-gram hashes of Arrow text columns.

A word is a run of bytes other than space and the controls 0x09 to 0x0D.  The
functions work on the UTF-8 bytes of many texts at once and cut their scratch
arrays into slices, so memory follows the slice size and not the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NEW_LINE = np.arange(256) == 0x0A


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    z = values + np.uint64((salt * _BASE + 0x632BE59BD9B4E019) & _MASK)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 7)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up = np.full(size, _BASE, dtype=np.uint64)
            self.down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
            self.up[0] = self.down[0] = 1
            self.up, self.down = np.cumprod(self.up), np.cumprod(self.down)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class TextBlock:
    """Consecutive rows of a column: their bytes and where each row begins.

    ``bounds`` has one entry more than there are rows; a null row is empty.
    """

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int, max_rows: int = 60_000) -> Iterator[TextBlock]:
    """Cut a text column into blocks of whole rows with about ``block_bytes`` bytes (one row at least)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column), row + max_rows)
        bounds = offsets[row : end + 1]
        yield TextBlock(row, data[bounds[0] : bounds[-1]], bounds - bounds[0])
        row = end


@dataclass
class Words:
    """Words of a block in order: byte range, row within the block and hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def words_of(block: TextBlock, fold_case: bool, breaks: np.ndarray = WHITE_SPACE) -> Words:
    """Find and hash the words of a block; ``fold_case`` treats A-Z as a-z.

    ``breaks`` says which byte values separate words; with ``NEW_LINE`` the words
    are the lines that are not empty.
    """
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    starts, ends, hashes = [], [], []
    data, at = block.data, 0
    row_starts = block.bounds[:-1]
    while at < len(data):
        stop = min(at + SLICE_BYTES, len(data))
        while stop < len(data) and not breaks[data[stop]]:  # a slice ends between words
            ahead = np.flatnonzero(breaks[data[stop : stop + SLICE_BYTES]])
            stop = stop + int(ahead[0]) if len(ahead) else min(stop + SLICE_BYTES, len(data))
        part = data[at:stop]
        inside = ~breaks[part]
        fresh = np.ones(len(part) + 1, dtype=bool)  # a word can't go on from the byte before
        fresh[1:-1] = ~inside[:-1]
        here = row_starts[np.searchsorted(row_starts, at) : np.searchsorted(row_starts, stop)] - at
        fresh[here] = True
        begin = np.flatnonzero(inside & fresh[:-1])
        last = fresh[1:].copy()
        last[:-1] |= ~inside[1:]
        finish = np.flatnonzero(inside & last) + 1
        up, down = _POWERS.upto(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * up[:-1], out=sums[1:])
        starts.append(begin + at)
        ends.append(finish + at)
        hashes.append(mix((sums[finish] - sums[begin]) * down[begin], 1))
        at = stop
    if not starts:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    start = np.concatenate(starts)
    return Words(start, np.concatenate(ends), np.searchsorted(block.bounds, start, side="right") - 1, np.concatenate(hashes))


def window_hashes(words: Words, rows: int, width: int, whole_if_shorter: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words within a row.

    Returns the index of each window's first word, its row and its hash.  With
    ``whole_if_shorter`` a row with fewer words gives its whole sequence as one
    window; a row without words gives none.
    """
    n = len(words.hash)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64), 3) | np.uint64(1)
    first = np.arange(max(0, n - width + 1))
    first = first[words.row[first] == words.row[first + width - 1]] if len(first) else first
    total = np.zeros(len(first), dtype=np.uint64)
    for k in range(width):
        total += words.hash[first + k] * factors[k]
    row, hashed = words.row[first] if len(first) else first, mix(total, 2)
    if whole_if_shorter:
        count = np.bincount(words.row, minlength=rows)
        begin = np.concatenate(([0], np.cumsum(count)[:-1]))
        short = np.flatnonzero((count > 0) & (count < width))
        total = np.zeros(len(short), dtype=np.uint64)
        for k in range(width - 1):
            has = count[short] > k
            total[has] += words.hash[begin[short[has]] + k] * factors[k]
        first = np.concatenate((first, begin[short]))
        row = np.concatenate((row, short))
        hashed = np.concatenate((hashed, mix(total, 4) + count[short].astype(np.uint64)))
        order = np.argsort(row, kind="stable")
        first, row, hashed = first[order], row[order], hashed[order]
    return first, row, hashed
