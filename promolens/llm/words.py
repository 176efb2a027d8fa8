"""Hashes of words and word windows, computed for a whole Arrow column at once.

Text stays in the UTF-8 buffer Arrow delivers; numpy marks where words begin
and hashes all of them together, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Odd multipliers: a power of one can be undone by the power of its inverse modulo 2^64.
_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD6E8FEB86659FD93
_TABLES: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept between calls."""
    have = _TABLES.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _TABLES[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def byte_codes(separators: bytes = WHITE_SPACE, fold_case: bool = False) -> np.ndarray:
    """A random-looking code per byte, 0 for separators; `fold_case` gives A-Z the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_STEP)) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each row's text starts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(bounds, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, max_bytes: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows of at most `max_bytes` of text each; a longer text stands alone."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), rows)
        yield start, stop
        start = stop


@dataclass
class Words:
    """Hashes of the words of several texts, one after another; text i owns first[i]:first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each run of `size` words within one text begins, and its hash."""
        n = len(self.hashes)
        if n < size:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        ends = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(n) + size <= ends)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * _powers(_WORD_STEP, n), out=sums[1:])
        return at, mix((sums[at + size] - sums[at]) * _powers(_inverse(_WORD_STEP), n)[at])


def hash_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> Words:
    """Hash every word of the texts in `data`; a text's bounds are in `offsets`."""
    offsets = offsets - offsets[0]
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    values = codes[data]
    solid = values != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = solid[heads]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), first)
    values *= _powers(_BYTE_STEP, len(data))
    sums = np.add.reduceat(values, starts)
    return Words(mix(sums * _powers(_inverse(_BYTE_STEP), len(data))[starts]), first)
