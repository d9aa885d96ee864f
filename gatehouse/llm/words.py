"""Hashing the words of many texts at once with numpy.

Python string handling costs far more per word than hashing does.  These
helpers work on the UTF-8 buffer of an Arrow string column instead: words are
found by a byte table, and every word's 64-bit hash comes from prefix sums of a
polynomial over the buffer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that separate words: the ASCII white space.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that separate words: ASCII other than letters and digits.
PUNCTUATION = np.array([c < 0x80 and not chr(c).isalnum() for c in range(256)])

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]


class Words(NamedTuple):
    """Words of consecutive rows: row ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        size = max(n, CHUNK_BYTES + 1)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        _POWERS[base] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS[base][:n]


def rolling(values: np.ndarray, width: int, base: int = 0xD1342543DE82EF95) -> np.ndarray:
    """Karp-Rabin hash of every ``width`` consecutive values."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    n = len(values) - width + 1
    return mix((sums[width:] - sums[:-width]) * powers(pow(base, -1, 1 << 64), n))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n + 1 row offsets; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def row_groups(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split rows into runs of about ``size`` bytes; a longer text is a run of its own."""
    at = 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, end
        at = end


def _hash_rows(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, values: np.ndarray) -> Words:
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def hash_words(column, separators: np.ndarray = SPACE, ignore_case: bool = False) -> Words:
    """Hash of every word of every text of a string column, in order."""
    data, offsets = utf8(column)
    values, parts, bounds, before = _FOLDED if ignore_case else _BYTES, [], [np.zeros(1, np.int64)], 0
    for a, b in row_groups(offsets, CHUNK_BYTES):
        got = _hash_rows(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], separators, values)
        parts.append(got.hashes)
        bounds.append(got.bounds[1:] + before)
        before += len(got.hashes)
    return Words(np.concatenate(parts) if parts else np.empty(0, np.uint64), np.concatenate(bounds))


def hash_word_list(words: list[str], separators: np.ndarray = SPACE, ignore_case: bool = False) -> np.ndarray:
    """Hashes of single words, as :func:`hash_words` gives them."""
    return hash_words(pa.array(words, pa.string()), separators, ignore_case).hashes
