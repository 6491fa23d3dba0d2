"""Whole Arrow batches of texts cut into words and hashed with numpy.

Spark hands a task its rows as Arrow batches. Working on a batch's bytes at
once, not on one text at a time, keeps the per-word cost near that of native
code. Texts are never cut short: a batch is processed in slices of whole rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Slices hold about this many bytes of text, or one longer text.
SLICE_BYTES = 1 << 20

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

# ASCII other than letters and digits stands between words.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# ASCII letters to lower case; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_rng = np.random.default_rng(0x5EED)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = int(_rng.integers(2**40, 2**62)) * 2 + 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_POSITION_VALUES = _rng.integers(2**40, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _BASE_INVERSE)}


@dataclass
class TextSlice:
    """Consecutive rows of a batch: ``data[offsets[i]:offsets[i + 1]]`` is the text of row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice in order: their row within the slice, byte span and 64-bit hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The UTF-8 bytes of a string column in slices of whole rows; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    count = len(texts)
    if not count:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + count + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < count:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, count)
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_table(base: int, length: int) -> np.ndarray:
    if len(_powers[base]) < length:
        table = np.full(max(length, 2 * len(_powers[base]), SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:length]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes hash alike wherever they stand."""
    values = _BYTE_VALUES[LOWER] if lower else _BYTE_VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power_table(_BASE_INVERSE, len(data) + 1)[start])


def spans(piece: TextSlice, separator: np.ndarray = WHITESPACE, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of each run of bytes that are not separators; runs also end at ``cuts``."""
    inside = np.zeros(len(piece.data) + 2, bool)
    inside[1:-1] = ~separator[piece.data]
    edge = np.zeros(len(piece.data) + 1, bool)
    edge[piece.offsets] = True
    if cuts is not None:
        edge[cuts] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return np.searchsorted(piece.offsets, start, "right") - 1, start, end


def hashed_words(piece: TextSlice, separator: np.ndarray = WHITESPACE, lower: bool = True) -> Words:
    """Words between separator bytes with their hashes, A-Z taken as a-z unless ``lower`` is off."""
    row, start, end = spans(piece, separator)
    return Words(row, start, end, hash_spans(piece.data, start, end, lower))


def combine(hashes: np.ndarray, positions: list[int]) -> np.ndarray:
    """Hash of the words at ``positions`` relative to each place where the last position exists."""
    places = max(0, len(hashes) - positions[-1])
    total = np.zeros(places, np.uint64)
    for k, position in enumerate(positions):
        total += hashes[position : position + places] * _POSITION_VALUES[k]
    return mix(total)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every ``size``-word shingle; a text with fewer words is one shingle of them all."""
    hashes = combine(words.hash, list(range(size)))
    places = len(hashes)
    whole = words.row[:places] == words.row[len(words.row) - places :] if places else np.zeros(0, bool)
    row, found = words.row[:places][whole], hashes[whole]
    if len(words.row):
        rows, first, count = np.unique(words.row, return_index=True, return_counts=True)
        short = count < size
        total = count[short].astype(np.uint64)
        for k in range(size - 1):
            has = count[short] > k
            total[has] += words.hash[first[short][has] + k] * _POSITION_VALUES[k + 32]
        row, found = np.concatenate([row, rows[short]]), np.concatenate([found, mix(total)])
    return row, found
