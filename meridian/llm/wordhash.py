"""Vectorised word hashing over Arrow text columns.

Texts are read as UTF-8 bytes straight from the Arrow buffers. Words, and sets of word
n-grams, become 64-bit hashes without creating a Python string. Work goes through slices
of about a megabyte, so memory does not follow the batch or the corpus; a longer text is
a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
SPACES = ~_SPACE
# Words of ASCII letters, digits and everything beyond ASCII; punctuation separates.
PUNCTUATION = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_RANDOM = np.random.default_rng(20).integers(1, 1 << 63, 512, dtype=np.uint64) | np.uint64(1)
_BYTE = _RANDOM[:256]
_STEP = _RANDOM[256:]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Lower-cased words of consecutive texts: byte range, owning row and hash of each."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        end = min(max(end, first + 1), first + SLICE_ROWS, len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def words_of(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACES) -> Words:
    """Runs of ``word_bytes`` (white-space separated words unless told otherwise), with A-Z lower-cased."""
    data = _LOWER[data]
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    if len(data):
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edge = offsets[:-1][np.diff(offsets) > 0]
        opens[edge] = inside[edge]  # a word never runs on into the next text
        edge = offsets[1:][np.diff(offsets) > 0] - 1
        closes[edge] = inside[edge]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, start, end, none, none.astype(np.uint64))
    lengths = end - start
    begin = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(begin, lengths)
    power = np.cumprod(np.full(int(lengths.max()), _STEP[0]), dtype=np.uint64)
    hashes = mix(np.add.reduceat(_BYTE[data[inside]] * power[place], begin) + lengths.astype(np.uint64))
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(data, offsets, start, end, row, hashes)


def gram_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, first word) of every run of ``size`` words; a shorter text is one run of all its words."""
    n = len(words.hash)
    row = np.concatenate([words.row, np.full(size, -1)])
    hashes = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    total, length = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    for k in range(size):
        same = row[k : k + n] == words.row
        total += np.where(same, hashes[k : k + n], np.uint64(0)) * _STEP[k + 1]
        length += same
    first = np.ones(n, bool)
    first[1:] = words.row[1:] != words.row[:-1]
    keep = np.flatnonzero((length == size) | first)
    return words.row[keep], mix(total[keep] + length[keep]), keep


@dataclass
class GramSets:
    """Distinct n-gram hashes of each row, ascending within the row."""

    rows: int
    row: np.ndarray
    gram: np.ndarray
    size: np.ndarray


def gram_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> GramSets:
    """Each row's set of word n-grams as 52-bit hashes."""
    row, hashes, _ = gram_hashes(words_of(data, offsets), size)
    packed = np.sort((row.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])] if len(packed) else packed
    row = (packed >> np.uint64(52)).astype(np.int64)
    rows = len(offsets) - 1
    return GramSets(rows, row, packed & np.uint64((1 << 52) - 1), np.bincount(row, minlength=rows))


def segment_sums(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Sum, modulo 2^64, of each row's consecutive values."""
    out = np.zeros(rows, np.uint64)
    if len(values):
        begin = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
        out[row[begin]] = np.add.reduceat(values, begin)
    return out
