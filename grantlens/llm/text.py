"""Whole columns of texts as one byte array, and words found and hashed in it with numpy.

Every word definition used by the operators treats bytes of 0x80 and above alike, so
words can be found in UTF-8 without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 512 << 10

_BYTES = np.arange(256, dtype=np.uint8)
#: A-Z to a-z; every other byte, those of multi-byte characters too, stays.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of a word once A-Z are lower-cased: digits, a-z and all beyond ASCII.
ALNUM = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
#: Bytes of a word that only white space ends.
NOT_SPACE = (_BYTES != 0x20) & ((_BYTES < 0x09) | (_BYTES > 0x0D))

_BASE = 0x9E3779B97F4A7C15 | 5
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def forget_powers() -> None:
    """Free the kept powers, which take 8 bytes for every byte of the largest block hashed so far."""
    _powers.clear()


class Texts(NamedTuple):
    """UTF-8 bytes of texts, one after another; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> Texts:
        """The texts of an Arrow column; null counts as empty."""
        array = array.cast(pa.large_binary())
        if array.null_count:
            array = array.fill_null(b"")
        _, offsets, data = array.buffers()
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        offsets = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(data[offsets[0]:offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def blocks(self, size: int = BLOCK_BYTES) -> Iterator[Texts]:
        """Consecutive groups of whole texts of about ``size`` bytes (a longer text stands alone)."""
        first = 0
        while first < len(self):
            last = max(first + 1, int(np.searchsorted(self.offsets, self.offsets[first] + size, "right")) - 1)
            offsets = self.offsets[first:last + 1]
            yield Texts(self.data[offsets[0]:offsets[-1]], offsets - offsets[0])
            first = last


class Words(NamedTuple):
    """Words of texts: byte ranges, and the range of words that each text has."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(texts: Texts, is_word: np.ndarray) -> Words:
    """Maximal runs of the bytes marked in ``is_word``; none crosses from one text to the next."""
    mask = is_word[texts.data]
    n = len(mask)
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = mask[:-1], mask[1:]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(mask & ~before)
    return Words(starts, np.flatnonzero(mask & ~after) + 1, np.searchsorted(starts, texts.offsets))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``hash_ranges`` takes the hash of any range of bytes or of hashes."""
    codes = _CODES[values] if values.dtype == np.uint8 else values
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes)), out=sums[1:])
    return sums


def hash_ranges(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ranges: equal values in equal order give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), pow(_BASE, -1, 1 << 64))[starts])


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    return hash_ranges(prefix_sums(data), words.starts, words.ends)


def combine(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One hash of the values that stand at the same position of each column, in their order."""
    columns = iter(columns)
    out = next(columns).copy()
    for column in columns:
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += column
    return mix(out)


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` consecutive values, by the position of the first."""
    n = max(0, len(hashes) - k + 1)
    return combine(hashes[j:j + n] for j in range(k))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Marks each value that is the smallest of some ``width`` consecutive ones; ties are all marked."""
    marked = np.zeros(len(values), bool)
    if len(values) >= width:
        least = sliding_min(values, width)
        for j in range(width):
            marked[j:j + len(least)] |= values[j:j + len(least)] == least
    return marked


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, given the range of values that each has."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def struct_array(**columns) -> pa.StructArray:
    """A struct column from numpy or Arrow columns of equal length."""
    arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()]
    return pa.StructArray.from_arrays(arrays, names=list(columns))


def repeated(values: np.ndarray) -> np.ndarray:
    """Marks the values that occur more than once."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(values), bool)
    return twice[np.minimum(np.searchsorted(twice, values), len(twice) - 1)] == values


def owners(first: np.ndarray) -> np.ndarray:
    """The text of each value, given the range of values that each text has."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
