"""Words of whole Arrow batches as numpy arrays: boundaries, hashes and hashes of word windows.

A word is a run of bytes other than the space and the controls 0x09 to 0x0D.  Words and
windows have polynomial hashes modulo 2**64 built from running sums, so a window costs one
subtraction, and every value is scrambled before use.  Over a thousand items or more such
polynomials can be made to collide, so whole texts have a hash of another kind.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: A word of more bytes is hashed on its own: long periodic strings can defeat a polynomial modulo 2**64.
LONG_WORD = 256
#: Texts are worked on in slices of about this many bytes, which bounds the temporary arrays.
SLICE_BYTES = 1 << 20

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)


def scrambled(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


BYTE_CODES = scrambled(np.arange(1, 257, dtype=np.uint64))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended as needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            have = len(self.up)
            step, back = (np.uint64(pow(b, have, 1 << 64)) for b in (self.base, self.inverse))
            self.up = np.concatenate([self.up, self.up * step])
            self.down = np.concatenate([self.down, self.down * back])
        return self.up[:n], self.down[:n]


_BYTES = Powers(BYTE_BASE)
_WORDS = tuple(Powers(b) for b in WORD_BASES)


def running_sum(x: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, ... len(x) values modulo 2**64."""
    out = np.zeros(len(x) + 1, np.uint64)
    np.cumsum(x, out=out[1:])
    return out


@dataclass
class Words:
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # of each word in data
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, worked out about SLICE_BYTES at a time."""
        out, low = np.zeros(len(self.start), np.uint64), 0
        while low < len(out):
            begin = self.start[low]
            high = max(low + 1, int(np.searchsorted(self.end, begin + SLICE_BYTES, "right")))
            start, end = self.start[low:high] - begin, self.end[low:high] - begin
            if end[0] <= LONG_WORD or high > low + 1:
                data = self.data[begin : begin + end[-1]]
                up, down = _BYTES.upto(len(data) + 1)
                sums = running_sum(BYTE_CODES[data] * up[: len(data)])
                out[low:high] = scrambled((sums[end] - sums[start]) * down[start])
            low = high
        for i in np.flatnonzero(self.end - self.start > LONG_WORD):
            out[i] = xxhash.xxh64_intdigest(self.data[self.start[i] : self.end[i]].tobytes(), seed=1)
        return out

    def windows(self, hashes: np.ndarray, length: int, base: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(word at which it starts, hash) of every window of ``length`` words inside one text."""
        n = len(hashes)
        if n < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        up, down = _WORDS[base].upto(n + 1)
        sums = running_sum(hashes * up[:n])
        values = scrambled((sums[length:] - sums[: n - length + 1]) * down[: n - length + 1])
        inside = np.ones(n - length + 1, bool)
        for edge in range(1, length):  # windows that start in one text and end in a later one
            at = self.first[1:-1] - edge
            inside[at[(at >= 0) & (at < len(inside))]] = False
        at = np.flatnonzero(inside)
        return at, values[at]


_GAP = re.compile(rb"[ \t-\r]")


def word_lists(text: bytes, size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text in lists of about ``size`` bytes; no word is cut."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + size) if at + size < len(text) else None
        stop = gap.start() if gap else len(text)
        yield text[at:stop].split()
        at = stop


def sequence_hash(text: bytes) -> tuple[int, int]:
    """Two signed 64-bit halves of a hash of all words of a text in order."""
    whole = xxhash.xxh3_128()
    for words in word_lists(text):
        if words:
            whole.update(b" ".join(words) + b" ")
    return struct.unpack("<qq", whole.digest())


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    word = ~IS_SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = False, False
    start, end = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all values, offsets) of a string or binary column; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(first row, row after the last, words) over a column, about ``size`` bytes at a time."""
    data, offsets = bytes_of(column)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, stop, words_of(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[: len(values) - step], values[step:])
        have += step
    return values
