"""Words of many texts at once, as NumPy arrays.

Operators that look at every word of every text would spend their time in the
Python interpreter if they handled words one by one. Here a block of texts
stays one byte buffer: words are spans of it, found by comparing neighbouring
bytes, and are identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; the working arrays take about 40 times as much.
BLOCK_BYTES = 1 << 19

_ASCII_SPACE = (0x20, *range(0x09, 0x0E))


def byte_class(members) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


# Every byte of a multi-byte character is at least 0x80, so classes that hold
# all characters beyond ASCII can be decided byte by byte.
NOT_SPACE = ~byte_class(_ASCII_SPACE)
LETTERS_AND_DIGITS = byte_class([*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(0x80, 0x100)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers so that every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


# A value for each byte, the same for A-Z and a-z: words that differ only in
# the case of ASCII letters hash alike.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows with about ``limit`` bytes of text.

    Yields the first row of the run, its bytes, and where each text begins and
    the last one ends in them. A NULL is an empty text. A text longer than the
    limit forms a run of its own.
    """
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        yield row, data[ends[row] : ends[last]], ends[row : last + 1] - ends[row]
        row = last


class Words:
    """The words of a block of texts.

    ``first`` has the number of the first word of each text, and the total at
    its end; ``hashes`` identifies each word, ignoring the case of A-Z.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, members: np.ndarray):
        mask = members[data]
        begins, ends = mask.copy(), mask.copy()
        begins[1:] &= ~mask[:-1]
        ends[:-1] &= ~mask[1:]
        # Two texts meet without a separator: a word ends where its text ends.
        borders = offsets[(offsets > 0) & (offsets < len(data))]
        begins[borders] = mask[borders]
        ends[borders - 1] = mask[borders - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = self._hash(data[mask])

    def _hash(self, letters: np.ndarray) -> np.ndarray:
        if not len(letters):
            return np.zeros(0, dtype=np.uint64)
        sizes = self.ends - self.starts
        firsts = np.cumsum(sizes) - sizes
        place = np.arange(len(letters), dtype=np.int64) - np.repeat(firsts, sizes)
        powers = np.multiply.accumulate(np.full(int(sizes.max()), _BASE))
        return mix(np.add.reduceat(_BYTE_VALUES[letters] * powers[place], firsts))

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)


def words_of(text: str, members: np.ndarray) -> Words:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return Words(data, np.array([0, len(data)]), members)


def lists(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """A list column whose rows take ``sizes`` consecutive values each."""
    ends = np.zeros(len(sizes) + 1, dtype=np.int32)
    np.cumsum(sizes, out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), values if isinstance(values, pa.Array) else pa.array(values))
