"""The words of a whole Arrow batch of texts, found with numpy at once."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[list(WHITE_SPACE)] = False
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
HASH_BASE = np.uint64(0x100000001B3)
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """``data`` holds the texts' UTF-8 bytes; text i is ``data[texts[i]:texts[i + 1]]``.

    Word j is ``data[starts[j]:ends[j]]``; text i has the words ``first[i]`` up to
    ``first[i + 1]``.  ``word_bytes`` marks the bytes that words are made of.
    """

    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    word_bytes: np.ndarray = field(default_factory=lambda: NOT_SPACE)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.starts):
            return np.empty(0, dtype=np.uint64)
        inside = self.word_bytes[self.data]
        lengths = self.ends - self.starts
        begins = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
        powers = np.ones(int(lengths.max()), dtype=np.uint64)
        powers[1:] = HASH_BASE
        powers = np.cumprod(powers)
        values = (self.data[inside].astype(np.uint64) + np.uint64(1)) * powers[place]
        mixed = np.add.reduceat(values, begins) * HASH_FACTOR
        return mixed ^ (mixed >> np.uint64(29))

    def strings(self, lower: bool = False) -> pa.Array:
        """The words as an Arrow column of bytes, A-Z in lower case if asked for."""
        inside = self.data[self.word_bytes[self.data]]
        if lower:
            inside = LOWER_CASE[inside]
        ends = np.zeros(len(self.starts) + 1, dtype=np.int64)
        np.cumsum(self.ends - self.starts, out=ends[1:])
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.starts), [
            None, pa.py_buffer(ends), pa.py_buffer(inside)])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each begins; NULL is empty."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def split_words(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """The words of each text: by default what stands between blanks, tabs and line ends."""
    data, at = text_bytes(column)
    inside = word_bytes[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    # A word ends with its text, also where the next text begins with a word.
    filled = np.flatnonzero(np.diff(at))
    begin[at[filled]] = inside[at[filled]]
    end[at[filled + 1] - 1] = inside[at[filled + 1] - 1]
    starts = np.flatnonzero(begin)
    return Words(data, at, starts, np.flatnonzero(end) + 1, np.searchsorted(starts, at),
                 word_bytes)
