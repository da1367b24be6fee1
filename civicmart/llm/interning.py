"""The n-grams of many texts at once, each distinct one in one slot of an open-addressed table of numpy arrays."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(x)
    for x in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)
#: What is left of eight bytes if a string has only so many more.
_MASK = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Letters in lower case and digits, with everything beyond ASCII; all else separates words.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


class Strings:
    """Many strings inside one buffer of bytes: where each begins and how long it is."""

    def __init__(self, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.data = np.concatenate([letters, np.zeros(8, np.uint8)])
        self.eights = np.ndarray(len(letters) + 1, "<u8", self.data, strides=(1,))
        self.starts, self.lengths = starts, lengths

    def lane(self, some: np.ndarray, at: int | np.ndarray) -> np.ndarray:
        """Eight bytes of each of some strings from a place on; zeros beyond its end."""
        return self.eights[self.starts[some] + at] & _MASK[np.minimum(self.lengths[some] - at, 8)]

    def xxhash64(self) -> np.ndarray:
        """The XXH64 of each string."""
        from xxhash import xxh64_intdigest

        lengths = self.lengths
        found = _P5 + lengths.astype(np.uint64)
        at = np.zeros(len(lengths), np.int64)
        short = np.flatnonzero(lengths < 32)
        todo = short[lengths[short] >= 8]
        while len(todo):
            lane = _turned(self.lane(todo, at[todo]) * _P2, 31) * _P1
            found[todo] = _turned(found[todo] ^ lane, 27) * _P1 + _P4
            at[todo] += 8
            todo = todo[lengths[todo] - at[todo] >= 8]
        todo = short[lengths[short] - at[short] >= 4]
        found[todo] = _turned(found[todo] ^ (self.lane(todo, at[todo]) & _MASK[4]) * _P1, 23) * _P2 + _P3
        at[todo] += 4
        todo = short[lengths[short] > at[short]]
        while len(todo):
            found[todo] = _turned(found[todo] ^ self.data[self.starts[todo] + at[todo]].astype(np.uint64) * _P5, 11) * _P1
            at[todo] += 1
            todo = todo[lengths[todo] > at[todo]]
        found = (found ^ found >> np.uint64(33)) * _P2
        found = (found ^ found >> np.uint64(29)) * _P3
        found ^= found >> np.uint64(32)
        for i in np.flatnonzero(lengths >= 32):
            found[i] = xxh64_intdigest(self.data[self.starts[i] : self.starts[i] + lengths[i]])
        return found

    def equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether strings are the same as others, byte by byte."""
        same = self.lengths[left] == self.lengths[right]
        todo, at = np.flatnonzero(same), 0
        while len(todo):
            differ = self.lane(left[todo], at) != self.lane(right[todo], at)
            same[todo[differ]] = False
            at += 8
            todo = todo[~differ & (self.lengths[left[todo]] > at)]
        return same

    def interned(self) -> tuple[np.ndarray, np.ndarray]:
        """Each string's slot, and for each slot the string that took it (-1: free)."""
        keys = self.xxhash64()
        size = 1 << max(4, (2 * len(keys)).bit_length())
        taken_by = np.full(size, -1, np.int64)
        at, todo = (keys & np.uint64(size - 1)).astype(np.int64), np.arange(len(keys))
        while len(todo):
            free = todo[taken_by[at[todo]] < 0]
            taken_by[at[free]] = free  # of several that want a slot one gets it, and the others compare themselves
            holder = taken_by[at[todo]]
            same = keys[holder] == keys[todo]
            same[same] = self.equal(holder[same], todo[same])
            todo = todo[~same]
            at[todo] = (at[todo] + 1) & (size - 1)
        return at, taken_by

    def crc32(self, some: np.ndarray) -> np.ndarray:
        view, starts = memoryview(self.data), self.starts[some]
        ends = starts + self.lengths[some]
        return np.array([crc32(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], np.int64)


class WordRuns:
    """The words of many texts, A-Z in lower case, and the runs of words as strings joined by one space."""

    def __init__(self, texts: pa.Array):
        line, none = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
        texts = pc.binary_join_element_wise(texts.fill_null("").cast(pa.large_string()), line, none)
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else [0]
        given = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]] if len(texts) else np.zeros(0, np.uint8)
        word = _WORD[given]
        after = np.zeros(len(given), bool)
        after[1:] = word[:-1] & ~word[1:]  # every text ends with a line end, so one separator follows every word
        kept = word | after
        self.letters = _LOWER[given[kept]]
        self.letters[after[kept]] = 32
        self.ends = np.flatnonzero(after[kept])
        self.starts = np.concatenate(([0], self.ends[:-1] + 1)) if len(self.ends) else self.ends
        #: Where each text's words start and end among all words.
        self.bounds = np.concatenate(([0], np.cumsum(after)))[np.asarray(ends) - ends[0]]

    def runs(self, words: int, most: int = 1 << 20):
        """All runs of so many words inside one text, some at a time: their strings and each one's text."""
        last = self.bounds[1:] - words
        text = np.repeat(np.arange(len(last)), np.maximum(0, last + 1 - self.bounds[:-1]))
        first = np.flatnonzero(np.arange(len(self.ends)) <= np.repeat(last, np.diff(self.bounds)))
        for i in range(0, len(first), most):
            some = first[i : i + most]
            a, b = self.starts[some], self.ends[some + words - 1]
            yield Strings(self.letters[a[0] : b[-1]], a - a[0], b - a), text[i : i + most]
