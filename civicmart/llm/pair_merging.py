"""Join the symbols of many words at once as byte-pair vocabularies do."""

from __future__ import annotations

import numpy as np

NEVER = np.int32(2**31 - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """For two symbols that a piece consists of, the piece's rank and symbol: open addresses in numpy arrays."""

    def __init__(self, pairs: dict[tuple[int, int], tuple[int, int]]):
        self.bits = max(4, (2 * len(pairs)).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.found = np.full((1 << self.bits, 2), (NEVER, 0), np.int32)
        for (left, right), found in pairs.items():
            key = np.uint64(left << 32 | right)
            at = int(self._home(np.array([key]))[0])
            while self.keys[at]:
                at = (at + 1) % len(self.keys)
            self.keys[at], self.found[at] = key, found

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _ODD) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and symbol of each joint piece; the rank is ``NEVER`` where there is none."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        at, todo = self._home(keys), np.arange(len(keys))
        while len(todo):
            held = self.keys[at[todo]]
            todo = todo[(held != keys[todo]) & (held != 0)]
            at[todo] = (at[todo] + 1) % len(self.keys)
        return self.found[at, 0], self.found[at, 1]


def join_pairs(symbols: np.ndarray, first: np.ndarray, pairs: PairTable, one_by_one: bool = False) -> np.ndarray:
    """The symbols that are left, in the place of their first one; -1 where a symbol went into the one before.

    ``first`` marks where words begin. In each step every word joins its pair of the lowest rank wherever it occurs, or,
    ``one_by_one``, the leftmost occurrence alone.
    """
    given, joined, word, symbols = symbols, symbols.copy(), first, symbols.copy()
    place = np.arange(len(symbols))
    rank, piece = np.full(len(symbols), NEVER), np.zeros(len(symbols), np.int32)
    inside = np.flatnonzero(~first) - 1
    rank[inside], piece[inside] = pairs(symbols[inside], symbols[inside + 1])
    again: list[np.ndarray] = []
    while len(symbols):
        starts = np.flatnonzero(first)
        best, lengths = np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols)))
        if best.max() == NEVER:
            alive = np.repeat(best < NEVER, lengths)
            symbols, place, first, rank, piece = (x[alive] for x in (symbols, place, first, rank, piece))
            lengths, best = lengths[best < NEVER], best[best < NEVER]
            if not len(symbols):
                break
        at = np.flatnonzero(rank == np.repeat(best, lengths))
        if one_by_one:
            of = np.cumsum(first)[at]
            at = at[np.concatenate(([True], of[1:] != of[:-1]))]
        else:  # of pairs that overlap, every other one is joined, from the left
            order = np.arange(len(at))
            begins = np.concatenate(([True], at[1:] != at[:-1] + 1))
            at = at[(order - np.maximum.accumulate(np.where(begins, order, 0))) % 2 == 0]
        limit, to = rank[at], place[at]
        symbols[at] = joined[to] = piece[at]
        joined[place[at + 1]] = -1
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        now = np.cumsum(keep)[at] - 1
        symbols, place, first, rank, piece = (x[keep] for x in (symbols, place, first, rank, piece))
        last = np.append(first[1:], True)
        rank[now[last[now]]] = NEVER
        right, left = now[~last[now]], now[~first[now]] - 1
        rank[right], piece[right] = pairs(symbols[right], symbols[right + 1])
        rank[left], piece[left] = pairs(symbols[left], symbols[left + 1])
        if not one_by_one:
            # A new pair that ranks before the one just joined would have had its turn before the next of those.
            sooner = np.minimum(rank[now], np.where(first[now], NEVER, rank[now - 1])) <= limit
            if sooner.any():
                again.append(to[sooner])
    if again:
        number = np.cumsum(word)
        some = np.isin(number, number[np.concatenate(again)])
        joined[some] = join_pairs(given[some], word[some], pairs, one_by_one=True)
    return joined
