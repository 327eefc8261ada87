"""Suffix arrays by induced sorting, with NumPy steps over whole buckets, and their common prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, symbols: int = 256) -> np.ndarray:
    """Starts of all suffixes of ``text`` (numbers below ``symbols``, at most 65535) in alphabetical order."""
    if not len(text):
        return np.empty(0, np.int64)
    return _Induction(text.astype(np.uint16) + np.uint16(1), symbols + 1).sorted_suffixes()[1:]


def _sort_pieces(names: np.ndarray, span: int = 1) -> np.ndarray:
    """Ranks of the suffixes of a string of sorted pieces, given as the ranks of their first ``span`` pieces.

    Calls itself with the ranks of twice as many pieces until no two are equal.
    """
    following = np.zeros_like(names)
    following[:-span] = names[span:] + 1
    pairs, ranks = np.unique(names * (len(names) + 1) + following, return_inverse=True)
    return ranks if len(pairs) == len(names) else _sort_pieces(ranks, 2 * span)


class _Induction:
    """Induced sorting of ``text``, a string without 0, which is added at its end.

    A suffix is smaller than the next one (S) or larger (L). From the sorted
    leftmost S suffixes (LMS) of all S runs follow the places of all L, then of
    all S suffixes: a suffix that is read in order puts the suffix before it
    in the next free place of its bucket. A bucket is read in as many steps as
    its suffixes put others into the same bucket.
    """

    def __init__(self, text: np.ndarray, symbols: int):
        self.text = text = np.append(text, np.uint16(0))
        turns = np.flatnonzero(text[1:] != text[:-1])
        self.smaller = np.append(np.repeat(text[turns] < text[turns + 1], np.diff(turns, prepend=-1)), True)
        self.lms = np.flatnonzero(self.smaller[1:] & ~self.smaller[:-1]) + 1
        sizes = np.bincount(text, minlength=symbols)
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes
        self.used = np.flatnonzero(sizes).tolist()

    def sorted_suffixes(self) -> np.ndarray:
        if len(self.lms) <= 1:
            return self._induce(self.lms)
        is_lms = np.zeros(len(self.text), bool)
        is_lms[self.lms] = True
        order = self._induce(self.lms)
        pieces = order[is_lms[order]]
        names = self._names(pieces)
        if names[-1] + 1 < len(pieces):
            name_at = np.empty(len(self.text), np.int64)
            name_at[pieces] = names
            pieces = self.lms[np.argsort(_sort_pieces(name_at[self.lms]))]
        return self._induce(pieces)

    def _names(self, pieces: np.ndarray) -> np.ndarray:
        """Numbers the sorted substrings between neighbouring LMS places; equal ones get the same number."""
        length_at = np.zeros(len(self.text), np.int64)
        length_at[self.lms[:-1]] = np.diff(self.lms) + 1
        lengths = length_at[pieces]
        same = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
        offset = 0
        differs = np.ones(len(pieces), bool)
        while len(same):
            same = same[self.text[pieces[same] + offset] == self.text[pieces[same - 1] + offset]]
            offset += 1
            ended = lengths[same] == offset
            differs[same[ended]] = False
            same = same[~ended]
        return np.cumsum(differs) - 1

    def _induce(self, lms: np.ndarray) -> np.ndarray:
        """All suffixes in order, given the LMS suffixes in order."""
        order = np.zeros(len(self.text), np.int64)
        first = self.text[lms]
        by_symbol = np.argsort(first, kind="stable")
        lms = lms[by_symbol]
        cuts = np.searchsorted(first[by_symbol], np.arange(len(self.ends) + 1))
        free = self.begins.copy()
        for symbol in self.used:
            read = self.begins[symbol]
            while read < free[symbol]:
                step, read = order[read:free[symbol]], free[symbol]
                self._put(order, step, False, free)
            self._put(order, lms[cuts[symbol]:cuts[symbol + 1]], False, free)
        large_ends, free = free, self.ends.copy()
        free[0] = 0
        order[0] = len(self.text) - 1
        for symbol in reversed(self.used):
            read = self.ends[symbol]
            while free[symbol] < read:
                step, read = order[free[symbol]:read][::-1], free[symbol]
                self._put(order, step, True, free)
            self._put(order, order[self.begins[symbol]:large_ends[symbol]][::-1], True, free)
        return order

    def _put(self, order: np.ndarray, step: np.ndarray, smaller: bool, free: np.ndarray) -> None:
        """Puts the suffix before each one of ``step``, if of the kind asked for, in its bucket's next free place."""
        before = step[step > 0] - 1
        before = before[self.smaller[before] == smaller]
        if not len(before):
            return
        symbols = self.text[before]
        by_symbol = np.argsort(symbols, kind="stable")
        symbols = symbols[by_symbol]
        starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        sizes = np.diff(starts, append=len(symbols))
        rank = np.arange(len(symbols)) - np.repeat(starts, sizes)
        kinds = symbols[starts]
        if smaller:
            order[np.repeat(free[kinds], sizes) - 1 - rank] = before[by_symbol]
            free[kinds] -= sizes
        else:
            order[np.repeat(free[kinds], sizes) + rank] = before[by_symbol]
            free[kinds] += sizes


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """By place in a text of bytes: length of the prefix a suffix shares with the one before it in ``order``.

    Where both suffixes follow equal bytes, the length is one less than at the
    place before; only the other places are compared, eight bytes at a time.
    """
    n = len(text)
    places, before = np.arange(n), np.full(n, n)
    before[order[1:]] = order[:-1]
    previous = np.append(text.astype(np.int16), -2)
    follows = previous[places - 1] == previous[before - 1]
    follows[order[0]] = follows[0] = False
    follows &= before > 0
    heads = np.flatnonzero(~follows)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.zeros(n + 1, np.uint64)
    for k in range(8):
        words |= padded[k:k + n + 1].astype(np.uint64) << np.uint64(8 * k)
    lengths = np.zeros(len(heads), np.int64)
    alive = np.flatnonzero(before[heads] < n)
    while len(alive):
        a, b = heads[alive] + lengths[alive], before[heads[alive]] + lengths[alive]
        apart = words[a] ^ words[b]
        same = np.bitwise_count(apart ^ (apart - np.uint64(1))) - 1 >> 3
        same = np.minimum(np.where(apart == 0, 8, same), n - np.maximum(a, b))
        lengths[alive] += same
        alive = alive[same == 8]
    return lengths[np.cumsum(~follows) - 1] - (places - heads[np.cumsum(~follows) - 1])
