"""Sorted suffixes of many short texts, built column by column.

A text is a row of numbered symbols. The texts stand side by side, aligned at their ends. Each round puts one more
symbol in front of every text and inserts the longer suffixes into two arrays
that are read and rewritten in order: the symbols that come before the sorted suffixes
(the collection's Burrows-Wheeler transform), and how many leading symbols each
suffix has in common with the one before it. The transform itself tells where a
longer suffix belongs, so no suffixes are compared.
"""

from __future__ import annotations

import math

import numpy as np

END = 0


class SortedSuffixes:
    """The transform ``before``, the common prefixes ``common``, and how to find a text's suffixes in them."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        """``symbols`` holds all texts one after the other, as numbers from 1."""
        self.lengths, self._all, self._ends = lengths, symbols, np.cumsum(lengths)
        everyone = at = np.arange(len(lengths))
        self.before = self._symbols(everyone, 0)
        self.common = np.zeros(len(lengths), np.int32)
        for length in range(1, int(self.lengths.max(initial=0)) + 1):
            longer = self.lengths[everyone] >= length
            everyone, at = everyone[longer], at[longer]
            # Places ascend, so ordering them by symbol puts the longer suffixes in order.
            ordered = np.argsort(self.before[at], kind="stable")
            everyone = everyone[ordered]
            at = self._insert(at[ordered], self._symbols(everyone, length))

    def _symbols(self, texts: np.ndarray, length: int) -> np.ndarray:
        """The symbol before each text's last ``length`` ones."""
        there = self.lengths[texts] > length
        symbols = np.zeros(len(texts), self._all.dtype)
        symbols[there] = self._all[self._ends[texts[there]] - length - 1]
        return symbols

    def _shared(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Common prefix of the suffixes one symbol longer than those at the places ``low`` and ``high``."""
        by_place = np.argsort(low, kind="stable")
        bounds = np.stack([low[by_place] + 1, high[by_place] + 1], axis=1).ravel()
        shared = np.empty(len(low), np.int32)
        shared[by_place] = np.minimum.reduceat(np.append(self.common, np.int32(0)), bounds)[::2] + 1
        return shared

    def _insert(self, at: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Insert the next longer suffixes of those at ``at``, in order; ``symbols`` precede them. Returns their places."""
        order = np.argsort(self.before, kind="stable")
        chosen = np.zeros(len(order), bool)
        chosen[at] = True
        rank = np.flatnonzero(chosen[order])
        # Every text's empty suffix comes first, whether or not the text has ended.
        places = rank + len(self.lengths) - np.count_nonzero(self.before == END)
        size = len(order) + len(at)
        old = np.ones(size, bool)
        old[places] = False
        before, common = np.empty(size, symbols.dtype), np.zeros(size, np.int32)
        before[old], before[places] = self.before, symbols
        common[old] = self.common
        for step in (-1, 1):
            beside = rank + step
            near = (beside >= 0) & (beside < len(order))
            near[near] = self.before[order[beside[near]]] == self.before[at[near]]
            other, here = order[beside[near]], at[near]
            if len(here):
                common[places[near] + (step > 0)] = self._shared(np.minimum(other, here), np.maximum(other, here))
        self.before, self.common = before, common
        return places

    def repeated(self, length: int, copied: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts and places in them where ``length`` symbols start that also start elsewhere, as in a copy of a ``copied`` text."""
        enough = self.common >= length
        again = enough | np.append(enough[1:], False)
        moved = np.empty(len(self.before), np.int64)
        moved[np.argsort(self.before, kind="stable")] = np.arange(len(self.before))
        texts = at = np.arange(len(self.lengths))
        found = []
        for n in range(1, int(self.lengths.max(initial=0)) + 1):
            longer = self.lengths[texts] >= n
            texts, at = texts[longer], moved[at[longer]]
            hit = texts[again[at] | copied[texts] & (n >= length)]
            found.append(np.stack([hit, self.lengths[hit] - n]))
        return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, np.int64),) * 2


def repeated_starts(texts: list[bytes], length: int, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts and places in them where ``length`` bytes start that also start elsewhere; each text stands for its ``copies``.

    As many bytes as divide ``length``, up to 8, make one symbol. Every text is
    then a group of texts, one for each place where its first symbol can begin, which
    takes as many times fewer rounds.
    """
    wide = math.gcd(length, 8)
    values = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    sizes = np.array([len(t) for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.flatnonzero(place + wide <= sizes[owner])
    grams = np.zeros(len(whole), np.uint64)
    for k in range(wide):
        grams = grams << np.uint64(8) | values[whole + k]
    distinct, symbols = np.unique(grams, return_inverse=True)
    column = owner[whole] * wide + place[whole] % wide
    together = np.argsort(column, kind="stable")
    suffixes = SortedSuffixes((symbols[together] + 1).astype(np.min_scalar_type(len(distinct))),
                              np.bincount(column, minlength=len(texts) * wide))
    column, at = suffixes.repeated(length // wide, np.repeat(copies > 1, wide))
    return column // wide, at * wide + column % wide
