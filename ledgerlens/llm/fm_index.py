"""An FM-index over a sequence of word numbers.

The Burrows-Wheeler transform of the sequence is kept in a wavelet matrix,
whose ranks drive the backward search of phrases. Occurrences are located by
walking back to the nearest sampled suffix position. All steps work on many
phrases or occurrences at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


class BitVector:
    """Bits with a running count per 64 of them, for ranks in constant time."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Number of set bits before each position."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        rest = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(rest)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class WaveletMatrix:
    """Ranks of any symbol, from one bit vector per binary digit."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for digit in reversed(range(max(int(symbols.max(initial=0)).bit_length(), 1))):
            bits = (symbols >> digit & 1).astype(bool)
            self.levels.append((digit, BitVector(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each position."""
        start = np.zeros_like(at)
        for digit, bits, zeros in self.levels:
            one = (symbol >> digit & 1).astype(bool)
            ones_start, ones_at = bits.rank(start), bits.rank(at)
            start = np.where(one, zeros + ones_start, start - ones_start)
            at = np.where(one, zeros + ones_at, at - ones_at)
        return at - start


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in sorted order.

    Every 0 is smaller than the words and differs from every other 0, so no
    comparison runs on beyond one. Each round doubles the length by which the
    suffixes are sorted.
    """
    breaks = text == 0
    rank = text + int(breaks.sum())
    rank[breaks] = np.arange(breaks.sum())
    length, n = 1, len(text)
    while True:
        after = np.zeros(n, np.int64)
        after[:max(n - length, 0)] = rank[length:] + 1
        key = rank * (int(after.max(initial=0)) + 1) + after
        order = np.argsort(key)
        key = key[order]
        new = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if new[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = new
        length *= 2


class FMIndex:
    """Finds phrases in ``text``, an array of word numbers from 1.

    A 0 stands for a break that no phrase crosses; the last element must be
    one.
    """

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        last = text[order - 1]
        self.length = len(text)
        self.transform = last
        self.ranks = WaveletMatrix(last)
        counts = np.bincount(text)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        # positions after a break are sampled too, so no walk has to cross one
        sampled = (order % SAMPLE_EVERY == 0) | (last == 0)
        self.sampled, self.samples = BitVector(sampled), order[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backward search.

        Args:
            phrases: one row per phrase, its words at the right end.
            lengths: number of words of each phrase.

        Returns:
            The rows that occur, with the bounds of their suffix ranges.
        """
        row = np.arange(len(phrases))
        low, high = np.zeros(len(row), np.int64), np.full(len(row), self.length)
        for step in range(phrases.shape[1]):
            word = phrases[row, phrases.shape[1] - 1 - step]
            open_ = lengths[row] > step
            known = np.where(open_ & (word < len(self.first) - 1), word, 0)
            new_low = self.first[known] + self.ranks.rank(known, low)
            new_high = self.first[known] + self.ranks.rank(known, high)
            found = ~open_ | (known > 0) & (new_low < new_high)
            low, high = np.where(open_, new_low, low)[found], np.where(open_, new_high, high)[found]
            row = row[found]
        return row, low, high

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Start positions in the text of suffixes given by their order."""
        at, steps, position = suffix.copy(), np.zeros(len(suffix), np.int64), np.empty(len(suffix), np.int64)
        todo = np.arange(len(suffix))
        while len(todo):
            here = at[todo]
            done = self.sampled.get(here)
            position[todo[done]] = self.samples[self.sampled.rank(here[done])] + steps[todo[done]]
            todo, here = todo[~done], here[~done]
            word = self.transform[here]
            at[todo] = self.first[word] + self.ranks.rank(word, here)
            steps[todo] += 1
        return position
