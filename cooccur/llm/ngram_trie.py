"""Compact n-gram tries with quantised probabilities.

After Pibiri and Venturini ("Efficient data structures for massive n-gram
datasets", 2017).  The first level holds words, each further level the words
seen before the n-grams of the level above.  Pointers lead from an n-gram to
the range of its children.  The hashed words of a range are stored relative to
the end of the range before it, which makes a whole level one rising sequence.
Pointers and words are kept in Elias-Fano form; a child is found by a successor
search that starts from its parent's range.  All levels lie in one
memory-mapped file.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Log probabilities are stored as one of this many evenly spaced values.
CODES = 1 << 16
#: Entries looked up in one step, which bounds the unpacked bits in memory.
LOOKUPS = 50_000


class EliasFano:
    """A sequence of integers that never falls, in about ``2 + log2(range /
    length)`` bits each: low bits side by side, high bits in unary code."""

    def __init__(self, low: np.ndarray, high: np.ndarray, zeros: np.ndarray, low_bits: int, length: int) -> None:
        self.low, self.high, self.zeros, self.low_bits, self.length = low, high, zeros, low_bits, length

    @staticmethod
    def arrays(values: np.ndarray) -> tuple[list[np.ndarray], int]:
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = min(max((top // max(n, 1)).bit_length() - 1, 0), 48)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        buckets = (values >> np.uint64(low_bits)).astype(np.int64)
        bits = np.zeros(((n + top // (1 << low_bits) + 2 + 63) // 64) * 64, np.uint8)
        bits[buckets + np.arange(n)] = 1
        zeros = np.r_[0, np.cumsum(64 - bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))]
        return [np.r_[low, np.zeros(8, np.uint8)], np.packbits(bits, bitorder="little"), zeros], low_bits

    def _before(self, bucket: np.ndarray) -> np.ndarray:
        """How many values lie in lower buckets: the ones before the zero
        that ends the bucket before."""
        word = np.searchsorted(self.zeros, bucket, side="left") - 1
        rest = bucket - self.zeros[np.maximum(word, 0)]
        bits = np.unpackbits(self.high.reshape(-1, 8)[np.maximum(word, 0)], axis=1, bitorder="little")
        at = (np.cumsum(1 - bits, axis=1, dtype=np.uint8) >= rest[:, None]).argmax(axis=1)
        return np.where(bucket == 0, 0, word * 64 + at + 1 - bucket)

    def _low(self, index: np.ndarray) -> np.ndarray:
        bit = index * self.low_bits
        window = np.lib.stride_tricks.sliding_window_view(self.low, 8)[bit >> 3]
        word = np.ascontiguousarray(window).view("<u8").ravel()
        return (word >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The position of the first element not below each value, or the
        length."""
        bucket = np.minimum(values >> np.uint64(self.low_bits), np.uint64(self.zeros[-1] - 1)).astype(np.int64)
        first, last = self._before(bucket), self._before(np.minimum(bucket + 1, self.zeros[-1]))
        wanted = values & np.uint64((1 << self.low_bits) - 1)
        while (searching := first < last).any():
            middle = (first + last) // 2
            below = searching & (self._low(np.minimum(middle, max(self.length - 1, 0))) < wanted)
            first = np.where(below, middle + 1, first)
            last = np.where(searching & ~below, middle, last)
        return first

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """Elements by position; used to tell a hit from its successor."""
        ones = np.arange(0, len(self.zeros)) * 64 - self.zeros
        word = np.searchsorted(ones, index + 1, side="left") - 1
        rest = index + 1 - ones[word]
        bits = np.unpackbits(self.high.reshape(-1, 8)[word], axis=1, bitorder="little")
        at = (np.cumsum(bits, axis=1, dtype=np.uint8) >= rest[:, None]).argmax(axis=1)
        return ((word * 64 + at - index).astype(np.uint64) << np.uint64(self.low_bits)) | self._low(index)


class NgramTrie:
    """Log probabilities of n-grams, in a memory-mapped file.

    ``words`` are sorted 64-bit hashes and ``logs`` their values.  Each of
    ``levels`` is ``(parent, before, logs)``: the position of the parent in the
    level above, the 32-bit hash of the word before it, and the value, sorted
    by parent and hash."""

    def __init__(self, words: np.ndarray, logs: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        everything = np.concatenate([logs, *(level[2] for level in levels)])
        self._least, spread = (everything.min(), np.ptp(everything)) if len(everything) else (0.0, 0.0)
        self._step = max(spread, 1e-9) / (CODES - 1)
        parts, sequences, above = [words, self._codes(logs)], [], len(words)
        for parent, before, values in levels:
            starts = np.searchsorted(parent, np.arange(above + 1)).astype(np.uint64)
            last = np.zeros(above, np.uint64)
            last[parent] = before.astype(np.uint64) + np.uint64(1)
            ends = np.cumsum(last)
            relative = before + np.uint64(1) + (ends - last)[parent]
            parts.append(self._codes(values))
            for sequence in (starts, relative):
                arrays, low_bits = EliasFano.arrays(sequence)
                parts += arrays
                sequences.append((low_bits, len(sequence)))
            above = len(parent)
        with tempfile.TemporaryFile() as file:
            places = []
            for part in parts:
                file.write(bytes(-file.tell() % 8))
                places.append(file.tell())
                file.write(part.tobytes())
            file.write(bytes(8))
            file.flush()
            whole = np.memmap(file, np.uint8, "r")
        mapped = iter([whole[p : p + a.nbytes].view(a.dtype) for p, a in zip(places, parts)])
        held = iter(sequences)
        self._words, self._logs = next(mapped), [next(mapped)]
        self._pointers, self._before = [], []
        for _ in levels:
            self._logs.append(next(mapped))
            for kind in (self._pointers, self._before):
                kind.append(EliasFano(next(mapped), next(mapped), next(mapped), *next(held)))

    def _codes(self, logs: np.ndarray) -> np.ndarray:
        return np.round((logs - self._least) / self._step).astype(np.uint16)

    def words(self, words: np.ndarray) -> np.ndarray:
        """Positions of words in the first level, -1 for unknown ones."""
        if not len(self._words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self._words, words), len(self._words) - 1)
        return np.where(self._words[at] == words, at, -1)

    def children(self, level: int, parent: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Positions in the level below ``level`` (from 0) of the n-grams that
        put a word before a parent, -1 for unknown ones.  It is fastest when
        equal parents follow each other."""
        out = np.full(len(parent), -1)
        if self._before[level].length:
            known = np.flatnonzero(parent >= 0)
            for at in range(0, len(known), LOOKUPS):
                part = known[at : at + LOOKUPS]
                out[part] = self._children(level, parent[part], before[part])
        return out

    def _children(self, level: int, parent: np.ndarray, before: np.ndarray) -> np.ndarray:
        pointers, sequence = self._pointers[level], self._before[level]
        groups = np.flatnonzero(np.r_[True, parent[1:] != parent[:-1]])
        sizes = np.diff(np.r_[groups, len(parent)])
        start, end = (pointers[parent[groups] + i].astype(np.int64) for i in (0, 1))
        offset = np.where(start > 0, sequence[np.maximum(start - 1, 0)], np.uint64(0))
        wanted = np.repeat(offset, sizes) + before + np.uint64(1)
        at = sequence.find(wanted)
        inside = at < np.repeat(end, sizes)
        return np.where(inside & (sequence[np.minimum(at, sequence.length - 1)] == wanted), at, -1)

    def log10(self, level: int, position: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        """Values by position, those of ``otherwise`` where it is -1."""
        if not len(self._logs[level]):
            return otherwise
        return np.where(position >= 0, self._least + self._step * self._logs[level][np.maximum(position, 0)], otherwise)
