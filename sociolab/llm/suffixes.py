"""Sort suffixes of a long byte string, comparing them by hashes of their beginnings.

Prefix polynomial hashes give the hash of any stretch at once, so a binary search
finds how far two suffixes agree in a logarithmic number of steps, and one byte then
decides their order.  The merge sort does this for many pairs at a time.
"""

from __future__ import annotations

import numpy as np


class HashedText:
    """Bytes with prefix hashes modulo 2**64; suffixes are compared over their first ``length`` bytes."""

    def __init__(self, data: bytes, length: int, base: int = 0x9E3779B97F4A7C15):
        self.bytes, self.length = data, length
        self.data = np.frombuffer(data, dtype=np.uint8)
        value = (self.data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
        n = len(data) + 1
        self.prefix = np.zeros(n, dtype=np.uint64)
        np.cumsum(value * self._powers(base, n - 1), out=self.prefix[1:])
        # the inverse power of its place makes the hash of a stretch independent of where it stands
        self.shift = self._powers(pow(base, -1, 2**64), n)

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        powers = np.full(n, base, dtype=np.uint64)
        powers[:1] = 1
        return np.multiply.accumulate(powers)

    def hash(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from each start."""
        return (self.prefix[starts + size] - self.prefix[starts]) * self.shift[starts]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of bytes, at most ``length``, that the suffixes at ``a`` and ``b`` have in common."""
        known = np.zeros(len(a), dtype=np.int64)
        step = 1 << self.length.bit_length() - 1
        while step:
            fits = np.flatnonzero(known + step <= self.length)
            left, right = a[fits] + known[fits], b[fits] + known[fits]
            known[fits[self.hash(left, step) == self.hash(right, step)]] += step
            step >>= 1
        return known

    def ordered(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the suffix at ``a`` is not greater than the one at ``b``."""
        result = self.hash(a, self.length) == self.hash(b, self.length)
        open_ = np.flatnonzero(~result)
        a, b = a[open_], b[open_]
        known = self.common(a, b)
        result[open_] = self.data[a + known] < self.data[b + known]
        return result

    def sort(self, starts: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """Stable merge sort of the suffixes within each bucket; equal buckets stand together."""
        new = np.append(True, bucket[1:] != bucket[:-1])[:len(starts)]
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(starts)))
        place = np.arange(len(starts)) - np.repeat(first, sizes)
        width, largest = 1, int(sizes.max(initial=0))
        while width < largest:
            # each suffix of a right block finds how many of the left block go before it
            in_right = place // width % 2 == 1
            right = np.flatnonzero(in_right)
            left = right - place[right] % width - width
            before = np.zeros(len(right), dtype=np.int64)
            step = width
            while step:
                fits = np.flatnonzero(before + step <= width)
                smaller = self.ordered(starts[left[fits] + before[fits] + step - 1], starts[right[fits]])
                before[fits[smaller]] += step
                step //= 2
            merged = np.full(len(starts), -1, dtype=np.int64)
            merged[left + place[right] % width + before] = starts[right]
            merged[merged < 0] = starts[~in_right]
            starts, width = merged, 2 * width
        return starts

    def repeats(self, starts: np.ndarray, bucket: np.ndarray) -> np.ndarray | None:
        """The starts whose first ``length`` bytes another start has too, ascending.

        Suffixes that agree must share a bucket.  Matches are compared byte by byte;
        the result is None if hashes were equal by chance.
        """
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        same = bucket[1:] == bucket[:-1]
        shared = np.append(same, False) | np.append(False, same) if len(order) else np.zeros(0, dtype=bool)
        bucket = bucket[shared]
        ranked = self.sort(starts[order[shared]], bucket)
        value = self.hash(ranked, self.length)
        match = np.flatnonzero((value[1:] == value[:-1]) & (bucket[1:] == bucket[:-1]))
        a, b = ranked[match], ranked[match + 1]
        order = np.argsort(a)
        a, b = a[order], b[order]
        # matches that follow each other at the same distance are one stretch
        first = np.flatnonzero(np.append(True, (np.diff(a) != 1) | (np.diff(b) != 1))[:len(a)])
        last = np.append(first[1:], len(a))[:len(first)] - 1
        for i, j, size in zip(a[first].tolist(), b[first].tolist(), (last - first + self.length).tolist(), strict=True):
            if self.bytes[i:i + size] != self.bytes[j:j + size]:
                return None
        return np.unique(np.concatenate([a, b]))
