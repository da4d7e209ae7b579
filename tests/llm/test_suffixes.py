"""The suffix sort against Python's own sorting of the same slices."""

from collections import Counter

import numpy as np
import pytest

from sociolab.llm.suffixes import HashedText


@pytest.mark.parametrize(("letters", "length"), [(b"ab", 12), (b"abcdefgh", 5), (b"a", 7)])
def test_suffixes_are_sorted_within_their_buckets(letters, length):
    rng = np.random.default_rng(3)
    data = bytes(rng.choice(list(letters), 700).astype(np.uint8))
    text = HashedText(data, length)
    starts = rng.permutation(len(data) - length)
    bucket = np.sort(rng.integers(0, 9, len(starts)))
    got = text.sort(starts, bucket)
    for b in range(9):
        assert got[bucket == b].tolist() == sorted(starts[bucket == b].tolist(), key=lambda i: data[i:i + length])
    every = np.arange(len(data) - length)
    seen = Counter(data[i:i + length] for i in every)
    assert text.repeats(every, np.zeros(len(every), dtype=np.uint64)).tolist() == [i for i in every if seen[data[i:i + length]] > 1]


def test_common_beginnings_end_at_the_first_difference():
    text = HashedText(b"abcabcabd" + b"abcabcabc", 9)
    assert text.common(np.array([0, 0, 9]), np.array([9, 3, 9])).tolist() == [8, 5, 9]
    none = np.zeros(0, dtype=np.int64)
    assert text.repeats(none, none.astype(np.uint64)).tolist() == []


def test_equal_hashes_of_different_bytes_are_noticed():
    text = HashedText(b"abcdefghij", 3)
    text.prefix[:] = 0
    assert text.repeats(np.arange(7), np.zeros(7, dtype=np.uint64)) is None
