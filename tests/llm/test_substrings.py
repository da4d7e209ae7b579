"""Removed bytes against a search over every pair of positions in small texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from sociolab.llm.substrings import find_runs, remove_repeated, window_hashes


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for d in data:
        gone = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        result.append((len(d), int(gone.sum()), int((np.diff([0, *gone.astype(int)]) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return result


def test_window_hashes_tell_windows_apart():
    data = np.random.default_rng(0).integers(0, 3, 300, dtype=np.uint8)
    hashes = window_hashes(data, 7)
    for i in range(0, 290, 5):
        for j in range(290):
            assert (hashes[i] == hashes[j]) == (data[i:i + 7] == data[j:j + 7]).all()


def test_runs_cover_each_window_once():
    data = np.random.default_rng(1).integers(0, 50, 1000, dtype=np.uint8)
    first, last, _, _ = find_runs(data, np.array([300, 340, 1000]), length=64, gram=8)
    covered = [s for a, b in zip(first, last) for s in range(a, b + 1)]
    assert covered == [*range(237), *range(340, 937)]


@pytest.mark.parametrize("runs_per_task", [10_000, 1])
def test_removal_equals_a_plain_search(spark, monkeypatch, runs_per_task):
    monkeypatch.setattr("sociolab.llm.substrings.repeated_spans.__defaults__", (400, "text", runs_per_task))
    rng = random.Random(7)

    def words(n):
        return "".join(rng.choices("abcdefghé ,", k=n))

    passage, other = words(700), words(450)
    texts = [None, "", "short", "short", words(900), passage, passage[:500] + words(300), words(100) + passage[150:] + words(50),
             words(200) + passage + other, other + words(30) + other, "ab" * 400, "x" * 401, "x" * 400, "y" * 399, "y" * 399,
             words(20) + other[10:420] + words(9), words(20) + other[20:430] + words(9), "abc" * 140, words(1200), "🙂" * 120,
             passage[3:402], *[words(60) + other + words(60) for _ in range(12)]]
    texts += [texts[18], texts[18]]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
           for r in remove_repeated(frame, with_kept=True).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, 400)
    assert remove_repeated(frame.limit(0)).count() == 0
