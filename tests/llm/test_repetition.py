"""Repetition measures against plain counts in small texts."""

import random
import re

import numpy as np

from sociolab.llm.repetition import longest_repeats, score_repetition


def plain_longest(words):
    def common(i, j):
        k = 0
        while max(i, j) + k < len(words) and words[i + k] == words[j + k]:
            k += 1
        return k
    return [max([0, *(common(i, j) for j in range(len(words)) if j != i)]) for i in range(len(words))]


def test_longest_repeats_equal_a_plain_search():
    rng = random.Random(4)
    for _ in range(60):
        texts = [[rng.randint(0, rng.choice([0, 1, 3, 9])) for _ in range(rng.randint(0, 40))] for _ in range(5)]
        flat = np.array([w for t in texts for w in t], dtype=np.int64)
        owner = np.array([i for i, t in enumerate(texts) for _ in t], dtype=np.int64)
        assert longest_repeats(flat, owner).tolist() == [x for t in texts for x in plain_longest(t)]


def test_measures_of_odd_rows(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "a b c", "a b c d e f g h i j k", "same line\nsame line\n\n\nother | <b>", "x " * 900,
             "é ñ ü 🙂 & % a b c d e f g h", *(" ".join(rng.choices("abcdefgh", k=80)) for _ in range(10))]
    passage = " ".join(f"w{i}" for i in range(30))
    texts += [f"{passage} {' '.join(f'v{i}' for i in range(400))} {passage}"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, "a b c", "x")], "doc_id long, text string, kept string")
    for row in score_repetition(frame).collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])
    kept = {r["doc_id"] for r in score_repetition(frame).where("kept").collect()}
    assert {4, len(texts) - 1} <= kept
    assert score_repetition(frame.limit(0)).count() == 0


def test_pasted_passages_fail_below_the_window_limit(spark):
    def text(n_words, *passages):
        own = n_words - 2 * sum(passages)
        pasted = " ".join(f"p{k}_{i}" for k, n in enumerate(passages) for i in range(n))
        return f"{pasted} {' '.join(f'v{i}' for i in range(own))} {pasted}"

    cases = [(text(4000, 350), False), (text(1000, 60), False), (text(9000, 250), False), (text(9000, 150), True), (text(120, 11), True)]
    frame = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    for row in score_repetition(frame).collect():
        assert not row["base_failed"]
        assert row["kept"] == cases[row["doc_id"]][1]
