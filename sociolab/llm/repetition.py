"""Quality rules on repetition, from a suffix array over each document's words.

The suffixes of all texts of a block are sorted together by doubled prefixes, with
the text as part of the first key so that texts never match each other.  Suffixes
that are already alone drop out, so the work follows how repetitive a text is.  The
longest common prefixes of neighbours in the suffix array delimit the maximal
repeated word sequences; their stretches are united, and a text fails if they cover
too much of it or if one of them is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociolab.llm.texts import blocks, map_texts, read_table

WINDOW = 5
MIN_WORDS = 10
MAX_WINDOW_PERCENT = 20
# A text fails if repeated sequences of at least MIN_REPEAT words cover more than this share of it and MIN_COVERED words,
# or if one is longer than MAX_REPEAT.  Clean prose repeats a sentence now and then: up to 13 words in a row and 26 in
# all, which can be a fifth of a short text; pasted passages are far longer.
MIN_REPEAT = 10
MAX_COVERED_PERCENT = 10
MIN_COVERED = 100
MAX_REPEAT = 200


def longest_repeats(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest word sequence from there that also starts elsewhere in the same text.

    ``words`` has the word numbers of several texts in a row, ``texts`` the number of
    each word's text, in ascending order.
    """
    n = len(words)
    longest = np.zeros(n, dtype=np.int64)
    if n < 2:
        return longest
    ends = np.searchsorted(texts, texts, side="right")
    place = np.arange(n)
    # a suffix's rank is the place where its group of equal beginnings starts in sorted order
    key = texts * (int(words.max()) + 1) + words
    order = np.argsort(key, kind="stable")
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(np.append(True, np.diff(key[order]) != 0), place, 0))
    ranks, alive, size = [rank], place, 1  # ranks by the first 1, 2, 4, ... words
    while True:
        alive = alive[np.bincount(rank[alive], minlength=n)[rank[alive]] > 1]
        if not len(alive):
            break
        after = alive + size
        second = np.where(after < ends[alive], rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.lexsort((second, rank[alive]))
        alive, second = alive[order], second[order]
        group = np.append(True, np.diff(rank[alive]) != 0)
        part = group | np.append(True, np.diff(second) != 0)
        here = place[:len(alive)]
        shift = np.maximum.accumulate(np.where(part, here, 0)) - np.maximum.accumulate(np.where(group, here, 0))
        rank = rank.copy()
        rank[alive] += shift
        ranks.append(rank)
        size *= 2
    array = np.argsort(rank, kind="stable")
    # common beginning of neighbours: add up the doubled lengths, the largest first
    pairs = np.flatnonzero(ranks[0][array[1:]] == ranks[0][array[:-1]])
    left, right = array[pairs], array[pairs + 1]
    common = np.zeros(len(pairs), dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < ends[left]) & (b < ends[right])
        same = inside & (ranks[level][np.where(inside, a, 0)] == ranks[level][np.where(inside, b, 0)])
        common[same] += 1 << level
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def _covered(longest: np.ndarray, least: int, size: int | None = None) -> np.ndarray:
    """Places within a repeated sequence of at least ``least`` words (or within its first ``size``)."""
    starts = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + (longest[starts] if size is None else size), -1)
    return np.cumsum(change[:-1]) > 0


def _measure(texts: list[str]) -> list:
    """Columns of ``score_repetition`` up to ``longest_repeat`` for a block of texts."""
    known: dict[bytes, int] = {}
    split = [t.encode().split() for t in texts]
    n_words = np.array([len(w) for w in split], dtype=np.int64)
    words = np.fromiter((known.setdefault(w, len(known)) for own in split for w in own), dtype=np.int64, count=n_words.sum())
    owner = np.repeat(np.arange(len(texts)), n_words)
    longest = longest_repeats(words, owner)
    in_windows = np.bincount(owner[_covered(longest, WINDOW, WINDOW)], minlength=len(texts))
    in_repeats = np.bincount(owner[_covered(longest, MIN_REPEAT)], minlength=len(texts))
    most = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(most, owner, longest)
    chars, symbols, lines = [], [], []
    for text in texts:
        chars.append(len(text) - sum(map(text.count, " \t\n\v\f\r")))
        symbols.append(sum(map(text.count, "#*$%&|<>")))
        full = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        lines.append(len(full) - len(set(full)))
    return [n_words, chars, symbols, lines, in_windows, in_repeats, most]


def score_repetition(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures and the verdict ``kept`` to each row.

    ``n_words`` (split at ASCII white space), ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words``
    (in five-word windows found twice), ``n_covered_words`` (in repeated sequences of
    at least ``MIN_REPEAT`` words), ``longest_repeat``, and ``base_failed``: too few
    words or too many in repeated windows.  Null and empty texts have no words and
    fail.  Repeated rows are judged each; existing columns of these names are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]

    def make():
        def measure(texts):
            parts = [_measure(block) for block in blocks(texts, 400_000)]
            return [np.concatenate(column) for column in zip(*parts, strict=True)]
        return measure

    measured = map_texts(documents, make, [(name, "long", pa.int64()) for name in names], text)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_WINDOW_PERCENT * F.col("n_words"))
    covered = (F.col("n_covered_words") >= MIN_COVERED) & (100 * F.col("n_covered_words") > MAX_COVERED_PERCENT * F.col("n_words"))
    repetitive = covered | (F.col("longest_repeat") > MAX_REPEAT)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repetitive)


def run_repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    scored = score_repetition(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "n_covered_words", "longest_repeat")
