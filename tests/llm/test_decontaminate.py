"""Matches against a plain search for every window in small made-up texts."""

import random
import re

import pytest

from sociolab.llm.decontaminate import cut_words, drop_contaminated, find_contamination, remove_contamination


def plain_words(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def plain(text, items, window):
    words, hit, found = plain_words(text), set(), set()
    for name, item in items:
        own = plain_words(item)
        n = min(window, len(own))
        for i in range(len(own) - n + 1 if own else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == own[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(name or ""))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [10**6, 60])
def test_matches_equal_a_plain_search(spark, block_bytes):
    rng = random.Random(2)
    some = ["a", "B", "c", "é", "d1", "e"]
    items = [(i, " ".join(rng.choices(some, k=rng.randint(1, 9)))) for i in range(2, 12)]
    items = [(i, t) for i, t in items if len(t) > 3] + [(20, None), (21, ""), (22, "?!"), (23, items[0][1]), (None, "c c c c c")]
    texts = [None, "", "...", "x", *(rng.choice([" ", "-", ", "]).join(rng.choices([*some, "x"], k=rng.randint(1, 60))) for _ in range(60))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(1, "", 1)], "doc_id long, text string, items int")
    for row in find_contamination(frame, benchmark, window=5, block_bytes=block_bytes).collect():
        n, hit, found = plain(row["text"], items, 5)
        assert (row["n_words"], row["n_hit"], row["items"]) == (n, hit, found)
        assert row["contaminated"] == (hit > 0 and 20 * hit >= n)
        left = cut_words(row["text"] or "", [(s["start"], s["end"]) for s in row["hit_spans"]])
        assert len(plain_words(left)) >= n - hit - len(row["hit_spans"])
    assert find_contamination(frame, benchmark.limit(0)).where("contaminated").count() == 0
    assert find_contamination(frame.limit(0), benchmark).count() == 0


def test_clean_documents_stay_whole(spark):
    item = " ".join(f"w{i}" for i in range(20))
    frame = spark.createDataFrame([(1, item, "a"), (2, "clean text", "b"), (3, None, None), (4, item[:30], "c")],
                                  "doc_id long, text string, contaminated string")
    kept = drop_contaminated(frame, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == frame.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4]


def test_passages_go_from_the_documents_kept(spark):
    item = " ".join(f"w{i}" for i in range(20))
    own = " ".join(f"v{i}" for i in range(300))
    frame = spark.createDataFrame([(1, f"{own}. {item}! {own}", "a"), (2, "clean text", "b"), (3, None, None), (4, f"{item} x", "c")],
                                  "doc_id long, text string, n_hit string")
    left = remove_contamination(frame, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == frame.columns
    assert sorted(map(tuple, left.collect())) == [(1, f"{own}. ! {own}", "a"), (2, "clean text", "b"), (3, None, None)]
