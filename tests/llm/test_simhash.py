"""Fingerprints and groups against a plain bit count and an all-pairs search over small tables."""

import random

import numpy as np
import xxhash

from sociolab.llm.simhash import (count_agreement, drop_near_duplicates, link_bucket, link_fingerprints, near_duplicates,
                                  plan_probes, simhash)
from sociolab.llm.components import connected_components
from sociolab.session import ensure_checkpoint_dir


def plain_simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in words.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(keys, near):
    """Smallest key reachable from each key."""
    label = {k: k for k in keys}
    moved = True
    while moved:
        moved = False
        for a in keys:
            for b in keys:
                if label[b] < label[a] and near(a, b):
                    label[a], moved = label[b], True
    return label


def test_fingerprint_equals_plain_count():
    for text in ["", " \t", "one", "One TWO", "a b c d e f g", "Émile É a b c\x0bd", "x y " * 50]:
        assert simhash(text) == plain_simhash(text)


def test_links_connect_what_all_pairs_connect(spark):
    ensure_checkpoint_dir(spark)
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for base in list(values)[:12]:  # chains and balls of near values
        for _ in range(12):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            values.add(base)
    hot = rng.getrandbits(64)
    values |= {hot ^ 1 << a ^ 1 << b for a in range(20) for b in range(a)}
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in sorted(values)]
    prints = spark.createDataFrame(signed, "fingerprint long").checkpoint()
    unsigned = {s[0]: s[0] % 2**64 for s in signed}
    want = plain_components(list(unsigned), lambda a, b: (unsigned[a] ^ unsigned[b]).bit_count() <= 4)
    got = {r["node"]: r["component"] for r in connected_components(link_fingerprints(prints, 4)).collect()}
    assert {v: got.get(v, v) for v in unsigned} == want


def test_plans_cover_the_distance():
    rng = np.random.default_rng(0)
    bits = (rng.random((500, 64)) < 0.5).astype(float)
    bits[:, 10:20] = bits[:, 9:10]  # bits that always agree belong together
    for n in (10, 10**5, 10**8, 10**11):
        plan = plan_probes(bits.T @ bits * n / 500, n)
        assert sum(t + 1 for _, t in plan) == 5


def test_bucket_skips_pairs_of_visitors():
    home, visitors = np.array([0], dtype=np.uint64), np.array([2**10, 2**10 + 1], dtype=np.uint64)
    assert len(link_bucket(home, visitors, 4)) == 2
    assert len(link_bucket(np.zeros(0, dtype=np.uint64), visitors, 4)) == 0


def test_groups_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(300))
    texts = {1: None, 2: "", 3: long, 4: long + " more", 5: "a b c", 6: "A b\tc", 7: long, 8: "quite another text here"}
    rows = [(k, t, "x") for k, t in texts.items()] + [(3, long, "x"), (None, long, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = near_duplicates(frame).collect()
    assert len(got) == len(rows)
    prints = {k: plain_simhash(t) for k, t in texts.items()}
    want = plain_components(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    for r in got:
        assert r["component_id"] == want[r["doc_id"] or 3]
    kept = drop_near_duplicates(frame).collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"]) == sorted(set(want.values()))
    assert kept[0].asDict().keys() == {"doc_id", "text", "component_id"}
    assert near_duplicates(frame.limit(0)).count() == 0
    n, together = count_agreement(spark.createDataFrame([(3,), (1,)], "fingerprint long"))
    assert n == 2 and together[0, 0] == 2 and together[0, 1] == 1


def test_different_texts_under_one_key_are_judged_apart(spark):
    one, other, third = (" ".join(f"{c}{i}" for i in range(300)) for c in "xyz")
    rows = [(1, one), (2, one), (2, other), (2, other), (5, third), (5, one + " end"), (6, third), (7, other)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == [(1, one), (2, other), (5, third)]
