"""Patterns against plain searches, the field against sums over all segmentations.  All addresses and numbers are made up."""

import itertools
import random
import re

import numpy as np

from sociolab.llm.personal import (KINDS, SpanField, find_all, find_passages, find_patterns, find_personal_data, list_candidates,
                                   mask_personal_data, passes_luhn, train_field)

TEXTS = [None, "", "nothing", "é jo.doe@mail.example.com, 10.20.30.40! card 4242 4242 4242 4242 or +1 (663) 555-6869.",
         "a@b.c@d.e x@y @z.z 1.2.3.4.5.6.7.8 300.1.1.1 +12345 v2.0", "no card 4242424242424243 but 4242424242424242",
         "a@b.com_x@y.org", "9" * 3000, "a" * 50000, "1.1" * 900, "0042.1.1.1 00000000000000 " + "@" * 50]


def plain(text):
    text, found = text or "", []
    found += [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for k, pattern, low, high in ((2, r"[0-9]([\x20-]?[0-9])+", 14, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (k == 3 or passes_luhn(digits)):
                found.append((m.start(), k, m.end()))
    return [(s, e, KINDS[k]) for s, k, e in sorted(found)]


def test_patterns_equal_plain_searches():
    assert passes_luhn("4242424242424242") and not passes_luhn("4242424242424243")
    rng = random.Random(9)
    made = ["".join(rng.choices(["a", "1", "23", "@", ".", "+", " ", "-", "(", "é", "b.c", "4242424242424242", "10.1.1.1"], k=40)) for _ in range(800)]
    for text in [t for t in TEXTS if t is None or len(t) < 5000] + made:
        assert find_patterns(text or "") == plain(text)
    assert find_patterns(TEXTS[8]) == []


def test_gradient_and_best_segmentation_equal_full_sums():
    passage = "x +1 (663) 555-6869@b.c 12345"
    c = list_candidates([passage])
    field, rng = SpanField(), np.random.default_rng(0)
    field.spans, field.plain, field.touch = rng.normal(size=field.spans.shape), rng.normal(size=3), 0.7
    n, spans = len(c.ends), list(zip(c.first.tolist(), c.last.tolist()))
    scores, plain_scores = field._arcs(c)

    def segmentations(at, after_span):
        """Every way to go on from a token, with its score."""
        if at == n:
            yield 0.0, ()
            return
        for score, rest in segmentations(at + 1, False):
            yield score + plain_scores[at], rest
        for i, (a, b) in enumerate(spans):
            if a == at:
                for score, rest in segmentations(b, True):
                    for k in range(4):
                        yield score + scores[i, k] + field.touch * after_span, ((a, b, k), *rest)

    ways = list(segmentations(0, False))
    total = np.logaddexp.reduce([s for s, _ in ways])
    best = max(ways)
    value, d_spans, d_plain, d_touch = field.gradient(c, {(a, b): k for a, b, k in best[1]})
    assert abs(value - (best[0] - total)) < 1e-8
    assert [(e, k) for _, e, k in field.decode([passage])[0]] == [(int(c.ends[b - 1]), KINDS[k]) for _, b, k in best[1]]
    gold = {(a, b): k for a, b, k in best[1]}
    for part, i in itertools.product((field.spans, field.plain), range(3)):
        part.flat[i] += 1e-6
        moved = field.gradient(c, gold)[0]
        part.flat[i] -= 1e-6
        assert abs((moved - value) / 1e-6 - (d_spans if part is field.spans else d_plain).flat[i]) < 1e-3
    field.touch += 1e-6
    assert abs((field.gradient(c, gold)[0] - value) / 1e-6 - d_touch) < 1e-3


def test_learned_field_agrees_with_the_patterns(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    field = train_field(documents)
    texts = [r["text"] for r in documents.collect()]
    passages = [t[s:e] for t in texts for s, e in find_passages(t)]
    wrong = sum(found != find_patterns(p) for p, found in zip(passages, field.decode(passages)))
    assert len(passages) > 100 and wrong <= 0.03 * len(passages)
    assert find_all(["call +1 (663) 555-6869 now"], field) == [[(5, 22, "phone")]]


def test_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, TEXTS[3], None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    field = train_field(frame)
    got = find_personal_data(frame, field).collect()
    assert len(got) == len(rows)
    for r in got:
        base, every = ([tuple(s) for s in r[c]] for c in ("base_spans", "spans"))
        assert base == find_patterns(r["text"] or "") and set(base) <= set(every)
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(frame, field).collect()}
    assert masked[3] == "é [EMAIL], [IP]! card [CARD] or [PHONE]." and masked[2] == "nothing" and masked[0] is None
    assert find_personal_data(frame.limit(0), train_field(frame.limit(0))).count() == 0
