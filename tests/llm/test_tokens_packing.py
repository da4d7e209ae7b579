"""Token counts against the vocabulary's own library; packings checked by their invariants."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sociolab.llm.packing import pack_documents, plan_packing
from sociolab.llm.tokens import count_tokens, load_encoder, vocabulary_path

ODD_TEXTS = [None, "", " ", "\n\n  a", "don't  stop\t\tnow ", "x" * 5000, "naïve café 123 　 中文字 🙂🙂", "a<|endoftext|> b",
             "   a\u0085b", "word " * 3000, "##!! " * 40, "the end.\n" * 5]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


def test_ids_equal_the_library_for_every_kind_of_character(library):
    encoder = load_encoder(vocabulary_path())
    for first in range(0x20, 0x30000, 64):
        text = "".join(f"a{chr(c)}{chr(c)} 1" for c in range(first, first + 64) if not 0xD800 <= c < 0xE000)
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, hex(first)


def test_spliced_chunks_equal_the_whole_encoding(library):
    encoder = load_encoder(vocabulary_path())
    rng = random.Random(5)
    for _ in range(150):
        parts = ["word", " ", "  ", "\n", "é", "🙂", "123", "don't", "<|endoftext|>", "abcdefghijklmnop", ",", "\t "]
        text = "".join(rng.choices(parts, k=rng.randint(1, 200)))
        want = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text, chunk=rng.randint(5, 60), overlap=rng.randint(1, 20)).tolist() == want


def test_counts_of_odd_rows(spark, library):
    rows = [(i, t, 7) for i, t in enumerate(ODD_TEXTS)] + [(0, None, 7), (None, "a b", None)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), vocabulary_path()).collect()
    assert len(got) == len(rows)
    for r in got:
        text = r["text"] or ""
        assert r["n_bytes"] == len(text.encode())
        assert r["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert r["over_limit"] == (r["n_tokens"] > 1024)


def fill(runs, histogram, capacity):
    """Expand a plan to items and check that no sequence overlaps, has holes or overflows."""
    sequences = {}
    runs = sorted(runs)
    for i, (length, first, sequence, per, offset) in enumerate(runs):
        end = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == length else histogram[length]
        for k in range(end - first):
            sequences.setdefault(sequence + k // per, []).append((offset + k % per * length, length))
    for items in sequences.values():
        at = 0
        for offset, length in sorted(items):
            assert offset == at
            at += length
        assert at <= capacity
    assert sum(map(len, sequences.values())) == sum(histogram.values())
    return len(sequences)


def fewest(items, capacity):
    """Smallest number of bins, by trying everything."""
    best = [len(items)]

    def put(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(items):
            best[0] = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + items[i] <= capacity:
                put(i + 1, bins[:b] + [bins[b] + items[i]] + bins[b + 1:])
        put(i + 1, [*bins, items[i]])

    put(0, [])
    return best[0]


def test_plans_are_valid_and_near_the_optimum():
    rng = random.Random(1)
    extra = 0
    for _ in range(200):
        capacity = rng.choice([10, 17, 30])
        items = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 9))), reverse=True)
        histogram = {x: items.count(x) for x in items}
        used, best = fill(plan_packing(histogram, capacity), histogram, capacity), fewest(items, capacity)
        assert used <= best + 1
        extra += used - best
    assert extra <= 10
    lengths = [(int(rng.lognormvariate(6.2, 1.1)) % 2048) + 1 for _ in range(20_000)]
    histogram = {x: lengths.count(x) for x in set(lengths)}
    assert fill(plan_packing(histogram, 2048), histogram, 2048) <= sum(lengths) / 2048 + 5
    assert plan_packing({}, 10) == []


def test_packed_pieces_hold_every_token(spark, library):
    rows = [(i, t, 1) for i, t in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], 1)] * 2
    frame = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    got = pack_documents(frame, vocabulary_path(), capacity=64).collect()
    sequences, lengths = {}, {}
    for r in got:
        ids = np.array([*library.encode(ODD_TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
        assert r["piece"] == 0 or r["length"] == 64
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        lengths[r["doc_id"]] = lengths.get(r["doc_id"], 0) + r["length"]
        assert len(ids) * (3 if r["doc_id"] == 3 else 1) >= lengths[r["doc_id"]]
    for items in sequences.values():
        ends = [o + n for o, n in sorted(items)]
        assert [o for o, _ in sorted(items)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert pack_documents(frame.limit(0), vocabulary_path()).count() == 0
