"""The digests that the queries derive from spans, on the small document table."""

import hashlib

from sociolab.llm import personal, secrets


def digest(spans):
    return hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, e, k in spans).encode()).hexdigest()


def test_personal_data_digests(spark, sf0001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = personal.run_personal_data(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = personal.find_patterns(texts[r["doc_id"]])
        assert r["base_sha256"] == digest(found)
        assert [r[f"n_{k}"] for k in personal.KINDS] == [sum(f[2] == k for f in found) for k in personal.KINDS]


def test_secret_digests(spark, sf001):
    rows = secrets.run_secret_scan(spark, sf001).collect()
    assert {r["base_sha256"] for r in rows if not r["spans"]} == {digest([])}
    assert any(r["n_assign"] and r["n_hex"] for r in rows)
