"""Gradients against differences, held-out accuracy on the labelled table, and odd rows."""

import numpy as np

from sociolab.llm.quality import AttentionModel, encode_passages, held_out, run_quality_scores, score_quality, train_quality


def test_gradient_equals_differences():
    rng = np.random.default_rng(0)
    x, passages, labels = rng.random((7, 5)), np.array([2, 1, 4]), np.array([1.0, 0, 1])
    model = AttentionModel().fit(x, passages, labels, steps=3)

    def loss():
        p = model._forward(x, passages)["score"]
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for name, gradient in model._gradient(x, passages, labels).items():
        w = model.weights[name]
        flat = np.atleast_1d(w).ravel()
        for i in range(0, flat.size, max(1, flat.size // 5)):
            ends = []
            for step in (1e-5, -1e-5):
                moved = flat.copy()
                moved[i] += step
                model.weights[name] = moved.reshape(np.shape(w))
                ends.append(loss())
            model.weights[name] = w
            assert abs((ends[0] - ends[1]) / 2e-5 - np.ravel(gradient)[i]) < 1e-4, name


def test_passages():
    x, passages = encode_passages(["", "a b", " ", "word " * 1000, "é"])
    assert passages.tolist() == [1, 1, 1, 9, 1] and np.isfinite(x).all()


def test_held_out_accuracy(spark, sf001):
    scores = run_quality_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scores.join(labels, "doc_id").where("held_out").select("predicted", "quality").collect()
    assert len(rows) > 50
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95


def test_odd_rows(spark):
    frame = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "a b c", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, None), (None, 1)], "doc_id long, quality int")
    assert [r["score"] for r in score_quality(frame, train_quality(frame, labels.limit(0))).collect()] == [1.0] * 4
    got = score_quality(frame, train_quality(frame, labels)).collect()
    assert len(got) == 4 and all(0 <= r["score"] <= 1 for r in got)
    assert score_quality(frame.limit(0), AttentionModel()).where(held_out()).count() == 0
