"""Document quality by attention over passages (multiple-instance learning).

Only whole documents have labels, but what spoils one is often a part of it.  Every
passage is encoded from how its characters and words follow each other; gated
attention weighs the passages, and the weighted mean gives the document's score.
Encoder, attention and score are learned together from the document labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sociolab.llm.texts import blocks, map_texts, read_table

PASSAGE_BYTES = 600
THRESHOLD = 0.7
# Labelled documents used for training, at most: the only bounded sample here.
TRAINING_DOCUMENTS = 4_000
HIDDEN = 16
STEPS = 300

# Kinds of characters: pairs of neighbouring kinds are counted per passage.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", bytes(range(128, 256)), b".?", b",;:",
          b"!", b"#", b"$%&", b"*", b"|<>", b"'\"()-", b"/@_=+"]
_KIND = np.full(256, len(_KINDS), dtype=np.int64)
for _i, _members in enumerate(_KINDS):
    _KIND[list(_members)] = _i
_N = len(_KINDS) + 1
FEATURES = _N * _N + 3


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and how many passages each text has; an empty text has one without features."""
    data = [t.encode() for t in texts]
    sizes = np.array([len(d) for d in data])
    passages = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    before = np.cumsum(passages) - passages
    whole = np.frombuffer(b"".join(data), dtype=np.uint8)
    total = int(passages.sum())
    if not len(whole):
        return np.zeros((total, FEATURES), dtype=np.float32), passages
    place = np.arange(len(whole)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = np.repeat(before, sizes) + place // PASSAGE_BYTES
    kind = _KIND[whole]
    same = passage[1:] == passage[:-1]
    pairs = np.bincount((passage[1:] * _N * _N + kind[:-1] * _N + kind[1:])[same], minlength=total * _N * _N)
    pairs = np.sqrt(pairs.reshape(total, -1) / np.maximum(np.bincount(passage, minlength=total), 1)[:, None])
    # words by their first eight bytes and length: how often one repeats the last, or any other of the passage
    space = (kind == 3) | (kind == 4)
    first = np.flatnonzero(~space & np.concatenate([[True], space[:-1] | ~same]))
    last = np.flatnonzero(~space & np.concatenate([space[1:] | ~same, [True]])) + 1
    padded = np.concatenate([whole, np.zeros(8, dtype=np.uint8)])
    word = (last - first).astype(np.uint64) << np.uint64(56)
    for k in range(7):
        word |= np.where(first + k < last, padded[first + k], 0).astype(np.uint64) << np.uint64(8 * k)
    owner = passage[first]
    words = np.maximum(np.bincount(owner, minlength=total), 1)
    again = owner[1:][(word[1:] == word[:-1]) & (owner[1:] == owner[:-1])]
    order = np.lexsort((word, owner))
    new = np.concatenate([[True], (np.diff(word[order]) != 0) | (np.diff(owner[order]) != 0)]) if len(order) else np.zeros(0, bool)
    extra = np.stack([np.bincount(again, minlength=total) / words, np.bincount(owner[order][new], minlength=total) / words,
                      np.log1p(words) / 5], axis=1)
    return np.concatenate([pairs, extra], axis=1).astype(np.float32), passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and document score; without weights every document scores 1."""

    weights: dict[str, np.ndarray] | None = None

    def _forward(self, x: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.cumsum(passages) - passages
        document = np.repeat(np.arange(len(passages)), passages)
        x = (x - w["mean"]) / w["spread"]
        h = np.maximum(x @ w["encode"] + w["encode_bias"], 0)
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        s = (t * g) @ w["attend"]
        a = np.exp(s - np.maximum.reduceat(s, starts)[document])
        a /= np.add.reduceat(a, starts)[document]
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "document": document, "starts": starts,
                "score": _sigmoid(z @ w["score"] + w["score_bias"])}

    def score(self, texts: list[str]) -> np.ndarray:
        if self.weights is None:
            return np.ones(len(texts))
        return np.concatenate([self._forward(*encode_passages(b))["score"] for b in blocks(texts, 200_000)]).astype(float)

    def _gradient(self, x, passages, labels) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(x, passages)
        error = (f["score"] - labels) / len(labels)
        dz = (error[:, None] * w["score"])[f["document"]]
        a = f["a"]
        da = (f["h"] * dz).sum(axis=1)
        ds = a * (da - np.add.reduceat(a * da, f["starts"])[f["document"]])
        both = ds[:, None] * w["attend"]
        dt, dg = both * f["g"] * (1 - f["t"] ** 2), both * f["t"] * f["g"] * (1 - f["g"])
        dh = (a[:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (f["h"] > 0)
        return {"encode": f["x"].T @ dh, "encode_bias": dh.sum(axis=0), "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg,
                "attend": (f["t"] * f["g"]).T @ ds, "score": f["z"].T @ error, "score_bias": error.sum()}

    def fit(self, x: np.ndarray, passages: np.ndarray, labels: np.ndarray, steps: int = STEPS, batch: int = 256) -> AttentionModel:
        """Adaptive gradient steps over random batches of documents, with a small penalty on large weights."""
        rng = np.random.default_rng(0)
        d = x.shape[1]
        scale = {"encode": (d, HIDDEN), "tanh": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "score": (HIDDEN,)}
        self.weights = {k: rng.normal(0, shape[0] ** -0.5, shape) for k, shape in scale.items()} | {
            "encode_bias": np.zeros(HIDDEN), "score_bias": np.zeros(()), "mean": x.mean(axis=0), "spread": x.std(axis=0) + 0.02}
        starts = np.cumsum(passages) - passages
        moments = {k: (0.0, 0.0) for k in (*scale, "encode_bias", "score_bias")}
        for step in range(1, steps + 1):
            chosen = rng.choice(len(labels), min(batch, len(labels)), replace=False)
            rows = np.concatenate([np.arange(starts[i], starts[i] + passages[i]) for i in chosen])
            for k, g in self._gradient(x[rows], passages[chosen], labels[chosen]).items():
                g = g + 1e-4 * self.weights[k]
                m, v = moments[k]
                m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
                moments[k] = m, v
                self.weights[k] = self.weights[k] - 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return self


def train_quality(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS, key: str = "doc_id",
                  text: str = "text", label: str = "quality") -> AttentionModel:
    """Fit the model on at most ``limit`` labelled documents, chosen by the hash of their key.

    Rows without key or label are left out.  Without any labelled document the model
    accepts everything.
    """
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(limit))
    # at most ``limit`` short rows are broadcast, so no text is shuffled
    sample = documents.select(key, text).join(F.broadcast(chosen), key).select("_label", text)

    def make():
        def encode(texts):
            parts = [encode_passages([t]) for t in texts]
            return [[x.tobytes() for x, _ in parts]]
        return encode

    rows = map_texts(sample, make, [("_features", "binary", pa.binary())], text).select("_label", "_features").collect()
    if not rows:
        return AttentionModel()
    features = [np.frombuffer(r["_features"], dtype=np.float32).reshape(-1, FEATURES) for r in rows]
    order = sorted(range(len(rows)), key=lambda i: rows[i]["_features"][:4096])  # the same sample trains the same model
    return AttentionModel().fit(np.concatenate([features[i] for i in order]), np.array([len(features[i]) for i in order]),
                                np.array([float(rows[i]["_label"]) for i in order]))


def score_quality(documents: DataFrame, model: AttentionModel, threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to each row.

    Only the text is read; a null one counts as empty.  Existing columns of these
    names are replaced.
    """
    scored = map_texts(documents, lambda: lambda texts: [model.score(texts)], [("score", "double", pa.float64())], text)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents that training never sees."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def train_on_tables(spark: SparkSession, data_dir: str, documents: DataFrame) -> AttentionModel:
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    return train_quality(documents, labels.where(~held_out()))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that has not seen the held-out quarter's labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(documents, train_on_tables(spark, data_dir, documents))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
