"""Whiten embeddings: centre them, turn them onto their principal components and scale each to variance 1.

Vectors are first rounded to whole steps.  Their sums and products are then exact whole
numbers, so the result depends neither on the order of rows nor on how they are split,
and a mean far from zero costs no precision.  Spark adds up the products, of which
there are only as many as pairs of dimensions.  The components come from that matrix:
a Cholesky factorisation with pivots gives a triangular factor, and rotations of the
factor's columns until they are orthogonal (one-sided Jacobi) give their lengths, the
roots of the eigenvalues, and directions, the components.  Small eigenvalues keep their
relative precision this way.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sociolab.llm.texts import read_table, store

EPS = np.finfo(float).eps
MAX_SWEEPS = 60
# Steps per unit, and the number that a zero becomes.
STEPS = 1024
ZERO = 100_000
# Entries are held within this many steps, so that whole numbers stay exact.
LARGEST = 2 ** 52


def quantise(vectors: DataFrame, vector: str = "embedding", out: str = "steps", steps: int = STEPS, zero: int = ZERO) -> DataFrame:
    """Add ``out``, the vector in whole steps, and leave out rows that have no complete vector.

    Rows whose vector is null, or has an entry that is null, NaN or infinite, are dropped.
    """
    whole = vectors.where(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    return whole.withColumn(out, F.transform(vector, lambda c: F.floor(F.greatest(F.least(
        F.floor(c.cast("double") * steps), F.lit(LARGEST)), F.lit(-LARGEST))) + F.lit(zero)))


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    column = batch.column(batch.schema.get_field_index(name))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of each two columns, as Python integers."""
    largest = int(np.abs(rows).max(initial=0))
    if largest ** 2 * len(rows) < 2 ** 53:
        return (rows.T.astype(float) @ rows.astype(float)).astype(np.int64).astype(object)
    return rows.T.astype(object) @ rows.astype(object)


def _decimals(values) -> pa.Array:
    return pa.array([int(v) for v in values], type=pa.decimal128(38, 0))


def column_sums(vectors: DataFrame, column: str) -> tuple[int, list[int]]:
    """Number of vectors and the sum of each dimension, for the most frequent number of dimensions (of equals the largest)."""
    def run(batches):
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            lengths = pc.list_value_length(batch.column(0))
            for length in pc.unique(lengths).to_pylist():
                part = _matrix(batch.filter(pc.equal(lengths, length)), column) if length else np.zeros((0, 0), dtype=np.int64)
                count, total = sums.get(length, (0, np.zeros(length, dtype=object)))
                sums[length] = count + len(part), total + part.astype(object).sum(axis=0)
        for length, (count, total) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([length] * length, pa.int32()), pa.array(range(length), pa.int32()), pa.array([count] * length, pa.int64()), _decimals(total)],
                names=["length", "dim", "n", "total"])

    rows = (vectors.select(column).mapInArrow(run, "length int, dim int, n long, total decimal(38,0)")
            .groupBy("length", "dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
    if not rows:
        return 0, []
    n, length = max((r["n"], r["length"]) for r in rows)
    return n, [int(r["total"]) for r in sorted(rows, key=lambda r: r["dim"]) if r["length"] == length]


def centred_products(vectors: DataFrame, column: str, centre: list[int]) -> np.ndarray:
    """Sum over all vectors of the products of each two dimensions' distances from ``centre``, exact."""
    size = len(centre)
    origin = np.array(centre, dtype=np.int64)
    upper = np.triu_indices(size)

    def run(batches):
        total = np.zeros((size, size), dtype=object)
        for batch in batches:
            total += _products(_matrix(batch, column) - origin)
        yield pa.RecordBatch.from_arrays([pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), _decimals(total[upper])],
                                         names=["i", "j", "total"])

    out = np.zeros((size, size), dtype=object)
    for r in (vectors.where(F.size(column) == size).select(column).mapInArrow(run, "i int, j int, total decimal(38,0)")
              .groupBy("i", "j").agg(F.sum("total").alias("total")).collect()):
        out[r["i"], r["j"]] = out[r["j"], r["i"]] = int(r["total"])
    return out


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``, one column per rank of the matrix.

    The largest remaining variance is taken first, so the factor is lower triangular once
    its rows are put in the order in which they were taken.
    """
    rest = np.diag(matrix).astype(float).copy()
    factor = np.zeros(matrix.shape)
    tolerance = len(matrix) * EPS * rest.max(initial=0.0)
    free = np.ones(len(matrix), dtype=bool)
    for k in range(len(matrix)):
        pivot = int(np.argmax(np.where(free, rest, -np.inf)))
        if rest[pivot] <= tolerance:
            return factor[:, :k]
        free[pivot] = False
        factor[pivot, k] = root = np.sqrt(rest[pivot])
        factor[free, k] = (matrix[free, pivot] - factor[free, :k] @ factor[pivot, :k]) / root
        rest -= factor[:, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; ``factor @ factor.T`` stays as it is.

    Each step turns disjoint pairs at once, and a sweep meets every pair once.
    """
    size, columns = factor.shape
    work = np.hstack([factor, np.zeros((size, columns % 2))])
    count = work.shape[1]
    for _ in range(MAX_SWEEPS):
        order, worst = list(range(count)), 0.0
        for _ in range(count - 1):
            p, q = order[:count // 2], order[:count // 2 - 1:-1]
            a, b = work[:, p], work[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            scale = np.sqrt(aa * bb)
            cosine = np.divide(np.abs(ab), scale, out=np.zeros_like(ab), where=scale > 0)
            worst = max(worst, cosine.max())
            turn = cosine > EPS
            slope = np.divide(bb - aa, 2 * ab, out=np.zeros_like(ab), where=turn)
            tangent = np.where(turn, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            c = 1 / np.hypot(1.0, tangent)
            work[:, p], work[:, q] = c * (a - tangent * b), c * (b + tangent * a)
            order = [order[0], order[-1], *order[1:-1]]
        if worst <= size * EPS:
            break
    return work[:, :columns]


@dataclass
class Whitening:
    """What turns whole-step vectors into whitened ones.

    ``means`` are exact fractions ``totals / n``; ``components`` has one unit column per
    component, in falling order of ``eigenvalues``; ``variance`` is the sum of all variances.
    """
    n: int
    totals: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float

    @property
    def explained(self) -> list[float]:
        return [float(e / self.variance) for e in self.eigenvalues]


def fit_whitening(vectors: DataFrame, column: str = "steps", components: int = 8) -> Whitening:
    """Principal components of all vectors in ``column`` (whole numbers), at most ``components`` of them.

    Repeated rows count as often as they occur.  Directions without variance are no
    components; an empty table or equal vectors give none.  Where rows differ in their
    number of dimensions, those with the most frequent number are used.
    """
    n, totals = column_sums(vectors, column)
    centre = [round(Fraction(t, n)) for t in totals]
    products = centred_products(vectors, column, centre)
    rest = np.array([t - n * c for t, c in zip(totals, centre)], dtype=object)
    # whole numbers until the one division
    covariance = np.array((n * products - np.outer(rest, rest)) / (n * n), dtype=float) if n else np.zeros((0, 0))
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    lengths = np.sqrt((columns ** 2).sum(axis=0))
    first = np.argsort(-lengths, kind="stable")[:components]
    return Whitening(n, totals, columns[:, first] / lengths[first], lengths[first] ** 2, float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening, column: str = "steps") -> DataFrame:
    """Add ``whitened``, one number per component, and ``deviation``, to rows with as many dimensions as the model.

    ``deviation`` is the exact sum over dimensions of ``(n * x - total) ** 2``, the squared
    distance from the mean times ``n ** 2``.  Existing columns of these names are replaced.
    """
    n, size = model.n, len(model.totals)
    centre = np.array([round(Fraction(t, n)) for t in model.totals], dtype=np.int64)
    rest = [t - n * int(c) for t, c in zip(model.totals, centre)]
    offset = np.array([r / n for r in rest])
    turn = model.components / np.sqrt(model.eigenvalues)
    rows = vectors.drop("whitened", "deviation").where(F.size(column) == size)

    def squares(distance: np.ndarray) -> pa.Array:
        bound = n * int(np.abs(distance).max(initial=0)) + n
        kind = np.int64 if bound ** 2 * size < 2 ** 63 else object
        scaled = distance.astype(kind) * n - np.array(rest, dtype=kind)
        return _decimals((scaled * scaled).sum(axis=1))

    def run(batches):
        for batch in batches:
            distance = _matrix(batch, column) - centre
            values = (distance - offset) @ turn
            ends = np.arange(len(values) + 1, dtype=np.int32) * turn.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel())), squares(distance)],
                                             names=[*batch.schema.names, "whitened", "deviation"])

    added = [T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.DecimalType(38, 0))]
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, *added]))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Largest distance of an entry of the covariance of ``column`` from the identity matrix; 0 without rows."""
    def run(batches):
        for batch in batches:
            values = _matrix(batch, column)
            # a column of ones gives the count and the sums along with the products
            values = np.hstack([values, np.ones((len(values), 1))])
            i, j = np.indices((values.shape[1],) * 2)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array((values.T @ values).ravel())],
                                             names=["i", "j", "total"])

    rows = whitened.select(column).mapInArrow(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if not rows:
        return 0.0
    size = max(r["i"] for r in rows)
    total = np.zeros((size + 1, size + 1))
    for r in rows:
        total[r["i"], r["j"]] = r["total"]
    means = total[:size, size] / total[size, size]
    covariance = total[:size, :size] / total[size, size] - np.outer(means, means)
    return float(np.abs(covariance - np.eye(size)).max(initial=0.0))


def run_whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every complete embedding, one row each, with how well they fit."""
    vectors = quantise(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")).select("vec_id", "steps")
    model = fit_whitening(vectors)
    if not len(model.eigenvalues):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = store(whiten(vectors, model).drop("steps"))
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("_i", "whitened"))
            .select("vec_id", (F.col("_i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                    F.array(*[F.lit(e) for e in model.explained])[F.col("_i")].alias("explained"),
                    F.lit(identity_error(rows)).alias("identity_error")))
