"""Leading eigenvectors of many graphs at once, whatever their sizes.

Each round multiplies the vectors of all graphs by their adjacency four times, one join
and one sum each, and takes the best combination of what came out: the vector itself, its
residual, two multiples of the residual, and the direction of the last step.  Only the
inner products of these five leave the vertices, thirty numbers per graph.  Every vector
stays a combination of multiples of the first one, all ones, so where several eigenvectors
share the largest eigenvalue the result is the ones vector's projection on them, the same
as the limit of plain repeated multiplication.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sociolab.session import ensure_checkpoint_dir

BASIS = ["x", "step", "r1", "r2", "r3"]
IMAGES = ["_x", "_step", "r2", "r3", "r4"]
PAIRS = list(combinations_with_replacement(range(len(BASIS)), 2))
# A graph is done when its residual is below this share of the eigenvalue.
TOLERANCE = 1e-11
# Entries below this share of the largest one are zero.
ZERO = 1e-9


def best_combination(products: np.ndarray, images: np.ndarray) -> tuple[float, np.ndarray]:
    """Largest eigenvalue within a basis, and the unit vector that has it as coefficients.

    ``products`` holds the inner products of the basis, ``images`` those with its multiples.
    """
    size = np.sqrt(np.diag(products))
    use = np.flatnonzero(size > 0)
    scale = np.outer(size[use], size[use])
    weights, axes = np.linalg.eigh(products[np.ix_(use, use)] / scale)
    sound = weights > 1e-12 * weights[-1]
    axes = axes[:, sound] / np.sqrt(weights[sound])
    values, vectors = np.linalg.eigh(axes.T @ (images[np.ix_(use, use)] / scale) @ axes)
    coefficients = np.zeros(len(size))
    coefficients[use] = axes @ vectors[:, -1] / size[use]
    return values[-1], coefficients if coefficients @ products[0] >= 0 else -coefficients


def _combine(value: pd.Series, products: pd.Series, images: pd.Series) -> pd.DataFrame:
    rows = []
    for old, *sums in zip(value, products, images, strict=True):
        full = np.zeros((2, len(BASIS), len(BASIS)))
        for matrix, entries in zip(full, sums, strict=True):
            for (i, j), entry in zip(PAIRS, entries, strict=True):
                matrix[i, j] = matrix[j, i] = entry
        if np.sqrt(full[0, 2, 2] / full[0, 0, 0]) <= TOLERANCE * old:
            rows.append((old, [1.0] + [0.0] * (len(BASIS) - 1), True))
        else:
            rows.append((*best_combination(*full), False))
    return pd.DataFrame(rows, columns=["value", "c", "done"])


def _multiply(state: DataFrame, links: DataFrame, sums: dict[str, str], keep: list[str]) -> DataFrame:
    """Add the neighbours' and the own value of columns up; the link to itself brings a vertex's other columns along."""
    own = F.col("v") == F.col("to")
    return state.join(links, ["graph", "v"]).groupBy("graph", F.col("to").alias("v")).agg(
        *[F.sum(c).alias(name) for name, c in sums.items()], *[F.max(F.when(own, F.col(c))).alias(c) for c in keep])


def leading_vectors(edges: DataFrame, vertices: DataFrame, max_rounds: int = 500) -> DataFrame:
    """``graph``, ``v`` and ``centrality``: each graph's leading eigenvector, scaled to a maximum of 1.

    ``edges`` (``graph``, ``a``, ``b``) are undirected; repeats and loops change nothing.
    ``vertices`` (``graph``, ``v``) hold the ends of all edges.  Vertices outside the parts
    with the largest eigenvalue get 0; a graph without edges gets 1 everywhere.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    vertices = vertices.select("graph", "v").distinct()
    pairs = edges.where("a <> b")
    links = (pairs.select("graph", F.col("a").alias("v"), F.col("b").alias("to"))
             .unionByName(pairs.select("graph", F.col("b").alias("v"), F.col("a").alias("to")))
             .unionByName(vertices.select("graph", "v", F.col("v").alias("to"))).distinct().repartition("graph", "v").checkpoint())
    state = vertices.select("graph", "v", F.lit(0.0).alias("value"), F.lit(1.0).alias("x"), F.lit(0.0).alias("step"))
    combine = pandas_udf(_combine, "struct<value:double,c:array<double>,done:boolean>")
    found = []
    for _ in range(max_rounds):
        wide = _multiply(state, links, {"_x": "x", "_step": "step"}, ["value", "x", "step"]).withColumn("r1", F.expr("_x - value * x"))
        kept = ["value", "x", "_x", "step", "_step", "r1"]
        for i in (2, 3, 4):
            wide = _multiply(wide, links, {f"r{i}": f"r{i - 1}"}, kept)
            kept = [*kept, f"r{i}"]
        wide = wide.checkpoint()
        inner = wide.groupBy("graph").agg(
            F.first("value").alias("value"), F.array(*[F.sum(F.col(BASIS[i]) * F.col(BASIS[j])) for i, j in PAIRS]).alias("products"),
            F.array(*[F.sum(F.col(BASIS[i]) * F.col(IMAGES[j])) for i, j in PAIRS]).alias("images"))
        best = inner.select("graph", combine("value", "products", "images").alias("best"))
        moved = sum((F.col("best.c")[i] * F.col(BASIS[i]) for i in range(1, len(BASIS))), F.lit(0.0))
        state = wide.join(best, "graph").select(
            "graph", "v", F.col("best.value").alias("value"), (F.col("best.c")[0] * F.col("x") + moved).alias("x"),
            moved.alias("step"), F.col("best.done").alias("done")).checkpoint()
        found.append(state.where("done").select("graph", "v", "x"))
        state = state.where("NOT done").drop("done")
        if state.isEmpty():
            break
    else:
        raise RuntimeError(f"some graphs' centrality still changes after {max_rounds} rounds")
    x = found[0]
    for more in found[1:]:
        x = x.unionByName(more)
    share = F.col("x") / F.col("_top")
    return (x.join(x.groupBy("graph").agg(F.max("x").alias("_top")), "graph")
            .select("graph", "v", F.when(share > ZERO, share).otherwise(0.0).alias("centrality")))
