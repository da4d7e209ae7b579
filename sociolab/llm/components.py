"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociolab.session import ensure_checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (columns ``u`` and ``v``, no nulls).

    Every round hangs larger neighbours under the smallest neighbour, first among
    the larger ones and then among the smaller ones, until nothing moves; the
    number of rounds grows with the logarithm of the graph's size.  Edges stay in
    Spark, and each round is stored in the checkpoint folder.  Returns ``node`` and
    ``component`` for the nodes that have an edge to another node.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    # u is the larger end throughout
    stars = (edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .distinct().checkpoint())
    state = _state(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        # each larger neighbour of u goes under the smallest node around u
        larger = (both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .where("u <> v").distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        # u and its smaller neighbours go under the smallest of them
        stars_next = (larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                      .unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        before, state, stars = state, _state(stars_next), stars_next
        if before == state:
            break
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
