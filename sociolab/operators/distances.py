"""Diameters of many graphs at once, without the distances between all pairs.

Breadth-first searches from 64 vertices of each graph run together: a vertex carries one
bit per search that has reached it, so a step is one join whatever the number of searches.
A search bounds how far its vertices are from their farthest vertex.  Searches go on only
from vertices that could still be farther apart than any pair found; in most networks
few are needed, in small ones the first 64 cover every vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sociolab.session import ensure_checkpoint_dir

SEARCHES = 64


def _search(links: DataFrame, sources: DataFrame) -> DataFrame:
    """``graph``, ``v``, ``hops`` and ``bits``: which searches reach a vertex first after how many hops."""
    found = new = sources.select("graph", "v", F.lit(0).alias("hops"), "bits").checkpoint()
    hops = 0
    while True:
        hops += 1
        reached = (new.join(links, ["graph", "v"]).groupBy("graph", F.col("to").alias("v")).agg(F.bit_or("bits").alias("bits")))
        seen = found.groupBy("graph", "v").agg(F.bit_or("bits").alias("_seen"))
        new = (reached.join(seen, ["graph", "v"], "left")
               .select("graph", "v", F.lit(hops).alias("hops"), F.expr("bits & ~coalesce(_seen, 0L)").alias("bits")).where("bits <> 0").checkpoint())
        if new.isEmpty():
            return found
        found = found.unionByName(new)


def _component_labels(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """``graph``, ``v`` and ``part``, the smallest vertex that can be reached."""
    labels = vertices.select("graph", "v", F.col("v").alias("part")).checkpoint()
    while True:
        nearby = labels.join(links, ["graph", "v"]).groupBy("graph", F.col("to").alias("v")).agg(F.min("part").alias("_near"))
        after = labels.join(nearby, ["graph", "v"]).select("graph", "v", F.least("part", "_near").alias("part"), (F.col("_near") < F.col("part")).alias("_moved")).checkpoint()
        labels = after.drop("_moved")
        if after.where("_moved").isEmpty():
            return labels


def diameters(edges: DataFrame) -> DataFrame:
    """``graph`` and ``diameter``, the longest of all finite shortest paths, from undirected edges ``graph``, ``a``, ``b``.

    Repeated edges and loops change nothing.  Graphs without edges are absent.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.where("a <> b")
    links = (pairs.select("graph", F.col("a").alias("v"), F.col("b").alias("to")).unionByName(
        pairs.select("graph", F.col("b").alias("v"), F.col("a").alias("to"))).distinct().checkpoint())
    # the farthest vertex from v is at least low and at most high hops away
    bounds = links.groupBy("graph", "v").agg(
        F.count("*").alias("degree"), F.lit(1).alias("low"), F.lit(None).cast("int").alias("high"), F.lit(None).cast("string").alias("part")).checkpoint()
    rounds = 0
    while True:
        best = bounds.groupBy("graph").agg(F.max("low").alias("diameter"))
        rest = bounds.join(best, "graph").where("high IS NULL OR high > diameter").drop("diameter")
        if rest.isEmpty():
            return best
        if rounds == 1:
            # some graphs need more than one round: from now on every connected part has searches of its own
            bounds = bounds.drop("part").join(_component_labels(links, bounds), ["graph", "v"]).checkpoint()
            rest = bounds.join(best, "graph").where("high IS NULL OR high > diameter").drop("diameter")
        part = Window.partitionBy("graph", "part")
        # half of the searches start where the farthest pair may be, half where they bound most others
        far, central = part.orderBy(F.desc_nulls_first("high"), F.desc("degree"), "v"), part.orderBy("low", "degree", F.desc("v"))
        chosen = (rest.withColumn("_far", F.row_number().over(far)).withColumn("_central", F.row_number().over(central))
                  .where((F.col("_far") <= SEARCHES // 2) | (F.col("_central") <= SEARCHES // 2))
                  .withColumn("_i", F.row_number().over(part.orderBy("v")) - 1))
        found = _search(links, chosen.select("graph", "v", F.expr("shiftleft(1L, _i)").alias("bits")))
        each = (found.join(bounds.select("graph", "v", "part"), ["graph", "v"])
                .withColumn("search", F.explode(F.sequence(F.lit(0), F.lit(SEARCHES - 1)))).where("bits & shiftleft(1L, search) <> 0"))
        depth = each.groupBy("graph", "part", "search").agg(F.max("hops").alias("_depth"))
        same = [F.col("e.graph") == F.col("d.graph"), F.col("e.part").eqNullSafe(F.col("d.part")), F.col("e.search") == F.col("d.search")]
        new = (each.alias("e").join(depth.alias("d"), same).groupBy("e.graph", "e.v").agg(
            F.max(F.greatest(F.col("hops"), F.col("_depth") - F.col("hops"))).alias("_low"), F.min(F.col("hops") + F.col("_depth")).alias("_high")))
        bounds = (bounds.join(new, ["graph", "v"], "left")
                  .select("graph", "v", "degree", F.greatest("low", "_low").alias("low"), F.least("high", "_high").alias("high"), "part").checkpoint())
        rounds += 1
