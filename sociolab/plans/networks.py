"""Network metrics of the group-identity game's final networks.

Each game-2 session's network is replayed from its connect and disconnect
events.  Metrics are computed for all sessions at once with joins and
aggregates keyed by session:

* degree and density from edge and vertex counts;
* transitivity from wedges, enumerated only from each edge's lower-degree end
  so hub vertices do not explode the join;
* diameter from bounds that a few joint breadth-first searches give;
* eigenvector centrality by joint subspace iteration of all networks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociolab.operators.centrality import leading_vectors
from sociolab.operators.distances import diameters
from sociolab.operators.events import pivot_events
from sociolab.operators.memo import per_log
from sociolab.sources.logs import game_rows, read_log

GAME = 2


@per_log
def final_edges(log: DataFrame, game: int = GAME) -> DataFrame:
    """Pairs whose latest connect comes after every disconnect of the pair in the same session."""
    rows = game_rows(log, game, ["Connected", "Disconnected"], ["playerId1", "playerId2"])
    ev = pivot_events(rows, ["playerId1", "playerId2"], {"playerId1": "p1", "playerId2": "p2"})
    ev = ev.filter(F.col("p1").isNotNull() & F.col("p2").isNotNull() & (F.col("p1") != F.col("p2")))
    pairs = ev.groupBy("session", F.least("p1", "p2").alias("a"), F.greatest("p1", "p2").alias("b")).agg(
        F.max(F.when(F.col("event") == "Connected", F.col("id"))).alias("_c"),
        F.max(F.when(F.col("event") == "Disconnected", F.col("id"))).alias("_d"))
    return pairs.filter(F.col("_c").isNotNull() & (F.col("_d").isNull() | (F.col("_c") > F.col("_d")))).select(
        "session", "a", "b")


def vertices(log: DataFrame, edges: DataFrame, game: int = GAME) -> DataFrame:
    """Logged-in players of each session plus every endpoint of its edges."""
    logins = (game_rows(log, game, ["clientLogIn"]).filter((F.col("data_name") == "clientId") & F.col("data_value").isNotNull())
              .select("session", F.col("data_value").alias("pid")))
    ends = edges.select("session", F.col("a").alias("pid")).unionByName(edges.select("session", F.col("b").alias("pid")))
    return logins.unionByName(ends).distinct()


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select("session", F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select("session", F.col("b").alias("u"), F.col("a").alias("v")))


def degrees(edges: DataFrame, verts: DataFrame) -> DataFrame:
    """Degree of every vertex, 0 for isolated ones."""
    d = _ends(edges).groupBy("session", F.col("u").alias("pid")).agg(F.count(F.lit(1)).alias("degree"))
    return verts.join(d, ["session", "pid"], "left").select(
        "session", "pid", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))


def network_degree(log: DataFrame) -> DataFrame:
    edges = final_edges(log)
    return degrees(edges, vertices(log, edges))


def triangles(edges: DataFrame, deg: DataFrame) -> DataFrame:
    """Triangle count per session using degree-ordered wedges."""
    d = deg.select("session", "pid", "degree")
    e = (edges.join(d.withColumnRenamed("pid", "a").withColumnRenamed("degree", "da"), ["session", "a"])
         .join(d.withColumnRenamed("pid", "b").withColumnRenamed("degree", "db"), ["session", "b"]))
    # orient each edge from its lower (degree, id) end to the higher one
    low_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = e.select("session", F.when(low_first, F.col("a")).otherwise(F.col("b")).alias("lo"),
                        F.when(low_first, F.col("b")).otherwise(F.col("a")).alias("hi"))
    w1 = oriented.alias("w1")
    w2 = oriented.alias("w2")
    wedges = w1.join(w2, (F.col("w1.session") == F.col("w2.session")) & (F.col("w1.lo") == F.col("w2.lo"))
                     & (F.col("w1.hi") < F.col("w2.hi"))).select(
        F.col("w1.session").alias("session"), F.col("w1.hi").alias("x"), F.col("w2.hi").alias("y"))
    closing = edges.select("session", F.col("a").alias("x"), F.col("b").alias("y"))
    # x < y as text, matching the stored orientation a < b of every edge
    closed = wedges.join(closing, ["session", "x", "y"], "left_semi")
    return closed.groupBy("session").agg(F.count(F.lit(1)).alias("triangles"))


def assortativity(edges: DataFrame, deg: DataFrame) -> DataFrame:
    """Pearson correlation of endpoint degrees over both orientations of every edge."""
    d = deg.select("session", "pid", F.col("degree").cast("double").alias("k"))
    ends = (_ends(edges).join(d.withColumnRenamed("pid", "u").withColumnRenamed("k", "ku"), ["session", "u"])
            .join(d.withColumnRenamed("pid", "v").withColumnRenamed("k", "kv"), ["session", "v"]))
    s = ends.groupBy("session").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ku").alias("sx"), F.sum("kv").alias("sy"),
        F.sum(F.col("ku") * F.col("kv")).alias("sxy"), F.sum(F.col("ku") * F.col("ku")).alias("sxx"),
        F.sum(F.col("kv") * F.col("kv")).alias("syy"))
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    vy = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    # a relative tolerance keeps rounding noise in a constant-degree graph from posing as variance
    tol = F.lit(1e-9) * F.col("sxx")
    r = F.when((vx > tol) & (vy > tol), cov / F.sqrt(vx * vy))
    return s.select("session", r.alias("assortativity"))


def network_summary(log: DataFrame) -> DataFrame:
    """One row per game-2 session with density, reciprocity, transitivity, diameter and assortativity."""
    from sociolab.plans.network_game import sessions

    edges = final_edges(log)
    verts = vertices(log, edges)
    deg = degrees(edges, verts)
    base = sessions(log).filter(F.col("game") == GAME).select("session")
    counts = deg.groupBy("session").agg(
        F.count(F.lit(1)).alias("n"), (F.sum("degree") / 2).cast("long").alias("m"),
        F.sum(F.col("degree") * (F.col("degree") - 1) / 2).alias("triples"))
    tri = triangles(edges, deg)
    dia = diameters(edges.withColumnRenamed("session", "graph")).withColumnRenamed("graph", "session")
    asr = assortativity(edges, deg)
    out = (base.join(counts, "session", "left").join(tri, "session", "left").join(dia, "session", "left")
           .join(asr, "session", "left"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    m = F.coalesce(F.col("m"), F.lit(0)).cast("long")
    density = F.when(n >= 2, 2.0 * m / (n * (n - 1)))
    recip = F.when(m > 0, F.lit(1.0))
    trans = F.when(F.col("triples") > 0, 3.0 * F.coalesce(F.col("triangles"), F.lit(0)) / F.col("triples"))
    diameter = F.when(m == 0, F.lit(0)).otherwise(F.col("diameter")).cast("int")
    return out.select("session", n.alias("n"), m.alias("m"), density.alias("density"), recip.alias("reciprocity"),
                      trans.alias("transitivity"), diameter.alias("diameter"), "assortativity")


def eigenvector_centrality(edges: DataFrame, verts: DataFrame, scope: str = "session") -> DataFrame:
    """Leading eigenvector of each session's final network, scaled to a maximum of 1.

    ``scope='global'`` treats all sessions as one graph.  Sessions without edges give 1 for every player.
    """
    if scope not in ("session", "global"):
        raise ValueError("scope must be 'session' or 'global'")
    graph = F.col("session") if scope == "session" else F.lit("all")

    def vertex(name):
        return F.struct("session", F.col(name).alias("pid"))

    found = leading_vectors(edges.select(graph.alias("graph"), vertex("a").alias("a"), vertex("b").alias("b")),
                            verts.select(graph.alias("graph"), vertex("pid").alias("v")))
    return found.select("v.session", "v.pid", "centrality")


def run_final_edges(spark, data_dir):
    return final_edges(read_log(spark, data_dir))


def run_network_degree(spark, data_dir):
    return network_degree(read_log(spark, data_dir))


def run_network_summary(spark, data_dir):
    return network_summary(read_log(spark, data_dir))


def run_eigenvector_centrality(spark, data_dir):
    log = read_log(spark, data_dir)
    edges = final_edges(log)
    return eigenvector_centrality(edges, vertices(log, edges))


def identity_fusion_table(log: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Post-game identity-fusion scales with score, final group, propensity and network position.

    One row per game-2 session and player with a DIFI answer and a final
    score (inner joins), carrying the player's final-round group and the
    session's final cooperation rate, their group-game cooperation
    propensity, degree and eigenvector centrality, and the session's network
    summary.
    """
    from sociolab.plans.describe import player_propensity
    from sociolab.plans.group_game import final_round_state
    from sociolab.plans.models import difi_scores

    edges = final_edges(log)
    verts = vertices(log, edges)
    deg = degrees(edges, verts)
    cent = eigenvector_centrality(edges, verts)
    prop = player_propensity(log, crosswalk, game=2).select("pid", "empanel_id", F.col("propensity").alias("propensity"))
    out = (difi_scores(log).join(final_round_state(log), ["session", "pid"])
           .join(prop, "pid").join(deg, ["session", "pid"]).join(cent, ["session", "pid"])
           .join(network_summary(log), "session"))
    return out.select("session", "pid", "empanel_id", "distanceScale", "overlapScale", "score", "final_group",
                      "final_coop", "propensity", "degree", "centrality", "n", "m", "density", "reciprocity",
                      "transitivity", "diameter", "assortativity")


def run_identity_fusion_table(spark, data_dir):
    from sociolab.sources.tables import read_table

    return identity_fusion_table(read_log(spark, data_dir), read_table(spark, data_dir, "crosswalk"))
