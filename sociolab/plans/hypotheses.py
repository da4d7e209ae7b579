"""The preregistered hypothesis tests, run together and listed with their expected effects.

Network game (Bonferroni alpha 0.05 / 8): clustered logits of cooperation
over rounds per condition, the Fluid-by-round interaction, the rank-sum test
of degree variance, tie breaking between cooperators, and cooperation by
neighbour count.  Group game (alpha 0.05 / 5): random-intercept logits of
connection and cooperation on in-group targets, rounds and conditions.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociolab.operators.memo import stored
from sociolab.plans import bayes, models, network_game
from sociolab.sources.logs import read_log
from sociolab.sources.tables import read_table

# Preregistered tests: id, what is tested, outcome, predictor, measure and size of the expected effect.
GAME1_HYPOTHESES = [
    ("4.1.1", "cooperation falls over rounds when ties never change", "action", "round", "odds ratio", 0.83),
    ("4.1.2", "cooperation falls over rounds when ties change at random", "action", "round", "odds ratio", 0.89),
    ("4.1.3", "cooperation falls over rounds when players rewire slowly", "action", "round", "odds ratio", 0.8),
    ("4.1.4", "cooperation holds up better over rounds when players rewire fast", "action", "fluid_dummy:round", "odds ratio", 1.15),
    ("4.2.1", "fast rewiring spreads the number of ties more unevenly", "var_degree", "condition", "z", -4.6),
    ("4.2.2", "two cooperators break their tie less often than a mixed pair", "break_tie", "CC", "odds ratio", 0.1),
    ("4.2.3", "two cooperators break their tie less often than two defectors", "break_tie", "CC", "odds ratio", 0.05),
    ("4.2.4", "players with more neighbours cooperate more when rewiring is fast", "action", "num_neighbors", "odds ratio", 1.19),
]
GAME2_HYPOTHESES = [
    ("1.1", "players connect more with their own group", "connect", "ingroup", "odds ratio", 1.5),
    ("1.2", "cooperation rises over fifteen rounds", "decision0d1c", "round_num", "odds ratio", 1.5),
    ("2.1", "biased pairing strengthens cooperation within the group", "decision0d1c", "ingroup:biased", "odds ratio", 1.25),
    ("3.1", "the number of groups changes how much players connect within theirs", "connect", "ingroup:identities", "odds ratio", 1.5),
    ("3.2", "the number of groups changes how much players cooperate within theirs", "decision0d1c", "ingroup:identities", "odds ratio", 1.25),
]
ALPHA = 0.05
# Model fits submitted to Spark at the same time.
PARALLEL_FITS = 2

REPORT_SCHEMA = ("hypothesis string, game int, description string, dv string, iv string, expected_measure string, expected double, "
                 "term string, estimate double, std_error double, statistic double, p double, n long, alpha double, "
                 "significant int")


def _logit_rows(df: DataFrame, y: str, terms: list[str], cluster_sets, signs):
    x = bayes.term_columns(terms)
    fit, cov = models.clustered_logit(df, y, x, cluster_sets=cluster_sets, signs=signs)[()]
    return [(t, e, s, z, p, fit.n) for t, e, s, z, p in models.coef_rows(fit, cov)]


def hypothesis_report(log: DataFrame, crosswalk: DataFrame) -> DataFrame:
    with stored(log, *network_game.SHARED):
        rs = models.rank_sum(network_game.degree_variance(log), "var_degree", "condition", "Fluid")
        tables = bayes.game1_tables(log, crosswalk)
    coop = tables["cooperation"]
    rew = tables["rewire"].withColumn("pid", F.col("playerid")).withColumn("CC", F.col("CC").cast("double"))
    two_way, signs = models.TWO_WAY, models.TWO_WAY_SIGNS
    specs = {
        "4.1.1": (coop.filter(F.col("condition") == "Static"), "action", ["round"], two_way, signs),
        "4.1.2": (coop.filter(F.col("condition") == "Random"), "action", ["round"], two_way, signs),
        "4.1.3": (coop.filter(F.col("condition") == "Viscous"), "action", ["round"], [["pid"]], [1]),
        "4.1.4": (coop, "action", ["fluid_dummy", "round", "fluid_dummy:round"], two_way, signs),
        "4.2.2": (rew.filter(F.col("state").isin("CC", "CD", "DC")), "break_tie", ["CC"], two_way, signs),
        "4.2.3": (rew.filter(F.col("state").isin("CC", "DD")), "break_tie", ["CC"], two_way, signs),
        "4.2.4": (coop.filter(F.col("condition") == "Fluid"), "action", ["num_neighbors"], two_way, signs),
    }
    # the fits are small, independent Spark jobs: running them side by side fills the cluster
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        futures = {h: pool.submit(_logit_rows, *spec) for h, spec in specs.items()}
        results = {h: f.result() for h, f in futures.items()}
    for t in tables.values():
        t.unpersist()
    results["4.2.1"] = [("W", rs["w"], None, rs["w"], rs["p"], (rs["n1"] or 0) + (rs["n2"] or 0))]
    rows = []
    alpha1 = ALPHA / len(GAME1_HYPOTHESES)
    for hid, desc, dv, iv, measure, expected in GAME1_HYPOTHESES:
        for term, est, se, stat, p, n in results[hid]:
            sig = None if p is None else int(p < alpha1)
            rows.append((hid, 1, desc, dv, iv, measure, expected, term, est, se, stat, p, n, alpha1, sig))
    mixed = bayes.mixed_logit(log, crosswalk, models=[h[0] for h in GAME2_HYPOTHESES]).collect()
    alpha2 = ALPHA / len(GAME2_HYPOTHESES)
    for hid, desc, dv, iv, measure, expected in GAME2_HYPOTHESES:
        for r in mixed:
            if r.model != hid:
                continue
            sig = None if r.p is None else int(r.p < alpha2)
            rows.append((hid, 2, desc, dv, iv, measure, expected, r.term, r.estimate, r.std_error, r.z, r.p, r.n, alpha2, sig))
    return log.sparkSession.createDataFrame(rows, REPORT_SCHEMA)


def run_hypothesis_report(spark, data_dir):
    return hypothesis_report(read_log(spark, data_dir), read_table(spark, data_dir, "crosswalk"))
