"""Hypothesis tests and out-of-sample prediction scoring.

Regressions use :mod:`sociolab.operators.glm` (collapsed binomial counts,
one Spark aggregation per Newton step).  Rank-based statistics (rank-sum
test, AUC, ROC, DeLong) work on counts per distinct value with skew-safe
cumulative sums, so they never sort all rows in one task.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociolab.functions.columns import file_date
from sociolab.operators.design import design
from sociolab.operators.glm import cluster_scores, cluster_vcov, coef_rows, collapse, fit_logit, fit_ols
from sociolab.operators.ranks import cumulative_sums
from sociolab.operators.stats import normal_two_sided_p, t_two_sided_p
from sociolab.plans import network_game as ng
from sociolab.plans.funnel import final_scores
from sociolab.plans.survey import SCALES, survey_scoring_table
from sociolab.sources.logs import read_log
from sociolab.sources.tables import read_table

# Sessions before this date train the prediction model; later sessions test it.
TRAIN_BEFORE = "2017-08-01"
TWO_WAY = [["session"], ["pid"], ["session", "pid"]]
TWO_WAY_SIGNS = [1, 1, -1]


def round_terms() -> dict:
    """Terms of ``action ~ 1 + round``."""
    return {"intercept": F.lit(1.0), "round": F.col("round")}


def fluid_terms() -> dict:
    """Terms of ``action ~ 1 + fluid_dummy * round``."""
    return {"intercept": F.lit(1.0), "fluid_dummy": F.col("fluid_dummy"), "round": F.col("round"),
            "fluid_dummy:round": F.col("fluid_dummy") * F.col("round")}


# ---------------------------------------------------------------------------
# Regressions
# ---------------------------------------------------------------------------

def logit_fit(log: DataFrame) -> DataFrame:
    """Cooperation on round, over all kept decisions ('All') and per condition."""
    dec = ng.kept_decisions(log)
    both = dec.select("condition", "action", "round").unionByName(
        dec.select(F.lit("All").alias("condition"), "action", "round"))
    fits = fit_logit(both, "action", round_terms(), ["condition"])
    rows = []
    for (cond,), fit in fits.items():
        for term, est, se, z, p in coef_rows(fit, fit.cov):
            rows.append((cond, term, fit.n, est, se, z, p, fit.status))
    return log.sparkSession.createDataFrame(
        rows, "condition string, term string, n long, estimate double, std_error double, z double, p double, status string")


def clustered_logit(df: DataFrame, y: str, terms: dict, groups=(), cluster_sets=None, signs=None):
    """Logistic fits per group with multi-way cluster-robust covariances."""
    cluster_sets = cluster_sets or TWO_WAY
    signs = signs or TWO_WAY_SIGNS
    keys = sorted({c for cs in cluster_sets for c in cs})
    groups = list(groups)
    data = collapse(df, y, terms, groups, keys).cache()
    fits = fit_logit(None, y, terms, groups, collapsed=data)
    group_types = [data.schema[g].dataType.simpleString() for g in groups]
    meats = cluster_scores(data, groups, group_types, fits, len(terms), cluster_sets)
    out = {}
    for key, fit in fits.items():
        cov = cluster_vcov(fit, meats, key, cluster_sets, signs) if fit.status == "ok" else None
        out[key] = (fit, cov)
    data.unpersist()
    return out


def cluster_robust_logit(log: DataFrame) -> DataFrame:
    """Fluid-by-round logit with errors clustered two ways, by session and by player."""
    dec = ng.kept_decisions(log)
    fits = clustered_logit(dec, "action", fluid_terms())
    fit, cov = fits[()]
    counts = dec.agg(F.count_distinct("session").alias("s"), F.count_distinct("pid").alias("p")).first()
    rows = [(t, e, s, z, p, fit.n, counts.s, counts.p) for t, e, s, z, p in coef_rows(fit, cov)]
    return log.sparkSession.createDataFrame(
        rows, "term string, estimate double, std_error double, z double, p double, n long, sessions long, players long")


def linked_traits(log: DataFrame, crosswalk: DataFrame, survey: DataFrame) -> DataFrame:
    """Kept decisions with the survey scales of the player's latest linked response."""
    from sociolab.plans.identity import empanel_lookup

    dec = ng.kept_decisions(log).join(empanel_lookup(crosswalk, "pid", "panel_id"), "pid")
    latest = (survey.distinct().filter(F.col("external_data_reference").isNotNull())
              .groupBy(F.col("external_data_reference").alias("panel_id"))
              .agg(F.max(F.struct("end_date", "response_id")).alias("_r"))
              .select("panel_id", F.col("_r.response_id").alias("response_id")))
    scores = survey_scoring_table(survey).drop("panel_id")
    return dec.join(latest, "panel_id").join(scores, "response_id")


def predictor_screen(log: DataFrame, crosswalk: DataFrame, survey: DataFrame) -> DataFrame:
    """One two-way clustered logit of cooperation per survey scale; all fits share each pass."""
    df = linked_traits(log, crosswalk, survey)
    long = df.select("session", "pid", "action", F.explode(F.array(*[
        F.struct(F.lit(s).alias("predictor"), F.col(s).cast("double").alias("x")) for s in SCALES])).alias("t")).select(
        "session", "pid", "action", "t.predictor", "t.x")
    fits = clustered_logit(long, "action", {"intercept": F.lit(1.0), "x": F.col("x")}, ["predictor"])
    rows = []
    for s in SCALES:
        fit, cov = fits.get((s,), (None, None))
        if fit is None:
            rows.append((s, 0, None, None, None, None))
            continue
        _, est, se, z, p = coef_rows(fit, cov)[1]
        rows.append((s, fit.n, est, se, z, p))
    return log.sparkSession.createDataFrame(
        rows, "predictor string, n long, estimate double, std_error double, z double, p double")


def group_predictor_screen(log: DataFrame, crosswalk: DataFrame, survey: DataFrame) -> DataFrame:
    """Clustered logits of group-game cooperation on each survey scale, age and gender.

    Gender enters as one indicator per value except the first in text order.
    """
    from sociolab.plans.group_game import cooperation_table

    latest = (survey.filter(F.col("external_data_reference").isNotNull())
              .groupBy(F.col("external_data_reference").alias("empanel_id"))
              .agg(F.max(F.struct("end_date", "response_id", F.col("q12_age").alias("age"), F.col("q11_gender").alias("gender"))).alias("_r"))
              .select("empanel_id", "_r.response_id", "_r.age", "_r.gender"))
    rows = (cooperation_table(log, crosswalk).select("session", F.col("playerid").alias("pid"), F.col("decision0d1c").alias("action"), "empanel_id")
            .filter(F.col("action").isNotNull()).join(latest, "empanel_id").join(survey_scoring_table(survey).drop("panel_id"), "response_id").cache())
    numeric = [*SCALES, "age"]
    long = rows.select("session", "pid", "action", F.explode(F.array(*[
        F.struct(F.lit(s).alias("predictor"), F.col(s).cast("double").alias("x")) for s in numeric])).alias("t")).select(
        "session", "pid", "action", "t.predictor", "t.x").filter(F.col("x").isNotNull())
    fits = clustered_logit(long, "action", {"intercept": F.lit(1.0), "x": F.col("x")}, ["predictor"])
    out = []
    for s in numeric:
        fit, cov = fits.get((s,), (None, None))
        estimate = coef_rows(fit, cov)[1][1:] if fit is not None else (None,) * 4
        out.append((s, None, fit.n if fit is not None else 0, *estimate))
    known = rows.filter(F.col("gender").isNotNull())
    terms = design(known, ["gender"])
    if len(terms) > 1:
        fit, cov = clustered_logit(known, "action", terms)[()]
        out += [("gender", term.split("=", 1)[1], fit.n, *rest) for term, *rest in coef_rows(fit, cov)[1:]]
    rows.unpersist()
    return log.sparkSession.createDataFrame(
        out, "predictor string, level string, n long, estimate double, std_error double, z double, p double")


def difi_scores(log: DataFrame) -> DataFrame:
    """Per game-2 session and player: the latest numeric distance scale and the final score."""
    from sociolab.functions.columns import to_number
    from sociolab.operators.events import pivot_events
    from sociolab.sources.logs import game_rows

    difi = pivot_events(game_rows(log, 2, ["DIFI"]), ["pid", "distanceScale", "overlapScale"])
    difi = difi.filter(F.col("pid").isNotNull()).groupBy("session", "pid").agg(
        F.max_by(F.struct(to_number("distanceScale").alias("distanceScale"), to_number("overlapScale").alias("overlapScale")),
                 "id").alias("_d"))
    difi = difi.select("session", "pid", "_d.distanceScale", "_d.overlapScale")
    fs = final_scores(log).filter(F.col("game") == 2).select("session", "pid", "score")
    return difi.join(fs, ["session", "pid"])


def ols_fit(log: DataFrame) -> DataFrame:
    """Identity-fusion distance scale on final score by least squares."""
    d = difi_scores(log).filter(F.col("distanceScale").isNotNull() & ~F.isnan("distanceScale"))
    fit = fit_ols(d, "distanceScale", {"intercept": F.lit(1.0), "score": F.col("score")})[()] if d.head(1) else None
    rows = []
    n = fit.n if fit else 0
    for term in ("intercept", "score"):
        rows.append((term, n, None, None, None, None))
    if fit is not None and fit.status == "ok" and n >= 3:
        rows = [(t, n, e, s, st, p) for t, e, s, st, p in coef_rows(fit, fit.cov, "t", fit.extra["df"])]
    return log.sparkSession.createDataFrame(rows, "term string, n long, estimate double, std_error double, t double, p double")


# ---------------------------------------------------------------------------
# Rank statistics
# ---------------------------------------------------------------------------

def _exact_rank_sum_p(n1: int, n2: int, w: float) -> float:
    """Exact two-sided p of the rank-sum statistic for untied samples (counting subsets)."""
    top = n1 * n2
    # ways[k][u]: subsets of size k of the first i ranks with statistic u, built rank by rank
    ways = np.zeros((n1 + 1, top + 1))
    ways[0, 0] = 1.0
    for i in range(1, n1 + n2 + 1):
        for k in range(min(i, n1), 0, -1):
            shift = i - k
            if shift <= n2:
                ways[k, shift:] += ways[k - 1, : top + 1 - shift]
    dist = ways[n1] / ways[n1].sum()
    u = int(round(w))
    lower = dist[: u + 1].sum()
    upper = dist[u:].sum()
    return float(min(1.0, 2.0 * min(lower, upper)))


def rank_sum(values: DataFrame, value: str, group: str, first) -> dict:
    """Two-sided Wilcoxon rank-sum test of group ``first`` against the rest."""
    v = values.filter(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"),
                                                        (F.col(group) == F.lit(first)).cast("int").alias("g1"))
    counts = v.groupBy("v").agg(F.count(F.lit(1)).alias("c"), F.sum("g1").alias("c1"))
    cum = cumulative_sums(counts.withColumn("_k", F.lit(0)), ["_k"], "v", ["c"])
    # mid-rank of a value: ranks before it plus the average position within its ties
    mid = F.col("before_c") + (F.col("c") + 1) / 2.0
    row = cum.agg(F.sum(F.col("c1") * mid).alias("r1"), F.sum("c1").alias("n1"), F.sum("c").alias("n"),
                  F.sum(F.col("c") ** 3 - F.col("c")).alias("ties"), F.max("c").alias("maxc")).first()
    n1 = int(row.n1 or 0)
    n = int(row.n or 0)
    n2 = n - n1
    if n1 == 0 or n2 == 0:
        return dict(n1=n1, n2=n2, w=None, p=None, method=None)
    w = row.r1 - n1 * (n1 + 1) / 2.0
    if row.maxc == 1 and n1 < 50 and n2 < 50:
        return dict(n1=n1, n2=n2, w=w, p=_exact_rank_sum_p(n1, n2, w), method="exact")
    mean = n1 * n2 / 2.0
    var = n1 * n2 / 12.0 * ((n + 1) - row.ties / (n * (n - 1)))
    if var <= 0:
        return dict(n1=n1, n2=n2, w=w, p=None, method="normal")
    diff = w - mean
    z = (diff - math.copysign(0.5, diff) if diff != 0 else 0.0) / math.sqrt(var)
    return dict(n1=n1, n2=n2, w=w, p=min(1.0, normal_two_sided_p(z)), method="normal")


def rank_sum_test(log: DataFrame) -> DataFrame:
    """Rank-sum test of per-session degree variance, Fluid against the other rewiring sessions."""
    dv = ng.degree_variance(log)
    r = rank_sum(dv, "var_degree", "condition", "Fluid")
    w = None if r["w"] is None else float(r["w"])
    p = None if r["p"] is None else float(r["p"])
    return log.sparkSession.createDataFrame([(r["n1"], r["n2"], w, p, r["method"])],
                                            "n1 long, n2 long, w double, p double, method string")


def score_counts(df: DataFrame, y: str, score: str, groups=()) -> DataFrame:
    """Positives and negatives per group and distinct score, with counts of lower scores."""
    groups = list(groups)
    c = df.groupBy(*groups, F.col(score).alias("score")).agg(
        F.count_if(F.col(y) == 1).alias("pos"), F.count_if(F.col(y) == 0).alias("neg"))
    if not groups:
        c = c.withColumn("_k", F.lit(0))
        groups = ["_k"]
    return cumulative_sums(c, groups, "score", ["pos", "neg"])


def auc_table(df: DataFrame, y: str, score: str, groups=()) -> DataFrame:
    """AUC per group: P(score of a positive > score of a negative) plus half the ties."""
    groups = list(groups)
    c = score_counts(df, y, score, groups)
    keys = groups or ["_k"]
    out = c.groupBy(*keys).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("before_neg") + 0.5 * F.col("neg"))).alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return out.select(*groups, "positives", "negatives", auc.alias("auc"))


def prediction_rows(log: DataFrame) -> DataFrame:
    """All game-1 decisions with their split by session date."""
    dec = ng.decisions(log)
    split = F.when(file_date("session") < F.lit(TRAIN_BEFORE).cast("date"), "train").otherwise("test")
    return dec.withColumn("split", split)


def train_model(rows: DataFrame):
    fit = fit_logit(rows.filter(F.col("split") == "train"), "action", round_terms())[()]
    return fit


def scored_rows(log: DataFrame):
    rows = prediction_rows(log)
    fit = train_model(rows)
    b0, b1 = (float(fit.beta[0]), float(fit.beta[1])) if fit.status == "ok" else (None, None)
    scored = rows.withColumn("score", F.lit(b0).cast("double") + F.lit(b1).cast("double") * F.col("round"))
    return scored, b0, b1


def prediction_scoring(log: DataFrame) -> DataFrame:
    """Train the round logit on earlier sessions and report AUC on each split."""
    scored, b0, b1 = scored_rows(log)
    auc = auc_table(scored, "action", "score", ["split"])
    n = scored.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    splits = log.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    return splits.join(n, "split", "left").join(auc, "split", "left").select("split", F.coalesce("n", F.lit(0)).alias("n"), F.lit(b0).cast("double").alias("intercept"),
                                               F.lit(b1).cast("double").alias("slope_round"), "auc")


def roc_curve(log: DataFrame) -> DataFrame:
    """Sensitivity and specificity at every distinct score of the test split."""
    scored, _, _ = scored_rows(log)
    test = scored.filter(F.col("split") == "test")
    c = score_counts(test, "action", "score")
    totals = c.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    pos, neg = int(totals.P or 0), int(totals.N or 0)
    sens = F.when(F.lit(pos) > 0, (F.lit(pos) - F.col("before_pos")) / F.lit(pos))
    spec = F.when(F.lit(neg) > 0, F.col("before_neg") / F.lit(neg))
    return c.select(F.col("score").alias("threshold"), sens.alias("sensitivity"), spec.alias("specificity"),
                    F.lit(pos).cast("long").alias("positives"), F.lit(neg).cast("long").alias("negatives"))


def auc_by_condition(log: DataFrame) -> DataFrame:
    """Out-of-sample AUC within each network condition of the test split."""
    scored, _, _ = scored_rows(log)
    test = scored.filter(F.col("split") == "test").join(ng.network_conditions(log).select("session", "condition"), "session")
    return auc_table(test, "action", "score", ["condition"])


def delong_test(log: DataFrame) -> DataFrame:
    """DeLong comparison of training and test AUCs with an unequal-variance t test."""
    scored, _, _ = scored_rows(log)
    c = score_counts(scored, "action", "score", ["split"])
    tot = c.groupBy("split").agg(F.sum("pos").alias("m"), F.sum("neg").alias("n"))
    c = c.join(tot, "split")
    # placements of every positive and negative at this score
    pos_place = (F.col("before_neg") + 0.5 * F.col("neg")) / F.col("n")
    above_pos = F.col("m") - F.col("before_pos") - F.col("pos")
    neg_place = (above_pos + 0.5 * F.col("pos")) / F.col("m")
    s = c.groupBy("split", "m", "n").agg(
        F.sum(F.col("pos") * pos_place).alias("sp"), F.sum(F.col("pos") * pos_place * pos_place).alias("spp"),
        F.sum(F.col("neg") * neg_place).alias("sn"), F.sum(F.col("neg") * neg_place * neg_place).alias("snn"))
    stats = {}
    for r in s.collect():
        m, n = r.m, r.n
        if m < 2 or n < 2:
            stats[r.split] = None
            continue
        auc = r.sp / m
        v10 = (r.spp - r.sp * r.sp / m) / (m - 1)
        v01 = (r.snn - r.sn * r.sn / n) / (n - 1)
        stats[r.split] = (auc, v10 / m + v01 / n, m + n)
    a, b = stats.get("train"), stats.get("test")
    row = (a[0] if a else None, b[0] if b else None, None, None, None)
    if a and b and a[1] + b[1] > 0:
        d = (a[0] - b[0]) / math.sqrt(a[1] + b[1])
        df = (a[1] + b[1]) ** 2 / (a[1] ** 2 / (a[2] - 1) + b[1] ** 2 / (b[2] - 1))
        row = (a[0], b[0], d, df, t_two_sided_p(d, df))
    return log.sparkSession.createDataFrame([row], "auc_train double, auc_test double, statistic double, df double, p double")


def paired_delong_test(log: DataFrame) -> DataFrame:
    """Whether the model of earlier sessions predicts all decisions better than that of later ones.

    Both models score the same decisions, so the variance of the difference takes off
    twice the covariance of their placements.  Decisions with equal round and condition
    share their scores and are handled as counts.
    """
    rows = prediction_rows(log).join(ng.network_conditions(log).select("session", "fluid_dummy"), "session")
    names = list(fluid_terms())
    fits = {s: fit_logit(rows.filter(F.col("split") == s), "action", fluid_terms())[()]
            if rows.filter(F.col("split") == s).head(1) else None for s in ("train", "test")}
    total = rows.agg(F.count_if(F.col("action") == 1).alias("m"), F.count_if(F.col("action") == 0).alias("n")).first()
    m, n = int(total.m), int(total.n)
    schema = "positives long, negatives long, auc_a double, auc_b double, z double, p double"
    if not m or not n or any(f is None or f.status != "ok" for f in fits.values()):
        return log.sparkSession.createDataFrame([(m, n, None, None, None, None)], schema)
    terms = fluid_terms()
    scored = rows
    for name, fit in (("a", fits["train"]), ("b", fits["test"])):
        scored = scored.withColumn(name, sum((F.lit(float(b)) * terms[t] for b, t in zip(fit.beta, names)), F.lit(0.0)))
    cells = scored.groupBy("a", "b").agg(F.count_if(F.col("action") == 1).alias("cp"), F.count_if(F.col("action") == 0).alias("cn"))
    for name in ("a", "b"):
        counts = score_counts(scored, "action", name)
        cells = cells.join(counts.select(
            F.col("score").alias(name), ((F.col("before_neg") + 0.5 * F.col("neg")) / n).alias(f"p{name}"),
            ((m - F.col("before_pos") - 0.5 * F.col("pos")) / m).alias(f"n{name}")), name)

    def moments(place, count):
        a, b, c = F.col(place + "a"), F.col(place + "b"), F.col(count)
        return [F.sum(c * x).alias(f"{place}{i}") for i, x in enumerate((a, b, a * a, b * b, a * b))]

    s = cells.agg(*moments("p", "cp"), *moments("n", "cn")).first()
    auc_a, auc_b = s.p0 / m, s.p1 / m
    z = p = None
    if m > 1 and n > 1:
        variance = 0.0
        for place, size in (("p", m), ("n", n)):
            a, b, aa, bb, ab = (s[f"{place}{i}"] for i in range(5))
            variance += (aa - a * a / size + bb - b * b / size - 2 * (ab - a * b / size)) / (size - 1) / size
        if variance > 1e-18:
            z = (auc_a - auc_b) / math.sqrt(variance)
            p = normal_two_sided_p(z)
    return log.sparkSession.createDataFrame([(m, n, auc_a, auc_b, z, p)], schema)


def link_scores(panel: DataFrame, conditions: DataFrame, coefficients: dict, scale: str = "link") -> DataFrame:
    """Score decisions with a coefficient table; missing terms count as 0."""
    b = {t: float(coefficients.get(t, 0.0) or 0.0) for t in ("intercept", "round", "fluid_dummy", "fluid_dummy:round")}
    d = panel.join(conditions.select("session", "fluid_dummy"), "session", "left").withColumn(
        "fluid_dummy", F.coalesce("fluid_dummy", F.lit(0)))
    link = (F.lit(b["intercept"]) + F.col("round") * b["round"] + F.col("fluid_dummy") * b["fluid_dummy"]
            + F.col("fluid_dummy") * F.col("round") * b["fluid_dummy:round"])
    if scale == "response":
        score = F.lit(1.0) / (F.lit(1.0) + F.exp(-link))
    elif scale == "link":
        score = link
    else:
        raise ValueError("scale must be 'link' or 'response'")
    return d.select("session", "event_id", "pid", "action", score.alias("score"))


def cross_score(log: DataFrame) -> DataFrame:
    """AUC of the round model fitted on each period's sessions, scored on each period and on both."""
    rows = prediction_rows(log)
    fits = fit_logit(rows, "action", round_terms(), ["split"])
    out = None
    for (model,), fit in fits.items():
        if fit.status != "ok":
            continue
        s = rows.withColumn("score", F.lit(float(fit.beta[0])) + F.lit(float(fit.beta[1])) * F.col("round"))
        both = s.withColumn("dataset", F.col("split")).unionByName(s.withColumn("dataset", F.lit("union")))
        a = auc_table(both, "action", "score", ["dataset"]).withColumn("model", F.lit(model))
        out = a if out is None else out.unionByName(a)
    return out.select("model", "dataset", "positives", "negatives", "auc")


def run_logit_fit(spark, data_dir):
    return logit_fit(read_log(spark, data_dir))


def run_cluster_robust_logit(spark, data_dir):
    return cluster_robust_logit(read_log(spark, data_dir))


def run_predictor_screen(spark, data_dir):
    return predictor_screen(read_log(spark, data_dir), read_table(spark, data_dir, "crosswalk"),
                            read_table(spark, data_dir, "survey_responses"))


def run_ols_fit(spark, data_dir):
    return ols_fit(read_log(spark, data_dir))


def run_rank_sum_test(spark, data_dir):
    return rank_sum_test(read_log(spark, data_dir))


def run_prediction_scoring(spark, data_dir):
    return prediction_scoring(read_log(spark, data_dir))


def run_roc_curve(spark, data_dir):
    return roc_curve(read_log(spark, data_dir))


def run_auc_by_condition(spark, data_dir):
    return auc_by_condition(read_log(spark, data_dir))


def run_delong_test(spark, data_dir):
    return delong_test(read_log(spark, data_dir))


def run_link_scores(spark, data_dir):
    """Decisions scored with the fluid-by-round model fitted on the same log."""
    log = read_log(spark, data_dir)
    coef = {r.term: r.estimate for r in cluster_robust_logit(log).collect()}
    panel = ng.decision_panel(log)
    return link_scores(panel, ng.network_conditions(log), coef)


def run_cross_score(spark, data_dir):
    return cross_score(read_log(spark, data_dir))


def run_paired_delong_test(spark, data_dir):
    return paired_delong_test(read_log(spark, data_dir))


def run_group_predictor_screen(spark, data_dir):
    return group_predictor_screen(read_log(spark, data_dir), read_table(spark, data_dir, "crosswalk"),
                                  read_table(spark, data_dir, "survey_responses"))
