"""Regression passes over Spark: logistic and linear fits, grouped, with cluster-robust errors.

Work that grows with the data runs on Spark: rows with equal predictors (and
group and cluster keys) are first collapsed to binomial counts, then every
Newton step is one aggregation of the score vector and information matrix,
for all groups at once.  Only K x K matrices per group reach the driver,
where the linear algebra is done with NumPy.

Fits are keyed by an optional list of group columns, so many models (per
condition, per predictor) share each pass over the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociolab.operators.stats import normal_two_sided_p, t_two_sided_p

# Newton steps after which a logistic fit that still moves is tested for separation.
PATIENCE = 8
# Share of the largest linear predictor by which a separating direction may miss a row (rounding).
SEPARATION_SLACK = 1e-8
# Condition number above which predictors, brought to equal scale, count as collinear.
COLLINEAR = 1e13


@dataclass
class Fit:
    terms: list[str]
    beta: np.ndarray | None
    cov: np.ndarray | None
    n: int
    status: str
    loglik: float | None = None
    extra: dict = field(default_factory=dict)


def collapse(df: DataFrame, y: str, x: dict, groups=(), keys=()) -> DataFrame:
    """Binomial counts per distinct predictor pattern: ``m`` rows and ``s`` successes.

    ``x`` maps term names to Columns; rows with a null outcome or term are dropped.
    """
    groups, keys = list(groups), list(keys)
    cols = [F.col(g) for g in groups] + [F.col(k) for k in keys]
    xs = [c.cast("double").alias(f"_x{i}") for i, c in enumerate(x.values())]
    base = df.select(*cols, F.col(y).cast("double").alias("_y"), *xs)
    base = base.dropna(subset=["_y"] + [f"_x{i}" for i in range(len(x))])
    return base.groupBy(*groups, *keys, *[f"_x{i}" for i in range(len(x))]).agg(
        F.count(F.lit(1)).cast("double").alias("_m"), F.sum("_y").alias("_s"))


def _group_key(row, groups):
    return tuple(row[g] for g in groups)


def _eta(k: int) -> F.Column:
    return sum((F.col(f"_b{i}") * F.col(f"_x{i}") for i in range(1, k)), F.col("_b0") * F.col("_x0"))


def _beta_table(spark, groups, group_types, betas: dict, k: int) -> DataFrame:
    schema = ", ".join([f"`{g}` {t}" for g, t in zip(groups, group_types)] + [f"_b{i} double" for i in range(k)])
    rows = [tuple(key) + tuple(float(b) for b in beta) for key, beta in betas.items()]
    return spark.createDataFrame(rows, schema)


def _with_beta(data: DataFrame, groups, group_types, betas, k):
    spark = data.sparkSession
    table = _beta_table(spark, groups, group_types, betas, k)
    if groups:
        # one row per model: small by construction
        return data.join(F.broadcast(table), groups)
    beta = next(iter(betas.values()))
    return data.select("*", *[F.lit(float(v)).alias(f"_b{i}") for i, v in enumerate(beta)])


def logit_pass(data: DataFrame, groups, group_types, betas, k):
    """Score, information and log-likelihood per group at the given coefficients."""
    d = _with_beta(data, groups, group_types, betas, k)
    eta = _eta(k)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    w = F.col("_m") * p * (F.lit(1.0) - p)
    resid = F.col("_s") - F.col("_m") * p
    softplus = F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))
    aggs = [F.sum(F.col("_m")).alias("_n"), F.sum(F.col("_s") * eta - F.col("_m") * softplus).alias("_ll")]
    aggs += [F.sum(resid * F.col(f"_x{i}")).alias(f"_g{i}") for i in range(k)]
    aggs += [F.sum(w * F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"_h{i}_{j}") for i in range(k) for j in range(i, k)]
    rows = d.groupBy(*groups).agg(*aggs).collect() if groups else [d.agg(*aggs).first()]
    out = {}
    for r in rows:
        g = np.array([r[f"_g{i}"] for i in range(k)], dtype=float)
        h = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                h[i, j] = h[j, i] = r[f"_h{i}_{j}"]
        out[_group_key(r, groups) if groups else ()] = (g, h, r["_ll"], r["_n"])
    return out


def scaled_inverse(h: np.ndarray) -> np.ndarray | None:
    """Inverse of an information matrix, whatever the units of its predictors; None if they are collinear."""
    diagonal = np.diag(h)
    if not np.all(np.isfinite(h)) or np.any(diagonal <= 0):
        return None
    scale = np.sqrt(diagonal)
    equal = h / np.outer(scale, scale)
    if np.linalg.cond(equal) > COLLINEAR:
        return None
    return np.linalg.inv(equal) / np.outer(scale, scale)


def separating(data: DataFrame, groups, group_types, directions: dict, k: int) -> set:
    """Keys of the groups that their direction separates.

    A direction separates a group if no success lies on its lower side and no failure on
    its upper side.  The likelihood then grows along it for ever, so there is no fit.
    """
    d = _with_beta(data, groups, group_types, directions, k).withColumn("_eta", _eta(k))
    aggs = [F.max(F.when(F.col("_s") > 0, -F.col("_eta"))).alias("_low"), F.max(F.when(F.col("_s") < F.col("_m"), F.col("_eta"))).alias("_high"),
            F.max(F.abs("_eta")).alias("_size")]
    rows = d.groupBy(*groups).agg(*aggs).collect() if groups else [d.agg(*aggs).first()]
    return {_group_key(r, groups) for r in rows
            if r["_size"] and max(v for v in (r["_low"], r["_high"]) if v is not None) <= SEPARATION_SLACK * r["_size"]}


def fit_logit(df: DataFrame, y: str, x: dict, groups=(), max_iter: int = 50, tol: float = 1e-9,
              collapsed: DataFrame | None = None, group_keys=None) -> dict:
    """Maximum-likelihood logistic fits, one per group key, by Newton's method.

    Returns ``{group_key: Fit}``.  A fit that is separated, collinear or does not
    converge gets status ``failed``, with the reason in ``extra``.  Steps are judged by
    how far they move the linear predictor, so the units of the predictors do not matter.
    """
    groups = list(groups)
    owned = collapsed is None
    data = collapse(df, y, x, groups).cache() if owned else collapsed
    k = len(x)
    terms = list(x)
    group_types = [data.schema[g].dataType.simpleString() for g in groups]
    if group_keys is None:
        group_keys = [_group_key(r, groups) for r in data.select(*groups).distinct().collect()] if groups else [()]
    betas = {g: np.zeros(k) for g in group_keys}
    sizes = {g: 0 for g in group_keys}
    spread, before, fits, reason = {}, {}, {}, {}
    for turn in range(max_iter):
        active = [g for g in group_keys if g not in fits and g not in reason]
        if not active:
            break
        res = logit_pass(data, groups, group_types, {g: betas[g] for g in active}, k)
        moving = {}
        for g in active:
            if g not in res or not res[g][3]:
                reason[g] = "empty"
                continue
            grad, h, loglik, n = res[g]
            sizes[g] = int(n)
            if g in before and loglik < before[g][1] - 1e-9 * abs(before[g][1]):
                # the step went too far: take half of it
                start, old, step = before[g]
                before[g] = (start, old, step / 2)
                betas[g] = start + step / 2
                continue
            inverse = scaled_inverse(h)
            if inverse is None:
                reason[g] = "collinear" if turn == 0 else "separated"
                continue
            # all weights are 1/4 at the start, which gives each predictor's root mean square
            spread.setdefault(g, np.sqrt(4 * np.diag(h) / n))
            step = inverse @ grad
            moved = np.max(np.abs(step) * spread[g])
            if moved < tol:
                fits[g] = Fit(terms, betas[g], inverse, int(n), "ok", float(loglik))
                continue
            before[g] = (betas[g], loglik, step)
            betas[g] = betas[g] + step
            if turn >= PATIENCE and moved > 0.1:
                moving[g] = step
        for g in separating(data, groups, group_types, moving, k) if moving else ():
            reason[g] = "separated"
    if owned:
        data.unpersist()
    return {g: fits.get(g) or Fit(terms, None, None, sizes[g], "failed", extra={"reason": reason.get(g, "not converged")}) for g in group_keys}


def _score_products(d: DataFrame, resid, groups, k: int, cluster_sets: list[list[str]]) -> dict:
    """Per group and cluster set: summed outer products of per-cluster sums of residual times predictor, and the cluster count."""
    out = {}
    for cs in cluster_sets:
        u = d.groupBy(*groups, *cs).agg(*[F.sum(resid * F.col(f"_x{i}")).alias(f"_u{i}") for i in range(k)])
        aggs = [F.count(F.lit(1)).alias("_G")] + [
            F.sum(F.col(f"_u{i}") * F.col(f"_u{j}")).alias(f"_o{i}_{j}") for i in range(k) for j in range(i, k)]
        rows = u.groupBy(*groups).agg(*aggs).collect() if groups else [u.agg(*aggs).first()]
        for r in rows:
            meat = np.zeros((k, k))
            for i in range(k):
                for j in range(i, k):
                    meat[i, j] = meat[j, i] = r[f"_o{i}_{j}"]
            out[(_group_key(r, groups) if groups else (), tuple(cs))] = (meat, r["_G"])
    return out


def cluster_scores(data: DataFrame, groups, group_types, fits: dict, k: int, cluster_sets: list[list[str]]) -> dict:
    """Cluster sums of a logistic fit's scores, from collapsed counts."""
    ok = {g: f.beta for g, f in fits.items() if f.status == "ok"}
    if not ok:
        return {}
    d = _with_beta(data, groups, group_types, ok, k)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-_eta(k)))
    return _score_products(d, F.col("_s") - F.col("_m") * p, groups, k, cluster_sets)


def ols_cluster_scores(df: DataFrame, y: str, x: dict, groups, fits: dict, cluster_sets: list[list[str]]) -> dict:
    """Cluster sums of a linear fit's residuals times predictors."""
    ok = {g: f.beta for g, f in fits.items() if f.status == "ok"}
    if not ok:
        return {}
    keys = sorted({c for cs in cluster_sets for c in cs})
    data = ols_rows(df, y, x, [*groups, *keys])
    d = _with_beta(data, groups, [data.schema[g].dataType.simpleString() for g in groups], ok, len(x))
    return _score_products(d, F.col("_y") - _eta(len(x)), groups, len(x), cluster_sets)


def cluster_vcov(fit: Fit, meats: dict, key, cluster_sets: list[list[str]], signs: list[int]) -> np.ndarray | None:
    """Multi-way cluster-robust covariance ``sum(sign * c * B M B)`` with small-sample factors."""
    if fit.status != "ok":
        return None
    k = len(fit.terms)
    n = fit.n
    bread = fit.extra.get("bread", fit.cov)
    total = np.zeros((k, k))
    for cs, sign in zip(cluster_sets, signs):
        meat, g = meats[(key, tuple(cs))]
        if g < 2 or n <= k:
            return None
        c = g / (g - 1.0) * (n - 1.0) / (n - k)
        total += sign * c * bread @ meat @ bread
    return total


def coef_rows(fit: Fit, cov: np.ndarray | None, dist: str = "z", df: float | None = None):
    """(term, estimate, std_error, statistic, p) per term.

    All are null for a failed fit; without a covariance, or where a variance is negative,
    only the estimate is left.
    """
    rows = []
    for i, term in enumerate(fit.terms):
        if fit.beta is None:
            rows.append((term, None, None, None, None))
            continue
        est = float(fit.beta[i])
        var = float(cov[i, i]) if cov is not None else -1.0
        se = math.sqrt(var) if var >= 0 else None
        stat = est / se if se else None
        if stat is None:
            p = None
        elif dist == "z":
            p = normal_two_sided_p(stat)
        else:
            p = t_two_sided_p(stat, df)
        rows.append((term, est, se, stat, p))
    return rows


def ols_rows(df: DataFrame, y: str, x: dict, keep) -> DataFrame:
    """Complete rows of a linear model as ``_y`` and ``_x0``, ``_x1``, ..., with the columns ``keep``."""
    xs = [c.cast("double").alias(f"_x{i}") for i, c in enumerate(x.values())]
    return df.select(*keep, F.col(y).cast("double").alias("_y"), *xs).dropna(subset=["_y", *[f"_x{i}" for i in range(len(x))]])


def fit_ols(df: DataFrame, y: str, x: dict, groups=()) -> dict:
    """Least-squares fits per group from one pass of X'X, X'y and y'y."""
    groups = list(groups)
    k = len(x)
    terms = list(x)
    d = ols_rows(df, y, x, groups)
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum(F.col("_y") * F.col("_y")).alias("_yy")]
    aggs += [F.sum(F.col(f"_x{i}") * F.col("_y")).alias(f"_xy{i}") for i in range(k)]
    aggs += [F.sum(F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"_xx{i}_{j}") for i in range(k) for j in range(i, k)]
    rows = d.groupBy(*groups).agg(*aggs).collect() if groups else [d.agg(*aggs).first()]
    fits = {}
    for r in rows:
        key = _group_key(r, groups) if groups else ()
        n = int(r["_n"] or 0)
        if n <= k:
            fits[key] = Fit(terms, None, None, n, "failed")
            continue
        xx = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                xx[i, j] = xx[j, i] = r[f"_xx{i}_{j}"]
        xy = np.array([r[f"_xy{i}"] for i in range(k)])
        bread = scaled_inverse(xx)
        if bread is None:
            fits[key] = Fit(terms, None, None, n, "failed")
            continue
        beta = bread @ xy
        rss = float(r["_yy"] - 2 * beta @ xy + beta @ xx @ beta)
        sigma2 = max(rss, 0.0) / (n - k)
        fits[key] = Fit(terms, beta, sigma2 * bread, n, "ok", extra={"df": n - k, "rss": rss, "bread": bread})
    return fits
