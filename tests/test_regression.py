"""Regressions against plain NumPy fits, with awkward units, separated data, factors and clusters."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sociolab.operators.design import design
from sociolab.operators.glm import fit_logit
from sociolab.operators.stats import t_two_sided_p
from sociolab.plans import fusion
from sociolab.plans.models import clustered_logit


def line():
    return {"intercept": F.lit(1.0), "x": F.col("x")}


def _newton(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        beta = beta + np.linalg.solve((x.T * (p * (1 - p))) @ x, x.T @ (y - p))
    p = 1 / (1 + np.exp(-x @ beta))
    return beta, (x.T * (p * (1 - p))) @ x, y - p


def test_units_do_not_decide_whether_a_logit_fits(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=400)
    y = (rng.random(400) < 1 / (1 + np.exp(-0.4 - x))).astype(int)
    want, _, _ = _newton(np.column_stack([np.ones(400), x]), y)
    rows = [(unit, float(v * unit), int(w)) for unit in (1.0, 1e-9, 1e7) for v, w in zip(x, y)]
    fits = fit_logit(spark.createDataFrame(rows, "unit double, x double, y int"), "y", line(), ["unit"])
    for (unit,), fit in fits.items():
        assert fit.status == "ok"
        assert fit.beta * [1, unit] == pytest.approx(want, rel=1e-7)


@pytest.mark.parametrize("rows,reason", [
    ([(1, 0), (2, 0), (3, 1), (4, 1)], "separated"),
    ([(1, 0), (2, 0), (2, 1), (3, 1)], "separated"),  # one value has both outcomes
    ([(1, 1), (2, 1), (3, 1)], "separated"),
    ([(5, 0), (5, 1), (5, 1)], "collinear"),
    ([(None, 1)], "empty")])
def test_data_without_a_fit_are_reported(spark, rows, reason):
    fit = fit_logit(spark.createDataFrame(rows, "x int, y int"), "y", line())[()]
    assert (fit.status, fit.extra["reason"]) == ("failed", reason)


def test_steep_but_overlapping_data_fit(spark):
    # the slope is far above 30, but one pair overlaps
    rows = [(i / 1000, int(i > 50)) for i in range(100)] + [(0.052, 0), (0.049, 1)]
    x = np.array([[1, r[0]] for r in rows])
    want, _, _ = _newton(x, np.array([r[1] for r in rows]))
    fit = fit_logit(spark.createDataFrame(rows, "x double, y int"), "y", line())[()]
    assert fit.status == "ok" and fit.beta == pytest.approx(want, rel=1e-6) and fit.beta[1] > 100


def test_factors_and_interactions_match_indicator_columns(spark):
    rng = random.Random(2)
    rows = [(str(i % 15), str(i % 40), rng.choice("cab"), rng.random(), rng.randint(0, 1)) for i in range(600)] + [("1", "1", None, 0.5, 1)]
    df = spark.createDataFrame(rows, "session string, pid string, kind string, size double, y int")
    terms = design(df, ["kind", "size", "kind:size"])
    assert list(terms) == ["intercept", "kind=b", "kind=c", "size", "kind=b:size", "kind=c:size"]
    fit, cov = clustered_logit(df, "y", terms)[()]
    full = [r for r in rows if r[2]]
    x = np.array([[1, k == "b", k == "c", s, (k == "b") * s, (k == "c") * s] for _, _, k, s, _ in full], dtype=float)
    beta, info, resid = _newton(x, np.array([r[4] for r in full]))
    assert fit.n == 600 and fit.beta == pytest.approx(beta, abs=1e-7)
    assert cov == pytest.approx(_two_way(x, resid, np.linalg.inv(info), full), rel=1e-6)


def _two_way(x, resid, bread, rows):
    """Two-way clustered covariance by loops over clusters; rows start with session and player."""
    n, k = x.shape
    total = np.zeros((k, k))
    for sign, key in ((1, lambda r: r[0]), (1, lambda r: r[1]), (-1, lambda r: r[:2])):
        sums = {}
        for row, xi, e in zip(rows, x, resid):
            sums[key(row)] = sums.get(key(row), 0) + xi * e
        g = len(sums)
        total += sign * g / (g - 1) * (n - 1) / (n - k) * bread @ sum(np.outer(u, u) for u in sums.values()) @ bread
    return total


def _fusion_rows(seed, n):
    rng = random.Random(seed)
    names = ["distanceScale", "overlapScale", *fusion.PREDICTORS]
    rows = []
    for i in range(n):
        values = [rng.choice([None, float("nan"), rng.gauss(0, 1)]) if rng.random() < 0.1 else rng.gauss(3, 2) for _ in names]
        values[names.index("density")] = 0.5  # constant
        values[names.index("diameter")] = float(i) if i < 2 else None  # two rows
        rows.append((str(i % 9), str(i % 31), *values))
    return rows, names


def test_fusion_screen_matches_plain_regressions(spark):
    rows, names = _fusion_rows(4, 200)
    df = spark.createDataFrame(rows, "session string, pid string, " + ", ".join(f"{n} double" for n in names))
    got = {(r["outcome"], r["predictor"]): r for r in fusion.fusion_predictor_screen(df).collect()}
    assert len(got) == 20
    for (outcome, predictor), r in got.items():
        iy, ix = (2 + names.index(fusion.SCALES.get(c, c)) for c in (outcome, predictor))
        full = [row for row in rows if all(row[i] is not None and not math.isnan(row[i]) for i in (iy, ix))]
        assert r["n"] == len(full)
        if predictor in ("density", "diameter"):
            assert [r[c] for c in ("estimate", "std_error", "t", "p")] == [None] * 4
            continue
        x, y = np.array([[1, row[ix]] for row in full]), np.array([row[iy] for row in full])
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        variance = _two_way(x, y - x @ beta, np.linalg.inv(x.T @ x), full)[1, 1]
        assert r["estimate"] == pytest.approx(beta[1], rel=1e-8)
        assert r["std_error"] == (pytest.approx(math.sqrt(variance), rel=1e-7) if variance >= 0 else None)
        if variance > 0:
            assert r["p"] == pytest.approx(t_two_sided_p(beta[1] / math.sqrt(variance), len(full) - 2), rel=1e-6)


def test_one_session_leaves_only_the_slope(spark):
    rows, names = _fusion_rows(5, 50)
    df = spark.createDataFrame([("s", *r[1:]) for r in rows], "session string, pid string, " + ", ".join(f"{n} double" for n in names))
    r = fusion.fusion_predictor_screen(df).where("outcome = 'overlap_scale' AND predictor = 'score'").first()
    assert r["estimate"] is not None and (r["std_error"], r["t"], r["p"]) == (None, None, None)
    assert fusion.fusion_predictor_screen(df.limit(0)).count() == 20
