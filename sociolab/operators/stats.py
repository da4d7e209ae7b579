"""Distributed descriptive statistics and small numeric helpers.

Quantiles here are exact and interpolate linearly between order statistics at
position ``1 + (n - 1) p``.  They come from gap-free positions within each
group (see :mod:`sociolab.operators.ranks`), so no task ever holds a whole
group's values.  The tail probabilities at the bottom run on the driver over
result rows only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociolab.operators.ranks import positions_within


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Per group: ``n`` and one column per named probability, linear interpolation.

    Null values are ignored.  Groups with no values are absent.
    """
    vals = df.filter(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    ranked = positions_within(vals, groups, [F.col("_v")], "_pos")
    aggs = [F.max("_gsize").alias("n")]
    for name, p in probs.items():
        h = (F.col("_gsize") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        aggs.append(F.max(F.when(F.col("_pos") == lo, F.col("_v"))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(F.col("_pos") == hi, F.col("_v"))).alias(f"_{name}_hi"))
        aggs.append(F.max(h - lo).alias(f"_{name}_frac"))
    out = ranked.groupBy(*groups).agg(*aggs)
    for name in probs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out = out.withColumn(name, lo + frac * (hi - lo)).drop(f"_{name}_lo", f"_{name}_hi", f"_{name}_frac")
    return out


def normal_two_sided_p(z: float | None) -> float | None:
    if z is None or not math.isfinite(z):
        return None if z is None or math.isnan(z) else 0.0
    return math.erfc(abs(z) / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the regularised incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return incomplete_beta(df / 2.0, 0.5, df / (df + t * t))
