"""What goes with identity fusion: behaviour and network position as predictors of its two scales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociolab.operators.glm import cluster_vcov, coef_rows, fit_ols, ols_cluster_scores
from sociolab.plans.models import TWO_WAY, TWO_WAY_SIGNS
from sociolab.plans.networks import identity_fusion_table
from sociolab.sources.logs import read_log
from sociolab.sources.tables import read_table

SCALES = {"distance_scale": "distanceScale", "overlap_scale": "overlapScale"}
PREDICTORS = ["propensity", "score", "final_coop", "density", "transitivity", "diameter", "assortativity", "degree", "centrality"]


def clustered_ols(df: DataFrame, y: str, x: dict, groups=(), cluster_sets=None, signs=None) -> dict:
    """Least-squares fits per group with multi-way cluster-robust covariances: ``{key: (fit, covariance)}``."""
    cluster_sets, signs = cluster_sets or TWO_WAY, signs or TWO_WAY_SIGNS
    fits = fit_ols(df, y, x, groups)
    products = ols_cluster_scores(df, y, x, list(groups), fits, cluster_sets)
    return {key: (fit, cluster_vcov(fit, products, key, cluster_sets, signs)) for key, fit in fits.items()}


def fusion_predictor_screen(table: DataFrame) -> DataFrame:
    """One clustered linear regression per fusion scale and predictor, over the rows of the fusion table that have both.

    All pairs share each pass over the data.  A slope is null with under three rows or a
    constant predictor, its error also with a single session or player.
    """
    values = {**SCALES, **{p: p for p in PREDICTORS}}
    pairs = [(o, p) for o in SCALES for p in [next(s for s in SCALES if s != o), *PREDICTORS]]
    numbers = {name: F.nullif(F.col(column).cast("double"), F.lit(float("nan"))) for name, column in values.items()}
    long = (table.select("session", "pid", *[value.alias(name) for name, value in numbers.items()])
            .select("session", "pid", F.explode(F.array(*[F.struct(
                F.lit(o).alias("outcome"), F.lit(p).alias("predictor"), F.col(o).alias("y"), F.col(p).alias("x")) for o, p in pairs])).alias("t"))
            .select("session", "pid", "t.*").dropna(subset=["y", "x"]).cache())
    fits = clustered_ols(long, "y", {"intercept": F.lit(1.0), "x": F.col("x")}, ["outcome", "predictor"])
    long.unpersist()
    rows = []
    for pair in pairs:
        fit, cov = fits.get(pair, (None, None))
        rows.append((*pair, fit.n, *coef_rows(fit, cov, "t", fit.n - 2)[1][1:]) if fit else (*pair, 0, None, None, None, None))
    return table.sparkSession.createDataFrame(
        rows, "outcome string, predictor string, n long, estimate double, std_error double, t double, p double")


def run_fusion_predictor_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return fusion_predictor_screen(identity_fusion_table(read_log(spark, data_dir), read_table(spark, data_dir, "crosswalk")))
