"""Who leaves the network game early, by network condition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sociolab.plans.network_game import find_dropouts, kept_decisions
from sociolab.sources.logs import read_log


def condition_attrition(log: DataFrame) -> DataFrame:
    """Players still in the game after each round, per network condition of kept sessions.

    A player of round 1 is at risk in each round that is followed by another, up to the
    round in which they were last seen.  A session that ends early thus stops counting,
    and its players are no dropouts.  ``survival`` is the share expected to be left if all
    sessions were as long as the longest.
    """
    played = kept_decisions(log).where(F.col("round") >= 1)
    last = played.groupBy("session").agg(F.max("round").cast("int").alias("last_round"))
    starters = played.where(F.col("round") == 1).select("condition", "session", "pid").distinct()
    until = F.coalesce("dropout_round", F.col("last_round") - 1)
    ends = (starters.join(last, "session").join(find_dropouts(log), ["session", "pid"], "left")
            .groupBy("condition", until.alias("until"), F.col("dropout_round").isNotNull().alias("dropped")).agg(F.count("*").alias("n"))
            .where(F.col("until") >= 1))
    rounds = ends.withColumn("round", F.explode(F.sequence(F.lit(1), F.col("until")))).groupBy("condition", "round").agg(
        F.sum("n").alias("at_risk"), F.sum(F.when(F.col("dropped") & (F.col("round") == F.col("until")), F.col("n")).otherwise(0)).alias("dropouts"))
    so_far = Window.partitionBy("condition").orderBy("round")
    return rounds.select("condition", "round", "at_risk", "dropouts", F.product(1 - F.col("dropouts") / F.col("at_risk")).over(so_far).alias("survival"))


def run_condition_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    return condition_attrition(read_log(spark, data_dir))
