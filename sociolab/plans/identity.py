"""Linking people across systems: panel ids, game-platform ids and names.

The crosswalk holds router links whose last path segment is the person's
game-platform id.  A person may hold several links (re-issued links keep the
platform id), and a platform id may be claimed by several panel ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociolab.functions.columns import platform_id
from sociolab.session import new_output_dir
from sociolab.sources.tables import read_table, write_and_read


def crosswalk_pairs(crosswalk: DataFrame) -> DataFrame:
    """Distinct ``(panel_id, platform_id)`` pairs; links with an empty platform id are dropped."""
    pairs = crosswalk.select("panel_id", platform_id("router_url").alias("platform_id"))
    return pairs.filter(F.col("platform_id") != "").distinct()


def empanel_lookup(crosswalk: DataFrame, key: str = "pid", out: str = "empanel_id") -> DataFrame:
    """One row per platform id with its smallest panel id, named ``key`` and ``out``."""
    pairs = crosswalk_pairs(crosswalk)
    return pairs.groupBy("platform_id").agg(F.min("panel_id").alias(out)).withColumnRenamed("platform_id", key)


def identity_conflicts(crosswalk: DataFrame) -> DataFrame:
    """Panel ids linked to several platform ids, and platform ids claimed by several panel ids."""
    pairs = crosswalk_pairs(crosswalk)
    panel = pairs.groupBy(F.col("panel_id").alias("id")).agg(
        F.count(F.lit(1)).alias("partners"), F.array_sort(F.collect_list("platform_id")).alias("partner_list"))
    plat = pairs.groupBy(F.col("platform_id").alias("id")).agg(
        F.count(F.lit(1)).alias("partners"), F.array_sort(F.collect_list("panel_id")).alias("partner_list"))
    return (panel.filter(F.col("partners") > 1).select(F.lit("panel").alias("kind"), "*")
            .unionByName(plat.filter(F.col("partners") > 1).select(F.lit("platform").alias("kind"), "*")))


def survey_router_stitch(survey: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Survey responses joined to their router links on the exact panel id."""
    resp = survey.distinct().select("response_id", F.col("external_data_reference").alias("panel_id"), "finished", "status")
    links = crosswalk.select("panel_id", "router_url").distinct()
    out = resp.join(links, "panel_id")
    return out.select("response_id", "panel_id", "router_url", F.substring_index("router_url", "/", -1).alias("platform_id"),
                      "finished", "status")


def run_crosswalk_build(spark, data_dir, out_dir=None):
    pairs = crosswalk_pairs(read_table(spark, data_dir, "crosswalk", ["panel_id", "router_url"]))
    return write_and_read(pairs, out_dir or new_output_dir(spark, "crosswalk"))


def run_identity_conflicts(spark, data_dir):
    return identity_conflicts(read_table(spark, data_dir, "crosswalk", ["panel_id", "router_url"]))


def run_survey_router_stitch(spark, data_dir, out_dir=None):
    stitched = survey_router_stitch(read_table(spark, data_dir, "survey_responses"),
                                    read_table(spark, data_dir, "crosswalk", ["panel_id", "router_url"]))
    return write_and_read(stitched, out_dir or new_output_dir(spark, "stitched-survey"))
