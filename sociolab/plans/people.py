"""Reports on people: whom recruitment reached, when they can play, and how traits go with cooperation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociolab.plans import group_game, network_game
from sociolab.plans.funnel import signup_matrix
from sociolab.plans.identity import crosswalk_pairs, empanel_lookup
from sociolab.plans.ledger import starters
from sociolab.plans.survey import SCALES, survey_scoring_table
from sociolab.sources.logs import read_log
from sociolab.sources.tables import read_table

DEMOGRAPHICS = ("demo_gender", "demo_age", "demo_division", "demo_region", "demo_education_new", "demo_employment_status")
SLOTS = ("8pm", "9pm", "10pm")


def _folded(column):
    """Panel ids compare after trimming and without regard to case."""
    return F.lower(F.trim(F.col(column)))


def recruitment_by_demographic(members: DataFrame, survey: DataFrame, signups: DataFrame, crosswalk: DataFrame,
                               log: DataFrame) -> DataFrame:
    """Members, surveyed, signed up and played per level of each demographic attribute."""
    played = crosswalk_pairs(crosswalk).join(starters(log).select(F.col("pid").alias("platform_id")).distinct(), "platform_id", "left_semi")
    reached = {"surveyed": survey.filter(F.col("finished") == 1).select(_folded("external_data_reference").alias("_id")),
               "signed_up": signup_matrix(signups).select(_folded("panel_id").alias("_id")),
               "played": played.select(_folded("panel_id").alias("_id"))}
    people = members.withColumn("_id", _folded("panel_id"))
    for name, ids in reached.items():
        people = people.join(ids.distinct().withColumn(name, F.lit(1)), "_id", "left")
    text = {c: F.lower(F.trim(F.col(c).cast("string"))) for c in DEMOGRAPHICS}
    text["demo_gender"] = F.when(text["demo_gender"] == "m", "male").when(text["demo_gender"] == "f", "female").otherwise(text["demo_gender"])
    text["demo_age"] = (F.floor(F.col("demo_age") / 10) * 10).cast("string")
    levels = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.when(text[c] != "", text[c]).alias("level")) for c in DEMOGRAPHICS]))
    out = (people.select(levels.alias("_l"), *reached).groupBy("_l.attribute", "_l.level")
           .agg(F.count("*").alias("members"), *[F.count(c).alias(c) for c in reached]))
    return out.withColumn("play_rate", F.col("played") / F.col("members"))


def trait_cooperation_table(log: DataFrame, survey: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One row per surveyed player: scales, age, gender, and decisions and cooperation in both games."""
    first = network_game.kept_decisions(log).select("pid", F.lit(1).alias("game"), "action")
    second = group_game.cooperation_table(log, crosswalk).select(
        F.col("playerid").alias("pid"), F.lit(2).alias("game"), F.col("decision0d1c").alias("action"))
    made = first.unionByName(second).join(empanel_lookup(crosswalk, "pid", "panel_id"), "pid")
    per_person = made.groupBy("panel_id").agg(*[x for g in (1, 2) for x in (
        F.count_if(F.col("game") == g).alias(f"decisions_{g}"), F.avg(F.when(F.col("game") == g, F.col("action"))).alias(f"propensity_{g}"))])
    latest = (survey.filter(F.col("external_data_reference").isNotNull()).groupBy(F.col("external_data_reference").alias("panel_id"))
              .agg(F.max(F.struct("end_date", "response_id", F.col("q12_age").alias("age"), F.col("q11_gender").alias("gender"))).alias("_r"))
              .select("panel_id", "_r.response_id", "_r.age", "_r.gender"))
    scores = survey_scoring_table(survey).drop("panel_id")
    return latest.join(per_person, "panel_id").join(scores, "response_id").select(
        "panel_id", "age", "gender", *SCALES, "decisions_1", "propensity_1", "decisions_2", "propensity_2")


def ingroup_favoritism(log: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per group-identity session, mean cooperation and connection inside and outside the own group."""
    keys = ["session", "condition", "biased", "identities"]
    rows = group_game.cooperation_table(log, crosswalk).select(*keys, "ingroup", F.col("decision0d1c").alias("coop"), F.lit(None).cast("int").alias("connect"))
    rows = rows.unionByName(group_game.rewire_table(log, crosswalk).select(*keys, "ingroup", F.lit(None).cast("int").alias("coop"), "connect"))
    out = rows.groupBy(*keys).agg(*[F.avg(F.when(F.col("ingroup") == inside, F.col(c))).alias(f"{c}_{name}")
                                    for c in ("coop", "connect") for name, inside in (("in", 1), ("out", 0))])
    for c in ("coop", "connect"):
        out = out.withColumn(f"{c}_gap", F.col(f"{c}_in") - F.col(f"{c}_out"))
    return out.select(*keys, "coop_in", "coop_out", "coop_gap", "connect_in", "connect_out", "connect_gap")


def slot_agreement(members: DataFrame, slots: DataFrame) -> DataFrame:
    """Per panel member, whether they answered the scheduling survey and which evening slots they accept.

    A person's last finished response with an answer counts; ``None of these`` accepts
    no slot.  The slots of people without an answer are null.
    """
    answered = slots.filter((F.col("finished") == 1) & (F.trim("q1_slots") != "")).groupBy(_folded("external_reference").alias("_id")).agg(
        F.max(F.struct("recorded_date", "response_id", "q1_slots"))["q1_slots"].alias("_slots"))
    out = members.withColumn("_id", _folded("panel_id")).join(answered, "_id", "left")
    chosen = F.transform(F.split("_slots", ","), lambda s: F.trim(s))
    return out.select("panel_id", F.col("_slots").isNotNull().cast("int").alias("answered"),
                      *[F.array_contains(chosen, s).cast("int").alias(f"slot_{s}") for s in SLOTS])


def run_recruitment_by_demographic(spark, data_dir):
    tables = [read_table(spark, data_dir, t) for t in ("panel_members", "survey_responses", "signups", "crosswalk")]
    return recruitment_by_demographic(*tables, read_log(spark, data_dir))


def run_trait_cooperation_table(spark, data_dir):
    return trait_cooperation_table(read_log(spark, data_dir), read_table(spark, data_dir, "survey_responses"),
                                   read_table(spark, data_dir, "crosswalk"))


def run_ingroup_favoritism(spark, data_dir):
    return ingroup_favoritism(read_log(spark, data_dir), read_table(spark, data_dir, "crosswalk"))


def run_slot_agreement(spark, data_dir):
    return slot_agreement(read_table(spark, data_dir, "panel_members"), read_table(spark, data_dir, "slot_survey"))
