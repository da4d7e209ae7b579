"""Recruitment and participation: eligibility, contact lists, randomised invitations and reports.

Ids are matched exactly (no trimming or case folding) unless a job says
otherwise.  Randomisation uses a seeded hash of the panel id, so the same seed
and input always give the same arms, whatever the row order or partitioning.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociolab.functions.columns import whole_number
from sociolab.operators.events import pivot_events
from sociolab.operators.ranks import positions, positions_within, seeded_key
from sociolab.plans.identity import crosswalk_pairs
from sociolab.plans.ledger import starters
from sociolab.sources.logs import game_rows, read_log
from sociolab.session import new_output_dir
from sociolab.sources.tables import read_table

DEFAULT_SEED = 20170815
# Human players a game-1 or game-2 session needs for it to count as finished.
MIN_FINISHERS = 8
GAME_LABELS = {1: "network cooperation", 2: "group identity", 3: "timed task"}


def play_counts(log: DataFrame) -> DataFrame:
    """Per platform id: distinct sessions started, overall and per game."""
    st = starters(log)
    return st.groupBy("pid").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(F.col("game") == g).alias(f"sessions_{g}") for g in (1, 2, 3)])


def invitation_eligibility(invitations: DataFrame, crosswalk: DataFrame, log: DataFrame,
                           nonstarts: DataFrame) -> DataFrame:
    """Per invited person: invitations, e-mail consent, plays and loose and strict eligibility."""
    inv = invitations.groupBy("panel_id").agg(
        F.count(F.lit(1)).alias("signups"),
        F.max((F.col("email_contact_approved") == "N").cast("int")).alias("_refused"),
        F.max("batch").alias("_last_batch_of_person"))
    latest_batch = invitations.agg(F.max("batch")).first()[0]
    in_latest = invitations.filter(F.col("batch") == F.lit(latest_batch)).select("panel_id").distinct().withColumn("latest", F.lit(True))
    links = crosswalk_pairs(crosswalk)
    logins = (game_rows(log, [1, 2, 3], ["clientLogIn"]).filter((F.col("data_name") == "clientId") & F.col("data_value").isNotNull())
              .select(F.col("data_value").alias("platform_id"), "log_file").distinct())
    played = links.join(logins, "platform_id").groupBy("panel_id").agg(F.count_distinct("log_file").alias("_files"))
    noted = links.join(nonstarts.select(F.col("platform_id")).distinct(), "platform_id", "left_semi").select(
        "panel_id").distinct().withColumn("_nonstart", F.lit(1))
    out = (inv.join(played, "panel_id", "left").join(noted, "panel_id", "left").join(in_latest, "panel_id", "left"))
    experiments = F.coalesce("_files", F.lit(0)) - F.coalesce("_nonstart", F.lit(0))
    out = out.withColumn("experiments", experiments.cast("long"))
    loose = (F.col("experiments") <= 1).cast("int")
    strict = F.when(F.col("latest").isNotNull(),
                    ((F.col("experiments") == 0) | ((F.col("signups") == 1) & (F.col("experiments") == 1))).cast("int")
                    ).otherwise(loose)
    return out.select("panel_id", (1 - F.coalesce("_refused", F.lit(0))).cast("int").alias("contact_ok"),
                      "signups", "experiments", loose.alias("eligible_loose"), strict.alias("eligible_strict"))


def write_eligibility(eligibility: DataFrame, path: str, criterion: str = "loose") -> None:
    """The updated eligibility file for one criterion, one row per invited person."""
    col = {"loose": "eligible_loose", "strict": "eligible_strict"}[criterion]
    eligibility.select("panel_id", "contact_ok", "signups", "experiments", F.col(col).alias("eligibility")).write.option(
        "header", True).csv(path)


def suppressed_contact_list(invitations: DataFrame, crosswalk: DataFrame, log: DataFrame, nonstarts: DataFrame,
                            unsubscribes: DataFrame, criterion: str = "loose") -> DataFrame:
    """Invited people minus the ineligible, the non-consenting and the unsubscribed."""
    col = {"loose": "eligible_loose", "strict": "eligible_strict"}[criterion]
    master = invitations.select("panel_id").distinct()
    elig = invitation_eligibility(invitations, crosswalk, log, nonstarts)
    blocked = elig.filter((F.col("contact_ok") == 0) | (F.col(col) == 0)).select("panel_id")
    unsub = unsubscribes.filter(F.upper(F.trim("email_contact_approved")) == "N").select("panel_id")
    return master.join(blocked, "panel_id", "left_anti").join(unsub, "panel_id", "left_anti")


def sms_reach(people: DataFrame, contacts: DataFrame) -> DataFrame:
    """1 when the person consented to SMS and has a 10- or 11-digit number, else 0."""
    digits = F.regexp_replace(F.col("sms_number"), r"[^0-9]", "")
    reach = ((F.col("sms_consent") == 1) & F.length(digits).isin(10, 11)).cast("int")
    c = contacts.select("panel_id", F.coalesce(reach, F.lit(0)).alias("sms_reach"))
    return people.join(c, "panel_id", "left").withColumn("sms_reach", F.coalesce("sms_reach", F.lit(0)).cast("int"))


def randomize(people: DataFrame, seed: int = DEFAULT_SEED, strata: str | None = None) -> DataFrame:
    """Exactly ``floor(n / 2)`` of each stratum to control, the rest to treatment.

    Order within a stratum is a seeded hash of the panel id; positions come
    from a distributed sort, so a large stratum never sits in one task.
    """
    df = people.withColumn("_stratum", F.col(strata) if strata else F.lit(0))
    ranked = positions_within(df, ["_stratum"], [seeded_key(seed, "panel_id"), F.col("panel_id")], "_pos")
    arm = F.when(F.col("_pos") < F.floor(F.col("_gsize") / 2), "control").otherwise("treatment")
    return ranked.withColumn("arm", arm).drop("_pos", "_gsize", "_stratum")


def randomized_invitations(invitations, crosswalk, log, nonstarts, unsubscribes, contacts,
                           seed: int = DEFAULT_SEED, stratify: bool = True) -> DataFrame:
    people = suppressed_contact_list(invitations, crosswalk, log, nonstarts, unsubscribes)
    reach = sms_reach(people, contacts)
    return randomize(reach, seed, "sms_reach" if stratify else None).select("panel_id", "sms_reach", "arm")


def write_arms(arms: DataFrame, out_dir: str, seed: int) -> None:
    """One output per arm plus a record of the seed."""
    arms.write.partitionBy("arm").option("header", True).csv(os.path.join(out_dir, "arms"))
    arms.sparkSession.createDataFrame([(int(seed), json.dumps({"seed": int(seed)}))], "seed long, settings string").coalesce(
        1).write.json(os.path.join(out_dir, "arms_seed"))


def unplayed_contacts(crosswalk: DataFrame, contacts: DataFrame, log: DataFrame) -> DataFrame:
    """E-mail and SMS recontact lists without anyone who has already played."""
    played = (game_rows(log, [1, 2, 3], ["clientLogIn"]).filter((F.col("data_name") == "clientId") & F.col("data_value").isNotNull())
              .select(F.col("data_value").alias("platform_id")).distinct())
    played_people = crosswalk_pairs(crosswalk).join(played, "platform_id", "left_semi").select("panel_id").distinct()
    email = crosswalk.select("panel_id").distinct().join(played_people, "panel_id", "left_anti")
    sms = contacts.filter(F.col("sms_number").isNotNull()).select("panel_id").distinct().join(played_people, "panel_id", "left_anti")
    return email.select(F.lit("email").alias("channel"), "panel_id").unionByName(
        sms.select(F.lit("sms").alias("channel"), "panel_id"))


def clean_phone_list(phones: DataFrame, exclude=()) -> DataFrame:
    """Drop test numbers, landlines and repeats; strip the country code; mint new ids."""
    p = phones.select("respondent_number", F.regexp_replace("phone", r"\s", "").alias("p"))
    p = p.filter(~F.col("p").startswith("999"))
    if exclude:
        p = p.filter(~F.col("p").isin(*[str(e) for e in exclude]))
    p = p.withColumn("local_phone", F.expr("substring(p, 3)"))
    p = p.filter(~F.col("local_phone").startswith("02") & F.col("local_phone").rlike(r"^[0-9]{10}$"))
    kept = p.groupBy("local_phone").agg(F.min("respondent_number").alias("respondent_number"))
    ranked = positions(kept, [F.col("respondent_number")], "new_id")
    return ranked.select("respondent_number", "local_phone", F.col("new_id").cast("long"))


def participation_by_arm(arms: DataFrame, crosswalk: DataFrame, log: DataFrame) -> DataFrame:
    """Invited people and starters per arm and game, with the share who started."""
    links = crosswalk_pairs(crosswalk)
    st = starters(log).select(F.col("pid").alias("platform_id"), "game", "session")
    started = links.join(st, "platform_id").select("panel_id", "game", "session").distinct()
    per = arms.join(started, "panel_id").groupBy("arm", "game").agg(
        F.count_distinct("panel_id").alias("starters"), F.count(F.lit(1)).alias("plays"))
    size = arms.groupBy("arm").agg(F.count(F.lit(1)).alias("invited"))
    return per.join(size, "arm").select("arm", "game", "invited", "starters", "plays",
                                        (F.col("starters") / F.col("invited")).alias("start_rate"))


def participation_report(log: DataFrame) -> DataFrame:
    """Started, finished and distinct sessions per game and condition, with per-game totals."""
    from sociolab.plans.group_game import group_conditions
    from sociolab.plans.network_game import K_CONDITIONS, network_conditions, sessions

    st = starters(log).groupBy("session").agg(F.count(F.lit(1)).alias("started"))
    fs1 = (game_rows(log, 1, ["FinalScore"]).groupBy("session").agg(F.count_distinct("data_name").alias("_finishers")))
    fs2 = (game_rows(log, 2, ["FinalScore"]).filter((F.col("data_name") == "pid") & F.col("data_value").isNotNull())
           .groupBy("session").agg(F.count_distinct("data_value").alias("_finishers")))
    r2 = (pivot_events(game_rows(log, 1, ["cooperationEvent"], ["round"]), ["round"])
          .filter(whole_number("round") == 2).select("session").distinct().withColumn("_r2", F.lit(True)))
    # here the start parameter alone decides, whatever a session is called
    by_k = F.lit("Other")
    for value, name in ({1.0: "Random"} | K_CONDITIONS).items():
        by_k = F.when(F.col("k") == value, name).otherwise(by_k)
    cond = (network_conditions(log).select("session", by_k.alias("condition"))
            .unionByName(group_conditions(log).select("session", "condition")))
    base = (sessions(log).filter(F.col("game").isin(1, 2, 3)).join(st, "session", "left")
            .join(fs1.unionByName(fs2), "session", "left").join(r2, "session", "left").join(cond, "session", "left"))
    enough = F.coalesce(F.col("_finishers"), F.lit(0)) >= MIN_FINISHERS
    finished = (F.when(F.col("game") == 1, enough & (F.col("condition") != "Other") & F.col("_r2").isNotNull())
                .when(F.col("game") == 2, enough))
    base = base.withColumn("_finished", finished).withColumn("started", F.coalesce("started", F.lit(0)))
    aggs = [F.sum("started").cast("long").alias("started"),
            F.sum(F.when(F.col("game") == 3, F.lit(None)).otherwise(
                F.when(F.col("_finished"), F.col("started")).otherwise(F.lit(0)))).cast("long").alias("finished"),
            F.count_distinct("session").alias("total_experiments"),
            F.array_sort(F.collect_set("session")).alias("experiment_nbrs")]
    detail = base.filter(F.col("game").isin(1, 2)).groupBy("game", "condition").agg(*aggs)
    totals = base.groupBy("game").agg(*aggs).withColumn("condition", F.lit(None).cast("string"))
    out = detail.unionByName(totals)
    return out.select(F.col("game").cast("int").alias("experiment"), "condition", "started", "finished",
                      "total_experiments", "experiment_nbrs")


def _recruit_inputs(spark, data_dir):
    return dict(invitations=read_table(spark, data_dir, "invitations"),
                crosswalk=read_table(spark, data_dir, "crosswalk"), log=read_log(spark, data_dir),
                nonstarts=read_table(spark, data_dir, "nonstarts"))


def run_play_counts(spark, data_dir):
    return play_counts(read_log(spark, data_dir))


def run_invitation_eligibility(spark, data_dir, out_dir=None):
    """Decide eligibility and write the file of the loose criterion."""
    eligibility = invitation_eligibility(**_recruit_inputs(spark, data_dir)).cache()
    write_eligibility(eligibility, out_dir or new_output_dir(spark, "eligibility"))
    return eligibility


def run_suppressed_contact_list(spark, data_dir):
    return suppressed_contact_list(**_recruit_inputs(spark, data_dir),
                                   unsubscribes=read_table(spark, data_dir, "unsubscribes"))


def run_randomized_invitations(spark, data_dir, out_dir=None):
    """Draw the arms and write one output per arm with the seed."""
    arms = randomized_invitations(**_recruit_inputs(spark, data_dir),
                                  unsubscribes=read_table(spark, data_dir, "unsubscribes"),
                                  contacts=read_table(spark, data_dir, "contacts")).cache()
    write_arms(arms, out_dir or new_output_dir(spark, "invitations"), DEFAULT_SEED)
    return arms


def run_unplayed_contacts(spark, data_dir):
    return unplayed_contacts(read_table(spark, data_dir, "crosswalk"), read_table(spark, data_dir, "contacts"),
                             read_log(spark, data_dir))


def run_clean_phone_list(spark, data_dir):
    return clean_phone_list(read_table(spark, data_dir, "phone_list"))


def run_participation_by_arm(spark, data_dir):
    arms = run_randomized_invitations(spark, data_dir)
    return participation_by_arm(arms, read_table(spark, data_dir, "crosswalk"), read_log(spark, data_dir))


def run_participation_report(spark, data_dir):
    return participation_report(read_log(spark, data_dir))
