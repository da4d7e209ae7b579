"""Response funnel: from sign-up and login to training, play and final score.

These jobs summarise each player's path through a game session (last login
before the start, training, quiz, rounds played, decision latency and final
score) and each panel member's path through the survey and the experiments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociolab.functions.columns import device_family, is_bot, parse_ts, platform_id, to_number, whole_number
from sociolab.operators.events import pivot_events
from sociolab.operators.memo import per_log
from sociolab.plans.group_game import integral
from sociolab.sources.logs import game_rows, read_log
from sociolab.sources.tables import read_table

# Start marker event of each game: the last login at or before it counts.
START_MARKERS = {1: "initStart", 2: "StepStart", 3: "GameStart"}
# Accepted answer of each comprehension question of the group game, unless a study gives its own.
QUIZ_ANSWERS = {"q1": "a", "q2": "b", "q3": "c", "q4": "d"}
# Share of the 56 personality items a respondent must answer not to count as stopped.
ANSWER_THRESHOLD = 0.9
PILOT_ANSWER_THRESHOLD = 0.95
SURVEY_ITEMS = ([f"q6_{i}" for i in range(1, 11)] + [f"q7_{i}" for i in range(1, 17)]
                + [f"q8_{i}" for i in range(1, 15)] + [f"q9_{i}" for i in range(1, 17)])


@per_log
def start_cutoffs(log: DataFrame) -> DataFrame:
    """Per session, the parsed stamp of its earliest start-marker event."""
    rows = game_rows(log, [1, 2, 3], list(set(START_MARKERS.values())))
    ev = pivot_events(rows, ["step"])
    is_marker = ((F.col("game") == 1) & (F.col("event") == START_MARKERS[1])) | (
        (F.col("game") == 2) & (F.col("event") == START_MARKERS[2]) & (F.col("step") == "initStep")) | (
        (F.col("game") == 3) & (F.col("event") == START_MARKERS[3]))
    return (ev.filter(is_marker).groupBy("session").agg(F.min_by("datetime", "id").alias("_dt"))
            .select("session", parse_ts("_dt").alias("cutoff")))


@per_log
def logins(log: DataFrame) -> DataFrame:
    """Distinct login events with client id, address, agent and parsed stamp."""
    rows = game_rows(log, [1, 2, 3], ["clientLogIn"])
    ev = pivot_events(rows, ["clientId", "ipAddress", "userAgent"], with_ts=True)
    return ev.select("session", "game", "id", F.col("clientId").alias("pid"), "ts",
                     F.col("ipAddress").alias("ip_address"), F.col("userAgent").alias("user_agent"))


@per_log
def last_login(log: DataFrame) -> DataFrame:
    """Each player's latest login at or before the session's start marker."""
    lg = logins(log).filter(F.col("pid").isNotNull() & F.col("ts").isNotNull())
    lg = lg.join(start_cutoffs(log), "session", "left").filter(F.col("cutoff").isNull() | (F.col("ts") <= F.col("cutoff")))
    best = lg.groupBy("session", "game", "pid").agg(F.max(F.struct("ts", "id", "ip_address", "user_agent")).alias("b"))
    return best.select("session", "game", "pid", F.col("b.ts").alias("login_ts"), F.col("b.ip_address").alias("ip_address"),
                       F.col("b.user_agent").alias("user_agent"), device_family(F.col("b.user_agent")).alias("device"))


def device_family_counts(log: DataFrame) -> DataFrame:
    """Players and logins per game and device family from last logins."""
    ll = last_login(log)
    cells = ll.groupBy("game", "device").agg(F.count_distinct("pid").alias("players"), F.count(F.lit(1)).alias("logins"))
    totals = cells.groupBy("game").agg(F.sum("logins").alias("_all"))
    return cells.join(totals, "game").select("game", "device", "players", "logins",
                                             (F.col("logins") / F.col("_all")).alias("share"))


@per_log
def passed_training(log: DataFrame) -> DataFrame:
    """Players who completed each game's training step."""
    g1 = pivot_events(game_rows(log, 1, ["cooperationEvent"], ["pid", "round"]), ["pid", "round"])
    g1 = g1.filter((F.col("round") == "p1") & F.col("pid").isNotNull() & ~is_bot("pid")).select("session", "pid").distinct()
    chose = pivot_events(game_rows(log, 2, ["ChooseGroup"], ["pid"]), ["pid"]).filter(
        F.col("pid").isNotNull()).select("session", "pid").distinct()
    quiz = quiz_events(log).select("session", "pid").distinct()
    g2 = chose.join(quiz, ["session", "pid"], "left_semi")
    g3 = (game_rows(log, 3, ["PlayerWaiting"]).filter(F.col("data_value").isNotNull())
          .select("session", F.col("data_value").alias("pid")).distinct())
    return (g1.withColumn("game", F.lit(1)).unionByName(g2.withColumn("game", F.lit(2)))
            .unionByName(g3.withColumn("game", F.lit(3))))


@per_log
def quiz_events(log: DataFrame) -> DataFrame:
    """Distinct game-2 quiz events (``q`` followed by digits) with a pid."""
    rows = game_rows(log, 2).filter(F.col("event").rlike(r"^q[0-9]+$"))
    ev = pivot_events(rows, ["pid", "answer"])
    return ev.filter(F.col("pid").isNotNull()).select("session", "id", "event", "pid", "answer")


def quiz_score(log: DataFrame, answer_key: dict[str, str] = QUIZ_ANSWERS) -> DataFrame:
    """Share of the four questions answered as ``answer_key`` says, per session and player."""
    right = F.lit(False)
    for question, answer in answer_key.items():
        right = right | F.coalesce((F.col("event") == question) & (F.col("answer") == answer), F.lit(False))
    q = quiz_events(log)
    return q.groupBy("session", "pid").agg(
        F.count(F.lit(1)).alias("answered"),
        F.count_if(right).alias("correct")).withColumn(
        "quiz_score", F.col("correct") / 4.0)


def rounds_played(log: DataFrame) -> DataFrame:
    """Long player-by-round matrix: decision counts in game 1, presence in game 2."""
    g1 = pivot_events(game_rows(log, 1, ["cooperationEvent"], ["pid", "round"]), ["pid", "round"])
    g1 = g1.withColumn("round", whole_number("round")).filter(
        F.col("round").isNotNull() & F.col("pid").isNotNull() & ~is_bot("pid"))
    g1 = g1.groupBy("session", "pid", "round").agg(F.count(F.lit(1)).alias("played")).withColumn("game", F.lit(1))
    g2 = pivot_events(game_rows(log, 2, ["CooperationDecision"], ["pid", "curRound"]),
                      ["pid", "curRound"])
    g2 = g2.withColumn("round", integral(to_number("curRound"))).filter(F.col("round").isNotNull() & F.col("pid").isNotNull())
    g2 = g2.select("session", "pid", "round").distinct().withColumn("played", F.lit(1).cast("long")).withColumn("game", F.lit(2))
    return g1.unionByName(g2).select("session", "pid", F.col("round").cast("int"), F.col("game").cast("int"), "played")


@per_log
def decision_offsets(log: DataFrame) -> DataFrame:
    """Whole seconds from each round's first decision to every decision, bots included."""
    g1 = pivot_events(game_rows(log, 1, ["cooperationEvent"], ["pid", "round"]),
                      ["pid", "round"], with_ts=True).withColumn("round", whole_number("round"))
    g2 = pivot_events(game_rows(log, 2, ["CooperationDecision"], ["pid", "curRound"]),
                      ["pid", "curRound"], with_ts=True).withColumn("round", to_number("curRound"))
    dec = (g1.select("session", "game", "id", "pid", F.col("round").cast("double").alias("round"), "ts")
           .unionByName(g2.select("session", "game", "id", "pid", "round", "ts")))
    dec = dec.filter(F.col("round").isNotNull() & F.col("ts").isNotNull())
    clock = dec.groupBy("session", "round").agg(F.min("ts").alias("_clock"))
    return dec.join(clock, ["session", "round"]).withColumn(
        "offset", F.timestamp_diff("SECOND", F.col("_clock"), F.col("ts")))


def decision_latency(log: DataFrame) -> DataFrame:
    """Each human player's mean seconds to decide, from the first decision of each round."""
    off = decision_offsets(log).filter(F.col("pid").isNotNull() & ~is_bot("pid"))
    g1 = off.filter(F.col("game") == 1).groupBy("session", "pid").agg(
        F.count(F.lit(1)).alias("decisions"), F.avg("offset").alias("mean_latency_s"))
    g2_counts = off.filter(F.col("game") == 2).groupBy("session", "pid").agg(F.count(F.lit(1)).alias("decisions"))
    g2_means = (off.filter(F.col("game") == 2).select("session", "pid", "round", "offset").distinct()
                .groupBy("session", "pid").agg(F.avg("offset").alias("mean_latency_s")))
    return g1.unionByName(g2_counts.join(g2_means, ["session", "pid"]))


def approx_latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of decision offsets per game."""
    off = decision_offsets(log)
    q = F.percentile_approx("offset", [0.5, 0.9, 0.99], accuracy)
    return off.groupBy("game").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        F.col("game").cast("int"), "n", F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99"))


def approx_daily_players(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Logins and approximate distinct players per calendar day."""
    rows = game_rows(log, [1, 2, 3], ["clientLogIn"]).filter(
        (F.col("data_name") == "clientId") & F.col("data_value").isNotNull())
    rows = rows.withColumn("day", F.to_date(parse_ts("datetime"))).filter(F.col("day").isNotNull())
    out = rows.groupBy("day").agg(
        F.count_distinct("session", "id").alias("logins"),
        F.approx_count_distinct("data_value", rsd).alias("_players"))
    return out.select("day", "logins", F.least("_players", "logins").alias("players_approx"))


@per_log
def final_scores(log: DataFrame) -> DataFrame:
    """End-of-game score per session and player in games 1 and 2 (latest event wins)."""
    g1 = game_rows(log, 1, ["FinalScore"]).select("session", "id", F.col("data_name").alias("pid"),
                                                  to_number("data_value").alias("score"))
    g2 = pivot_events(game_rows(log, 2, ["FinalScore"], ["pid", "score"]), ["pid", "score"])
    g2 = g2.select("session", "id", "pid", to_number("score").alias("score"))
    both = (g1.withColumn("game", F.lit(1)).unionByName(g2.withColumn("game", F.lit(2)))
            .filter(F.col("pid").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score")))
    best = both.groupBy("session", "pid", "game").agg(F.max_by("score", "id").alias("score"))
    return best.select("session", "pid", F.col("game").cast("int"), "score")


def player_summary(log: DataFrame) -> DataFrame:
    """Per game and player: last session with its login, training, score and latency, and play count."""
    ll = last_login(log)
    per = ll.groupBy("game", "pid").agg(
        F.count(F.lit(1)).alias("nbr_times_played"),
        F.max(F.struct("login_ts", "session", "ip_address", "device")).alias("b"))
    per = per.select("game", "pid", F.col("b.session").alias("last_session"), "nbr_times_played",
                     F.col("b.ip_address").alias("ip_address"), F.col("b.device").alias("device"))
    passed = passed_training(log).select(F.col("session").alias("last_session"), "pid", F.lit(1).alias("passed"))
    scores = final_scores(log).select(F.col("session").alias("last_session"), "pid", "score")
    lat = decision_latency(log).select(F.col("session").alias("last_session"), "pid", "mean_latency_s")
    out = (per.join(passed, ["last_session", "pid"], "left").join(scores, ["last_session", "pid"], "left")
           .join(lat, ["last_session", "pid"], "left"))
    return out.select(F.col("game").cast("int"), "pid", "last_session", "nbr_times_played", "ip_address", "device",
                      F.coalesce("passed", F.lit(0)).cast("int").alias("passed"), "score", "mean_latency_s")


def signup_matrix(signups: DataFrame) -> DataFrame:
    """Per panel member, 0/1 flags of the experiments signed up for."""
    s = signups.select("panel_id", F.trim("experiment_id").alias("e")).filter(F.col("e").isin("1", "2", "3")).distinct()
    out = s.groupBy("panel_id").agg(*[F.max((F.col("e") == str(g)).cast("int")).alias(f"exp{g}") for g in (1, 2, 3)])
    return out.withColumn("signups", F.col("exp1") + F.col("exp2") + F.col("exp3"))


def survey_funnel(survey: DataFrame, threshold: float = ANSWER_THRESHOLD) -> DataFrame:
    """Where each respondent stopped: before consent, at consent, part-way, or completed."""
    s = survey.distinct()
    answered = sum(F.col(c).isNotNull().cast("int") for c in SURVEY_ITEMS)
    s = s.withColumn("answered_share", answered / float(len(SURVEY_ITEMS)))
    consent_null = F.col("q3_consent").isNull()
    first_null = F.col("q6_1").isNull()
    return s.select(
        "response_id", "answered_share",
        consent_null.cast("int").alias("stopped_before_consent"),
        F.when(~consent_null, first_null.cast("int")).alias("stopped_at_consent"),
        F.when(~first_null, (F.col("answered_share") < threshold).cast("int")).alias("stopped_later"),
        F.col("q39_completion").isNotNull().cast("int").alias("completed"))


def experiment_funnel(signups: DataFrame, crosswalk: DataFrame, log: DataFrame) -> DataFrame:
    """Per panel member: sign-ups, logins, completions and drops over the three games."""
    from sociolab.plans.ledger import timed_score
    from sociolab.plans.identity import crosswalk_pairs

    links = crosswalk_pairs(crosswalk)
    lg = (game_rows(log, [1, 2, 3], ["clientLogIn"]).filter((F.col("data_name") == "clientId") & F.col("data_value").isNotNull())
          .select(F.col("data_value").alias("platform_id"), "game").distinct())
    done = (final_scores(log).select(F.col("pid").alias("platform_id"), "game")
            .unionByName(timed_score(log).select(F.col("pid").alias("platform_id"), F.lit(3).alias("game"))).distinct())
    flags = (links.join(lg.withColumn("_l", F.lit(1)), "platform_id", "left")
             .groupBy("panel_id").agg(*[F.max(F.when(F.col("game") == g, 1)).alias(f"login_{g}") for g in (1, 2, 3)]))
    comp = (links.join(done, "platform_id").groupBy("panel_id")
            .agg(*[F.max(F.when(F.col("game") == g, 1)).alias(f"complete_{g}") for g in (1, 2, 3)]))
    sm = signup_matrix(signups).select("panel_id", "signups")
    logged = flags.filter(F.coalesce("login_1", "login_2", "login_3").isNotNull()).select("panel_id")
    people = sm.select("panel_id").unionByName(logged).distinct()
    out = people.join(sm, "panel_id", "left").join(flags, "panel_id", "left").join(comp, "panel_id", "left")
    for g in (1, 2, 3):
        out = out.withColumn(f"login_{g}", F.coalesce(f"login_{g}", F.lit(0))).withColumn(
            f"complete_{g}", F.coalesce(f"complete_{g}", F.lit(0)))
    logins_ = F.col("login_1") + F.col("login_2") + F.col("login_3")
    comps = F.col("complete_1") + F.col("complete_2") + F.col("complete_3")
    return out.select(
        "panel_id", F.coalesce("signups", F.lit(0)).cast("int").alias("signups"), logins_.cast("int").alias("logins"),
        comps.cast("int").alias("completions"), (logins_ - comps).cast("int").alias("drops"),
        *[((F.col(f"login_{g}") == 1) & (F.col(f"complete_{g}") == 0)).cast("int").alias(f"drop_exp{g}") for g in (1, 2, 3)])


def response_funnel_table(survey: DataFrame, crosswalk: DataFrame, signups: DataFrame, panel: DataFrame,
                          log: DataFrame) -> DataFrame:
    """Per panel member and variant: survey, sign-up, login, training, play, scores and drop.

    The variants differ in the share of items that a respondent must have answered:
    90 % in the main study, 95 % in the pilot.  Survey ids match after trimming and
    without regard to case.
    """
    from sociolab.plans.identity import crosswalk_pairs
    from sociolab.plans.ledger import timed_score

    latest = (survey.groupBy(F.lower(F.trim("external_data_reference")).alias("_id"))
              .agg(F.max(F.struct("end_date", "response_id")).alias("_r")).select("_id", F.col("_r.response_id").alias("response_id")))
    resp = latest.join(survey_funnel(survey), "response_id")
    links = crosswalk_pairs(crosswalk)
    ps = player_summary(log)
    per_game = links.join(ps.withColumnRenamed("pid", "platform_id"), "platform_id").groupBy("panel_id").agg(
        *[F.max(F.when(F.col("game") == g, F.col("passed"))).alias(f"passed_exp{g}") for g in (1, 2, 3)],
        *[F.sum(F.when(F.col("game") == g, F.col("nbr_times_played"))).alias(f"plays_exp{g}") for g in (1, 2, 3)],
        *[F.max(F.when(F.col("game") == g, F.col("score"))).alias(f"score_exp{g}") for g in (1, 2)])
    timed = (links.join(timed_score(log).withColumnRenamed("pid", "platform_id"), "platform_id")
             .groupBy("panel_id").agg(F.max("score").cast("double").alias("score_exp3")))
    ef = experiment_funnel(signups, crosswalk, log)
    out = (panel.select("panel_id", "membership_status", F.lower(F.trim("panel_id")).alias("_id")).join(resp, "_id", "left").drop("_id")
           .join(ef, "panel_id", "left").join(per_game, "panel_id", "left").join(timed, "panel_id", "left"))
    variants = F.array(*[F.struct(F.lit(name).alias("variant"), F.lit(share).alias("least"))
                         for name, share in (("main", ANSWER_THRESHOLD), ("pilot", PILOT_ANSWER_THRESHOLD))])
    out = out.withColumn("_v", F.explode(variants))
    stopped = F.when(F.col("stopped_later").isNotNull(), (F.col("answered_share") < F.col("_v.least")).cast("int"))
    return out.withColumns({"stopped_later": stopped, "variant": F.col("_v.variant")}).drop("_v")


def _log(spark, data_dir):
    return read_log(spark, data_dir)


def run_last_login(spark, data_dir):
    return last_login(_log(spark, data_dir)).drop("game")


def run_device_family_counts(spark, data_dir):
    return device_family_counts(_log(spark, data_dir))


def run_passed_training(spark, data_dir):
    return passed_training(_log(spark, data_dir))


def run_quiz_score(spark, data_dir):
    return quiz_score(_log(spark, data_dir))


def run_rounds_played(spark, data_dir):
    return rounds_played(_log(spark, data_dir))


def run_decision_latency(spark, data_dir):
    return decision_latency(_log(spark, data_dir))


def run_approx_latency_quantiles(spark, data_dir):
    return approx_latency_quantiles(_log(spark, data_dir))


def run_approx_daily_players(spark, data_dir):
    return approx_daily_players(_log(spark, data_dir))


def run_final_scores(spark, data_dir):
    return final_scores(_log(spark, data_dir))


def run_player_summary(spark, data_dir):
    return player_summary(_log(spark, data_dir))


def run_signup_matrix(spark, data_dir):
    return signup_matrix(read_table(spark, data_dir, "signups"))


def run_survey_funnel(spark, data_dir):
    return survey_funnel(read_table(spark, data_dir, "survey_responses"))


def run_experiment_funnel(spark, data_dir):
    return experiment_funnel(read_table(spark, data_dir, "signups"), read_table(spark, data_dir, "crosswalk"),
                             _log(spark, data_dir))


def run_response_funnel_table(spark, data_dir):
    args = (read_table(spark, data_dir, "survey_responses"), read_table(spark, data_dir, "crosswalk"),
            read_table(spark, data_dir, "signups"), read_table(spark, data_dir, "panel_members"), _log(spark, data_dir))
    return response_funnel_table(*args)
