"""Game 2: cooperation between avatar groups that players may switch.

Each session fixes the number of groups (M) and whether same-group ties are
favoured (biased) or not.  A per-round random roll opens group switching; a
player's own group in a round is the assignment that took effect at the
start of the round's epoch.  The jobs rebuild conditions, change rounds,
group histories, and the decision and connection tables.

Numbers in this game's log may carry one leading ``_``, which is removed
before they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sociolab.functions.columns import to_number
from sociolab.operators.events import pivot_events
from sociolab.operators.memo import per_log
from sociolab.plans.identity import empanel_lookup
from sociolab.session import new_output_dir
from sociolab.sources.logs import game_rows, read_log
from sociolab.sources.tables import read_table, write_and_read

GAME = 2
# A roll below this value opens group switching in that round.
CHANGE_THRESHOLD = 0.25
# Group counts a valid session may have.
GROUP_COUNTS = (2, 4)
MIN_PLAYERS = 8


def integral(c) -> F.Column:
    """Integer value of a number column when it is whole, else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.floor(c), c.cast("int"))


def zero_one(c) -> F.Column:
    """0/1 flag from text such as ``1`` or ``_0``; other values give null."""
    n = to_number(c)
    return F.when(n.isin(0.0, 1.0), n.cast("int"))


def cooperation_decisions(log: DataFrame, require_outcome: bool = True) -> DataFrame:
    """Distinct ``CooperationDecision`` events of game-2 sessions.

    Columns: session, event_id, pid, round_value (number), round (whole
    number or null), group, cooperation (0/1 or null).  With
    ``require_outcome`` only events with a pid, a whole round and a 0/1
    cooperation are kept.
    """
    rows = game_rows(log, GAME, ["CooperationDecision"])
    ev = pivot_events(rows, ["pid", "curRound", "group", "cooperation"])
    ev = ev.withColumn("round_value", to_number("curRound")).withColumn("round", integral("round_value"))
    ev = ev.select("session", F.col("id").alias("event_id"), "pid", "round_value", "round", "group",
                   zero_one("cooperation").alias("cooperation"))
    if require_outcome:
        ev = ev.filter(F.col("pid").isNotNull() & F.col("round").isNotNull() & F.col("cooperation").isNotNull())
    return ev


@per_log
def deciding_players(log: DataFrame) -> DataFrame:
    return cooperation_decisions(log, require_outcome=False).filter(F.col("pid").isNotNull()).select(
        "session", "pid").distinct()


@per_log
def kept_sessions(log: DataFrame) -> DataFrame:
    """Game-2 sessions with at least 8 distinct deciding players."""
    players = deciding_players(log).groupBy("session").agg(F.count(F.lit(1)).alias("_players"))
    return players.filter(F.col("_players") >= MIN_PLAYERS).select("session")


@per_log
def group_conditions(log: DataFrame) -> DataFrame:
    """Condition of every game-2 session from its earliest group parameters."""
    from sociolab.plans.network_game import sessions

    keys = ["M", "sameGroupConnectivity", "diffGroupConnectivity"]
    rows = game_rows(log, GAME, keys=keys)
    params = rows.groupBy("session").agg(*[
        F.min(F.when(F.col("data_name") == k, F.struct("id", "data_value"))).alias(k) for k in keys])
    base = sessions(log).filter(F.col("game") == GAME).select("session").join(params, "session", "left")
    m = to_number(F.col("M.data_value"))
    same = to_number(F.col("sameGroupConnectivity.data_value"))
    diff = to_number(F.col("diffGroupConnectivity.data_value"))
    out = base.select("session", integral(m).alias("m"), same.alias("same_conn"), diff.alias("diff_conn"))
    valid_m = F.col("m").isin(*GROUP_COUNTS)
    cond = (F.when(valid_m & (F.col("same_conn") > F.col("diff_conn")), F.concat(F.lit("Biased-"), F.col("m").cast("string")))
            .when(valid_m & (F.col("same_conn") == F.col("diff_conn")), F.concat(F.lit("Unbiased-"), F.col("m").cast("string")))
            .otherwise("Other"))
    return out.withColumn("condition", cond).select(
        "session", "m", "same_conn", "diff_conn", "condition",
        F.col("condition").startswith("Biased").cast("int").alias("biased"),
        F.coalesce(F.col("m") == 4, F.lit(False)).cast("int").alias("identities"))


@per_log
def change_rounds(log: DataFrame) -> DataFrame:
    """Rounds in which switching was allowed: the k-th roll (by id) below 0.25 opens round k."""
    rows = game_rows(log, GAME, ["GroupChangeRoll"], ["value"])
    rolls = rows.groupBy("session", "id").agg(F.max("data_value").alias("value"))
    # one roll per round, so each session's partition is small
    rolls = rolls.withColumn("change_round", F.row_number().over(Window.partitionBy("session").orderBy("id")))
    return rolls.filter(to_number("value") < CHANGE_THRESHOLD).select("session", F.col("change_round").cast("int"))


@per_log
def group_history(log: DataFrame) -> DataFrame:
    """Group assignments of deciding players and the round each takes effect."""
    rows = game_rows(log, GAME, ["ChooseGroup", "ChangeGroup"])
    ev = pivot_events(rows, ["pid", "group", "curRound", "changedGroup"])
    ev = ev.withColumn("_r", integral(to_number("curRound")))
    ev = ev.filter(F.col("pid").isNotNull() & F.col("group").isNotNull() & F.col("_r").isNotNull())
    ev = ev.join(deciding_players(log), ["session", "pid"], "left_semi")
    is_change = F.col("event") == "ChangeGroup"
    return ev.select(
        "session", F.col("id").alias("event_id"), "pid", "group",
        (F.col("_r") + F.when(is_change, 1).otherwise(0)).cast("int").alias("from_round"),
        F.when(is_change, F.coalesce(F.lower(F.col("changedGroup")) == "true", F.lit(False)).cast("int")).alias("changed"))


def epochs(rounds: DataFrame, changes: DataFrame) -> DataFrame:
    """Epoch of each ``(session, round)``: 1 plus the latest change round before it, else 1."""
    r = rounds.select("session", "round").distinct()
    c = changes.select("session", "change_round")
    latest = (r.join(c, (r.session == c.session) & (c.change_round < r.round), "left")
              .groupBy(r.session, r.round).agg(F.max(c.change_round).alias("_c")))
    return latest.select("session", "round", (F.coalesce(F.col("_c"), F.lit(0)) + 1).cast("int").alias("epoch"))


def _condition_columns(log: DataFrame) -> DataFrame:
    return group_conditions(log).select("session", "condition", "biased", "identities")


def cooperation_table(log: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Decisions with the player's own group for the round's epoch, in-group flag and condition."""
    dec = cooperation_decisions(log)
    ep = epochs(dec, change_rounds(log))
    assign = (group_history(log).groupBy("session", "pid", F.col("from_round").alias("epoch"))
              .agg(F.max_by("group", "event_id").alias("own_group")))
    out = dec.join(ep, ["session", "round"]).join(assign, ["session", "pid", "epoch"])
    out = out.join(kept_sessions(log), "session", "left_semi").join(_condition_columns(log), "session")
    out = out.join(empanel_lookup(crosswalk, "pid", "empanel_id"), "pid", "left")
    ingroup = F.when(F.col("group") == F.col("own_group"), 1).otherwise(0)
    return out.select("session", F.col("pid").alias("playerid"), F.col("round").alias("round_num"),
                      F.col("cooperation").alias("decision0d1c"), "group", "own_group", ingroup.alias("ingroup"),
                      "condition", "biased", "identities", "empanel_id")


def rewire_table(log: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Connection decisions joined to the same round's group-change record."""
    rew = pivot_events(game_rows(log, GAME, ["RewiringDecision"]), ["pid", "curRound", "group", "decision"])
    rew = rew.select("session", "pid", integral(to_number("curRound")).alias("round_num"),
                     F.col("group").alias("group_connect"), zero_one("decision").alias("connect"))
    chg = pivot_events(game_rows(log, GAME, ["ChangeGroup"]), ["pid", "curRound", "group"])
    chg = chg.select("session", "pid", integral(to_number("curRound")).alias("round_num"), "group")
    out = rew.join(chg, ["session", "pid", "round_num"])
    out = out.join(kept_sessions(log), "session", "left_semi").join(_condition_columns(log), "session")
    out = out.join(empanel_lookup(crosswalk, "pid", "empanel_id"), "pid", "left")
    ingroup = F.when(F.col("group_connect") == F.col("group"), 1).otherwise(0)
    return out.select("session", F.col("pid").alias("playerid"), "round_num", "group", "group_connect", "connect",
                      ingroup.alias("ingroup"), "condition", "biased", "identities", "empanel_id")


def all_decisions(log: DataFrame) -> DataFrame:
    """Cooperation decisions, complete or not."""
    return cooperation_decisions(log, require_outcome=False)


# What the analysis tables read several times; see :func:`sociolab.operators.memo.stored`.
SHARED = (all_decisions, deciding_players, kept_sessions, group_conditions, group_history)


def final_round_state(log: DataFrame, scope: str = "session") -> DataFrame:
    """Each player's group in the session's last round and that round's cooperation rate.

    With ``scope='global'`` the last round is that of the longest session, and sessions
    that did not reach it are left out.
    """
    if scope not in ("session", "global"):
        raise ValueError("scope must be 'session' or 'global'")
    dec = cooperation_decisions(log, require_outcome=False)
    last = dec.groupBy("session").agg(F.max("round_value").alias("_last"))
    if scope == "global":
        last = last.where(F.col("_last") == F.lit(last.agg(F.max("_last")).first()[0]))
    coop = (dec.join(last, "session").filter(F.col("round_value") == F.col("_last"))
            .groupBy("session").agg(F.avg("cooperation").alias("final_coop")))
    hist = group_history(log).join(last, "session")
    best = (hist.groupBy("session", "pid").agg(
        F.max(F.when(F.col("from_round") <= F.col("_last"), F.struct("from_round", "event_id", "group"))).alias("_b")))
    return (best.join(last, "session").join(coop, "session", "left")
            .select("session", "pid", integral(F.col("_last")).alias("last_round"),
                    F.col("_b.group").alias("final_group"), "final_coop"))


def contingency_table(table: DataFrame, row: str = "ingroup", col: str = "decision0d1c") -> DataFrame:
    """Cell counts of two columns with each cell's share of its row."""
    cells = table.groupBy(row, col).agg(F.count(F.lit(1)).alias("count"))
    totals = cells.groupBy(row).agg(F.sum("count").alias("_row_total"))
    return cells.join(totals, row).select(row, col, "count", (F.col("count") / F.col("_row_total")).alias("row_share"))


def run_group_condition(spark, data_dir):
    return group_conditions(read_log(spark, data_dir))


def run_change_rounds(spark, data_dir):
    return change_rounds(read_log(spark, data_dir))


def run_group_history(spark, data_dir):
    return group_history(read_log(spark, data_dir))


def _write_sorted(spark, table, out_dir, name):
    order = [c for c in ("session", "round_num", "round", "playerid") if c in table.columns]
    return write_and_read(table, out_dir or new_output_dir(spark, name), order)


def run_cooperation_table(spark, data_dir, out_dir=None):
    """Build the decision table and write it in order of session, round and player."""
    table = cooperation_table(read_log(spark, data_dir), read_table(spark, data_dir, "crosswalk"))
    return _write_sorted(spark, table, out_dir, "game2-cooperation")


def run_rewire_table(spark, data_dir, out_dir=None):
    """Build the connection table and write it in order of session, round and player."""
    table = rewire_table(read_log(spark, data_dir), read_table(spark, data_dir, "crosswalk"))
    return _write_sorted(spark, table, out_dir, "game2-rewire")


def run_final_round_state(spark, data_dir):
    return final_round_state(read_log(spark, data_dir))


def run_contingency_table(spark, data_dir):
    return contingency_table(run_cooperation_table(spark, data_dir))
