"""Game 1: cooperation on static or rewiring networks.

Players decide each round to cooperate or defect; in rewiring sessions they
also offer, keep or break ties.  The jobs here rebuild the decision panel,
each session's network condition and quality screen, the resolved tie
offers, round-by-round tie snapshots and degrees, and the two analysis tables
(decisions and dyads).

Scale notes: every pivot groups by ``(session, id)``; every later shuffle is
keyed by session together with round, player or pair, so one very large
session still spreads over many tasks.  Session-level tables (one row per
session) are joined without a broadcast hint: adaptive execution broadcasts
them when their measured size is small and falls back to a sort-merge join
otherwise.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sociolab.functions.columns import game_of, is_bot, session_of, to_number, whole_number
from sociolab.operators.events import pivot_events
from sociolab.operators.memo import per_log
from sociolab.plans.identity import empanel_lookup
from sociolab.session import new_output_dir
from sociolab.sources.logs import game_rows, read_log
from sociolab.sources.tables import read_table, write_and_read

GAME = 1
REWIRING_CONDITIONS = ("Viscous", "Fluid")
STATIC_CONDITIONS = ("Static", "Random")
# Rewiring parameter k of the start parameters and the condition it names.
K_CONDITIONS = {0.0: "Static", 0.1: "Viscous", 0.3: "Fluid"}
# Minimum round-1 decisions and distinct rounds for a session to be analysed.
MIN_ROUND1_ROWS = 8
MIN_ROUNDS = 2


@per_log
def sessions(log: DataFrame) -> DataFrame:
    """Every session in the log with its game; one row per session."""
    # the condition always holds; it keeps Spark from taking the path of every row apart instead of every file's
    files = log.groupBy("log_file").count().where("count > 0")
    return files.select(session_of("log_file").alias("session"), game_of("log_file").alias("game")).distinct()


# ---------------------------------------------------------------------------
# Decisions and conditions
# ---------------------------------------------------------------------------

@per_log
def decisions(log: DataFrame) -> DataFrame:
    """Distinct game-1 cooperation decisions of human players in whole-number rounds.

    Columns: session, event_id, round, pid, action (1 for ``cooperate``).
    """
    rows = game_rows(log, GAME, ["cooperationEvent"], ["pid", "round", "action"])
    ev = pivot_events(rows, ["pid", "round", "action"])
    ev = ev.withColumn("round", whole_number("round"))
    ev = ev.filter(F.col("round").isNotNull() & F.col("pid").isNotNull() & ~is_bot("pid") & F.col("action").isNotNull())
    return ev.select("session", F.col("id").alias("event_id"), "round", "pid",
                     (F.col("action") == "cooperate").cast("int").alias("action"))


@per_log
def decision_panel(log: DataFrame) -> DataFrame:
    """Decisions with the round's group size and the player's previous-round decision.

    ``previous_decision`` is the action in exactly ``round - 1`` when the player
    has a single decision there; a gap or several decisions give null.
    """
    dec = decisions(log)
    # left joins with one row per key: Spark leaves them out where their column is not read
    sizes = dec.groupBy("session", "round").agg(F.count(F.lit(1)).alias("group_size"))
    prev = dec.withColumn("round", F.col("round") + 1).groupBy("session", "pid", "round").agg(
        F.when(F.count(F.lit(1)) == 1, F.max("action")).alias("previous_decision"))
    return (dec.join(sizes, ["session", "round"], "left")
               .join(prev, ["session", "pid", "round"], "left")
               .select("session", "event_id", "round", "pid", "action", "group_size", "previous_decision"))


@per_log
def rewiring_parameters(log: DataFrame) -> DataFrame:
    """Start parameter ``k`` of each game-1 session as text, from its earliest ``initParameters`` event with that key."""
    return (game_rows(log, GAME, ["initParameters"], ["k"])
            .groupBy("session").agg(F.min_by("data_value", "id").alias("_k")))


@per_log
def network_conditions(log: DataFrame, of_sessions: DataFrame | None = None) -> DataFrame:
    """Network condition of every game-1 session from its start parameter ``k``.

    ``k`` is the value of the earliest ``initParameters`` event with key ``k``.
    A session name containing ``random`` (any case) is Random whatever ``k``.
    ``of_sessions`` limits the result to the given sessions and spares the
    scan that lists every session of the log.
    """
    if of_sessions is None:
        all_sessions = sessions(log).filter(F.col("game") == GAME).select("session")
    else:
        all_sessions = of_sessions.select("session")
    k = F.col("k")
    cond = F.when((k == 1.0) | F.lower(F.col("session")).contains("random"), "Random")
    for value, name in K_CONDITIONS.items():
        cond = cond.when(k == value, name)
    out = (all_sessions.join(rewiring_parameters(log), "session", "left")
           .withColumn("k", to_number("_k"))
           .withColumn("condition", cond.otherwise("Other")))
    return out.select("session", "k", "condition", (F.col("condition") == "Fluid").cast("int").alias("fluid_dummy"))


def session_screen(log: DataFrame) -> DataFrame:
    """Which game-1 and game-2 sessions are large and well-formed enough to analyse.

    Game 1 keeps sessions with a known condition, at least 8 round-1
    decisions and at least 2 distinct rounds.  Game 2 keeps sessions with at
    least 8 distinct deciding players.
    """
    from sociolab.plans.group_game import cooperation_decisions

    dec = decisions(log)
    g1_stats = dec.groupBy("session").agg(
        F.count_if(F.col("round") == 1).alias("round1_rows"),
        F.count_distinct("round").alias("distinct_rounds"),
        F.count_distinct("pid").alias("players"))
    g1 = (network_conditions(log).select("session", "condition")
          .join(g1_stats, "session", "left").fillna(0, ["round1_rows", "distinct_rounds", "players"])
          .withColumn("keep", ((F.col("condition") != "Other") & (F.col("round1_rows") >= MIN_ROUND1_ROWS)
                               & (F.col("distinct_rounds") >= MIN_ROUNDS)).cast("int"))
          .select("session", F.lit(1).alias("game"), "round1_rows", "distinct_rounds", "players", "keep"))

    cd = cooperation_decisions(log, require_outcome=False)
    g2_stats = cd.groupBy("session").agg(
        F.count_if(F.col("round") == 1).alias("round1_rows"),
        F.count_distinct("round").alias("distinct_rounds"),
        F.count_distinct("pid").alias("players"))
    g2 = (sessions(log).filter(F.col("game") == 2).select("session")
          .join(g2_stats, "session", "left").fillna(0, ["round1_rows", "distinct_rounds", "players"])
          .withColumn("keep", (F.col("players") >= MIN_ROUND1_ROWS).cast("int"))
          .select("session", F.lit(2).alias("game"), "round1_rows", "distinct_rounds", "players", "keep"))
    return g1.unionByName(g2).select(
        "session", F.col("game").cast("int"), F.col("round1_rows").cast("long"),
        F.col("distinct_rounds").cast("long"), F.col("players").cast("long"), F.col("keep").cast("int"))


@per_log
def kept_sessions(log: DataFrame) -> DataFrame:
    """Game-1 sessions passing the screen, with condition and fluid dummy."""
    dec = decisions(log)
    stats = dec.groupBy("session").agg(
        F.count_if(F.col("round") == 1).alias("_r1"), F.count_distinct("round").alias("_nr"))
    # a kept session has decisions, so the sessions with decision statistics are the candidates
    return (network_conditions(log, stats).join(stats, "session")
            .filter((F.col("condition") != "Other") & (F.col("_r1") >= MIN_ROUND1_ROWS) & (F.col("_nr") >= MIN_ROUNDS))
            .select("session", "condition", "fluid_dummy"))


def kept_decisions(log: DataFrame, panel: bool = False) -> DataFrame:
    """Decisions (or the full panel) of kept sessions, labelled with condition and fluid dummy."""
    base = decision_panel(log) if panel else decisions(log)
    return base.join(kept_sessions(log), "session")


def cooperation_rate_by_condition_round(log: DataFrame) -> DataFrame:
    """Mean cooperation per network condition and round over kept sessions."""
    dec = kept_decisions(log)
    return dec.groupBy("condition", "round").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("action").cast("long").alias("cooperators"),
        (F.sum("action") / F.count(F.lit(1))).alias("coop_rate"),
        F.count_distinct("session").alias("sessions"))


def session_info(log: DataFrame, round: int = 1) -> DataFrame:
    """Per kept session: condition, decisions overall and in ``round``, and the last round."""
    dec = kept_decisions(log)
    return dec.groupBy("session", "condition").agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("round") == round).alias("rows_in_round"),
        F.max("round").alias("last_round"))


def study_counts(log: DataFrame) -> DataFrame:
    """Distinct players and sessions per condition and overall (condition null)."""
    dec = kept_decisions(log)
    r1 = F.col("round") == 1
    return dec.rollup("condition").agg(
        F.count_distinct("pid").alias("players"),
        F.count_distinct("session").alias("sessions"),
        F.count_distinct(F.when(r1, F.col("pid"))).alias("round1_players"),
        F.count_distinct(F.when(r1, F.col("session"))).alias("round1_sessions"))


# ---------------------------------------------------------------------------
# Ties: initial network, offers and their resolution
# ---------------------------------------------------------------------------

@per_log
def initial_edges(log: DataFrame) -> DataFrame:
    """Distinct unordered starting ties ``(session, a, b)`` with ``a < b``."""
    rows = game_rows(log, GAME, ["Connected"], ["playerId1", "playerId2"])
    ev = pivot_events(rows, ["playerId1", "playerId2"], {"playerId1": "p1", "playerId2": "p2"})
    ev = ev.filter(F.col("p1").isNotNull() & F.col("p2").isNotNull() & (F.col("p1") != F.col("p2")))
    return ev.select("session", F.least("p1", "p2").alias("a"), F.greatest("p1", "p2").alias("b")).distinct()


def both_ends(edges: DataFrame, a: str = "a", b: str = "b", keep=()) -> DataFrame:
    """Each undirected edge twice, as ``(pid, partner)`` in both orientations."""
    keep = list(keep)
    return edges.select(*keep, F.explode(F.array(
        F.struct(F.col(a).alias("pid"), F.col(b).alias("partner")),
        F.struct(F.col(b).alias("pid"), F.col(a).alias("partner")))).alias("_e")).select(*keep, "_e.pid", "_e.partner")


@per_log
def initial_degree(log: DataFrame) -> DataFrame:
    """Number of distinct starting partners per session and player."""
    ends = both_ends(initial_edges(log), keep=["session"])
    return ends.groupBy("session", "pid").agg(F.count(F.lit(1)).alias("initial_degree"))


@per_log
def offers(log: DataFrame) -> DataFrame:
    """Distinct tie offers and replies with whole-number round and all fields present.

    ``code`` is 0 for maintain, -1 for break and +1 for anything else.
    """
    rows = game_rows(log, GAME, ["rewiringEvent"], ["pid", "nid", "round", "action"])
    ev = pivot_events(rows, ["pid", "nid", "round", "action"]).withColumn("round", whole_number("round"))
    ev = ev.filter(F.col("pid").isNotNull() & F.col("nid").isNotNull() & F.col("action").isNotNull()
                   & F.col("round").isNotNull())
    code = F.when(F.col("action") == "maintainConnection", 0).when(F.col("action") == "breakConnection", -1).otherwise(1)
    return ev.select("session", "id", "round", "pid", "nid", "action", code.alias("code"))


@per_log
def resolve_rewiring(log: DataFrame) -> DataFrame:
    """One outcome per session, round and unordered pair from its offers and replies.

    Repeats of an offer (same pid, nid, round and action) after the first are
    dropped.  The earliest event names the player and alter; the alter's code
    is that of its own earliest event towards the player.  Outcome: +1 when
    both make, -1 when either breaks, else 0.
    """
    off = offers(log)
    first = off.groupBy("session", "pid", "nid", "round", "action").agg(F.min("id").alias("id"), F.min("code").alias("code"))
    directed = first.groupBy("session", "round", "pid", "nid").agg(
        F.min("id").alias("first_id"), F.min_by("code", "id").alias("code"))
    pair = directed.groupBy("session", "round", F.least("pid", "nid").alias("a"), F.greatest("pid", "nid").alias("b")).agg(
        F.min(F.struct("first_id", "pid", "nid", "code")).alias("f"),
        F.max(F.struct("first_id", "pid", "nid", "code")).alias("l"),
        F.count(F.lit(1)).alias("dirs"))
    player_code = F.col("f.code")
    alter_code = F.when((F.col("dirs") == 2) | (F.col("a") == F.col("b")), F.col("l.code"))
    outcome = (F.when((player_code == 1) & (alter_code == 1), 1)
               .when((player_code == -1) | F.coalesce(alter_code == -1, F.lit(False)), -1).otherwise(0))
    return pair.select("session", "round", F.col("f.pid").alias("playerid"), F.col("f.nid").alias("alterid"),
                       player_code.cast("int").alias("player_code"), alter_code.cast("int").alias("alter_code"),
                       outcome.cast("int").alias("outcome"))


@per_log
def rewire_decisions(log: DataFrame) -> DataFrame:
    """Non-redundant tie decisions with break, make and any-change flags."""
    r = resolve_rewiring(log)
    return r.select("session", "round", "playerid", "alterid",
                    (F.col("player_code") == -1).cast("int").alias("break_tie"),
                    (F.col("player_code") == 1).cast("int").alias("make_tie"),
                    (F.col("player_code") != 0).cast("int").alias("action_num"),
                    "alter_code", "outcome")


@per_log
def degree_delta(log: DataFrame) -> DataFrame:
    """Net change of ties per session, round and player; each pair counts once."""
    r = resolve_rewiring(log)
    ends = r.select("session", "round", "outcome", F.explode(F.array_distinct(F.array("playerid", "alterid"))).alias("pid"))
    return ends.groupBy("session", "round", "pid").agg(F.sum("outcome").cast("long").alias("delta"))


# ---------------------------------------------------------------------------
# Dropouts, snapshots and degrees
# ---------------------------------------------------------------------------

@per_log
def find_dropouts(log: DataFrame) -> DataFrame:
    """For each round-1 player, the last round before their first absence.

    Players present in every round up to the session's last decision round
    are not returned; a later return does not matter.
    """
    played = decisions(log).filter(F.col("round") >= 1).select("session", "pid", "round").distinct()
    last = played.groupBy("session").agg(F.max("round").alias("last_round"))
    starters = played.filter(F.col("round") == 1).select("session", "pid")
    # rounds 1..k were all played exactly when the k-th smallest played round is k
    runs = played.join(starters, ["session", "pid"])
    w = Window.partitionBy("session", "pid").orderBy("round")
    runs = runs.withColumn("_rn", F.row_number().over(w))
    prefix = runs.groupBy("session", "pid").agg(F.max(F.when(F.col("_rn") == F.col("round"), F.col("round"))).alias("run"))
    return (prefix.join(last, "session").filter(F.col("run") < F.col("last_round"))
            .select("session", "pid", F.col("run").cast("int").alias("dropout_round")))


@per_log
def rewiring_sessions(log: DataFrame) -> DataFrame:
    return network_conditions(log).filter(F.col("condition").isin(*REWIRING_CONDITIONS)).select("session")


@per_log
def last_rounds(log: DataFrame) -> DataFrame:
    """Per session, the largest whole-number round of any offer or decision."""
    o = offers(log).select("session", "round")
    d = decisions(log).select("session", "round")
    return o.unionByName(d).groupBy("session").agg(F.max("round").alias("last_round"))


# Fold that replays one pair's events in id order: a make on an absent pair
# creates it with tally 1; on a present pair make/maintain/break add 1/0/-1,
# and the pair disappears when the tally drops below 0.
_REPLAY = """
aggregate(filter(evs, e -> e.round <= r), named_struct('present', initial, 'tally', 0),
  (acc, e) -> CASE
    WHEN acc.present AND acc.tally + e.step < 0 THEN named_struct('present', false, 'tally', 0)
    WHEN acc.present THEN named_struct('present', true, 'tally', acc.tally + e.step)
    WHEN e.is_make THEN named_struct('present', true, 'tally', 1)
    ELSE acc END).present
"""


def mutual_snapshots(log: DataFrame) -> DataFrame:
    """Ties after each round, made when both players want them and broken when one does.

    A pair keeps the state of its latest round with such an outcome, or its starting one.
    """
    rs = rewiring_sessions(log)
    changes = (resolve_rewiring(log).where("outcome <> 0").join(rs, "session")
               .groupBy("session", F.least("playerid", "alterid").alias("a"), F.greatest("playerid", "alterid").alias("b"), "round")
               .agg((F.max("outcome") > 0).alias("present")))
    start = initial_edges(log).join(rs, "session").select("session", "a", "b", F.lit(0).cast(changes.schema["round"].dataType).alias("round"), F.lit(True).alias("present"))
    later = F.lead("round").over(Window.partitionBy("session", "a", "b").orderBy("round"))
    spans = (changes.unionByName(start).withColumn("_next", later).join(last_rounds(log), "session")
             .select("session", "a", "b", "present", F.greatest("round", F.lit(1)).alias("lo"), F.coalesce(F.col("_next") - 1, F.col("last_round")).alias("hi"))
             .where("present AND lo <= hi"))
    return spans.select("session", F.explode(F.sequence(F.col("lo").cast("int"), F.col("hi").cast("int"))).alias("round"), "a", "b")


@per_log
def edge_snapshots(log: DataFrame, rule: str = "tally") -> DataFrame:
    """Ties present after each round of every rewiring session.

    With ``rule='tally'`` one player's offer makes a tie, and offers to keep or break it are
    added up; with ``'mutual'`` see :func:`mutual_snapshots`.
    Pairs are independent, so each pair's short event history is gathered and
    folded on its own; the state after round r applies every event of rounds
    up to r in id order.  Rows span rounds 1 to the session's last offer or
    decision round.
    """
    if rule == "mutual":
        return mutual_snapshots(log)
    if rule != "tally":
        raise ValueError("rule must be 'tally' or 'mutual'")
    return tie_spans(log).select("session", F.explode(F.sequence(F.col("lo").cast("int"), F.col("hi").cast("int"))).alias("round"), "a", "b")


@per_log
def tie_spans(log: DataFrame) -> DataFrame:
    """The ties of :func:`edge_snapshots` as the first and last round, ``lo`` and ``hi``, of each time that a pair was tied."""
    rs = rewiring_sessions(log)
    init = initial_edges(log).join(rs, "session").withColumn("initial", F.lit(True))
    off = offers(log).join(rs, "session")
    step = F.when(F.col("action") == "makeConnection", 1).when(F.col("action") == "breakConnection", -1).otherwise(0)
    ev = off.select("session", F.least("pid", "nid").alias("a"), F.greatest("pid", "nid").alias("b"),
                    F.struct(F.col("id"), F.col("round"), step.alias("step"),
                             (F.col("action") == "makeConnection").alias("is_make")).alias("e"))
    hist = ev.groupBy("session", "a", "b").agg(F.array_sort(F.collect_list("e")).alias("evs"))
    pairs = (hist.join(init, ["session", "a", "b"], "full")
             .withColumn("initial", F.coalesce("initial", F.lit(False)))
             .withColumn("evs", F.coalesce("evs", F.array().cast(hist.schema["evs"].dataType)))
             .join(last_rounds(log), "session"))
    pairs = pairs.withColumn("_rounds", F.expr("array_sort(array_distinct(transform(evs, e -> e.round)))"))
    pairs = pairs.withColumn("_states", F.expr(
        f"concat(array(named_struct('r', 0, 'present', initial)),"
        f" transform(_rounds, r -> named_struct('r', r, 'present', {_REPLAY})))"))
    segs = pairs.withColumn("_segs", F.expr(
        "transform(_states, (s, i) -> named_struct('lo', greatest(s.r, 1),"
        " 'hi', coalesce(try_element_at(_states, i + 2).r - 1, last_round), 'present', s.present))"))
    seg = segs.select("session", "a", "b", F.explode("_segs").alias("s")).filter(
        F.col("s.present") & (F.col("s.hi") >= F.col("s.lo")))
    return seg.select("session", "a", "b", "s.lo", "s.hi")


@per_log
def tie_status(log: DataFrame) -> DataFrame:
    """Whether each decision's pair was tied before the round and is tied after it."""
    rd = rewire_decisions(log).withColumn("a", F.least("playerid", "alterid")).withColumn("b", F.greatest("playerid", "alterid"))
    # a pair's few spans are compared with its rounds, which spares a row for every round of a tie
    spans = tie_spans(log).select("session", "a", "b", "lo", "hi", F.lit(1).alias("_snap")).alias("t")
    init = initial_edges(log).select("session", "a", "b", F.lit(1).alias("_init"))
    tied = [F.col(f"d.{c}") == F.col(f"t.{c}") for c in ("session", "a", "b")]
    before = (F.col("round") - 1).between(F.col("lo"), F.col("hi"))
    out = rd.alias("d").join(spans, reduce(and_, tied, before), "left").select("d.*", "_snap").join(init, ["session", "a", "b"], "left")
    prev = F.when(F.col("round") == 1, F.coalesce("_init", F.lit(0))).otherwise(F.coalesce("_snap", F.lit(0)))
    out = out.withColumn("previouslytie", prev.cast("int"))
    now = F.when(F.col("previouslytie") == 1, F.when(F.col("outcome") == -1, 0).otherwise(1)).otherwise(
        F.when(F.col("outcome") == 1, 1).otherwise(0))
    return out.select("session", "round", "playerid", "alterid", "previouslytie", now.cast("int").alias("nowtie"))


@per_log
def dyad_state(log: DataFrame) -> DataFrame:
    """Tie decisions with both players' same-round actions and the dyad state."""
    rd = rewire_decisions(log).select("session", "round", "playerid", "alterid")
    dec = decisions(log)
    pa = dec.select("session", "round", F.col("pid").alias("playerid"), F.col("action").alias("playeraction"))
    aa = dec.select("session", "round", F.col("pid").alias("alterid"), F.col("action").alias("alteraction"))
    out = rd.join(pa, ["session", "round", "playerid"]).join(aa, ["session", "round", "alterid"])
    p, a = F.col("playeraction"), F.col("alteraction")
    state = (F.when((p == 1) & (a == 1), "CC").when((p == 0) & (a == 0), "DD")
             .when((p == 1) & (a == 0), "CD").otherwise("DC"))
    return out.select("session", "round", "playerid", "alterid", "playeraction", "alteraction",
                      state.alias("state"), (state == "CC").cast("int").alias("CC"),
                      (state == "DD").cast("int").alias("DD"), (a == 0).cast("int").alias("other_d"))


@per_log
def active_degree(log: DataFrame) -> DataFrame:
    """For Static and Random sessions: starting partners who are active in the same round."""
    static = network_conditions(log).filter(F.col("condition").isin(*STATIC_CONDITIONS)).select("session")
    active = decisions(log).join(static, "session").select("session", "round", "pid").distinct()
    ends = both_ends(initial_edges(log).join(static, "session"), keep=["session"])
    partner_active = active.select("session", "round", F.col("pid").alias("partner"))
    live = (active.join(ends, ["session", "pid"]).join(partner_active, ["session", "round", "partner"], "left_semi")
            .groupBy("session", "round", "pid").agg(F.count(F.lit(1)).alias("active_degree")))
    return (active.join(live, ["session", "round", "pid"], "left")
            .select("session", F.col("round").cast("int"), "pid",
                    F.coalesce("active_degree", F.lit(0)).cast("long").alias("active_degree")))


@per_log
def tie_changes(log: DataFrame) -> DataFrame:
    """Every change of a tie in the network game, by replaying each pair from its starting state.

    A resolved make adds a tie and a break removes it, but only if the tie was absent
    or present; after the round in which a player drops out, all their ties go.
    Columns: session, round, a, b, change (+1 or -1) and dropped.
    """
    pair = [F.least("playerid", "alterid").alias("a"), F.greatest("playerid", "alterid").alias("b")]
    resolved = (resolve_rewiring(log).filter((F.col("outcome") != 0) & (F.col("playerid") != F.col("alterid")))
                .select("session", "round", *pair, (F.col("outcome") == 1).alias("present"), F.lit(False).alias("dropped")))
    start = initial_edges(log).select("session", F.lit(0).alias("round"), "a", "b", F.lit(True).alias("present"),
                                      F.lit(False).alias("dropped"))
    history = start.unionByName(resolved)
    ends = history.select("session", "a", "b").distinct().select("*", F.explode(F.array("a", "b")).alias("pid"))
    drops = (ends.join(find_dropouts(log), ["session", "pid"])
             .select("session", F.col("dropout_round").alias("round"), "a", "b", F.lit(False).alias("present"),
                     F.lit(True).alias("dropped")).distinct())
    w = Window.partitionBy("session", "a", "b").orderBy("round", "dropped")
    before = F.coalesce(F.lag("present").over(w), F.lit(False))
    change = F.when(F.col("present") & ~before, 1).when(~F.col("present") & before, -1)
    return (history.unionByName(drops).withColumn("change", change)
            .filter(F.col("change").isNotNull() & (F.col("round") > 0)).drop("present"))


@per_log
def dropout_losses(log: DataFrame) -> DataFrame:
    """Ties a player loses because partners drop out, per session and round in which they do.

    Players who drop out in the same round themselves are not listed.
    Columns: session, round, pid, lost.
    """
    gone = both_ends(tie_changes(log).filter("dropped"), keep=["session", "round"])
    drops = find_dropouts(log).select("session", "pid", F.col("dropout_round").alias("round"))
    survivors = gone.join(drops, ["session", "round", "pid"], "left_anti")
    return survivors.groupBy("session", "round", "pid").agg(F.count(F.lit(1)).alias("lost"))


@per_log
def degree_by_round(log: DataFrame) -> DataFrame:
    """Neighbour count of each player in each round of rewiring sessions.

    Round r's count is the starting degree plus the ties gained and minus those lost
    in the rounds before r, whether by rewiring or because a partner dropped out.
    Columns: session, round, pid, num_neighbors.
    """
    rs = rewiring_sessions(log)
    deg0 = initial_degree(log).join(rs, "session")
    delta = (both_ends(tie_changes(log).join(rs, "session"), keep=["session", "round", "change"])
             .groupBy("session", "round", "pid").agg(F.sum("change").alias("delta")))
    people = (deg0.select("session", "pid").unionByName(delta.select("session", "pid"))
              .unionByName(decisions(log).join(rs, "session").select("session", "pid")).distinct())
    grid = people.join(last_rounds(log), "session").select(
        "session", "pid", F.explode(F.sequence(F.lit(1), F.col("last_round"))).alias("round"))
    g = grid.join(deg0, ["session", "pid"], "left").join(delta, ["session", "round", "pid"], "left")
    w = Window.partitionBy("session", "pid").orderBy("round").rowsBetween(Window.unboundedPreceding, -1)
    value = F.coalesce("initial_degree", F.lit(0)) + F.coalesce(F.sum("delta").over(w), F.lit(0))
    return g.select("session", F.col("round").cast("int"), "pid", value.cast("long").alias("num_neighbors"))


@per_log
def degree_variance(log: DataFrame) -> DataFrame:
    """Per kept rewiring session: variance of players' degrees in the last decision round."""
    keep = kept_sessions(log).filter(F.col("condition").isin(*REWIRING_CONDITIONS))
    dec = decisions(log).join(keep.select("session"), "session")
    last = dec.groupBy("session").agg(F.max("round").alias("round"))
    players = dec.join(last, ["session", "round"]).select("session", "round", "pid").distinct()
    snap_ends = both_ends(edge_snapshots(log), keep=["session", "round"]).join(last, ["session", "round"])
    deg = snap_ends.groupBy("session", "round", "pid").agg(F.count(F.lit(1)).alias("degree"))
    d = players.join(deg, ["session", "round", "pid"], "left").withColumn("degree", F.coalesce("degree", F.lit(0)))
    stats = d.groupBy("session").agg(
        F.count(F.lit(1)).alias("players"), F.avg("degree").alias("mean_degree"),
        F.var_samp("degree").alias("var_degree"))
    return keep.join(stats, "session").select(
        "session", "condition", "fluid_dummy", "players", "mean_degree",
        F.when(F.col("players") >= 2, F.col("var_degree")).alias("var_degree"))


# ---------------------------------------------------------------------------
# Analysis tables
# ---------------------------------------------------------------------------

def cooperation_table(log: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The decision table: panel, neighbour count, condition and panel id for kept sessions.

    Neighbour counts come from :func:`degree_by_round` in rewiring sessions and
    from :func:`active_degree` in static and random ones.
    """
    panel = kept_decisions(log, panel=True)
    nb_rewire = degree_by_round(log).withColumnRenamed("num_neighbors", "_nr")
    nb_static = active_degree(log).withColumnRenamed("active_degree", "_ns")
    out = (panel.join(nb_rewire, ["session", "round", "pid"], "left")
           .join(nb_static, ["session", "round", "pid"], "left")
           .withColumn("num_neighbors", F.coalesce("_nr", "_ns", F.lit(0)).cast("long")))
    out = out.join(empanel_lookup(crosswalk, "pid", "empanel_id"), "pid", "left")
    return out.select("round", "pid", "action", "group_size", "previous_decision", "num_neighbors",
                      "session", "condition", "fluid_dummy", "empanel_id")


def rewire_table(log: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The dyad table of kept rewiring sessions with tie status, actions, flags and panel ids."""
    keep = kept_sessions(log).filter(F.col("condition").isin(*REWIRING_CONDITIONS)).select("session")
    key = ["session", "round", "playerid", "alterid"]
    ds = dyad_state(log).join(keep, "session")
    out = (ds.join(tie_status(log), key).join(rewire_decisions(log).select(*key, "break_tie", "make_tie", "action_num"), key)
           .join(empanel_lookup(crosswalk, "playerid", "player_empanel_id"), "playerid", "left")
           .join(empanel_lookup(crosswalk, "alterid", "alter_empanel_id"), "alterid", "left"))
    return out.select("session", "round", "playerid", "alterid", "previouslytie", "nowtie", "playeraction",
                      "alteraction", "other_d", "action_num", "break_tie", "make_tie", "state", "CC", "DD",
                      "player_empanel_id", "alter_empanel_id")


# What the analysis tables read several times; see :func:`sociolab.operators.memo.stored`.
SHARED = (sessions, decisions, offers, initial_edges, resolve_rewiring, rewiring_parameters, network_conditions, kept_sessions, tie_changes)


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir)


def run_decision_panel(spark, data_dir):
    return decision_panel(_log(spark, data_dir))


def run_network_condition(spark, data_dir):
    return network_conditions(_log(spark, data_dir))


def run_session_screen(spark, data_dir):
    return session_screen(_log(spark, data_dir))


def run_cooperation_rate_by_condition_round(spark, data_dir):
    return cooperation_rate_by_condition_round(_log(spark, data_dir))


def run_session_info(spark, data_dir):
    return session_info(_log(spark, data_dir))


def run_study_counts(spark, data_dir):
    return study_counts(_log(spark, data_dir))


def run_initial_degree(spark, data_dir):
    return initial_degree(_log(spark, data_dir))


def run_resolve_rewiring(spark, data_dir):
    return resolve_rewiring(_log(spark, data_dir))


def run_rewire_decisions(spark, data_dir):
    return rewire_decisions(_log(spark, data_dir))


def run_degree_delta(spark, data_dir):
    return degree_delta(_log(spark, data_dir))


def run_find_dropouts(spark, data_dir):
    return find_dropouts(_log(spark, data_dir))


def run_dropout_losses(spark, data_dir):
    return dropout_losses(_log(spark, data_dir))


def run_degree_by_round(spark, data_dir):
    return degree_by_round(_log(spark, data_dir))


def run_active_degree(spark, data_dir):
    return active_degree(_log(spark, data_dir))


def run_edge_snapshots(spark, data_dir):
    return edge_snapshots(_log(spark, data_dir))


def run_tie_status(spark, data_dir):
    return tie_status(_log(spark, data_dir))


def run_dyad_state(spark, data_dir):
    return dyad_state(_log(spark, data_dir))


def run_degree_variance(spark, data_dir):
    return degree_variance(_log(spark, data_dir))


def run_cooperation_table(spark, data_dir):
    return cooperation_table(_log(spark, data_dir), read_table(spark, data_dir, "crosswalk"))


def run_rewire_table(spark, data_dir, out_dir=None):
    """Build the dyad table and write it in order of session, round and pair."""
    table = rewire_table(_log(spark, data_dir), read_table(spark, data_dir, "crosswalk"))
    return write_and_read(table, out_dir or new_output_dir(spark, "game1-rewire"), ["session", "round", "playerid", "alterid"])
