"""Hand-worked cases for single rules, on small logs and tables built here.

All ids, stamps and names below are made up for the tests.
"""

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from sociolab.operators.glm import fit_logit
from sociolab.plans import group_game, models, network_game, recruit, survey
from tests.helpers import event_rows, log_frame

G1 = "Experiment1/e1_2017-07-01_000001.csv"


def _offer(i, pid, nid, action, rnd=1):
    return (i, "rewiringEvent", {"pid": pid, "nid": nid, "round": str(rnd), "action": action})


def test_resolve_rewiring_outcomes(spark):
    events = [
        _offer(1, "1", "2", "makeConnection"), _offer(2, "2", "1", "makeConnection"),
        _offer(3, "3", "4", "makeConnection"), _offer(4, "4", "3", "maintainConnection"),
        _offer(5, "5", "6", "makeConnection"), _offer(6, "6", "5", "breakConnection"),
        _offer(7, "7", "8", "makeConnection"),
    ]
    got = {(r.playerid, r.alterid): r.outcome for r in network_game.resolve_rewiring(log_frame(spark, event_rows(G1, events))).collect()}
    assert got == {("1", "2"): 1, ("3", "4"): 0, ("5", "6"): -1, ("7", "8"): 0}


def test_repeated_reply_is_dropped_and_earliest_mover_leads(spark):
    events = [_offer(1, "2", "1", "breakConnection"), _offer(2, "1", "2", "makeConnection"),
              _offer(3, "2", "1", "breakConnection")]
    row = network_game.resolve_rewiring(log_frame(spark, event_rows(G1, events))).first()
    assert (row.playerid, row.alterid, row.player_code, row.alter_code, row.outcome) == ("2", "1", -1, 1, -1)


def test_make_then_break_in_one_round_keeps_the_tie(spark):
    events = [(1, "initParameters", {"k": "0.3"}),
              (2, "cooperationEvent", {"pid": "1", "round": "1", "action": "cooperate"}),
              _offer(3, "1", "2", "makeConnection"), _offer(4, "1", "2", "breakConnection")]
    snaps = network_game.edge_snapshots(log_frame(spark, event_rows(G1, events))).collect()
    assert [(r.round, r.a, r.b) for r in snaps] == [(1, "1", "2")]


def test_dropout_and_previous_decision_across_a_gap(spark):
    events = []
    i = 0
    for rnd in (1, 2, 4):
        i += 1
        events.append((i, "cooperationEvent", {"pid": "1", "round": str(rnd), "action": "cooperate"}))
    for rnd in (1, 2, 3, 4):
        i += 1
        events.append((i, "cooperationEvent", {"pid": "2", "round": str(rnd), "action": "defect"}))
    log = log_frame(spark, event_rows(G1, events))
    drops = {r.pid: r.dropout_round for r in network_game.find_dropouts(log).collect()}
    assert drops == {"1": 2}
    panel = {(r.pid, r.round): r.previous_decision for r in network_game.decision_panel(log).collect()}
    assert panel[("1", 4)] is None and panel[("1", 2)] == 1 and panel[("2", 4)] == 0


def test_epochs_follow_change_rounds(spark):
    rounds = spark.createDataFrame([("s", r) for r in range(1, 7)], "session string, round int")
    changes = spark.createDataFrame([("s", 2), ("s", 5)], "session string, change_round int")
    got = {r.round: r.epoch for r in group_game.epochs(rounds, changes).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6}


def _survey_row(**items):
    base = {c: 4 for c in [f"q6_{i}" for i in range(1, 11)] + [f"q7_{i}" for i in range(1, 17)]
            + [f"q8_{i}" for i in range(1, 15)] + [f"q9_{i}" for i in range(1, 17)]}
    base.update(items)
    return base


def test_personality_scale_and_missing_item(spark):
    rows = [dict(response_id="r1", external_data_reference="p1", **_survey_row(q6_1=6, q6_6=2)),
            dict(response_id="r2", external_data_reference="p2", **_survey_row(q6_1=6, q6_6=None))]
    df = spark.createDataFrame(rows)
    got = {r.response_id: r.extraversion for r in survey.survey_scoring_table(df).collect()}
    assert got == {"r1": 6.0, "r2": None}


def test_strict_eligibility_for_the_latest_batch(spark):
    invitations = spark.createDataFrame([("p1", 1, "Y"), ("p1", 2, "Y")], "panel_id string, batch int, email_contact_approved string")
    crosswalk = spark.createDataFrame([("p1", "https://router.example.test/go/41")], "panel_id string, router_url string")
    log = log_frame(spark, event_rows(G1, [(1, "clientLogIn", {"clientId": "41"})]))
    nonstarts = spark.createDataFrame([], "platform_id string, noted_on string")
    row = recruit.invitation_eligibility(invitations, crosswalk, log, nonstarts).first()
    assert (row.signups, row.experiments, row.eligible_loose, row.eligible_strict) == (2, 1, 1, 0)


def test_exact_arm_sizes_per_stratum(spark):
    people = spark.createDataFrame([(f"p{i}", 1 if i < 5 else 0) for i in range(9)], "panel_id string, sms_reach int")
    arms = recruit.randomize(people, seed=3, strata="sms_reach").groupBy("sms_reach", "arm").count().collect()
    sizes = {(r.sms_reach, r.arm): r["count"] for r in arms}
    assert sizes == {(1, "control"): 2, (1, "treatment"): 3, (0, "control"): 2, (0, "treatment"): 2}
    again = recruit.randomize(people.repartition(5), seed=3, strata="sms_reach").collect()
    first = recruit.randomize(people, seed=3, strata="sms_reach").collect()
    assert {(r.panel_id, r.arm) for r in again} == {(r.panel_id, r.arm) for r in first}


def test_logit_closed_form(spark):
    rows = [(0.0, 1.0)] + [(0.0, 0.0)] * 3 + [(1.0, 1.0)] * 3 + [(1.0, 0.0)]
    df = spark.createDataFrame(rows, "x double, y double")
    fit = fit_logit(df, "y", {"intercept": F.lit(1.0), "x": F.col("x")})[()]
    assert fit.beta[0] == pytest.approx(-math.log(3), abs=1e-8)
    assert fit.beta[1] == pytest.approx(2 * math.log(3), abs=1e-8)


def test_rank_sum_exact(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, "a"), (4.0, "b"), (5.0, "b"), (6.0, "b")], "v double, g string")
    r = models.rank_sum(df, "v", "g", "a")
    assert r["w"] == 0 and r["p"] == pytest.approx(0.1) and r["method"] == "exact"


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(1, 0.8), (1, 0.4), (0, 0.4), (0, 0.1)], "y int, s double")
    assert models.auc_table(df, "y", "s").first().auc == pytest.approx(0.875)


def test_positions_are_gap_free_and_ordered(spark):
    df = spark.range(0, 2000).select(F.col("id"), F.xxhash64("id").alias("k")).repartition(7)
    from sociolab.operators.ranks import positions
    got = sorted((r.k, r.position) for r in positions(df, [F.col("k")], "position").collect())
    assert [p for _, p in got] == list(range(2000))
