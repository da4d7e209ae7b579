"""Hand-worked cases: event stamps, late events, neighbour counts, stacked survey waves and written outputs."""

import os
from datetime import datetime

from sociolab.plans import hypotheses, log_audit, network_game, survey
from tests.helpers import LOG_SCHEMA, event_rows, log_frame

FILE = "Experiment1/e1_2017-07-01_1.csv"


def test_an_event_keeps_its_readable_stamp(spark):
    # made-up rows: the malformed stamp sorts first as text
    rows = [(FILE, 1, "clientLogIn", "2017-07-01 10:00:00", "clientId", "7"),
            (FILE, 1, "clientLogIn", "2017-07-01 10:00:05,000", "ipAddress", "192.0.2.1"),
            (FILE, 2, "initStart", "2017-07-01T10:00:09.000", "value", "x")]
    view = {r["event_id"]: r["ts"] for r in log_audit.event_view(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert view == {1: datetime(2017, 7, 1, 10, 0, 5), 2: None}
    from sociolab.plans import funnel

    assert [r["login_ts"] for r in funnel.last_login(spark.createDataFrame(rows, LOG_SCHEMA)).collect()] == [datetime(2017, 7, 1, 10, 0, 5)]


def test_one_skewed_row_makes_an_event_late(spark):
    rows = [(FILE, 1, "a", "2017-07-01 10:00:00,000", "k", "1"), (FILE, 2, "a", "2017-07-01 10:00:03,000", "k", "1"),
            (FILE, 2, "a", "2017-07-01 09:00:00,000", "l", "1"), (FILE, 3, "a", "2017-07-01 10:00:03,000", "k", "1")]
    audit = log_audit.late_row_audit(spark.createDataFrame(rows, LOG_SCHEMA)).first()
    assert (audit["late_events"], audit["max_id"]) == (1, 3)


def offer(pid, nid, rnd, action):
    return "rewiringEvent", {"pid": pid, "nid": nid, "round": str(rnd), "action": f"{action}Connection"}


def test_neighbour_counts_change_only_with_ties(spark):
    events = [("initParameters", {"k": "0.3"}), ("Connected", {"playerId1": "1", "playerId2": "2"}),
              ("Connected", {"playerId1": "1", "playerId2": "3"})]
    for rnd in (1, 2, 3, 4):
        # player 3 drops out after round 2
        events += [("cooperationEvent", {"pid": p, "round": str(rnd), "action": "cooperate"}) for p in "1234" if p != "3" or rnd < 3]
        events += {1: [offer("2", "4", 1, "break"), offer("4", "2", 1, "maintain"),  # no tie to break
                       offer("1", "2", 1, "make"), offer("2", "1", 1, "make")],  # tied already
                   2: [offer("1", "4", 2, "make"), offer("4", "1", 2, "make")], 3: [offer("1", "2", 3, "break")], 4: []}[rnd]
    log = log_frame(spark, event_rows(FILE, [(i, e, a) for i, (e, a) in enumerate(events)]))
    counts = {}
    for r in network_game.degree_by_round(log).collect():
        counts.setdefault(r["pid"], {})[r["round"]] = r["num_neighbors"]
    assert {p: [c[r] for r in (1, 2, 3, 4)] for p, c in counts.items()} == {
        "1": [2, 2, 2, 1], "2": [1, 1, 1, 0], "3": [1, 1, 0, 0], "4": [0, 0, 1, 1]}
    assert [(r["round"], r["pid"], r["lost"]) for r in network_game.dropout_losses(log).collect()] == [(2, "1", 1)]


def test_neighbour_counts_stay_in_range(spark, sf001):
    log = network_game._log(spark, sf001)
    counts = network_game.degree_by_round(log)
    players = counts.groupBy("session").agg({"pid": "count"}).count()
    assert players and counts.where("num_neighbors < 0").count() == 0


def test_waves_keep_every_column(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/survey_responses.parquet").distinct()
    waves = survey.run_harmonize_waves(spark, sf001)
    assert waves.count() == raw.count() and len(waves.columns) == len(raw.columns) + 1
    ends = {r["label"]: r["verbose"] for r in spark.read.parquet(f"{sf001}/item_dictionary.parquet").collect()}
    name, consent = ends.get("end_date", "end_date"), ends.get("q3_consent", "q3_consent")
    partial = waves.where("wave = 'partial'")
    assert partial.where(f"`{name}` is not null").count() == raw.where("finished <> 1 and end_date is not null").count() > 0
    assert {r[0] for r in waves.select(consent).distinct().collect()} <= {0, 1, None}


def test_expected_effects_are_numbers():
    for _, _, _, _, measure, size in hypotheses.GAME1_HYPOTHESES + hypotheses.GAME2_HYPOTHESES:
        assert measure in ("odds ratio", "z") and isinstance(size, float)
