"""People reports and the paired test against plain counts over collected rows."""

import math

import numpy as np

from sociolab.plans import funnel, models, people
from sociolab.sources.logs import read_log
from tests.helpers import event_rows, log_frame


def test_slots_of_the_last_answer(spark):
    members = spark.createDataFrame([("pn_1",), ("pn_2",), ("pn_3",)], "panel_id string")
    answers = spark.createDataFrame(
        [("a", " PN_1", "2017-05-01 10:00:00", 1, "8pm"), ("b", "pn_1", "2017-05-02 10:00:00", 1, "9pm,10pm"),
         ("c", "pn_1", "2017-05-03 10:00:00", 1, None), ("d", "pn_2", "2017-05-01 10:00:00", 1, "None of these")],
        "response_id string, external_reference string, recorded_date string, finished int, q1_slots string")
    got = {r[0]: tuple(r)[1:] for r in people.slot_agreement(members, answers).collect()}
    assert got == {"pn_1": (1, 0, 1, 1), "pn_2": (1, 0, 0, 0), "pn_3": (0, None, None, None)}


def test_demographic_levels_cover_all_members(spark, sf001):
    rows = people.run_recruitment_by_demographic(spark, sf001).collect()
    total = spark.read.parquet(f"{sf001}/panel_members.parquet").count()
    for attribute in people.DEMOGRAPHICS:
        own = [r for r in rows if r["attribute"] == attribute]
        assert sum(r["members"] for r in own) == total
        assert all(max(r["surveyed"], r["signed_up"], r["played"]) <= r["members"] for r in own)
    assert sum(r["played"] for r in rows) > 0 and {r["level"] for r in rows if r["attribute"] == "demo_gender"} >= {"male", "female"}


def test_favouritism_and_traits(spark, sf0001):
    from sociolab.plans import group_game

    rows = group_game.run_cooperation_table(spark, sf0001).collect()
    for r in people.run_ingroup_favoritism(spark, sf0001).collect():
        own = [x["decision0d1c"] for x in rows if x["session"] == r["session"] and x["ingroup"] == 1]
        assert r["coop_in"] is None if not own else abs(r["coop_in"] - np.mean(own)) < 1e-12
    traits = people.run_trait_cooperation_table(spark, sf0001).collect()
    assert len({r["panel_id"] for r in traits}) == len(traits) > 0
    assert all(r["decisions_1"] + r["decisions_2"] > 0 for r in traits)


def test_quiz_answers_belong_to_their_question(spark):
    log = log_frame(spark, event_rows("Experiment2/e2_2017-07-01_1.csv", [
        (1, "q1", {"pid": "7", "answer": "a"}), (2, "q2", {"pid": "7", "answer": "a"}), (3, "q4", {"pid": "7", "answer": "d"}),
        (4, "q9", {"pid": "7", "answer": "a"}), (5, "q3", {"pid": "7", "other": "c"})]))
    assert [(r["answered"], r["correct"], r["quiz_score"]) for r in funnel.quiz_score(log).collect()] == [(5, 2, 0.5)]


def test_paired_test_equals_placements_row_by_row(spark, sf0001):
    log = read_log(spark, sf0001)
    rows = models.prediction_rows(log).join(models.ng.network_conditions(log).select("session", "fluid_dummy"), "session").toPandas()
    x = np.column_stack([np.ones(len(rows)), rows.fluid_dummy, rows["round"], rows.fluid_dummy * rows["round"]]).astype(float)
    y, scores = rows.action.to_numpy(), []
    for split in ("train", "test"):
        here, beta = (rows.split == split).to_numpy(), np.zeros(4)
        for _ in range(40):
            p = 1 / (1 + np.exp(-x[here] @ beta))
            beta += np.linalg.lstsq((x[here] * (p * (1 - p))[:, None]).T @ x[here], x[here].T @ (y[here] - p), rcond=None)[0]
        scores.append(np.round(x @ beta, 9))
    places = []
    for s in scores:
        wins = (s[y == 1][:, None] > s[y == 0][None, :]) + 0.5 * (s[y == 1][:, None] == s[y == 0][None, :])
        places.append((wins.mean(axis=1), wins.mean(axis=0)))
    variance = sum(np.cov(places[0][i], places[1][i])[j, k] * (1 if j == k else -1) / len(places[0][i])
                   for i in (0, 1) for j in (0, 1) for k in (0, 1))
    got = models.run_paired_delong_test(spark, sf0001).first()
    assert (got["positives"], got["negatives"]) == ((y == 1).sum(), (y == 0).sum())
    if got["auc_a"] is not None:
        assert abs(got["auc_a"] - places[0][0].mean()) < 1e-6 and abs(got["auc_b"] - places[1][0].mean()) < 1e-6
        if got["z"] is not None:
            assert math.isclose(got["z"], (places[0][0].mean() - places[1][0].mean()) / math.sqrt(variance), rel_tol=1e-4)


def test_trait_screen_equals_a_plain_fit_with_clustered_errors(spark, sf001):
    from sociolab.plans import group_game, survey

    got = {(r["predictor"], r["level"]): r for r in models.run_group_predictor_screen(spark, sf001).collect()}
    assert {p for p, _ in got} == {*survey.SCALES, "age", "gender"}
    decisions = group_game.run_cooperation_table(spark, sf001).toPandas()
    answers = spark.read.parquet(f"{sf001}/survey_responses.parquet").toPandas().sort_values(["end_date", "response_id"])
    answers = answers.dropna(subset=["external_data_reference"]).drop_duplicates("external_data_reference", keep="last")
    rows = decisions.merge(answers, left_on="empanel_id", right_on="external_data_reference").dropna(subset=["q12_age", "decision0d1c"])
    x = np.column_stack([np.ones(len(rows)), rows.q12_age]).astype(float)
    y, beta = rows.decision0d1c.to_numpy(dtype=float), np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ beta))
        information = (x * (p * (1 - p))[:, None]).T @ x
        beta += np.linalg.solve(information, x.T @ (y - p))
    parts, total = x * (y - p)[:, None], np.zeros((2, 2))
    for keys, sign in ((["session"], 1), (["playerid"], 1), (["session", "playerid"], -1)):
        groups = rows.groupby(keys, sort=False).ngroup().to_numpy()
        sums = np.stack([np.bincount(groups, parts[:, i]) for i in (0, 1)], axis=1)
        total += sign * len(sums) / (len(sums) - 1) * (len(y) - 1) / (len(y) - 2) * sums.T @ sums
    inverse = np.linalg.inv(information)
    age = got["age", None]
    assert age["n"] == len(rows) and abs(age["estimate"] - beta[1]) < 1e-6
    variance = (inverse @ total @ inverse)[1, 1]
    assert age["std_error"] is None if variance < 0 else abs(age["std_error"] - math.sqrt(variance)) < 1e-6


def test_funnel_variants_and_matched_ids(spark, sf0001):
    rows = funnel.run_response_funnel_table(spark, sf0001).toPandas()
    members = spark.read.parquet(f"{sf0001}/panel_members.parquet").toPandas()
    survey = spark.read.parquet(f"{sf0001}/survey_responses.parquet").toPandas()
    answered = set(survey.external_data_reference.dropna().str.strip().str.lower())
    main, pilot = (rows[rows.variant == v].set_index("panel_id") for v in ("main", "pilot"))
    assert len(main) == len(pilot) == len(members)
    assert set(main.index[main.response_id.notna()].str.lower()) == {p for p in members.panel_id.str.lower() if p in answered}
    assert (main.stopped_later.dropna() <= pilot.stopped_later.reindex(main.index).dropna()).all()
    assert main.score_exp3.notna().any() and main.score_exp3.max() <= 3000
