"""Attrition and unpaid players, worked out by hand and by plain loops."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sociolab.plans import attrition, network_game
from sociolab.sources.logs import read_log


def test_attrition_matches_loops_over_players(spark, sf001):
    log = read_log(spark, sf001)
    rounds, condition = defaultdict(set), {}
    for r in network_game.kept_decisions(log).select("condition", "session", "pid", "round").distinct().collect():
        condition[r["session"]] = r["condition"]
        rounds[r["session"], r["pid"]].add(r["round"])
    last = defaultdict(int)
    for (session, _), played in rounds.items():
        last[session] = max(last[session], *played)
    risk, drops = defaultdict(int), defaultdict(int)
    for (session, _), played in rounds.items():
        r = 1
        while 1 in played and r < last[session]:
            risk[condition[session], r] += 1
            if r + 1 not in played:
                drops[condition[session], r] += 1
                break
            r += 1
    got = {(r["condition"], r["round"]): r for r in attrition.condition_attrition(log).collect()}
    assert {k: r["at_risk"] for k, r in got.items()} == risk and sum(drops.values()) > 0
    for (name, r), row in got.items():
        assert row["dropouts"] == drops[name, r]
        before = got[name, r - 1]["survival"] if r > 1 else 1
        assert row["survival"] == pytest.approx(before * (1 - drops[name, r] / risk[name, r]))
