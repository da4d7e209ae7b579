import pytest

from sociolab.plans import network_game as ng
from sociolab.plans import network_game_sql as q
from tests.oracle import assert_same, duck

CASES = [
    (ng.run_network_condition, q.NETWORK_CONDITION_SQL),
    (ng.run_cooperation_rate_by_condition_round, q.COOPERATION_RATE_SQL),
    (ng.run_session_info, q.SESSION_INFO_SQL),
    (ng.run_study_counts, q.STUDY_COUNTS_SQL),
    (ng.run_decision_panel, q.DECISION_PANEL_SQL),
    (ng.run_session_screen, q.SESSION_SCREEN_SQL),
    (ng.run_initial_degree, q.INITIAL_DEGREE_SQL),
    (ng.run_resolve_rewiring, q.RESOLVE_REWIRING_SQL),
    (ng.run_rewire_decisions, q.REWIRE_DECISIONS_SQL),
    (ng.run_degree_delta, q.DEGREE_DELTA_SQL),
    (ng.run_dyad_state, q.DYAD_STATE_SQL),
    (ng.run_find_dropouts, q.FIND_DROPOUTS_SQL),
    (ng.run_active_degree, q.ACTIVE_DEGREE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    n = assert_same(job(spark, sf001), duck(sf001), sql)
    assert n > 0
