"""Tie replays checked against a plain Python replay of the same offers."""

from collections import defaultdict

from sociolab.plans import network_game as ng
from sociolab.sources.logs import read_log


def _python_snapshots(offers, initial, last_round):
    """State after each round: apply every offer of rounds up to r in id order."""
    by_pair = defaultdict(list)
    for o in offers:
        by_pair[(o.session, min(o.pid, o.nid), max(o.pid, o.nid))].append(o)
    pairs = set(by_pair) | set(initial)
    out = set()
    for key in pairs:
        session = key[0]
        if session not in last_round:
            continue
        evs = sorted(by_pair.get(key, []), key=lambda o: o.id)
        for r in range(1, last_round[session] + 1):
            present, tally = key in initial, 0
            for o in evs:
                if o.round > r:
                    continue
                step = {"makeConnection": 1, "breakConnection": -1}.get(o.action, 0)
                if present:
                    tally += step
                    if tally < 0:
                        present, tally = False, 0
                elif o.action == "makeConnection":
                    present, tally = True, 1
            if present:
                out.add((session, r, key[1], key[2]))
    return out


def test_snapshots_and_tie_status_match_python_replay(spark, sf001):
    log = read_log(spark, sf001)
    rewiring = {r.session for r in ng.rewiring_sessions(log).collect()}
    offers = [o for o in ng.offers(log).collect() if o.session in rewiring]
    initial = {(e.session, e.a, e.b) for e in ng.initial_edges(log).collect() if e.session in rewiring}
    last = {r.session: r.last_round for r in ng.last_rounds(log).collect() if r.session in rewiring}
    want = _python_snapshots(offers, initial, last)
    got = {(r.session, r.round, r.a, r.b) for r in ng.edge_snapshots(log).collect()}
    assert got == want and want

    all_initial = {(e.session, e.a, e.b) for e in ng.initial_edges(log).collect()}
    for row in ng.tie_status(log).join(ng.resolve_rewiring(log), ["session", "round", "playerid", "alterid"]).collect():
        a, b = min(row.playerid, row.alterid), max(row.playerid, row.alterid)
        before = (row.session, a, b) in all_initial if row.round == 1 else (row.session, row.round - 1, a, b) in want
        assert row.previouslytie == int(before)
        assert row.nowtie == (int(row.outcome != -1) if before else int(row.outcome == 1))


def test_mutual_snapshots_match_outcomes_in_turn(spark, sf001):
    log = read_log(spark, sf001)
    last = {r.session: r.last_round for r in ng.last_rounds(log).join(ng.rewiring_sessions(log), "session").collect()}
    state = {(e.session, e.a, e.b) for e in ng.initial_edges(log).collect() if e.session in last}
    outcomes = defaultdict(list)
    for o in ng.resolve_rewiring(log).collect():
        outcomes[o.round].append(((o.session, min(o.playerid, o.alterid), max(o.playerid, o.alterid)), o.outcome))
    want = set()
    for r in range(1, max(last.values()) + 1):
        for pair, outcome in outcomes[r]:
            if outcome == 1:
                state.add(pair)
            elif outcome == -1:
                state.discard(pair)
        want |= {(s, r, a, b) for s, a, b in state if r <= last.get(s, 0)}
    got = {(r.session, r.round, r.a, r.b) for r in ng.edge_snapshots(log, rule="mutual").collect()}
    assert got == want and want


def test_last_round_of_all_sessions(spark, sf001):
    from sociolab.plans import group_game

    log = read_log(spark, sf001)
    own = group_game.final_round_state(log).collect()
    top = max(r.last_round for r in own if r.last_round is not None)
    together = group_game.final_round_state(log, scope="global").collect()
    assert set(map(tuple, together)) == {tuple(r) for r in own if r.last_round == top} and together
