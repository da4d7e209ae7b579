"""Reference SQL (DuckDB dialect) for the game-1 jobs.

Each constant restates what one job in :mod:`sociolab.plans.network_game`
returns, over the raw tables registered as views under their own names.  The
test suite runs them against the Spark jobs.
"""

# Log rows with session and game derived from the file path.
LOG_ROWS = r"""
log_rows AS (
  SELECT regexp_replace(regexp_replace(log_file, '^.*/', ''), '\.csv$', '') AS session,
         TRY_CAST(NULLIF(regexp_extract(log_file, '(^|/)(Experiment|Overflow)([0-9]+)/[^/]*$', 3), '') AS INTEGER) AS game,
         id, event, datetime, data_name, data_value
  FROM game_log
)"""

# Game-1 decisions of human players in whole-number rounds.
DECISIONS = LOG_ROWS + r""",
coop_events AS (
  SELECT session, id,
         max(CASE WHEN data_name = 'pid' THEN data_value END) AS pid,
         max(CASE WHEN data_name = 'round' THEN data_value END) AS round_txt,
         max(CASE WHEN data_name = 'action' THEN data_value END) AS action_txt
  FROM log_rows WHERE game = 1 AND event = 'cooperationEvent'
  GROUP BY session, id
),
decisions AS (
  SELECT session, id AS event_id, CAST(round_txt AS INTEGER) AS round, pid,
         CASE WHEN action_txt = 'cooperate' THEN 1 ELSE 0 END AS action
  FROM coop_events
  WHERE regexp_full_match(round_txt, '[0-9]+') AND pid IS NOT NULL AND NOT starts_with(pid, 'dummy')
    AND action_txt IS NOT NULL
)"""

CONDITIONS = DECISIONS + r""",
g1_sessions AS (SELECT DISTINCT session FROM log_rows WHERE game = 1),
k_first AS (
  SELECT session, arg_min(data_value, id) AS k_txt
  FROM log_rows WHERE game = 1 AND event = 'initParameters' AND data_name = 'k' GROUP BY session
),
conditions AS (
  SELECT s.session, TRY_CAST(regexp_replace(k.k_txt, '^_', '') AS DOUBLE) AS k
  FROM g1_sessions s LEFT JOIN k_first k USING (session)
),
labelled AS (
  SELECT session, k,
         CASE WHEN k = 1 OR lower(session) LIKE '%random%' THEN 'Random'
              WHEN k = 0 THEN 'Static' WHEN k = 0.1 THEN 'Viscous' WHEN k = 0.3 THEN 'Fluid'
              ELSE 'Other' END AS condition
  FROM conditions
),
kept AS (
  SELECT l.session, l.condition, CASE WHEN l.condition = 'Fluid' THEN 1 ELSE 0 END AS fluid_dummy
  FROM labelled l JOIN (
    SELECT session, count(*) FILTER (WHERE round = 1) AS r1, count(DISTINCT round) AS nr
    FROM decisions GROUP BY session) s USING (session)
  WHERE l.condition <> 'Other' AND s.r1 >= 8 AND s.nr >= 2
),
kept_decisions AS (
  SELECT d.*, k.condition, k.fluid_dummy FROM decisions d JOIN kept k USING (session)
)"""

NETWORK_CONDITION_SQL = "WITH " + CONDITIONS + r"""
SELECT session, k, condition, CASE WHEN condition = 'Fluid' THEN 1 ELSE 0 END AS fluid_dummy FROM labelled
"""

COOPERATION_RATE_SQL = "WITH " + CONDITIONS + r"""
SELECT condition, round, count(*) AS n, sum(action)::BIGINT AS cooperators,
       sum(action) / count(*) AS coop_rate, count(DISTINCT session) AS sessions
FROM kept_decisions GROUP BY condition, round
"""

SESSION_INFO_SQL = "WITH " + CONDITIONS + r"""
SELECT session, condition, count(*) AS rows_total, count(*) FILTER (WHERE round = 1) AS rows_in_round,
       max(round) AS last_round
FROM kept_decisions GROUP BY session, condition
"""

STUDY_COUNTS_SQL = "WITH " + CONDITIONS + r"""
SELECT condition, count(DISTINCT pid) AS players, count(DISTINCT session) AS sessions,
       count(DISTINCT CASE WHEN round = 1 THEN pid END) AS round1_players,
       count(DISTINCT CASE WHEN round = 1 THEN session END) AS round1_sessions
FROM kept_decisions GROUP BY ROLLUP (condition)
"""

DECISION_PANEL_SQL = "WITH " + DECISIONS + r""",
sizes AS (SELECT session, round, count(*) AS group_size FROM decisions GROUP BY session, round),
per_round AS (SELECT session, pid, round, count(*) AS n, max(action) AS a FROM decisions GROUP BY session, pid, round)
SELECT d.session, d.event_id, d.round, d.pid, d.action, s.group_size,
       CASE WHEN p.n = 1 THEN p.a END AS previous_decision
FROM decisions d JOIN sizes s USING (session, round)
LEFT JOIN per_round p ON p.session = d.session AND p.pid = d.pid AND p.round = d.round - 1
"""

SESSION_SCREEN_SQL = "WITH " + CONDITIONS + r""",
g1 AS (
  SELECT l.session, 1 AS game, coalesce(s.r1, 0) AS round1_rows, coalesce(s.nr, 0) AS distinct_rounds,
         coalesce(s.np, 0) AS players,
         CASE WHEN l.condition <> 'Other' AND coalesce(s.r1, 0) >= 8 AND coalesce(s.nr, 0) >= 2 THEN 1 ELSE 0 END AS keep
  FROM labelled l LEFT JOIN (
    SELECT session, count(*) FILTER (WHERE round = 1) AS r1, count(DISTINCT round) AS nr, count(DISTINCT pid) AS np
    FROM decisions GROUP BY session) s USING (session)
),
cd AS (
  SELECT session, id, max(CASE WHEN data_name = 'pid' THEN data_value END) AS pid,
         TRY_CAST(regexp_replace(max(CASE WHEN data_name = 'curRound' THEN data_value END), '^_', '') AS DOUBLE) AS r
  FROM log_rows WHERE game = 2 AND event = 'CooperationDecision' GROUP BY session, id
),
g2 AS (
  SELECT s.session, 2 AS game, coalesce(c.r1, 0) AS round1_rows, coalesce(c.nr, 0) AS distinct_rounds,
         coalesce(c.np, 0) AS players, CASE WHEN coalesce(c.np, 0) >= 8 THEN 1 ELSE 0 END AS keep
  FROM (SELECT DISTINCT session FROM log_rows WHERE game = 2) s LEFT JOIN (
    SELECT session, count(*) FILTER (WHERE r = 1) AS r1, count(DISTINCT r) AS nr, count(DISTINCT pid) AS np
    FROM cd GROUP BY session) c USING (session)
)
SELECT * FROM g1 UNION ALL SELECT * FROM g2
"""

INITIAL_EDGES = r""",
conn AS (
  SELECT session, id, max(CASE WHEN data_name = 'playerId1' THEN data_value END) AS p1,
         max(CASE WHEN data_name = 'playerId2' THEN data_value END) AS p2
  FROM log_rows WHERE game = 1 AND event = 'Connected' GROUP BY session, id
),
edges AS (
  SELECT DISTINCT session, least(p1, p2) AS a, greatest(p1, p2) AS b FROM conn
  WHERE p1 IS NOT NULL AND p2 IS NOT NULL AND p1 <> p2
)"""

INITIAL_DEGREE_SQL = "WITH " + LOG_ROWS + INITIAL_EDGES + r"""
SELECT session, pid, count(*) AS initial_degree FROM (
  SELECT session, a AS pid FROM edges UNION ALL SELECT session, b FROM edges) GROUP BY session, pid
"""

RESOLVED = r""",
rew AS (
  SELECT session, id, max(CASE WHEN data_name = 'pid' THEN data_value END) AS pid,
         max(CASE WHEN data_name = 'nid' THEN data_value END) AS nid,
         max(CASE WHEN data_name = 'round' THEN data_value END) AS round_txt,
         max(CASE WHEN data_name = 'action' THEN data_value END) AS action
  FROM log_rows WHERE game = 1 AND event = 'rewiringEvent' GROUP BY session, id
),
offers AS (
  SELECT session, id, CAST(round_txt AS INTEGER) AS round, pid, nid, action,
         CASE WHEN action = 'maintainConnection' THEN 0 WHEN action = 'breakConnection' THEN -1 ELSE 1 END AS code
  FROM rew WHERE regexp_full_match(round_txt, '[0-9]+') AND pid IS NOT NULL AND nid IS NOT NULL AND action IS NOT NULL
),
firsts AS (
  SELECT session, round, pid, nid, action, min(id) AS id, min(code) AS code FROM offers
  GROUP BY session, round, pid, nid, action
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY session, round, least(pid, nid), greatest(pid, nid) ORDER BY id) AS rk
  FROM firsts
),
first_mover AS (SELECT session, round, pid AS playerid, nid AS alterid, code AS player_code FROM ranked WHERE rk = 1),
replies AS (SELECT session, round, pid, nid, arg_min(code, id) AS code FROM firsts GROUP BY session, round, pid, nid),
resolved AS (
  SELECT f.session, f.round, f.playerid, f.alterid, f.player_code, r.code AS alter_code,
         CASE WHEN f.player_code = 1 AND r.code = 1 THEN 1
              WHEN f.player_code = -1 OR r.code = -1 THEN -1 ELSE 0 END AS outcome
  FROM first_mover f LEFT JOIN replies r
    ON r.session = f.session AND r.round = f.round AND r.pid = f.alterid AND r.nid = f.playerid
)"""

RESOLVE_REWIRING_SQL = "WITH " + LOG_ROWS + RESOLVED + r"""
SELECT session, round, playerid, alterid, player_code, alter_code, outcome FROM resolved
"""

REWIRE_DECISIONS_SQL = "WITH " + LOG_ROWS + RESOLVED + r"""
SELECT session, round, playerid, alterid,
       CASE WHEN player_code = -1 THEN 1 ELSE 0 END AS break_tie,
       CASE WHEN player_code = 1 THEN 1 ELSE 0 END AS make_tie,
       CASE WHEN player_code <> 0 THEN 1 ELSE 0 END AS action_num, alter_code, outcome
FROM resolved
"""

DEGREE_DELTA_SQL = "WITH " + LOG_ROWS + RESOLVED + r"""
SELECT session, round, pid, sum(outcome)::BIGINT AS delta FROM (
  SELECT session, round, playerid AS pid, outcome FROM resolved
  UNION ALL SELECT session, round, alterid, outcome FROM resolved) GROUP BY session, round, pid
"""

DYAD_STATE_SQL = "WITH " + DECISIONS + RESOLVED + r"""
SELECT r.session, r.round, r.playerid, r.alterid, p.action AS playeraction, a.action AS alteraction,
       CASE WHEN p.action = 1 AND a.action = 1 THEN 'CC' WHEN p.action = 0 AND a.action = 0 THEN 'DD'
            WHEN p.action = 1 THEN 'CD' ELSE 'DC' END AS state,
       CASE WHEN p.action = 1 AND a.action = 1 THEN 1 ELSE 0 END AS "CC",
       CASE WHEN p.action = 0 AND a.action = 0 THEN 1 ELSE 0 END AS "DD",
       CASE WHEN a.action = 0 THEN 1 ELSE 0 END AS other_d
FROM resolved r
JOIN decisions p ON p.session = r.session AND p.round = r.round AND p.pid = r.playerid
JOIN decisions a ON a.session = r.session AND a.round = r.round AND a.pid = r.alterid
"""

FIND_DROPOUTS_SQL = "WITH " + DECISIONS + r""",
played AS (SELECT DISTINCT session, pid, round FROM decisions WHERE round >= 1),
last AS (SELECT session, max(round) AS last_round FROM played GROUP BY session),
starters AS (SELECT session, pid FROM played WHERE round = 1),
gaps AS (
  SELECT s.session, s.pid, min(r.rnd) AS first_missing
  FROM starters s JOIN last l USING (session)
  CROSS JOIN LATERAL (SELECT unnest(range(2, l.last_round + 1)) AS rnd) r
  WHERE NOT EXISTS (SELECT 1 FROM played p WHERE p.session = s.session AND p.pid = s.pid AND p.round = r.rnd)
  GROUP BY s.session, s.pid
)
SELECT session, pid, CAST(first_missing - 1 AS INTEGER) AS dropout_round FROM gaps
"""

ACTIVE_DEGREE_SQL = "WITH " + CONDITIONS + INITIAL_EDGES + r""",
static AS (SELECT session FROM labelled WHERE condition IN ('Static', 'Random')),
active AS (SELECT DISTINCT d.session, d.round, d.pid FROM decisions d JOIN static USING (session)),
ends AS (SELECT session, a AS pid, b AS partner FROM edges UNION ALL SELECT session, b, a FROM edges)
SELECT x.session, x.round, x.pid, (
  SELECT count(*) FROM ends e JOIN active y ON y.session = e.session AND y.pid = e.partner
  WHERE e.session = x.session AND e.pid = x.pid AND y.round = x.round) AS active_degree
FROM active x
"""
