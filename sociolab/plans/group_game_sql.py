"""Reference SQL (DuckDB dialect) for the group-game and identity jobs."""

from sociolab.plans.network_game_sql import LOG_ROWS

NUM = "TRY_CAST(regexp_replace({0}, '^_', '') AS DOUBLE)"

G2 = LOG_ROWS + r""",
g2_sessions AS (SELECT DISTINCT session FROM log_rows WHERE game = 2),
params AS (
  SELECT session,
         arg_min(CASE WHEN data_name = 'M' THEN data_value END, CASE WHEN data_name = 'M' THEN id END) AS m_txt,
         arg_min(CASE WHEN data_name = 'sameGroupConnectivity' THEN data_value END,
                 CASE WHEN data_name = 'sameGroupConnectivity' THEN id END) AS same_txt,
         arg_min(CASE WHEN data_name = 'diffGroupConnectivity' THEN data_value END,
                 CASE WHEN data_name = 'diffGroupConnectivity' THEN id END) AS diff_txt
  FROM log_rows WHERE game = 2 AND data_name IN ('M', 'sameGroupConnectivity', 'diffGroupConnectivity')
  GROUP BY session
),
cond_raw AS (
  SELECT s.session,
         TRY_CAST(regexp_replace(p.m_txt, '^_', '') AS DOUBLE) AS m_d,
         TRY_CAST(regexp_replace(p.same_txt, '^_', '') AS DOUBLE) AS same_conn,
         TRY_CAST(regexp_replace(p.diff_txt, '^_', '') AS DOUBLE) AS diff_conn
  FROM g2_sessions s LEFT JOIN params p USING (session)
),
conditions AS (
  SELECT session, CASE WHEN m_d = floor(m_d) THEN CAST(m_d AS INTEGER) END AS m, same_conn, diff_conn,
         CASE WHEN m_d IN (2, 4) AND same_conn > diff_conn THEN 'Biased-' || CAST(CAST(m_d AS INTEGER) AS VARCHAR)
              WHEN m_d IN (2, 4) AND same_conn = diff_conn THEN 'Unbiased-' || CAST(CAST(m_d AS INTEGER) AS VARCHAR)
              ELSE 'Other' END AS condition
  FROM cond_raw
),
coop AS (
  SELECT session, id,
         max(CASE WHEN data_name = 'pid' THEN data_value END) AS pid,
         TRY_CAST(regexp_replace(max(CASE WHEN data_name = 'curRound' THEN data_value END), '^_', '') AS DOUBLE) AS r,
         max(CASE WHEN data_name = 'group' THEN data_value END) AS grp,
         TRY_CAST(regexp_replace(max(CASE WHEN data_name = 'cooperation' THEN data_value END), '^_', '') AS DOUBLE) AS c
  FROM log_rows WHERE game = 2 AND event = 'CooperationDecision' GROUP BY session, id
),
deciders AS (SELECT DISTINCT session, pid FROM coop WHERE pid IS NOT NULL),
kept AS (SELECT session FROM deciders GROUP BY session HAVING count(*) >= 8),
rolls AS (
  SELECT session, id, max(data_value) AS v FROM log_rows
  WHERE game = 2 AND event = 'GroupChangeRoll' AND data_name = 'value' GROUP BY session, id
),
changes AS (
  SELECT session, change_round FROM (
    SELECT session, CAST(row_number() OVER (PARTITION BY session ORDER BY id) AS INTEGER) AS change_round,
           TRY_CAST(regexp_replace(v, '^_', '') AS DOUBLE) AS x FROM rolls) WHERE x < 0.25
),
assign_events AS (
  SELECT session, id, min(event) AS event,
         max(CASE WHEN data_name = 'pid' THEN data_value END) AS pid,
         max(CASE WHEN data_name = 'group' THEN data_value END) AS grp,
         TRY_CAST(regexp_replace(max(CASE WHEN data_name = 'curRound' THEN data_value END), '^_', '') AS DOUBLE) AS r,
         max(CASE WHEN data_name = 'changedGroup' THEN data_value END) AS changed_txt
  FROM log_rows WHERE game = 2 AND event IN ('ChooseGroup', 'ChangeGroup') GROUP BY session, id
),
history AS (
  SELECT a.session, a.id AS event_id, a.pid, a.grp AS "group",
         CAST(a.r + CASE WHEN a.event = 'ChangeGroup' THEN 1 ELSE 0 END AS INTEGER) AS from_round,
         CASE WHEN a.event = 'ChangeGroup' THEN CASE WHEN lower(a.changed_txt) = 'true' THEN 1 ELSE 0 END END AS changed
  FROM assign_events a JOIN deciders d ON d.session = a.session AND d.pid = a.pid
  WHERE a.pid IS NOT NULL AND a.grp IS NOT NULL AND a.r IS NOT NULL AND a.r = floor(a.r)
),
links AS (
  SELECT DISTINCT panel_id, trim(regexp_replace(router_url, '^.*/', '')) AS platform_id FROM crosswalk
),
lookup AS (SELECT platform_id, min(panel_id) AS empanel_id FROM links WHERE platform_id <> '' GROUP BY platform_id)"""

GROUP_CONDITION_SQL = "WITH " + G2 + r"""
SELECT session, m, same_conn, diff_conn, condition,
       CASE WHEN condition LIKE 'Biased%' THEN 1 ELSE 0 END AS biased,
       CASE WHEN m = 4 THEN 1 ELSE 0 END AS identities
FROM conditions
"""

CHANGE_ROUNDS_SQL = "WITH " + G2 + "\nSELECT session, change_round FROM changes\n"

GROUP_HISTORY_SQL = "WITH " + G2 + "\nSELECT * FROM history\n"

COOPERATION_TABLE_SQL = "WITH " + G2 + r""",
decisions AS (
  SELECT session, id, pid, CAST(r AS INTEGER) AS round, grp, CAST(c AS INTEGER) AS c FROM coop
  WHERE pid IS NOT NULL AND r IS NOT NULL AND r = floor(r) AND c IN (0, 1)
),
epochs AS (
  SELECT d.session, d.round, 1 + coalesce(max(ch.change_round), 0) AS epoch
  FROM (SELECT DISTINCT session, round FROM decisions) d
  LEFT JOIN changes ch ON ch.session = d.session AND ch.change_round < d.round
  GROUP BY d.session, d.round
),
assign AS (SELECT session, pid, from_round, arg_max("group", event_id) AS own_group FROM history GROUP BY 1, 2, 3)
SELECT d.session, d.pid AS playerid, d.round AS round_num, d.c AS decision0d1c, d.grp AS "group", a.own_group,
       CASE WHEN d.grp = a.own_group THEN 1 ELSE 0 END AS ingroup, c.condition,
       CASE WHEN c.condition LIKE 'Biased%' THEN 1 ELSE 0 END AS biased,
       CASE WHEN c.m = 4 THEN 1 ELSE 0 END AS identities, l.empanel_id
FROM decisions d
JOIN epochs e ON e.session = d.session AND e.round = d.round
JOIN assign a ON a.session = d.session AND a.pid = d.pid AND a.from_round = e.epoch
JOIN kept k ON k.session = d.session
JOIN conditions c ON c.session = d.session
LEFT JOIN lookup l ON l.platform_id = d.pid
"""

REWIRE_TABLE_SQL = "WITH " + G2 + r""",
rew AS (
  SELECT session, id, max(CASE WHEN data_name = 'pid' THEN data_value END) AS pid,
         TRY_CAST(regexp_replace(max(CASE WHEN data_name = 'curRound' THEN data_value END), '^_', '') AS DOUBLE) AS r,
         max(CASE WHEN data_name = 'group' THEN data_value END) AS grp,
         TRY_CAST(regexp_replace(max(CASE WHEN data_name = 'decision' THEN data_value END), '^_', '') AS DOUBLE) AS dec
  FROM log_rows WHERE game = 2 AND event = 'RewiringDecision' GROUP BY session, id
),
chg AS (SELECT session, pid, CAST(r AS INTEGER) AS r, grp FROM assign_events WHERE event = 'ChangeGroup' AND r = floor(r))
SELECT w.session, w.pid AS playerid, CAST(w.r AS INTEGER) AS round_num, g.grp AS "group", w.grp AS group_connect,
       CASE WHEN w.dec IN (0, 1) THEN CAST(w.dec AS INTEGER) END AS "connect",
       CASE WHEN w.grp = g.grp THEN 1 ELSE 0 END AS ingroup, c.condition,
       CASE WHEN c.condition LIKE 'Biased%' THEN 1 ELSE 0 END AS biased,
       CASE WHEN c.m = 4 THEN 1 ELSE 0 END AS identities, l.empanel_id
FROM rew w JOIN chg g ON g.session = w.session AND g.pid = w.pid AND g.r = w.r AND w.r = floor(w.r)
JOIN kept k ON k.session = w.session
JOIN conditions c ON c.session = w.session
LEFT JOIN lookup l ON l.platform_id = w.pid
"""

FINAL_ROUND_STATE_SQL = "WITH " + G2 + r""",
last AS (SELECT session, max(r) AS last_r FROM coop GROUP BY session),
fc AS (
  SELECT c.session, avg(CASE WHEN c.c IN (0, 1) THEN c.c END) AS final_coop
  FROM coop c JOIN last l ON l.session = c.session AND c.r = l.last_r GROUP BY c.session
),
best AS (
  SELECT h.session, h.pid,
         arg_max(CASE WHEN h.from_round <= l.last_r THEN h."group" END,
                 CASE WHEN h.from_round <= l.last_r THEN h.from_round * 1e12 + h.event_id END) AS final_group
  FROM history h JOIN last l USING (session) GROUP BY h.session, h.pid
)
SELECT b.session, b.pid, CASE WHEN l.last_r = floor(l.last_r) THEN CAST(l.last_r AS INTEGER) END AS last_round,
       b.final_group, f.final_coop
FROM best b JOIN last l USING (session) LEFT JOIN fc f USING (session)
"""

CROSSWALK_BUILD_SQL = r"""
SELECT DISTINCT panel_id, trim(regexp_replace(router_url, '^.*/', '')) AS platform_id FROM crosswalk
WHERE trim(regexp_replace(router_url, '^.*/', '')) <> ''
"""

IDENTITY_CONFLICTS_SQL = "WITH pairs AS (" + CROSSWALK_BUILD_SQL + r""")
SELECT 'panel' AS kind, panel_id AS id, count(*) AS partners, list_sort(list(platform_id)) AS partner_list
FROM pairs GROUP BY panel_id HAVING count(*) > 1
UNION ALL
SELECT 'platform', platform_id, count(*), list_sort(list(panel_id)) FROM pairs GROUP BY platform_id HAVING count(*) > 1
"""

SURVEY_ROUTER_STITCH_SQL = r"""
WITH resp AS (SELECT DISTINCT * FROM survey_responses), links AS (SELECT DISTINCT panel_id, router_url FROM crosswalk)
SELECT r.response_id, l.panel_id, l.router_url, regexp_replace(l.router_url, '^.*/', '') AS platform_id, r.finished, r.status
FROM resp r JOIN links l ON l.panel_id = r.external_data_reference
"""
