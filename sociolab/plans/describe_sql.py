"""Reference SQL (DuckDB dialect) for quiz scores and the descriptive statistics."""

from sociolab.plans.funnel_sql import FINAL, PLAYER_PROPENSITY_SQL, SIGNUP_MATRIX_SQL, TIMED
from sociolab.plans.group_game_sql import COOPERATION_TABLE_SQL, G2
from sociolab.plans.network_game_sql import CONDITIONS, LOG_ROWS

QUIZ_SCORE_SQL = "WITH " + LOG_ROWS + r""",
quiz AS (
  SELECT session, id, min(event) AS event, max(CASE WHEN data_name = 'pid' THEN data_value END) AS pid,
         max(CASE WHEN data_name = 'answer' THEN data_value END) AS answer
  FROM log_rows WHERE game = 2 AND regexp_full_match(event, 'q[0-9]+') GROUP BY session, id
)
SELECT session, pid, count(*) AS answered,
       count(*) FILTER (WHERE event || answer IN ('q1a', 'q2b', 'q3c', 'q4d')) AS correct,
       count(*) FILTER (WHERE event || answer IN ('q1a', 'q2b', 'q3c', 'q4d')) / 4.0 AS quiz_score
FROM quiz WHERE pid IS NOT NULL GROUP BY session, pid
"""

CONTINGENCY_TABLE_SQL = "WITH t AS (" + COOPERATION_TABLE_SQL + r"""),
cells AS (SELECT ingroup, decision0d1c, count(*) AS count FROM t GROUP BY 1, 2)
SELECT ingroup, decision0d1c, count, count / sum(count) OVER (PARTITION BY ingroup) AS row_share FROM cells
"""

NUMERIC_SUMMARY_SQL = "WITH " + LOG_ROWS + r""",
difi AS (
  SELECT session, id,
         TRY_CAST(regexp_replace(max(CASE WHEN data_name = 'distanceScale' THEN data_value END), '^_', '') AS DOUBLE) AS d,
         TRY_CAST(regexp_replace(max(CASE WHEN data_name = 'overlapScale' THEN data_value END), '^_', '') AS DOUBLE) AS o
  FROM log_rows WHERE game = 2 AND event = 'DIFI' GROUP BY session, id
),
long AS (SELECT 'distanceScale' AS measure, d AS v FROM difi UNION ALL SELECT 'overlapScale', o FROM difi)
SELECT measure, count(v) AS n, count(*) FILTER (WHERE v IS NULL) AS n_missing, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean, quantile_cont(v, 0.75) AS q3,
       max(v) AS max
FROM long GROUP BY measure
"""

HISTOGRAM_BINS_SQL = "WITH p AS (" + PLAYER_PROPENSITY_SQL + r"""),
v AS (SELECT propensity AS x FROM p WHERE propensity IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT least(CAST(floor((x - lo) / ((hi - lo) / 30)) AS INTEGER), 29) AS bin FROM v, r)
SELECT CAST(g.bin AS INTEGER) AS bin, r.lo + g.bin * (r.hi - r.lo) / 30 AS lower, r.lo + (g.bin + 1) * (r.hi - r.lo) / 30 AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS count
FROM (SELECT unnest(range(0, 30)) AS bin) g, r
"""

BOX_STATS_SQL = "WITH " + CONDITIONS + r""",
rates AS (SELECT session, condition, avg(action) AS v FROM kept_decisions GROUP BY session, condition),
q AS (
  SELECT condition, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3 FROM rates GROUP BY condition
),
w AS (
  SELECT r.condition,
         min(CASE WHEN r.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN r.v END) AS lower_whisker,
         max(CASE WHEN r.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN r.v END) AS upper_whisker,
         count(*) FILTER (WHERE r.v < q.q1 - 1.5 * (q.q3 - q.q1) OR r.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
  FROM rates r JOIN q USING (condition) GROUP BY r.condition
)
SELECT q.condition, q.n, q.q1, q.median, q.q3, w.lower_whisker, w.upper_whisker, w.outliers,
       q.median - 1.58 * (q.q3 - q.q1) / sqrt(q.n) AS notch_low, q.median + 1.58 * (q.q3 - q.q1) / sqrt(q.n) AS notch_high
FROM q JOIN w USING (condition)
"""
PARTICIPATION_REPORT_SQL = "WITH " + CONDITIONS + G2[len(LOG_ROWS):].replace("\nconditions AS (", "\ng2_conditions AS (").replace("\nkept AS (", "\ng2_kept AS (") + r""",
all_sessions AS (SELECT DISTINCT session, game FROM log_rows WHERE game IN (1, 2, 3)),
starters AS (
  SELECT DISTINCT session, data_value AS pid FROM log_rows
  WHERE event = 'clientLogIn' AND data_name = 'clientId' AND data_value IS NOT NULL AND game IN (1, 2, 3)
),
started AS (SELECT session, count(*) AS started FROM starters GROUP BY session),
fin1 AS (SELECT session, count(DISTINCT data_name) AS f FROM log_rows WHERE game = 1 AND event = 'FinalScore' GROUP BY session),
fin2 AS (
  SELECT session, count(DISTINCT data_value) AS f FROM log_rows
  WHERE game = 2 AND event = 'FinalScore' AND data_name = 'pid' AND data_value IS NOT NULL GROUP BY session
),
r2 AS (
  SELECT DISTINCT session FROM (
    SELECT session, id, max(CASE WHEN data_name = 'round' THEN data_value END) AS rnd FROM log_rows
    WHERE game = 1 AND event = 'cooperationEvent' AND data_name = 'round' GROUP BY session, id)
  WHERE regexp_full_match(rnd, '[0-9]+') AND CAST(rnd AS BIGINT) = 2
),
base AS (
  SELECT s.session, s.game, coalesce(st.started, 0) AS started, coalesce(f1.f, f2.f, 0) AS fin, r2.session IS NOT NULL AS has_r2,
         CASE WHEN s.game = 1 THEN l.condition WHEN s.game = 2 THEN c2.condition END AS condition
  FROM all_sessions s LEFT JOIN started st USING (session) LEFT JOIN fin1 f1 USING (session)
  LEFT JOIN fin2 f2 USING (session) LEFT JOIN r2 USING (session) LEFT JOIN labelled l USING (session)
  LEFT JOIN g2_conditions c2 USING (session)
),
flagged AS (
  SELECT *, CASE WHEN game = 1 THEN fin >= 8 AND condition <> 'Other' AND has_r2 WHEN game = 2 THEN fin >= 8 END AS done
  FROM base
)
SELECT CAST(game AS INTEGER) AS experiment, condition, sum(started)::BIGINT AS started,
       sum(CASE WHEN done THEN started ELSE 0 END)::BIGINT AS finished,
       count(DISTINCT session) AS total_experiments, list_sort(list(DISTINCT session)) AS experiment_nbrs
FROM flagged WHERE game IN (1, 2) GROUP BY game, condition
UNION ALL
SELECT CAST(game AS INTEGER), NULL, sum(started)::BIGINT,
       CASE WHEN game = 3 THEN NULL ELSE sum(CASE WHEN done THEN started ELSE 0 END)::BIGINT END,
       count(DISTINCT session), list_sort(list(DISTINCT session))
FROM flagged GROUP BY game
"""

EXPERIMENT_FUNNEL_SQL = "WITH " + TIMED + FINAL[len(LOG_ROWS):] + r""",
links AS (
  SELECT DISTINCT panel_id, trim(regexp_replace(router_url, '^.*/', '')) AS platform_id FROM crosswalk
  WHERE trim(regexp_replace(router_url, '^.*/', '')) <> ''
),
logins AS (
  SELECT DISTINCT data_value AS platform_id, game FROM log_rows
  WHERE event = 'clientLogIn' AND data_name = 'clientId' AND data_value IS NOT NULL AND game IN (1, 2, 3)
),
done AS (SELECT DISTINCT pid AS platform_id, game FROM final_scores UNION SELECT DISTINCT pid, 3 FROM timed_score),
flags AS (
  SELECT l.panel_id, max(CASE WHEN g.game = 1 THEN 1 ELSE 0 END) AS l1, max(CASE WHEN g.game = 2 THEN 1 ELSE 0 END) AS l2,
         max(CASE WHEN g.game = 3 THEN 1 ELSE 0 END) AS l3
  FROM links l JOIN logins g USING (platform_id) GROUP BY l.panel_id
),
comp AS (
  SELECT l.panel_id, max(CASE WHEN d.game = 1 THEN 1 ELSE 0 END) AS c1, max(CASE WHEN d.game = 2 THEN 1 ELSE 0 END) AS c2,
         max(CASE WHEN d.game = 3 THEN 1 ELSE 0 END) AS c3
  FROM links l JOIN done d USING (platform_id) GROUP BY l.panel_id
),
sm AS (""" + SIGNUP_MATRIX_SQL + r"""),
people AS (SELECT panel_id FROM sm UNION SELECT panel_id FROM flags),
j AS (
  SELECT p.panel_id, coalesce(sm.signups, 0) AS signups, coalesce(l1, 0) AS l1, coalesce(l2, 0) AS l2, coalesce(l3, 0) AS l3,
         coalesce(c1, 0) AS c1, coalesce(c2, 0) AS c2, coalesce(c3, 0) AS c3
  FROM people p LEFT JOIN sm USING (panel_id) LEFT JOIN flags USING (panel_id) LEFT JOIN comp USING (panel_id)
)
SELECT panel_id, CAST(signups AS INTEGER) AS signups, CAST(l1 + l2 + l3 AS INTEGER) AS logins,
       CAST(c1 + c2 + c3 AS INTEGER) AS completions, CAST(l1 + l2 + l3 - c1 - c2 - c3 AS INTEGER) AS drops,
       CASE WHEN l1 = 1 AND c1 = 0 THEN 1 ELSE 0 END AS drop_exp1, CASE WHEN l2 = 1 AND c2 = 0 THEN 1 ELSE 0 END AS drop_exp2,
       CASE WHEN l3 = 1 AND c3 = 0 THEN 1 ELSE 0 END AS drop_exp3
FROM j
"""
