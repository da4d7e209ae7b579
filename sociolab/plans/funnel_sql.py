"""Reference SQL (DuckDB dialect) for the funnel, ledger, recruitment, survey and audit jobs."""

from sociolab.plans.network_game_sql import LOG_ROWS

TS = "try_strptime({0}, '%Y-%m-%d %H:%M:%S,%g')"
SECONDS = "CAST(trunc((epoch_ms({1}) - epoch_ms({0})) / 1000.0) AS BIGINT)"

LOGINS = LOG_ROWS + r""",
login_events AS (
  SELECT session, min(game) AS game, id, coalesce(min(datetime) FILTER (WHERE try_strptime(datetime, '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL), min(datetime)) AS datetime,
         max(CASE WHEN data_name = 'clientId' THEN data_value END) AS pid,
         max(CASE WHEN data_name = 'ipAddress' THEN data_value END) AS ip_address,
         max(CASE WHEN data_name = 'userAgent' THEN data_value END) AS user_agent
  FROM log_rows WHERE event = 'clientLogIn' AND game IN (1, 2, 3) GROUP BY session, id
),
markers AS (
  SELECT session, id, min(game) AS game, min(event) AS event, coalesce(min(datetime) FILTER (WHERE try_strptime(datetime, '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL), min(datetime)) AS datetime,
         max(CASE WHEN data_name = 'step' THEN data_value END) AS step
  FROM log_rows WHERE event IN ('initStart', 'StepStart', 'GameStart') GROUP BY session, id
),
cutoffs AS (
  SELECT session, try_strptime(arg_min(datetime, id), '%Y-%m-%d %H:%M:%S,%g') AS cutoff FROM markers
  WHERE (game = 1 AND event = 'initStart') OR (game = 2 AND event = 'StepStart' AND step = 'initStep')
     OR (game = 3 AND event = 'GameStart')
  GROUP BY session
),
last_login AS (
  SELECT l.session, l.game, l.pid,
         arg_max(try_strptime(l.datetime, '%Y-%m-%d %H:%M:%S,%g'), (epoch_ms(try_strptime(l.datetime, '%Y-%m-%d %H:%M:%S,%g')), l.id)) AS login_ts,
         arg_max(l.ip_address, (epoch_ms(try_strptime(l.datetime, '%Y-%m-%d %H:%M:%S,%g')), l.id)) AS ip_address,
         arg_max(l.user_agent, (epoch_ms(try_strptime(l.datetime, '%Y-%m-%d %H:%M:%S,%g')), l.id)) AS user_agent
  FROM login_events l LEFT JOIN cutoffs c USING (session)
  WHERE l.pid IS NOT NULL AND try_strptime(l.datetime, '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL
    AND (c.cutoff IS NULL OR try_strptime(l.datetime, '%Y-%m-%d %H:%M:%S,%g') <= c.cutoff)
  GROUP BY l.session, l.game, l.pid
),
devices AS (
  SELECT *, CASE WHEN regexp_matches(user_agent, 'iP[adhone|]') THEN 'iPad/iPhone'
                 WHEN contains(user_agent, 'Windows') THEN 'Windows'
                 WHEN contains(user_agent, 'Android') THEN 'Android'
                 WHEN contains(user_agent, 'Macintosh') THEN 'Mac'
                 WHEN contains(user_agent, 'X11') OR contains(user_agent, 'Linux') THEN 'Linux'
                 ELSE 'Other' END AS device
  FROM last_login
)"""

LAST_LOGIN_SQL = "WITH " + LOGINS + "\nSELECT session, pid, login_ts, ip_address, user_agent, device FROM devices\n"

DEVICE_FAMILY_COUNTS_SQL = "WITH " + LOGINS + r""",
cells AS (SELECT game, device, count(DISTINCT pid) AS players, count(*) AS logins FROM devices GROUP BY game, device)
SELECT game, device, players, logins, logins / sum(logins) OVER (PARTITION BY game) AS share FROM cells
"""

FINAL = LOG_ROWS + r""",
fs_all AS (
  SELECT session, id, data_name AS pid, TRY_CAST(regexp_replace(data_value, '^_', '') AS DOUBLE) AS score, 1 AS game
  FROM log_rows WHERE game = 1 AND event = 'FinalScore'
  UNION ALL
  SELECT session, id, max(CASE WHEN data_name = 'pid' THEN data_value END),
         TRY_CAST(regexp_replace(max(CASE WHEN data_name = 'score' THEN data_value END), '^_', '') AS DOUBLE), 2
  FROM log_rows WHERE game = 2 AND event = 'FinalScore' GROUP BY session, id
),
final_scores AS (
  SELECT session, pid, game, arg_max(score, id) AS score FROM fs_all
  WHERE pid IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) GROUP BY session, pid, game
)"""

FINAL_SCORES_SQL = "WITH " + FINAL + "\nSELECT session, pid, CAST(game AS INTEGER) AS game, score FROM final_scores\n"

PASSED_TRAINING_SQL = "WITH " + LOG_ROWS + r""",
g1 AS (
  SELECT session, id, max(CASE WHEN data_name = 'pid' THEN data_value END) AS pid,
         max(CASE WHEN data_name = 'round' THEN data_value END) AS rnd
  FROM log_rows WHERE game = 1 AND event = 'cooperationEvent' GROUP BY session, id
),
chose AS (
  SELECT DISTINCT session, data_value AS pid FROM log_rows
  WHERE game = 2 AND event = 'ChooseGroup' AND data_name = 'pid' AND data_value IS NOT NULL
),
quiz AS (
  SELECT DISTINCT session, data_value AS pid FROM log_rows
  WHERE game = 2 AND regexp_full_match(event, 'q[0-9]+') AND data_name = 'pid' AND data_value IS NOT NULL
)
SELECT DISTINCT session, pid, 1 AS game FROM g1 WHERE rnd = 'p1' AND pid IS NOT NULL AND NOT starts_with(pid, 'dummy')
UNION ALL SELECT c.session, c.pid, 2 FROM chose c JOIN quiz q USING (session, pid)
UNION ALL SELECT DISTINCT session, data_value, 3 FROM log_rows
  WHERE game = 3 AND event = 'PlayerWaiting' AND data_value IS NOT NULL
"""

ROUNDS_PLAYED_SQL = "WITH " + LOG_ROWS + r""",
g1 AS (
  SELECT session, id, max(CASE WHEN data_name = 'pid' THEN data_value END) AS pid,
         max(CASE WHEN data_name = 'round' THEN data_value END) AS rnd
  FROM log_rows WHERE game = 1 AND event = 'cooperationEvent' GROUP BY session, id
),
g2 AS (
  SELECT session, id, max(CASE WHEN data_name = 'pid' THEN data_value END) AS pid,
         TRY_CAST(regexp_replace(max(CASE WHEN data_name = 'curRound' THEN data_value END), '^_', '') AS DOUBLE) AS r
  FROM log_rows WHERE game = 2 AND event = 'CooperationDecision' GROUP BY session, id
)
SELECT session, pid, CAST(rnd AS INTEGER) AS round, 1 AS game, count(*) AS played FROM g1
WHERE regexp_full_match(rnd, '[0-9]+') AND pid IS NOT NULL AND NOT starts_with(pid, 'dummy') GROUP BY 1, 2, 3
UNION ALL
SELECT DISTINCT session, pid, CAST(r AS INTEGER), 2, 1 FROM g2 WHERE r IS NOT NULL AND r = floor(r) AND pid IS NOT NULL
"""

OFFSETS = LOG_ROWS + r""",
dec AS (
  SELECT session, min(game) AS game, id, max(CASE WHEN data_name = 'pid' THEN data_value END) AS pid,
         min(try_strptime(datetime, '%Y-%m-%d %H:%M:%S,%g')) AS ts,
         CASE WHEN min(game) = 1 THEN
              CASE WHEN regexp_full_match(max(CASE WHEN data_name = 'round' THEN data_value END), '[0-9]+')
                   THEN CAST(max(CASE WHEN data_name = 'round' THEN data_value END) AS DOUBLE) END
              ELSE TRY_CAST(regexp_replace(max(CASE WHEN data_name = 'curRound' THEN data_value END), '^_', '') AS DOUBLE) END AS r
  FROM log_rows
  WHERE (game = 1 AND event = 'cooperationEvent' AND data_name IN ('pid', 'round'))
     OR (game = 2 AND event = 'CooperationDecision' AND data_name IN ('pid', 'curRound'))
  GROUP BY session, id
),
clock AS (SELECT session, r, min(ts) AS c FROM dec WHERE r IS NOT NULL AND ts IS NOT NULL GROUP BY session, r),
offsets AS (
  SELECT d.*, CAST(trunc((epoch_ms(d.ts) - epoch_ms(k.c)) / 1000.0) AS BIGINT) AS "offset"
  FROM dec d JOIN clock k ON k.session = d.session AND k.r = d.r WHERE d.ts IS NOT NULL
)"""

DECISION_LATENCY_SQL = "WITH " + OFFSETS + r""",
humans AS (SELECT * FROM offsets WHERE pid IS NOT NULL AND NOT starts_with(pid, 'dummy'))
SELECT session, pid, count(*) AS decisions, avg("offset") AS mean_latency_s FROM humans WHERE game = 1 GROUP BY 1, 2
UNION ALL
SELECT h.session, h.pid, h.n, m.mean_latency_s FROM
  (SELECT session, pid, count(*) AS n FROM humans WHERE game = 2 GROUP BY 1, 2) h
  JOIN (SELECT session, pid, avg("offset") AS mean_latency_s FROM
        (SELECT DISTINCT session, pid, r, "offset" FROM humans WHERE game = 2) GROUP BY 1, 2) m USING (session, pid)
"""

SIGNUP_MATRIX_SQL = r"""
WITH s AS (SELECT DISTINCT panel_id, trim(experiment_id) AS e FROM signups WHERE trim(experiment_id) IN ('1', '2', '3'))
SELECT panel_id, max(CASE WHEN e = '1' THEN 1 ELSE 0 END) AS exp1, max(CASE WHEN e = '2' THEN 1 ELSE 0 END) AS exp2,
       max(CASE WHEN e = '3' THEN 1 ELSE 0 END) AS exp3, count(*) AS signups
FROM s GROUP BY panel_id
"""

ITEMS = [f"q6_{i}" for i in range(1, 11)] + [f"q7_{i}" for i in range(1, 17)] + [f"q8_{i}" for i in range(1, 15)] + [
    f"q9_{i}" for i in range(1, 17)]

SURVEY_FUNNEL_SQL = r"""
WITH s AS (SELECT DISTINCT * FROM survey_responses),
a AS (SELECT *, (""" + " + ".join(f"CASE WHEN {c} IS NOT NULL THEN 1 ELSE 0 END" for c in ITEMS) + r""") / 56.0 AS answered_share FROM s)
SELECT response_id, answered_share,
       CASE WHEN q3_consent IS NULL THEN 1 ELSE 0 END AS stopped_before_consent,
       CASE WHEN q3_consent IS NOT NULL THEN CASE WHEN q6_1 IS NULL THEN 1 ELSE 0 END END AS stopped_at_consent,
       CASE WHEN q6_1 IS NOT NULL THEN CASE WHEN answered_share < 0.9 THEN 1 ELSE 0 END END AS stopped_later,
       CASE WHEN q39_completion IS NOT NULL THEN 1 ELSE 0 END AS completed
FROM a
"""

TIMED = LOG_ROWS + r""",
starts AS (
  SELECT session, try_strptime(arg_min(datetime, (id, try_strptime(datetime, '%Y-%m-%d %H:%M:%S,%g') IS NULL, datetime)), '%Y-%m-%d %H:%M:%S,%g') AS st FROM log_rows
  WHERE game = 3 AND event = 'GameStart' GROUP BY session
),
waits AS (
  SELECT DISTINCT session, id, data_value AS pid, try_strptime(datetime, '%Y-%m-%d %H:%M:%S,%g') AS ts FROM log_rows
  WHERE game = 3 AND event = 'PlayerWaiting' AND data_value IS NOT NULL
),
timed AS (
  SELECT w.session, w.id AS event_id, w.pid, CAST(trunc((epoch_ms(w.ts) - epoch_ms(s.st)) / 1000.0) AS BIGINT) AS seconds
  FROM waits w JOIN starts s USING (session) WHERE w.ts IS NOT NULL AND s.st IS NOT NULL
),
timed_score AS (
  SELECT *, CAST(CASE WHEN seconds BETWEEN 0 AND 300 THEN 3000 - 10 * seconds ELSE 0 END AS INTEGER) AS score FROM timed
)"""

TIMED_SCORE_SQL = "WITH " + TIMED + "\nSELECT * FROM timed_score\n"

SESSION_RESULTS = TIMED + r""",
fs_all AS (
  SELECT session, id, data_name AS pid, TRY_CAST(regexp_replace(data_value, '^_', '') AS DOUBLE) AS score, 1 AS game
  FROM log_rows WHERE game = 1 AND event = 'FinalScore'
  UNION ALL
  SELECT session, id, max(CASE WHEN data_name = 'pid' THEN data_value END),
         TRY_CAST(regexp_replace(max(CASE WHEN data_name = 'score' THEN data_value END), '^_', '') AS DOUBLE), 2
  FROM log_rows WHERE game = 2 AND event = 'FinalScore' GROUP BY session, id
),
final_scores AS (
  SELECT session, pid, arg_max(score, id) AS score FROM fs_all
  WHERE pid IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) GROUP BY session, pid
),
starters AS (
  SELECT DISTINCT session, game, data_value AS pid FROM log_rows
  WHERE event = 'clientLogIn' AND data_name = 'clientId' AND data_value IS NOT NULL AND game IN (1, 2, 3)
),
has_final AS (SELECT DISTINCT session FROM log_rows WHERE event = 'FinalScore' AND game IN (1, 2)),
session_results AS (
  SELECT s.session, s.pid, s.game,
         CASE WHEN h.session IS NULL THEN 0.0 ELSE f.score END AS score, 1 AS partic
  FROM starters s LEFT JOIN final_scores f USING (session, pid) LEFT JOIN has_final h USING (session)
  WHERE s.game IN (1, 2)
  UNION ALL
  SELECT s.session, s.pid, s.game, CAST(t.score AS DOUBLE), 0
  FROM starters s LEFT JOIN (SELECT session, pid, arg_min(score, event_id) AS score FROM timed_score GROUP BY 1, 2) t
    USING (session, pid)
  WHERE s.game = 3
)"""

SESSION_RESULTS_SQL = "WITH " + SESSION_RESULTS + "\nSELECT session, pid, CAST(game AS INTEGER) AS game, score, partic FROM session_results\n"

EARNINGS_BY_PLAYER_SQL = "WITH " + SESSION_RESULTS + r"""
SELECT pid,
       sum(CASE WHEN game = 1 THEN partic ELSE 0 END)::BIGINT AS partic_exp1,
       sum(CASE WHEN game = 1 THEN coalesce(score, 0) ELSE 0 END)::DOUBLE AS score_exp1,
       sum(CASE WHEN game = 2 THEN partic ELSE 0 END)::BIGINT AS partic_exp2,
       sum(CASE WHEN game = 2 THEN coalesce(score, 0) ELSE 0 END)::DOUBLE AS score_exp2,
       sum(CASE WHEN game = 3 THEN partic ELSE 0 END)::BIGINT AS partic_exp3,
       sum(CASE WHEN game = 3 THEN coalesce(score, 0) ELSE 0 END)::DOUBLE AS score_exp3
FROM session_results GROUP BY pid
"""

PLAY_COUNTS_SQL = "WITH " + LOG_ROWS + r""",
starters AS (
  SELECT DISTINCT session, game, data_value AS pid FROM log_rows
  WHERE event = 'clientLogIn' AND data_name = 'clientId' AND data_value IS NOT NULL AND game IN (1, 2, 3)
)
SELECT pid, count(*) AS sessions, count(*) FILTER (WHERE game = 1) AS sessions_1,
       count(*) FILTER (WHERE game = 2) AS sessions_2, count(*) FILTER (WHERE game = 3) AS sessions_3
FROM starters GROUP BY pid
"""

ELIGIBILITY = LOG_ROWS + r""",
links AS (
  SELECT DISTINCT panel_id, trim(regexp_replace(router_url, '^.*/', '')) AS platform_id FROM crosswalk
  WHERE trim(regexp_replace(router_url, '^.*/', '')) <> ''
),
files AS (
  SELECT DISTINCT data_value AS platform_id, log_file FROM game_log
  WHERE event = 'clientLogIn' AND data_name = 'clientId' AND data_value IS NOT NULL
    AND regexp_matches(log_file, '(^|/)(Experiment|Overflow)[0-9]+/[^/]*$')
),
inv AS (
  SELECT panel_id, count(*) AS signups, max(CASE WHEN email_contact_approved = 'N' THEN 1 ELSE 0 END) AS refused
  FROM invitations GROUP BY panel_id
),
latest AS (SELECT DISTINCT panel_id FROM invitations WHERE batch = (SELECT max(batch) FROM invitations)),
played AS (SELECT l.panel_id, count(DISTINCT f.log_file) AS n FROM links l JOIN files f USING (platform_id) GROUP BY 1),
noted AS (SELECT DISTINCT l.panel_id FROM links l JOIN nonstarts n ON n.platform_id = l.platform_id),
eligibility AS (
  SELECT i.panel_id, 1 - i.refused AS contact_ok, i.signups,
         coalesce(p.n, 0) - CASE WHEN nt.panel_id IS NOT NULL THEN 1 ELSE 0 END AS experiments,
         lt.panel_id IS NOT NULL AS latest
  FROM inv i LEFT JOIN played p USING (panel_id) LEFT JOIN noted nt USING (panel_id) LEFT JOIN latest lt USING (panel_id)
),
decided AS (
  SELECT panel_id, contact_ok, signups, experiments,
         CASE WHEN experiments <= 1 THEN 1 ELSE 0 END AS eligible_loose,
         CASE WHEN latest THEN CASE WHEN experiments = 0 OR (signups = 1 AND experiments = 1) THEN 1 ELSE 0 END
              ELSE CASE WHEN experiments <= 1 THEN 1 ELSE 0 END END AS eligible_strict
  FROM eligibility
)"""

INVITATION_ELIGIBILITY_SQL = "WITH " + ELIGIBILITY + "\nSELECT * FROM decided\n"

SUPPRESSED_CONTACT_LIST_SQL = "WITH " + ELIGIBILITY + r"""
SELECT DISTINCT panel_id FROM invitations
WHERE panel_id NOT IN (SELECT panel_id FROM decided WHERE contact_ok = 0 OR eligible_loose = 0)
  AND panel_id NOT IN (SELECT panel_id FROM unsubscribes WHERE upper(trim(email_contact_approved)) = 'N')
"""

UNPLAYED_CONTACTS_SQL = r"""
WITH links AS (
  SELECT DISTINCT panel_id, trim(regexp_replace(router_url, '^.*/', '')) AS platform_id FROM crosswalk
  WHERE trim(regexp_replace(router_url, '^.*/', '')) <> ''
),
played AS (
  SELECT DISTINCT data_value AS platform_id FROM game_log
  WHERE event = 'clientLogIn' AND data_name = 'clientId' AND data_value IS NOT NULL
    AND regexp_matches(log_file, '(^|/)(Experiment|Overflow)[0-9]+/[^/]*$')
),
played_people AS (SELECT DISTINCT panel_id FROM links JOIN played USING (platform_id))
SELECT DISTINCT 'email' AS channel, panel_id FROM crosswalk WHERE panel_id NOT IN (SELECT panel_id FROM played_people)
UNION ALL
SELECT DISTINCT 'sms', panel_id FROM contacts WHERE sms_number IS NOT NULL AND panel_id NOT IN (SELECT panel_id FROM played_people)
"""

CLEAN_PHONE_LIST_SQL = r"""
WITH p AS (SELECT respondent_number, regexp_replace(phone, '\s', '', 'g') AS p FROM phone_list),
l AS (SELECT respondent_number, substr(p, 3) AS local_phone FROM p WHERE NOT starts_with(p, '999')),
k AS (
  SELECT local_phone, min(respondent_number) AS respondent_number FROM l
  WHERE NOT starts_with(local_phone, '02') AND regexp_full_match(local_phone, '[0-9]{10}') GROUP BY local_phone
)
SELECT respondent_number, local_phone, row_number() OVER (ORDER BY respondent_number) - 1 AS new_id FROM k
"""

VALID_RESPONSES_SQL = r"""
SELECT DISTINCT response_id, external_data_reference AS panel_id, try_strptime(end_date, '%Y-%m-%d %H:%M:%S') AS end_ts
FROM survey_responses WHERE finished = 1 AND status = 0
"""

PANEL_TENURE_SQL = r"""
WITH s AS (
  SELECT external_data_reference AS panel_id, response_id, try_strptime(start_date, '%Y-%m-%d %H:%M:%S') AS s,
         try_strptime(end_date, '%Y-%m-%d %H:%M:%S') AS e FROM survey_responses WHERE external_data_reference IS NOT NULL
),
latest AS (
  SELECT panel_id, arg_max(s, (e, response_id)) AS s, arg_max(e, (e, response_id)) AS e FROM s GROUP BY panel_id
)
SELECT p.panel_id, CAST(try_strptime(p.membership_start_date, '%-m/%-d/%Y') AS DATE) AS start_date,
       CAST(date_diff('day', CAST(try_strptime(p.membership_start_date, '%-m/%-d/%Y') AS DATE), DATE '2017-06-01') AS INTEGER) AS tenure_days,
       (epoch(l.e) - epoch(l.s)) / 60.0 AS survey_minutes
FROM panel_members p LEFT JOIN latest l USING (panel_id)
"""

LOG_INGEST_SQL = LOG_ROWS.replace("log_rows AS (", "WITH log_rows AS (", 1) + r"""
SELECT DISTINCT session, game, id AS event_id, event, try_strptime(datetime, '%Y-%m-%d %H:%M:%S,%g') AS ts,
       data_name, data_value
FROM log_rows WHERE try_strptime(datetime, '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL
"""

LATE_ROW_AUDIT_SQL = LOG_ROWS.replace("log_rows AS (", "WITH log_rows AS (", 1) + r""",
d AS (SELECT DISTINCT * FROM log_rows),
ev AS (SELECT session, id, min(try_strptime(datetime, '%Y-%m-%d %H:%M:%S,%g')) AS first_ts,
              max(try_strptime(datetime, '%Y-%m-%d %H:%M:%S,%g')) AS last_ts FROM d
       WHERE try_strptime(datetime, '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL GROUP BY session, id),
late AS (
  SELECT session, count(*) FILTER (WHERE first_ts < before) AS late_events FROM (
    SELECT session, first_ts, max(last_ts) OVER (PARTITION BY session ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM ev) GROUP BY session
),
raw AS (SELECT session, count(*) AS n, max(id) AS max_id FROM log_rows GROUP BY session),
dd AS (SELECT session, count(*) AS n,
              count(*) FILTER (WHERE try_strptime(datetime, '%Y-%m-%d %H:%M:%S,%g') IS NULL) AS bad_stamps,
              count(*) FILTER (WHERE data_value IS NULL) AS null_values FROM d GROUP BY session)
SELECT r.session, r.n AS rows, r.n - dd.n AS repeated, dd.bad_stamps, dd.null_values,
       coalesce(l.late_events, 0) AS late_events, r.max_id
FROM raw r JOIN dd USING (session) LEFT JOIN late l USING (session)
"""

PLAYER_PROPENSITY_SQL = r"""
WITH """ + LOG_ROWS + r""",
coop_events AS (
  SELECT session, id, max(CASE WHEN data_name = 'pid' THEN data_value END) AS pid,
         max(CASE WHEN data_name = 'round' THEN data_value END) AS round_txt,
         max(CASE WHEN data_name = 'action' THEN data_value END) AS action_txt
  FROM log_rows WHERE game = 1 AND event = 'cooperationEvent' GROUP BY session, id
),
decisions AS (
  SELECT session, pid, CASE WHEN action_txt = 'cooperate' THEN 1 ELSE 0 END AS action FROM coop_events
  WHERE regexp_full_match(round_txt, '[0-9]+') AND pid IS NOT NULL AND NOT starts_with(pid, 'dummy') AND action_txt IS NOT NULL
),
links AS (
  SELECT DISTINCT panel_id, trim(regexp_replace(router_url, '^.*/', '')) AS platform_id FROM crosswalk
),
lookup AS (SELECT platform_id, min(panel_id) AS empanel_id FROM links WHERE platform_id <> '' GROUP BY platform_id)
SELECT d.pid, l.empanel_id, count(*) AS n, count(DISTINCT d.session) AS sessions, avg(d.action) AS propensity
FROM decisions d LEFT JOIN lookup l ON l.platform_id = d.pid GROUP BY d.pid, l.empanel_id
"""


def _item(c):
    top = 9 if c.startswith("q9_") else 7
    return f"(CASE WHEN {c} BETWEEN 1 AND {top} THEN {c} END)"


def _rev(c):
    return f"(8 - {_item(c)})"


SURVEY_SCORING_SQL = (
    "SELECT response_id, external_data_reference AS panel_id, "
    + ", ".join([
        f"({_item(a)} + {_rev(r)}) / 2.0 AS {name}" for name, (a, r) in [
            ("extraversion", ("q6_1", "q6_6")), ("agreeableness", ("q6_7", "q6_2")),
            ("conscientiousness", ("q6_3", "q6_8")), ("emotional_stability", ("q6_9", "q6_4")),
            ("openness", ("q6_5", "q6_10"))]])
    + ", (" + " + ".join([_item(f"q7_{i}") for i in range(1, 9)] + [_rev(f"q7_{i}") for i in range(9, 17)]) + ") / 16.0 AS dominance"
    + ", CAST(" + " + ".join(_rev(f"q8_{i}") if i in (3, 4, 6, 9, 10, 12, 13) else _item(f"q8_{i}") for i in range(1, 15))
    + " AS BIGINT) AS communal, "
    + ", ".join(f"CAST({' + '.join(_item(f'q9_{i}') for i in range(lo, lo + 4))} AS BIGINT) AS {name}" for name, lo in [
        ("horiz_individualism", 1), ("vert_individualism", 5), ("horiz_collectivism", 9), ("vert_collectivism", 13)])
    + " FROM (SELECT DISTINCT * FROM survey_responses)"
)
