"""Reference SQL (DuckDB dialect) for the final-network jobs of the group game."""

from sociolab.plans.network_game_sql import LOG_ROWS

FINAL_EDGES = LOG_ROWS + r""",
links AS (
  SELECT session, id, min(event) AS event,
         max(CASE WHEN data_name = 'playerId1' THEN data_value END) AS p1,
         max(CASE WHEN data_name = 'playerId2' THEN data_value END) AS p2
  FROM log_rows WHERE game = 2 AND event IN ('Connected', 'Disconnected') GROUP BY session, id
),
pairs AS (
  SELECT session, least(p1, p2) AS a, greatest(p1, p2) AS b,
         max(CASE WHEN event = 'Connected' THEN id END) AS c, max(CASE WHEN event = 'Disconnected' THEN id END) AS d
  FROM links WHERE p1 IS NOT NULL AND p2 IS NOT NULL AND p1 <> p2 GROUP BY 1, 2, 3
),
final_edges AS (SELECT session, a, b FROM pairs WHERE c IS NOT NULL AND (d IS NULL OR c > d))"""

FINAL_EDGES_SQL = "WITH " + FINAL_EDGES + "\nSELECT * FROM final_edges\n"

NETWORK_DEGREE_SQL = "WITH " + FINAL_EDGES + r""",
verts AS (
  SELECT DISTINCT session, pid FROM (
    SELECT session, data_value AS pid FROM log_rows
    WHERE game = 2 AND event = 'clientLogIn' AND data_name = 'clientId' AND data_value IS NOT NULL
    UNION ALL SELECT session, a FROM final_edges UNION ALL SELECT session, b FROM final_edges)
),
ends AS (SELECT session, a AS pid FROM final_edges UNION ALL SELECT session, b FROM final_edges)
SELECT v.session, v.pid, (SELECT count(*) FROM ends e WHERE e.session = v.session AND e.pid = v.pid) AS degree
FROM verts v
"""

NETWORK_SUMMARY_SQL = "WITH RECURSIVE " + FINAL_EDGES + r""",
verts AS (
  SELECT DISTINCT session, pid FROM (
    SELECT session, data_value AS pid FROM log_rows
    WHERE game = 2 AND event = 'clientLogIn' AND data_name = 'clientId' AND data_value IS NOT NULL
    UNION ALL SELECT session, a FROM final_edges UNION ALL SELECT session, b FROM final_edges)
),
ends AS (SELECT session, a AS u, b AS v FROM final_edges UNION ALL SELECT session, b, a FROM final_edges),
deg AS (
  SELECT v.session, v.pid, (SELECT count(*) FROM ends e WHERE e.session = v.session AND e.u = v.pid) AS k FROM verts v
),
counts AS (SELECT session, count(*) AS n, sum(k) / 2 AS m, sum(k * (k - 1) / 2) AS triples FROM deg GROUP BY session),
tri AS (
  SELECT x.session, count(*) AS t FROM final_edges x
  JOIN final_edges y ON y.session = x.session AND y.a = x.b
  JOIN final_edges z ON z.session = x.session AND z.a = x.a AND z.b = y.b
  GROUP BY x.session
),
walk(session, src, dst, d) AS (
  SELECT DISTINCT session, u, u, 0 FROM ends
  UNION
  SELECT w.session, w.src, e.v, w.d + 1 FROM walk w
  JOIN ends e ON e.session = w.session AND e.u = w.dst
  JOIN counts c ON c.session = w.session
  WHERE w.d + 1 < c.n
),
dist AS (SELECT session, src, dst, min(d) AS d FROM walk GROUP BY 1, 2, 3),
dia AS (SELECT session, max(d) AS diameter FROM dist GROUP BY session),
kk AS (
  SELECT e.session, du.k::DOUBLE AS x, dv.k::DOUBLE AS y FROM ends e
  JOIN deg du ON du.session = e.session AND du.pid = e.u JOIN deg dv ON dv.session = e.session AND dv.pid = e.v
),
asr AS (
  SELECT session, count(*) AS c, sum(x) AS sx, sum(y) AS sy, sum(x * y) AS sxy, sum(x * x) AS sxx, sum(y * y) AS syy
  FROM kk GROUP BY session
)
SELECT s.session, coalesce(c.n, 0) AS n, CAST(coalesce(c.m, 0) AS BIGINT) AS m,
       CASE WHEN c.n >= 2 THEN 2.0 * c.m / (c.n * (c.n - 1)) END AS density,
       CASE WHEN c.m > 0 THEN 1.0 END AS reciprocity,
       CASE WHEN c.triples > 0 THEN 3.0 * coalesce(t.t, 0) / c.triples END AS transitivity,
       CAST(CASE WHEN coalesce(c.m, 0) = 0 THEN 0 ELSE d.diameter END AS INTEGER) AS diameter,
       CASE WHEN a.sxx - a.sx * a.sx / a.c > 1e-9 * a.sxx AND a.syy - a.sy * a.sy / a.c > 1e-9 * a.sxx
            THEN (a.sxy - a.sx * a.sy / a.c) / sqrt((a.sxx - a.sx * a.sx / a.c) * (a.syy - a.sy * a.sy / a.c)) END AS assortativity
FROM (SELECT DISTINCT session FROM log_rows WHERE game = 2) s
LEFT JOIN counts c USING (session) LEFT JOIN tri t USING (session) LEFT JOIN dia d USING (session) LEFT JOIN asr a USING (session)
"""
