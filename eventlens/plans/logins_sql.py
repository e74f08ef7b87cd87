"""Expected results of the login jobs stated in SQL (DuckDB dialect), over ``login_lines`` as a view."""

LOGIN_CTES = r"""
split AS (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM login_lines),
judged AS (
  SELECT line_id, line, received_at,
    CASE WHEN len(f) < 4 THEN 'too_few_fields'
         WHEN NOT (coalesce(regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false)
               AND coalesce(regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL, false))
           THEN 'bad_number' END AS reason,
    TRY_CAST(f[1] AS BIGINT) AS user_id, f[2] AS ip, f[3] AS status, TRY_CAST(f[4] AS BIGINT) AS ts_s
  FROM split),
logins AS (SELECT * FROM judged WHERE reason IS NULL),
fails AS (SELECT * FROM logins WHERE status = 'fail'),
triples AS (
  SELECT user_id, line_id AS line_id1, ts_s AS t1,
         lead(line_id) OVER w AS line_id2, lead(ts_s) OVER w AS t2,
         lead(line_id, 2) OVER w AS line_id3, lead(ts_s, 2) OVER w AS t3
  FROM fails WINDOW w AS (PARTITION BY user_id ORDER BY ts_s, line_id) QUALIFY line_id3 IS NOT NULL),
bursts AS (SELECT * FROM triples WHERE t3 - t1 < 3),
alerts AS (
  SELECT line_id1 AS first_line_id, line_id2 AS line_id, user_id, t2 AS ts_s FROM bursts
  UNION ALL SELECT line_id1, line_id3, user_id, t3 FROM bursts),
marked AS (
  SELECT *, max(ts_s) OVER (ORDER BY received_at, line_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark_s
  FROM logins)
"""


def with_logins(select: str) -> str:
    return "WITH " + LOGIN_CTES + select


INGEST_LOGINS = with_logins("SELECT line_id, user_id, ip, status, ts_s FROM logins")

LOGIN_REJECTS = with_logins("SELECT line_id, line, reason FROM judged WHERE reason IS NOT NULL")

FILTER_FAILED_LOGINS = with_logins("SELECT line_id, user_id, ip, status, ts_s FROM fails")

LOGIN_FAIL_SEQUENCES = with_logins("SELECT * FROM triples")

LOGIN_FAIL_BURSTS = with_logins("SELECT * FROM bursts")

LOGIN_FAIL_ALERTS = with_logins(
    "SELECT first_line_id, line_id, user_id, ts_s, concat(user_id, '有风险 时间戳：', ts_s) AS message FROM alerts")

LOGIN_LATE_LINES = with_logins(
    "SELECT line_id, user_id, status, ts_s, watermark_s FROM marked WHERE ts_s <= watermark_s")

IP_FAIL_BURSTS = with_logins(r"""
SELECT ip, line_id1, t1, line_id3, t3,
       CAST(CASE WHEN u1 = u2 AND u2 = u3 THEN 1 WHEN u1 = u2 OR u2 = u3 OR u1 = u3 THEN 2 ELSE 3 END AS INTEGER) AS users
FROM (
  SELECT ip, line_id AS line_id1, ts_s AS t1, user_id AS u1, lead(user_id) OVER w AS u2,
         lead(line_id, 2) OVER w AS line_id3, lead(ts_s, 2) OVER w AS t3, lead(user_id, 2) OVER w AS u3
  FROM fails WINDOW w AS (PARTITION BY ip ORDER BY ts_s, line_id))
WHERE line_id3 IS NOT NULL AND t3 - t1 < 3
""")

BURST_THEN_SUCCESS = with_logins(r"""
SELECT b.user_id, b.line_id1, b.t3,
       arg_min(s.line_id, (s.ts_s, s.line_id)) AS success_line_id, min(s.ts_s) AS success_ts
FROM bursts b JOIN logins s ON s.user_id = b.user_id AND s.status = 'success'
                           AND s.ts_s BETWEEN b.t3 AND b.t3 + 60
GROUP BY b.user_id, b.line_id1, b.t3
""")

DAILY_LOGIN_FAILURES = with_logins(r"""
SELECT l.user_id, l.day, l.logins, l.failures, coalesce(a.alerts, 0) AS alerts
FROM (SELECT user_id, CAST(to_timestamp(ts_s) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS logins,
             count(*) FILTER (WHERE status = 'fail') AS failures FROM logins GROUP BY 1, 2) l
LEFT JOIN (SELECT user_id, CAST(to_timestamp(ts_s) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS alerts
           FROM alerts GROUP BY 1, 2) a USING (user_id, day)
""")

TOP_ALERTED_USERS = with_logins(r"""
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, user_id) AS INTEGER) AS rnk, user_id, alerts, bursts
FROM (SELECT a.user_id, a.alerts, b.bursts
      FROM (SELECT user_id, count(*) AS alerts FROM alerts GROUP BY 1) a
      JOIN (SELECT user_id, count(*) AS bursts FROM bursts GROUP BY 1) b USING (user_id))
QUALIFY rnk <= 10
""")

# Streaming form: late lines are dropped before the pattern runs.
STREAM_CTES = r""",
kept AS (SELECT * FROM marked WHERE watermark_s IS NULL OR ts_s > watermark_s),
kept_triples AS (
  SELECT user_id, line_id AS line_id1, ts_s AS t1,
         lead(line_id) OVER w AS line_id2, lead(ts_s) OVER w AS t2,
         lead(line_id, 2) OVER w AS line_id3, lead(ts_s, 2) OVER w AS t3
  FROM kept WHERE status = 'fail'
  WINDOW w AS (PARTITION BY user_id ORDER BY ts_s, line_id) QUALIFY line_id3 IS NOT NULL)
"""

LOGIN_FAIL_ALERT_STREAM = "WITH " + LOGIN_CTES + STREAM_CTES + r"""
SELECT line_id1 AS first_line_id, line_id2 AS line_id, user_id, t2 AS ts_s,
       concat(user_id, '有风险 时间戳：', t2) AS message FROM kept_triples WHERE t3 - t1 < 3
UNION ALL
SELECT line_id1, line_id3, user_id, t3, concat(user_id, '有风险 时间戳：', t3) FROM kept_triples WHERE t3 - t1 < 3
"""
