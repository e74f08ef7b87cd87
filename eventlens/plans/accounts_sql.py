"""Expected results of the account jobs stated in SQL (DuckDB dialect), over the tables as views."""

from eventlens.plans.feed_sql import with_feed
from eventlens.plans.logins_sql import with_logins

ATTACK_RINGS = with_logins(r""",
attacks AS (
  SELECT DISTINCT l.user_id, nullif(l.ip, '') AS ip
  FROM logins l JOIN (SELECT unnest([line_id1, line_id2, line_id3]) AS line_id FROM bursts) USING (line_id)),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM attacks a JOIN attacks b USING (ip)),
-- Reachability over distinct pairs; UNION removes what was already found.
reached AS (
  SELECT user_id, user_id AS other FROM attacks
  UNION SELECT r.user_id, l.b FROM reached r JOIN links l ON l.a = r.other),
ring AS (SELECT user_id, min(other) AS ring_id FROM reached GROUP BY user_id)
SELECT user_id, ring_id, users, ips
FROM ring JOIN (SELECT ring_id, count(DISTINCT user_id) AS users, count(DISTINCT ip) AS ips
                FROM ring JOIN attacks USING (user_id) GROUP BY ring_id) USING (ring_id)
""").replace("WITH ", "WITH RECURSIVE ", 1)

TAKEOVER_CASES = with_logins(r""",
hits AS (
  SELECT b.line_id1, arg_min(s.line_id, (s.ts_s, s.line_id)) AS success_line_id
  FROM bursts b JOIN logins s ON s.user_id = b.user_id AND s.status = 'success'
                             AND s.ts_s BETWEEN b.t3 AND b.t3 + 60
  GROUP BY b.line_id1),
cases AS (SELECT success_line_id, count(*) AS bursts FROM hits GROUP BY 1)
SELECT c.success_line_id, l.user_id, l.ts_s AS success_ts, l.ip, c.bursts, count(e.ts_s) AS events,
       count(*) FILTER (WHERE e.behavior = 'buy') AS buys, min(e.ts_s) FILTER (WHERE e.behavior = 'buy') AS first_buy_ts
FROM cases c JOIN logins l ON l.line_id = c.success_line_id
LEFT JOIN (""" + with_feed("SELECT user_id, ts_s, behavior FROM accepted") + """) e ON e.user_id = l.user_id AND e.ts_s >= l.ts_s AND e.ts_s < l.ts_s + 86400
GROUP BY ALL
""")
