"""Expected results of the customer jobs stated in SQL (DuckDB dialect), over the tables as views."""

from eventlens.plans.feed_sql import with_feed

USER_SESSIONS = with_feed(r"""
SELECT user_id, min(ts_s) AS start_s, max(ts_s) AS end_s, count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs, count(*) FILTER (WHERE behavior = 'buy') AS buys,
       count(DISTINCT item_id) AS items
FROM (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts_s) AS visit
      FROM (SELECT *, CASE WHEN ts_s - lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s) <= 1800
                           THEN 0 ELSE 1 END AS starts
            FROM accepted))
GROUP BY user_id, visit
""")

PURCHASE_JOURNEYS = with_feed(r"""
SELECT arg_max("partition", place) AS "partition", arg_max("offset", place) AS "offset", user_id, item_id,
       arg_max(ts_s, place) AS ts_s, min(ts_s) FILTER (WHERE behavior = 'pv') AS first_view_ts,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs
FROM (SELECT *, row_number() OVER w AS place,
             count(*) FILTER (WHERE behavior = 'buy') OVER w
               - CASE WHEN behavior = 'buy' THEN 1 ELSE 0 END AS journey
      FROM accepted
      WINDOW w AS (PARTITION BY user_id, item_id ORDER BY ts_s, received_at, "offset", "partition"
                   ROWS UNBOUNDED PRECEDING))
GROUP BY user_id, item_id, journey
HAVING count(*) FILTER (WHERE behavior = 'buy') > 0
""")

NEXT_ITEM_RECOMMENDATIONS = with_feed(r"""
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY users DESC, steps DESC, next_item_id)
                     AS INTEGER) AS rnk, next_item_id, users, steps
FROM (SELECT item_id, next_item_id, count(DISTINCT user_id) AS users, count(*) AS steps
      FROM (SELECT user_id, item_id, ts_s, lead(item_id) OVER w AS next_item_id, lead(ts_s) OVER w AS next_ts
            FROM views
            WINDOW w AS (PARTITION BY user_id ORDER BY ts_s, received_at, "offset", "partition"))
      WHERE next_item_id <> item_id AND next_ts - ts_s <= 1800
      GROUP BY 1, 2)
QUALIFY rnk <= 5
""")

FAVOURITE_OUTCOMES = with_feed(r""",
steps AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts_s, received_at, "offset", "partition") AS n
  FROM accepted WHERE behavior IN ('fav', 'cart', 'buy')),
carts AS (
  SELECT f."partition", f."offset", f.user_id, f.item_id, f.ts_s, min(c.n) AS n, arg_min(c.ts_s, c.n) AS cart_ts
  FROM steps f LEFT JOIN steps c ON c.user_id = f.user_id AND c.item_id = f.item_id AND c.n > f.n AND c.behavior = 'cart'
  WHERE f.behavior = 'fav' GROUP BY ALL)
SELECT c."partition", c."offset", c.user_id, c.item_id, c.ts_s,
       CASE WHEN cart_ts - c.ts_s < 86400 THEN cart_ts END AS cart_ts,
       CASE WHEN arg_min(b.ts_s, b.n) - c.ts_s < 86400 THEN arg_min(b.ts_s, b.n) END AS buy_ts
FROM carts c LEFT JOIN steps b ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.n > c.n AND b.behavior = 'buy'
GROUP BY c."partition", c."offset", c.user_id, c.item_id, c.ts_s, cart_ts
""")

DAILY_RETENTION = with_feed(r""",
active AS (
  SELECT DISTINCT user_id, CAST(to_timestamp(ts_s) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM accepted WHERE ts_s BETWEEN -62135596800 AND 253402300799),
cohorts AS (SELECT user_id, min(day) AS cohort_day FROM active GROUP BY user_id)
SELECT cohort_day, day, count(*) AS users,
       (SELECT count(*) FROM cohorts c WHERE c.cohort_day = cohorts.cohort_day) AS cohort_users
FROM active JOIN cohorts USING (user_id) GROUP BY cohort_day, day
""")

ABANDONED_CART_STREAM = with_feed(r"""
SELECT "partition", "offset", user_id, item_id, category_id, ts_s
FROM (SELECT *, lead(ts_s) OVER (PARTITION BY user_id, item_id ORDER BY ts_s, received_at, "offset", "partition") AS next_ts
      FROM marked WHERE behavior IN ('cart', 'buy') AND (watermark_s IS NULL OR ts_s > watermark_s))
WHERE behavior = 'cart' AND (next_ts IS NULL OR next_ts - ts_s >= 3600)
""")
