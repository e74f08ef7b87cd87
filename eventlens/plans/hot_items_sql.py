"""Expected results of the hot-items jobs stated in SQL (DuckDB dialect); see ``feed_sql`` for the shared steps."""

from eventlens.plans.feed_sql import FEED_CTES

WINDOW_CTES = FEED_CTES + r""",
assigned AS (
  SELECT "partition", "offset", user_id, item_id, category_id, ts_s,
         (CAST(floor(ts_s / 300) AS BIGINT) + k) * 300 AS e
  FROM views, range(1, 13) r(k)),
item_counts AS (
  SELECT e * 1000 AS window_end_ms, item_id, count(*) AS cnt FROM assigned GROUP BY e, item_id),
hot AS (
  SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS rnk,
         item_id, cnt
  FROM item_counts QUALIFY rnk <= 5)
"""


def with_windows(select: str) -> str:
    return "WITH " + WINDOW_CTES + select


SLIDING_WINDOW_ASSIGN = with_windows(
    'SELECT "partition", "offset", item_id, ts_s, (e - 3600) * 1000 AS window_start_ms, e * 1000 AS window_end_ms '
    'FROM assigned')

ITEM_WINDOW_COUNTS = with_windows("SELECT window_end_ms, item_id, cnt FROM item_counts")

ITEM_COUNT_LABELS = with_windows(
    "SELECT window_end_ms, item_id, concat('编号：', item_id, ' 次数：', cnt) AS label FROM item_counts")

HOT_ITEMS_TOPN = with_windows("SELECT window_end_ms, rnk, item_id, cnt FROM hot")

REPORT_SELECT = r"""
SELECT window_end_ms, concat(
  '======', strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S'), '.0======', chr(10),
  string_agg(concat('商品编号：', item_id, chr(10), '点击量：', cnt, chr(10)), '' ORDER BY rnk)) AS report
FROM {ranked} GROUP BY window_end_ms
"""

HOT_ITEMS_REPORT = with_windows(REPORT_SELECT.format(ranked="hot"))

HOT_CATEGORIES_TOPN = with_windows(r"""
SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, category_id) AS rnk,
       category_id, cnt
FROM (SELECT e * 1000 AS window_end_ms, category_id, count(*) AS cnt FROM assigned GROUP BY e, category_id)
QUALIFY rnk <= 5
""")

HOT_ITEMS_BY_DISTINCT_USERS = with_windows(r"""
SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY users DESC, views DESC, item_id) AS rnk,
       item_id, users, views
FROM (SELECT e * 1000 AS window_end_ms, item_id, count(DISTINCT user_id) AS users, count(*) AS views
      FROM assigned GROUP BY e, item_id)
QUALIFY rnk <= 5
""")

TOP_VIEWERS_PER_WINDOW = with_windows(r"""
SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, user_id) AS rnk,
       user_id, views, items
FROM (SELECT e * 1000 AS window_end_ms, user_id, count(*) AS views, count(DISTINCT item_id) AS items
      FROM assigned GROUP BY e, user_id)
QUALIFY rnk <= 3
""")

WINDOW_ACTIVE_USERS = with_windows(r"""
SELECT e * 1000 AS window_end_ms, count(*) AS views, count(DISTINCT user_id) AS users,
       count(DISTINCT item_id) AS items
FROM assigned GROUP BY e
""")

HOT_ITEMS_RANK_CHANGES = with_windows(r"""
SELECT coalesce(c.window_end_ms, p.window_end_ms + 300000) AS window_end_ms,
       coalesce(c.item_id, p.item_id) AS item_id,
       CASE WHEN c.item_id IS NOT NULL THEN 'enter' ELSE 'leave' END AS change,
       c.rnk
FROM hot c FULL OUTER JOIN hot p ON c.window_end_ms = p.window_end_ms + 300000 AND c.item_id = p.item_id
WHERE c.item_id IS NULL OR p.item_id IS NULL
""")

ITEM_HOURLY_FUNNEL = with_windows(r"""
SELECT item_id, to_timestamp(CAST(floor(ts_s / 3600) AS BIGINT) * 3600) AS hour_start,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy
FROM accepted WHERE behavior IN ('pv', 'cart', 'fav', 'buy')
GROUP BY 1, 2
""")

ITEM_CONVERSION_RATES = with_windows(r"""
SELECT item_id, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers,
       CAST(count(*) FILTER (WHERE behavior = 'buy') AS DOUBLE) / count(*) FILTER (WHERE behavior = 'pv') AS rate
FROM accepted GROUP BY item_id HAVING count(*) FILTER (WHERE behavior = 'pv') > 0
""")

TOP_ITEMS_OVERALL = with_windows(r"""
SELECT CAST(row_number() OVER (ORDER BY views DESC, item_id) AS INTEGER) AS rnk, item_id, views, users
FROM (SELECT item_id, count(*) AS views, count(DISTINCT user_id) AS users FROM views GROUP BY item_id)
QUALIFY rnk <= 20
""")

# Streaming forms: a view is left out of the windows that closed before it arrived.
STREAM_CTES = r""",
view_marks AS (SELECT * FROM marked WHERE behavior = 'pv'),
stream_assigned AS (
  SELECT "partition", "offset", item_id, ts_s, watermark_s,
         (CAST(floor(ts_s / 300) AS BIGINT) + k) * 300 AS e
  FROM view_marks, range(1, 13) r(k)),
stream_counts AS (
  SELECT e * 1000 AS window_end_ms, item_id, count(*) AS cnt
  FROM stream_assigned WHERE watermark_s IS NULL OR e > watermark_s GROUP BY e, item_id),
stream_hot AS (
  SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS rnk,
         item_id, cnt
  FROM stream_counts QUALIFY rnk <= 5)
"""


def with_stream(select: str) -> str:
    return "WITH " + WINDOW_CTES + STREAM_CTES + select


STREAM_ITEM_WINDOW_COUNTS = with_stream("SELECT window_end_ms, item_id, cnt FROM stream_counts")

STREAM_HOT_ITEMS_TOPN = with_stream("SELECT window_end_ms, rnk, item_id, cnt FROM stream_hot")

STREAM_CLOSED_WINDOWS = with_stream(
    "SELECT window_end_ms, item_id, cnt FROM stream_counts "
    "WHERE window_end_ms <= ((SELECT max(ts_s) FROM accepted) - 3) * 1000")

HOT_ITEMS_STREAM = with_stream(REPORT_SELECT.format(ranked="stream_hot"))

LATE_VIEW_DROPS = with_stream(r"""
SELECT "partition", "offset", item_id, ts_s, watermark_s, CAST(count(*) AS INTEGER) AS windows_dropped
FROM stream_assigned WHERE e <= watermark_s
GROUP BY "partition", "offset", item_id, ts_s, watermark_s
""")

HOT_ITEMS_CELL_SINK = with_stream(r"""
SELECT CAST(window_end_ms AS VARCHAR) AS row_key, 'Top' AS family, CAST(rnk AS VARCHAR) AS qualifier,
       CAST(item_id AS VARCHAR) AS value, window_end_ms AS version
FROM stream_hot
""")

HOT_ITEMS_CORRECTIONS = f"""
WITH new AS ({HOT_ITEMS_TOPN}), old AS ({STREAM_HOT_ITEMS_TOPN}),
views AS (SELECT window_end_ms, sum(cnt) AS n FROM ({ITEM_WINDOW_COUNTS}) GROUP BY 1),
seen AS (SELECT window_end_ms, sum(cnt) AS n FROM ({STREAM_ITEM_WINDOW_COUNTS}) GROUP BY 1),
ranks AS (
  SELECT window_end_ms, rnk, old.item_id AS old_item_id, old.cnt AS old_cnt, new.item_id AS new_item_id, new.cnt AS new_cnt
  FROM new FULL JOIN old USING (window_end_ms, rnk))
SELECT ranks.*, CAST(views.n - coalesce(seen.n, 0) AS BIGINT) AS missed_views
FROM ranks JOIN views USING (window_end_ms) LEFT JOIN seen USING (window_end_ms)
WHERE window_end_ms IN (SELECT window_end_ms FROM ranks
                        WHERE old_item_id IS DISTINCT FROM new_item_id OR old_cnt IS DISTINCT FROM new_cnt)
"""
