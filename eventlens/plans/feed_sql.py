"""Expected results of the feed jobs stated in SQL (DuckDB dialect), over the tables as views.

Each constant states in plain SQL what the Spark job of the same name returns; the tests
run both and compare.  ``FEED_CTES`` holds the shared steps: one row per record, the
strict parse and the arrival-order watermark.
"""

FEED_CTES = r"""
records AS (SELECT DISTINCT * FROM behavior_feed),
split AS (
  SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM records),
judged AS (
  SELECT "partition", "offset", key, value, received_at,
    CASE WHEN value IS NULL THEN 'null'
         WHEN len(f) < 5 THEN 'too_few_fields'
         WHEN NOT (coalesce(regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false)
               AND coalesce(regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL, false)
               AND coalesce(regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL, false)
               AND coalesce(regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL, false))
           THEN 'bad_number' END AS reason,
    TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
    TRY_CAST(f[3] AS BIGINT) AS category_id, f[4] AS behavior, TRY_CAST(f[5] AS BIGINT) AS ts_s
  FROM split),
accepted AS (SELECT * FROM judged WHERE reason IS NULL),
views AS (SELECT * FROM accepted WHERE behavior = 'pv'),
marked AS (
  SELECT *, max(ts_s) OVER (ORDER BY received_at, "offset", "partition"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS watermark_s
  FROM accepted),
late AS (SELECT * FROM marked WHERE ts_s <= watermark_s)
"""


def with_feed(select: str) -> str:
    return "WITH " + FEED_CTES + select


INGEST_BEHAVIORS = with_feed(
    'SELECT "offset", "partition", user_id, item_id, category_id, behavior, ts_s FROM accepted')

BEHAVIOR_REJECTS = with_feed(
    'SELECT "partition", "offset", value, reason FROM judged WHERE reason IS NOT NULL')

FILTER_PAGEVIEWS = with_feed(
    'SELECT "offset", "partition", user_id, item_id, category_id, behavior, ts_s FROM views')

EVENT_TIME = with_feed(
    'SELECT "partition", "offset", ts_s, to_timestamp(ts_s) AS event_time, ts_s * 1000 AS event_ms FROM accepted')

KAFKA_RECORD_DECODE = with_feed(
    'SELECT "partition", "offset", key, value, received_at FROM records')

LATE_EVENTS = with_feed(
    'SELECT "partition", "offset", behavior, ts_s, watermark_s FROM late')

FEED_VALIDATION_SUMMARY = with_feed(r"""
SELECT 'rows' AS metric, (SELECT count(*) FROM behavior_feed) AS n
UNION ALL SELECT 'records', count(*) FROM records
UNION ALL SELECT 'landing_copies', (SELECT count(*) FROM behavior_feed) - (SELECT count(*) FROM records)
UNION ALL SELECT 'accepted', count(*) FROM accepted
UNION ALL SELECT 'rejected_null', count(*) FROM judged WHERE reason = 'null'
UNION ALL SELECT 'rejected_too_few_fields', count(*) FROM judged WHERE reason = 'too_few_fields'
UNION ALL SELECT 'rejected_bad_number', count(*) FROM judged WHERE reason = 'bad_number'
UNION ALL SELECT 'repeated_values', count(*) FROM (
  SELECT row_number() OVER (PARTITION BY value ORDER BY received_at, "offset") AS k FROM accepted) WHERE k > 1
UNION ALL SELECT 'late', count(*) FROM late
UNION ALL SELECT 'views', count(*) FROM views
""")

PARTITION_ARRIVAL_STATS = with_feed(r"""
SELECT j."partition", count(*) AS records, count(reason) AS rejected,
       coalesce(max(l.n), 0) AS late, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       max(floor((epoch_us(received_at) - ts_s * 1000000) / 1000000)) FILTER (WHERE reason IS NULL) AS max_lag_s,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM judged j LEFT JOIN (SELECT "partition", count(*) AS n FROM late GROUP BY 1) l USING ("partition")
GROUP BY j."partition"
""")

BEHAVIOR_FEED_LANDING = with_feed(
    'SELECT "partition", "offset", received_at, user_id, item_id, category_id, behavior, ts_s FROM accepted')

HEAVY_HITTER_ITEMS = with_feed(
    "SELECT item_id, count(*) AS views_est FROM views GROUP BY item_id "
    "HAVING count(*) >= 0.01 * (SELECT count(*) FROM views)")

FEED_CLOCK_FAULTS = with_feed(r""",
setters AS (
  SELECT arg_min({'p': s."partition", 'o': s."offset"}, (-s.ts_s, s.received_at, s."offset", s."partition")) AS setter
  FROM late l JOIN accepted s ON s.ts_s = l.watermark_s + 3
       AND (s.received_at, s."offset", s."partition") < (l.received_at, l."offset", l."partition")
  GROUP BY l."partition", l."offset")
SELECT "partition", "offset", behavior, ts_s, received_at, 'ahead' AS reason, coalesce(n, 0) AS made_late
FROM accepted LEFT JOIN (SELECT setter.p AS "partition", setter.o AS "offset", count(*) AS n FROM setters GROUP BY ALL)
     USING ("partition", "offset")
WHERE ts_s > floor(epoch(received_at)) + 3
""")

TOPIC_READ_POSITIONS = """
SELECT "partition", max("offset") + 1 AS next_offset, count(DISTINCT "offset") AS records
FROM behavior_feed GROUP BY "partition"
"""
