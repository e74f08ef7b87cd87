"""Every batch job against the SQL statement of its result, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from eventlens.plans import (
    accounts,
    accounts_sql,
    customers,
    customers_sql,
    feed,
    feed_sql,
    hot_items,
    hot_items_sql,
    lines,
    lines_sql,
    logins,
    logins_sql,
)
from eventlens.streaming import feed as stream_feed
from eventlens.streaming import hot_items as stream_hot_items
from tests.compare import assert_same, duck

CASES = {
    "ingest_behaviors": (feed.ingest_behaviors, feed_sql.INGEST_BEHAVIORS),
    "behavior_rejects": (feed.behavior_rejects, feed_sql.BEHAVIOR_REJECTS),
    "filter_pageviews": (feed.filter_pageviews, feed_sql.FILTER_PAGEVIEWS),
    "event_time": (feed.event_time, feed_sql.EVENT_TIME),
    "kafka_record_decode": (feed.kafka_record_decode, feed_sql.KAFKA_RECORD_DECODE),
    "late_events": (feed.late_events, feed_sql.LATE_EVENTS),
    "feed_validation_summary": (feed.feed_validation_summary, feed_sql.FEED_VALIDATION_SUMMARY),
    "partition_arrival_stats": (feed.partition_arrival_stats, feed_sql.PARTITION_ARRIVAL_STATS),
    "feed_clock_faults": (feed.feed_clock_faults, feed_sql.FEED_CLOCK_FAULTS),
    "behavior_feed_landing": (stream_feed.behavior_feed_landing, feed_sql.BEHAVIOR_FEED_LANDING),
    "hot_items_corrections": (stream_hot_items.hot_items_corrections, hot_items_sql.HOT_ITEMS_CORRECTIONS),
    "topic_read_positions": (stream_feed.topic_read_positions, feed_sql.TOPIC_READ_POSITIONS),
    "user_sessions": (customers.user_sessions, customers_sql.USER_SESSIONS),
    "purchase_journeys": (customers.purchase_journeys, customers_sql.PURCHASE_JOURNEYS),
    "favourite_outcomes": (customers.favourite_outcomes, customers_sql.FAVOURITE_OUTCOMES),
    "next_item_recommendations": (customers.next_item_recommendations, customers_sql.NEXT_ITEM_RECOMMENDATIONS),
    "daily_retention": (customers.daily_retention, customers_sql.DAILY_RETENTION),
    "attack_rings": (accounts.attack_rings, accounts_sql.ATTACK_RINGS),
    "takeover_cases": (accounts.takeover_cases, accounts_sql.TAKEOVER_CASES),
    "sliding_window_assign": (hot_items.sliding_window_assign, hot_items_sql.SLIDING_WINDOW_ASSIGN),
    "item_window_counts": (hot_items.item_window_counts, hot_items_sql.ITEM_WINDOW_COUNTS),
    "item_count_labels": (hot_items.item_count_labels, hot_items_sql.ITEM_COUNT_LABELS),
    "hot_items_topn": (hot_items.hot_items_topn, hot_items_sql.HOT_ITEMS_TOPN),
    "hot_items_report": (hot_items.hot_items_report, hot_items_sql.HOT_ITEMS_REPORT),
    "hot_categories_topn": (hot_items.hot_categories_topn, hot_items_sql.HOT_CATEGORIES_TOPN),
    "hot_items_by_distinct_users": (hot_items.hot_items_by_distinct_users, hot_items_sql.HOT_ITEMS_BY_DISTINCT_USERS),
    "top_viewers_per_window": (hot_items.top_viewers_per_window, hot_items_sql.TOP_VIEWERS_PER_WINDOW),
    "window_active_users": (hot_items.window_active_users, hot_items_sql.WINDOW_ACTIVE_USERS),
    "hot_items_rank_changes": (hot_items.hot_items_rank_changes, hot_items_sql.HOT_ITEMS_RANK_CHANGES),
    "item_hourly_funnel": (hot_items.item_hourly_funnel, hot_items_sql.ITEM_HOURLY_FUNNEL),
    "item_conversion_rates": (hot_items.item_conversion_rates, hot_items_sql.ITEM_CONVERSION_RATES),
    "top_items_overall": (hot_items.top_items_overall, hot_items_sql.TOP_ITEMS_OVERALL),
    "ingest_logins": (logins.ingest_logins, logins_sql.INGEST_LOGINS),
    "login_rejects": (logins.login_rejects, logins_sql.LOGIN_REJECTS),
    "filter_failed_logins": (logins.filter_failed_logins, logins_sql.FILTER_FAILED_LOGINS),
    "login_fail_sequences": (logins.login_fail_sequences, logins_sql.LOGIN_FAIL_SEQUENCES),
    "login_fail_bursts": (logins.login_fail_bursts, logins_sql.LOGIN_FAIL_BURSTS),
    "login_fail_alerts": (logins.login_fail_alerts, logins_sql.LOGIN_FAIL_ALERTS),
    "login_late_lines": (logins.login_late_lines, logins_sql.LOGIN_LATE_LINES),
    "ip_fail_bursts": (logins.ip_fail_bursts, logins_sql.IP_FAIL_BURSTS),
    "burst_then_success": (logins.burst_then_success, logins_sql.BURST_THEN_SUCCESS),
    "daily_login_failures": (logins.daily_login_failures, logins_sql.DAILY_LOGIN_FAILURES),
    "top_alerted_users": (logins.top_alerted_users, logins_sql.TOP_ALERTED_USERS),
    "text_scan": (lines.text_scan, lines_sql.TEXT_SCAN),
    "line_count_job": (lines.line_count_job, lines_sql.LINE_COUNT_JOB),
    "word_count": (lines.word_count, lines_sql.WORD_COUNT),
    "line_count_normalized": (lines.line_count_normalized, lines_sql.LINE_COUNT_NORMALIZED),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    n = assert_same(job(spark, sf001), con, sql)
    assert n > 0
