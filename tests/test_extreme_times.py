"""Any 64-bit number parses as a time.  One that lies beyond every calendar must not stop a job or
change what it says about other records."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from eventlens.plans import accounts, activity, customers, feed, hot_items, logins
from eventlens.sources.tables import BEHAVIOR_FEED_SCHEMA, LOGIN_LINES_SCHEMA

START = 1_700_000_000
EXTREME = [2**63 - 1, 2**63 - 2, -(2**63), 9 * 10**15, -9 * 10**15]

JOBS = [
    accounts.takeover_cases, activity.daily_active_users_approx, customers.daily_retention,
    customers.next_item_recommendations, feed.arrival_lag_quantiles_approx, feed.late_events,
    hot_items.hot_items_by_distinct_users, hot_items.hot_items_rank_changes, hot_items.hot_items_topn,
    hot_items.item_hourly_funnel, hot_items.item_window_distinct_users_approx, hot_items.top_viewers_per_window,
    hot_items.window_active_users, logins.burst_then_success, logins.daily_login_failures, logins.login_late_lines,
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The same made-up logs twice; the second also has records with extreme times."""
    arrival = lambda i: datetime(2023, 11, 14, 22, 13, 20) + timedelta(seconds=i)
    events = [(i, 0, None, f"{i % 3},{i % 4},1,{'buy' if i % 5 == 4 else 'pv'},{START + i * 7 % 50}", arrival(i)) for i in range(60)]
    lines = [(i, "edge-a", arrival(i), f"{i % 2},1.1.1.1,{'success' if i % 9 == 8 else 'fail'},{START + i // 3 - 5 * (i == 40)}") for i in range(60)]
    odd_events = [(100 + i, 0, None, f"9,9,1,{b},{t}", arrival(0)) for i, (t, b) in enumerate((t, b) for t in EXTREME for b in ("pv", "buy"))]
    odd_lines = [(100 + i, "edge-a", arrival(0), f"9,9.9.9.9,fail,{t}") for i, t in enumerate(EXTREME)]
    found = []
    for more_events, more_lines in (([], []), (odd_events, odd_lines)):
        folder = str(tmp_path_factory.mktemp("logs"))
        spark.createDataFrame(events + more_events, BEHAVIOR_FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/behavior_feed.parquet")
        spark.createDataFrame(lines + more_lines, LOGIN_LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/login_lines.parquet")
        found.append(folder)
    return found


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_extreme_times_change_nothing_else(spark, folders, job):
    usual, extreme = (sorted(map(repr, job(spark, folder).collect())) for folder in folders)
    assert usual == extreme and usual


def test_extreme_times_are_kept_where_no_calendar_is_needed(spark, folders):
    events = customers.user_sessions(spark, folders[1]).where("user_id = 9").collect()
    assert sorted((r.start_s, r.end_s, r.events) for r in events) == [
        (-(2**63), -(2**63), 2), (-9 * 10**15, -9 * 10**15, 2), (9 * 10**15, 9 * 10**15, 2), (2**63 - 2, 2**63 - 1, 4)
    ]
    assert customers.purchase_journeys(spark, folders[1]).where("user_id = 9").count() == len(EXTREME)
    faults = feed.feed_clock_faults(spark, folders[1]).where("reason = 'no_window'").collect()
    assert len(faults) == 2 * len(EXTREME) and not any(r.made_late for r in faults)
