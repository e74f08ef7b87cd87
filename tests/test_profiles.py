"""Refreshing user profiles: which value wins, and that a second refresh changes nothing."""

from __future__ import annotations

from datetime import datetime

from eventlens.operators.cells import STORED_COLUMNS
from eventlens.plans import profiles
from eventlens.session import new_run_dir
from eventlens.sources.cellstore import STORED_SCHEMA, CellStore

EVENTS = "user_id bigint, item_id bigint, behavior string, ts_s bigint, received_at timestamp, offset bigint, partition int"


def test_latest_behaviour_and_alerts(spark):
    at = datetime(2024, 1, 1)
    events = spark.createDataFrame(
        [(1, 10, "pv", 5, at, 1, 0), (1, 11, "buy", 5, at, 2, 0), (1, 12, "pv", 4, at, 3, 0), (2, 13, "", 2**63 - 1, at, 4, 0)], EVENTS
    )
    alerts = spark.createDataFrame([(3, 7), (3, 9), (2, 2**62)], "user_id bigint, ts_s bigint")
    found = profiles.profile_cells(events, alerts).select("row_key", "family", "qualifier", "value", "v").collect()
    assert sorted(map(tuple, found)) == [
        ("1", "History", "item", "11", 5000), ("1", "History", "type", "buy", 5000), ("3", "Score", "risk", "2", 9000)
    ]


def test_refresh_keeps_the_rules_of_the_store(spark):
    store = CellStore(spark, new_run_dir(spark, "profiles_test"))
    store.write_catalog(spark.createDataFrame(
        [("user_profile", "History", 1), ("user_profile", "Location", 1)], "table_name string, family string, max_versions int"
    ))
    put = lambda row, family, qualifier, version, value, seq: ("user_profile", row, family, qualifier, version, value, "put", seq)
    log = [
        put("1", "History", "type", 5000, "equal version", 1), put("2", "History", "type", 9000, "newer", 2),
        put("1", "Location", "city", 1, "untouched", 3), ("user_profile", "3", None, None, 5000, None, "delete_row", 4),
    ]
    store.write(spark.createDataFrame(log, STORED_SCHEMA).select(*STORED_COLUMNS))
    events = spark.createDataFrame([(u, 10, "pv", 5, datetime(2024, 1, 1), u, 0) for u in (1, 2, 3)], EVENTS)
    alerts = spark.createDataFrame([(1, 5)], "user_id bigint, ts_s bigint")
    want = [
        ("1", "History", "item", "10", 5000, True), ("1", "History", "type", "pv", 5000, True),
        ("1", "Location", "city", "untouched", 1, False),
        ("2", "History", "item", "10", 5000, True), ("2", "History", "type", "newer", 9000, False),
    ]
    for _ in range(2):
        assert sorted(map(tuple, profiles.refresh(store, profiles.profile_cells(events, alerts)).collect())) == want


def test_refresh_over_the_logs(spark, sf0001):
    found = profiles.user_profile_refresh(spark, sf0001)
    counts = found.groupBy("refreshed").count().collect()
    assert len(counts) == 2 and found.select("row_key", "family", "qualifier").distinct().count() == found.count()
