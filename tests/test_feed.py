"""Small made-up behaviour feeds with landing copies, retries and refused records."""

from __future__ import annotations

import random
from datetime import UTC, datetime

import pytest

from eventlens.plans import customers, feed
from eventlens.sources.tables import BEHAVIOR_FEED_SCHEMA

START = 1_700_000_000


def record(offset, value, arrived_s=0):
    return offset, 0, None, value, datetime.fromtimestamp(START + arrived_s, UTC)


def event(offset, ts_s, behavior="pv"):
    """An event that arrives in order of its offset."""
    return record(offset, f"1,2,3,{behavior},{START + ts_s}", offset)


RECORDS = [
    event(1, 10), event(2, 10), event(3, 7), event(4, 8), event(5, 20, "buy"), event(6, 10),
    record(7, None), record(8, None), record(9, ""), record(10, "1,2,x,pv,5"), record(11, "1,2,3,,5"),
]


def summary(spark, folder, rows):
    spark.createDataFrame(rows, BEHAVIOR_FEED_SCHEMA).write.parquet(f"{folder}/behavior_feed.parquet")
    return feed.feed_validation_summary(spark, str(folder))


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_summary_counts_copies_only_as_rows(spark, tmp_path, copies):
    found = summary(spark, tmp_path, RECORDS * (1 + copies)).collect()
    assert {r.metric: r.n for r in found} == {
        "rows": 11 * (1 + copies), "records": 11, "landing_copies": 11 * copies, "accepted": 7, "rejected_null": 2,
        "rejected_too_few_fields": 1, "rejected_bad_number": 1, "repeated_values": 2, "views": 5, "late": 2,
    }


def test_summary_of_an_empty_feed(spark, tmp_path):
    found = summary(spark, tmp_path, []).collect()
    assert len(found) == 10 and {r.n for r in found} == {0}


def test_summary_moves_values_without_record_keys(spark, tmp_path):
    plan = summary(spark, tmp_path, RECORDS)._jdf.queryExecution().executedPlan().toString()
    assert "first(value" not in plan and plan.count("FileScan") == 3


@pytest.mark.parametrize("delay_s, late", [(3, [3]), (2, [3, 4]), (0, [2, 3, 4, 6])])
def test_copies_make_no_record_late(spark, delay_s, late):
    rows = spark.createDataFrame([*RECORDS[:4], event(5, 20), event(6, 20)] * 2, BEHAVIOR_FEED_SCHEMA)
    assert sorted(r.offset for r in feed.late_records(rows, delay_s).collect()) == late


def test_copies_are_dropped_from_late_records_only(spark):
    plan = feed.late_records(spark.createDataFrame(RECORDS, BEHAVIOR_FEED_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(partition" in plan


def test_journeys_follow_the_order_of_events(spark, tmp_path):
    """Made-up events of few users and items over some hours, a third of them landed twice."""
    draw = random.Random(7)
    events = [
        (START + draw.randrange(20_000) // 60 * 60, draw.randrange(3), offset, draw.randrange(2), draw.randrange(2), draw.choice(["pv", "pv", "cart", "fav", "buy", "other"]))
        for offset in range(300)
    ]
    rows = [(offset, 0, None, f"{user},{item},3,{kind},{ts}", datetime.fromtimestamp(START + late, UTC)) for ts, late, offset, user, item, kind in events]
    spark.createDataFrame(rows + rows[::3], BEHAVIOR_FEED_SCHEMA).write.parquet(f"{tmp_path}/behavior_feed.parquet")
    expected, since = [], {}
    for ts, _, offset, user, item, kind in sorted(events):
        journey = since.setdefault((user, item), [])
        if kind == "buy":
            kinds = [k for k, _ in journey]
            first_view = next((at for k, at in journey if k == "pv"), None)
            expected.append((0, offset, user, item, ts, first_view, *map(kinds.count, ("pv", "cart", "fav"))))
            journey.clear()
        else:
            journey.append((kind, ts))
    found = customers.purchase_journeys(spark, str(tmp_path))
    # One shuffle by hour, one for what the hours leave over.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected
