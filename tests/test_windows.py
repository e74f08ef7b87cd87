"""Counts per sliding window."""

import random
from datetime import UTC, datetime

from pyspark.sql import functions as F

from eventlens.operators.windows import assign_windows, windowed_counts
from eventlens.plans import hot_items
from eventlens.sources.tables import BEHAVIOR_FEED_SCHEMA


def test_counts_equal_those_of_each_record_in_each_window(spark):
    draw = random.Random(3)
    rows = [(draw.choice([None, 1, 2, 3]), draw.choice([-7200, 0, 5000, 90_000]) + draw.randrange(4000)) for _ in range(300)]
    records = spark.createDataFrame([*rows, (4, 2**62), (4, None)], "item_id long, ts_s long")
    plain = assign_windows(records).groupBy((F.col("window_end_s") * 1000).alias("window_end_ms"), "item_id").count()
    assert sorted(windowed_counts(records, ["item_id"]).collect(), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_windows_fan_out_behind_the_shuffles(spark):
    records = spark.range(10).select(F.col("id").alias("item_id"), F.col("id").alias("ts_s"))
    plan = windowed_counts(records, ["item_id"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")


def test_top_viewers_are_those_of_all_views_in_each_window(spark, tmp_path):
    """Made-up views, a quarter of them by one user and some landed twice."""
    draw = random.Random(5)
    views = [(i, i % 3, draw.choice([1, *range(1, 5)]), draw.randrange(6), 1_700_000_000 + draw.choice([0, 3000, 90_000]) + draw.randrange(4000)) for i in range(400)]
    landed = [(o, p, None, f"{user},{item},1,pv,{ts}", datetime.fromtimestamp(ts, UTC)) for o, p, user, item, ts in views]
    spark.createDataFrame(landed + landed[::7], BEHAVIOR_FEED_SCHEMA).write.parquet(f"{tmp_path}/behavior_feed.parquet")
    seen = {}
    for _, _, user, item, ts in views:
        for end in range(ts - ts % 300 + 300, ts - ts % 300 + 3900, 300):
            seen.setdefault(end, {}).setdefault(user, []).append(item)
    expected = [
        (end * 1000, rank, user, len(items), len(set(items))) for end, users in seen.items()
        for rank, (user, items) in enumerate(sorted(users.items(), key=lambda u: (-len(u[1]), u[0]))[:3], 1)
    ]
    found = hot_items.top_viewers_per_window(spark, str(tmp_path))
    # The shuffle that brings copies together also serves the counts, and the last one by user the running sums.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 5
    assert sorted(map(tuple, found.collect())) == sorted(expected)
