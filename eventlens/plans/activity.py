"""Cross-source activity: daily active users in the behaviour feed and the login log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import is_usual_time, utc_day
from eventlens.plans.feed import accepted_events
from eventlens.plans.logins import accepted_logins
from eventlens.sources.tables import read_table


def daily_active_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per UTC day in the feed and in the login log.

    Each source is reduced to one HyperLogLog++ estimate per day (partial sketches on the
    map side); the two per-day tables are then joined on the day.
    """
    usual = is_usual_time(F.col("ts_s"))
    feed = accepted_events(read_table(spark, data_dir, "behavior_feed")).where(usual).groupBy(
        utc_day(F.col("ts_s")).alias("day")
    ).agg(F.approx_count_distinct("user_id", rsd).alias("feed_users_est"))
    logins = accepted_logins(read_table(spark, data_dir, "login_lines")).where(usual).groupBy(
        utc_day(F.col("ts_s")).alias("day")
    ).agg(F.approx_count_distinct("user_id", rsd).alias("login_users_est"))
    return feed.join(logins, "day", "full_outer").select(
        "day",
        F.coalesce("feed_users_est", F.lit(0)).cast("bigint").alias("feed_users_est"),
        F.coalesce("login_users_est", F.lit(0)).cast("bigint").alias("login_users_est"),
    )
