"""User profiles in the wide-column store, kept up to date from the behaviour and login logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.cells import CELL, PUT, as_stored, judge, visible_versions
from eventlens.plans.cells import USER_PROFILE, apply_write_log
from eventlens.plans.feed import accepted_events
from eventlens.plans.logins import login_fail_alerts
from eventlens.session import new_run_dir
from eventlens.sources.cellstore import CellStore
from eventlens.sources.tables import read_table

# Later than any write of the log, so that a profile wins over an equal version; each refresh
# counts on from the one before.
AFTER_LOG = 2**62
# Times from which a version in milliseconds can be made.
MOST_SECONDS = (2**63 - 1) // 1000


def profile_cells(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Puts with each user's latest behaviour and item, and number of login-risk alerts."""
    fits = F.col("ts_s").between(-MOST_SECONDS, MOST_SECONDS)
    order = ["ts_s", "received_at", "offset", "partition"]
    latest = events.where(fits).groupBy("user_id").agg(F.max(F.struct(*order, "behavior", "item_id")).alias("last"))
    cell = lambda family, qualifier, value: F.struct(
        F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"), value.cast("string").alias("value")
    )
    history = latest.select(
        "user_id", F.col("last.ts_s").alias("ts_s"),
        F.inline(F.array(cell("History", "type", F.col("last.behavior")), cell("History", "item", F.col("last.item_id")))),
    )
    risk = alerts.where(fits).groupBy("user_id").agg(F.max("ts_s").alias("ts_s"), F.count("*").alias("n")).select(
        "user_id", "ts_s", F.inline(F.array(cell("Score", "risk", F.col("n"))))
    )
    return history.unionByName(risk).select(
        F.lit(USER_PROFILE).alias("table_name"), F.lit(PUT).alias("op"), F.col("user_id").cast("string").alias("row_key"),
        "family", "qualifier", "value", (F.col("ts_s") * 1000).alias("v"), F.lit(AFTER_LOG).alias("mutation_id"),
    )


def refresh(store: CellStore, puts: DataFrame) -> DataFrame:
    """Write ``puts`` over those of earlier refreshes, and scan the profiles.

    ``refreshed`` tells whether a value comes from this refresh.  Row deletes go on hiding
    versions up to theirs, and a higher version in the store stays.
    """
    last = store.stored().where(F.col("seq") >= AFTER_LOG).agg(F.max("seq")).first()[0]
    this = AFTER_LOG if last is None else last + 1
    judged = judge(puts.withColumn("mutation_id", F.lit(this)), store.catalog())
    store.write(as_stored(judged.where(F.col("reason").isNull())))
    profiles = visible_versions(store.stored().where(F.col("table_name") == USER_PROFILE))
    top = profiles.groupBy(*CELL).agg(F.max(F.struct("version", "seq", "value")).alias("top"))
    return top.select(
        "row_key", "family", "qualifier", "top.value", "top.version", (F.col("top.seq") == this).alias("refreshed")
    )


def user_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the write log to a new store, then refresh its user profiles from both logs."""
    store = apply_write_log(spark, data_dir, new_run_dir(spark, "user_profiles"))
    events = accepted_events(read_table(spark, data_dir, "behavior_feed"), ["received_at"])
    return refresh(store, profile_cells(events, login_fail_alerts(spark, data_dir)))
