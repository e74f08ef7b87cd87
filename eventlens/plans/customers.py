"""What customers do in the shop: visits, ways to a purchase, next items, returning users.

Popular items and busy accounts hold a large share of the feed, so nothing here gathers all
events of one user or item: timelines are cut at fixed times, and only sums of the parts meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.parsing import accepted_behaviors
from eventlens.functions.timecols import CALENDAR_SECONDS, step_number, utc_day
from eventlens.operators.dedup import drop_landing_copies
from eventlens.operators.ranking import top_n_per_group
from eventlens.operators.sequences import followed_by, with_following
from eventlens.plans.feed import VIEW, accepted_events, page_views
from eventlens.session import ensure_checkpoint_dir
from eventlens.sources.tables import read_table

BEHAVIORS = {"views": VIEW, "carts": "cart", "favs": "fav", "buys": "buy"}
VISIT_GAP_S = 1800
JOURNEY_CHUNK_S = 3600
OUTCOME_WITHIN_S = 86400


def visits(events: DataFrame, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """Each user's events (``user_id, item_id, behavior, ts_s``) as visits; more than ``gap_s``
    without any event ends one.

    Events in one slot of ``gap_s`` seconds always belong together, so they are summed up
    before a user's slots are put in order.
    """
    ensure_checkpoint_dir(events.sparkSession)
    slots = events.groupBy("user_id", step_number(F.col("ts_s"), gap_s).alias("slot"), "item_id").agg(
        F.min("ts_s").alias("start_s"), F.max("ts_s").alias("end_s"), F.count("*").alias("events"),
        *(F.count_if(F.col("behavior") == b).alias(name) for name, b in BEHAVIORS.items()),
    ).checkpoint()
    in_order = Window.partitionBy("user_id").orderBy("slot")
    # No gap: the first slot, or times further apart than a number can say.
    gap = F.try_subtract("start_s", F.lag("end_s").over(in_order))
    first = (
        slots.groupBy("user_id", "slot").agg(F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"))
        .withColumn("first", F.when(F.coalesce(gap > gap_s, F.lit(True)), F.col("start_s")))
        .select("user_id", "slot", F.last("first", ignorenulls=True).over(in_order).alias("visit"))
    )
    return slots.join(first, ["user_id", "slot"]).groupBy("user_id", "visit").agg(
        F.max("end_s").alias("end_s"),
        *(F.sum(name).alias(name) for name in ["events", *BEHAVIORS]),
        F.count_distinct("item_id").alias("items"),
    ).withColumnRenamed("visit", "start_s")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's visits, each ended by half an hour without an event, with what they held."""
    return visits(accepted_events(read_table(spark, data_dir, "behavior_feed")))


def journeys(events: DataFrame) -> DataFrame:
    """Every purchase with the same user's events on that item since the purchase before.

    Each event goes to the next purchase in (``ts_s``, arrival) order: first within its hour,
    and what an hour leaves over goes to the first purchase of a later hour.  ``events`` may hold
    landing copies.
    """
    pair = ["user_id", "item_id"]
    rows = events.select(
        *pair, "behavior", F.struct("ts_s", "received_at", "offset", "partition").alias("at"),
        step_number(F.col("ts_s"), JOURNEY_CHUNK_S).alias("hour"),
    )
    last_first = F.col("at").desc()
    in_hour = Window.partitionBy(*pair, "hour").orderBy(last_first)
    first_buy_from = lambda last: F.min(F.when(F.col("behavior") == BEHAVIORS["buys"], F.col("at"))).over(
        in_hour.rowsBetween(Window.unboundedPreceding, last)
    )
    is_view = F.col("behavior") == VIEW
    # Only the first purchase of an hour gets events of earlier hours.  The others are settled and
    # stay with their hour, so at most two rows an hour of a pair meet in one place.
    parts = (
        drop_landing_copies(rows, ["at"], by=[*pair, "hour"], order=last_first)
        .withColumns({"buy": first_buy_from(Window.currentRow), "first_buy": first_buy_from(Window.unboundedFollowing)})
        .groupBy(*pair, "hour", "buy", F.when(F.col("buy") > F.col("first_buy"), F.col("hour")).alias("settled"))
        .agg(
            F.min(F.when(is_view, F.col("at.ts_s"))).alias("first_view_ts"),
            *(F.count_if(F.col("behavior") == BEHAVIORS[name]).alias(name) for name in ("views", "carts", "favs")),
        )
    )
    later_hours = Window.partitionBy(*pair, "settled").orderBy(F.col("hour").desc()).rangeBetween(Window.unboundedPreceding, -1)
    whole = (
        parts.withColumn("buy", F.coalesce("buy", F.min("buy").over(later_hours)))
        .where(F.col("buy").isNotNull())
        .groupBy(*pair, "settled", "buy")
        .agg(F.min("first_view_ts").alias("first_view_ts"), *(F.sum(c).alias(c) for c in ("views", "carts", "favs")))
    )
    return whole.select(
        "buy.partition", "buy.offset", *pair, "buy.ts_s", "first_view_ts", "views", "carts", "favs"
    )


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long and over how many steps customers decided, for every purchase."""
    return journeys(accepted_events(read_table(spark, data_dir, "behavior_feed"), ["received_at"], keep_copies=True))


def outcomes(events: DataFrame, within_s: int = OUTCOME_WITHIN_S) -> DataFrame:
    """Every favourite with the time of the next cart event for the same user and item, and of the
    next purchase after that, if they come less than ``within_s`` later."""
    behaves = lambda name: F.col("behavior") == BEHAVIORS[name]
    steps = {"fav": behaves("favs"), "cart": behaves("carts"), "buy": behaves("buys")}
    found = followed_by(events, ["user_id", "item_id"], "ts_s", ["received_at", "offset", "partition"], steps, JOURNEY_CHUNK_S)
    in_time = lambda step: F.when(F.try_subtract(F.col(step)["ts_s"], F.col("ts_s")) < within_s, F.col(step)["ts_s"])
    return found.select("partition", "offset", "user_id", "item_id", "ts_s", in_time("cart").alias("cart_ts"), in_time("buy").alias("buy_ts"))


def favourite_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where customers stop on the way from a favourite through the cart to the purchase."""
    return outcomes(accepted_events(read_table(spark, data_dir, "behavior_feed"), ["received_at"]))


def next_item_recommendations(spark: SparkSession, data_dir: str, n: int = 5, within_s: int = 1800) -> DataFrame:
    """For every item, the ``n`` items that most users viewed right after it."""
    views = page_views(read_table(spark, data_dir, "behavior_feed"), ["received_at"]).select(
        "user_id", "item_id", "ts_s", F.struct("received_at", "offset", "partition").alias("arrival")
    )
    steps = with_following(views, ["user_id"], "ts_s", "arrival", ["item_id"], 1).where(
        (F.col("next1_item_id") != F.col("item_id")) & (F.try_subtract("next1_ts_s", "ts_s") <= within_s)
    )
    # Counting per user first keeps a popular step from meeting in one task.
    counts = (
        steps.groupBy("item_id", F.col("next1_item_id").alias("next_item_id"), "user_id").agg(F.count("*").alias("n"))
        .groupBy("item_id", "next_item_id").agg(F.count("*").alias("users"), F.sum("n").alias("steps"))
    )
    order = [F.col("users").desc(), F.col("steps").desc(), F.col("next_item_id")]
    return top_n_per_group(counts, ["item_id"], order, n, rank_type="int").select(
        "item_id", "rnk", "next_item_id", "users", "steps"
    )


def daily_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the day of their first event, and how many of them came back on each later day.

    Copies of a record don't change which days a user was there, so they may stay in.  Events
    dated outside the calendar (years 1 to 9999) don't count.
    """
    events = accepted_behaviors(read_table(spark, data_dir, "behavior_feed"), [])
    days = events.where(F.col("ts_s").between(*CALENDAR_SECONDS)).groupBy("user_id").agg(
        F.collect_set(utc_day(F.col("ts_s"))).alias("days")
    )
    active = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = active.groupBy("cohort_day", "day").agg(F.count("*").alias("users"))
    first_day = F.when(F.col("day") == F.col("cohort_day"), F.col("users"))
    return counts.withColumn("cohort_users", F.max(first_day).over(Window.partitionBy("cohort_day")))
