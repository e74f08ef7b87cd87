"""Attacked accounts: who attacks them together, and what happened after a break-in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import is_usual_time, step_number
from eventlens.operators.components import component_roots
from eventlens.plans.feed import accepted_events
from eventlens.plans.logins import accepted_logins, burst_then_success, bursts_of, fail_sequences, filter_failed_logins
from eventlens.session import ensure_checkpoint_dir
from eventlens.sources.tables import read_table

DAY_S = 86_400


def rings(attacks: DataFrame) -> DataFrame:
    """Users (``user_id``) that are connected by addresses (``ip``), directly or through others.

    An address links its users to the lowest of them, not each to each.  An empty or null
    address links nobody; a user without any other is a ring of one.
    """
    ensure_checkpoint_dir(attacks.sparkSession)
    pairs = attacks.select("user_id", F.when(F.col("ip") != "", F.col("ip")).alias("ip")).distinct().checkpoint()
    lowest = pairs.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.min("user_id").alias("lowest"))
    roots = component_roots(pairs.join(lowest, "ip").select("user_id", "lowest"))
    members = pairs.join(roots.withColumnRenamed("node", "user_id"), "user_id", "left").select(
        "user_id", "ip", F.coalesce("root", "user_id").alias("ring_id")
    )
    users = members.select("ring_id", "user_id").distinct()
    sizes = users.groupBy("ring_id").agg(F.count("*").alias("users"))
    addresses = members.select("ring_id", "ip").distinct().groupBy("ring_id").agg(F.count("ip").alias("ips"))
    return users.join(sizes.join(addresses, "ring_id"), "ring_id").select("user_id", "ring_id", "users", "ips")


def attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped by the addresses that their bursts of failed logins came from."""
    bursts = bursts_of(fail_sequences(filter_failed_logins(spark, data_dir), payload=["ip"]))
    return rings(bursts.select("user_id", F.explode(F.array("ip1", "ip2", "ip3")).alias("ip")))


def activity_after(starts: DataFrame, events: DataFrame, span_s: int = DAY_S) -> DataFrame:
    """Events and purchases of each user in the ``span_s`` seconds from each of ``starts``.

    ``starts`` (``user_id, start_s``) must be distinct.  Joining starts with events would meet
    every event once per start.  Instead time is cut into spans: what follows a start in its own
    span, and what comes before the start's end in the next one, are running sums over seconds.
    Starts without events are left out, or have zero events.
    """
    usual = starts.where(is_usual_time(F.col("start_s")))
    is_buy = F.col("behavior") == "buy"
    seconds = (
        events.join(usual.select("user_id").distinct(), "user_id", "left_semi").where(is_usual_time(F.col("ts_s")))
        .groupBy("user_id", "ts_s").agg(F.count("*").alias("events"), F.count_if(is_buy).alias("buys"))
    )
    begins = usual.select("user_id", F.col("start_s").alias("ts_s"), "start_s", F.lit(True).alias("begins"))
    ends = usual.select("user_id", (F.col("start_s") + span_s).alias("ts_s"), "start_s", F.lit(False).alias("begins"))
    rows = seconds.unionByName(begins.unionByName(ends), allowMissingColumns=True).withColumn(
        "span", step_number(F.col("ts_s"), span_s)
    )
    own = Window.partitionBy("user_id", "span")
    since = own.orderBy(F.col("ts_s").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = own.orderBy("ts_s").rangeBetween(Window.unboundedPreceding, -1)
    sums = {
        "events": F.sum("events"), "buys": F.sum("buys"), "first_buy_ts": F.min(F.when(F.col("buys") > 0, F.col("ts_s")))
    }
    found = rows.select(
        "user_id", "start_s",
        *(F.when(F.col("begins"), s.over(since)).otherwise(s.over(before)).alias(name) for name, s in sums.items()),
    ).where(F.col("start_s").isNotNull())
    return found.groupBy("user_id", "start_s").agg(
        F.sum("events").alias("events"), F.sum("buys").alias("buys"), F.min("first_buy_ts").alias("first_buy_ts")
    )


def takeover_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every login that succeeded right after a burst of failures, with the account's next day
    in the shop."""
    ensure_checkpoint_dir(spark)
    cases = (
        burst_then_success(spark, data_dir).groupBy("success_line_id", "user_id", "success_ts")
        .agg(F.count("*").alias("bursts")).checkpoint()
    )
    addresses = accepted_logins(read_table(spark, data_dir, "login_lines")).select(
        F.col("line_id").alias("success_line_id"), "ip"
    )
    starts = cases.select("user_id", F.col("success_ts").alias("start_s")).distinct()
    activity = activity_after(starts, accepted_events(read_table(spark, data_dir, "behavior_feed")))
    none = F.lit(0).cast("bigint")
    return (
        cases.join(addresses, "success_line_id")
        .join(activity.withColumnRenamed("start_s", "success_ts"), ["user_id", "success_ts"], "left")
        .select(
            "success_line_id", "user_id", "success_ts", "ip", "bursts",
            F.coalesce("events", none).alias("events"), F.coalesce("buys", none).alias("buys"), "first_buy_ts",
        )
    )
