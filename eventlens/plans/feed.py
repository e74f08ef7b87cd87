"""Behaviour-feed ingestion and data quality.

The behaviour topic is landed as ``behavior_feed(offset, partition, key, value,
received_at)``; ``value`` is ``user_id,item_id,category_id,behavior,ts_s``.  A record is
identified by (partition, offset); the landing sometimes stores a record twice, and such
copies are dropped before anything is counted.  Producer retries, on the other hand, are
new records and count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.parsing import (
    REASON_BAD_NUMBER,
    REASON_NULL,
    REASON_TOO_FEW_FIELDS,
    accepted_behaviors,
    parse_behavior,
)
from eventlens.functions.timecols import event_millis, is_usual_time
from eventlens.functions.timecols import event_time as to_event_time
from eventlens.operators.arrival import prior_max
from eventlens.operators.dedup import drop_landing_copies
from eventlens.sources.kafka import decode_records
from eventlens.sources.tables import read_table

VIEW = "pv"
WATERMARK_DELAY_S = 3
ARRIVAL_ORDER = ["received_at", "offset", "partition"]

EVENT_COLUMNS = ["offset", "partition", "user_id", "item_id", "category_id", "behavior", "ts_s"]


def parsed_records(feed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Feed rows with the parse result flattened: reason (null = accepted) and typed fields."""
    return parse_behavior(feed, ["offset", "partition", *(extra or [])])


def accepted_events(feed: DataFrame, extra: list[str] | None = None, keep_copies: bool = False) -> DataFrame:
    """Accepted records, one row per (partition, offset), with typed fields.

    ``keep_copies`` leaves the landing copies in, for callers that drop them later at less cost."""
    rows = accepted_behaviors(feed, ["offset", "partition", *(extra or [])])
    return rows if keep_copies else drop_landing_copies(rows)


def page_views(feed: DataFrame, extra: list[str] | None = None, keep_copies: bool = False) -> DataFrame:
    """Accepted records whose behaviour is exactly ``pv`` (case-sensitive, unquoted)."""
    rows = accepted_behaviors(feed, ["offset", "partition", *(extra or [])]).where(F.col("behavior") == VIEW)
    return rows if keep_copies else drop_landing_copies(rows)


def ingest_behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed behaviour events, one per record."""
    return accepted_events(read_table(spark, data_dir, "behavior_feed")).select(*EVENT_COLUMNS)


def rejected_records(feed: DataFrame) -> DataFrame:
    rows = parsed_records(feed, ["value"]).select("partition", "offset", "value", "reason")
    return drop_landing_copies(rows.where(F.col("reason").isNotNull()))


def behavior_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record the strict parser refuses, with the value as stored and the reason."""
    return rejected_records(read_table(spark, data_dir, "behavior_feed"))


def filter_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view events only."""
    return page_views(read_table(spark, data_dir, "behavior_feed")).select(*EVENT_COLUMNS)


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of every accepted event, as an instant and in epoch milliseconds."""
    events = accepted_events(read_table(spark, data_dir, "behavior_feed"))
    return events.select(
        "partition", "offset", "ts_s",
        to_event_time(F.col("ts_s")).alias("event_time"),
        event_millis(F.col("ts_s")).alias("event_ms"),
    )


def kafka_record_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records with key and value as text, one row per (partition, offset)."""
    feed = read_table(spark, data_dir, "behavior_feed")
    return drop_landing_copies(decode_records(feed)).select(
        "partition", "offset", "key", "value", "received_at"
    )


def with_arrival_watermark(events: DataFrame, delay_s: int = WATERMARK_DELAY_S) -> DataFrame:
    """Add ``watermark_s``: highest ``ts_s`` among records that arrived earlier, minus the delay."""
    return prior_max(events, ARRIVAL_ORDER, "ts_s", "prior_max_ts").withColumn(
        "watermark_s", F.col("prior_max_ts") - F.lit(delay_s)
    ).drop("prior_max_ts")


def late_records(feed: DataFrame, delay_s: int = WATERMARK_DELAY_S) -> DataFrame:
    """Accepted records at or behind the watermark at their arrival.

    With a delay, no record is late because of its own copy, and copies don't move the watermark
    of late ones.  So copies are dropped from the late records only.
    """
    events = accepted_events(feed, ["received_at"], keep_copies=delay_s > 0).where(is_usual_time(F.col("ts_s"))).select(
        "partition", "offset", "received_at", "behavior", "ts_s"
    )
    return drop_landing_copies(with_arrival_watermark(events, delay_s).where(F.col("ts_s") <= F.col("watermark_s")))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records arriving at or behind the three-second watermark."""
    late = late_records(read_table(spark, data_dir, "behavior_feed"))
    return late.select("partition", "offset", "behavior", "ts_s", "watermark_s")


def clock_faults(feed: DataFrame, delay_s: int = WATERMARK_DELAY_S) -> DataFrame:
    """Accepted records with an impossible time, or more than ``delay_s`` ahead of their arrival.

    ``made_late`` counts the late records whose watermark the record set: of all earlier ones
    with the highest time, it was the first to arrive.  Impossible times set no watermark.
    """
    events = accepted_events(feed, ["received_at"]).select("partition", "offset", "received_at", "behavior", "ts_s")
    # The largest of these is the highest time, and of equal times the first arrival.
    highest = F.struct(
        "ts_s", (-F.unix_micros("received_at")).alias("at"), (-F.col("offset")).alias("offset"),
        (-F.col("partition")).alias("partition"),
    )
    usual = events.where(is_usual_time(F.col("ts_s"))).withColumn("own", highest)
    late = prior_max(usual, ARRIVAL_ORDER, "own", "setter").where(F.col("ts_s") <= F.col("setter.ts_s") - delay_s)
    made_late = late.groupBy(
        (-F.col("setter.partition")).alias("partition"), (-F.col("setter.offset")).alias("offset")
    ).agg(F.count("*").alias("made_late"))
    reason = F.when(~is_usual_time(F.col("ts_s")), "no_window").when(
        F.col("ts_s") > F.unix_seconds("received_at") + delay_s, "ahead"
    )
    faults = events.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return faults.join(made_late, ["partition", "offset"], "left").select(
        "partition", "offset", "behavior", "ts_s", "received_at", "reason",
        F.coalesce("made_late", F.lit(0)).cast("bigint").alias("made_late"),
    )


def feed_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events from producers whose clocks are wrong, and how many records each made late."""
    return clock_faults(read_table(spark, data_dir, "behavior_feed"))


def feed_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counters of the topic, one row per metric."""
    feed = read_table(spark, data_dir, "behavior_feed")
    parsed = parsed_records(feed, ["value"])
    accepted = F.col("reason").isNull()
    records = drop_landing_copies(parsed.select("partition", "offset", "reason", (F.col("behavior") == VIEW).alias("view")))
    # Copies have equal values, so distinct values need no record keys, and record keys no values.
    values = parsed.agg(F.count_distinct(F.when(accepted, F.col("value"))).alias("distinct_values"))
    # Each side of these joins is one row.
    totals = feed.agg(F.count("*").alias("rows")).crossJoin(values).crossJoin(records.agg(
        F.count("*").alias("records"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(F.col("reason") == REASON_NULL).alias("rejected_null"),
        F.count_if(F.col("reason") == REASON_TOO_FEW_FIELDS).alias("rejected_too_few_fields"),
        F.count_if(F.col("reason") == REASON_BAD_NUMBER).alias("rejected_bad_number"),
        F.count_if("view").alias("views"),
    )).crossJoin(late_records(feed).agg(F.count("*").alias("late")))
    metrics = totals.withColumns({
        "landing_copies": F.col("rows") - F.col("records"), "repeated_values": F.col("accepted") - F.col("distinct_values"),
    }).drop("distinct_values")
    return metrics.unpivot([], metrics.columns, "metric", "n")


def partition_arrival_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, rejects, late arrivals, null keys, arrival lag and span."""
    feed = read_table(spark, data_dir, "behavior_feed")
    records = drop_landing_copies(parsed_records(feed, ["key", "received_at"]))
    lag_us = (
        F.unix_micros("received_at").cast("decimal(38,0)")
        - F.col("ts_s").cast("decimal(38,0)") * F.lit(1000000)
    )
    per_partition = records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.col("reason")).alias("rejected"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.max(F.when(F.col("reason").isNull() & is_usual_time(F.col("ts_s")), lag_us)).alias("max_lag_us"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    late = late_records(feed).groupBy("partition").agg(F.count(F.lit(1)).alias("late"))
    return per_partition.join(late, "partition", "left").select(
        "partition", "records", "rejected",
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
        "null_keys",
        F.floor(F.col("max_lag_us") / F.lit(1000000)).cast("bigint").alias("max_lag_s"),
        "first_received", "last_received",
    )


def arrival_lag_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99/p99.9 of arrival delay per behaviour string.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (partial on the map
    side), with relative rank error 1/accuracy.
    """
    events = accepted_events(read_table(spark, data_dir, "behavior_feed"), ["received_at"]).where(is_usual_time(F.col("ts_s")))
    # Subtracting whole microseconds first keeps each lag exact.
    lag = (F.unix_micros("received_at") - F.col("ts_s") * 1_000_000) / F.lit(1e6)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99, 0.999], accuracy)
    return events.groupBy("behavior").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "behavior", "records",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"), F.col("q")[3].alias("p999"),
    )
