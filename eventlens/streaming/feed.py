"""Reading the behaviour topic as a stream: landing it as a typed table, copying it, and keeping
count of how far each partition has been read.

A record may be in the topic twice, as an exact copy.  Spark's state remembers the records of the
last ``COPIES_WITHIN``, by arrival time, and drops those that come again; older ones are forgotten.
Records that arrive out of order by more than that are refused by the watermark.

``land_batch`` does the landing for streams with rules of their own about lateness: it keeps the
keys of all records by the hour of their arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.parsing import parse_behavior
from eventlens.operators.dedup import drop_landing_copies
from eventlens.session import ensure_checkpoint_dir, new_run_dir
from eventlens.sources.kafka import decode_records
from eventlens.sources.tables import stream_table
from eventlens.streaming.state import BatchFolders

KEYS_SCHEMA = "partition int, offset bigint, received_at timestamp"
LANDED_SCHEMA = (
    "partition int, offset bigint, received_at timestamp, user_id bigint, item_id bigint, "
    "category_id bigint, behavior string, ts_s bigint"
)
QUARANTINE_SCHEMA = "partition int, offset bigint, received_at timestamp, value string, reason string"


COPIES_WITHIN = "1 day"
POSITIONS_SCHEMA = "partition int, next_offset bigint, records bigint"


def without_copies(records: DataFrame) -> DataFrame:
    """A stream of topic records, each (partition, offset) once."""
    return records.withWatermark("received_at", COPIES_WITHIN).dropDuplicatesWithinWatermark(["partition", "offset"])


def _write_parsed(parsed: DataFrame, batch_id: int, folders: BatchFolders, write_typed: bool = True) -> DataFrame:
    """Quarantine refused records, and return the accepted ones as typed events."""
    folders.write(
        parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "received_at", "value", "reason"),
        "quarantine", batch_id,
    )
    accepted = parsed.where(F.col("reason").isNull()).select(
        "partition", "offset", "received_at", "user_id", "item_id", "category_id", "behavior", "ts_s"
    )
    if write_typed:
        folders.write(accepted, "events", batch_id)
    return accepted


def land_batch(batch: DataFrame, batch_id: int, folders: BatchFolders, write_typed: bool = True) -> DataFrame:
    """Land one micro-batch; returns its accepted events (LANDED_SCHEMA), checkpointed."""
    ensure_checkpoint_dir(batch.sparkSession)
    records = drop_landing_copies(batch.select("partition", "offset", "received_at", "value"))
    span = batch.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi"))
    span = span.select(*(F.floor(F.unix_seconds(c) / 3600).alias(c) for c in ("lo", "hi"))).first()
    if span["lo"] is not None:
        seen = folders.read_hours("keys", KEYS_SCHEMA, span["lo"], span["hi"]).where(
            F.col("batch") != batch_id
        ).select("partition", "offset")
        records = records.join(seen, ["partition", "offset"], "left_anti")
    parsed = parse_behavior(records, ["partition", "offset", "received_at", "value"])
    parsed = parsed.checkpoint(eager=True)
    folders.write_hourly(parsed.select("partition", "offset", "received_at"), "keys", batch_id, "received_at")
    return _write_parsed(parsed, batch_id, folders, write_typed)


def land_topic(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Append the accepted events of a topic to a typed table under ``root``, and refused records
    to a quarantine table; a later call with the same ``root`` goes on behind the last record."""
    ensure_checkpoint_dir(spark)
    folders = BatchFolders(spark, root + "/state")

    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_behavior(batch, ["partition", "offset", "received_at", "value"]).checkpoint()
        _write_parsed(parsed, batch_id, folders)

    query = (
        without_copies(source.select("partition", "offset", "received_at", "value")).writeStream.foreachBatch(land)
        .option("checkpointLocation", root + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return folders.read("events", LANDED_SCHEMA).drop("batch")


def behavior_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed table landed by the stream: each accepted record once."""
    return land_topic(spark, stream_table(spark, data_dir, "behavior_feed"), new_run_dir(spark, "landing"))


def decode_topic(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Copy the records of a topic, key and value as text, into a table under ``root``.

    The checkpoint holds how far each partition or file was read, so a later call with the
    same ``root`` goes on behind the last record; copies are dropped on reading.
    """
    records = decode_records(source).select("partition", "offset", "key", "value", "received_at")
    query = (
        records.writeStream.format("parquet")
        .option("path", root + "/records")
        .option("checkpointLocation", root + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return drop_landing_copies(spark.read.schema(records.schema).parquet(root + "/records"))


def decoded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic, read as a stream and decoded: one row per (partition, offset)."""
    return decode_topic(spark, stream_table(spark, data_dir, "behavior_feed"), new_run_dir(spark, "topic"))


def follow_positions(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Read a topic as far as it goes and return, for each partition, the offset to go on from and
    the number of records read so far.

    Both are running totals in the stream's checkpoint, written out with every micro-batch as a
    table of one row a partition.  A later call with the same ``root`` goes on from there.
    """
    folders = BatchFolders(spark, root + "/state")
    positions = without_copies(source.select("partition", "offset", "received_at")).groupBy("partition").agg(
        (F.max("offset") + 1).alias("next_offset"), F.count("*").alias("records")
    )
    query = (
        positions.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: folders.write(batch, "positions", batch_id))
        .option("checkpointLocation", root + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last = folders.last("positions")
    return spark.createDataFrame([], POSITIONS_SCHEMA) if last is None else folders.read("positions", POSITIONS_SCHEMA, last)


def topic_read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each partition of the landed topic has been read, after reading it as a stream."""
    return follow_positions(spark, stream_table(spark, data_dir, "behavior_feed"), new_run_dir(spark, "positions"))
