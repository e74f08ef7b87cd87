"""The behaviour topic read straight from Kafka.

A Kafka source yields ``key`` and ``value`` as binary plus ``topic``, ``partition``,
``offset`` and ``timestamp``.  ``decode_records`` turns such rows (or the landed
``behavior_feed`` table, whose key and value are already text) into the landed shape.
Read positions are kept per partition in the streaming checkpoint, so a restarted query
resumes after the last processed offset; consumer-group offset commits are not used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")``."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """The topic as a stream of landed-shape records (needs the Kafka connector on the classpath)."""
    raw = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic)).load()
    return decode_records(raw.withColumnRenamed("timestamp", "received_at"))


def _as_text(df: DataFrame, name: str):
    col = F.col(name)
    return col.cast("string") if isinstance(df.schema[name].dataType, BinaryType) else col


def decode_records(df: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text; nulls (tombstones, keyless records) stay null."""
    return df.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        _as_text(df, "key").alias("key"),
        _as_text(df, "value").alias("value"),
        F.col("received_at"),
    )
