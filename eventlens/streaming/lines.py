"""Uploaded text files as streams: a bounded line source and running line counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import new_run_dir
from eventlens.sources.tables import stream_table
from eventlens.streaming.state import BatchFolders


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Plain text files in ``folder`` as a stream of (file_name, line).

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch.  Spark splits them
    into lines, and large ones among tasks; a line break at the end starts no further line.
    """
    lines = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(folder)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def copy_lines(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Stream lines into a Parquet folder with the exactly-once file sink.

    The source records in the checkpoint which files it has read, and the sink's commit
    log makes a replayed batch invisible to readers, so a restart neither skips nor
    repeats a file.
    """
    query = (
        source.writeStream.format("parquet")
        .option("path", root + "/lines")
        .option("checkpointLocation", root + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(root + "/lines")


def stream_text_source(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Every stored line once, read as a bounded stream file by file."""
    source = stream_table(spark, data_dir, "word_lines", max_files_per_trigger).select("file_name", "line_no", "line")
    return copy_lines(spark, source, new_run_dir(spark, "text_source"))


COUNT_SCHEMA = "line string, cnt bigint"


def running_line_counts(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Whole-line counts kept in the streaming state store.

    Each micro-batch emits the lines whose count changed (update mode) into its own
    folder; counts only grow, so the current count of a line is its largest emitted one.
    """
    folders = BatchFolders(spark, root + "/state")
    counts = source.groupBy("line").agg(F.count(F.lit(1)).alias("cnt"))
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: folders.write(df, "updates", batch_id))
        .option("checkpointLocation", root + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return folders.read("updates", COUNT_SCHEMA).groupBy("line").agg(F.max("cnt").alias("cnt"))


def stream_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running counts per whole line after all files have streamed in."""
    source = stream_table(spark, data_dir, "word_lines")
    return running_line_counts(spark, source, new_run_dir(spark, "line_count_stream"))
