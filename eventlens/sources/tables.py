"""Typed access to the landed Parquet tables.

Every table lives at ``<data_dir>/<name>.parquet``.  Readers return DataFrames with an
explicit schema so a drifting file fails loudly instead of being re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BEHAVIOR_FEED_SCHEMA = (
    "offset bigint, partition int, key string, value string, received_at timestamp"
)
LOGIN_LINES_SCHEMA = "line_id bigint, gateway string, received_at timestamp, line string"
WORD_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"
CELL_MUTATIONS_SCHEMA = (
    "mutation_id bigint, written_at timestamp, table_name string, op string, "
    "row_key string, family string, qualifier string, version bigint, value string"
)
TABLE_ADMIN_LOG_SCHEMA = (
    "admin_id bigint, issued_at timestamp, action string, table_name string, "
    "families array<string>, max_versions int"
)

SCHEMAS = {
    "behavior_feed": BEHAVIOR_FEED_SCHEMA,
    "login_lines": LOGIN_LINES_SCHEMA,
    "word_lines": WORD_LINES_SCHEMA,
    "cell_mutations": CELL_MUTATIONS_SCHEMA,
    "table_admin_log": TABLE_ADMIN_LOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one landed table.

    The file source tracks which files it has read in the query checkpoint, so a restart
    never reads a file twice.  The table may be a single file or a folder of files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
