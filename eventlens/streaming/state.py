"""Batch-keyed folders for micro-batch outputs and carried state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FINAL = "final"


class BatchFolders:
    """``<root>/<name>/batch=<id>/`` folders; writing a batch replaces only its folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, name: str, batch_id=None) -> str:
        return f"{self.root}/{name}" if batch_id is None else f"{self.root}/{name}/batch={batch_id}"

    def write(self, df: DataFrame, name: str, batch_id, fmt: str = "parquet") -> None:
        df.write.mode("overwrite").format(fmt).save(self.path(name, batch_id))

    def batches(self, name: str) -> list[str]:
        p = self._path(self.path(name))
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName()[len("batch="):] for s in self._fs.listStatus(p)
                if s.getPath().getName().startswith("batch=")
                and self._fs.exists(self._path(f"{self.path(name)}/{s.getPath().getName()}/_SUCCESS"))]

    def last(self, name: str) -> int | None:
        """The latest numbered batch that completed ``name``.  Lists all batches, so call it
        once a run; within a batch, the one before has the number before."""
        return max((int(b) for b in self.batches(name) if b.isdigit()), default=None)

    def write_hourly(self, df: DataFrame, name: str, batch_id: int, time: str) -> None:
        """Store rows by the hour of ``time``; writing a batch again replaces only its rows.

        Each task gets a range of times, so it writes few files and not one for every hour."""
        hour = F.floor(F.unix_seconds(time) / 3600)
        in_order = df.repartitionByRange(time, *(c for c in df.columns if c != time))
        in_order.withColumns({"hour": hour, "batch": F.lit(batch_id)}).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("hour", "batch").parquet(self.path(name))

    def read_hours(self, name: str, schema: str, first: int, last: int) -> DataFrame:
        """Rows of the hours from ``first`` to ``last``, with their ``batch``; no other hour's
        folder is listed."""
        paths = [f"{self.path(name)}/hour={h}" for h in range(first, last + 1)]
        paths = [p for p in paths if self._fs.exists(self._path(p))]
        if not paths:
            return self.spark.createDataFrame([], schema + ", batch bigint")
        return self.spark.read.schema(schema + ", batch bigint").option("basePath", self.path(name)).parquet(*paths)

    def read(self, name: str, schema: str, batch_id=None, exclude_final: bool = False) -> DataFrame:
        """All batches of ``name`` (or one), with a ``batch`` column; empty if none yet."""
        if batch_id is not None:
            path = self.path(name, batch_id)
            if not self._fs.exists(self._path(path)):
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(path)
        if not self.batches(name):
            return self.spark.createDataFrame([], schema + ", batch string")
        df = self.spark.read.schema(schema + ", batch string").option("basePath", self.path(name)).parquet(
            self.path(name) + "/batch=*"
        )
        return df.where(~F.col("batch").startswith(FINAL)) if exclude_final else df
