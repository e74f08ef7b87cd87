"""What the text operators share: reading a table, Arrow batches of whole texts, sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import new_run_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def keyed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Only the two columns that an operator needs, as ``key`` and ``text``; a null text
    counts as empty.  Other columns, whatever they are called, stay out of the way."""
    return docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def map_texts(docs: DataFrame, work: Callable[[list[str]], dict], columns: str, key: str, text: str) -> DataFrame:
    """Add to each key what ``work`` makes of the text.

    ``work`` gets the whole texts of one Arrow batch and returns the columns named in
    ``columns`` (a DDL string), each as long as the batch.  The key keeps its name.
    """
    rows = keyed_texts(docs, key, text)
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = work(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), **made})

    return rows.mapInArrow(run, f"key {kind}, {columns}").withColumnRenamed("key", key)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str, text: str) -> DataFrame:
    """``key``, ``text`` and ``label`` of at most ``rows`` labelled documents, picked by a
    hash of the key, so that reruns pick the same.  The picked labels are few enough by
    this bound to be broadcast to the documents."""
    picked = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.max(F.col(label)).alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(rows)
    )
    return keyed_texts(docs, key, text).join(F.broadcast(picked), "key")


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``frame`` has that name."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def row_hash(frame: DataFrame) -> Column:
    """A long that tells rows apart by all their columns; it is never null."""
    return F.xxhash64(*(F.col(f"`{c}`") for c in frame.columns))


def written(frame: DataFrame, job: str) -> DataFrame:
    """``frame``, written as a table in the shared work folder and read from there: lineage
    ends here, and the optimizer knows the size."""
    folder = new_run_dir(frame.sparkSession, job)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
