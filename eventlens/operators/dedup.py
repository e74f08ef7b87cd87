"""Removal of landing copies.

The landing may store one topic record twice; both copies carry the same
``(partition, offset)`` and are equal in every column.  Each record must count once.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import shuffle_partitions

RECORD_KEY = ["partition", "offset"]


def drop_landing_copies(
    df: DataFrame, key: list[str] | None = None, by: list[str] | None = None, order: Column | None = None
) -> DataFrame:
    """One row per record key.  Project to the needed columns first: the shuffle is on
    the key, so the narrower the rows the cheaper it is.

    Copies are few, so records are dealt out before they are compared, not compared twice.
    With ``by`` they are dealt out by these columns, in which copies are equal too, so that a
    grouping by them needs no shuffle of its own.  With an ``order`` in which only copies are equal,
    they are found as neighbours, without a hash table of all records, and a window by the same
    columns and order needs no second sort."""
    key = key or RECORD_KEY
    by = by or key
    rows = df.repartition(shuffle_partitions(df.sparkSession), *by)
    if order is None:
        return rows.dropDuplicates([*by, *(c for c in key if c not in by)])
    in_order = Window.partitionBy(*by).orderBy(order)
    is_copy = reduce(and_, (F.lag(c).over(in_order).eqNullSafe(F.col(c)) for c in key))
    return rows.withColumn("_is_copy", is_copy).where(~F.col("_is_copy")).drop("_is_copy")
