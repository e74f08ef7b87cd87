"""Top-N per group and overall.

``row_number() <= n`` over a partitioned window is planned as a WindowGroupLimit: every
map task keeps only its best ``n`` rows per group before the shuffle, so a group with
millions of candidates moves at most ``n`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    n: int,
    rank_col: str = "rnk",
    rank_type: str = "bigint",
) -> DataFrame:
    """Keep the first ``n`` rows per group by ``order`` (a total order), numbered 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= n)
        .withColumn(rank_col, F.col(rank_col).cast(rank_type))
    )


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rnk", rank_type: str = "int") -> DataFrame:
    """Global top ``n`` by ``order``, numbered 1..k.

    Planned as TakeOrderedAndProject (a bounded per-task heap, then one merge of at most
    ``n`` rows per task); the numbering runs on those ``n`` rows only.
    """
    best = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast(rank_type))
