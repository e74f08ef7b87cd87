"""Sliding event-time windows.

A window is named by its exclusive end ``E`` (a multiple of ``slide_s`` seconds since the
epoch) and covers event seconds ``[E - size_s, E)``; start inclusive, end exclusive.  A
record at ``ts`` therefore lies in the ``size_s / slide_s`` windows whose end is in
``(ts, ts + size_s]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import floor_to, is_usual_time
from eventlens.session import shuffle_partitions

HOUR_S = 3600
FIVE_MINUTES_S = 300


def window_ends(ts_s: Column, size_s: int = HOUR_S, slide_s: int = FIVE_MINUTES_S) -> Column:
    """Array of the ends (in seconds) of every window containing ``ts_s``; null if none can."""
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    base = floor_to(ts_s, slide_s)
    return F.when(is_usual_time(ts_s), F.sequence(base + F.lit(slide_s), base + F.lit(size_s), F.lit(slide_s).cast("bigint")))


def assign_windows(
    df: DataFrame,
    ts_col: str = "ts_s",
    size_s: int = HOUR_S,
    slide_s: int = FIVE_MINUTES_S,
    end_col: str = "window_end_s",
) -> DataFrame:
    """One row per (record, window containing it), with the window end in seconds."""
    return df.withColumn(end_col, F.explode(window_ends(F.col(ts_col), size_s, slide_s)))


def window_changes(first_end: Column, behind: Column, **amounts: Column) -> Column:
    """Two rows for ``running_windows``: the amounts come in with one window and go with another."""
    change = lambda end, sign: F.struct(end.alias("window_end_s"), *((sign * amount).alias(name) for name, amount in amounts.items()))
    return F.inline(F.array(change(first_end, 1), change(behind, -1)))


def running_stretches(changes: DataFrame, key_cols: list[str], amounts: list[str], dealt: bool = False) -> DataFrame:
    """The ``amounts`` of each key, with the first window end (``_from``) that has them and the
    first behind it that doesn't (``_next``); only where the first amount isn't 0.

    Two changes a record are added up instead of the record once in each of its windows.  A key
    has at most one row a window behind the first shuffle.  The second deals the keys over all
    shuffle partitions, however small: each row becomes many windows behind it.  Both are left out
    if the changes are ``dealt`` that way already, with at most a few rows a window of a key.
    """
    if not dealt:
        changes = changes.groupBy(*key_cols, "window_end_s").agg(*(F.sum(a).alias(a) for a in amounts))
        changes = changes.repartition(shuffle_partitions(changes.sparkSession), *key_cols)
    in_order = Window.partitionBy(*key_cols).orderBy("window_end_s")
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Of several changes at one end, only the last isn't followed by the same end.
    return changes.select(
        *key_cols, F.col("window_end_s").alias("_from"), F.lead("window_end_s").over(in_order).alias("_next"),
        *(F.sum(a).over(so_far).alias(a) for a in amounts),
    ).where((F.col(amounts[0]) > 0) & ~F.col("_next").eqNullSafe(F.col("_from")))


def each_window(stretches: DataFrame, slide_s: int = FIVE_MINUTES_S) -> DataFrame:
    """The rows of ``running_stretches`` once for every window, named by ``window_end_s``."""
    ends = F.sequence("_from", F.col("_next") - slide_s, F.lit(slide_s).cast("bigint"))
    return stretches.select(F.explode(ends).alias("window_end_s"), *(c for c in stretches.columns if c not in ("_from", "_next")))


def running_windows(
    changes: DataFrame, key_cols: list[str], amounts: list[str], slide_s: int = FIVE_MINUTES_S, dealt: bool = False
) -> DataFrame:
    """The ``amounts`` of every (window_end_s, *key_cols) whose first amount isn't 0."""
    return each_window(running_stretches(changes, key_cols, amounts, dealt), slide_s)


def windowed_counts(
    df: DataFrame,
    key_cols: list[str],
    ts_col: str = "ts_s",
    size_s: int = HOUR_S,
    slide_s: int = FIVE_MINUTES_S,
) -> DataFrame:
    """Rows per (window_end_ms, *key_cols); windows without rows give nothing."""
    pane = floor_to(F.col(ts_col), slide_s)
    changes = df.where(is_usual_time(F.col(ts_col))).select(
        *key_cols, window_changes(pane + slide_s, pane + size_s + slide_s, cnt=F.lit(1))
    )
    return running_windows(changes, key_cols, ["cnt"], slide_s).select(
        (F.col("window_end_s") * 1000).alias("window_end_ms"), *key_cols, "cnt"
    )
