"""Following rows within a keyed, ordered sequence - the core of the login patterns.

``with_following`` gives every row the next ``k`` rows of the same key in
(ts, tiebreak) order.  A plain ``lead`` over ``Window.partitionBy(key)`` would put all
rows of a hot key (one attacked user can own a large share of the log) into one task.
Instead each key's timeline is cut into time chunks:

1. per (key, chunk) the first ``k`` rows - a bounded top-k, limited before the shuffle;
2. per (key, chunk) the first ``k`` rows of the *following* chunks, from a window over
   the small per-chunk table (one row per non-empty chunk);
3. those carried rows are appended to their chunk and ``lead`` runs per (key, chunk).

Every chunk is then an independent, bounded group and the result is exact: the carried
rows are precisely the rows that follow the chunk's last row.

``followed_by`` finds sequences whose steps have different conditions, in chunks likewise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_S = 600


def with_following(
    df: DataFrame,
    key_cols: list[str],
    ts_col: str,
    tie_col: str,
    payload_cols: list[str],
    k: int,
    chunk_s: int = DEFAULT_CHUNK_S,
) -> DataFrame:
    """Add ``next{i}_{c}`` for i in 1..k and c in (ts_col, tie_col, *payload_cols).

    Values are null where the key has fewer than ``i`` following rows.  (ts_col, tie_col)
    must be unique within a key.
    """
    cols = [ts_col, tie_col] + [c for c in payload_cols if c not in (ts_col, tie_col)]
    rows = df.withColumn("_chunk", F.floor(F.col(ts_col) / F.lit(chunk_s)))
    chunk_key = key_cols + ["_chunk"]
    order = [F.col(ts_col), F.col(tie_col)]

    first_rows = (
        rows.withColumn("_rn", F.row_number().over(Window.partitionBy(*chunk_key).orderBy(*order)))
        .where(F.col("_rn") <= k)
        .groupBy(*chunk_key)
        .agg(F.array_sort(F.collect_list(F.struct(*cols))).alias("_heads"))
    )
    following = Window.partitionBy(*key_cols).orderBy("_chunk").rowsBetween(1, k)
    carried = (
        first_rows.withColumn("_next", F.slice(F.array_sort(F.flatten(F.collect_list("_heads").over(following))), 1, k))
        .select(*chunk_key, F.explode("_next").alias("_row"))
        .select(*chunk_key, *[F.col("_row")[c].alias(c) for c in cols], F.lit(True).alias("_carried"))
    )
    own = rows.withColumn("_carried", F.lit(False))
    union = own.unionByName(carried, allowMissingColumns=True)
    seq = Window.partitionBy(*chunk_key).orderBy(*order)
    leads = []
    for i in range(1, k + 1):
        for c in cols:
            leads.append(F.lead(c, i).over(seq).alias(f"next{i}_{c}"))
    return union.select("*", *leads).where(~F.col("_carried")).drop("_carried", "_chunk")


def followed_by(df: DataFrame, key_cols: list[str], ts_col: str, tie_cols: list[str], steps: dict[str, Column], chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Rows of the first of ``steps``, each with a column for every later step: the first row of
    that step behind the one found for the step before, as a struct of ``ts_col`` and ``tie_cols``
    (null if there is none).  Rows in between are skipped, and several starts can share a row.

    ``steps`` maps names to conditions, in order; (ts_col, *tie_cols) must be unique within a
    key.  As above, timelines are cut into time chunks, and matches are followed within them.
    Those still open at the end of a chunk go on with what the later chunks have for the step
    that they wait for, which takes one row for each chunk.
    """
    start, *later = steps
    rows = df.withColumns({"_chunk": F.floor(F.col(ts_col) / F.lit(chunk_s)), "_at": F.struct(ts_col, *tie_cols)})
    rows = rows.where(reduce(lambda a, b: a | b, steps.values()))
    chunk_key = [*key_cols, "_chunk"]
    # Latest first: the last value so far is that of the nearest later row.
    behind = Window.partitionBy(*chunk_key).orderBy(F.desc("_at")).rowsBetween(Window.unboundedPreceding, -1)
    # _next_<step>: the nearest row of that step and, from there, those of the steps after it.
    here = {}
    for n, step in reversed(list(enumerate(later))):
        rest = [F.col(f"_next_{later[n + 1]}")[s].alias(s) for s in later[n + 1 :]]
        here[step] = F.when(steps[step], F.struct(F.col("_at").alias(step), *rest))
        rows = rows.withColumn(f"_next_{step}", F.last(here[step], ignorenulls=True).over(behind))

    def completed(found: str, n: int) -> Column:
        """Steps from the n-th on: from the first that ``found`` lacks, those of later chunks."""
        values = []
        for m, step in enumerate(later[n:], n):
            value = F.col(found)[step]
            for missing in reversed(later[n : m + 1]):
                value = F.when(F.col(found)[missing].isNull(), F.col(f"_later_{missing}")[step]).otherwise(value)
            values.append(value.alias(step))
        return F.struct(*values)

    chunks = rows.groupBy(*chunk_key).agg(*(F.min(here[step]).alias(f"_first_{step}") for step in later))
    later_chunks = Window.partitionBy(*key_cols).orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    for n, step in reversed(list(enumerate(later))):
        first = F.struct(F.col(f"_first_{step}")[step].alias(step), *(completed(f"_first_{step}", n + 1)[s].alias(s) for s in later[n + 1 :]))
        known = F.when(F.col(f"_first_{step}").isNotNull(), first)
        chunks = chunks.withColumn(f"_later_{step}", F.last(known, ignorenulls=True).over(later_chunks))
    carried = chunks.select(*chunk_key, *(f"_later_{step}" for step in later))
    found = rows.where(steps[start]).join(carried, chunk_key).withColumn("_found", completed(f"_next_{later[0]}", 0))
    return found.select(*df.columns, *(F.col("_found")[step].alias(step) for step in later))
