"""Versioned wide-column cells on plain Parquet.

A cell is (table_name, row_key, family, qualifier); each write stores one *version* of it
(epoch milliseconds) with a value.  Parquet files cannot be updated in place, so the
store is an append-only log resolved on read:

* ``put`` rows carry a version and value; for one cell and version the write with the
  highest ``seq`` (mutation id, i.e. write order) wins;
* ``delete_row`` markers hide every version ``<=`` their version in every family of the
  row - including versions written after the marker;
* ``modify`` writes its value, at its version, into every cell of the row that is
  visible just before it (in write order); it never creates a cell.  It is materialised
  as ordinary put rows when the log is applied.

Readers resolve: drop hidden versions, keep the highest (version, seq) per cell, and -
for history reads - the newest ``max_versions`` versions of the cell's family.

Row keys, families and qualifiers compare as exact UTF-8 bytes (Spark's default binary
string ordering): a trailing space makes another key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import ensure_checkpoint_dir, ship_with_tasks

ship_with_tasks(__name__)

PUT = "put"
DELETE_ROW = "delete_row"
MODIFY = "modify"

CELL = ["table_name", "row_key", "family", "qualifier"]
STORED_COLUMNS = ["table_name", "row_key", "family", "qualifier", "version", "value", "op", "seq"]

NO_TABLE = "no_table"
EMPTY_ROW_KEY = "empty_row_key"
NO_FAMILY = "no_family"
NULL_VALUE = "null_value"


def with_version(mutations: DataFrame) -> DataFrame:
    """``v``: the given version, or the write time in whole epoch milliseconds."""
    return mutations.withColumn("v", F.coalesce(F.col("version"), F.unix_millis("written_at")))


def judge(mutations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted), checked in order: no_table, empty_row_key,
    no_family (puts only, case-sensitive), null_value (put and modify)."""
    tables = catalog.groupBy("table_name").agg(F.collect_set("family").alias("_families"))
    joined = mutations.join(tables, "table_name", "left")
    has_family = F.coalesce(F.array_contains("_families", F.col("family")), F.lit(False))
    reason = (
        F.when(F.col("_families").isNull(), F.lit(NO_TABLE))
        .when(F.col("row_key") == "", F.lit(EMPTY_ROW_KEY))
        .when((F.col("op") == PUT) & ~has_family, F.lit(NO_FAMILY))
        .when(F.col("op").isin(PUT, MODIFY) & F.col("value").isNull(), F.lit(NULL_VALUE))
    )
    return joined.withColumn("reason", reason).drop("_families")


def as_stored(accepted: DataFrame) -> DataFrame:
    """Accepted puts and delete markers in the stored layout (modifies are expanded separately)."""
    return accepted.where(F.col("op").isin(PUT, DELETE_ROW)).select(
        "table_name", "row_key",
        F.when(F.col("op") == PUT, F.col("family")).alias("family"),
        F.when(F.col("op") == PUT, F.col("qualifier")).alias("qualifier"),
        F.col("v").alias("version"),
        F.when(F.col("op") == PUT, F.col("value")).alias("value"),
        "op",
        F.col("mutation_id").alias("seq"),
    )


ROW = ["table_name", "row_key"]
# Write ids in one stretch of the log.
SPAN = 1_000
_KEYS = "table_name string, row_key string, cell struct<family:string,qualifier:string>, span bigint"


def _stretch(hidden: int | None, puts: list[dict], changes: list[dict]) -> tuple[list[tuple], tuple]:
    """What a stretch of the log does to a cell, without knowing the cell's newest version before it.

    ``hidden`` is the highest version deleted before the stretch, ``changes`` are the row's
    modifies (``writes``) and deletes.  A cell whose versions are all deleted can only come back
    by a put, so one limit tells everything: if the newest version before is above ``above``
    (null: if there is any), it is ``top`` or itself afterwards, whichever is higher; otherwise
    it is ``fresh``, which comes from the stretch's own puts.

    Returns the modifies as (seq, always, above), written always or on the same condition, and
    (above, top, fresh) for the whole stretch.
    """
    above = top = fresh = None
    writes = []
    highest = lambda a, b: b if a is None else a if b is None else max(a, b)
    visible = lambda version: version is not None and (hidden is None or version > hidden)
    events = [(p["seq"], "put", p["version"]) for p in puts] + [(c["seq"], "write" if c["writes"] else "delete", c["version"]) for c in changes]
    for seq, kind, version in sorted(events, key=lambda e: (e[0], e[1] != "put")):
        if kind == "delete":
            hidden = highest(hidden, version)
        elif kind == "put":
            top, fresh = highest(top, version), highest(fresh, version)
        else:
            if hidden is not None and not visible(top):
                above = highest(above, hidden)
            always = visible(fresh)
            writes.append((seq, always, above))
            top = highest(top, version)
            fresh = highest(fresh, version) if always else fresh
    return writes, (above, top, fresh)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each modify with its condition; the whole stretch has no ``seq``."""
    for batch in batches:
        rows, made = [], []
        for n, row in enumerate(batch.select(["hidden_upto", "puts", "changes"]).to_pylist()):
            writes, (above, top, fresh) = _stretch(row["hidden_upto"], row["puts"] or [], row["changes"] or [])
            rows += [n] * (len(writes) + 1)
            made += [(*write, None, None) for write in writes] + [(None, None, above, top, fresh)]
        keys = batch.select(["table_name", "row_key", "cell", "span"]).take(pa.array(rows, pa.int64()))
        columns = zip(("seq", "always", "above", "top", "fresh"), zip(*made), (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()))
        for name, values, kind in columns:
            keys = keys.append_column(name, pa.array(values, kind))
        yield keys


def _newest_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each cell's newest version before each of its stretches, which come in order."""
    cell, newest = None, None
    for batch in batches:
        before = []
        for row in batch.to_pylist():
            its_cell = (row["table_name"], row["row_key"], row["cell"])
            if its_cell != cell:
                cell, newest = its_cell, None
            before.append(newest)
            if newest is not None and (row["above"] is None or newest > row["above"]):
                newest = newest if row["top"] is None else max(newest, row["top"])
            else:
                newest = row["fresh"]
        yield batch.select(["table_name", "row_key", "cell", "span"]).append_column("newest", pa.array(before, pa.int64()))


def expand_modifies(stored: DataFrame, modifies: DataFrame) -> DataFrame:
    """Materialise modifies as put rows.

    ``stored`` holds puts and delete markers (stored layout); ``modifies`` the accepted
    modify mutations (with ``v``).

    Whether a modify writes into a cell depends on all writes before it, but the log isn't
    replayed in one go: it is cut into stretches of ``SPAN`` write ids.  All stretches of a row
    are worked out side by side, each as a function of the newest version before it
    (``_stretch``).  Only these functions, one a stretch, are then applied in order, which tells
    what each stretch begins with.  So a row that gets a third of all writes is spread over tasks.
    """
    ensure_checkpoint_dir(stored.sparkSession)
    span = F.floor(F.col("seq") / SPAN).alias("span")
    # A null family or qualifier equals itself inside a struct, so cells can be joined by it.
    cell = F.struct("family", "qualifier").alias("cell")
    mods = modifies.select(*ROW, F.col("v").alias("version"), "value", F.col("mutation_id").alias("seq"))
    log = stored.join(mods.select(*ROW).distinct(), ROW, "left_semi")
    change = lambda writes: F.struct("seq", "version", F.lit(writes).alias("writes")).alias("change")
    changes = mods.select(*ROW, span, change(True)).unionByName(log.where(F.col("op") == DELETE_ROW).select(*ROW, span, change(False)))

    earlier = Window.partitionBy(*ROW).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        changes.groupBy(*ROW, "span")
        .agg(F.max(F.when(~F.col("change.writes"), F.col("change.version"))).alias("deleted"), F.max("change.writes").alias("writes"))
        .select(*ROW, "span", "writes", F.max("deleted").over(earlier).alias("hidden_upto"))
        .where("writes")
    )
    puts = log.where(F.col("op") == PUT).groupBy(*ROW, cell, span).agg(F.collect_list(F.struct("seq", "version")).alias("puts"))
    first = puts.groupBy(*ROW, "cell").agg(F.min("span").alias("first"))
    stretches = (
        first.join(spans, ROW).where("span >= first")
        .join(changes.groupBy(*ROW, "span").agg(F.collect_list("change").alias("changes")), [*ROW, "span"])
        .join(puts, [*ROW, "cell", "span"], "full")
        .select(*ROW, "cell", "span", "hidden_upto", "puts", "changes")
        .mapInArrow(_stretches, f"{_KEYS}, seq bigint, always boolean, above bigint, top bigint, fresh bigint")
        .checkpoint()
    )
    cells = stretches.where("seq is null").select(*ROW, "cell", "span", "above", "top", "fresh")
    before = cells.repartition(*ROW, "cell").sortWithinPartitions(*ROW, "cell", "span").mapInArrow(_newest_before, f"{_KEYS}, newest bigint")
    written = stretches.where("seq is not null").join(before, [*ROW, "cell", "span"]).where("always or newest > above or (above is null and newest is not null)")
    return written.select(*ROW, "cell", "seq").join(mods, [*ROW, "seq"]).select(
        *ROW, "cell.family", "cell.qualifier", "version", "value", F.lit(PUT).alias("op"), "seq"
    )


def apply_log(judged: DataFrame, with_deletes: bool = True, with_modifies: bool = True) -> DataFrame:
    """Accepted mutations -> stored layout, modifies expanded."""
    accepted = judged.where(F.col("reason").isNull())
    ops = [PUT] + ([DELETE_ROW] if with_deletes else [])
    stored = as_stored(accepted.where(F.col("op").isin(ops)))
    if with_modifies:
        stored = stored.unionByName(expand_modifies(stored, accepted.where(F.col("op") == MODIFY)))
    return stored


def visible_versions(stored: DataFrame) -> DataFrame:
    """Put rows not hidden by a delete marker of their row (any write order).

    Markers are reduced to the highest version per row first, so the join side holds one
    row per deleted row key; a hot row on the put side is split by adaptive skew handling.
    """
    puts = stored.where(F.col("op") == PUT)
    marks = stored.where(F.col("op") == DELETE_ROW).groupBy("table_name", "row_key").agg(
        F.max("version").alias("_hidden_upto")
    )
    return puts.join(marks, ["table_name", "row_key"], "left").where(
        F.col("_hidden_upto").isNull() | (F.col("version") > F.col("_hidden_upto"))
    ).drop("_hidden_upto")


def latest_cells(versions: DataFrame) -> DataFrame:
    """Per cell the highest version, equal versions settled by the higher seq.

    ``max(struct)`` is an ordinary combinable aggregate, partial on the map side, so a hot
    cell costs one partial row per task.
    """
    return versions.groupBy(*CELL).agg(F.max(F.struct("version", "seq", "value")).alias("_top")).select(
        *CELL, F.col("_top.value").alias("value"), F.col("_top.version").alias("version")
    )


def retained_versions(versions: DataFrame, catalog: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Distinct visible versions per cell (value of the highest seq), newest first, at most
    the family's ``max_versions``; ``n`` numbers them from 1."""
    per_version = versions.groupBy(*CELL, "version").agg(F.max(F.struct("seq", "value")).alias("_top")).select(
        *CELL, "version", F.col("_top.value").alias("value"), F.col("_top.seq").alias("seq")
    )
    limits = catalog.select("table_name", "family", "max_versions")
    cap = catalog.agg(F.max("max_versions")).first()[0] or 1
    ranked = per_version.withColumn(
        "n", F.row_number().over(Window.partitionBy(*CELL).orderBy(F.col("version").desc()))
    ).where(F.col("n") <= cap)
    return ranked.join(limits, ["table_name", "family"]).where(
        F.col("n") <= F.col("max_versions")
    ).select(*CELL, "version", "value", F.col("n").cast("int").alias("n"), *(["seq"] if keep_seq else []))


def key_order(df: DataFrame) -> DataFrame:
    """Sort by table, then row key, family, qualifier as UTF-8 bytes."""
    return df.orderBy(*CELL)
