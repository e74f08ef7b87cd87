"""Wide-column store jobs over the write log ``cell_mutations`` and ``table_admin_log``.

The catalog (tables, families, versions kept) comes from replaying the admin log.  Write
rules, per mutation in ``mutation_id`` order: a mutation on a table missing at the end of
the admin log, with an empty row key, a put to an undeclared family, or a put/modify
without a value is refused.  The version is the given one, or the write time in epoch
milliseconds.  See ``eventlens.operators.cells`` for how puts, row deletes and modifies
resolve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import admin
from eventlens.operators.cells import (
    CELL,
    DELETE_ROW,
    MODIFY,
    PUT,
    apply_log,
    judge,
    key_order,
    latest_cells,
    retained_versions,
    visible_versions,
    with_version,
)
from eventlens.session import ensure_checkpoint_dir, new_run_dir
from eventlens.sources.cellstore import CellStore
from eventlens.sources.tables import read_table

USER_PROFILE = "user_profile"
SCAN_COLUMNS = ["table_name", "row_key", "family", "qualifier", "value", "version"]
PROFILE_PAIRS = [
    ("Location", "city"), ("Location", "zone"),
    ("Score", "risk"), ("Score", "level"),
    ("History", "type"), ("History", "item"),
]


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return admin.catalog(admin.replay(read_table(spark, data_dir, "table_admin_log")))


def cell_admin_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables and families that exist after replaying the admin log, with versions kept."""
    return _catalog(spark, data_dir)


def cell_admin_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the admin log into the catalog of a new cell store, and read it from there."""
    store = CellStore(spark, new_run_dir(spark, "cell_admin"))
    store.write_catalog(_catalog(spark, data_dir))
    return store.catalog()


def cell_admin_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of every administration command, replayed in order."""
    return admin.outcomes(admin.replay(read_table(spark, data_dir, "table_admin_log")))


def _judged(spark: SparkSession, data_dir: str, ops: list[str], table: str | None = None) -> tuple[DataFrame, DataFrame]:
    catalog = _catalog(spark, data_dir)
    mutations = read_table(spark, data_dir, "cell_mutations").where(F.col("op").isin(ops))
    if table is not None:
        mutations = mutations.where(F.col("table_name") == table)
    # the judged log feeds several branches (puts, markers, modifies, refusals): write it
    # once to the checkpoint folder instead of re-reading and re-judging it per branch
    ensure_checkpoint_dir(spark)
    return judge(with_version(mutations), catalog).checkpoint(eager=True), catalog


def _scan(stored: DataFrame) -> DataFrame:
    return key_order(latest_cells(visible_versions(stored)).select(*SCAN_COLUMNS))


def cells_put_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value of every cell from the accepted puts, in key order."""
    judged, _ = _judged(spark, data_dir, [PUT])
    return _scan(apply_log(judged, with_deletes=False, with_modifies=False))


def cells_delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest visible cells after puts and whole-row deletes."""
    judged, _ = _judged(spark, data_dir, [PUT, DELETE_ROW])
    return _scan(apply_log(judged, with_modifies=False))


def cells_update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cells after puts and whole-row value updates."""
    judged, _ = _judged(spark, data_dir, [PUT, MODIFY])
    return _scan(apply_log(judged, with_deletes=False))


def store_state(spark: SparkSession, data_dir: str, table: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Stored layout after applying every accepted mutation (optionally of one table only; the
    filter is pushed to the scan)."""
    judged, catalog = _judged(spark, data_dir, [PUT, DELETE_ROW, MODIFY], table)
    return apply_log(judged), catalog


def cells_rejected_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mutation the store refuses, with the reason."""
    judged, _ = _judged(spark, data_dir, [PUT, DELETE_ROW, MODIFY])
    return judged.where(F.col("reason").isNotNull()).select(
        "mutation_id", "table_name", "op", "row_key", "family", "reason"
    )


def kept(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """What has to be stored: delete markers, and the newest visible versions of each cell, as many
    as its family keeps.  A marker hides all versions up to its own, so no older one returns."""
    return compacted(stored, catalog).unionByName(stored.where(F.col("op") == DELETE_ROW))


def apply_write_log(spark: SparkSession, data_dir: str, store_root: str) -> CellStore:
    """The store job: write the catalog, the refused mutations and the accepted writes."""
    store = CellStore(spark, store_root)
    judged, catalog = _judged(spark, data_dir, [PUT, DELETE_ROW, MODIFY])
    store.write_catalog(catalog)
    store.write(kept(apply_log(judged), catalog), judged.where(F.col("reason").isNotNull()))
    return store


def cell_store_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole write log to a fresh store and scan every visible latest cell."""
    store = apply_write_log(spark, data_dir, new_run_dir(spark, "cell_store"))
    return _scan(store.stored())


def get_rows(store: CellStore, table: str, keys: list[str]) -> DataFrame:
    """Point read of whole rows: each visible latest cell with its version, in key order."""
    return key_order(latest_cells(visible_versions(store.rows(table, keys)))).select(
        "row_key", "family", "qualifier", "value", "version"
    )


def get_cell(store: CellStore, table: str, row: str, family: str, qualifier: str) -> DataFrame:
    """Point read of one family:qualifier of one row (no row when nothing is visible)."""
    cell = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    stored = store.rows(table, [row]).where(cell | (F.col("op") == DELETE_ROW))
    return latest_cells(visible_versions(stored)).select("row_key", "family", "qualifier", "value")


def cells_get_row(spark: SparkSession, data_dir: str, table: str = USER_PROFILE,
                  keys: tuple[str, ...] = ("1", "2", "3", "5", "8", "nope", "1 ")) -> DataFrame:
    """Apply the write log to a new store and read some rows from it."""
    return get_rows(apply_write_log(spark, data_dir, new_run_dir(spark, "cell_rows")), table, list(keys))


def cells_get_cell(spark: SparkSession, data_dir: str, table: str = USER_PROFILE, row: str = "1",
                   family: str = "Score", qualifier: str = "risk") -> DataFrame:
    """Apply the write log to a new store and read one cell from it."""
    return get_cell(apply_write_log(spark, data_dir, new_run_dir(spark, "cell_rows")), table, row, family, qualifier)


def cells_retained_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version each cell keeps under its family's limit, newest first."""
    stored, catalog = store_state(spark, data_dir)
    return retained_versions(visible_versions(stored), catalog)


def cells_wide_pivot(spark: SparkSession, data_dir: str, table: str = USER_PROFILE) -> DataFrame:
    """One wide row per user-profile row key, a column per declared family:qualifier."""
    stored, _ = store_state(spark, data_dir, table=table)
    latest = latest_cells(visible_versions(stored))
    cols = [
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value"))).alias(
            f"{fam.lower()}_{qual}"
        )
        for fam, qual in PROFILE_PAIRS
    ]
    return latest.groupBy("row_key").agg(*cols, F.max("version").alias("last_version"))


def compacted(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Retained versions in the stored layout (no markers, no hidden or surplus versions)."""
    kept = retained_versions(visible_versions(stored), catalog, keep_seq=True)
    return kept.select(*CELL, "version", "value", F.lit(PUT).alias("op"), "seq")


def cells_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the write log, then rewrite the store keeping only retained versions."""
    store = apply_write_log(spark, data_dir, new_run_dir(spark, "cell_compact"))
    store.replace_all(compacted(store.stored(), store.catalog()))
    return store.stored().select(*CELL, "version", "value")
