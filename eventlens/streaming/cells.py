"""The write log applied to the cell store as a stream.

Each micro-batch is validated against the catalog (refusals go to the store's side
table), and its accepted puts, delete markers and expanded modifies are appended to the
store.  A batch that is applied again after a restart appends equal rows, which count once.
Modifies are expanded against the row's cells already in the store plus the batch's own writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import admin
from eventlens.operators.cells import DELETE_ROW, MODIFY, PUT, as_stored, expand_modifies, judge, with_version
from eventlens.plans.cells import _scan, kept
from eventlens.session import new_run_dir
from eventlens.sources.cellstore import CellStore
from eventlens.sources.tables import read_table, stream_table


class CellSink:
    def __init__(self, store: CellStore):
        self.store = store

    def process(self, batch: DataFrame, batch_id: int) -> None:
        judged = judge(with_version(batch), self.store.catalog()).checkpoint(eager=True)
        accepted = judged.where(F.col("reason").isNull())
        stored = as_stored(accepted.where(F.col("op").isin(PUT, DELETE_ROW)))
        modifies = accepted.where(F.col("op") == MODIFY)
        if modifies.limit(1).count():
            earlier = self.store.stored().join(
                modifies.select("table_name", "row_key").distinct(), ["table_name", "row_key"], "left_semi"
            ).where(F.col("op").isin(PUT, DELETE_ROW))
            stored = stored.unionByName(expand_modifies(earlier.unionByName(stored), modifies))
        self.store.write(kept(stored, self.store.catalog()), judged.where(F.col("reason").isNotNull()))


def run(spark: SparkSession, source: DataFrame, catalog: DataFrame, root: str) -> CellStore:
    store = CellStore(spark, root + "/store")
    store.write_catalog(catalog)
    query = (
        source.writeStream.foreachBatch(CellSink(store).process)
        .option("checkpointLocation", root + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def stream_cell_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan of the store after streaming the whole write log into it."""
    catalog = admin.catalog(admin.replay(read_table(spark, data_dir, "table_admin_log")))
    store = run(spark, stream_table(spark, data_dir, "cell_mutations"), catalog, new_run_dir(spark, "cell_sink"))
    return _scan(store.stored())
