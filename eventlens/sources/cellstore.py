"""A wide-column store as three ordinary tables in the session's catalog.

``cells`` holds stored puts and delete markers, ``families`` the tables with their families, and
``refused`` the mutations that broke a rule.  Writers only append.  Applying the same mutations
again appends equal rows, which readers count once, so a stream can repeat a batch after a
restart.  Compaction writes the cells to a new folder and points the table there, which the
catalog does in one step; readers see either all old or all new files.

Cells are written in key order and with Bloom filters on the row key, so a point read skips
nearly all row groups.  After compaction a row lies in one file, or a few neighbouring ones.

In a catalog that outlives the session, a store is found again by its folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.cells import CELL, STORED_COLUMNS

STORED_SCHEMA = (
    "table_name string, row_key string, family string, qualifier string, version bigint, "
    "value string, op string, seq bigint"
)
FAMILIES_SCHEMA = "table_name string, family string, max_versions int"
REFUSED_SCHEMA = "mutation_id bigint, table_name string, op string, row_key string, family string, reason string"
REFUSED_COLUMNS = ["mutation_id", "table_name", "op", "row_key", "family", "reason"]
BLOOM_FILTER = {"parquet.bloom.filter.enabled#row_key": "true"}


class CellStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        name = hashlib.sha256(self.root.encode()).hexdigest()[:16]
        self.cells, self.families, self.refused = (f"{kind}_{name}" for kind in ("cells", "families", "refused"))
        options = ", ".join(f"'{option}' = '{value}'" for option, value in BLOOM_FILTER.items())
        for table, schema in ((self.cells, STORED_SCHEMA), (self.families, FAMILIES_SCHEMA), (self.refused, REFUSED_SCHEMA)):
            folder = f"{self.root}/{table}".replace("'", "\\'")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet OPTIONS ({options}) LOCATION '{folder}'")

    def _table(self, name: str) -> DataFrame:
        # A session remembers a table's files; streams write in a session of their own.
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def write_catalog(self, catalog: DataFrame) -> None:
        catalog.select("table_name", "family", "max_versions").write.insertInto(self.families, overwrite=True)

    def catalog(self) -> DataFrame:
        return self._table(self.families)

    def write(self, stored: DataFrame, refused: DataFrame | None = None) -> None:
        _in_key_order(stored).write.insertInto(self.cells)
        if refused is not None:
            refused.select(*REFUSED_COLUMNS).write.insertInto(self.refused)

    def stored(self) -> DataFrame:
        """All stored puts and delete markers."""
        return self._table(self.cells)

    def rows(self, table: str, keys: list[str]) -> DataFrame:
        """What is stored of some rows; only the row groups that may hold them are read."""
        return self.stored().where((F.col("table_name") == table) & F.col("row_key").isin(keys))

    def rejected(self) -> DataFrame:
        return self._table(self.refused).distinct()

    def replace_all(self, stored: DataFrame) -> None:
        """Let ``stored`` take the place of all cells."""
        folder = f"{self.root}/cells_{uuid.uuid4().hex}"
        _in_key_order(stored).write.options(**BLOOM_FILTER).parquet(folder)
        quoted = folder.replace("'", "\\'")
        self.spark.sql(f"ALTER TABLE {self.cells} SET LOCATION '{quoted}'")


def _in_key_order(stored: DataFrame) -> DataFrame:
    """Sorted by cell and dealt over tasks by it; the version splits cells with many versions."""
    return stored.select(*STORED_COLUMNS).repartitionByRange(*CELL, "version").sortWithinPartitions(*CELL, "version")
