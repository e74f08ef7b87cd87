"""Cell-store jobs against the sequential model in ``cell_model``, on the sf0.01 tables and
on the copy with nulls and repeated keys."""

from __future__ import annotations

import os
import random
from collections import Counter
from urllib.parse import urlparse

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.operators import cells as ops
from eventlens.plans import cells
from eventlens.session import new_run_dir
from eventlens.sources.cellstore import STORED_SCHEMA, CellStore
from tests import cell_model
from tests.compare import spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    d = os.path.join(data_root(), request.param)
    admin = pd.read_parquet(f"{d}/table_admin_log.parquet")
    admin["families"] = admin["families"].map(lambda a: None if a is None else list(a))
    log = pd.read_parquet(f"{d}/cell_mutations.parquet")
    log = log.astype(object).where(pd.notnull(log), None)
    return d, admin, log


def _same(df, rows):
    _, got = spark_rows(df)
    assert got == Counter(tuple(r) for r in rows)
    return sum(got.values())


def test_admin(spark, data):
    d, admin, _ = data
    tables, outcomes = cell_model.replay_admin(admin)
    fam_rows = [(t, f, k) for t, fams in tables.items() for f, k in fams.items()]
    assert _same(cells.cell_admin_replay(spark, d), fam_rows) > 0
    assert _same(cells.cell_admin_outcomes(spark, d), outcomes) == len(admin)


def test_put_scan(spark, data):
    d, admin, log = data
    w, dl, _, _ = cell_model.run_log(admin, log, ("put",))
    df = cells.cells_put_scan(spark, d)
    assert _same(df, cell_model.latest_rows(cell_model.visible(w, {}))) > 0
    keys = [tuple(r[:4]) for r in df.collect()]
    assert keys == sorted(keys, key=lambda k: tuple((x is not None, (x or "").encode()) for x in k))


def test_delete_rows(spark, data):
    d, admin, log = data
    w, dl, _, _ = cell_model.run_log(admin, log, ("put", "delete_row"))
    assert _same(cells.cells_delete_rows(spark, d), cell_model.latest_rows(cell_model.visible(w, dl))) > 0


def test_update_rows(spark, data):
    d, admin, log = data
    w, dl, _, _ = cell_model.run_log(admin, log, ("put", "modify"))
    assert _same(cells.cells_update_rows(spark, d), cell_model.latest_rows(cell_model.visible(w, {}))) > 0


def test_store_apply_and_reads(spark, data):
    d, admin, log = data
    w, dl, rejected, tables = cell_model.run_log(admin, log)
    vis = cell_model.visible(w, dl)
    latest = cell_model.latest_rows(vis)
    assert _same(cells.cell_store_apply(spark, d), latest) > 0
    assert _same(cells.cells_rejected_writes(spark, d), rejected) > 0
    keys = {"1", "2", "3", "5", "8", "nope", "1 "}
    assert _same(cells.cells_get_row(spark, d), [r[1:] for r in latest if r[0] == "user_profile" and r[1] in keys])
    assert _same(cells.cells_get_cell(spark, d),
                 [r[1:5] for r in latest if r[:4] == ("user_profile", "1", "Score", "risk")])
    retained = cell_model.retained_rows(vis, tables)
    assert _same(cells.cells_retained_versions(spark, d), retained) > 0
    assert _same(cells.cells_compact(spark, d), [r[:6] for r in retained]) > 0


def test_point_reads_touch_few_row_groups(spark):
    """However many rows the table has, a compacted store keeps each in one place."""
    store = CellStore(spark, new_run_dir(spark, "point_reads"))
    put = [F.lit("t").alias("table_name"), F.col("id").cast("string").alias("row_key"), F.lit("F").alias("family"), F.lit("q").alias("qualifier")]
    for batch in range(3):
        log = spark.range(batch * 3000, batch * 3000 + 4000).select(
            *put, F.lit(batch).cast("long").alias("version"), F.lit(f"v{batch}").alias("value"), F.lit("put").alias("op"), F.col("id").alias("seq")
        )
        store.write(log)
    before = cells.get_rows(store, "t", ["3500"]).collect()
    assert [tuple(r) for r in before] == [("3500", "F", "q", "v1", 1)]
    catalog = spark.createDataFrame([("t", "F", 1)], "table_name string, family string, max_versions int")
    # As many files as a large table has.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store.replace_all(cells.compacted(store.stored(), catalog))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert cells.get_rows(store, "t", ["3500"]).collect() == before
    ranges = []
    for file in store.stored().inputFiles():
        footer = pq.ParquetFile(urlparse(file).path).metadata
        ranges += [footer.row_group(i).column(1).statistics for i in range(footer.num_row_groups)]
    assert len(ranges) == 8 and sum(r.min <= "3500" <= r.max for r in ranges) == 1


def test_hot_row_with_many_puts_between_modifies(spark, monkeypatch):
    """One row holds most writes, over many spans of write ids (made-up log)."""
    monkeypatch.setattr(ops, "SPAN", 7)
    draw = random.Random(5)
    stored, modifies, newest, hidden, wanted = [], [], {}, None, []
    for seq in range(400):
        row, version, kind = draw.choice("aaaab"), draw.randrange(1000), draw.random()
        cells_of = newest.setdefault(row, {})
        if kind < 0.8:
            cell = draw.choice([("F", "x"), ("F", None), ("G", "y")])
            stored.append(("t", row, *cell, version, "v", "put", seq))
            cells_of[cell] = max(cells_of.get(cell, version), version)
        elif kind < 0.85:
            stored.append(("t", row, None, None, version // 2, None, "delete_row", seq))
            hidden = {**(hidden or {}), row: max((hidden or {}).get(row, -1), version // 2)}
        else:
            modifies.append(("t", row, version, f"m{seq}", seq))
            for cell, top in list(cells_of.items()):
                if top > (hidden or {}).get(row, -1):
                    wanted.append(("t", row, *cell, version, f"m{seq}", "put", seq))
                    cells_of[cell] = max(top, version)
    log = spark.createDataFrame(stored, STORED_SCHEMA)
    mods = spark.createDataFrame(modifies, "table_name string, row_key string, v long, value string, mutation_id long")
    found = [tuple(r) for r in ops.expand_modifies(log, mods).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str) and len(wanted) > 50
