"""Streams over several micro-batches, across a restart, and with a replayed batch.

The input tables are split by arrival time into files that the file source reads one per
micro-batch; results must equal the SQL statements of the results, whatever the batch boundaries.
"""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlens.plans import feed_sql, hot_items, hot_items_sql, lines_sql, logins_sql
from eventlens.plans.cells import cell_store_apply
from eventlens.operators import admin
from eventlens.session import new_run_dir
from eventlens.sources.tables import BEHAVIOR_FEED_SCHEMA, read_table, stream_table
from eventlens.streaming import cells as stream_cells
from eventlens.streaming import hot_items as stream_hot
from eventlens.streaming import lines as stream_lines
from eventlens.streaming import logins as stream_logins
from eventlens.streaming.feed import decode_topic, follow_positions, land_topic
from eventlens.streaming.state import BatchFolders
from tests.compare import assert_same, duck, spark_rows


def split_by_arrival(src: str, table: str, order: list[str], parts: int, dest: str) -> list[str]:
    """Write ``table`` as ``parts`` files in arrival order under ``dest/<table>.parquet/``."""
    tbl = pq.read_table(f"{src}/{table}.parquet").sort_by([(c, "ascending") for c in order])
    keys = list(zip(*[tbl.column(c).to_pylist() for c in order]))
    folder = f"{dest}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    n = tbl.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    # keep rows with equal arrival keys (landing copies) in one file
    for i in range(1, parts):
        while 0 < bounds[i] < n and keys[bounds[i]] == keys[bounds[i] - 1]:
            bounds[i] += 1
    files = []
    for i in range(parts):
        f = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(tbl.slice(bounds[i], bounds[i + 1] - bounds[i]), f)
        files.append(f)
    return files


def hide(files):
    """Move files out of the source folder so the stream does not see them yet; returns a
    function that puts them back (with later modification times)."""
    later = os.path.join(os.path.dirname(os.path.dirname(files[0])), "later")
    os.makedirs(later, exist_ok=True)
    moved = [(f, os.path.join(later, os.path.basename(f))) for f in files]
    for f, g in moved:
        os.rename(f, g)

    def restore():
        for k, (f, g) in enumerate(moved):
            os.rename(g, f)
            os.utime(f, (2_000_000_000 + k, 2_000_000_000 + k))
    return restore


def order_mtimes(files):
    for k, f in enumerate(files):
        os.utime(f, (1_900_000_000 + k, 1_900_000_000 + k))


def replay_last_batch(root: str) -> None:
    """Forget the commit of the last micro-batch, so the next start runs it again."""
    commits = sorted(glob.glob(f"{root}/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), "." + os.path.basename(last) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_hot_items_restart_and_replay(spark, sf001, con):
    scratch = tempfile.mkdtemp(prefix="hot-stream-")
    files = split_by_arrival(sf001, "behavior_feed", ["received_at", "offset"], 4, scratch)
    order_mtimes(files)
    restore = hide(files[2:])
    root = scratch + "/run"

    def src():
        return stream_table(spark, scratch, "behavior_feed", max_files_per_trigger=1)

    stream_hot.run(spark, src(), root, close_at_end=False)
    restore()
    stream_hot.run(spark, src(), root, close_at_end=False)
    replay_last_batch(root)
    job = stream_hot.run(spark, src(), root, close_at_end=True)
    assert len(job.folders.batches("progress")) == 4
    assert_same(job.counts(), con, hot_items_sql.STREAM_ITEM_WINDOW_COUNTS)
    assert_same(job.ranks(), con, hot_items_sql.STREAM_HOT_ITEMS_TOPN)
    assert_same(job.reports(), con, hot_items_sql.HOT_ITEMS_STREAM)
    assert_same(job.late_views(), con, hot_items_sql.LATE_VIEW_DROPS)
    assert_same(job.counts(include_final=False), con, hot_items_sql.STREAM_CLOSED_WINDOWS)


def state_rows(spark, checkpoint):
    return spark.read.format("statestore").option("operatorId", 0).load(checkpoint).count()


@pytest.mark.parametrize(("job", "sql"), [(land_topic, feed_sql.BEHAVIOR_FEED_LANDING), (follow_positions, feed_sql.TOPIC_READ_POSITIONS)])
def test_topic_restart_and_replay(spark, sf0001, job, sql):
    """Copies in other micro-batches count once, and keys of old records are forgotten."""
    scratch = tempfile.mkdtemp(prefix="topic-stream-")
    files = split_by_arrival(sf0001, "behavior_feed", ["received_at", "offset"], 4, scratch)
    # Each file begins with the last records of the one before.
    for before, file in list(zip(files, files[1:]))[::-1]:
        pq.write_table(pa.concat_tables([pq.read_table(before).slice(pq.read_metadata(before).num_rows - 50), pq.read_table(file)]), file)
    order_mtimes(files)
    restore = hide(files[2:])
    root = scratch + "/run"

    def src():
        return stream_table(spark, scratch, "behavior_feed", max_files_per_trigger=1)

    job(spark, src(), root)
    restore()
    job(spark, src(), root)
    replay_last_batch(root)
    assert_same(job(spark, src(), root), duck(sf0001), sql)
    records = sum(pq.read_metadata(f).num_rows for f in files)
    assert 0 < state_rows(spark, root + "/checkpoint") < records / 3


def test_login_alerts_restart_and_replay(spark, sf001, con):
    scratch = tempfile.mkdtemp(prefix="login-stream-")
    files = split_by_arrival(sf001, "login_lines", ["received_at", "line_id"], 5, scratch)
    order_mtimes(files)
    restore = hide(files[3:])
    root = scratch + "/run"

    def src():
        return stream_table(spark, scratch, "login_lines", max_files_per_trigger=1)

    stream_logins.run(spark, src(), root)
    restore()
    replay_last_batch(root)
    job = stream_logins.run(spark, src(), root)
    assert_same(job.alerts(), con, logins_sql.LOGIN_FAIL_ALERT_STREAM)
    assert_same(job.late_lines(), con, logins_sql.LOGIN_LATE_LINES)


def test_line_count_stream_restart(spark, sf001, con):
    scratch = tempfile.mkdtemp(prefix="lines-stream-")
    files = split_by_arrival(sf001, "word_lines", ["line_id"], 3, scratch)
    order_mtimes(files)
    restore = hide(files[2:])
    root = scratch + "/run"

    def src():
        return stream_table(spark, scratch, "word_lines", max_files_per_trigger=1)

    stream_lines.running_line_counts(spark, src(), root)
    restore()
    replay_last_batch(root)
    counts = stream_lines.running_line_counts(spark, src(), root)
    assert_same(counts, con, lines_sql.LINE_COUNTS)
    copied = stream_lines.copy_lines(spark, src().drop("line_id"), scratch + "/copy")
    assert_same(copied, con, lines_sql.TEXT_SCAN)


def test_cell_sink_replay(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="cell-stream-")
    files = split_by_arrival(sf001, "cell_mutations", ["mutation_id"], 4, scratch)
    order_mtimes(files)
    catalog = admin.catalog(admin.replay(read_table(spark, sf001, "table_admin_log")))
    root = scratch + "/run"

    def src():
        return stream_table(spark, scratch, "cell_mutations", max_files_per_trigger=1)

    stream_cells.run(spark, src(), catalog, root)
    replay_last_batch(root)
    store = stream_cells.run(spark, src(), catalog, root)
    from eventlens.plans.cells import _scan
    _, got = spark_rows(_scan(store.stored()))
    _, want = spark_rows(cell_store_apply(spark, sf001))
    assert got == want and sum(got.values()) > 0


def test_text_file_stream(spark, tmp_path):
    src = tmp_path / "inbox"
    src.mkdir()
    # made up for the test: two small uploaded files
    (src / "a.txt").write_text("oak\nelm\noak\n\n tavo\n")
    (src / "b.txt").write_text("fir\nelm")
    lines = stream_lines.copy_lines(spark, stream_lines.read_text_stream(spark, str(src)), str(tmp_path / "run"))
    got = sorted((r.file_name.rsplit("/", 1)[-1], r.line) for r in lines.collect())
    assert got == [("a.txt", ""), ("a.txt", " tavo"), ("a.txt", "elm"), ("a.txt", "oak"), ("a.txt", "oak"), ("b.txt", "elm"), ("b.txt", "fir")]


def view(offset, item, ts_s, arrived_s):
    return offset, 0, None, f"1,{item},3,pv,{ts_s}", datetime.fromtimestamp(arrived_s, UTC)


def land(spark, folder, rows):
    """Add one file of made-up records to a landed topic."""
    spark.createDataFrame(rows, BEHAVIOR_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/behavior_feed.parquet")


def test_corrections_leave_the_true_ranking_in_the_store(spark, sf0001):
    job = stream_hot._run_over_feed(spark, sf0001, with_cells=True)
    corrected = job.correct(hot_items.item_window_counts(spark, sf0001)).count()
    true = hot_items.hot_items_topn(spark, sf0001).selectExpr("string(window_end_ms)", "string(rnk)", "string(item_id)")
    stored = stream_hot.window_rank_cells(job).select("row_key", "qualifier", "value")
    assert corrected > 0 and sorted(stored.collect()) == sorted(true.collect())


def test_new_data_after_end_of_input(spark, tmp_path):
    """No window is reported twice, copies in later batches count once, and a time that no
    timestamp can hold changes nothing else."""
    folder, root = str(tmp_path / "data"), str(tmp_path / "run")
    t = 1_700_000_000
    first = [view(i, 5, t + i, t + i) for i in range(20)]
    land(spark, folder, [*first, view(50, 5, 2**63 - 1, t + 5)])
    before = stream_hot.run(spark, stream_table(spark, folder, "behavior_feed"), root).ranks().collect()
    assert len(before) == 12 and all(r.cnt == 20 for r in before)
    later = [view(100 + i, 6, t + 1800 + i, t + 1800 + i) for i in range(5)]
    land(spark, folder, [*first[:3], *later])
    job = stream_hot.run(spark, stream_table(spark, folder, "behavior_feed"), root)
    after = job.ranks().collect()
    windows = [r.window_end_ms for r in after]
    assert len(set(windows)) == len(windows) and set(before) <= set(after)
    assert sorted(r.cnt for r in after if r not in before) == [5] * 6
    assert job.landed().count() == 26
    assert stream_hot.run(spark, stream_table(spark, folder, "behavior_feed"), root).ranks().count() == len(after)


def test_topic_is_read_on_from_where_it_ended(spark, tmp_path):
    folder, root = str(tmp_path / "data"), str(tmp_path / "run")
    for part in range(2):
        land(spark, folder, [view(10 * part + i, 5, i, i) for i in range(10)])
        found = decode_topic(spark, stream_table(spark, folder, "behavior_feed"), root)
        assert found.count() == 10 * part + 10
    assert spark.read.parquet(root + "/records").count() == 20


def test_hourly_rows_lie_in_few_files(spark):
    folders = BatchFolders(spark, new_run_dir(spark, "hours"))
    rows = spark.range(2000).selectExpr("id", "timestamp_seconds(id * 60) at").repartition(16)
    folders.write_hourly(rows, "rows", 0, "at")
    stored = folders.read_hours("rows", "id bigint, at timestamp", 0, 33)
    assert stored.count() == 2000 and len(stored.inputFiles()) <= 34 + 8


def test_corrections_count_the_whole_feed_once(spark, tmp_path):
    """A made-up feed with two late views; the true counts, the costly part, are worked out once."""
    t = 1_700_000_100
    land(spark, str(tmp_path), [view(1, 5, t, t), view(2, 5, t + 3000, t + 3000), view(3, 6, t, t + 3001), view(4, 6, t, t + 3002)])
    catalog = spark.createDataFrame([("window_rank", "Top", 1)], "table_name string, family string, max_versions int")
    job = stream_hot.run(spark, stream_table(spark, str(tmp_path), "behavior_feed"), str(tmp_path / "run"), catalog)
    counts, read = hot_items.item_window_counts(spark, str(tmp_path)), spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    found = job.correct(counts.mapInArrow(watched, counts.schema)).collect()
    # The late views are those of item 6, and their first 9 windows were closed.
    assert {r.window_end_ms for r in found} == {(t - t % 300 + n * 300) * 1000 for n in range(1, 10)}
    assert {r.missed_views for r in found} == {2}
    assert read.value == counts.count()
