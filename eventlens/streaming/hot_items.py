"""The flagship stream: per closed sliding hour window, the five most viewed items.

Per micro-batch (see ``eventlens.streaming`` for the state discipline):

1. land the batch (dedup, strict parse, quarantine) - ``streaming.feed``;
2. per-record watermark = highest earlier event time (this batch in arrival order,
   seeded with the maximum carried from earlier batches) minus 3 s;
3. a view is left out of every window whose end is at or behind its watermark (recorded
   in the ``late_views`` side output) and still counts in its other windows;
4. the views and the open-window counts carried from the previous batch are added up to
   running counts per item;
5. windows whose end is now at or behind the stream watermark are final: they are
   ranked, rendered, written (rankings, counts, text reports, ``window_rank`` cells) and
   leave the state.  No later record can reach a closed window, because its own
   watermark is at least the stream watermark.

End of input closes every window still open (``close_all``); that pass is written as
batch ``final-<last batch>``.  Open state holds at most one hour of windows - it does not grow with
the length of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import floor_to, is_usual_time
from eventlens.operators import admin
from eventlens.operators.arrival import prior_max
from eventlens.operators.cells import judge, latest_cells, visible_versions, with_version
from eventlens.operators.windows import FIVE_MINUTES_S, HOUR_S, each_window, running_stretches, window_changes
from eventlens.plans.feed import ARRIVAL_ORDER, VIEW, WATERMARK_DELAY_S
from eventlens.plans.hot_items import item_window_counts, rank_items, render_reports
from eventlens.session import new_run_dir
from eventlens.sources.cellstore import CellStore
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming.feed import land_batch
from eventlens.streaming.state import FINAL, BatchFolders

PROGRESS_SCHEMA = "max_ts bigint, closed_s bigint"
# An item's count in every window from the end ``_from`` to the last one before ``_next``.
COUNTS_SCHEMA = "item_id bigint, _from bigint, _next bigint, cnt bigint"
RANKS_SCHEMA = "window_end_ms bigint, rnk bigint, item_id bigint, cnt bigint"
REPORTS_SCHEMA = "window_end_ms bigint, report string"
LATE_SCHEMA = (
    "partition int, offset bigint, item_id bigint, ts_s bigint, watermark_s bigint, windows_dropped int"
)
WINDOW_RANK_TABLE = "window_rank"
WINDOW_RANK_FAMILY = "Top"


class HotItemsStream:
    """State and outputs of one hot-items stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame | None = None,
                 delay_s: int = WATERMARK_DELAY_S, n: int = 5, land_typed: bool = True):
        self.spark = spark
        self.root = root
        self.folders = BatchFolders(spark, root + "/state")
        self.delay_s = delay_s
        self.n = n
        self.land_typed = land_typed
        self.cells = None
        if catalog is not None:
            self.cells = CellStore(spark, root + "/cells")
            self.cells.write_catalog(catalog)

    # -- per micro-batch -----------------------------------------------------------
    def _carried(self, batch_id: int) -> tuple[DataFrame, int | None, int | None]:
        """From the batch before: counts of open windows, the highest event time, and the end
        of the last window that an end of input closed."""
        nothing = self.spark.createDataFrame([], COUNTS_SCHEMA)
        if batch_id == 0:
            return nothing, None, None
        # An end of input after that batch closed all its windows.
        ended = self.folders.read("ended", PROGRESS_SCHEMA, batch_id - 1).first()
        row = ended or self.folders.read("progress", PROGRESS_SCHEMA, batch_id - 1).first()
        return nothing if ended else self.folders.read("open", COUNTS_SCHEMA, batch_id - 1), row["max_ts"], row["closed_s"]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        open_before, carried, closed_s = self._carried(batch_id)
        events = land_batch(batch, batch_id, self.folders, self.land_typed)
        events = events.where(is_usual_time(F.col("ts_s")))
        seed = F.lit(carried).cast("bigint")
        marked = prior_max(
            events.select("partition", "offset", "received_at", "item_id", "behavior", "ts_s"),
            ARRIVAL_ORDER, "ts_s", "prior_max_ts", seed=seed,
        ).withColumn(
            "watermark_s", F.greatest(F.col("prior_max_ts") - F.lit(self.delay_s), F.lit(closed_s).cast("bigint"))
        ).checkpoint(eager=True)
        pane = floor_to(F.col("ts_s"), FIVE_MINUTES_S)
        windows = HOUR_S // FIVE_MINUTES_S
        behind = F.coalesce((floor_to(F.col("watermark_s"), FIVE_MINUTES_S) - pane) / FIVE_MINUTES_S, F.lit(0))
        views = marked.where(F.col("behavior") == VIEW).select(
            "partition", "offset", "item_id", "ts_s", "watermark_s",
            F.greatest(F.lit(0), F.least(F.lit(windows), behind)).cast("int").alias("windows_dropped"),
        )
        self.folders.write(views.where("windows_dropped > 0"), "late_views", batch_id)
        first_end = pane + (F.col("windows_dropped") + 1) * FIVE_MINUTES_S
        changes = views.where(F.col("windows_dropped") < windows).select(
            "item_id", window_changes(first_end, pane + HOUR_S + FIVE_MINUTES_S, cnt=F.lit(1))
        )
        carried_changes = open_before.select("item_id", window_changes(F.col("_from"), F.col("_next"), cnt=F.col("cnt")))
        # Kept as stretches of windows, which are fewer than the windows themselves.
        counts = running_stretches(changes.unionByName(carried_changes), ["item_id"], ["cnt"]).checkpoint(eager=True)

        batch_max = marked.agg(F.max("ts_s")).first()[0]
        top = [v for v in (carried, batch_max) if v is not None]
        new_max = max(top) if top else None
        # Without any event there are no counts either.
        first_open = F.lit(((new_max or 0) - self.delay_s) // FIVE_MINUTES_S * FIVE_MINUTES_S + FIVE_MINUTES_S)
        closed = counts.where(F.col("_from") < first_open).withColumn("_next", F.least("_next", first_open))
        self._emit(closed, str(batch_id))
        still_open = counts.where(F.col("_next") > first_open).withColumn("_from", F.greatest("_from", first_open))
        self.folders.write(still_open, "open", batch_id)
        self.folders.write(self.spark.createDataFrame([(new_max, closed_s)], PROGRESS_SCHEMA), "progress", batch_id)

    def _emit(self, closed: DataFrame, batch_id: str) -> None:
        ranked = rank_items(_per_window(closed), self.n).checkpoint(eager=True)
        self.folders.write(closed, "counts", batch_id)
        self.folders.write(ranked, "ranks", batch_id)
        reports = render_reports(ranked)
        self.folders.write(reports, "reports", batch_id)
        self.folders.write(reports.orderBy("window_end_ms").select("report"), "reports_text", batch_id, "text")
        if self.cells is not None:
            self._write_cells(ranked)

    def _write_cells(self, ranked: DataFrame, revision: int = 0) -> None:
        """Rankings as ``window_rank`` cells: row = window end, Top:<rank> = item id.  A higher
        ``revision`` replaces what a lower one wrote."""
        mutations = ranked.select(
            F.lit(WINDOW_RANK_TABLE).alias("table_name"),
            F.col("window_end_ms").cast("string").alias("row_key"),
            F.lit(WINDOW_RANK_FAMILY).alias("family"),
            F.col("rnk").cast("string").alias("qualifier"),
            F.col("window_end_ms").alias("version"),
            F.col("item_id").cast("string").alias("value"),
            F.lit("put").alias("op"),
            (F.col("window_end_ms") + revision).alias("mutation_id"),
            F.lit(None).cast("timestamp").alias("written_at"),
        )
        judged = judge(with_version(mutations), self.cells.catalog())
        stored = judged.where(F.col("reason").isNull()).select(
            "table_name", "row_key", "family", "qualifier", F.col("v").alias("version"), "value", "op",
            F.col("mutation_id").alias("seq"),
        )
        self.cells.write(stored, judged.where(F.col("reason").isNotNull()))

    # -- end of input ------------------------------------------------------------------
    def close_all(self) -> None:
        """End of input: every open window is final.  A later run goes on behind them: views of
        a window that was closed here are late, so no window is ever reported twice."""
        last = self.folders.last("progress")
        if last is None:
            return
        open_now = self.folders.read("open", COUNTS_SCHEMA, last)
        self._emit(open_now, f"{FINAL}-{last}")
        progress = self.folders.read("progress", PROGRESS_SCHEMA, last)
        ends = open_now.agg((F.max("_next") - FIVE_MINUTES_S).alias("end_s"))
        self.folders.write(
            progress.crossJoin(ends).select("max_ts", F.greatest("closed_s", "end_s").alias("closed_s")), "ended", last
        )

    def correct(self, true_counts: DataFrame) -> DataFrame:
        """Write the ranking by ``true_counts`` over those published ones that late views changed.

        Returns the corrected windows' ranks, old and new, with the views that the stream missed.
        """
        old = self.ranks().select("window_end_ms", "rnk", F.col("item_id").alias("old_item_id"), F.col("cnt").alias("old_cnt"))
        # A late view is missing in the first of its windows.
        pane = floor_to(F.col("ts_s"), FIVE_MINUTES_S)
        without_it = F.sequence(pane + FIVE_MINUTES_S, pane + F.col("windows_dropped") * FIVE_MINUTES_S, F.lit(FIVE_MINUTES_S).cast("bigint"))
        missed = self.late_views().select(F.explode(without_it).alias("end_s")).groupBy(
            (F.col("end_s") * 1000).alias("window_end_ms")
        ).agg(F.count("*").alias("missed_views"))
        # Windows without late views have the right ranking already.  They go after the ranking, which
        # leaves few rows; before it, the counts of all items would have to be joined.
        new = rank_items(true_counts, self.n).join(missed, "window_end_ms")
        both = new.join(old, ["window_end_ms", "rnk"], "left").checkpoint()
        same = F.col("item_id").eqNullSafe(F.col("old_item_id")) & F.col("cnt").eqNullSafe(F.col("old_cnt"))
        changed = both.where(~same).select("window_end_ms").distinct()
        corrected = both.join(changed, "window_end_ms", "left_semi")
        self._write_cells(corrected, revision=1)
        return corrected.select(
            "window_end_ms", "rnk", "old_item_id", "old_cnt",
            F.col("item_id").alias("new_item_id"), F.col("cnt").alias("new_cnt"), "missed_views",
        )

    # -- results -------------------------------------------------------------------------
    def reports(self) -> DataFrame:
        return self.folders.read("reports", REPORTS_SCHEMA).drop("batch")

    def ranks(self) -> DataFrame:
        return self.folders.read("ranks", RANKS_SCHEMA).drop("batch")

    def counts(self, include_final: bool = True) -> DataFrame:
        return _per_window(self.folders.read("counts", COUNTS_SCHEMA, exclude_final=not include_final))

    def late_views(self) -> DataFrame:
        return self.folders.read("late_views", LATE_SCHEMA).drop("batch")

    def landed(self) -> DataFrame:
        from eventlens.streaming.feed import LANDED_SCHEMA
        return self.folders.read("events", LANDED_SCHEMA).drop("batch")


def _per_window(counts: DataFrame) -> DataFrame:
    """(window_end_ms, item_id, cnt) for stored counts."""
    return each_window(counts).select((F.col("window_end_s") * 1000).alias("window_end_ms"), "item_id", "cnt")


def run(spark: SparkSession, source: DataFrame, root: str, catalog: DataFrame | None = None,
        close_at_end: bool = True, land_typed: bool = True) -> HotItemsStream:
    """Run the stream over everything available in ``source`` (landed-shape records) and
    stop; a later call with the same ``root`` resumes from the checkpoint.  With
    ``land_typed`` the accepted events are also appended to the typed ``events`` table."""
    job = HotItemsStream(spark, root, catalog, land_typed=land_typed)
    query = (
        source.writeStream.foreachBatch(job.process)
        .option("checkpointLocation", root + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if close_at_end:
        job.close_all()
    return job


def _run_over_feed(spark: SparkSession, data_dir: str, with_cells: bool = False,
                   close_at_end: bool = True) -> HotItemsStream:
    catalog = admin.catalog(admin.replay(read_table(spark, data_dir, "table_admin_log"))) if with_cells else None
    return run(spark, stream_table(spark, data_dir, "behavior_feed"), new_run_dir(spark, "hot_items_stream"),
               catalog, close_at_end, land_typed=False)


def hot_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship stream: one text ranking per window, written when the window closes."""
    return _run_over_feed(spark, data_dir).reports()


def stream_item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final streaming counts per (window, item), late views left out of closed windows."""
    return _run_over_feed(spark, data_dir).counts()


def stream_hot_items_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming top five per window, each window ranked once, when it closes."""
    return _run_over_feed(spark, data_dir).ranks()


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the windows the stream closed by itself (end of input closes nothing)."""
    return _run_over_feed(spark, data_dir, close_at_end=False).counts(include_final=False)


def late_view_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output: views left out of at least one already-closed window."""
    return _run_over_feed(spark, data_dir).late_views()


def hot_items_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rankings that miss late views, corrected in the store by the whole feed."""
    return _run_over_feed(spark, data_dir, with_cells=True).correct(item_window_counts(spark, data_dir))


def hot_items_cell_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan of the ``window_rank`` cells written by the stream, one per ranked item."""
    return window_rank_cells(_run_over_feed(spark, data_dir, with_cells=True))


def window_rank_cells(job: HotItemsStream) -> DataFrame:
    stored = job.cells.stored().where(F.col("table_name") == WINDOW_RANK_TABLE)
    return latest_cells(visible_versions(stored)).select("row_key", "family", "qualifier", "value", "version")
