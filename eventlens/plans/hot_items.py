"""Hot items: the most viewed items per sliding hour window, and related rankings.

Views are accepted ``pv`` events, one per (partition, offset).  Windows are one hour long
and slide every five minutes; a window is named by its exclusive end (see
``eventlens.operators.windows``).  Every view counts in all twelve windows containing it -
the batch form treats nothing as late (the streaming form in ``eventlens.streaming``
applies the arrival-order watermark).

Plan shape of the flagship ranking: scan (``partition, offset, value``) -> parse and keep
views -> drop landing copies (shuffle on the record key) -> running counts per item, from what
comes into and leaves each window -> per-window top-5, limited per task before the shuffle on
window -> report per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.render import count_label, report_body, report_header
from eventlens.functions.timecols import floor_to, is_usual_time
from eventlens.operators.dedup import drop_landing_copies
from eventlens.operators.ranking import top_n, top_n_per_group
from eventlens.operators.windows import FIVE_MINUTES_S, HOUR_S, assign_windows, running_windows, windowed_counts
from eventlens.plans.feed import VIEW, accepted_events, page_views
from eventlens.session import ensure_checkpoint_dir, new_run_dir, shuffle_partitions
from eventlens.sources.tables import read_table

TOP_N = 5


def _views(spark: SparkSession, data_dir: str, extra: list[str] | None = None, keep_copies: bool = False) -> DataFrame:
    return page_views(read_table(spark, data_dir, "behavior_feed"), extra, keep_copies)


def sliding_window_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page view once per window containing it."""
    views = _views(spark, data_dir).select("partition", "offset", "item_id", "ts_s")
    return assign_windows(views).select(
        "partition", "offset", "item_id", "ts_s",
        ((F.col("window_end_s") - HOUR_S) * 1000).alias("window_start_ms"),
        (F.col("window_end_s") * 1000).alias("window_end_ms"),
    )


def item_counts(views: DataFrame) -> DataFrame:
    """(window_end_ms, item_id, cnt) for views with ``item_id`` and ``ts_s``."""
    return windowed_counts(views, ["item_id"])


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per item and sliding hour window."""
    return item_counts(_views(spark, data_dir))


def item_count_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item-window count rendered as its count label."""
    counts = item_window_counts(spark, data_dir)
    return counts.select("window_end_ms", "item_id", count_label(F.col("item_id"), F.col("cnt")).alias("label"))


def rank_items(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` items per window by count descending, then item id ascending."""
    ranked = top_n_per_group(counts, ["window_end_ms"], [F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end_ms", "rnk", "item_id", "cnt")


def hot_items_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most viewed items per sliding hour window, as typed rows."""
    return rank_items(item_window_counts(spark, data_dir))


def render_reports(ranked: DataFrame) -> DataFrame:
    """One report per window from ranked rows (at most ``n`` per window, so bounded groups)."""
    return ranked.groupBy("window_end_ms").agg(
        F.collect_list(F.struct("rnk", "item_id", "cnt")).alias("top")
    ).select(
        "window_end_ms",
        F.concat(report_header(F.col("window_end_ms") / 1000), report_body(F.col("top"))).alias("report"),
    )


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text ranking report per sliding hour window over the whole feed."""
    return render_reports(hot_items_topn(spark, data_dir))


def write_reports(reports: DataFrame, out_dir: str) -> None:
    """Write reports as text, one report per record, ordered by window; ``out_dir`` must
    not exist yet (nothing is overwritten)."""
    reports.orderBy("window_end_ms").select("report").write.mode("errorifexists").text(out_dir)


def hot_items_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the whole feed, write the reports to a new folder of the shared work folder, and
    return them as rows."""
    ensure_checkpoint_dir(spark)
    reports = hot_items_report(spark, data_dir).checkpoint()
    write_reports(reports, new_run_dir(spark, "hot_items_report"))
    return reports


def run_hot_items_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The batch ranking job: write every window's report to ``out_dir`` and return them."""
    reports = hot_items_report(spark, data_dir)
    write_reports(reports, out_dir)
    return spark.read.text(out_dir)


def hot_categories_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most viewed categories per sliding hour window."""
    counts = windowed_counts(_views(spark, data_dir), ["category_id"])
    ranked = top_n_per_group(counts, ["window_end_ms"], [F.col("cnt").desc(), F.col("category_id").asc()], TOP_N)
    return ranked.select("window_end_ms", "rnk", "category_id", "cnt")


def _pane_user_views(views: DataFrame, key: str, other: str) -> DataFrame:
    """Views per (5-minute pane, key, other), without landing copies."""
    pane = ["pane_s", key, other]
    rows = views.withColumn("pane_s", floor_to(F.col("ts_s"), FIVE_MINUTES_S)).select(*pane, "partition", "offset")
    return drop_landing_copies(rows, by=pane, order=F.struct("offset", "partition")).groupBy(*pane).agg(F.count(F.lit(1)).alias("views"))


def _presence_changes(panes: DataFrame, ids: list[str], kept: list[str]) -> DataFrame:
    """Changes of ``views`` and ``distinct_other`` from ``views`` per (pane_s, *ids).

    An id that is back within the hour stays in the windows between, so it comes in and goes
    only once for each such stretch.  Panes are summed up and dealt out by ``kept`` first, as each
    makes two changes.
    """
    in_order = Window.partitionBy(*ids).orderBy("pane_s")
    pane = F.col("pane_s")
    away = lambda gap: (F.coalesce(gap, F.lit(HOUR_S)) >= HOUR_S).cast("int")
    seen = panes.select(
        *kept, "pane_s", "views",
        away(pane - F.lag("pane_s").over(in_order)).alias("comes"), away(F.lead("pane_s").over(in_order) - pane).alias("goes"),
    )
    sums = seen.groupBy(*kept, "pane_s").agg(*(F.sum(c).alias(c) for c in ("views", "comes", "goes")))
    change = lambda end, views, ids: F.struct(end.alias("window_end_s"), views.alias("views"), ids.alias("distinct_other"))
    return sums.repartition(shuffle_partitions(panes.sparkSession), *kept).select(*kept, F.inline(F.array(
        change(pane + FIVE_MINUTES_S, F.col("views"), F.col("comes")),
        change(pane + HOUR_S + FIVE_MINUTES_S, -F.col("views"), -F.col("goes")),
    )))


def _window_distinct(views: DataFrame, key: str, other: str) -> DataFrame:
    """Per (window, key): views and distinct ``other`` values.  ``views`` may hold landing copies."""
    panes = _pane_user_views(views.where(is_usual_time(F.col("ts_s"))), key, other)
    per_window = running_windows(_presence_changes(panes, [key, other], [key]), [key], ["views", "distinct_other"], dealt=True)
    return per_window.withColumn("window_end_ms", F.col("window_end_s") * 1000).drop("window_end_s")


def hot_items_by_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five items per window with most distinct viewers (then views, then item id)."""
    per = _window_distinct(_views(spark, data_dir, keep_copies=True), "item_id", "user_id").withColumnRenamed("distinct_other", "users")
    ranked = top_n_per_group(
        per, ["window_end_ms"], [F.col("users").desc(), F.col("views").desc(), F.col("item_id").asc()], TOP_N
    )
    return ranked.select("window_end_ms", "rnk", "item_id", "users", "views")


def top_viewers_per_window(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The three users with most page views per window, with the distinct items they viewed."""
    per = _window_distinct(_views(spark, data_dir, keep_copies=True), "user_id", "item_id").withColumnRenamed("distinct_other", "items")
    ranked = top_n_per_group(per, ["window_end_ms"], [F.col("views").desc(), F.col("user_id").asc()], n)
    return ranked.select("window_end_ms", "rnk", "user_id", "views", "items")


def window_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, distinct users and distinct items per sliding hour window.

    Each view becomes one user and one item of its 5-minute pane, so the feed is read once and
    distinct counts are exact.
    """
    seen = F.inline(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id")) for kind in ("user", "item"))))
    panes = (
        _views(spark, data_dir).where(is_usual_time(F.col("ts_s"))).select(floor_to(F.col("ts_s"), FIVE_MINUTES_S).alias("pane_s"), seen)
        .groupBy("pane_s", "kind", "id").agg(F.count(F.lit(1)).alias("views"))
    )
    kinds = running_windows(_presence_changes(panes, ["kind", "id"], ["kind"]), ["kind"], ["views", "distinct_other"], dealt=True)
    of = lambda kind, column: F.max(F.when(F.col("kind") == kind, F.col(column)))
    return kinds.groupBy("window_end_s").agg(
        of("user", "views").alias("views"), of("user", "distinct_other").alias("users"), of("item", "distinct_other").alias("items")
    ).select((F.col("window_end_s") * 1000).alias("window_end_ms"), "views", "users", "items")


def hot_items_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items entering or leaving the top five between consecutive window ends."""
    ranked = hot_items_topn(spark, data_dir)
    cur = ranked.select("window_end_ms", "item_id", "rnk")
    prev = ranked.select((F.col("window_end_ms") + FIVE_MINUTES_S * 1000).alias("window_end_ms"), "item_id",
                         F.lit(True).alias("was_ranked"))
    both = cur.join(prev, ["window_end_ms", "item_id"], "full_outer")
    return both.where(F.col("rnk").isNull() | F.col("was_ranked").isNull()).select(
        "window_end_ms", "item_id",
        F.when(F.col("rnk").isNotNull(), F.lit("enter")).otherwise(F.lit("leave")).alias("change"),
        "rnk",
    )


BEHAVIORS = ["pv", "cart", "fav", "buy"]


def item_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, cart adds, favourites and purchases per item and UTC clock hour."""
    events = accepted_events(read_table(spark, data_dir, "behavior_feed")).where(
        F.col("behavior").isin(BEHAVIORS) & is_usual_time(F.col("ts_s"))
    )
    hour = F.timestamp_seconds(floor_to(F.col("ts_s"), HOUR_S)).alias("hour_start")
    return events.groupBy("item_id", hour).agg(
        *[F.count(F.when(F.col("behavior") == b, 1)).alias(b) for b in BEHAVIORS]
    )


def item_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per view for every viewed item.

    Buyers are counted exactly: purchases are first reduced to distinct (item, user).
    """
    events = accepted_events(read_table(spark, data_dir, "behavior_feed")).where(F.col("behavior").isin("pv", "buy"))
    counts = events.groupBy("item_id").agg(
        F.count(F.when(F.col("behavior") == "pv", 1)).alias("views"),
        F.count(F.when(F.col("behavior") == "buy", 1)).alias("buys"),
    ).where(F.col("views") > 0)
    buyers = (
        events.where(F.col("behavior") == "buy").select("item_id", "user_id").distinct()
        .groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers"))
    )
    return counts.join(buyers, "item_id", "left").select(
        "item_id", "views", "buys",
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        (F.col("buys") / F.col("views")).cast("double").alias("rate"),
    )


def top_items_overall(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The twenty most viewed items over the whole feed, with distinct viewers."""
    views = _views(spark, data_dir)
    per_user = views.groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("v"))
    per_item = per_user.groupBy("item_id").agg(
        F.sum("v").cast("bigint").alias("views"), F.count(F.lit(1)).alias("users")
    )
    return top_n(per_item, [F.col("views").desc(), F.col("item_id").asc()], n).select("rnk", "item_id", "views", "users")


def heavy_hitter_items_approx(spark: SparkSession, data_dir: str, phi: float = 0.01) -> DataFrame:
    """Items holding at least ``phi`` of all page views.

    One pass of map-side partial counts per item gives exact counts (well inside the
    allowed error); the threshold is taken from the same aggregate, so nothing is sampled.
    """
    per_item = _views(spark, data_dir).groupBy("item_id").agg(F.count(F.lit(1)).alias("views_est"))
    total = per_item.agg(F.sum("views_est")).scalar()
    return per_item.where(F.col("views_est") >= F.lit(phi) * total).select("item_id", "views_est")


def item_window_distinct_users_approx(spark: SparkSession, data_dir: str, log2_size: int = 12) -> DataFrame:
    """Views and approximate distinct viewers per (window, item).

    One HyperLogLog sketch per 5-minute pane and item, merged into the pane's 12 windows.  A
    sketch of few users is a short list; the relative standard error is 1.04 / 2^(log2_size / 2).
    """
    panes = (
        _views(spark, data_dir).groupBy(floor_to(F.col("ts_s"), FIVE_MINUTES_S).alias("pane_s"), "item_id")
        .agg(F.count(F.lit(1)).alias("cnt"), F.hll_sketch_agg("user_id", log2_size).alias("viewers"))
    )
    # Dealt by item, the sketches fan out to their windows behind the last shuffle.
    by_item = panes.repartition(shuffle_partitions(spark), "item_id")
    windows = assign_windows(by_item, "pane_s").groupBy("window_end_s", "item_id").agg(
        F.sum("cnt").alias("views"), F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("users_est")
    )
    return windows.select((F.col("window_end_s") * 1000).alias("window_end_ms"), "item_id", "views", F.least("users_est", "views").alias("users_est"))
