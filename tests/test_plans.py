"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from eventlens.plans import cells, feed, hot_items, lines, logins
from eventlens.session import work_dir
from eventlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_items_plan(spark, sf0001):
    plan = _plan(hot_items.hot_items_topn(spark, sf0001))
    assert "WindowGroupLimit" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<offset:bigint,partition:int,value:string>" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_parse_runs_once_per_record(spark, sf0001):
    plan = _plan(hot_items.item_window_counts(spark, sf0001))
    assert plan.count("regexp_replace") == 1


@pytest.mark.parametrize("query", ["item_count_labels", "hot_items_topn", "hot_items_report", "hot_items_rank_changes"])
def test_windows_fan_out_in_small_tasks(spark, sf0001, query):
    """Records and items are dealt over all shuffle partitions, and small ones aren't put together."""
    plan = _plan(getattr(hot_items, query)(spark, sf0001))
    assert "hashpartitioning(partition" in plan and plan.count("REPARTITION_BY_NUM") >= 2


def test_login_alerts_stay_in_jvm(spark, sf0001):
    plan = _plan(logins.login_fail_alerts(spark, sf0001))
    assert "Python" not in plan
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan


def test_point_read_pushes_keys_to_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        mutations = read_table(spark, sf0001, "cell_mutations").where(F.col("row_key").isin(["1", "1 "]))
        plan = _plan(mutations)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "In(row_key, [1,1 ])" in plan


def test_line_count_partial_aggregation(spark, sf0001):
    plan = _plan(lines.line_count_job(spark, sf0001))
    assert "partial_count" in plan


def test_window_activity_reads_the_feed_once(spark, sf0001):
    assert _plan(hot_items.window_active_users(spark, sf0001)).count("FileScan") == 1


def test_distinct_viewers_are_near_the_exact_ones(spark, sf001):
    exact = hot_items._window_distinct(hot_items._views(spark, sf001), "item_id", "user_id")
    found = hot_items.item_window_distinct_users_approx(spark, sf001).join(exact.withColumnRenamed("views", "v"), ["window_end_ms", "item_id"])
    row = found.selectExpr("count(*) n", "max(abs(users_est - distinct_other) / distinct_other) off", "count_if(views != v) wrong").first()
    assert row.n == exact.count() and row.off <= 0.05 and row.wrong == 0


def test_lag_quantiles_are_lags(spark, sf001):
    found = feed.arrival_lag_quantiles_approx(spark, sf001).collect()
    events = feed.accepted_events(feed.read_table(spark, sf001, "behavior_feed"), ["received_at"])
    lags = {}
    for r in events.selectExpr("behavior", "unix_micros(received_at) - ts_s * 1000000 lag").collect():
        lags.setdefault(r.behavior, []).append(r.lag)
    assert {r.behavior for r in found} == set(lags)
    for r in found:
        own = sorted(lags[r.behavior])
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99), (0.999, r.p999)):
            at = own.index(round(value * 1e6))
            assert value == own[at] / 1e6 and abs(at / len(own) - share) <= 0.01 + 1 / len(own)


def test_jobs_write_what_they_return(spark, sf0001):
    for job, folder in ((hot_items.hot_items_report_job, "hot_items_report"), (lines.line_count_text_job, "line_count")):
        rows = job(spark, sf0001).count()
        assert rows > 0 and spark.read.text(f"{work_dir(spark)}/eventlens/{folder}/*").count() >= rows
    kept = cells.cell_admin_catalog(spark, sf0001)
    assert "cell_admin" in kept.inputFiles()[0] and sorted(kept.collect()) == sorted(cells.cell_admin_replay(spark, sf0001).collect())
