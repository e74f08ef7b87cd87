"""Login-risk jobs: strict ingestion of the login log and the failed-login burst pattern.

The pattern: per user, take failed logins (status exactly ``fail``) in (ts_s, line_id)
order; every three consecutive failures f1, f2, f3 form a candidate, successes in between
do not break it, and candidates overlap.  A *burst* is a candidate with
``ts(f3) - ts(f1) < 3`` s (strict).  Each burst raises two alerts, for f2 and f3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.parsing import accepted_login_lines, parse_login
from eventlens.functions.render import alert_message
from eventlens.functions.timecols import is_usual_time, step_number, utc_day
from eventlens.operators.arrival import prior_max
from eventlens.operators.ranking import top_n
from eventlens.operators.sequences import with_following
from eventlens.sources.tables import read_table

FAIL = "fail"
SUCCESS = "success"
BURST_BOUND_S = 3
LOGIN_WATERMARK_DELAY_S = 1
ARRIVAL_ORDER = ["received_at", "line_id"]
LOGIN_COLUMNS = ["line_id", "user_id", "ip", "status", "ts_s"]


def parsed_lines(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return parse_login(lines, ["line_id", *(extra or [])])


def accepted_logins(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return accepted_login_lines(lines, ["line_id", *(extra or [])])


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed login events, one per accepted line."""
    return accepted_logins(read_table(spark, data_dir, "login_lines")).select(*LOGIN_COLUMNS)


def login_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every login line the strict parser refuses, with the reason."""
    lines = read_table(spark, data_dir, "login_lines")
    return parsed_lines(lines, ["line"]).where(F.col("reason").isNotNull()).select("line_id", "line", "reason")


def failures(logins: DataFrame) -> DataFrame:
    return logins.where(F.col("status") == FAIL)


def filter_failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed logins only; the status match is exact and case-sensitive."""
    return failures(ingest_logins(spark, data_dir))


def fail_sequences(fails: DataFrame, key: str = "user_id", payload: list[str] | None = None) -> DataFrame:
    """Every failure that has two following failures of the same key, with those two.

    Columns: key, line_id1, t1, line_id2, t2, line_id3, t3 (+ ``u1..u3`` for payload
    ``user_id`` when keyed by something else).
    """
    payload = payload or []
    nxt = with_following(fails.select(key, "line_id", "ts_s", *payload), [key], "ts_s", "line_id", payload, 2)
    cols = [
        F.col(key),
        F.col("line_id").alias("line_id1"), F.col("ts_s").alias("t1"),
        F.col("next1_line_id").alias("line_id2"), F.col("next1_ts_s").alias("t2"),
        F.col("next2_line_id").alias("line_id3"), F.col("next2_ts_s").alias("t3"),
    ]
    for p in payload:
        cols += [F.col(p).alias(f"{p}1"), F.col(f"next1_{p}").alias(f"{p}2"), F.col(f"next2_{p}").alias(f"{p}3")]
    return nxt.where(F.col("next2_line_id").isNotNull()).select(*cols)


def login_fail_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of three consecutive failed logins of one user, without a time bound."""
    return fail_sequences(filter_failed_logins(spark, data_dir))


def bursts_of(sequences: DataFrame, bound_s: int = BURST_BOUND_S) -> DataFrame:
    return sequences.where(F.try_subtract("t3", "t1") < bound_s)


def login_fail_bursts(spark: SparkSession, data_dir: str, bound_s: int = BURST_BOUND_S) -> DataFrame:
    """Runs of three consecutive failures whose first and last are under ``bound_s`` apart."""
    return bursts_of(login_fail_sequences(spark, data_dir), bound_s)


def alerts_of(bursts: DataFrame) -> DataFrame:
    """Two alerts per burst, for its second and third failure."""
    second = bursts.select(
        F.col("line_id1").alias("first_line_id"), F.col("line_id2").alias("line_id"), "user_id",
        F.col("t2").alias("ts_s"),
    )
    third = bursts.select(
        F.col("line_id1").alias("first_line_id"), F.col("line_id3").alias("line_id"), "user_id",
        F.col("t3").alias("ts_s"),
    )
    return second.unionByName(third).withColumn("message", alert_message(F.col("user_id"), F.col("ts_s")))


def login_fail_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch login-risk alerts: the second and third failure of every burst."""
    return alerts_of(login_fail_bursts(spark, data_dir))


def run_login_fail_alerts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write alert messages as text lines to a new folder ``out_dir`` and return the alerts."""
    alerts = login_fail_alerts(spark, data_dir)
    alerts.select("message").write.mode("errorifexists").text(out_dir)
    return alerts


def ip_fail_bursts(spark: SparkSession, data_dir: str, bound_s: int = BURST_BOUND_S) -> DataFrame:
    """The burst pattern keyed by source address (byte for byte), over all users."""
    seq = fail_sequences(filter_failed_logins(spark, data_dir), key="ip", payload=["user_id"])
    return bursts_of(seq, bound_s).select(
        "ip", "line_id1", "t1", "line_id3", "t3",
        F.size(F.array_distinct(F.array("user_id1", "user_id2", "user_id3"))).alias("users"),
    )


def burst_then_success(spark: SparkSession, data_dir: str, horizon_s: int = 60) -> DataFrame:
    """Bursts followed within ``horizon_s`` of their last failure by a successful login.

    A range join done as an equi-join: successes are first reduced to the earliest line
    per (user, second), then bucketed by ``horizon_s``; each burst probes the two buckets
    its range [t3, t3 + horizon] touches, so every burst meets at most
    2 * horizon candidate rows however active the user is.
    """
    logins = ingest_logins(spark, data_dir)
    bursts = bursts_of(fail_sequences(failures(logins))).select("user_id", "line_id1", "t3")
    successes = (
        logins.where(F.col("status") == SUCCESS)
        .groupBy("user_id", "ts_s").agg(F.min("line_id").alias("success_line_id"))
        .withColumn("bucket", step_number(F.col("ts_s"), horizon_s))
    )
    first_bucket = step_number(F.col("t3"), horizon_s)
    probes = bursts.withColumn("bucket", F.explode(F.array(first_bucket, first_bucket + 1)))
    hits = probes.join(successes, ["user_id", "bucket"]).where(
        (F.col("ts_s") >= F.col("t3")) & (F.try_subtract("ts_s", "t3") <= horizon_s)
    )
    first = hits.groupBy("user_id", "line_id1", "t3").agg(
        F.min(F.struct("ts_s", "success_line_id")).alias("s")
    )
    return first.select("user_id", "line_id1", "t3", F.col("s.success_line_id").alias("success_line_id"),
                        F.col("s.ts_s").alias("success_ts"))


def daily_login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day: accepted logins, failures and alerts."""
    logins = ingest_logins(spark, data_dir).where(is_usual_time(F.col("ts_s")))
    per_day = logins.groupBy("user_id", utc_day(F.col("ts_s")).alias("day")).agg(
        F.count(F.lit(1)).alias("logins"),
        F.count(F.when(F.col("status") == FAIL, 1)).alias("failures"),
    )
    alerts = alerts_of(bursts_of(fail_sequences(failures(logins)))).groupBy(
        "user_id", utc_day(F.col("ts_s")).alias("day")
    ).agg(F.count(F.lit(1)).alias("alerts"))
    return per_day.join(alerts, ["user_id", "day"], "left").select(
        "user_id", "day", "logins", "failures", F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts")
    )


def top_alerted_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten users with most login-risk alerts, with their burst counts."""
    bursts = login_fail_bursts(spark, data_dir)
    per_user = bursts.groupBy("user_id").agg(F.count(F.lit(1)).alias("bursts")).withColumn(
        "alerts", F.col("bursts") * 2
    )
    return top_n(per_user, [F.col("alerts").desc(), F.col("user_id").asc()], n).select(
        "rnk", "user_id", "alerts", "bursts"
    )


def late_login_lines(lines: DataFrame, delay_s: int = LOGIN_WATERMARK_DELAY_S) -> DataFrame:
    """Accepted lines at or behind the watermark (highest earlier ts_s minus the delay)."""
    logins = accepted_logins(lines, ["received_at"]).select("line_id", "received_at", "user_id", "status", "ts_s")
    logins = logins.where(is_usual_time(F.col("ts_s")))
    marked = prior_max(logins, ARRIVAL_ORDER, "ts_s", "prior_max_ts").withColumn(
        "watermark_s", F.col("prior_max_ts") - F.lit(delay_s)
    )
    return marked.where(F.col("ts_s") <= F.col("watermark_s"))


def login_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted login lines that arrive behind the one-second watermark."""
    late = late_login_lines(read_table(spark, data_dir, "login_lines"))
    return late.select("line_id", "user_id", "status", "ts_s", "watermark_s")

