"""Login-risk alerts as a stream.

Per micro-batch: strictly parse the lines (refusals go to the quarantine), mark each
accepted line with its watermark - the highest event time among accepted lines that
arrived before it, minus 1 s - and drop lines at or behind it (``late_lines`` side
output).  A kept line is never older than any earlier line, so per user the kept
failures arrive in (ts_s, line_id) order, and a three-failure run whose third failure
is in this batch needs at most the user's last two failures from earlier batches.

That tail is the only pattern state.  It is pruned to failures newer than the stream
maximum minus the burst bound: an older failure can never start a run that ends in a
future line, whose time is at least that maximum.  State therefore covers a few seconds
of failures, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.parsing import parse_login
from eventlens.functions.render import alert_message
from eventlens.operators.arrival import prior_max
from eventlens.operators.sequences import with_following
from eventlens.functions.timecols import is_usual_time
from eventlens.plans.logins import ARRIVAL_ORDER, BURST_BOUND_S, FAIL, LOGIN_WATERMARK_DELAY_S
from eventlens.session import ensure_checkpoint_dir, new_run_dir
from eventlens.sources.tables import stream_table
from eventlens.streaming.state import BatchFolders

PROGRESS_SCHEMA = "max_ts bigint"
TAIL_SCHEMA = "user_id bigint, line_id bigint, ts_s bigint"
ALERT_SCHEMA = "first_line_id bigint, line_id bigint, user_id bigint, ts_s bigint, message string"
LATE_SCHEMA = "line_id bigint, user_id bigint, status string, ts_s bigint, watermark_s bigint"


class LoginAlertStream:
    def __init__(self, spark: SparkSession, root: str, bound_s: int = BURST_BOUND_S,
                 delay_s: int = LOGIN_WATERMARK_DELAY_S):
        self.spark = spark
        self.folders = BatchFolders(spark, root + "/state")
        self.bound_s = bound_s
        self.delay_s = delay_s

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(self.spark)
        # Batch numbers are consecutive.
        prev = batch_id - 1 if batch_id else None
        carried = None
        if prev is not None:
            row = self.folders.read("progress", PROGRESS_SCHEMA, prev).first()
            carried = row["max_ts"] if row else None
        parsed = parse_login(batch, ["line_id", "received_at", "line"]).checkpoint(eager=True)
        self.folders.write(parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason"),
                           "quarantine", batch_id)
        logins = parsed.where(F.col("reason").isNull() & is_usual_time(F.col("ts_s"))).select("line_id", "received_at", "user_id", "status", "ts_s")
        marked = prior_max(logins, ARRIVAL_ORDER, "ts_s", "prior_max_ts", seed=F.lit(carried).cast("bigint")) \
            .withColumn("watermark_s", F.col("prior_max_ts") - F.lit(self.delay_s))
        is_late = F.col("watermark_s").isNotNull() & (F.col("ts_s") <= F.col("watermark_s"))
        self.folders.write(marked.where(is_late).select("line_id", "user_id", "status", "ts_s", "watermark_s"),
                           "late_lines", batch_id)

        new_fails = marked.where(~is_late & (F.col("status") == FAIL)).select(
            "user_id", "line_id", "ts_s", F.lit(False).alias("carried"))
        tail = (self.folders.read("tail", TAIL_SCHEMA, prev) if prev is not None
                else self.spark.createDataFrame([], TAIL_SCHEMA)).withColumn("carried", F.lit(True))
        fails = tail.unionByName(new_fails).checkpoint(eager=True)
        runs = with_following(fails, ["user_id"], "ts_s", "line_id", ["carried"], 2)
        bursts = runs.where(
            F.col("next2_line_id").isNotNull() & ~F.col("next2_carried")
            & (F.col("next2_ts_s") - F.col("ts_s") < self.bound_s)
        )
        alerts = bursts.select(
            F.col("line_id").alias("first_line_id"),
            F.explode(F.array(
                F.struct(F.col("next1_line_id").alias("line_id"), F.col("next1_ts_s").alias("ts_s")),
                F.struct(F.col("next2_line_id").alias("line_id"), F.col("next2_ts_s").alias("ts_s")),
            )).alias("a"), "user_id",
        ).select("first_line_id", "a.line_id", "user_id", "a.ts_s",
                 alert_message(F.col("user_id"), F.col("a.ts_s")).alias("message"))
        alerts = alerts.checkpoint(eager=True)
        self.folders.write(alerts, "alerts", batch_id)
        self.folders.write(alerts.select("message"), "alerts_text", batch_id, "text")

        batch_max = logins.agg(F.max("ts_s")).first()[0]
        top = [v for v in (carried, batch_max) if v is not None]
        new_max = max(top) if top else None
        last_two = Window.partitionBy("user_id").orderBy(F.col("ts_s").desc(), F.col("line_id").desc())
        new_tail = fails.withColumn("_k", F.row_number().over(last_two)).where(F.col("_k") <= 2)
        if new_max is not None:
            new_tail = new_tail.where(F.col("ts_s") > F.lit(new_max - self.bound_s))
        self.folders.write(new_tail.select("user_id", "line_id", "ts_s"), "tail", batch_id)
        self.folders.write(self.spark.createDataFrame([(new_max,)], PROGRESS_SCHEMA), "progress", batch_id)

    def alerts(self) -> DataFrame:
        return self.folders.read("alerts", ALERT_SCHEMA).drop("batch")

    def late_lines(self) -> DataFrame:
        return self.folders.read("late_lines", LATE_SCHEMA).drop("batch")


def run(spark: SparkSession, source: DataFrame, root: str) -> LoginAlertStream:
    job = LoginAlertStream(spark, root)
    query = (
        source.writeStream.foreachBatch(job.process)
        .option("checkpointLocation", root + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return job


def login_fail_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the streaming login job (late lines dropped before matching)."""
    return run(spark, stream_table(spark, data_dir, "login_lines"), new_run_dir(spark, "login_alerts")).alerts()
