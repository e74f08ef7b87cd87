"""Reminders for abandoned carts, as a stream.

Late events are dropped, so no later event is older than the stream's watermark.  A cart event is
settled once the watermark is ``within_s`` past it: whatever could follow it in time has arrived.
Until then it waits, with the purchases around it; this state covers about one hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import is_usual_time
from eventlens.operators.arrival import prior_max
from eventlens.operators.sequences import with_following
from eventlens.plans.feed import ARRIVAL_ORDER, WATERMARK_DELAY_S
from eventlens.session import new_run_dir
from eventlens.sources.tables import stream_table
from eventlens.streaming.feed import land_batch
from eventlens.streaming.state import FINAL, BatchFolders

CART = "cart"
BUY = "buy"
PROGRESS_SCHEMA = "max_ts bigint"
WAITING_SCHEMA = (
    "partition int, offset bigint, received_at timestamp, user_id bigint, item_id bigint, "
    "category_id bigint, behavior string, ts_s bigint"
)
REMINDER_SCHEMA = "partition int, offset bigint, user_id bigint, item_id bigint, category_id bigint, ts_s bigint"


class AbandonedCarts:
    """State and reminders of one stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str, within_s: int = 3600, delay_s: int = WATERMARK_DELAY_S):
        self.spark = spark
        self.folders = BatchFolders(spark, root + "/state")
        self.within_s = within_s
        self.delay_s = delay_s

    def _carried(self, batch_id: int) -> tuple[DataFrame, int | None]:
        nothing = self.spark.createDataFrame([], WAITING_SCHEMA)
        if batch_id == 0:
            return nothing, None
        max_ts = self.folders.read("progress", PROGRESS_SCHEMA, batch_id - 1).first()["max_ts"]
        # An end of input after that batch settled all carts.
        ended = self.folders.read("ended", PROGRESS_SCHEMA, batch_id - 1).first()
        return nothing if ended else self.folders.read("waiting", WAITING_SCHEMA, batch_id - 1), max_ts

    def process(self, batch: DataFrame, batch_id: int) -> None:
        waiting, carried = self._carried(batch_id)
        events = land_batch(batch, batch_id, self.folders, write_typed=False).where(is_usual_time(F.col("ts_s")))
        marked = prior_max(events, ARRIVAL_ORDER, "ts_s", "prior_max_ts", seed=F.lit(carried).cast("bigint"))
        in_time = F.coalesce(F.col("ts_s") > F.col("prior_max_ts") - self.delay_s, F.lit(True))
        new = marked.where(in_time & F.col("behavior").isin(CART, BUY)).drop("prior_max_ts")
        open_events = waiting.unionByName(new).checkpoint()

        top = [t for t in (carried, events.agg(F.max("ts_s")).first()[0]) if t is not None]
        max_ts = max(top, default=None)
        settled = F.lit(False) if max_ts is None else F.col("ts_s") <= max_ts - self.delay_s - self.within_s
        self.folders.write(self._reminders(open_events, settled), "reminders", batch_id)
        self.folders.write(open_events.where(~settled), "waiting", batch_id)
        self.folders.write(self.spark.createDataFrame([(max_ts,)], PROGRESS_SCHEMA), "progress", batch_id)

    def _reminders(self, events: DataFrame, settled: Column) -> DataFrame:
        """Settled cart events that no event of the same user and item follows in time."""
        rows = events.withColumn("arrival", F.struct(*ARRIVAL_ORDER))
        followed = with_following(rows, ["user_id", "item_id"], "ts_s", "arrival", [], 1)
        alone = F.coalesce(F.col("next1_ts_s") - F.col("ts_s") >= self.within_s, F.lit(True))
        return followed.where(settled & alone & (F.col("behavior") == CART)).select(
            "partition", "offset", "user_id", "item_id", "category_id", "ts_s"
        )

    def close_all(self) -> None:
        """End of input settles all waiting carts; a later run doesn't remind of them again."""
        last = self.folders.last("progress")
        if last is None or self.folders.read("ended", PROGRESS_SCHEMA, last).first():
            return
        waiting = self.folders.read("waiting", WAITING_SCHEMA, last)
        self.folders.write(self._reminders(waiting, F.lit(True)), "reminders", f"{FINAL}-{last}")
        self.folders.write(self.folders.read("progress", PROGRESS_SCHEMA, last), "ended", last)

    def reminders(self) -> DataFrame:
        return self.folders.read("reminders", REMINDER_SCHEMA).drop("batch")


def run(spark: SparkSession, source: DataFrame, root: str, close_at_end: bool = True) -> AbandonedCarts:
    """Process all that ``source`` has; a later call with the same ``root`` goes on from there."""
    job = AbandonedCarts(spark, root)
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


def abandoned_cart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item that a user put in the cart and neither bought nor added again within the hour."""
    return run(spark, stream_table(spark, data_dir, "behavior_feed"), new_run_dir(spark, "abandoned_carts")).reminders()
