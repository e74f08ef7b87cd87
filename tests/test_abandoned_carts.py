"""Cart reminders, in one micro-batch and over several with a restart."""

from __future__ import annotations

from eventlens.plans.customers_sql import ABANDONED_CART_STREAM
from eventlens.sources.tables import stream_table
from eventlens.streaming import carts
from tests.compare import assert_same, duck
from tests.test_streaming import hide, split_by_arrival


def test_one_batch(spark, sf001):
    assert assert_same(carts.abandoned_cart_stream(spark, sf001), duck(sf001), ABANDONED_CART_STREAM) > 0


def test_batches_and_a_restart(spark, sf0001, tmp_path):
    folder, root = str(tmp_path / "data"), str(tmp_path / "run")
    files = split_by_arrival(sf0001, "behavior_feed", ["received_at", "offset", "partition"], 4, folder)
    restore = hide(files[2:])
    source = lambda: stream_table(spark, folder, "behavior_feed", max_files_per_trigger=1)
    carts.run(spark, source(), root, close_at_end=False)
    restore()
    job = carts.run(spark, source(), root)
    assert assert_same(job.reminders(), duck(sf0001), ABANDONED_CART_STREAM) > 0
    again = carts.run(spark, source(), root)
    assert_same(again.reminders(), duck(sf0001), ABANDONED_CART_STREAM)
