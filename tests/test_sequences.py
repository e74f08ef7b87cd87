"""Sequences of steps with different conditions, against a search through all rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.sequences import followed_by
from eventlens.plans.customers import outcomes


def plain(rows, steps):
    """For each start, the first later row of every step in turn."""
    found = set()
    for start in (r for r in rows if r[3] == steps[0]):
        at, chain = start, []
        for step in steps[1:]:
            at = min((r for r in rows if at and r[0] == at[0] and r[3] == step and r[1:3] > at[1:3]), key=lambda r: r[1:3], default=None)
            chain.append(at and at[1:3])
        found.add((start[:3], *chain))
    return found


@pytest.mark.parametrize("chunk_s", [1, 7, 1000])
@pytest.mark.parametrize("steps", ["ab", "abc", "abca", "aab"])
def test_steps(spark, steps, chunk_s):
    draw = random.Random(chunk_s)
    # Most rows are of one key, many at the same time.
    rows = [(draw.choice([1, 1, 1, 2, None]), draw.randrange(-40, 40), n, draw.choice("abcd")) for n in range(150)]
    named = {f"s{n}": F.col("kind") == step for n, step in enumerate(steps)}
    df = spark.createDataFrame(rows, "k int, ts long, n int, kind string").where("k is not null")
    found = followed_by(df, ["k"], "ts", ["n"], named, chunk_s).collect()
    wanted = plain([r for r in rows if r[0]], steps)
    assert len(found) == len(wanted)
    assert {((r.k, r.ts, r.n), *(r[f"s{n}"] and tuple(r[f"s{n}"]) for n in range(1, len(steps)))) for r in found} == wanted


def test_outcomes(spark):
    day = 86400
    events = [
        # (user, item, behaviour, time): bought before the cart event, then after it
        (1, 1, "fav", 10), (1, 1, "buy", 20), (1, 1, "cart", 30), (1, 1, "pv", 35), (1, 1, "buy", 40),
        # another item's cart event doesn't count; a day later is too late
        (1, 2, "fav", 10), (1, 3, "cart", 20), (1, 2, "cart", day + 9), (1, 2, "buy", day + 10),
        (2, 1, "fav", 10), (2, 1, "cart", day + 10), (2, 1, "buy", day + 10),
        (3, 1, "fav", -(2**63)), (3, 1, "cart", 2**63 - 1),
    ]
    rows = [(0, n, n, user, item, behavior, ts) for n, (user, item, behavior, ts) in enumerate(events)]
    df = spark.createDataFrame(rows, "partition int, offset long, received_at int, user_id long, item_id long, behavior string, ts_s long")
    assert {(r.user_id, r.item_id): (r.cart_ts, r.buy_ts) for r in outcomes(df).collect()} == {
        (1, 1): (30, 40), (1, 2): (day + 9, None), (2, 1): (None, None), (3, 1): (None, None),
    }
