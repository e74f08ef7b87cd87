"""Hard negatives against a brute-force version; the curve, the bounds and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import hard_negatives as h


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_are_neighbours(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    places = h.curve_places(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_bounds_hold():
    draw = np.random.default_rng(1)
    vectors, rows = draw.integers(-9, 9, (20, 6)), draw.integers(-9, 9, (50, 6))
    low, high = h.score_bounds(vectors, rows.min(0)[None], rows.max(0)[None])
    assert (low <= vectors @ rows.T).all() and (vectors @ rows.T <= high).all()


def plain(rows, positives=5, negatives=3):
    """All scores of all anchors; rows are (id, label, vector) and each id occurs once."""
    found = set()
    for anchor, label, vector in rows:
        if anchor % 3:
            continue
        scored = sorted((-sum(int(np.floor(256 * x)) * int(np.floor(256 * y)) for x, y in zip(vector, v)), i, lab) for i, lab, v in rows if i != anchor)
        for p_score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and -50 * p_score <= -100 * s[0] <= -95 * p_score]
            found |= {(anchor, positive, n + 1, i, -p_score, -s) for n, (s, i, _) in enumerate(window[:negatives])}
    return found


def made(n, seed=5):
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((4, 12))
    rows = []
    for i in range(n):
        vector = centres[draw.integers(4)] * 0.4 + draw.standard_normal(12) * 0.2
        # A third of the rows have one vector and label.
        rows.append((i, 1, [0.5] * 12) if i % 3 == 1 else (i, int(draw.integers(3)), [float(x) for x in vector]))
    return rows


@pytest.mark.parametrize(("block_rows", "in_page", "at_once"), [(2_048, 256, 512), (16, 3, 2)])
def test_against_all_scores(spark, monkeypatch, block_rows, in_page, at_once):
    monkeypatch.setattr(h, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(h, "BLOCKS_IN_PAGE", in_page)
    monkeypatch.setattr(h, "ASKS_AT_ONCE", at_once)
    rows = made(240)
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = h.mined(vectors, F.col("vec_id") % 3 == 0).collect()
    assert len(found) == len(set(found)) > 500
    assert {tuple(r) for r in found} == plain(rows)


def test_blocks_out_of_reach_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(h, "BLOCK_ROWS", 16)
    monkeypatch.setattr(h, "shuffle_partitions", lambda _: 1)
    rows = [(i, i % 2, [1.0 if i < 64 else 0.01, 0.02 * (i % 5)]) for i in range(128)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    read = []
    written = h.written
    monkeypatch.setattr(h, "written", lambda frame, job: read.append(written(frame, job)) or read[-1])
    h.mined(vectors, F.col("vec_id") == 0).collect()
    blocks, _, first, second = read
    assert blocks.count() == 8
    assert first.select("block").distinct().count() <= 5
    assert second.select("block").distinct().count() <= 5


def test_odd_rows(spark):
    rows = [
        (0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (0, 2, [1.0, 0.0]), (2, 1, [1.0]), (4, 2, [0.7, 5.0]), (6, 2, [0.7, -5.0, 0.0]),
        (None, 1, [1.0, 0.0]), (8, None, [1.0, 0.0]), (10, 1, None), (12, 1, [float("nan"), 0.0]), (14, 2, [0.8, None]), (16, 2, [float("-inf"), 1.0]), (18, 3, []),
    ]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, anchor string")
    found = sorted(tuple(r) for r in h.mined(vectors, F.col("vec_id") == 0).collect())
    positive, negative = 256 * 256, 256 * 179
    assert found == [(0, 2, 1, 4, positive, negative), (0, 2, 2, 6, positive, negative)]
    assert h.mined(vectors.limit(0), F.col("vec_id") == 0).count() == 0
