import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import hamming_search as h


@pytest.mark.parametrize("n", [1, 5, 3_000])
def test_block_against_all_distances(n):
    draw = np.random.default_rng(n)
    codes = np.unique(np.concatenate([draw.integers(-(2**63), 2**63 - 1, n), 1 << np.arange(min(n, 60))]))
    order = draw.permutation(len(codes))
    block = h.Block(codes, order)
    for q in codes[:: max(1, n // 40)].view(np.uint64):
        distances = np.bitwise_count(codes.view(np.uint64) ^ q)
        wanted = np.lexsort((order, distances))[:7]
        places, found = block.nearest(q, 7)
        assert places.tolist() == wanted.tolist() and found.tolist() == distances[wanted].tolist()


def test_against_brute_force(spark, sf001, monkeypatch):
    monkeypatch.setattr(h, "ROWS_IN_BLOCK", 100)
    monkeypatch.setattr(h, "QUERIES_IN_BLOCK", 10)
    given = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    copied = given.union(given.where("vec_id < 40").crossJoin(spark.range(1, 16)).select(F.col("vec_id") + 1000 * F.col("id"), "embedding"))
    code = {r.key: r.code for r in h.codes(copied, "vec_id", "embedding").collect()}
    found = {r.vec_id: [(x.distance, x.id) for x in r.neighbours] for r in h.nearest(copied, F.col("vec_id") % 20 == 0).collect()}
    assert found.keys() == {k for k in code if k % 20 == 0}
    for k, near in found.items():
        assert near == sorted((((code[k] ^ c) % 2**64).bit_count(), i) for i, c in code.items() if i != k)[:10]


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0], 1), (0, [1.0, 2.0], 1), (1, [1.0, None], 1), (2, None, 1), (None, [1.0], 1), (3, [], 1), (4, [float("nan"), 1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code int")
    found = h.nearest(vectors, F.col("vec_id") == 0).collect()
    assert len(found) == 1 and sorted(x.id for x in found[0].neighbours) == [1, 3, 4]
    assert h.nearest(vectors.limit(0), F.lit(True)).count() == 0
