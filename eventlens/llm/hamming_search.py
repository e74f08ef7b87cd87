"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code has four segments.  Two codes within a distance of 4r + s have a segment that
differs in at most r bits, one of the first s + 1 even then when the others are only searched
up to r - 1.  So the search radius grows one segment at a time, and ends as soon as the k-th
smallest distance found is one that the radii cover.

Queries are a stated part of the rows.  They and all rows are dealt into blocks of bounded size;
every block of queries searches every block of rows, and the best of all blocks are merged.
Equal codes are one entry, which keeps the few smallest ids that can be among the results.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.text import read, written

NEIGHBOURS = 10
BITS = 64
SEGMENTS = 4
SEGMENT_BITS = BITS // SEGMENTS
ROWS_IN_BLOCK = 65_536
QUERIES_IN_BLOCK = 1_024


@cache
def _planes(dimensions: int) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, BITS))


def codes(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``code``: on which side of 64 random planes each vector lies.  Rows without
    a key or a vector are left out."""

    def encode(batches):
        for batch in batches:
            found = [np.packbits(np.nan_to_num(np.array(v, np.float64)) @ _planes(len(v)) > 0).view(np.int64)[0] for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "code": np.array(found, np.int64)})

    given = vectors.select(F.col(key).alias("key"), F.transform(vector, lambda x: F.coalesce(x.cast("double"), F.lit(0.0))).alias("vector"))
    kind = given.schema["key"].dataType.simpleString()
    return given.where("key is not null and vector is not null").mapInArrow(encode, f"key {kind}, code long")


@cache
def _flips(radius: int) -> np.ndarray:
    """All ways to change so many bits of a segment."""
    return np.array([sum(1 << b for b in some) for some in combinations(range(SEGMENT_BITS), radius)], np.int64)


class Block:
    """Codes with a look-up table for each segment; ``order`` breaks ties between them."""

    def __init__(self, codes: np.ndarray, order: np.ndarray):
        self.codes, self.order = codes.view(np.uint64), order
        segments = [self._segment(self.codes, s) for s in range(SEGMENTS)]
        self.places = [np.argsort(s, kind="stable") for s in segments]
        self.starts = [np.concatenate([[0], np.cumsum(np.bincount(s, minlength=1 << SEGMENT_BITS))]) for s in segments]

    @staticmethod
    def _segment(codes, s: int):
        return (codes >> np.uint64(s * SEGMENT_BITS) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)

    def _matching(self, s: int, values: np.ndarray) -> np.ndarray:
        low, sizes = self.starts[s][values], self.starts[s][values + 1] - self.starts[s][values]
        low, sizes = low[sizes > 0], sizes[sizes > 0]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.places[s][np.repeat(low, sizes) + within]

    def nearest(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the ``k`` nearest codes, ties by ``order``."""
        seen = np.zeros(len(self.codes), bool)
        counts = np.zeros(BITS + 1, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            for s in range(SEGMENTS):
                found = self._matching(s, self._segment(query, s) ^ _flips(radius))
                found = found[~seen[found]]
                seen[found] = True
                counts += np.bincount(np.bitwise_count(self.codes[found] ^ query), minlength=BITS + 1)
                covered = SEGMENTS * radius + s
                if counts[: covered + 1].sum() >= min(k, len(self.codes)):
                    places = np.flatnonzero(seen)
                    distances = np.bitwise_count(self.codes[places] ^ query)
                    best = np.lexsort((self.order[places], distances))[:k]
                    return places[best], distances[best]
        raise AssertionError("a radius of a whole segment covers every code")


def _blocks(entries: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Deal entries into blocks of about ``size``, and say how many."""
    n = max(1, -(-entries.count() // size))
    dealt = entries.groupBy(F.pmod(F.xxhash64("code"), F.lit(n)).cast("int").alias("block"))
    return dealt.agg(F.collect_list(F.struct("code", "first")).alias("entries")).select("block", "entries.code", "entries.first"), n


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` of every query row and its ``neighbours``, the ``k`` other rows whose codes are
    nearest, each with ``distance`` and ``id``; ties go to the smaller id.

    Keys are integers; rows that repeat a key and its code count as one.
    """
    queries = vectors.where(is_query).select(F.col(key).alias("key")).distinct()
    coded = written(codes(vectors, key, vector).distinct(), "hamming_search")
    place = F.row_number().over(Window.partitionBy("code").orderBy("key"))
    entries = written(
        coded.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("code").agg(F.sort_array(F.collect_list("key")).alias("ids"), F.min("key").cast("long").alias("first")),
        "hamming_search",
    )
    asked = written(coded.join(queries, "key"), "hamming_search")
    blocks, n = _blocks(entries, ROWS_IN_BLOCK)
    asking, _ = _blocks(asked.groupBy("code").agg(F.min("key").alias("first")), QUERIES_IN_BLOCK)
    pairs = asking.select(F.col("code").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("block")).join(blocks, "block")

    def search(batches):
        for batch in batches:
            for i in range(len(batch)):
                asked_, codes_, first = (batch.column(c)[i].values.to_numpy() for c in ("queries", "code", "first"))
                block = Block(codes_, first)
                found = [block.nearest(q, k + 1) for q in asked_.view(np.uint64)]
                yield pa.RecordBatch.from_pydict({
                    "query": np.repeat(asked_, [len(f[0]) for f in found]),
                    "code": np.concatenate([codes_[f[0]] for f in found]),
                    "distance": np.concatenate([f[1] for f in found]).astype(np.int32),
                })

    found = pairs.select("queries", "code", "first").mapInArrow(search, "query long, code long, distance int")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    best = (
        found.join(entries.select("code", F.explode("ids").alias("id")), "code")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k + 1)
        .groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("best"))
    )
    others = F.filter("best", lambda x: x.id != F.col("key"))
    return asked.join(best, F.col("code") == F.col("query")).select(F.col("key").alias(key), F.slice(others, 1, k).alias("neighbours"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest rows of every twentieth embedding, one row for each pair."""
    found = nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("vec_id", F.posexplode("neighbours").alias("rank", "x")).select("vec_id", F.col("rank") + 1, F.col("x.id").alias("neighbour_id"), "x.distance").toDF("vec_id", "rank", "neighbour_id", "distance")
