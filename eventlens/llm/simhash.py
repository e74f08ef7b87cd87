"""Near-duplicate texts by SimHash: 64-bit fingerprints that differ in few bits are linked.

Equal fingerprints are one class, so copies are never paired with each other.  Distinct
fingerprints are dealt into tiles by the population counts of their four 16-bit quarters.
The counts of two fingerprints within the radius differ by no more than the radius in sum,
so only tiles that near to each other are compared: exactly, with exclusive-or and bit
counts in numpy.  Tiles have a bounded size; a common population count gives more tiles,
not larger ones.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.text import map_texts, read, row_hash, unused_name
from eventlens.operators.components import component_roots

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
TILE_ROWS = 2_048
QUARTERS = 4
# A quarter has 0 to 16 bits set.
COUNTS = 17
# Shingles whose bits are counted at a time, to bound memory on long texts.
CHUNK = 1 << 16


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """Bits that are set in over half the hashes of a text's shingles, repeats included.

    ASCII letters count as lower case, and words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle; one without words has the fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, last, strict=False)), np.uint64, len(last))
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (as a signed long), one row for each row of ``docs``."""

    def work(texts: list[str]) -> dict:
        return {"fingerprint": np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)}

    return map_texts(docs, work, "fingerprint long", key, text)


def _steps(radius: int) -> list[int]:
    """Distances between the cells of two fingerprints within the radius, one of each pair."""
    steps = []
    for step in product(range(-radius, radius + 1), repeat=QUARTERS):
        if sum(map(abs, step)) <= radius and step >= (0,) * QUARTERS:
            steps.append(step)
    return steps


def _tile_pairs(distinct: DataFrame, radius: int) -> DataFrame:
    """``left`` and ``right``, the fingerprints of every two tiles that can hold a link."""
    quarter = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(QUARTERS)]
    counted = distinct.select("fingerprint", F.array(*quarter).alias("cell"))
    # At most 17^4 cells, whatever the number of fingerprints.
    sizes = F.broadcast(counted.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles")).checkpoint())
    tiles = (
        counted.join(sizes, "cell")
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), "tiles").cast("int").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("right"))
        .checkpoint()
    )
    steps = F.array(*(F.array(*map(F.lit, step)) for step in _steps(radius)))
    near = (
        tiles.select(F.col("cell").alias("own"), F.col("tile").alias("own_tile"), F.col("right").alias("left"), F.explode(steps).alias("step"))
        .withColumn("cell", F.zip_with("own", "step", lambda a, b: a + b))
        .join(sizes, "cell")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .where((F.col("cell") != F.col("own")) | (F.col("tile") >= F.col("own_tile")))
    )
    return near.join(tiles, ["cell", "tile"]).select("left", "right")


def near_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the radius between two tiles, reduced to one from each fingerprint to the
    smallest that it is connected to: as many links as fingerprints, at most."""
    near = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64)) <= radius
    a, b = np.nonzero(near)
    if not len(a) or np.array_equal(left[a], right[b]):
        return left[:0], left[:0]
    nodes, place = np.unique(np.concatenate([left[a], right[b]]), return_inverse=True)
    a, b = place[: len(a)], place[len(a) :]
    root, before = np.arange(len(nodes)), None
    while not np.array_equal(root, before):
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within the radius of each other."""

    def compare(batches):
        for batch in batches:
            columns = [batch.column(name) for name in ("left", "right")]
            found = [near_links(*(c[i].values.to_numpy() for c in columns), radius) for i in range(len(batch))]
            yield pa.RecordBatch.from_pydict({name: np.concatenate([np.empty(0, np.int64), *(f[k] for f in found)]) for k, name in enumerate("ab")})

    return _tile_pairs(distinct, radius).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, one row for each row of ``docs``.

    Documents are connected if a chain of fingerprints leads from one to the other, each at
    most ``radius`` bits from the next; ``component_id`` is the smallest key among them (null
    if all their keys are).  Texts without words share a fingerprint like any others.
    """
    marked = fingerprints(docs, shingle, key, text).checkpoint()
    first = marked.groupBy("fingerprint").agg(F.min(key).alias("first")).checkpoint()
    roots = component_roots(links(first.select("fingerprint"), radius))
    rooted = first.join(roots, first.fingerprint == roots.node, "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS, text: str = "text") -> DataFrame:
    """One row of every group of connected documents, with all its columns.

    Rows are told apart by a hash of all their columns, so null and repeated ids do no harm;
    rows that are equal in every column count as one.
    """
    row = unused_name(docs, "row")
    hashed = docs.withColumn(row, row_hash(docs))
    groups = near_duplicates(hashed, shingle, radius, row, text)
    stays = groups.select(F.col("component_id").alias(row)).distinct()
    return hashed.join(stays, row, "left_semi").dropDuplicates([row]).drop(row)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
