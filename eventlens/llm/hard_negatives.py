"""Hard negatives for contrastive training: rows of another label that are nearly as similar to
an anchor as its positives.

Rows are laid out along a Hilbert curve through the dimensions that vary most and written as
Parquet, one block of neighbouring rows a record, with the smallest and greatest value of each
dimension.  From these alone, interval arithmetic gives the least and the greatest score that
an anchor can have with any row of a block; a block is read only for those anchors that look for
a score in between.

There are two searches.  The first finds each anchor's positives; rows of its own block give a
score that they must reach.  The second looks for negatives in the window of scores below each
positive.  Anchors and blocks meet by block, a bounded batch of anchors at a time, and only the
best of each block are shuffled, so neither a frequent label nor a frequent vector is a hot key.

Scores are inner products of vectors rounded down to multiples of 1/``scale``, as integers, and
exact; higher scores come first, ties by the smaller id.  Rows without an id, a label or a vector,
or with a component that is null or not finite, take no part.  Of rows that share an id, the one
with the smallest label and vector counts.  Shorter vectors end in zeros.  Ids and labels are
integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.text import written
from eventlens.session import shuffle_partitions

POSITIVES = 5
NEGATIVES = 3
# Percent of the positive's score.
WINDOW = (50, 95)
SCALE = 256

BLOCK_ROWS = 2_048
BLOCKS_IN_PAGE = 256
BLOCKS_IN_TASK = 32
ASKS_AT_ONCE = 512
CURVE_DIMENSIONS = 8
CURVE_BITS = 7
ANY_SCORE = 2**62

BLOCKS = "block long, id array<long>, label array<long>, vector array<long>, low array<long>, high array<long>, anchors array<int>"
# What the anchors of one block look for: scores from ``least`` to ``most``.
ASKS = "home long, anchor array<long>, label array<long>, positive array<long>, positive_score array<long>, least array<long>, most array<long>, vector array<long>"
ASK_ARRAYS = ("anchor", "label", "positive", "positive_score", "least", "most")
FOUND = "home long, anchor long, positive long, positive_score long, id long, score long"


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Where points with coordinates of ``bits`` bits (rows of ``cells``) lie on the Hilbert curve
    through all of them (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            inverted = axis >> bit & 1 == 1
            exchanged = np.where(inverted, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(inverted, below, exchanged)
            axes[i] = axes[i] ^ exchanged
    for before, i in enumerate(range(1, len(axes))):
        axes[i] = axes[i] ^ axes[before]
    turned = np.zeros_like(axes[0])
    for bit in range(1, bits):
        turned ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    place = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            place = place << 1 | (axis ^ turned) >> bit & 1
    return place


def _exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integers; the fast product of floats is exact while no sum reaches 2**53."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each vector with anything between ``low`` and ``high``."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return _exact_product(up, low) + _exact_product(down, high), _exact_product(up, high) + _exact_product(down, low)


def _best(allowed: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` greatest allowed scores of each row, ties by the column."""
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _array(row: pa.StructScalar, name: str) -> np.ndarray:
    return row[name].values.to_numpy(zero_copy_only=False)


def _matrix(row: pa.StructScalar, name: str, height: int) -> np.ndarray:
    return _array(row, name).reshape(height, -1)


def _quantised(vectors: DataFrame, is_anchor: Column, scale: int, key: str, label: str, vector: str) -> DataFrame:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (
        vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
        .select(
            F.col(key).cast("long").alias("id"),
            F.struct(
                F.col(label).cast("long").alias("label"),
                F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
                F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
            ).alias("row"),
        )
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.*")
    )


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows in blocks along the curve.  Equal vectors are told apart by id, so that however many
    there are, they are dealt over partitions."""
    spread = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.variance("col").alias("spread"), F.min("col").alias("low"), F.max("col").alias("high")).collect()
    dimensions = max((d.pos for d in spread), default=0) + 1
    widest = sorted(spread, key=lambda d: (-(d.spread or 0), d.pos))[:CURVE_DIMENSIONS]

    def padded(lists: pa.ListArray) -> np.ndarray:
        made = np.zeros((len(lists), dimensions), np.int64)
        for row, values in zip(made, lists):
            row[: len(values)] = values.values.to_numpy()
        return made

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = padded(batch.column("vector"))
            cells = [(vectors[:, d.pos] - d.low) * 1.0 / (d.high - d.low + 1) * (1 << CURVE_BITS) for d in widest] or [np.zeros(len(vectors))]
            yield batch.append_column("place", pa.array(curve_places(np.stack(cells, 1).astype(np.int64), CURVE_BITS)))

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        rest: list[pa.RecordBatch] = []

        def made(rows: pa.Table) -> pa.RecordBatch:
            nonlocal number
            rows = rows.sort_by("id").combine_chunks()
            vectors = padded(rows.column("vector").combine_chunks())
            number += 1
            return pa.RecordBatch.from_pydict({
                "block": [number],
                "id": [rows.column("id").to_numpy()],
                "label": [rows.column("label").to_numpy()],
                "vector": [vectors.ravel()],
                "low": [vectors.min(0)],
                "high": [vectors.max(0)],
                "anchors": [np.flatnonzero(rows.column("is_anchor").to_numpy()).astype(np.int32)],
            })

        for batch in batches:
            rest.append(batch)
            if sum(map(len, rest)) >= BLOCK_ROWS:
                rows = pa.Table.from_batches(rest)
                whole = len(rows) // BLOCK_ROWS * BLOCK_ROWS
                for start in range(0, whole, BLOCK_ROWS):
                    yield made(rows.slice(start, BLOCK_ROWS))
                rest = rows.slice(whole).to_batches()
        if sum(map(len, rest)):
            yield made(pa.Table.from_batches(rest))

    placed = rows.mapInArrow(place, "id long, label long, vector array<long>, is_anchor boolean, place long")
    return written(placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").mapInArrow(block, BLOCKS), "hard_negatives")


def _first_asks(blocks: DataFrame, positives: int) -> DataFrame:
    """Anchors look for positives at least as good as the last of those in their own block."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            ids, labels, anchors = (_array(row, c) for c in ("id", "label", "anchors"))
            vectors = _matrix(row, "vector", len(ids))
            least = np.full(len(anchors), -ANY_SCORE)
            for start in range(0, len(anchors), ASKS_AT_ONCE):
                some = anchors[start : start + ASKS_AT_ONCE]
                scores = _exact_product(vectors[some], vectors)
                asking, found = _best((labels[some][:, None] == labels) & (some[:, None] != np.arange(len(ids))), scores, positives)
                enough = np.bincount(asking, minlength=len(some)) == positives
                lowest = np.full(len(some), ANY_SCORE)
                np.minimum.at(lowest, asking, scores[asking, found])
                least[start : start + ASKS_AT_ONCE][enough] = lowest[enough]
            nothing = np.zeros(len(anchors), np.int64)
            yield pa.RecordBatch.from_pydict({
                "home": [row["block"].as_py()], "anchor": [ids[anchors]], "label": [labels[anchors]], "positive": [nothing], "positive_score": [nothing],
                "least": [least], "most": [nothing + ANY_SCORE], "vector": [vectors[anchors].ravel()],
            })

    return blocks.where(F.size("anchors") > 0).mapInArrow(ask, ASKS)


def _visits(hosts: DataFrame, guests: DataFrame, key: str, tasks: int, work: Callable, columns: str) -> DataFrame:
    """What ``work(host, guest)`` yields for every guest and the host with the same key.  Hosts
    are sent once, not once for each guest."""
    both = hosts.select(key, F.struct("*").alias("host")).unionByName(guests.select(key, F.struct("*").alias("guest")), allowMissingColumns=True)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host = None
        for batch in batches:
            for its_host, guest in zip(batch.column("host"), batch.column("guest")):
                if its_host.is_valid:
                    host = its_host
                else:
                    yield from work(host, guest)

    return both.repartition(tasks, key).sortWithinPartitions(key, F.col("host").isNull()).mapInArrow(meet, columns)


def _search(blocks: DataFrame, asks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """For every ask, the best ``k`` rows of each block that can have any."""
    n = blocks.count()
    pages = -(-n // BLOCKS_IN_PAGE)
    zones = blocks.select(F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page"), F.struct("block", "low", "high").alias("zone"))
    paged = zones.groupBy("page").agg(F.collect_list("zone").alias("zones")).select("page", "zones.block", F.flatten("zones.low").alias("low"), F.flatten("zones.high").alias("high"))
    asking = asks.withColumn("page", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pages - 1).cast("long"))))

    def choose(page: pa.StructScalar, ask: pa.StructScalar) -> Iterator[pa.RecordBatch]:
        ids = _array(page, "block")
        least, most = _array(ask, "least"), _array(ask, "most")
        vectors = _matrix(ask, "vector", len(least))
        lowest, highest = score_bounds(vectors, _matrix(page, "low", len(ids)), _matrix(page, "high", len(ids)))
        may_have = (lowest <= most[:, None]) & (highest >= least[:, None])
        arrays = {c: _array(ask, c) for c in ASK_ARRAYS}
        for place in np.flatnonzero(may_have.any(0)):
            some = may_have[:, place]
            yield pa.RecordBatch.from_pydict({"block": [ids[place]], "home": [ask["home"].as_py()], **{c: [a[some]] for c, a in arrays.items()}, "vector": [vectors[some].ravel()]})

    def look(block: pa.StructScalar, ask: pa.StructScalar) -> Iterator[pa.RecordBatch]:
        ids, labels = _array(block, "id"), _array(block, "label")
        rows = _matrix(block, "vector", len(ids))
        arrays = {c: _array(ask, c) for c in ASK_ARRAYS}
        vectors = _matrix(ask, "vector", len(arrays["anchor"]))
        for start in range(0, len(vectors), ASKS_AT_ONCE):
            some = {c: a[start : start + ASKS_AT_ONCE] for c, a in arrays.items()}
            scores = _exact_product(vectors[start : start + ASKS_AT_ONCE], rows)
            wanted = (scores >= some["least"][:, None]) & (scores <= some["most"][:, None]) & (some["anchor"][:, None] != ids)
            asked, found = _best(wanted & ((some["label"][:, None] == labels) == same_label), scores, k)
            yield pa.RecordBatch.from_pydict({
                "home": np.full(len(asked), ask["home"].as_py()), **{c: some[c][asked] for c in ("anchor", "positive", "positive_score")},
                "id": ids[found], "score": scores[asked, found],
            })

    tasks = max(shuffle_partitions(blocks.sparkSession), -(-n // BLOCKS_IN_TASK))
    chosen = written(_visits(paged, asking, "page", tasks, choose, f"block long, {ASKS}"), "hard_negatives")
    needed = blocks.join(chosen.select("block").distinct(), "block", "left_semi").select("block", "id", "label", "vector")
    found = _visits(needed, chosen, "block", tasks, look, FOUND)
    best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _windows(asks: DataFrame, positives: DataFrame, window: tuple[int, int]) -> DataFrame:
    """Asks for negatives: one for each anchor and positive."""
    grouped = positives.groupBy("home").agg(F.collect_list(F.struct("anchor", F.col("id").alias("positive"), "score")).alias("found"))
    given = asks.select("home", "anchor", "label", "vector").join(grouped.select("home", F.col("found.anchor").alias("asking"), "found.positive", "found.score"), "home")
    lowest, highest = window

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            anchors, asking, positive, score = (_array(row, c) for c in ("anchor", "asking", "positive", "score"))
            least, most = -(-lowest * score // 100), highest * score // 100
            some = least <= most
            place = np.searchsorted(anchors, asking[some])
            yield pa.RecordBatch.from_pydict({
                "home": [row["home"].as_py()], "anchor": [asking[some]], "label": [_array(row, "label")[place]], "positive": [positive[some]],
                "positive_score": [score[some]], "least": [least[some]], "most": [most[some]], "vector": [_matrix(row, "vector", len(anchors))[place].ravel()],
            })

    return given.mapInArrow(ask, ASKS).where(F.size("anchor") > 0)


def mined(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    scale: int = SCALE,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores: for each
    anchor and each of its best ``positives``, the best ``negatives`` with a score in ``window``."""
    blocks = _blocks(_quantised(vectors, is_anchor, scale, key, label, vector))
    asks = written(_first_asks(blocks, positives), "hard_negatives")
    found = _search(blocks, asks, True, positives)
    return _search(blocks, _windows(asks, found, window), False, negatives).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
