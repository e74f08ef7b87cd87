"""Mix sources to target shares by repeating or leaving out whole documents.

A source's size is its number of words.  In the order of their names (by code point, null
last) sources weigh ``WEIGHTS``, repeating, and share ``SHARE`` times all words by weight.  A
target stops at ``MOST`` times the source's size; what is above goes to the others by weight.

A source's rate is its target over its size.  A document is taken floor(rate) times, and once
more with a probability of the remaining fraction, decided by a hash of the row and a seed.
Each source uses, of ``SEEDS`` seeds, the one whose total comes nearest to the target, so small
sources hit theirs too.  Reruns take the same documents.

A null or empty text has size 0.  Equal rows are taken equally often.  A source without words
has target 0 and is not taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.text import read, row_hash, written

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
SEEDS = 16
SPACES = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Words of a text: each becomes one letter, with the white space before it."""
    letters = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACES}]*[^{SPACES}]+", "w")
    return F.length(F.btrim(letters, F.lit(" \t\n\x0b\x0c\r"))).cast("long")


def _weighted(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Add ``weight`` by the place of ``source`` in the order of all sources: its place in a
    range of names, behind the number of sources in earlier ranges."""
    by_name = F.col("source").asc_nulls_last()
    ranged = sources.repartitionByRange(by_name).withColumn("part", F.spark_partition_id())
    ranged = written(ranged, "source_mix")
    # One row for each range, so few that one task can sum them up.
    before = ranged.groupBy("part").agg(F.count("*").alias("n")).select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(by_name)) - 1 + F.col("before")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    return ranged.join(before, "part").select("source", "source_size", weight.alias("weight"))


def _targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: the weight times a common level, or ``most`` times the size if that is
    less.  The level rises as sources reach their limit, until no more do."""
    limit, level, full = most * F.col("source_size"), 0.0, -1
    while True:
        at_limit = limit <= level * F.col("weight")
        found = sources.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("all"),
            F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0)).alias("used"),
            F.coalesce(F.sum(F.when(~at_limit, F.col("weight"))), F.lit(0)).alias("weights"),
            F.count_if(at_limit).alias("full"),
        ).first()
        if found["full"] == full or not found["weights"]:
            return sources.withColumn("target", F.least(limit.cast("double"), level * F.col("weight")))
        full, level = found["full"], (share * found["all"] - found["used"]) / found["weights"]


def _extra(row: Column, seed: Column, rate: Column) -> Column:
    """Whether the hash of a row and a seed, as a number from 0 to 1, is below the fraction."""
    drawn = F.shiftrightunsigned(F.xxhash64(row, seed), 11) * F.lit(2.0**-53)
    return drawn < rate - F.floor(rate)


def plan(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``source``, ``source_size``, ``target``, ``rate`` and ``seed`` from rows of ``source``,
    ``size`` and ``row`` (a hash)."""
    sources = written(_weighted(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "source_mix")
    rated = written(
        _targets(sources, share, most).withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)),
        "source_mix",
    )
    drawn = [F.sum(F.when(_extra(F.col("row"), F.lit(s), F.col("rate")), F.col("size")).otherwise(0)).alias(f"seed{s}") for s in range(SEEDS)]
    totals = _with_source(sized, rated).groupBy("source").agg(F.first("target").alias("goal"), F.first(F.floor("rate") * F.col("source_size")).alias("sure"), *drawn)
    miss = [F.struct(F.abs(F.col("sure") + F.col(f"seed{s}") - F.col("goal")).alias("miss"), F.lit(s).alias("seed")) for s in range(SEEDS)]
    return written(_with_source(rated, totals.select("source", F.least(*miss).seed.alias("seed"))), "source_mix")


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join on the source, where null is a source like any other."""
    other = sources.withColumnRenamed("source", "_source")
    return rows.join(other, rows["source"].eqNullSafe(other["_source"])).drop("_source")


def _copies() -> Column:
    return (F.floor("rate") + _extra(F.col("row"), F.col("seed"), F.col("rate")).cast("int")).cast("int")


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **how) -> DataFrame:
    """``key``, ``size``, ``source_size``, the source's ``target`` and ``copies``, one row for
    each row of ``docs``."""
    sized = written(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), row_hash(docs).alias("row")), "source_mix")
    return _with_source(sized, plan(sized, **how)).select(F.col("key").alias(key), "size", "source_size", "target", _copies().alias("copies"))


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", **how) -> DataFrame:
    """The rows of ``docs`` with all their columns, each as often as the mix takes it."""
    sized = written(docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"), row_hash(docs).alias("row")), "source_mix")
    parts = plan(sized, **how).select("source", "rate", "seed")
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("whole"), F.col(source).alias("source"), row_hash(docs).alias("row"))
    return _with_source(whole, parts).select("whole", F.explode(F.array_repeat(F.lit(0), _copies()))).select("whole.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of each document, in words."""
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix(read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", taken, "copies")
