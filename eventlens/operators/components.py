"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hooked(links: DataFrame) -> DataFrame:
    """Link all larger neighbours of each node to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _shortened(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.toDF("a", "b")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected to, for every linked node
    but the roots themselves.

    ``links`` has two columns of the same orderable type.  Rounds of two joins go on until
    nothing changes; their number grows with the logarithm of the longest chain.  Each round
    is cut off by a checkpoint, so a lost executor costs one round at most.
    """
    a, b = links.columns
    current = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return current.toDF("node", "root")
        state = found
        current = _shortened(_hooked(current)).checkpoint()
