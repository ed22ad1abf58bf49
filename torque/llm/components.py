"""Connected components of a link table, as DataFrame rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torque.llm.workspace import result_only, stored


def _stars(pairs: DataFrame, smaller_only: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node of its neighbourhood.

    The large step considers all neighbours and re-links the larger ones; the
    small step considers the smaller neighbours only. Both keep connectivity.
    """
    seen = pairs if smaller_only else pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = seen.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    joined = seen.join(lowest, "a")
    if smaller_only:
        linked = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b"))
        )
    else:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked.where("a > b").distinct()


@result_only
def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its smallest node.

    Large-star and small-star rounds alternate until nothing changes; their
    number grows with the logarithm of the longest path. Links of a node to
    itself and nulls are ignored, repeated links count once.
    """
    pairs = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        pairs = stored(_stars(_stars(pairs, smaller_only=False), smaller_only=True), "stars")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
