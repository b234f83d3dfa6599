"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.session import checkpoint_root


def component_labels(links: DataFrame) -> DataFrame:
    """``node, label``: the smallest node of each linked node's component.

    ``links`` has columns ``a`` and ``b`` of one sortable type. Every round
    links the larger neighbours of each node, and then the node itself and its
    smaller ones, to the smallest neighbour. Chains shorten by a constant
    factor each time, so rounds grow with the logarithm of their length. It
    stops when the links no longer change. Rounds are checkpointed to the
    session's reliable folder.
    """
    checkpoint_root(links.sparkSession)
    pairs = _downward(links).checkpoint()
    known = None
    while True:
        pairs = _to_smallest(_downward(_to_smallest(pairs, larger=True)), larger=False).checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("label"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(roots).distinct()


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end ``a`` to its smaller end ``b``."""
    return links.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(pairs: DataFrame, larger: bool) -> DataFrame:
    """Links neighbours on one side of each node to its smallest neighbour."""
    if larger:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        moved = both.join(smallest, "a").filter(F.col("b") > F.col("a"))
        return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    smallest = pairs.groupBy("a").agg(F.min("b").alias("m"))
    own = smallest.select("a", F.col("m").alias("b"))
    others = pairs.join(smallest, "a").filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return own.unionByName(others).distinct()
