"""Connected components of large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from writerscope.session import cut_lineage


def _closest(links: DataFrame, node: str, other: str) -> DataFrame:
    """The smallest of each node and its neighbours, combined before the shuffle."""
    return links.groupBy(F.col(node).alias("node")).agg(F.least(F.min(other), F.first(node)).alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one."""
    both = links.select(F.explode(F.array(F.struct("low", "high"), F.struct(
        F.col("high").alias("low"), F.col("low").alias("high")))).alias("e")).select("e.low", "e.high")
    least = _closest(both, "low", "high")
    return (both.where("high > low").join(least, F.col("low") == F.col("node"))
            .select(F.col("least").alias("low"), "high").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest one."""
    least = _closest(links, "high", "low")
    moved = links.join(least, F.col("high") == F.col("node")).select(F.col("least").alias("low"), F.col("low").alias("high"))
    own = least.select(F.col("least").alias("low"), F.col("node").alias("high"))
    return moved.union(own).where("low < high").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds pairs ``a``, ``b`` in any order, with repeats allowed.
    Returns ``node`` and ``component`` for each node that has a link to
    another one.  Each pass is written to the shared checkpoint folder; the
    number of passes grows with the logarithm of the graph's size.  A node
    with very many links is met only by aggregates that combine before the
    shuffle and by joins that adaptive execution can split.
    """
    stars = cut_lineage(links.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
                        .distinct())
    before = None
    while True:
        now = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())
        if now == before or now[0] == 0:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                stars.select("low", "low").distinct())
        before = now
        stars = cut_lineage(_small_star(_large_star(stars)))
