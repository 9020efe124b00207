"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trencher.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) as node, root: the smallest node that each linked node reaches.

    Each round takes the smallest root among the neighbours and then the root's
    own root, so the number of rounds grows with the logarithm of the longest path.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
    while True:
        roots = stored(roots, "roots")
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots.node == near.a).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        over = roots.select(F.col("node").alias("root"), F.col("root").alias("over"))
        moved = stored(lower.join(over, "root").select("node", "old", F.least("root", "over").alias("root")), "roots")
        roots = moved.select("node", "root")
        if moved.where("old <> root").isEmpty():
            return roots
