"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import written


def _settled(links: DataFrame) -> bool:
    """Whether every node points straight to its component's smallest node."""
    ends = links.select(F.col("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        links.select(F.col("parent"), F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 OR up = 1 AND down = 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that is not the
    smallest of its component; ``component`` is that smallest node.

    Stars are merged in turns: each node first hands its larger neighbours to
    the smallest node it knows, then links the smaller ones to that node. Both
    steps keep the components, work on all links at once and about halve the
    distances, so the rounds grow with the logarithm of the longest path. Each
    round is written, so a lost executor repeats one round at most.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    stars = written(links.where("a <> b").select(a.alias("node"), b.alias("parent")).distinct(), "links")
    while not _settled(stars):
        near = stars.unionAll(stars.select("parent", "node")).toDF("node", "other")
        least = near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = near.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("parent"))
        larger = written(larger.distinct(), "links")
        least = larger.groupBy("node").agg(F.min("parent").alias("least"))
        smaller = larger.join(least, "node").where("parent > least").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        stars = written(smaller.unionAll(least).distinct(), "links")
    return stars.withColumnRenamed("parent", "component")
