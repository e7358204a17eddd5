"""Connected components of a graph held as a table of edges.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) turn every component into a star
around its smallest node.  A node's neighbours are never gathered in one place:
each step is a minimum per node and a join, which Spark splits when a node has
very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.shared import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("root").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    return (down.join(least, "a").where("b > root")
            .select(F.col("b").alias("a"), F.col("root").alias("b"))
            .unionByName(least.select("a", F.col("root").alias("b"))))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge to another; root is the component's least node.

    ``edges`` has two columns of one orderable type; loops, repeats and rows
    with a null are ignored.  Nodes without edges are not in the result.
    """
    a, b = edges.columns
    now = stored(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(),
                 "edges")
    before, state = None, _state(now)
    while state != before:
        now = stored(_small_star(_large_star(now).distinct()).where("a <> b").distinct(), "edges")
        before, state = state, _state(now)
    return (now.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
