"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``.

    The component is the smallest node id reachable.  Rounds of large-star
    and small-star steps replace each node's edges by edges to its smallest
    neighbour until every node points at its component.  A node with very
    many edges is joined to one aggregated row, so its edges stay spread.
    Loops (a = b) are allowed and keep a lone node in the result.
    """
    nodes = staged(edges.selectExpr("a AS node").union(edges.selectExpr("b")).distinct(), "component-nodes")
    links = staged(_directed(edges), "component-edges")
    before = None
    while True:
        both = links.union(links.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _directed(both.join(least, "a").where("b > a").selectExpr("b AS a", "m AS b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        links = staged(_directed(small), "component-edges")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(links.withColumnRenamed("a", "node"), "node", "left").select("node", F.coalesce("b", "node").alias("component"))


def _directed(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
