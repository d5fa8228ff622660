"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.staging import staged


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node, the larger or the smaller ones, to its smallest."""
    pairs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    if larger:
        pairs = pairs.union(pairs.select("other", "node"))
    smallest = pairs.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("root"))
    linked = pairs.join(smallest, "node")
    if larger:
        linked = linked.where("other > node").select("other", "root")
    else:
        linked = linked.select("other", "root").union(smallest)
    return linked.toDF("a", "b").where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component: node, root.

    ``edges`` has long columns a and b.  Alternately linking larger and smaller
    neighbours to the smallest one turns every component into a star in about
    as many rounds as the logarithm of its size.
    """
    now = staged(edges.select("a", "b").where("a != b").distinct(), "component-edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        before = state
        now = staged(_to_smallest(_to_smallest(now, larger=True), larger=False), "component-edges")
