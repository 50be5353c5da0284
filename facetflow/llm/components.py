"""Connected components of a link table, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (columns a, b).

    ``component`` is the smallest node that can be reached.  Each round points the
    larger neighbours of every node at its smallest one, then the smaller ones too
    (alternating large and small stars), until every node points at its smallest
    reachable node.  The work of a round is two joins over the links that are left;
    the number of rounds grows with the logarithm of the longest chain.  A node
    linked to itself is its own component; null nodes are left out.
    """
    links = links.where("a is not null and b is not null").select("a", "b").distinct()
    loops = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    stars = scratch.keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    )
    state = _state(stars)
    while True:
        both = stars.union(stars.select("low", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(lowest, "node").where("other > node").select(F.col("other").alias("node"), "low").distinct()
        lowest = large.groupBy("node").agg(F.min("low").alias("lowest"))
        small = (
            large.join(lowest, "node")
            .select(F.explode(F.array("node", "low")).alias("node"), F.col("lowest").alias("low"))
            .where("node <> low")
            .distinct()
        )
        stars = scratch.keep(small)
        before, state = state, _state(stars)
        if state == before:
            break
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return stars.withColumnRenamed("low", "component").union(roots).union(loops).groupBy("node").agg(F.min("component").alias("component"))


def _state(stars: DataFrame) -> tuple:
    """The number of links and an order-free checksum of them."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
