"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchflow.llm.saved import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); a component is named by its smallest node.

    Each pass points every node at the smallest node known among its neighbours and the nodes they point at, so
    that chains shorten by half and a star of any size is done in two passes. Only minima are shuffled, combined
    before they are. An edge with a null end is no edge; an empty table gives an empty result.
    """
    both = edges.where("a is not null and b is not null and a <> b")
    links = saved(both.select("a", "b").union(both.select("b", "a")).distinct(), "links")
    found = saved(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_near")).select(
        "node", F.least("node", "_near").alias("component")), "components")
    while True:
        near = links.join(found.select(F.col("node").alias("b"), "component"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("component").alias("_near"))
        hooked = found.join(near, "node").select("node", F.col("component").alias("_old"), F.least("component", "_near").alias("_new"))
        hooked = saved(hooked, "hooked")
        # Where a node's component itself points lower, follow it; where its neighbours do, tell it.
        told = hooked.where("_new < _old").groupBy(F.col("_old").alias("node")).agg(F.min("_new").alias("_told"))
        lowered = hooked.join(told, "node", "left").select("node", "_old", F.least("_new", "_told").alias("_new"))
        jump = lowered.select(F.col("node").alias("_new"), F.col("_new").alias("_jump"))
        found = saved(lowered.join(jump, "_new", "left").select(
            "node", F.coalesce("_jump", "_new").alias("component"), F.col("_old")), "components")
        if found.where("component < _old").isEmpty():
            return found.drop("_old")
