"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weir.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that can be reached from each node of ``links`` (a, b), as (node, root).

    Each round takes the smallest label among a node and its neighbours and then the label of
    that label, so long chains shrink quickly. Rounds end when no label changes.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node"))
        lower = labels.join(near.agg(F.min("root").alias("near")), "node")
        lower = lower.select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = labels.select(F.col("node").alias("root"), F.col("root").alias("next"))
        after = lower.join(jump, "root", "left").select("node", "old", F.least("root", "next").alias("root"))
        after = saved(after, "labels")
        labels = after.select("node", "root")
        if after.where("root != old").isEmpty():
            return labels
