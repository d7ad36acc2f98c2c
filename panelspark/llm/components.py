"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.sources.files import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every end of the links (a, b); a component is named by its smallest node.

    In each round a node takes the smallest label around it and then its
    label's own label, so the distance covered doubles and long chains need
    few rounds. Rounds are stored, so a lost executor repeats one round only.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node"))
                    .agg(F.min("component").alias("near")))
        met = stored(labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("new")))
        to = met.select(F.col("node").alias("new"), F.col("new").alias("next"))
        moved = stored(met.join(to, "new").select("node", F.least("new", "next").alias("component"), "old"))
        labels = moved.select("node", "component")
        if not moved.where("component <> old").limit(1).count():
            return labels
