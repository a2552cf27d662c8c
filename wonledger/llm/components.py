"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonledger.llm.session import stored


def connected_components(edges: DataFrame, passes: int | None = None) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long), where the
    component is its smallest node.

    Each pass gives a node the smallest label around it and then follows that
    label one step further, so long chains shrink quickly. Labels are written
    out after every pass; nothing is gathered in one place. After ``passes``
    passes, labels may still differ inside a component, but never join two.
    """
    both = stored(edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
                  .filter("a <> b").distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                    .select("node", F.least("node", "m").alias("component")), "labels")
    done = 0
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        nearest = labels.join(around, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        onward = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        passed = stored(nearest.join(onward, "next", "left").select(
            "node", "old", F.coalesce("further", "next").alias("component")), "labels")
        labels = passed.select("node", "component")
        done += 1
        if done == passes or not passed.filter("component <> old").limit(1).count():
            return labels
