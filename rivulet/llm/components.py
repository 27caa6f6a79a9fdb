"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that is reachable over ``links`` (a, b).

    Each pass gives every node the smallest label among its neighbours, then the label of
    its label, so long chains shrink by half or more.  Labels are written to the
    checkpoint folder after each pass; only the number of changes reaches the driver.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("near")).select(
        F.col("a").alias("node"), F.least("a", "near").alias("component")).checkpoint()
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        hooked = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        above = hooked.select(F.col("node").alias("label"), F.col("component").alias("up"))
        moved = hooked.join(above, hooked.component == above.label).select(
            "node", "old", F.least("component", "up").alias("component")).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component < old").isEmpty():
            return labels
