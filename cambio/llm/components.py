"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.llm.storage import cut


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node reachable from it: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``.  Every round gives a node the
    least label among its neighbours' and then the label of that label, so
    chains shorten by half a round.  Labels stay in Spark; each round ends in
    a checkpoint, and only the number of changed labels comes back.
    """
    both = cut(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    )
    labels = cut(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
        least = near.agg(F.min("component").alias("near")).join(labels, "node")
        least = least.select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        above = labels.select(F.col("node").alias("label"), F.col("component").alias("above"))
        moved = cut(
            least.join(above, "label").select("node", F.least("label", "above").alias("component"), "old")
        )
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
