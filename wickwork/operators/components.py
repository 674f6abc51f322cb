"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from wickwork.sources.scratch import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each `node` of the edges (`a`, `b`) with its `component`, the smallest connected node.

    Uses label propagation: on each iteration, a node takes the minimum label of itself, its
    neighbours and the node its label points to. This pointer jumping converges fast on long chains.
    """
    edges = edge_list.select(col("a").alias("node"), col("b").alias("other")).union(
        edge_list.select("b", "a")
    )
    initial_label = F.min(least("node", "other"))
    labels = checkpoint(edges.groupBy("node").agg(initial_label.alias("component")))
    while True:
        label_sources = edges.union(labels).union(labels.select("node", "node"))
        current_label = when(col("node") == col("other"), col("component"))
        updated = checkpoint(
            label_sources.join(labels.withColumnRenamed("node", "other"), "other")
            .groupBy("node")
            .agg(
                F.min("component").alias("component"),
                F.min(current_label).alias("previous"),
            )
        )
        labels = updated.drop("previous")
        if updated.filter(col("component") != col("previous")).isEmpty():
            return labels
