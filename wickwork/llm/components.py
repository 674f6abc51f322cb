"""Connected components by local contraction, for graphs with arbitrarily high-degree nodes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wickwork.sources.scratch import materialize


def find_connected_components(
    edges_df: DataFrame, edges_per_task: int, depth: int = 0
) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with a representative node of its `component`.

    Each node is contracted into the node with the smallest hash among itself and its neighbours.
    This shrinks the graph by a constant factor and repeats until at most `edges_per_task` edges
    remain for a single task to process (Lacki et al., "Connected Components at Scale via Local
    Contractions", 2018).
    """
    edges_df = materialize(edges_df)
    if edges_df.count() <= edges_per_task:
        return materialize(
            edges_df.coalesce(1).mapInArrow(
                _find_local_components, "node long, component long"
            )
        )

    endpoints = [
        struct(xxhash64(lit(depth), name), col(name).alias("node")) for name in "ab"
    ]
    parents_df = materialize(
        edges_df.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("choice")
        )
        .groupBy("node")
        .agg(F.min("choice")["node"].alias("parent"))
    )
    contracted_df = (
        edges_df.join(parents_df.toDF("a", "of_a"), "a")
        .join(parents_df.toDF("b", "of_b"), "b")
        .filter(col("of_a") != col("of_b"))
        .select(least("of_a", "of_b").alias("a"), greatest("of_a", "of_b").alias("b"))
        .distinct()
    )
    components_df = find_connected_components(
        contracted_df, edges_per_task, depth + 1
    ).toDF("parent", "component")
    return materialize(
        parents_df.join(components_df, "parent", "left").select(
            "node", coalesce("component", "parent").alias("component")
        )
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each index pair in place, labelling each by its smallest index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels[:] = parent_labels


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        labels = np.arange(len(nodes))
        merge_labels(labels, *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})
