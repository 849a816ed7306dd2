"""Connected components of a near-duplicate graph, using the large-star/small-star algorithm (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.sources.scratch import stage_and_measure

EDGES_PER_FILE = 2_000_000


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's component label (its smallest connected node) after adding edges from `left` to `right`.

    Runs within a task, so the task can emit one node-to-label edge per node instead of every edge it found.
    """
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component_id` (smallest reachable node) for an edge list of two integer columns.

    A component's smallest node has no row. The iteration count is logarithmic in the longest path. Each iteration uses
    partial aggregates and plain joins, so a high-degree node's edges are never collected, and writes a staging table.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    ).filter("node > parent")
    edges, metrics = stage_and_measure(edges, moved=F.count("*"))
    # The edge count never grows and is usually far below the document count, for which the shuffles are sized.
    num_files = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        metrics["moved"] // EDGES_PER_FILE,
    )
    while metrics["moved"]:
        edges, metrics = stage_and_measure(
            _large_star(_small_star(edges)).coalesce(num_files),
            moved=F.count_if("moved"),
        )
    return edges.select("node", F.col("parent").alias("component_id"))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum parent, and attach its other parents to that minimum."""
    is_reparented = F.col("parent") != F.col("lowest")
    updated_edges = edges.join(_get_min_parents(edges), "node").select(
        F.when(is_reparented, F.col("parent")).otherwise(F.col("node")).alias("node"),
        F.col("lowest").alias("parent"),
        is_reparented.alias("moved"),
    )
    return updated_edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node",
        F.coalesce("lowest", "parent").alias("parent"),
        (F.col("moved") | F.col("lowest").isNotNull()).alias("moved"),
    )
