"""Distributed connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.joins import salted_join
from riskweave.scratch import materialize, stores_result

# Contract the graph to at most this many edges, which a single task can then label in a few tens of MiB.
TASK_EDGES = 500_000


@stores_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a (``left``, ``right``) edge list to its ``component``, the smallest reachable node id.

    Self-loops and duplicate edges are ignored. Randomised contraction (Bögeholz, Brand and Todor, 2020) shrinks any
    graph by a constant factor per step, even a single long chain.
    """
    labelled = materialize(_label_components(edges, step=0))
    component_ids = labelled.groupBy("label").agg(F.min("node").alias("component"))
    return salted_join(labelled, component_ids, "label").drop("label")


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each pair's components (union-find). In input and output, a label is its component's smallest index."""
    while (needs_merge := labels[left] != labels[right]).any():
        left = labels[left[needs_merge]]
        right = labels[right[needs_merge]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels


def _label_components(edges: DataFrame, step: int) -> DataFrame:
    """Assign each ``node`` a ``label`` that uniquely identifies its component."""
    endpoints = (
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    edges = materialize(
        edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )
    if edges.count() <= TASK_EDGES:
        return edges.groupBy(F.lit(True)).applyInArrow(
            _label_components_locally, "node long, label long"
        )

    # Map each node to a representative: the node with the smallest hash among itself and its neighbours.
    def hash_endpoint(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(col_name, F.lit(step)).alias("draw"),
            F.col(col_name).alias("node"),
        )

    min_endpoint = F.least(hash_endpoint("left"), hash_endpoint("right")).alias("to")
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"), min_endpoint
    )
    representatives = materialize(
        candidates.groupBy("node").agg(F.min_by("to.node", "to.draw").alias("moved"))
    )
    contracted = salted_join(edges, representatives.toDF("left", "new_left"), "left")
    contracted = salted_join(
        contracted, representatives.toDF("right", "new_right"), "right", traffic=edges
    )
    contracted_labels = _label_components(
        contracted.selectExpr("new_left AS left", "new_right AS right"), step + 1
    )
    labelled = salted_join(
        representatives, materialize(contracted_labels).toDF("moved", "label"), "moved"
    )
    return labelled.select("node", F.coalesce("label", "moved").alias("label"))


def _label_components_locally(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.stack((edges["left"].to_numpy(), edges["right"].to_numpy())),
        return_inverse=True,
    )
    return pa.table(
        {
            "node": nodes,
            "label": nodes[
                union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
            ],
        }
    )
