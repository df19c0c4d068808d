"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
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

from boxsift.operators.skew import broadcast_if_small, join_summary
from boxsift.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each ``id`` in the edges (``a``, ``b``) with the smallest reachable id as ``component``.

    Self-loops are ignored. Each round merges every node into its lowest-ranked neighbour under a random ordering,
    which shrinks the graph by a constant factor regardless of topology. Once at most ``edges_per_task`` edges remain,
    a single task solves the rest. High-degree nodes are only ever aggregated or joined to a single row.
    """
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    edges = materialize(edges.where(col("a") != col("b")).select(*endpoints).distinct())
    if edges.count() <= edges_per_task:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _solve_components_locally, "id bigint, component bigint"
            )
        )

    def rank_key(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("rank"), col(node_col).alias("node")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("id"),
        least(rank_key("a"), rank_key("b")).alias("offer"),
    )
    labels = materialize(
        candidates.groupBy("id").agg(F.min("offer")["node"].alias("component"))
    )
    label_components = connected_components(
        map_to_components(map_to_components(edges, "a", labels), "b", labels),
        edges_per_task,
        seed + 1,
    )
    nodes = materialize(map_to_components(labels, "component", label_components))
    min_ids = nodes.groupBy("component").agg(F.min("id").alias("smallest"))
    return materialize(
        join_summary(nodes, min_ids, "component").select(
            "id", col("smallest").alias("component")
        )
    )


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with its component id. Ids without a component are left unchanged."""
    lookup_df = components.select(
        col("id").alias(column), col("component").alias("new_label")
    )
    joined_df = df.join(broadcast_if_small(lookup_df), column, "left")
    return joined_df.withColumn(column, coalesce("new_label", column)).select(
        *df.columns
    )


def _solve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches)
    ids, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"id": ids, "component": ids[parent]})
