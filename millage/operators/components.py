"""Connected components of a graph represented as an edge list.

Each iteration splits the edges into task-sized partitions, merges the nodes connected within each
partition, and rewrites the edges between the merged nodes. Leaders are chosen with a new hash seed in
each iteration, so the graph shrinks geometrically even if it is one long chain
(Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions", 2018).
The edges of a high-degree node are spread across partitions, and no task holds more than one partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millage.operators.joins import lookup_join
from millage.operators.tasks import register_module_by_value, compute_task_count
from millage.sources.scratch import checkpoint

register_module_by_value(__name__)

EDGES_PER_TASK = 500_000


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each row's ``node_col``.

    ``edges`` has two string or integer columns. The label is an arbitrary node of the component;
    an isolated node is its own label.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    leader_history = []
    while True:
        num_partitions = compute_task_count(edges, edges_per_task)
        leaders = _merge_within_partitions(
            edges, num_partitions, seed=len(leader_history)
        )
        if num_partitions == 1:
            break
        leader_history.append(leaders)
        edges = _normalize_edges(
            _replace_with_leader(
                _replace_with_leader(edges, "a", leaders), "b", leaders
            )
        )

    # Resolve the leader mappings in reverse order, since later iterations are smaller.
    for previous_leaders in reversed(leader_history):
        leaders = _replace_with_leader(previous_leaders, "leader", leaders)
    return _replace_with_leader(
        df.withColumn("component", F.col(node_col)), "component", leaders
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _replace_with_leader(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = lookup_join(df, leaders.toDF(column, "_leader"), column)
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _merge_within_partitions(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Map each node to its leader: the node with the lowest hash reachable within any single partition."""
    node_type = edges.schema["a"].dataType.simpleString()
    return checkpoint(
        edges.repartitionByRange(num_partitions, "a", "b")
        .selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS a_hash", f"xxhash64({seed}, b) AS b_hash"
        )
        .mapInArrow(_find_partition_leaders, f"node {node_type}, leader {node_type}")
        .groupBy("node")
        .agg(F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader"))
    )


def _find_partition_leaders(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    edges = pa.concat_batches(batches)
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
    hashes[codes] = np.concatenate(
        [edges["a_hash"].to_numpy(), edges["b_hash"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    nodes = endpoints.dictionary.take(hash_order)
    a, b = np.split(np.argsort(hash_order)[codes], 2)
    yield pa.record_batch(
        {"node": nodes, "leader": nodes.take(label_components(a, b, len(nodes)))}
    )


def label_components(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Return the lowest node ID in each node's connected component. Node IDs start at 0."""
    leader = np.arange(node_count)
    while len(a):
        np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := leader[leader], leader):
            leader = compressed
        unmerged = leader[a] != leader[b]
        a, b = leader[a[unmerged]], leader[b[unmerged]]
    return leader
