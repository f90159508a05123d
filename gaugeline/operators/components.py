"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.joins import lookup_join
from gaugeline.operators.sizes import coalesce_if_small
from gaugeline.workspace import materialize

# Before each shuffle, edges are combined locally in chunks of at most this size, which bounds per-task memory.
EDGES_PER_CHUNK = 500_000
BATCHES_PER_CHUNK = 50


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compute_component_labels(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each zero-indexed node with the lowest node in its component. `endpoints` has shape (2, num_edges)."""
    labels = np.arange(num_nodes)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        endpoints = labels[endpoints]
    return labels


def _propose_representatives(batches):
    """Yield a candidate representative for each node: the lowest-hash node connected to it within a chunk of edges."""
    for batch_group in batched(batches, BATCHES_PER_CHUNK):
        for edges in (
            pa.Table.from_batches(batch_group)
            .combine_chunks()
            .to_batches(EDGES_PER_CHUNK)
        ):
            endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
            hashes = np.zeros(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices] = np.concatenate(
                [edges["hash_a"], edges["hash_b"]]
            )
            hash_order = np.argsort(hashes)
            rank = np.argsort(hash_order)
            representatives = hash_order[
                _compute_component_labels(
                    rank[endpoints.indices].reshape(2, -1), len(rank)
                )[rank]
            ]
            columns = [
                endpoints.dictionary,
                hashes[representatives],
                endpoints.dictionary.take(representatives),
            ]
            yield pa.record_batch(columns, names=["node", "leader_hash", "leader"])


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's lowest-hash candidate, whose hash is no higher than that of any of the node's neighbours."""
    node_type = dict(edges.dtypes)["a"]
    hashed = coalesce_if_small(edges).selectExpr(
        "*", *(f"xxhash64({seed}, {endpoint}) AS hash_{endpoint}" for endpoint in "ab")
    )
    candidates = hashed.mapInArrow(
        _propose_representatives,
        f"node {node_type}, leader_hash bigint, leader {node_type}",
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", "leader_hash").alias("leader")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, component_size) for every node connected to another by an edge (a, b).

    A component is identified by its lowest node. Each iteration contracts nodes into their representatives and
    shrinks the graph by a constant factor, so even a long chain takes a logarithmic number of iterations. Fully
    contracted components are excluded from later iterations. No step collects a node's adjacency list.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while not mappings or not edges.isEmpty():
        representatives = materialize(
            _select_representatives(edges, seed=len(mappings))
        )
        mappings.append(representatives)
        contracted = edges.join(representatives.toDF("a", "leader_a"), "a").join(
            representatives.toDF("b", "leader_b"), "b"
        )
        edges = materialize(
            _normalize_edges(contracted.selectExpr("leader_a AS a", "leader_b AS b"))
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("leader", "final_leader"), "leader", "left")
        labels = joined.selectExpr("node", "coalesce(final_leader, leader) AS leader")
    labels = materialize(labels) if mappings else labels
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(labels, components, ["leader"]).drop("leader")


def build_star_edges(
    members: DataFrame, group_columns: list[str], node_column: str
) -> DataFrame:
    """Build edges (a, b) from each node to the lowest node in its group, avoiding an all-pairs join."""
    min_nodes = members.groupBy(*group_columns).agg(F.min(node_column).alias("b"))
    return lookup_join(members, min_nodes, group_columns).selectExpr(
        f"{node_column} AS a", "b"
    )
