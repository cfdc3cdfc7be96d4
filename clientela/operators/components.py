"""Connected components by randomised contraction.

Each iteration splits the edges into partitions of bounded size and merges every node into the
lowest-ranked node it is connected to within any partition. Ranks change per iteration, which
shrinks any graph by a constant factor, so the iteration count is logarithmic in the graph's size
regardless of its diameter. See Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.operators.joins import lookup_join
from clientela.sources.scratch import materialize

EDGES_PER_TASK = 100_000


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _find_representatives(
    edges: DataFrame, num_tasks: int, iteration: int
) -> DataFrame:
    """Map each node to its representative's ``label``. Ranks are deterministic hashes."""

    def rank(node_col: str) -> Column:
        return F.xxhash64(F.lit(iteration), node_col).alias(f"rank_{node_col}")

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (partition_batches := list(batches)):
            return
        local_edges = pa.Table.from_batches(partition_batches)
        ranks = np.concatenate([local_edges["rank_a"], local_edges["rank_b"]])
        _, rank_order, node_indices = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([local_edges["a"], local_edges["b"]])[rank_order]
        parents = np.arange(len(nodes))
        endpoints = node_indices.reshape(2, -1)
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
            endpoints = parents[endpoints]
        yield pa.record_batch({"a": nodes, "b": nodes[parents]})

    partitioned = (
        edges.repartition(num_tasks, "a", "b")
        if num_tasks > 1
        else edges.repartition(1)
    )
    candidates = partitioned.select("*", rank("a"), rank("b")).mapInArrow(
        label_partition, partitioned.schema
    )
    if num_tasks > 1:
        candidates = candidates.groupBy("a").agg(F.min_by("b", rank("b")))
    return candidates.toDF("node", "label")


def _contract_graph(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in ("ab", "ba"):
        relabelled = lookup_join(
            edges, representatives.toDF(endpoint, "label"), endpoint
        )
        edges = relabelled.select(F.col("label").alias(endpoint), other_endpoint)
    return _normalize_edges(edges)


def label_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each connected ``node`` to a ``label`` node in its component, given integer edges (a, b).

    Each iteration is materialized to truncate lineage and tolerate executor loss. Once the
    remaining edges fit in one partition, its components are final.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while num_tasks := math.ceil(edges.count() / edges_per_task):
        mappings.append(
            materialize(_find_representatives(edges, num_tasks, len(mappings)))
        )
        if num_tasks == 1:
            break
        edges = materialize(_contract_graph(edges, mappings[-1]))

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        merged = lookup_join(mapping, labels.toDF("label", "final"), "label")
        labels = materialize(
            merged.select("node", F.coalesce("final", "label").alias("label"))
        )
    return labels


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each connected node with its component's minimum node ID and size.

    ``edges`` must have integer columns (a, b).
    """
    labels = label_components(edges, edges_per_task)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, materialize(components), "label").drop("label")
