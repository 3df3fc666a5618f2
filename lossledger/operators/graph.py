"""Resolve chains and connected components in a logarithmic number of iterations.

Each iteration is materialised to truncate lineage, so losing an executor costs at most one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stack,
    when,
    zeroifnull,
)

from lossledger.operators.joins import Dimension, lookup
from lossledger.scratch import materialise

# Maximum number of edges a task contracts in memory at a time.
EDGES_PER_CHUNK = 2_000_000


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Find the chain's ``last`` node and the ``n_steps`` to it for each (``node``, ``successor``).

    Each node must have at most one successor, and chains must be acyclic. Uses pointer jumping,
    which doubles the distance covered in each iteration.
    """
    pointers = edges.select(
        "node",
        col("successor").alias("last"),
        lit(1).cast("bigint").alias("n_steps"),
        lit(True).alias("moving"),
    )
    while True:
        state = Dimension.computed(
            pointers, ["node"], "chains", n_moving=count_if("moving")
        )
        if not state.measures["n_moving"]:
            return state.rows.drop("moving")
        next_hops = state.rows.toDF("last", "beyond", "more_steps", "still_moving")
        hop_lookup = replace(state, rows=next_hops, keys=("last",))
        advanced = hop_lookup.join(state.rows.where("moving"), "left").select(
            "node",
            coalesce("beyond", "last").alias("last"),
            (col("n_steps") + zeroifnull("more_steps")).alias("n_steps"),
            coalesce("still_moving", lit(False)).alias("moving"),
        )
        pointers = advanced.unionByName(state.rows.where(~col("moving")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node that it is connected to.

    ``edges`` has two non-null integer columns. A component's smallest node gets no row of its own.
    Edges are first contracted within each partition, so co-locating related edges speeds this up.
    Small-star and large-star steps then alternate until only stars remain (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). Each is an aggregation and a skew-safe
    join, so no task ever holds all neighbours of a high-degree node.
    """
    node = col("node")
    parent = col("parent")
    min_node = col("least")
    graph = materialise(_contract_partitions(edges), "edges")
    while not _is_star_forest(graph):
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        joined = lookup(graph, _min_neighbours(graph), ["node"])
        graph = _materialise_edges(
            joined.select(when(parent != min_node, parent).otherwise(node), min_node)
        )

        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        joined = lookup(
            graph, _min_neighbours(graph).toDF("parent", "least"), ["parent"], "left"
        )
        graph = _materialise_edges(joined.select(node, coalesce(min_node, parent)))
    return graph.toDF("node", "component")


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = graph.select(stack(lit(2), "node", lit(True), "parent", lit(False)))
    nodes = endpoints.toDF("node", "has_parent").groupBy("node")
    not_converged = (bool_or("has_parent") & (count("*") > 1)).alias("unsettled")
    return nodes.agg(not_converged).where("unsettled").count() == 0


def _min_neighbours(graph: DataFrame) -> DataFrame:
    return graph.groupBy("node").agg(F.min("parent").alias("least"))


def _materialise_edges(edges: DataFrame) -> DataFrame:
    return materialise(edges.toDF("node", "parent").distinct(), "edges")


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract each chunk of edges into (node, parent) stars with the same connectivity."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        left, right = np.split(node_indices, 2)
        root = np.arange(len(nodes))
        while not np.array_equal(a := root[left], b := root[right]):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
        has_parent = nodes[root] != nodes
        return pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[root][has_parent]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            n_edges += batch.num_rows
            if n_edges >= EDGES_PER_CHUNK:
                yield contract_chunk(chunk)
                chunk, n_edges = [], 0
        if n_edges:
            yield contract_chunk(chunk)

    pairs = edges.toDF("a", "b").select(
        col("a").cast("bigint"), col("b").cast("bigint")
    )
    return pairs.mapInArrow(contract_partition, "node bigint, parent bigint")
