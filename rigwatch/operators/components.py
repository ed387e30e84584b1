"""Connected components by iterative graph contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each
node is hashed and merged into the node with the minimum hash in its neighbourhood. The graph shrinks
by a constant factor per iteration, so even a long chain takes a logarithmic number of iterations.
Here the neighbourhood includes all nodes reachable within a partition, which avoids a long tail of
small iterations.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.workspace import saved


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another node.

    ``input_edges`` has two non-null endpoint columns of the same primitive type. Each component is
    identified by one of its nodes, so an isolated node can safely use its own id. Small partitions are
    coalesced to about ``edges_per_task`` edges, since larger partitions merge more nodes per iteration.
    """
    edges = saved(_deduplicate_edges(input_edges.toDF("a", "b")))
    levels = []
    while edge_count := edges.count():
        representatives = saved(
            _find_representatives(
                edges.coalesce(edge_count // edges_per_task + 1), seed=len(levels)
            )
        )
        levels.append(representatives)
        edges = saved(
            _deduplicate_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", representatives), "b", representatives
                )
            )
        )
    if not levels:
        return edges.toDF("node", "component")
    # Resolve backwards from the smallest level so that each level is joined only once.
    return reduce(
        lambda acc, level: _relabel_nodes(level, "component", acc), reversed(levels)
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops.

    Partitioning by both endpoints also spreads a high-degree node's edges across tasks.
    """
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative: the minimum-hash node reachable from it within any one partition."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_representatives(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        endpoints = pa.concat_tables(
            table.select([end, f"draw_{end}"]).rename_columns(["node", "draw"])
            for end in "ab"
        )
        nodes = (
            endpoints.group_by(["node", "draw"], use_threads=False)
            .aggregate([])
            .sort_by("draw")
        )
        a, b = (pc.index_in(table[end], nodes["node"]).to_numpy() for end in "ab")

        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        representatives = nodes.take(root)
        yield from pa.table(
            {
                "node": nodes["node"],
                "leader": representatives["node"],
                "draw": representatives["draw"],
            }
        ).to_batches()

    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.withColumns(
        {f"draw_{end}": F.xxhash64(F.lit(seed), end) for end in "ab"}
    )
    candidates = hashed_edges.mapInArrow(
        find_local_representatives, f"node {node_type}, leader {node_type}, draw bigint"
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "draw").alias("component"))


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their representatives, leaving unmapped nodes unchanged."""
    mapping = representatives.select(
        F.col("node").alias("_from"), F.col("component").alias("_to")
    )
    joined = df.join(mapping, F.col(column) == F.col("_from"), "left")
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")
