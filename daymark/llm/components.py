"""Distributed connected components, using union-find within bounded partitions and graph contraction across them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from daymark.llm.frames import map_batches, salted_lookup, store, with_group_aggregates

_FOREST_SCHEMA = "node long, root long"


class DisjointSets:
    """Union-find with path halving. A set's root is its smallest member."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        parents = self.parents
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    def unite(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parents[max(a, b)] = min(a, b)


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Return ``(node, component)`` for each endpoint of the edges ``(a, b)``.

    Node ids are longs, and each component is identified by its smallest node. Each task runs union-find on at most
    about ``edges_per_task`` edges. Trees from different tasks that share a node are then linked by their roots,
    producing a smaller graph that is processed recursively.
    """
    return _contract_components(
        store(edges_df.toDF("a", "b").filter(col("a") != col("b"))),
        edges_per_task,
        level=0,
    )


def _contract_components(
    edges_df: DataFrame, edges_per_task: int, level: int
) -> DataFrame:
    num_partitions = -(-edges_df.count() // edges_per_task)
    if num_partitions <= 1:
        return store(
            map_batches(edges_df.coalesce(1), _union_edges, _FOREST_SCHEMA)
        ).toDF("node", "component")

    # Range partitioning co-locates a node's edges like hash partitioning, but can also split a high-degree node.
    endpoint_hashes = [xxhash64(lit(level), endpoint) for endpoint in ("a", "b")]
    partitioned_df = edges_df.repartitionByRange(
        num_partitions, least(*endpoint_hashes), greatest(*endpoint_hashes)
    )
    forests_df = store(map_batches(partitioned_df, _union_edges, _FOREST_SCHEMA))
    roots_df = store(
        with_group_aggregates(
            forests_df, "node", "root", [F.min("root").alias("lowest")]
        )
    )
    root_edges_df = store(
        roots_df.filter(col("root") != col("lowest"))
        .select("root", "lowest")
        .distinct()
        .toDF("a", "b")
    )
    root_components_df = _contract_components(
        root_edges_df, edges_per_task, level + 1
    ).withColumnRenamed("node", "lowest")
    labelled_df = salted_lookup(
        roots_df.select("node", "lowest").distinct(),
        root_components_df,
        "lowest",
        "node",
    )
    return store(
        labelled_df.select("node", coalesce("component", "lowest").alias("component"))
    )


def _union_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sets = DisjointSets()
    for batch in batches:
        for a, b in zip(batch["a"].to_numpy().tolist(), batch["b"].to_numpy().tolist()):
            sets.unite(a, b)
    nodes = list(sets.parents)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "root": pa.array(map(sets.find, nodes), pa.int64()),
        }
    )
