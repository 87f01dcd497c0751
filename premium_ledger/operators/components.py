"""Connected components by randomized contraction, for graphs with long chains or high-degree nodes.

Each iteration partitions the edges by node, splitting skewed nodes across several partitions. Every task
runs union-find on its edges and picks the lowest node of each local component as the root, using a node
order that is randomized per iteration. When several tasks see the same node, edges between their roots
become the input of the next iteration. A constant fraction of the nodes is eliminated each time, so the
number of iterations is logarithmic in the graph size rather than proportional to its diameter
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premium_ledger.operators.keyed import lookup
from premium_ledger.session import pin

LINKS_PER_MERGE = 2_000_000


def _merge_links(seed: int, links_per_merge: int):
    """Build the ``mapInArrow`` function for one iteration.

    It is a closure so that executors do not need to import this package.
    """

    def find_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches)]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        # Multiplying by an odd number permutes the 64-bit integers, the same way in every task.
        multiplier = np.random.default_rng(seed).integers(
            1 << 64, dtype=np.uint64
        ) | np.uint64(1)
        hashes = nodes.view(np.uint64) * multiplier
        order = np.argsort((hashes ^ (hashes >> np.uint64(32))) * multiplier)
        nodes = nodes[order]
        left, right = np.split(np.argsort(order)[endpoints], 2)

        parent = np.arange(len(nodes))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            is_unmerged = parent[left] != parent[right]
            left = parent[left[is_unmerged]]
            right = parent[right[is_unmerged]]
        return pa.record_batch({"node": nodes, "leader": nodes[parent]})

    def merge_partition(batches):
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= links_per_merge:
                yield find_roots(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield find_roots(buffer)

    return merge_partition


def connected_components(
    edges: DataFrame, links_per_merge: int = LINKS_PER_MERGE
) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``edges``, a DataFrame of two non-null ID columns.

    The component ID is the ID of an arbitrary node in the component. Nodes that have only self-loops
    are excluded.
    """
    edges = pin(edges.toDF("a", "b").filter(F.col("a") != F.col("b")).distinct())
    mappings = []
    while (num_edges := edges.count()) or not mappings:
        bidirectional_edges = edges.select(
            F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b")
        )
        # A task merges more when it sees more edges, so use fewer partitions as the graph shrinks.
        local_roots = pin(
            bidirectional_edges.hint("rebalance", F.col("a"))
            .coalesce(2 * num_edges // links_per_merge + 1)
            .sortWithinPartitions("a", "b")
            .mapInArrow(
                _merge_links(len(mappings), links_per_merge),
                "node bigint, leader bigint",
            )
        )
        mapping = local_roots.groupBy("node").agg(F.min("leader").alias("component"))
        mappings.append(mapping)
        root_edges = local_roots.join(mapping, "node").filter(
            F.col("leader") != F.col("component")
        )
        edges = pin(root_edges.select("leader", "component").distinct().toDF("a", "b"))

    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        components = lookup(
            previous_mapping, components.toDF("component", "merged"), "component"
        ).select("node", F.coalesce("merged", "component").alias("component"))
    return components


def with_component(rows: DataFrame, node: str, components: DataFrame) -> DataFrame:
    """Add ``component`` by joining on the column named by ``node``. An isolated node is its own component."""
    return lookup(rows, components.toDF(node, "component"), node).withColumn(
        "component", F.coalesce("component", node)
    )
