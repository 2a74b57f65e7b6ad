"""Connected components of a document graph.

Two steps alternate until the graph is a star forest: each task contracts the edges in its partition into stars,
then pointer jumping replaces each edge's parent with its grandparent. This follows Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), but contracts a whole partition at a time instead of one node's edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.blocks import rebatch, weightless
from carelake.operators.components import is_star_forest
from carelake.session import materialize

_EDGES_PER_TASK = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `parent`), return each non-root node with its `root`, the minimum node of its component."""
    while True:
        # Sort so that the contraction is deterministic across task retries.
        partitioned_edges = (
            edges.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node", "parent")
        )
        stars = materialize(
            partitioned_edges.mapInArrow(
                _contract_edges, "node long, parent long, is_own boolean"
            )
        )
        if is_star_forest(stars):
            return stars.select("node", F.col("parent").alias("root"))
        # Both join sides are plain scans, so adaptive query execution can split partitions skewed by a hot parent.
        grandparents = stars.filter("is_own").select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        edges = stars.join(grandparents, "parent", "left").withColumn(
            "parent", F.coalesce("grandparent", "parent")
        )


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an in-memory edge list and the minimum node of each one's component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    return nodes, nodes[find_component_roots(len(nodes), endpoints)]


def find_component_roots(num_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Map each node in range(num_nodes) to the minimum node of its component. Each `endpoints` column is an edge."""
    roots = np.arange(num_nodes)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point each node at the minimum of its local component. `is_own` marks the edge from the node's own partition."""
    for edges in rebatch(batches, _EDGES_PER_TASK, weightless):
        nodes, parents = find_local_components(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        is_own = np.isin(nodes, edges["node"].to_numpy())
        yield pa.record_batch(
            {"node": nodes, "parent": parents, "is_own": is_own}
        ).filter(nodes != parents)
