"""Connected components for graphs of any size and shape, using alternating star contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshift.operators.skew import lookup_join
from reelshift.scratch import drop_scratch_tables, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `component`, identified by its root (the smallest node).

    `edges` must have two columns of the same orderable type. Edges are undirected. Self-loops,
    duplicates and edges with a null endpoint are ignored.

    Each iteration reconnects a node's larger neighbours to its smallest neighbour. Every task then
    contracts its local edges, with all edges from a node to smaller nodes colocated. The number of
    iterations is logarithmic in the graph size, and no task needs to hold an entire component.
    """
    current_edges = edges.toDF("node", "component").filter("node <> component")
    stars = current_edges
    while True:
        # Sort so that a retried task builds the same batches and emits the same edges.
        adjacency = (
            current_edges.sortWithinPartitions("component", "node")
            .select("node", F.array("component").alias("others"))
            .mapInArrow(_contract_edges, current_edges.schema)
            .groupBy("node")
            .agg(F.collect_set("component").alias("others"))
        )
        previous_stars = stars
        stars = materialize(adjacency.mapInArrow(_contract_edges, current_edges.schema))
        drop_scratch_tables(previous_stars)
        if _has_converged(stars):
            return stars
        min_neighbours = (
            stars.groupBy("node").agg(F.min("component")).toDF("component", "smallest")
        )
        current_edges = lookup_join(stars, min_neighbours, "component", "left").select(
            "node", F.coalesce("smallest", "component").alias("component")
        )


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every node is a root (no smaller neighbour) or a leaf (exactly one edge)."""
    endpoints = stars.selectExpr("stack(2, node, 1, component, 0) AS (node, down)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("down").alias("down"), F.count("*").alias("n")
    )
    return degrees.filter("down > 0 AND n > 1").count() == 0


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each component within a batch into a star rooted at its smallest node."""
    for batch in batches:
        sources = batch["node"].take(pc.list_parent_indices(batch["others"]))
        endpoints = pa.concat_arrays([sources, batch["others"].flatten()])
        nodes = pc.unique(endpoints).sort()
        pairs = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        roots = np.arange(len(nodes))
        while pairs.size:
            np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            pairs = roots[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        stars = {"node": nodes.take(leaves), "component": nodes.take(roots[leaves])}
        yield pa.record_batch(stars)
