"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col

from tillcast.llm.arrays import rebatch_by_key
from tillcast.llm.frames import with_lookup
from tillcast.sources.scratch import checkpoint

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_BATCH = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given edges from a ``node`` to a smaller ``parent``.

    The minimum node itself has no output row. Each iteration contracts edges locally in each task, then
    applies pointer jumping to halve long chains. The edge count never grows, and edges are partitioned
    by their larger endpoint, so the root of a large component does not become a hot key.
    """
    while True:
        edges = checkpoint(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        endpoints = edges.unionByName(
            edges.select(col("parent").alias("node")), allowMissingColumns=True
        )
        nodes = endpoints.groupBy(col("node").alias("key")).agg(
            F.min("parent").alias("value"),
            (F.min("parent") < F.max("parent")).alias("forks"),
            bool_or(col("parent").isNull()).alias("has_children"),
        )
        unconverged_nodes = checkpoint(
            nodes.filter("value IS NOT NULL AND (forks OR has_children)")
        )
        if not unconverged_nodes.count():
            return edges
        edges = with_lookup(edges, col("parent"), unconverged_nodes, "grandparent")
        edges = edges.select("node", coalesce("grandparent", "parent").alias("parent"))


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Rewrite each connected component as a star, with every other node pointing to its minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[leaves], "parent": nodes[roots[leaves]]})


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "node", EDGES_PER_BATCH):
        yield to_star_edges(table["node"].to_numpy(), table["parent"].to_numpy())
