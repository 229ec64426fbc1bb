"""Connected components of the document similarity graph."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.operators.graph import component_roots

LINKS_PER_TASK = 250_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Expects materialized ``edges`` (``doc_a``, ``doc_b``). Roots get no output row. Edges are first
    contracted within bounded-size partitions, so the iterative joins only have to resolve
    connections across partitions. Even a single component is distributed across all tasks.
    """
    num_partitions = edges.count() // LINKS_PER_TASK + 1
    partitioned_edges = edges.select("doc_a", "doc_b").repartition(
        num_partitions, "doc_a", "doc_b"
    )
    return component_roots(
        partitioned_edges.mapInArrow(_contract_edges, "src long, dst long")
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to its smallest reachable node."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, endpoints = np.unique(np.hstack(endpoints), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"src": nodes, "dst": nodes[roots]})
