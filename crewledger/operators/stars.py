"""Map-side path compression for graphs, applied within each partition before edges are shuffled."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of edges a task buffers before emitting their star edges.
LINKS_AT_ONCE = 2**20


def to_star_edges(links: DataFrame) -> DataFrame:
    """Link each ``node`` to the smallest node (``other``) in its local component, preserving connected components.

    ``links`` has two integer columns; edges with a null endpoint are dropped.
    """
    edges = (
        links.toDF("node", "other")
        .selectExpr("bigint(node) AS node", "bigint(other) AS other")
        .dropna()
    )
    return edges.mapInArrow(_iter_star_edge_batches, edges.schema)


def _iter_star_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffer, num_edges = [first_batch], len(first_batch)
        while num_edges < LINKS_AT_ONCE and (batch := next(batches, None)) is not None:
            buffer.append(batch)
            num_edges += len(batch)
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        yield pa.record_batch(
            list(local_components(*endpoints)), schema=first_batch.schema
        )


def local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an edge list and the smallest node in each one's connected component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]
