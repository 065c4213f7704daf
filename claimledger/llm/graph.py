"""From links between near duplicates to their groups."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimledger.scale.components import connected_components

# Number of edges that one task contracts at a time.
LINKS_PER_TASK = 1 << 20


def merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union `left` and `right` pairwise, in place. `roots` maps each node to its component's smallest node."""
    while True:
        left, right = roots[left], roots[right]
        unmerged = left != right
        if not unmerged.any():
            return
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def components(links: DataFrame) -> DataFrame:
    """Return each linked `node` with its `component`, identified by the component's smallest node.

    `links` must be a materialized edge list of long IDs. Each task first contracts its own edges into
    star graphs, which saves most iterations of the distributed algorithm.
    """
    num_tasks = math.ceil(links.count() / LINKS_PER_TASK) or 1
    return connected_components(
        links.coalesce(num_tasks).mapInArrow(_contract_edges, "node long, root long")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_TASK:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def _to_star_edges(links: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(links).columns]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    merge(roots, *node_indices.reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
