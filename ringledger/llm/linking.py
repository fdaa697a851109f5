"""Connected components for graphs with integer node IDs and mostly small, dense clusters."""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ringledger.operators.components import connected_components
from ringledger.shipping import ship_package
from ringledger.storage import materialize


def find_connected_components(
    edges: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    links_per_task: int = 1_000_000,
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` is a materialized DataFrame of ``node`` and ``other``. Each task first reduces a
    bounded partition to star graphs. If there are multiple tasks, global passes then merge them.
    """
    ship_package(edges.sparkSession)
    n_partitions = max(ceil(edges.count() / links_per_task), 1)
    star_edges = edges.repartition(n_partitions).mapInArrow(
        _to_star_edges, "node bigint, root bigint"
    )
    return (
        connected_components(star_edges)
        if n_partitions > 1
        else materialize_fn(star_edges)
    )


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["node"], batch["other"]]) for batch in batches]
    endpoints = np.hstack([np.empty((2, 0), np.int64), *endpoints])
    nodes, (src, dst) = np.unique(endpoints, return_inverse=True)
    parents = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    is_leaf = nodes != nodes[parents]
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[parents[is_leaf]]})
