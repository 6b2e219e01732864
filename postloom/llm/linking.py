"""Connected components for graphs that consist mostly of small, dense clusters."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postloom.llm.tasks import Columns, map_partitions
from postloom.operators.components import connected_components
from postloom.storage.scratch import materialize

LINKS_PER_TASK = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, label each ``node`` with the minimum node id in its ``component``.

    The minimum node itself is omitted from the output.

    As in a partial aggregation, each task first reduces bounded chunks of edges to star graphs. The
    distributed algorithm then only has to merge stars that share a node, which saves most of its iterations.
    """
    materialized_edges = materialize(edges, "all-links")
    coalesced_edges = materialized_edges.coalesce(
        max(math.ceil(materialized_edges.count() / LINKS_PER_TASK), 1)
    )
    star_edges = map_partitions(
        coalesced_edges,
        partial(_reduce_partition_edges, LINKS_PER_TASK),
        "node bigint, other bigint",
    )
    return connected_components(star_edges, "node", "other")


def _reduce_partition_edges(
    portion: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    edge_buffer = np.empty((0, 2), np.int64)
    for batch in batches:
        edge_buffer = np.concatenate(
            [edge_buffer, np.column_stack([batch["node"], batch["other"]])]
        )
        while len(edge_buffer) >= portion:
            yield _to_star_edges(edge_buffer[:portion])
            edge_buffer = edge_buffer[portion:]
    yield _to_star_edges(edge_buffer)


def _to_star_edges(edges: np.ndarray) -> Columns:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(-1, 2)
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        endpoints = parents[endpoints]
    return {"node": nodes, "other": nodes[parents]}
