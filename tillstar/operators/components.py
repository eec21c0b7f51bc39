"""Connected components using alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the longest chain, and the edge count never increases.
Each task first contracts its own partition locally, so a small graph needs no iterations.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from tillstar.runtime.limits import BROADCAST_BYTES
from tillstar.runtime.scratch import materialize
from tillstar.runtime.tasks import sent_with_tasks

_EDGE_BYTES = 16
_MAX_TASKS = 2**31 - 1


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two bigint columns. Root nodes have no row of their own in the result.
    """
    links = materialize(edges.toDF("node", "root").filter("node <> root"), "edges")
    # Local contraction is ineffective on small partitions, so size them to the broadcast limit.
    edges_per_task = max(BROADCAST_BYTES.get(edges.sparkSession) // _EDGE_BYTES, 1)
    links = links.coalesce(min(links.count() // edges_per_task + 1, _MAX_TASKS))
    contract = partial(_contract_batches, at_once=edges_per_task)
    links = materialize(links.mapInArrow(contract, "node bigint, root bigint"), "links")
    while not _is_star_forest(links):
        links = materialize(_small_star(_relink_larger(links)), "links")
    return links


@sent_with_tasks
def smallest_reachable(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the root of each node in an in-memory graph with nodes 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= at_once:
            yield pa.concat_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.concat_batches(buffer)


@sent_with_tasks
def _contract_batches(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Contract batches of about ``at_once`` edges into star graphs, preserving connectivity."""
    for batch in _coalesce_batches(batches, at_once):
        nodes, endpoint_indices = np.unique(
            np.concatenate(batch.columns), return_inverse=True
        )
        roots = nodes[smallest_reachable(len(nodes), *np.split(endpoint_indices, 2))]
        is_leaf = nodes != roots
        yield pa.record_batch({"node": nodes[is_leaf], "root": roots[is_leaf]})


def _relink_larger(links: DataFrame) -> DataFrame:
    """Large-star step: link each node's larger neighbours to its closed neighbourhood's minimum."""
    min_neighbours = links.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = links.join(min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Small-star step: link each node and its smaller neighbours to the minimum among them."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("lowest"))
    src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    relinked = links.join(min_roots, "node").select(
        src.alias("node"), col("lowest").alias("root")
    )
    return relinked.distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in exactly one edge."""
    nodes = links.unpivot([], ["node", "root"], "role", "id").groupBy("id")
    nodes = nodes.agg(
        count("*").alias("n"), bool_or(col("role") == "node").alias("points")
    )
    return nodes.filter("points and n > 1").isEmpty()
