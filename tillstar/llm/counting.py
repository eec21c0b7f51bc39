"""Find duplicates in a large collection of mostly unique hashes.

A regular aggregation would store, shuffle and look up one row per hash, although nearly all occur
only once. Instead, each task sorts and counts its hashes as arrays and shuffles them as packed
runs, one per hash range. A hot key takes up a single entry per run, so it does not cause skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.arrays import (
    Batches,
    Packed,
    from_bytes,
    run_bounds,
    split_batches,
    align_batches_by_key,
)
from tillstar.llm.corpus import map_batches
from tillstar.runtime.limits import Limit

HASHES_PER_BATCH = Limit("spark.tillstar.llm.hashesAtOnce", 1 << 20)

# Ranges are hash-partitioned, so several per task are needed to balance the load.
_RANGES_PER_TASK = 16


def find_duplicate_hashes(hashes: DataFrame, n_hashes: int) -> DataFrame:
    """Return each duplicated ``hash`` in a non-null bigint column, with its count ``n``.

    The column may hold arrays of hashes, which is much cheaper than one row per hash. ``n_hashes``
    is an estimate of the total count. It only sizes the ranges and does not affect the result.
    """
    spark = hashes.sparkSession
    batch_size = HASHES_PER_BATCH.get(spark)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    width = 2**64 // max(_RANGES_PER_TASK * n_partitions, n_hashes // batch_size)
    schema = "range bigint, hashes binary, counts binary"
    runs = map_batches(
        hashes, _partial_count_batches, schema, width=width, at_once=batch_size
    )
    sorted_runs = runs.repartition("range").sortWithinPartitions("range")
    return map_batches(sorted_runs, _merge_count_batches, "hash bigint, n bigint")


def _buffer_hashes(batches: Batches, at_once: int) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for batch in batches:
        column = batch.column(0)
        hashes = column if column.type == pa.int64() else column.flatten()
        buffer.append(hashes.to_numpy().view(np.uint64))
        n_buffered += len(hashes)
        if n_buffered >= at_once:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _partial_count_batches(batches: Batches, width: int, at_once: int) -> Batches:
    for values in _buffer_hashes(batches, at_once):
        hashes, counts = np.unique(values, return_counts=True)
        ranges = (hashes // np.uint64(width)).view(np.int64)
        bounds = run_bounds(ranges)
        yield pa.record_batch(
            {
                "range": ranges[bounds[:-1]],
                "hashes": Packed(hashes, bounds).to_binary(),
                "counts": Packed(counts.astype(np.uint32), bounds).to_binary(),
            }
        )


def _merge_count_batches(batches: Batches) -> Batches:
    for batch in align_batches_by_key(split_batches(batches, "hashes"), "range"):
        hashes = from_bytes(batch["hashes"]).values.view(np.int64)
        counts = from_bytes(batch["counts"]).values.view(np.uint32)
        order = hashes.argsort()
        starts = run_bounds(hashes[order])[:-1]
        totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
        yield pa.record_batch(
            {"hash": hashes[order[starts[totals > 1]]], "n": totals[totals > 1]}
        )
