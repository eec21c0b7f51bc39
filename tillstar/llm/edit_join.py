"""Exact similarity self-join of texts by normalised edit distance.

Texts are partitioned by length into *blocks* of bounded size. A *tile* uses one block to probe an
index built on two of the blocks long enough to contain its matches, since probing with a text costs
more than indexing it. Only pairs that share a seed are aligned, and no pair within the edit budget
is missed.

The cost is linear as long as the texts within the edit budget of a given length fit in one block.
Beyond that, each text probes every such block, so the cost is quadratic in their number.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tillstar.llm.alignment import edit_distance_lower_bound, within_edits
from tillstar.llm.arrays import (
    BATCH_BYTES,
    Batches,
    Packed,
    lengths_to_bounds,
    coalesce_chunks,
    run_bounds,
    slice_by_cost,
    split_batches,
    repeat_indices,
)
from tillstar.llm.corpus import map_batches, stored_result
from tillstar.llm.seed_index import build_index, find_candidate_pairs
from tillstar.llm.text import CompactTexts, compact_texts
from tillstar.operators.components import find_component_roots, smallest_reachable
from tillstar.runtime.limits import Limit

BLOCK_CHARS = Limit("spark.tillstar.llm.blockChars", 3 << 24)

_HELD_BLOCKS = 2
_PAIRS_AT_ONCE = 1 << 17
_BLOCKS_PER_SHUFFLE = 10
# Text lengths in a block stay within this ratio, so one segment length suits them all. Only texts
# within the edit budget of the block's shortest length are indexed again for the previous block.
_SIZE_CLASS_RATIO = (10 / 9) ** 2
# In a tile, HELD is the build side and PASSING the probe side. A block is BOTH in its first tile.
_HELD, _BOTH, _PASSING = range(3)


@stored_result
def united_groups(
    texts: DataFrame, /, text_sizes: DataFrame, percent: int
) -> DataFrame:
    """Map each linked group (``node``) to the smallest group in its connected component (``root``).

    ``texts`` must have a non-empty ``text``, its ``size`` in code points and a bigint ``group``
    shared by identical texts. It is evaluated only once; the join is planned from ``text_sizes``,
    which holds just the ``size`` of each text. Two groups are linked if any pair of their texts has
    an edit similarity of at least ``percent``, relative to the longer text.
    """
    # Texts with n characters in total have under sqrt(2n) distinct lengths, so the histogram is small.
    allows_edits = f"(size * 100 div {percent}) * {100 - percent} >= 100"
    histogram = (
        text_sizes.filter(allows_edits)
        .groupBy("size")
        .agg(F.sum("size").alias("chars"))
    )
    histogram = histogram.toArrow().sort_by("size")
    if not len(histogram):
        return texts.selectExpr("group as node", "group as root").limit(0)
    sizes, chars = (column.to_numpy() for column in histogram.columns)
    block_chars = BLOCK_CHARS.get(texts.sparkSession)
    routes, loads = plan_tiles(sizes, chars, percent, block_chars)

    # With many tiles, shuffle in rounds to limit disk usage to about two copies of the texts.
    chars_per_round = max(chars.sum(), _BLOCKS_PER_SHUFFLE * block_chars)
    n_rounds = 1
    if loads.sum() > chars.sum() + chars_per_round:
        texts = _stored_texts(texts)
        n_rounds = math.ceil(loads.sum() / chars_per_round)
    bucket = pmod("lot", "chars")
    tiles = (
        texts.withColumn("lot", xxhash64("text"))
        .join(broadcast(texts.sparkSession.createDataFrame(routes)), "size")
        .filter((bucket >= col("start")) & (bucket < col("end")))
        .select("tile", "role", "group", "text")
    )
    rounds = slice_by_cost(loads, math.ceil(loads.sum() / n_rounds))
    links = (
        _tile_links(tiles, tile_range.start, loads[tile_range], percent)
        for tile_range in rounds
    )
    return find_component_roots(reduce(DataFrame.union, links))


@stored_result
def _stored_texts(texts: DataFrame) -> DataFrame:
    return texts


def plan_tiles(
    sizes: np.ndarray, chars: np.ndarray, percent: int, block_chars: int
) -> tuple[pa.Table, np.ndarray]:
    """Compute the routing table and tile loads from ascending sizes and their character totals.

    Each text is hashed to one of the ``chars`` buckets for its ``size``. A route assigns the
    buckets in ``[start, end)`` to a ``tile`` with a ``role``. Tiles are numbered by descending load.
    """
    bounds = lengths_to_bounds(chars)
    class_bounds = bounds[run_bounds(np.log(sizes) // np.log(_SIZE_CLASS_RATIO))]
    n_blocks = -(-np.diff(class_bounds) // block_chars)
    class_idx, block_offset = repeat_indices(n_blocks)
    block_starts = (
        class_bounds[class_idx]
        + block_offset * (np.diff(class_bounds) // n_blocks)[class_idx]
    )

    # A shard is one block's texts of one size. It probes the blocks up to its longest possible match.
    shard_bounds = np.union1d(bounds, block_starts)
    size_idx, block_idx = (
        edges.searchsorted(shard_bounds[:-1], "right") - 1
        for edges in (bounds, block_starts)
    )
    match_ends = bounds[sizes.searchsorted(sizes * 100 // percent, "right")]
    probe_shards, tile_offset = repeat_indices(
        (block_starts.searchsorted(match_ends[size_idx]) - block_idx - 1)
        // _HELD_BLOCKS
        + 1
    )
    n_tiles = np.ones(len(block_starts), np.int64)
    np.maximum.at(n_tiles, block_idx[probe_shards], tile_offset + 1)
    # It is also indexed for earlier blocks, back to its shortest possible match.
    match_starts = bounds[sizes.searchsorted(-(-sizes * percent // 100))]
    build_shards, lookback = repeat_indices(
        block_idx + 1 - block_starts.searchsorted(match_starts[size_idx], "right")
    )

    blocks = np.append(block_idx[probe_shards], block_idx[build_shards] - lookback - 1)
    tile_ids = lengths_to_bounds(n_tiles)[blocks] + np.append(
        tile_offset, (lookback + 1) // _HELD_BLOCKS
    )
    roles = np.append(
        np.where(tile_offset, _PASSING, _BOTH), np.full(len(build_shards), _HELD)
    )
    shards = np.append(probe_shards, build_shards)
    loads = np.bincount(tile_ids, np.diff(shard_bounds)[shards]).astype(np.int64)
    load_order = np.argsort(-loads, kind="stable")
    routes = {
        "size": sizes[size_idx[shards]],
        "chars": chars[size_idx[shards]],
        "start": shard_bounds[shards] - bounds[size_idx[shards]],
        "end": shard_bounds[shards + 1] - bounds[size_idx[shards]],
        "tile": np.argsort(load_order)[tile_ids].astype(np.int32),
        "role": roles.astype(np.int32),
    }
    return pa.table(routes), loads[load_order]


@stored_result
def _tile_links(
    tiles: DataFrame, first_tile: int, loads: np.ndarray, percent: int
) -> DataFrame:
    """Compute the links for a range of tiles, partitioned round-robin by descending load.

    Hash partitioning would cause skew by assigning several large tiles to one task.
    """
    n_partitions = min(len(loads), math.ceil(2 * loads.sum() / loads.max()))
    sorted_tiles = (
        tiles.filter(col("tile").between(first_tile, first_tile + len(loads) - 1))
        .repartitionById(
            n_partitions, pmod(col("tile") - first_tile, lit(n_partitions))
        )
        .sortWithinPartitions(col("tile").cast("bigint") * (_PASSING + 1) + col("role"))
    )
    return map_batches(
        sorted_tiles, _link_batches, "node bigint, root bigint", percent=percent
    )


def _link_batches(batches: Batches, percent: int) -> Batches:
    def split_by_tile() -> Batches:
        for batch in split_batches(batches, n_bytes=BATCH_BYTES // 2):
            bounds = run_bounds(batch["tile"].to_numpy())
            yield from (batch[start:end] for start, end in pairwise(bounds.tolist()))

    for _, tile_batches in groupby(
        split_by_tile(), lambda batch: batch["tile"][0].as_py()
    ):
        yield _find_spanning_links(*_concat_tile_batches(tile_batches), percent)


def _concat_tile_batches(
    batches: Batches,
) -> tuple[CompactTexts, np.ndarray, np.ndarray]:
    """Concatenate a tile's batches into its texts, groups and roles."""
    labels = []

    def iter_text_columns() -> Iterator[pa.Array]:
        for batch in batches:
            labels.append(
                np.stack([batch[name].to_numpy() for name in ("group", "role")])
            )
            yield batch["text"]

    return compact_texts(iter_text_columns()), *np.concatenate(labels, axis=1)


def _find_spanning_links(
    texts: CompactTexts, groups: np.ndarray, roles: np.ndarray, percent: int
) -> pa.RecordBatch:
    """Find links between groups, verifying pairs in growing rounds and skipping connected ones."""
    group_ids, roots = np.unique(groups, return_inverse=True)
    for pairs in coalesce_chunks(
        _generate_candidate_pairs(texts.low, groups, roles, percent), _PAIRS_AT_ONCE
    ):
        pairs = pairs[:, np.argsort(_cumcount_by_key(pairs[1]))]
        pair_limit = 2
        while (pairs := pairs[:, np.not_equal(*roots[pairs])]).size:
            # One link connects a whole component, so its texts share the per-round limit and
            # spread it across different candidate components.
            build_roots, probe_roots = roots[pairs]
            pairs = pairs[
                :,
                np.argsort(
                    _cumcount_by_key(probe_roots * len(group_ids) + build_roots),
                    kind="stable",
                ),
            ]
            is_selected = _cumcount_by_key(roots[pairs[1]]) < pair_limit
            selected = pairs[:, is_selected]
            pairs = pairs[:, ~is_selected]
            pair_limit = 8 * pair_limit
            matches = selected[:, _are_similar(texts, selected, percent)]
            if matches.size:
                roots = smallest_reachable(len(group_ids), *roots[matches])[roots]
    return pa.record_batch({"node": groups, "root": group_ids[roots]}).filter(
        groups != group_ids[roots]
    )


def _generate_candidate_pairs(
    texts: Packed, groups: np.ndarray, roles: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the build and probe row indices of candidate pairs. Texts must be sorted by role."""
    probe_start, n_build = roles.searchsorted([_BOTH, _PASSING]).tolist()
    if n_build:
        index = build_index(texts.part(0, n_build), groups[:n_build], percent)
        probe_texts = texts.part(probe_start, len(groups))
        for build_rows, probe_rows in find_candidate_pairs(
            index, probe_texts, groups[probe_start:], n_build == len(groups)
        ):
            yield build_rows, probe_start + probe_rows


def _cumcount_by_key(keys: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each key."""
    order = np.argsort(keys, kind="stable")
    counts = np.empty(len(keys), np.int64)
    _, counts[order] = repeat_indices(np.diff(run_bounds(keys[order])))
    return counts


def _are_similar(texts: CompactTexts, pairs: np.ndarray, percent: int) -> np.ndarray:
    """Return a mask of the pairs within the edit budget.

    Pairs that share only a passage or a phrase are pruned by a q-gram lower bound before alignment.
    """

    def load_pairs(
        pair_idx: np.ndarray, read_texts: Callable[[np.ndarray], Packed]
    ) -> tuple:
        rows, inverse = np.unique(pairs[:, pair_idx], return_inverse=True)
        return read_texts(rows), *inverse.reshape(2, -1)

    sizes = texts.low.bounds[pairs[0] + 1] - texts.low.bounds[pairs[0]]
    is_similar = np.zeros(len(sizes), bool)
    max_edits = sizes * (100 - percent) // 100
    candidates = np.lexsort([pairs[0], sizes])
    for chunk in slice_by_cost(sizes[candidates], 2 * BATCH_BYTES):
        pair_idx = candidates[chunk]
        is_similar[pair_idx] = (
            edit_distance_lower_bound(*load_pairs(pair_idx, texts.low.take))
            <= max_edits[pair_idx]
        )
    candidates = candidates[is_similar[candidates]]
    for chunk in slice_by_cost(sizes[candidates], BATCH_BYTES // 2):
        pair_idx = candidates[chunk]
        is_similar[pair_idx] = within_edits(
            *load_pairs(pair_idx, texts.code_points), max_edits[pair_idx]
        )
    return is_similar
