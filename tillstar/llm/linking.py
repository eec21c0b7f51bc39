"""Cluster documents or lines into verified groups using locality-sensitive hashing (LSH).

Two items are candidates if they share a signature band, which puts them in the same bucket. A
candidate pair is screened by signature and then verified on its texts. Only connected components
are needed, so pairs already known to be connected are skipped:

1. Each item is compared with one pivot, a central item with which it shares the most buckets. This
   takes linear time and merges most of a large cluster of near duplicates.
2. Buckets that still contain several groups are split into bounded-size tiles that together cover
   every cross-group pair. A bucket's largest group is not compared with itself.

Bucket sizes are not capped, so the result is the same as verifying all candidates. Tasks emit only
spanning edges. Screening is still quadratic for a large bucket whose items are all
dissimilar.

One cluster may contain a large fraction of all items. Its buckets, pivot and root are then hot
keys, so every join on them uses ``lookup``, which keeps their rows distributed to avoid skew.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from tillstar.llm.arrays import (
    BATCH_BYTES,
    Batches,
    Packed,
    from_bytes,
    from_lists,
    slice_by_cost,
    split_batches,
    repeat_indices,
    align_batches_by_key,
)
from tillstar.llm.corpus import map_batches, stored_result
from tillstar.llm.counting import find_duplicate_hashes
from tillstar.operators.components import find_component_roots, smallest_reachable
from tillstar.operators.lookup import broadcast_if_small, semi_join, lookup
from tillstar.runtime.limits import BROADCAST_BYTES, Limit, fits_size_limit
from tillstar.runtime.scratch import materialize

TILE_SIDE = Limit("spark.tillstar.llm.tileSide", 256)

# Within a tile, ANY rows are compared with each other, and LEFT rows with RIGHT rows.
_ANY, _LEFT, _RIGHT = range(3)
_BAND_BITS = 8
_NO_BAND = -1

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Matcher(NamedTuple):
    """Matching rules for one item type. Predicates take pairs as two arrays of row indices."""

    n_bands: int
    band_bytes: int
    screen: Callable[[np.ndarray, np.ndarray], PairPredicate]
    confirm: Callable[[pa.Array], PairPredicate]


@stored_result
def linked_groups(
    items: DataFrame, /, read_texts: Callable[[DataFrame], DataFrame], matcher: Matcher
) -> DataFrame:
    """Map each linked ``node`` to ``root``, the smallest node in its group. Roots have no row.

    ``items`` is a materialized table with a unique bigint ``node``, a ``size`` and a binary
    ``signature``. ``read_texts`` returns ``node`` and ``text`` for a materialized subset of it.
    ``matcher.screen`` receives the signatures, as rows of bytes, and the sizes; ``matcher.confirm``
    receives the texts.
    """
    members = _shared_buckets(items, matcher)
    if members.isEmpty():
        return members.select("node", col("node").alias("root"))
    weights = members.groupBy("node").agg(F.sum("bucket_size").alias("weight"))
    weights = broadcast_if_small(materialize(weights, "weights"))
    candidates = materialize(items.join(weights, "node", "semi"), "suspects")
    texts = materialize(read_texts(candidates), "suspect-texts")

    pivot_roots = _settle(
        _build_pivot_tiles(members, weights), candidates, texts, matcher
    )
    merged_roots = _settle(
        build_unresolved_tiles(members, pivot_roots), candidates, texts, matcher
    )
    remapped = lookup(pivot_roots, merged_roots.toDF("root", "new_root"), ["root"])
    return remapped.select("node", coalesce("new_root", "root").alias("root")).union(
        merged_roots
    )


@stored_result
def _shared_buckets(items: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the members of multi-item buckets. The low bits of ``bucket`` hold the band index."""
    width = matcher.band_bytes
    band_exprs = (
        f"shiftleft(xxhash64(substring(signature, {band * width + 1}, {width})), {_BAND_BITS})"
        f" | {band}"
        for band in range(matcher.n_bands)
    )
    buckets = expr(f"array({', '.join(band_exprs)})")
    shared_buckets = find_duplicate_hashes(
        items.select(buckets.alias("all")), items.count() * matcher.n_bands
    )
    shared_buckets = materialize(
        shared_buckets.toDF("bucket", "bucket_size"), "shared-buckets"
    )
    members = items.select(explode(buckets).alias("bucket"), "node")
    if fits_size_limit(shared_buckets, BROADCAST_BYTES):
        # The bucket is never null, and plain equality lets Spark use a single integer join key.
        return members.join(broadcast(shared_buckets), "bucket")
    return lookup(members, shared_buckets, ["bucket"], "inner")


def _build_pivot_tiles(members: DataFrame, weights: DataFrame) -> DataFrame:
    """Pair each item with its pivot in a two-row tile. Items in many large buckets are central."""
    most_central = F.max(struct("weight", "node")).alias("pivot")
    bucket_pivots = members.join(weights, "node").groupBy("bucket").agg(most_central)
    node_pivots = (
        lookup(members, materialize(bucket_pivots, "pivots"), ["bucket"], "inner")
        .filter("pivot.node <> node")
        .groupBy("node", "pivot")
        .count()
        .groupBy("node")
        .agg(max_by("pivot.node", struct("count", "pivot")).alias("pivot"))
    )
    pair_rows = stack(lit(2), lit(_LEFT), "node", lit(_RIGHT), "pivot").alias(
        "side", "node"
    )
    tiles = node_pivots.select(
        col("node").alias("tile"), lit(_NO_BAND).alias("band"), pair_rows
    )
    return tiles.withColumn("group", col("node"))


def build_unresolved_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles for the buckets that still span several groups under the materialized ``roots``.

    A bucket's largest group is hashed into *major* blocks and the rest into *minor* blocks. One
    tile pairs each minor block with itself, one with each later minor block and one with each major
    block.
    """

    def with_groups(df: DataFrame) -> DataFrame:
        joined = df.join(broadcast_if_small(roots), "node", "left")
        return joined.withColumn("group", coalesce("root", "node"))

    block_size = TILE_SIDE.get(members.sparkSession)
    group_counts = with_groups(members).groupBy("bucket", "group").count()
    unresolved_buckets = (
        group_counts.groupBy("bucket")
        .agg(F.max(struct("count", "group")).alias("major"), F.sum("count").alias("n"))
        .withColumn("n_minor", col("n") - col("major.count"))
        .filter("n_minor > 0")
    )
    minor_blocks, major_blocks = (
        ceil(col(name) / block_size) for name in ("n_minor", "major.count")
    )
    is_major = col("group") == col("major.group")

    def hash_to_block(n_blocks: Column) -> Column:
        return pmod(xxhash64("node"), n_blocks)

    block = when(is_major, minor_blocks + hash_to_block(major_blocks)).otherwise(
        hash_to_block(minor_blocks)
    )
    n_paired_blocks = minor_blocks + when(is_major, 0).otherwise(major_blocks)
    own_block = col("block")
    other_block = col("other")
    return (
        with_groups(
            lookup(
                members,
                materialize(unresolved_buckets, "open-buckets"),
                ["bucket"],
                "inner",
            )
        )
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .filter((own_block != other_block) | (col("n_minor") > 1))
        .select(
            xxhash64(
                "bucket",
                least(own_block, other_block),
                greatest(own_block, other_block),
            ).alias("tile"),
            pmod("bucket", lit(1 << _BAND_BITS)).cast("int").alias("band"),
            when(own_block == other_block, _ANY)
            .when(own_block < other_block, _LEFT)
            .otherwise(_RIGHT)
            .alias("side"),
            "node",
            "group",
        )
    )


def join_node_data(df: DataFrame, node_data: DataFrame) -> DataFrame:
    """Join the wide columns of the materialized ``node_data`` table to ``df`` on ``node``.

    If the required node ids can be broadcast, unmatched rows are filtered out before the shuffle.
    """
    if not fits_size_limit(node_data, BROADCAST_BYTES):
        # Only a lookup against a large table reads the input more than once.
        df = materialize(df, "tiles")
        join_keys = df.select("node")
        if not fits_size_limit(join_keys, BROADCAST_BYTES):
            join_keys = materialize(join_keys.distinct(), "wanted-nodes")
        if fits_size_limit(join_keys, BROADCAST_BYTES):
            node_data = semi_join(join_keys, node_data, ["node"])
    return lookup(df, node_data, ["node"], "inner")


@stored_result
def _settle(
    tiles: DataFrame, items: DataFrame, texts: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the roots of the connected components formed by the verified pairs in ``tiles``."""

    def map_tiles(
        df: DataFrame, batch_fn: Callable[..., Batches], schema: str
    ) -> DataFrame:
        sorted_df = df.repartition("tile").sortWithinPartitions("tile")
        return map_batches(sorted_df, batch_fn, schema, matcher=matcher)

    candidates = map_tiles(
        join_node_data(tiles, items.select("node", "size", "signature")),
        _screen_batches,
        "tile bigint, node bigint, group bigint, partners array<bigint>",
    )
    edges = map_tiles(
        join_node_data(candidates, texts), _confirm_batches, "node bigint, root bigint"
    )
    return find_component_roots(edges)


def _screen_batches(batches: Batches, matcher: Matcher) -> Batches:
    """Yield one row per tile item in a pair that passes screening, so its text is fetched once."""
    for batch in align_batches_by_key(split_batches(batches, "signature"), "tile"):
        batch = batch.sort_by([("tile", "ascending"), ("side", "ascending")])
        left, right = np.concatenate(
            list(_generate_candidate_pairs(batch, matcher)), axis=1
        )
        row_indices = np.union1d(left, right)
        bounds = np.searchsorted(left, np.append(row_indices, len(batch)))
        partners = Packed(batch["node"].to_numpy()[right], bounds).to_lists()
        yield batch.select(["tile", "node", "group"]).take(row_indices).append_column(
            "partners", partners
        )


def _generate_candidate_pairs(batch: pa.RecordBatch, matcher: Matcher):
    tile, side, band, group = (
        batch[c].to_numpy() for c in ("tile", "side", "band", "group")
    )
    signatures = from_bytes(batch["signature"]).values.reshape(len(batch), -1)
    bands = signatures.view(f"V{matcher.band_bytes}")
    is_candidate = matcher.screen(signatures, batch["size"].to_numpy())

    tile_start = tile.searchsorted(tile)
    tile_end = tile.searchsorted(tile, "right")
    first_right = (3 * tile_start + side).searchsorted(3 * tile_start + _RIGHT)
    first_partner = np.where(side == _ANY, np.arange(len(batch)) + 1, first_right)
    n_partners = np.where(side == _RIGHT, 0, tile_end - first_partner)
    for chunk in slice_by_cost(n_partners * signatures.shape[1], BATCH_BYTES):
        row_indices, partner_offsets = repeat_indices(n_partners[chunk])
        pairs = np.stack(
            [
                chunk.start + row_indices,
                first_partner[chunk][row_indices] + partner_offsets,
            ]
        )
        pairs = pairs[:, group[pairs[0]] != group[pairs[1]]]
        pairs = pairs[:, is_candidate(*pairs)]
        # A pair that shares several buckets is emitted only for its first matching band.
        first_shared_band = (bands[pairs[0]] == bands[pairs[1]]).argmax(axis=1)
        yield pairs[
            :, (band[pairs[0]] == first_shared_band) | (band[pairs[0]] == _NO_BAND)
        ]


def _confirm_batches(batches: Batches, matcher: Matcher) -> Batches:
    """Yield edges between groups, verifying pairs in growing chunks and skipping connected ones."""
    for batch in align_batches_by_key(split_batches(batches), "tile"):
        nodes, first_rows = np.unique(batch["node"].to_numpy(), return_index=True)
        groups, group_indices = np.unique(
            batch["group"].to_numpy()[first_rows], return_inverse=True
        )
        is_match = matcher.confirm(batch["text"].take(first_rows))

        partners = from_lists(batch["partners"])
        row_indices, partner_offsets = repeat_indices(partners.lengths)
        pairs = nodes.searchsorted(
            [batch["node"].to_numpy()[row_indices], partners.values]
        )
        pairs = pairs[:, np.argsort(partner_offsets, kind="stable")]
        roots = np.arange(len(groups))
        chunk_size = len(batch)
        while pairs.size:
            chunk = pairs[:, :chunk_size]
            pairs = pairs[:, chunk_size:]
            edges = roots[group_indices[chunk[:, is_match(*chunk)]]]
            roots = smallest_reachable(len(groups), *edges)[roots]
            pairs = pairs[:, np.not_equal(*roots[group_indices[pairs]])]
            chunk_size = 2 * chunk_size
        is_merged = groups != groups[roots]
        yield pa.record_batch(
            {"node": groups[is_merged], "root": groups[roots][is_merged]}
        )
