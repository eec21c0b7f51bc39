"""Count item co-occurrences across baskets without exploding each basket into pairs.

The counts are the product of the basket-by-item matrix with its transpose. Items are hashed into
tiles and baskets into shards. Each task multiplies two tiles for one shard into a matrix of bounded
size, and Spark sums the matrices. A basket containing every item costs one such matrix per pair of
tiles, regardless of its number of input rows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillstar.runtime.tasks import compute_num_shards, sent_with_tasks

ITEMS_PER_TILE = 2048

# Minimum and maximum number of rows of a tile that one task multiplies.
ROWS_PER_SHARD = (40_000, 4_000_000)

# Each isolated basket uses one bit of a bitmask. A top-k sketch of size TRACKED_BASKETS finds them.
MAX_ISOLATED_BASKETS = 30
TRACKED_BASKETS = 500


def count_cooccurrences(
    df: DataFrame,
    basket: str,
    item: str,
    at_least: int = 1,
    items_per_tile: int = ITEMS_PER_TILE,
    rows_per_shard: tuple[int, int] = ROWS_PER_SHARD,
) -> DataFrame:
    """Return the exact count ``n_both`` of each item pair found in ``at_least`` or more baskets.

    Items are integers, with ``item_a <= item_b``. An item paired with itself gives the number of
    baskets that contain it.

    The ``at_least - 1`` largest baskets, such as a guest account's, cannot meet the threshold on
    their own. They are excluded from the multiplication and added to the resulting pair counts.
    """
    n_isolated = min(at_least - 1, MAX_ISOLATED_BASKETS)
    top_k = expr(
        f"approx_top_k(`{basket}`, {MAX_ISOLATED_BASKETS}, {TRACKED_BASKETS}).item"
    )
    n_rows, n_items, top_baskets = df.agg(
        count("*"), approx_count_distinct(item), top_k
    ).first()
    n_tiles = max(1, math.ceil(n_items / items_per_tile))
    n_shards = compute_num_shards(df.sparkSession, n_rows // n_tiles, *rows_per_shard)

    bits = (
        when(col(basket) == key, 1 << i)
        for i, key in enumerate(top_baskets[:n_isolated])
    )
    basket_bit = coalesce(*bits, lit(0))
    basket_masks = df.filter(basket_bit > 0).groupBy(item).agg(bit_or(basket_bit))
    return (
        _multiply_tiles(df.filter(basket_bit == 0), basket, item, n_tiles, n_shards)
        .join(basket_masks.toDF("item_a", "holders_a"), "item_a", "left")
        .join(basket_masks.toDF("item_b", "holders_b"), "item_b", "left")
        .withColumn(
            "n_both", expr("n_both + zeroifnull(bit_count(holders_a & holders_b))")
        )
        .filter(col("n_both") >= at_least)
        .select("item_a", "item_b", "n_both")
    )


def _multiply_tiles(
    df: DataFrame, basket: str, item: str, n_tiles: int, n_shards: int
) -> DataFrame:
    tile = pmod(xxhash64(item), lit(n_tiles))
    left = df.groupBy(basket, tile.alias("left_tile")).agg(
        collect_set(item).alias("left")
    )
    if n_tiles == 1:
        blocks = left.withColumns(
            {"right_tile": col("left_tile"), "right": col("left")}
        )
    else:
        right = left.toDF(basket, "right_tile", "right")
        blocks = left.join(right, basket).filter("left_tile <= right_tile")

    partition_keys = ["left_tile", "right_tile", "shard"]
    partial_counts = (
        blocks.withColumn("shard", pmod(xxhash64(basket), lit(n_shards)))
        .drop(basket)
        .repartition(n_shards * n_tiles, *partition_keys)
        .groupBy(*partition_keys)
        .applyInArrow(_count_tile_pairs, "item_a bigint, item_b bigint, n_both bigint")
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("n_both").alias("n_both")
    )


@sent_with_tasks
def _count_tile_pairs(task: tuple[pa.Scalar, ...], baskets: pa.Table) -> pa.Table:
    """Return the non-zero co-occurrence counts of ``left`` and ``right`` items in one shard."""
    left = baskets["left"].combine_chunks()
    right = baskets["right"].combine_chunks()
    left_items, left_codes = np.unique(left.flatten().to_numpy(), return_inverse=True)
    right_items, right_codes = np.unique(
        right.flatten().to_numpy(), return_inverse=True
    )
    basket_sizes = right.value_lengths().to_numpy()
    ends = np.cumsum(basket_sizes)

    # Each matrix row is the sum of the basket vectors that contain that row's item.
    basket_indices_by_item = np.split(
        left.value_parent_indices().to_numpy()[np.argsort(left_codes, kind="stable")],
        np.cumsum(np.bincount(left_codes))[:-1],
    )
    counts = np.zeros((len(left_items), len(right_items)), dtype=np.int64)
    for row, basket_indices in zip(counts, basket_indices_by_item):
        sizes = basket_sizes[basket_indices]
        offsets = np.repeat(ends[basket_indices] - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )
        row[:] = np.bincount(right_codes[offsets], minlength=len(right_items))

    left_tile, right_tile, _ = task
    rows, columns = np.nonzero(np.triu(counts) if left_tile == right_tile else counts)
    a = left_items[rows].astype(np.int64)
    b = right_items[columns].astype(np.int64)
    return pa.table(
        {
            "item_a": np.minimum(a, b),
            "item_b": np.maximum(a, b),
            "n_both": counts[rows, columns],
        }
    )
