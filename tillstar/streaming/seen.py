"""Deduplicate the feed by tracking processed rows as ``seq_no`` ranges.

A row can be redelivered at any time, so this state can never expire. Because the numbers are
sequential positions, ranges represent them exactly with one row per gap and per block.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnotnull, shiftright, struct, when

from tillstar.runtime.scratch import materialize

# Ranges never cross a block of 2^20 sequence numbers, which bounds the window partition size.
BLOCK_BITS = 20


def as_ranges(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert each row to a range whose ``low`` and ``high`` both equal its ``seq_no``."""
    return df.select(
        col("seq_no").alias("low"), col("seq_no").alias("high"), *extra_columns
    )


def deduplicate_batch(
    batch: DataFrame, seen_ranges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated rows outside ``seen_ranges`` and the ranges updated to cover them."""
    batch_ranges = as_ranges(batch.distinct(), struct("*").alias("row"))
    ranges = batch_ranges.unionByName(seen_ranges, allowMissingColumns=True)

    block_window = Window.partitionBy("block").orderBy(
        "low", desc("high"), isnotnull("row")
    )
    prev_max_high = F.max("high").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_range = expr("reached is null or reached + 1 < low")
    ranges = (
        ranges.withColumn("block", shiftright("low", BLOCK_BITS))
        .withColumn("reached", prev_max_high)
        .filter("reached is null or reached < low")
        .withColumn("low", F.max(when(starts_new_range, col("low"))).over(block_window))
    )
    ranges = materialize(ranges.select("low", "high", "row"), "deliveries")
    new_rows = ranges.filter("row is not null").select("row.*")
    return new_rows, ranges.groupBy("low").agg(F.max("high").alias("high"))
