"""Row numbers, ranks and running totals that avoid moving large inputs to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tillstar.functions import ColumnOrName
from tillstar.operators.lookup import join_null_safe, lookup
from tillstar.runtime.limits import SINGLE_TASK_BYTES, fits_size_limit
from tillstar.runtime.scratch import materialize

# Spark pads part-file numbers to five digits, so file names sort correctly up to this many tasks.
MAX_ORDERED_TASKS = 100_000


def sort_for_write(df: DataFrame, order_by: str) -> DataFrame:
    """Sort rows so that reading the output files in name order preserves the sort order."""
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= MAX_ORDERED_TASKS
    ):
        return df.orderBy(order_by)
    return df.repartitionByRange(MAX_ORDERED_TASKS, order_by).sortWithinPartitions(
        order_by
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total of each expression in ``totals``, per group of ``by``.

    ``order_by`` must be unique within a group, and the expressions must not be null. Rows are
    range-partitioned evenly, regardless of group size. Each partition is summed independently
    and then offset by the totals of the preceding partitions. The partitions are materialized
    because their bounds are sampled and would change if recomputed.

    Inputs of only a few kilobytes on disk are processed in a single partition.
    """

    def add_totals(part: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return part.withColumns(
            {name: F.sum(expr).over(window) for name, expr in totals.items()}
        )

    if fits_size_limit(df, SINGLE_TASK_BYTES):
        return add_totals(df.coalesce(1), by)

    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    range_keys = ["_range", *by]
    offset_cols = {name: f"_before_{name}" for name in totals}
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can continue an earlier one: at most one row per partition.
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*(F.sum(expr).alias(name) for name, expr in totals.items()))
        .select(
            *range_keys,
            *(
                F.sum(name).over(preceding).alias(col)
                for name, col in offset_cols.items()
            ),
        )
        .dropna(subset=list(offset_cols.values()))
    )
    adjusted = {
        name: F.col(name) + coalesce(col, lit(0)) for name, col in offset_cols.items()
    }
    return (
        join_null_safe(
            add_totals(partitioned, range_keys), broadcast(offsets), range_keys, "left"
        )
        .withColumns(adjusted)
        .drop("_range", *offset_cols.values())
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of each group from 1, without gaps, in the given order.

    Rows are shuffled once. Each range partition is sorted and numbered as it is materialized, and
    only an offset per partition and group is added on read.
    """
    if fits_size_limit(df, SINGLE_TASK_BYTES):
        return with_running_totals(df, order_by, {name: lit(1)}, by)
    id_cols = {"_range": spark_partition_id(), name: monotonically_increasing_id()}
    partitioned = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    partitioned = materialize(partitioned.withColumns(id_cols), "ranges")

    range_keys = ["_range", *by]
    stats = partitioned.groupBy(*range_keys).agg(
        count("*").alias("_size"), F.max(name).alias("_last")
    )
    running_count = F.sum("_size").over(Window.partitionBy(*by).orderBy("_range"))
    offsets = stats.select(
        *range_keys, (running_count - F.col("_last")).alias("_offset")
    )
    joined = lookup(partitioned, materialize(offsets, "offsets"), range_keys)
    return joined.withColumn(name, F.col(name) + F.col("_offset")).drop(
        "_range", "_offset"
    )


def with_dense_rank(
    df: DataFrame, ids: DataFrame, id_column: str, name: str
) -> DataFrame:
    """Add the 1-based dense rank of each row's id among the distinct integers in ``ids``.

    Both DataFrames must contain ``id_column``. The ids are packed into 64-bit bitmaps before the
    shuffle, which is much cheaper than numbering all of them when only some ranks are needed.
    """
    word_index = shiftright(id_column, 6)
    bit_index = F.col(id_column).bitwiseAND(63).cast("int")
    one = lit(1).cast("bigint")
    bitmaps = ids.groupBy(word_index.alias("_word")).agg(
        bit_or(call_function("shiftleft", one, bit_index)).alias("_bits")
    )
    bitmaps = with_running_totals(bitmaps, ["_word"], {"_through": bit_count("_bits")})
    n_at_or_above = bit_count(
        call_function("shiftrightunsigned", F.col("_bits"), bit_index)
    )
    return (
        df.withColumn("_word", word_index)
        .join(bitmaps, "_word")
        .select(*df.columns, (F.col("_through") - n_at_or_above + 1).alias(name))
    )
