"""Fill gaps in daily time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from tillstar.functions import ColumnOrName
from tillstar.functions.dates import DATE


def fill_missing_days(
    df: DataFrame, by: str, measure: str, until: ColumnOrName = DATE
) -> DataFrame:
    """Add missing days with a ``measure`` of 0. Expects at most one row per group and day.

    Each group is filled from its first day to ``until``, which defaults to its last day. Each row
    is exploded over the gap that follows it, which avoids a join to a calendar table.
    """
    next_day = lead(DATE).over(Window.partitionBy(by).orderBy(DATE))
    gap_end = coalesce(date_sub("_next_day", 1), until)
    return (
        df.withColumn("_next_day", next_day)
        .withColumn("_n_quiet", datediff(gap_end, DATE))
        .withColumn("_offset", explode(sequence(lit(0), "_n_quiet")))
        .select(
            by,
            date_add(DATE, "_offset").alias(DATE),
            when(col("_offset") == 0, col(measure)).otherwise(0).alias(measure),
        )
    )
