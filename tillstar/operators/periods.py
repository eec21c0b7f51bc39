"""Match days to the periods that cover them, without the pairwise output of a range join.

The calendar is bisected recursively. Each period is split at the coarsest boundary it crosses, into
a suffix of one half and a prefix of the next. Within a half, all such segments touch the boundary,
so a running minimum towards it gives each day the minimum over the segments that cover it.

Days and periods are shuffled once, by key, before they are split into segments.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    isnotnull,
    length,
    lit,
    min_by,
    posexplode,
    struct,
    unix_date,
    when,
)

from tillstar.operators.hot_keys import build_hot_key_predicate

_ENDPOINT_COLUMNS = ["first_day", "last_day"]


def min_over_covering_periods(
    days: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    otherwise: Callable[[WindowSpec], Column] | None = None,
) -> DataFrame:
    """For each key and covered ``day``, return the minimum ``value`` of the periods covering it.

    ``periods`` has the keys, a ``first_day``, a ``last_day`` and a ``value``. Null keys never
    match. A hot key's periods are pruned first, so its window size is bounded by the date range,
    regardless of how many periods it has or how they overlap.

    ``otherwise`` optionally supplies a fallback for uncovered days. It receives a window over the
    key's periods ordered by ``last_day``, in which each day is a one-day period with a null value.
    Among periods sharing a first or last day, only the lowest-valued is guaranteed to be present.
    """
    is_query, first_day, last_day = map(col, ["is_asked", *_ENDPOINT_COLUMNS])
    end_window = Window.partitionBy(*keys).orderBy(last_day)
    covers_query_day = F.max(when(is_query, last_day)).over(end_window) >= first_day
    fallback = when(is_query, otherwise(end_window) if otherwise else None)
    timelines = _build_timelines(days, _prune_hot_key_periods(periods, keys), keys)
    timelines = timelines.withColumns(
        {"fallback": fallback, "is_needed": covers_query_day}
    )

    # Query each day at every split level of its key's periods. A period has a segment per endpoint.
    levels = collect_set(when(is_query.isNull(), _split_level())).over(
        Window.partitionBy(*keys)
    )
    events = (
        timelines.filter("is_needed")
        .withColumn("levels", when(is_query, levels).otherwise(array(_split_level())))
        .withColumn("level", explode_outer("levels"))
        .withColumn("day", explode(array_distinct(array(*_ENDPOINT_COLUMNS))))
    )

    day_number = _day_number("day")
    half = call_function("shiftright", day_number, col("level"))
    scan_order = when(half % 2 == 0, day_number).otherwise(-day_number)
    running_min = F.min("value").over(
        Window.partitionBy(*keys, "level", half).orderBy(scan_order)
    )
    result = (
        events.withColumn("value", running_min).filter(is_query).groupBy(*keys, "day")
    )
    result = result.agg(coalesce(F.min("value"), F.min("fallback")).alias("value"))
    return result.filter("value is not null")


def _build_timelines(
    days: DataFrame, periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union periods and query days, partitioned by key and sorted by end date."""
    endpoints = (col("day").alias(name) for name in _ENDPOINT_COLUMNS)
    query_days = days.select(*keys, *endpoints, lit(True).alias("is_asked"))
    timelines = periods.unionByName(query_days, allowMissingColumns=True)
    for key in keys:
        timelines = timelines.filter(isnotnull(key))
    # Rows are exploded after the shuffle, so AQE must not coalesce partitions by shuffle size.
    n_partitions = int(days.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return timelines.repartition(n_partitions, *keys).sortWithinPartitions(
        *keys, "last_day"
    )


def _prune_hot_key_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each hot key and split level, keep the lowest-valued period per start and per end day."""
    periods = periods.select(*keys, *_ENDPOINT_COLUMNS, "value")
    is_hot = build_hot_key_predicate(periods, keys)
    if is_hot is None:
        return periods
    segments = periods.filter(is_hot).select(
        "*", posexplode(array(*_ENDPOINT_COLUMNS)).alias("end", "day")
    )
    min_periods = segments.groupBy(*keys, _split_level(), "end", "day").agg(
        min_by(struct(*_ENDPOINT_COLUMNS, "value"), "value").alias("period")
    )
    return periods.filter(~is_hot).unionByName(min_periods.select(*keys, "period.*"))


def _split_level() -> Column:
    """Return a period's split level: the highest bit in which its two endpoints differ."""
    differing_bits = _day_number("first_day").bitwiseXOR(_day_number("last_day"))
    return length(F.bin(differing_bits)) - 1


def _day_number(date_col: str) -> Column:
    """Return days since the Unix epoch, offset so that the result is never negative."""
    return unix_date(date_col).cast("bigint") + (1 << 31)
