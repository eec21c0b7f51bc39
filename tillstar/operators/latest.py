"""Deduplicate rows to the latest version per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str, **aggregates: Column
) -> DataFrame:
    """Return each key's row with the highest ``version_col``, plus aggregates over all its rows.

    Uses an aggregation rather than a window, so hot keys are reduced map-side before the shuffle.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(
            max_by(values, version_col).alias("_latest"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*keys, "_latest.*", *aggregates)
    )
