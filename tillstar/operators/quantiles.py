"""Exact quantiles per group, without sorting or collecting a group."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    log1p,
    rint,
    signum,
    sort_array,
    struct,
    try_divide,
)

from tillstar.operators.lookup import lookup
from tillstar.runtime.scratch import materialize

# Each refinement scan splits the range containing a quantile into this many buckets.
REFINING_BUCKETS = 1 << 20


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    fractions: Mapping[str, Fraction],
    weight: Column | None = None,
    first_bucket: Column | None = None,
    refining_buckets: int = REFINING_BUCKETS,
) -> DataFrame:
    """Return, per group, ``n_values`` and the value at rank ceil(n * fraction) for each fraction.

    A histogram locates the bucket containing each target rank. Each further scan refines that
    bucket until it contains a single value, which usually takes two scans. Only counts are
    shuffled.

    Null values are skipped, and each row counts ``weight`` times. ``first_bucket`` must be
    non-decreasing in ``value``; the default suits any ratio-scale measure. The result is
    materialized, so it can be passed to ``lookup``.
    """
    values = df.select(
        *by,
        value.alias("value"),
        (lit(1) if weight is None else weight).alias("weight"),
        (_magnitude_bucket(value) if first_bucket is None else first_bucket).alias(
            "bucket"
        ),
    ).filter("value is not null")

    buckets = _histogram(values, by).repartition(*by)
    buckets = buckets.withColumn("n_values", F.sum("n").over(Window.partitionBy(*by)))
    targets = (
        struct(lit(index).alias("index"), _quantile_rank(fraction).alias("place"))
        for index, fraction in enumerate(fractions.values())
    )
    ranges, n_unresolved = _select_quantile_buckets(
        buckets.select("*", inline(array(*targets))), by
    )

    scaled_value = try_divide(col("value") - col("low"), col("high") - col("low"))
    while n_unresolved:
        candidates = (
            lookup(values, ranges, by, "inner")
            .select(*by, "n_values", "value", "weight", inline("ranges"))
            .filter("value between low and high")
            .withColumn("bucket", rint(scaled_value * refining_buckets))
        )
        buckets = _histogram(
            candidates, [*by, "n_values", "index", "place"]
        ).repartition(*by)
        ranges, n_unresolved = _select_quantile_buckets(buckets, by)

    quantiles = (
        col("ranges")[index]["low"].alias(name) for index, name in enumerate(fractions)
    )
    return ranges.select(*by, "n_values", *quantiles)


def _magnitude_bucket(value: Column) -> Column:
    """Assign a log-scale bucket about 3% wide. Fewer than 50,000 buckets cover all doubles."""
    return rint(signum(value) * log1p(F.abs(value)) * 32)


def _quantile_rank(fraction: Fraction) -> Column:
    if not 0 < fraction <= 1:
        raise ValueError(
            f"a quantile needs a fraction above 0 and up to 1, not {fraction}"
        )
    return expr(f"(n_values * {fraction.numerator} - 1) div {fraction.denominator} + 1")


def _histogram(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys, "bucket").agg(
        F.sum("weight").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _select_quantile_buckets(
    buckets: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Materialize the bucket containing each target rank, and count the unresolved groups."""
    window = Window.partitionBy(*by, "index").orderBy("low")
    n_below = F.sum("n").over(window) - col("n")
    ranges = (
        buckets.withColumn("place", col("place") - n_below)
        .filter("place between 1 and n")
        .groupBy(*by, "n_values")
        .agg(
            sort_array(collect_list(struct("index", "place", "low", "high"))).alias(
                "ranges"
            ),
            bool_or(col("low") < col("high")).alias("is_open"),
        )
    )
    metrics = Observation()
    stored_df = materialize(
        ranges.observe(metrics, count_if("is_open").alias("n")), "quantiles"
    )
    return stored_df.drop("is_open"), metrics.get["n"]
