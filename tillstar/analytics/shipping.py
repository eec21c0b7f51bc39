"""Delivery speed metrics by carrier."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillstar.functions import delivery
from tillstar.operators.lookup import lookup
from tillstar.operators.quantiles import exact_quantiles
from tillstar.runtime.scratch import materialize

_CATEGORY_COUNTS = {
    "n_fast": delivery.FAST,
    "n_medium": delivery.MEDIUM,
    "n_slow": delivery.SLOW,
    "n_unknown": delivery.UNKNOWN,
}
_DURATION_QUANTILES = {
    "median_duration": Fraction(1, 2),
    "p90_duration": Fraction(9, 10),
}


def build_speed_matrix(transactions: DataFrame) -> DataFrame:
    """Compute speed category counts and exact stated-duration quantiles per carrier and city."""
    keys = ["shipping_method", "city"]
    # Delivery time strings have low cardinality, so aggregate first and parse once per group.
    times = transactions.groupBy(*keys, "delivery_time").agg(count("*").alias("n"))
    times = times.select(
        *keys,
        "n",
        delivery.speed_category().alias("category"),
        delivery.stated_duration().alias("duration"),
    )
    times = materialize(times, "delivery-texts")
    counts = times.groupBy(*keys).agg(
        *(
            F.sum(when(col("category") == category, col("n")).otherwise(0)).alias(name)
            for name, category in _CATEGORY_COUNTS.items()
        )
    )
    quantiles = exact_quantiles(
        times, keys, col("duration"), _DURATION_QUANTILES, weight=col("n")
    )
    return lookup(counts, quantiles.drop("n_values"), keys)


def audit_delivery_promises(transactions: DataFrame) -> DataFrame:
    """Count each carrier's shipments by published and promised speed category.

    The published category relies on character matching alone, so ``10 hari`` (10 days) and
    ``1 minggu`` (1 week) are classified as fast. Rows where the two categories differ show which
    carriers benefit from the misclassification, and by how much.
    """
    counts = transactions.groupBy("shipping_method", "delivery_time").agg(
        count("*").alias("n")
    )
    n, days = col("n"), col("days")
    return (
        counts.withColumn("days", delivery.promised_days())
        .groupBy(
            "shipping_method",
            delivery.speed_category().alias("delivery_category"),
            delivery.categorize_delivery_days(days).alias("promised_category"),
        )
        .agg(
            F.sum(n).alias("n_shipments"),
            (F.sum(n * days) / F.sum(n)).alias("avg_promised_days"),
        )
    )
