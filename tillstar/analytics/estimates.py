"""Approximate aggregations using fixed-size sketches, and stratified sampling for exploration."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    shiftright,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from tillstar.functions.dates import DATE, month_label, month_number
from tillstar.functions.money import AMOUNT, is_finite
from tillstar.operators.lookup import lookup
from tillstar.operators.quantiles import exact_quantiles
from tillstar.schema import POSITION

# 2^13 HyperLogLog registers take at most 8 KB and have a standard error of 1.2%.
REGISTER_BITS = 13
ACTIVE_DAYS = 30

PERCENTILES = (25, 50, 75, 90, 99)
# A KLL sketch of this size takes 200 KB and has a normalized rank error of about 0.04%.
QUANTILE_SKETCH_SIZE = 8_192

# The frequent-items sketch has a count error of at most 3.5 / TRACKED_CUSTOMERS of all rows.
TRACKED_CUSTOMERS = 10_000

# Merge large sketches in two stages so that no task receives one from every input partition.
PARTITIONS_PER_MERGE = 1_024


def estimate_customers_by_city_month(transactions: DataFrame) -> DataFrame:
    """Estimate distinct customers per city and month, and per city under the label ``all``."""
    sketches = _build_customer_sketches(
        transactions, col("city"), month_number().alias("month")
    )
    labels = array(month_label("month"), lit("all"))
    return (
        sketches.withColumn("month_label", explode(labels))
        .groupBy("city", "month_label")
        .agg(
            F.sum("n_transactions").alias("n_transactions"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def build_daily_customer_sketches(transactions: DataFrame) -> DataFrame:
    """Build daily HLL sketches that can be merged to estimate active customers in any period."""
    return _build_customer_sketches(transactions, col(DATE).alias("sales_date"))


def estimate_active_customers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate rolling 30-day and cumulative distinct customers for each day."""
    # The unpartitioned window is safe because it holds only one sketch per day.
    date_window = Window.orderBy(unix_date("sales_date"))

    def estimate_active_since(start_offset: int) -> Column:
        frame = date_window.rangeBetween(start_offset, 0)
        return hll_sketch_estimate(hll_union_agg("customers").over(frame))

    return daily_sketches.select(
        "sales_date",
        "n_transactions",
        estimate_active_since(1 - ACTIVE_DAYS).alias(f"active_{ACTIVE_DAYS}d"),
        estimate_active_since(Window.unboundedPreceding).alias("active_ever"),
    )


def estimate_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate amount percentiles per payment method. Each estimate is an observed amount."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    size = QUANTILE_SKETCH_SIZE
    sketches = (
        transactions.filter(is_finite())
        .withColumn("splits", _partition_group_id())
        .groupBy("payment_method", "splits")
        .agg(count("*").alias("n"), kll_sketch_agg_double(AMOUNT, size).alias("sketch"))
        .groupBy("payment_method")
        .agg(
            F.sum("n").alias("n_amounts"),
            kll_merge_agg_double("sketch", size).alias("sketch"),
        )
    )
    quantiles = kll_sketch_get_quantile_double("sketch", lit(probabilities))
    estimates = sketches.select(
        "*", posexplode(quantiles).alias("index", "approx_amount")
    )
    percentile = get(lit(list(PERCENTILES)), "index").alias("pct")
    return estimates.select("payment_method", percentile, "n_amounts", "approx_amount")


def estimate_frequent_customers(
    transactions: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find the accounts estimated to hold at least ``min_share`` of the rows, in a single scan.

    The count error is at most 0.035% of all rows, so the default threshold includes every account
    with at least 0.2% of the rows and none with under 0.1%.
    """
    partial_sketch = expr(f"approx_top_k_accumulate(customer_id, {TRACKED_CUSTOMERS})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {TRACKED_CUSTOMERS})")
    summary = (
        transactions.filter("customer_id is not null")
        .withColumn("splits", _partition_group_id())
        .groupBy("splits")
        .agg(count("*").alias("n"), partial_sketch.alias("sketch"))
        # Group by a constant so that empty input yields no row, which avoids an empty merge.
        .groupBy(lit("all"))
        .agg(F.sum("n").alias("n_total"), merged_sketch.alias("sketch"))
    )
    max_candidates = min(int(2 / min_share), TRACKED_CUSTOMERS)
    top_k = expr(f"approx_top_k_estimate(sketch, {max_candidates})")
    counts = summary.select(
        inline(top_k).alias("customer_id", "approx_transactions"), "n_total"
    )
    return counts.filter(col("approx_transactions") >= col("n_total") * min_share)


def stratified_sample(
    transactions: DataFrame,
    key: str,
    fraction: Fraction = Fraction(1, 100),
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ceil(n * fraction) of each group's n rows, with a ``weight`` that sums to n.

    Each row's position is hashed and the rows with the lowest hashes in each group are selected,
    so the sample is independent of input partitioning. Only each group's cutoff hash has to be
    computed, so the rows themselves are neither sorted nor shuffled.
    """
    # The hash is one-to-one on 64-bit integers, so there are no collisions.
    row_hash = xxhash64(lit(seed), POSITION)
    cutoffs = exact_quantiles(
        transactions,
        [key],
        row_hash,
        {"last_winner": fraction},
        first_bucket=shiftright(row_hash, 54),
    )
    sample_size = ceil(col("n_values") * fraction.numerator / fraction.denominator)
    return (
        lookup(transactions, cutoffs, [key], "inner")
        .filter(row_hash <= col("last_winner"))
        .select(*transactions.columns, (col("n_values") / sample_size).alias("weight"))
    )


def _partition_group_id() -> Column:
    return floor(spark_partition_id() / PARTITIONS_PER_MERGE)


def _build_customer_sketches(transactions: DataFrame, *keys: Column) -> DataFrame:
    return (
        transactions.dropna(subset=["customer_id", DATE])
        .groupBy(*keys)
        .agg(
            count("*").alias("n_transactions"),
            hll_sketch_agg("customer_id", REGISTER_BITS).alias("customers"),
        )
    )
