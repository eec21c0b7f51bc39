"""Data quality monitoring for late-arriving rows and daily volume anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    dayofweek,
    isnotnull,
    percentile,
    sqrt,
    when,
)

from tillstar.functions.dates import DATE, month_number
from tillstar.functions.money import AMOUNT, money_sum
from tillstar.operators.calendar import fill_missing_days
from tillstar.runtime.scratch import materialize

# The baseline uses the same weekday in up to eight preceding weeks, and requires at least four.
BASELINE_WEEKS = 8
MIN_BASELINE_WEEKS = 4

# Alert when a count differs from the baseline by both this factor and this many Poisson standard
# deviations. The factor is well below 2 so that a duplicate load alerts even on a low-volume day.
ALERT_FACTOR = 1.4
ALERT_DEVIATIONS = 4


def compute_feed_lateness(feed: DataFrame) -> DataFrame:
    """Deduplicate redelivered feed rows and aggregate by the delay in days from sale to entry.

    ``share_entered`` is the cumulative share of rows entered within that delay, which shows how
    long to wait before closing a period. ``n_into_past_month`` counts the late-arriving rows that
    belong to an earlier month.
    """
    entry_date = col("entered_at").cast("date").alias("entered")
    deduped = (
        feed.filter(isnotnull(DATE))
        .select("seq_no", entry_date, DATE, AMOUNT)
        .distinct()
    )
    delays = deduped.groupBy(datediff("entered", DATE).alias("days_late")).agg(
        count("*").alias("n_transactions"),
        count_if(month_number() < month_number("entered")).alias("n_into_past_month"),
        money_sum().alias(AMOUNT),
    )
    # The unpartitioned window is safe because it holds only one row per distinct delay in days.
    delay_window = Window.orderBy("days_late")
    full_window = delay_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_rows = F.sum("n_transactions")
    return delays.withColumn(
        "share_entered", n_rows.over(delay_window) / n_rows.over(full_window)
    )


def detect_volume_anomalies(transactions: DataFrame, key: str) -> DataFrame:
    """Find the days on which a group's transaction count is far from its weekday baseline.

    A ``drop`` suggests a missed file load or an outage, and a ``surge`` suggests a promotion or a
    duplicate load. Days with no rows count as zero, up to the latest date across all groups.
    """
    counts = transactions.groupBy(key, DATE).agg(count("*").alias("n_transactions"))
    counts = materialize(counts, "days")
    daily = fill_missing_days(
        counts, key, "n_transactions", until=counts.agg(F.max(DATE)).scalar()
    )

    weekday_window = Window.partitionBy(key, dayofweek(DATE)).orderBy(DATE)
    baseline_window = weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    has_baseline = count("*").over(baseline_window) >= MIN_BASELINE_WEEKS
    median = percentile("n_transactions", 0.5).over(baseline_window)
    daily = daily.withColumn("usual_transactions", when(has_baseline, median))

    n = col("n_transactions")
    baseline = col("usual_transactions")
    alert = when(n * ALERT_FACTOR < baseline, "drop").when(
        n > baseline * ALERT_FACTOR, "surge"
    )
    is_significant = F.abs(n - baseline) > sqrt(baseline + 1) * ALERT_DEVIATIONS
    alerts = daily.withColumn("alert", alert).filter(
        isnotnull("alert") & is_significant
    )
    return alerts.withColumnRenamed(DATE, "sales_date")
