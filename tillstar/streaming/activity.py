"""Event-time aggregations of the feed: sliding windows per carrier and visits per customer.

Spark's built-in streaming windows need a watermark to evict state, which drops late rows.
Instead, each micro-batch appends its deltas to a log that is aggregated on read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, try_divide, window
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.delivery import stated_duration
from tillstar.functions.money import AMOUNT, as_double, exact_sum
from tillstar.operators.lookup import semi_join
from tillstar.runtime.scratch import materialize
from tillstar.sources.destination import Destination, Table
from tillstar.streaming.batches import publish_deduplicated_batches

CARRIER_HOURS = "carrier_hours"
VISIT_LOG = "visit_log"

WINDOW_DURATION = "6 hours"
SLIDE_DURATION = "1 hour"
VISIT_GAP = "30 minutes"

_VISIT_COLUMNS = ("customer_id", "first_at", "last_at", "n_transactions", AMOUNT)


def start_carrier_windows(
    feed: DataFrame, destination: str, every: str | None = None
) -> StreamingQuery:
    """Sum shipments and stated durations per carrier and hour, for ``read_carrier_windows``."""

    def append_hourly_totals(
        batch: DataFrame, published: Destination
    ) -> dict[str, Table]:
        hour = window("entered_at", SLIDE_DURATION)["start"].alias("hour")
        hourly_totals = batch.groupBy(hour, "shipping_method").agg(
            count("*").alias("n_shipments"),
            count("duration").alias("n_durations"),
            F.sum("duration").alias("duration_sum"),
        )
        return {CARRIER_HOURS: published.extended(CARRIER_HOURS, hourly_totals)}

    with_duration = feed.withColumn("duration", stated_duration())
    shipments = with_duration.select(
        "seq_no", "entered_at", "shipping_method", "duration"
    )
    return publish_deduplicated_batches(
        shipments, destination, "carrier_windows", append_hourly_totals, every
    )


def read_carrier_windows(published: Destination) -> DataFrame:
    """Return the shipment count and mean stated duration per carrier and 6-hour sliding window."""
    window_start = window("hour", WINDOW_DURATION, SLIDE_DURATION)["start"].alias(
        "window_start"
    )
    avg_duration = try_divide(F.sum("duration_sum"), F.sum("n_durations"))
    windows = published.read(CARRIER_HOURS).groupBy(window_start, "shipping_method")
    return windows.agg(
        F.sum("n_shipments").alias("n_shipments"), avg_duration.alias("avg_duration")
    )


def start_visits(
    feed: DataFrame, destination: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize each customer's rows into visits, split on inactivity gaps of over 30 minutes.

    When a visit is extended or merged, a retraction (``sign`` = -1) is logged with its replacement.
    """

    def update_visits(batch: DataFrame, published: Destination) -> dict[str, Table]:
        customer_rows = batch.dropna(subset=["customer_id"])
        # Rows in the same 30-minute window always share a visit, so pre-aggregating reduces even
        # the busiest customer to 48 intervals a day before sorting.
        intervals = customer_rows.groupBy(
            "customer_id", window("entered_at", VISIT_GAP)
        ).agg(
            F.min("entered_at").alias("first_at"),
            F.max("entered_at").alias("last_at"),
            count("*").alias("n_transactions"),
            exact_sum().alias(AMOUNT),
        )
        intervals = materialize(intervals.select(*_VISIT_COLUMNS), "spans")
        cutoff_date = intervals.agg(
            (F.min("first_at") - _visit_gap()).cast("date")
        ).scalar()
        log = published.read_or_empty(VISIT_LOG, _to_log_entries(intervals, 1))
        candidate_entries = semi_join(
            intervals, log.filter(col("last_day") >= cutoff_date), ["customer_id"]
        )
        current_visits = _net_log_entries(candidate_entries).select(*_VISIT_COLUMNS)
        merged_visits = _merge_intervals(current_visits.unionByName(intervals))
        changes = _net_log_entries(
            _to_log_entries(merged_visits, 1).unionByName(
                _to_log_entries(current_visits, -1)
            )
        )
        return {VISIT_LOG: published.extended(VISIT_LOG, changes)}

    events = feed.select("seq_no", "customer_id", "entered_at", AMOUNT)
    return publish_deduplicated_batches(
        events, destination, "visits", update_visits, every
    )


def read_visits(published: Destination) -> DataFrame:
    """Return all visits, including those still open."""
    return (
        _net_log_entries(published.read(VISIT_LOG))
        .select(*_VISIT_COLUMNS)
        .withColumn(AMOUNT, as_double())
    )


def _to_log_entries(intervals: DataFrame, sign: int) -> DataFrame:
    """Convert intervals to signed log entries, adding ``last_day`` to enable file skipping."""
    return intervals.withColumns(
        {"last_day": col("last_at").cast("date"), "sign": lit(sign)}
    )


def _net_log_entries(entries: DataFrame) -> DataFrame:
    """Sum the signs of matching log entries and drop those that net to zero."""
    return (
        entries.groupBy(*_VISIT_COLUMNS, "last_day")
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each customer's intervals that overlap or are at most ``VISIT_GAP`` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause", col("first_at") > prev_max_end + _visit_gap()
        )
        .withColumn("visit_no", count_if("after_pause").over(customer_window))
        .groupBy("customer_id", "visit_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_transactions").alias("n_transactions"),
            F.sum(AMOUNT).alias(AMOUNT),
        )
        .drop("visit_no")
    )


def _visit_gap() -> Column:
    return expr(f"interval {VISIT_GAP}")
