"""Incremental sales reports. Each micro-batch adds its exact sums to the stored totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.dates import DATE, month_number
from tillstar.functions.money import AMOUNT, as_double, exact_sum, is_finite
from tillstar.operators.latest import latest_per_key
from tillstar.operators.lookup import semi_join, join_null_safe
from tillstar.reports.trend import filter_valid_sales, with_trend
from tillstar.runtime.scratch import materialize
from tillstar.sources.destination import Destination, Table
from tillstar.streaming.batches import publish_batches, publish_deduplicated_batches
from tillstar.warehouse.versions import IDENTITY_COLUMNS, get_latest_feed_rows

MONTHLY_TREND = "monthly_sales_trend"
CITY_SALES = "sales_by_city"
VERSIONS = "transaction_versions"


def publish_monthly_trend(transactions: DataFrame, destination: str) -> None:
    """Publish the monthly report for historical transactions to bootstrap the streaming job."""
    published = Destination(transactions.sparkSession, destination)
    monthly_totals = _aggregate_monthly_totals(
        filter_valid_sales(transactions)
    ).withColumn("n_streamed", lit(0))
    published.publish(
        {
            MONTHLY_TREND: published.write(
                _build_monthly_report(monthly_totals), MONTHLY_TREND
            )
        }
    )


def start_monthly_trend(
    feed: DataFrame, destination: str, every: str | None = None
) -> StreamingQuery:
    """Add each feed row to its transaction month, however late it arrives, and refit the trend."""

    def update_monthly_trend(
        batch: DataFrame, published: Destination
    ) -> dict[str, Table]:
        batch_totals = _aggregate_monthly_totals(filter_valid_sales(batch))
        partial_totals = published.read_or_empty(
            MONTHLY_TREND, batch_totals
        ).unionByName(batch_totals)
        return {
            MONTHLY_TREND: published.write(
                _build_monthly_report(partial_totals), MONTHLY_TREND
            )
        }

    sales = feed.select("seq_no", DATE, AMOUNT)
    return publish_deduplicated_batches(
        sales, destination, "monthly_trend", update_monthly_trend, every
    )


def read_monthly_trend(published: Destination) -> DataFrame:
    """Return the current monthly report, with the number of feed rows in each month."""
    report = published.read(MONTHLY_TREND)
    return report.select("month_label", "n_streamed", AMOUNT, "predicted_amount")


def start_city_sales(
    feed: DataFrame, destination: str, every: str | None = None
) -> StreamingQuery:
    """Maintain sales by city from each transaction's latest version, regardless of arrival order.

    Each version that becomes current is appended to a changelog, along with the one it retracts.
    The deltas are then applied to the report, so write volume is proportional to batch size.
    """

    def update_city_sales(batch: DataFrame, published: Destination) -> dict[str, Table]:
        incoming = materialize(get_latest_feed_rows(batch), "versions")
        # IDs tend to increase over time, so this filter skips files unaffected by any correction.
        lower_bounds = incoming.agg(*map(F.min, IDENTITY_COLUMNS)).first()
        id_filter, row_filter = (
            col(key) >= bound for key, bound in zip(IDENTITY_COLUMNS, lower_bounds)
        )
        log = published.read_or_empty(VERSIONS, incoming).filter(id_filter | row_filter)
        logged_versions = semi_join(incoming, log, IDENTITY_COLUMNS)
        current_versions = latest_per_key(
            logged_versions, IDENTITY_COLUMNS, "seq_no"
        ).select(*IDENTITY_COLUMNS, struct("seq_no", "city", AMOUNT).alias("withdrawn"))
        upserts = join_null_safe(incoming, current_versions, IDENTITY_COLUMNS, "left")
        upserts = upserts.filter("withdrawn is null or withdrawn.seq_no < seq_no")
        changes = published.write(upserts, VERSIONS)
        deltas = _compute_city_deltas(published.read(changes))
        by_city = (
            published.read_or_empty(CITY_SALES, deltas)
            .unionByName(deltas)
            .groupBy("city")
        )
        report = by_city.agg(
            *(F.sum(name).alias(name) for name in deltas.columns if name != "city")
        )
        return {
            VERSIONS: published.extended(VERSIONS, changes),
            CITY_SALES: published.write(
                report.filter("n_transactions > 0"), CITY_SALES
            ),
        }

    versions = feed.select("transaction_id", "seq_no", "city", AMOUNT)
    return publish_batches(
        versions, destination, "city_sales", update_city_sales, every
    )


def read_city_sales(published: Destination) -> DataFrame:
    """Return the current transaction count and total sales for each city."""
    total = when(col("n_amounts") > 0, as_double("exact")).alias(AMOUNT)
    return published.read(CITY_SALES).select("city", "n_transactions", total)


def _aggregate_monthly_totals(sales: DataFrame) -> DataFrame:
    by_month = sales.groupBy(month_number().alias("month"))
    return by_month.agg(count("*").alias("n_streamed"), exact_sum().alias("exact"))


def _build_monthly_report(partial_totals: DataFrame) -> DataFrame:
    monthly_totals = partial_totals.groupBy("month").agg(
        F.sum("n_streamed").alias("n_streamed"), F.sum("exact").alias("exact")
    )
    return with_trend(monthly_totals.withColumn(AMOUNT, as_double("exact")))


def _compute_city_deltas(changes: DataFrame) -> DataFrame:
    """Compute the net change per city by adding new versions and subtracting retracted ones."""
    additions = changes.select("city", AMOUNT, lit(1).alias("sign"))
    retractions = changes.filter("withdrawn is not null").select(
        "withdrawn.city",
        (-col(f"withdrawn.{AMOUNT}")).alias(AMOUNT),
        lit(-1).alias("sign"),
    )
    return (
        additions.unionByName(retractions)
        .groupBy("city")
        .agg(
            F.sum("sign").alias("n_transactions"),
            F.sum(when(is_finite(), col("sign"))).alias("n_amounts"),
            exact_sum().alias("exact"),
        )
    )
