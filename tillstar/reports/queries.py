"""Report queries over the purchase records table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import month_label
from tillstar.functions.money import AMOUNT
from tillstar.operators.ordering import with_row_number
from tillstar.reports import series, summaries, trend
from tillstar.runtime.scratch import materialize
from tillstar.sources.tables import purchase_records


def purchase_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase with its city, date, amount and display label."""
    return summaries.add_purchase_labels(purchase_records(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per month."""
    monthly_df = trend.monthly_sales(purchase_records(spark, data_dir))
    return monthly_df.select(month_label("month").alias("month_label"), AMOUNT)


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with a fitted linear trend, ordered by month."""
    return trend.sales_trend(purchase_records(spark, data_dir))


def sales_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slope and intercept of the monthly sales trend."""
    return trend.compute_trend_coefficients(purchase_records(spark, data_dir))


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per city."""
    return _add_sort_position(summaries.city_totals(purchase_records(spark, data_dir)))


def avg_amount_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average transaction amount per payment method."""
    return _add_sort_position(
        summaries.payment_means(purchase_records(spark, data_dir))
    )


def avg_duration_by_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average stated delivery duration per carrier."""
    return _add_sort_position(
        summaries.carrier_durations(purchase_records(spark, data_dir))
    )


def delivery_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per ``delivery_time`` value."""
    return _add_sort_position(
        summaries.delivery_counts(purchase_records(spark, data_dir))
    )


def coupon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions with and without a coupon."""
    return summaries.coupon_counts(purchase_records(spark, data_dir))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points of all six charts, numbered in label order within each chart."""
    return series.build_chart_points(purchase_records(spark, data_dir))


def _add_sort_position(report: DataFrame) -> DataFrame:
    """Add a ``sort_pos`` row number by the first column: nulls first, then code point order."""
    return with_row_number(
        materialize(report, "report"), report.columns[:1], "sort_pos"
    )
