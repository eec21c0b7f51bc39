"""Monthly sales and their linear trend.

Months without sales are omitted rather than zero-filled, and partial months count as full months.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, isnotnull, lit

from tillstar.functions.dates import DATE, month_label, month_number
from tillstar.functions.money import AMOUNT, is_finite, money_sum
from tillstar.operators.regression import fit_line, value_at

MONTHS_PER_YEAR = 12


def filter_valid_sales(df: DataFrame) -> DataFrame:
    """Keep the rows valid for a sales time series: those with a date and a finite amount."""
    return df.filter(isnotnull(DATE) & is_finite())


def monthly_sales(df: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the amount per group and month number (``month``)."""
    grouped = filter_valid_sales(df).groupBy(*group_cols, month_number().alias("month"))
    return grouped.agg(money_sum().alias(AMOUNT))


def with_trend(monthly_df: DataFrame) -> DataFrame:
    """Add month labels and fitted trend values to a single series, ordered by month."""
    # The unpartitioned window stays small because it holds only one row per month.
    line = fit_line("month", AMOUNT, over=Window.partitionBy())
    new_cols = {
        "month_label": month_label("month"),
        "predicted_amount": value_at("line", "month"),
    }
    return (
        monthly_df.withColumn("line", line)
        .withColumns(new_cols)
        .drop("line")
        .orderBy("month")
    )


def sales_trend(records: DataFrame) -> DataFrame:
    """Return actual and fitted sales per month."""
    return with_trend(monthly_sales(records)).select(
        "month_label", AMOUNT, "predicted_amount"
    )


def compute_trend_coefficients(records: DataFrame) -> DataFrame:
    """Return the trend's slope per year and intercept at year 0; empty if there are no sales."""
    fit_df = monthly_sales(records).agg(
        count("*").alias("n_months"), fit_line("month", AMOUNT).alias("line")
    )
    return fit_df.filter("n_months > 0").select(
        "n_months",
        (col("line.slope") * MONTHS_PER_YEAR).alias("slope"),
        value_at("line", lit(0)).alias("intercept"),
    )
