"""The monthly sales trend, fitted for many series at once.

Rows are first summed per series and month, so a series is never longer than the calendar.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    explode,
    get,
    lag,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from tillstar.functions.dates import month_label
from tillstar.functions.money import AMOUNT
from tillstar.operators.regression import (
    fit_line,
    fit_robust_line,
    value_at,
    zero_if_negligible,
)
from tillstar.reports.trend import MONTHS_PER_YEAR, monthly_sales
from tillstar.runtime.scratch import materialize


def fit_trends(records: DataFrame, *by: str) -> DataFrame:
    """Per series: the line's change per year and its value at the series' last month."""
    return _summarize_trends(
        monthly_sales(records, *by).groupBy(*by).agg(*_trend_aggregates()), *by
    )


def fit_robust_trends(records: DataFrame, *by: str) -> DataFrame:
    """Like ``trends_by``, but mis-keyed amounts and incomplete months pull the line less."""
    point = struct(col("month").alias("x"), col(AMOUNT).alias("y"))
    points = sort_array(collect_list(point)).alias("points")
    series = monthly_sales(records, *by).groupBy(*by).agg(*_trend_aggregates(), points)
    return _summarize_trends(fit_robust_line(series, "points", "line"), *by)


def forecast_trends(records: DataFrame, *by: str, n_months: int = 6) -> DataFrame:
    """Each series' line extended past the latest month of all the records."""
    lines = materialize(
        monthly_sales(records, *by).groupBy(*by).agg(*_trend_aggregates()), "lines"
    )
    ahead = lines.withColumn("horizon", explode(sequence(lit(1), lit(n_months))))
    ahead = ahead.withColumn(
        "month", lines.agg(F.max("last_month")).scalar() + col("horizon")
    )
    return ahead.select(
        *by,
        "horizon",
        month_label("month").alias("month_label"),
        zero_if_negligible(value_at("line", "month")).alias("forecast_amount"),
    )


def backtest_trends(records: DataFrame, *by: str, min_history: int = 6) -> DataFrame:
    """Per series, the mean absolute error of the line and of repeating the last month.

    Each month with at least ``min_history`` months before it is predicted from those alone.
    """
    in_order = Window.partitionBy(*by).orderBy("month")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    months = monthly_sales(records, *by).withColumns(
        {
            "n_earlier": count("*").over(earlier),
            "line": fit_line("month", AMOUNT, over=earlier),
            "last_amount": lag(AMOUNT).over(in_order),
        }
    )

    def mean_error(forecast: Column) -> Column:
        return zero_if_negligible(avg(F.abs(col(AMOUNT) - forecast)))

    return (
        months.filter(col("n_earlier") >= min_history)
        .groupBy(*by)
        .agg(
            count("*").alias("n_tests"),
            mean_error(value_at("line", "month")).alias("mae_trend"),
            mean_error(col("last_amount")).alias("mae_naive"),
        )
    )


def apply_holt_smoothing(
    records: DataFrame, *by: str, level_gain: float = 0.3, trend_gain: float = 0.1
) -> DataFrame:
    """Holt's linear smoothing of each series, and its forecast for the next month.

    A series runs from its own first month to the latest month of all the records. Here a month
    without sales counts as 0.
    """
    series = (
        monthly_sales(records, *by)
        .groupBy(*by)
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            map_from_entries(collect_list(struct("month", AMOUNT))).alias("amounts"),
        )
    )
    series = materialize(series, "series")
    months = sequence("first_month", series.agg(F.max("last_month")).scalar())
    filled = series.withColumn("months", months).select(
        *by,
        transform("months", lambda m: zeroifnull(try_element_at("amounts", m))).alias(
            "y"
        ),
    )

    def state(level: Column, trend: Column) -> Column:
        return struct(level.alias("level"), trend.alias("trend"))

    def step(old: Column, amount: Column) -> Column:
        level = amount * level_gain + (old["level"] + old["trend"]) * (1 - level_gain)
        return state(
            level, (level - old["level"]) * trend_gain + old["trend"] * (1 - trend_gain)
        )

    later = F.slice("y", 2, size("y"))
    smoothed = filled.withColumn(
        "last", aggregate(later, state(get("y", 0), lit(0.0)), step)
    )
    level = col("last.level")
    trend = col("last.trend")
    return smoothed.select(
        *by,
        size("y").cast("bigint").alias("n_months"),
        zero_if_negligible(level).alias("final_level"),
        zero_if_negligible(trend).alias("final_trend"),
        zero_if_negligible(level + trend).alias("next_forecast"),
    )


def _trend_aggregates() -> list[Column]:
    return [
        count("*").alias("n_months"),
        F.max("month").alias("last_month"),
        fit_line("month", AMOUNT).alias("line"),
    ]


def _summarize_trends(lines: DataFrame, *by: str) -> DataFrame:
    return lines.select(
        *by,
        "n_months",
        zero_if_negligible(col("line.slope") * MONTHS_PER_YEAR).alias("slope"),
        zero_if_negligible(value_at("line", "last_month")).alias("last_fitted"),
    )
