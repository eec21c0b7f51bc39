"""Sales by period and location. Window partitions hold at most one row per day or month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    day,
    first,
    floor,
    get,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    month,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from tillstar.functions.coupons import used_coupon
from tillstar.functions.dates import DATE, month_label, month_number
from tillstar.functions.delivery import SLOW, speed_category
from tillstar.functions.money import AMOUNT, as_double, exact_sum, is_finite
from tillstar.operators.calendar import fill_missing_days
from tillstar.reports.trend import MONTHS_PER_YEAR, filter_valid_sales
from tillstar.schema import POSITION

MOVING_AVERAGE_DAYS = (7, 28)


def build_calendar_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up transactions, distinct customers and sales by day, month, year and grand total.

    Distinct counts are not additive, so each customer is counted only on their first purchase
    date in a period. Those counts can be summed, which covers all four grains in a single pass.
    """
    visits = (
        transactions.dropna(subset=["customer_id"])
        .select("customer_id", DATE)
        .distinct()
    )
    prev_date = lag(DATE).over(Window.partitionBy("customer_id").orderBy(DATE))
    is_first_in = {
        "day": lit(True),
        "month": ~month_number("before").eqNullSafe(month_number()),
        "year": ~year("before").eqNullSafe(year(DATE)),
        "total": isnull("before"),
    }
    first_visits = (
        visits.withColumn("before", prev_date)
        .groupBy(DATE)
        .agg(
            *(
                count_if(flag).alias(f"new_in_{grain}")
                for grain, flag in is_first_in.items()
            )
        )
    )
    daily_sales = transactions.groupBy(DATE).agg(
        count("*").alias("n_transactions"), exact_sum().alias(AMOUNT)
    )
    daily_metrics = daily_sales.unionByName(
        first_visits, allowMissingColumns=True
    ).withColumns({"year": year(DATE), "month": month(DATE), "day": day(DATE)})
    period_totals = daily_metrics.rollup("year", "month", "day").agg(
        bit_count(grouping_id()).alias("level"),
        F.sum("n_transactions").alias("n_transactions"),
        array(*(F.sum(f"new_in_{grain}") for grain in is_first_in)).alias("customers"),
        as_double(F.sum(AMOUNT)).alias(AMOUNT),
    )
    return period_totals.filter("n_transactions > 0").select(
        get(lit(list(is_first_in)), "level").alias("grain"),
        "year",
        "month",
        "day",
        "n_transactions",
        zeroifnull(get("customers", "level")).alias("n_customers"),
        AMOUNT,
    )


def cube(transactions: DataFrame) -> DataFrame:
    """Aggregate sales for every grouping set of year, city, payment method and carrier.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1, in that order), which
    distinguishes subtotals from real nulls. Transactions are pre-aggregated to the finest grain,
    so only those aggregates are replicated across the 16 grouping sets.
    """
    dimensions = ["year", "city", "payment_method", "shipping_method"]
    pre_aggregated = (
        transactions.withColumn("year", year(DATE))
        .groupBy(*dimensions)
        .agg(
            count("*").alias("n_transactions"),
            exact_sum().alias(AMOUNT),
            count_if(is_finite()).alias("n_amounts"),
        )
    )
    total = as_double(F.sum(AMOUNT))
    cube_df = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("n_transactions").alias("n_transactions"),
        total.alias(AMOUNT),
        try_divide(total, F.sum("n_amounts")).alias("avg_amount"),
    )
    return cube_df.filter("n_transactions > 0").select(
        "rolled_up", *dimensions, "n_transactions", AMOUNT, "avg_amount"
    )


def build_city_scorecard(transactions: DataFrame) -> DataFrame:
    """Compute sales, payment and shipping metrics for each city and month.

    All metrics come from a single scan of the transactions. Joining the three fact tables instead
    would fan out on duplicate transaction IDs.
    """
    by_method = transactions.groupBy(
        "city", month_number().alias("month"), "payment_method"
    ).agg(
        count("*").alias("n"),
        exact_sum().alias(AMOUNT),
        count_if(used_coupon()).alias("n_with_coupon"),
        count_if(speed_category() == SLOW).alias("n_slow"),
        F.min(POSITION).alias(POSITION),
    )
    usage_sort_key = when(
        isnotnull("payment_method"), struct(-col("n"), "payment_method")
    )
    monthly_metrics = by_method.groupBy("city", "month").agg(
        F.min(POSITION).alias(POSITION),
        F.sum("n").alias("n_transactions"),
        as_double(F.sum(AMOUNT)).alias(AMOUNT),
        (F.sum("n_with_coupon") / F.sum("n")).alias("coupon_share"),
        min_by("payment_method", usage_sort_key).alias("top_payment_method"),
        (F.sum("n_slow") / F.sum("n")).alias("slow_share"),
    )
    return monthly_metrics.select(
        F.min(POSITION).over(Window.partitionBy("city")).alias("city_id"),
        month_label("month").alias("month_label"),
        "*",
    ).drop("month", POSITION)


def compute_city_growth(transactions: DataFrame) -> DataFrame:
    """Compute each city's month-over-month and year-over-year growth, and year-to-date sales.

    Growth is null if the comparison month has no sales; there is no fallback to another month.
    """
    monthly_sales = (
        filter_valid_sales(transactions)
        .groupBy("city", month_number().alias("month"))
        .agg(exact_sum().alias("exact"))
    )
    city_window = Window.partitionBy("city").orderBy("month")
    ytd_window = Window.partitionBy(
        "city", floor(col("month") / MONTHS_PER_YEAR)
    ).orderBy("month")

    def compute_growth(lag_months: int) -> Column:
        base = first("exact").over(city_window.rangeBetween(-lag_months, -lag_months))
        return try_divide(as_double(col("exact") - base), as_double(F.abs(base)))

    return monthly_sales.select(
        "city",
        month_label("month").alias("month_label"),
        as_double("exact").alias(AMOUNT),
        compute_growth(1).alias("month_growth"),
        compute_growth(MONTHS_PER_YEAR).alias("year_growth"),
        as_double(F.sum("exact").over(ytd_window)).alias("ytd_amount"),
    )


def compute_daily_sales(transactions: DataFrame) -> DataFrame:
    """Compute gap-filled daily sales per payment method, with 7-day and 28-day moving averages."""
    grouped = filter_valid_sales(transactions).groupBy("payment_method", DATE)
    daily = fill_missing_days(
        grouped.agg(exact_sum().alias("exact")), "payment_method", "exact"
    )

    def moving_average(n_days: int) -> Column:
        window = (
            Window.partitionBy("payment_method")
            .orderBy(DATE)
            .rowsBetween(1 - n_days, 0)
        )
        return as_double(F.sum("exact").over(window)) / count("*").over(window)

    return daily.select(
        "payment_method",
        col(DATE).alias("sales_date"),
        as_double("exact").alias(AMOUNT),
        *(
            moving_average(n_days).alias(f"avg_{n_days}d")
            for n_days in MOVING_AVERAGE_DAYS
        ),
    )
