"""Entry points that run the analytics reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import (
    customers,
    estimates,
    payments,
    products,
    sales,
    shipping,
    trends,
)
from tillstar.analytics.monitoring import compute_feed_lateness, detect_volume_anomalies
from tillstar.analytics.redemptions import audit_redemptions
from tillstar.runtime.scratch import materialize
from tillstar.schema import POSITION
from tillstar.sources.tables import (
    coupon_offers,
    read_dated_transactions,
    purchase_records,
    shop_transactions,
    transaction_feed,
)


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up transactions, customers and sales by day, month and year, with a grand total."""
    return sales.build_calendar_rollup(read_dated_transactions(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of year, city, payment method and carrier."""
    return sales.cube(read_dated_transactions(spark, data_dir))


def city_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, payment and shipping metrics for each city and month."""
    return sales.build_city_scorecard(read_dated_transactions(spark, data_dir))


def city_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year sales growth for each city."""
    return sales.compute_city_growth(shop_transactions(spark, data_dir))


def daily_sales_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily sales and moving averages per payment method."""
    return sales.compute_daily_sales(shop_transactions(spark, data_dir))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's share of monthly transactions and sales."""
    return payments.compute_payment_mix(read_dated_transactions(spark, data_dir))


def coupon_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize redemptions, distinct customers, sales and new customers per coupon."""
    return payments.summarize_coupon_usage(read_dated_transactions(spark, data_dir))


def coupon_redemption_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each coupon redemption to its offer, or report why no offer applies."""
    return audit_redemptions(
        read_dated_transactions(spark, data_dir), coupon_offers(spark, data_dir)
    )


def carrier_speed_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipments per speed category and duration percentiles for each carrier and city."""
    return shipping.build_speed_matrix(read_dated_transactions(spark, data_dir))


def delivery_promise_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's published speed categories with its promised delivery times."""
    return shipping.audit_delivery_promises(read_dated_transactions(spark, data_dir))


def payment_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in each payment method's daily transaction volume."""
    return detect_volume_anomalies(
        read_dated_transactions(spark, data_dir), "payment_method"
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days between a sale and its entry in the feed."""
    return compute_feed_lateness(transaction_feed(spark, data_dir))


def top_products_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each city."""
    return products.get_top_products(shop_transactions(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transactions whose amount is an outlier for their product."""
    return products.find_amount_outliers(shop_transactions(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products bought by the same customers."""
    return products.compute_product_affinity(shop_transactions(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(shop_transactions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each cohort, defined by first-purchase month."""
    return customers.compute_cohort_retention(shop_transactions(spark, data_dir))


def monthly_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly sales changes to new, reactivated, retained and churned customers."""
    return customers.compute_sales_bridge(shop_transactions(spark, data_dir))


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purchase's number, days since the previous one and running customer spend."""
    return customers.compute_running_spend(shop_transactions(spark, data_dir))


def customer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue, with cumulative shares and ABC classes."""
    return customers.rank_customers_by_revenue(shop_transactions(spark, data_dir))


def product_city_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monthly sales trend for each product and city."""
    return trends.fit_trends(purchase_records(spark, data_dir), "product_id", "city")


def robust_city_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's monthly sales trend, downweighting outlier months."""
    return trends.fit_robust_trends(purchase_records(spark, data_dir), "city")


def city_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's sales by extrapolating its trend six months ahead."""
    return trends.forecast_trends(purchase_records(spark, data_dir), "city")


def sales_trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each city's one-step-ahead monthly trend forecast."""
    return trends.backtest_trends(purchase_records(spark, data_dir), "city")


def smoothed_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's smoothed monthly sales level and trend, and next month's forecast."""
    return trends.apply_holt_smoothing(purchase_records(spark, data_dir), "product_id")


def approx_customers_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per city and month, and per city overall."""
    return estimates.estimate_customers_by_city_month(
        shop_transactions(spark, data_dir)
    )


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 30-day and all-time active customers per day from materialized daily sketches."""
    daily_sketches = estimates.build_daily_customer_sketches(
        shop_transactions(spark, data_dir)
    )
    return estimates.estimate_active_customers(
        materialize(daily_sketches, "daily-customers")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per payment method."""
    return estimates.estimate_amount_percentiles(shop_transactions(spark, data_dir))


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts, such as guest checkout and resellers, by estimated row count."""
    return estimates.estimate_frequent_customers(shop_transactions(spark, data_dir))


def city_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 1% sample, stratified by city."""
    transactions = shop_transactions(spark, data_dir)
    return estimates.stratified_sample(
        transactions.select(POSITION, "city", "transaction_date", "total_amount"),
        "city",
    )
