"""Queries that run the models on the shop's transactions in a data directory.

Predictions cover the most recent days, which are held out from training, and are returned
alongside the actual values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, zeroifnull

from tillstar.functions.coupons import used_coupon
from tillstar.functions.dates import DATE
from tillstar.functions.delivery import UNKNOWN, speed_category
from tillstar.functions.money import AMOUNT
from tillstar.models.amounts import (
    estimate_coupon_effects,
    filter_positive_sales,
    with_expected_amount,
)
from tillstar.models.coupon_use import with_coupon_probability
from tillstar.models.delivery_speed import with_expected_category
from tillstar.models.demand import daily_counts, forecast_demand
from tillstar.models.holdout import split_holdout
from tillstar.models.recommendations import recommend
from tillstar.models.repeat_purchase import predict_purchase_probabilities
from tillstar.models.segments import segment_customers
from tillstar.operators.lookup import join_null_safe
from tillstar.runtime.scratch import materialize
from tillstar.schema import POSITION
from tillstar.sources.tables import read_dated_transactions

HOLDOUT_DAYS = 90
FORECAST_DAYS = 28


def seasonal_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast transactions per city and day for the last four weeks."""
    daily_counts_df = materialize(
        daily_counts(read_dated_transactions(spark, data_dir)), "city-days"
    )
    train_df, holdout_df, holdout_start = split_holdout(daily_counts_df, FORECAST_DAYS)
    forecast_df = forecast_demand(train_df, holdout_start, FORECAST_DAYS)
    return join_null_safe(forecast_df, holdout_df, ["city", DATE], "left").select(
        "city",
        col(DATE).alias("sales_date"),
        zeroifnull("n_transactions").alias("actual_transactions"),
        "forecast_transactions",
    )


def amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted amount of each sale in the last 90 days."""
    train_df, holdout_df, _ = split_holdout(
        read_dated_transactions(spark, data_dir), HOLDOUT_DAYS
    )
    scored_df = with_expected_amount(train_df, filter_positive_sales(holdout_df))
    return scored_df.select(POSITION, AMOUNT, "predicted_amount")


def coupon_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coupon use and its predicted probability for each transaction in the last 90 days."""
    train_df, holdout_df, _ = split_holdout(
        read_dated_transactions(spark, data_dir), HOLDOUT_DAYS
    )
    scored_df = with_coupon_probability(train_df, holdout_df)
    return scored_df.select(
        POSITION, used_coupon().alias("used_coupon"), "coupon_probability"
    )


def delivery_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known and predicted speed category of each shipment in the last 90 days."""
    train_df, holdout_df, _ = split_holdout(
        read_dated_transactions(spark, data_dir), HOLDOUT_DAYS
    )
    labelled_df = holdout_df.withColumn("delivery_category", speed_category())
    scored_df = with_expected_category(
        train_df, labelled_df.filter(col("delivery_category") != UNKNOWN)
    )
    return scored_df.select(POSITION, "delivery_category", "predicted_category")


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each existing customer's repurchase outcome and probability for the last 90 days."""
    train_df, holdout_df, holdout_start = split_holdout(
        read_dated_transactions(spark, data_dir), HOLDOUT_DAYS
    )
    buyers_df = (
        holdout_df.select("customer_id").distinct().withColumn("bought", lit(True))
    )
    scored_df = predict_purchase_probabilities(train_df, holdout_start, HOLDOUT_DAYS)
    return scored_df.join(buyers_df, "customer_id", "left").select(
        "customer_id",
        "recency_days",
        isnotnull("bought").alias("bought_again"),
        "buy_probability",
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments by recency, frequency, spend and coupon use."""
    return segment_customers(read_dated_transactions(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, using only purchases before the 90-day holdout."""
    return recommend(
        split_holdout(read_dated_transactions(spark, data_dir), HOLDOUT_DAYS).earlier
    )


def coupon_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each coupon's sales uplift, controlling for customer, product and month."""
    return estimate_coupon_effects(read_dated_transactions(spark, data_dir))
