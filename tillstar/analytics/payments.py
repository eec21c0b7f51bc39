"""Payment method mix and coupon performance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    min_by,
    struct,
    try_divide,
    zeroifnull,
)

from tillstar.functions.coupons import COUPON, normalize_coupon
from tillstar.functions.dates import DATE, month_label, month_number
from tillstar.functions.money import AMOUNT, as_double, exact_sum, money_sum
from tillstar.operators.history import History, with_history
from tillstar.schema import POSITION


def compute_payment_mix(transactions: DataFrame) -> DataFrame:
    """Compute each payment method's share of monthly transactions and sales.

    ``n_switched_in`` counts the rows where the customer's previous transaction used another method.
    """
    payments = transactions.select(
        POSITION, "customer_id", DATE, "payment_method", AMOUNT
    )
    # The struct distinguishes a previous row with a null method from no previous row.
    with_prev_method = with_history(
        payments.filter("customer_id is not null"),
        "customer_id",
        History(previous={"before": struct("payment_method")}),
    )
    anonymous = payments.filter("customer_id is null")
    has_switched = isnotnull("before") & ~equal_null(
        "before.payment_method", "payment_method"
    )
    method_totals = (
        with_prev_method.unionByName(anonymous, allowMissingColumns=True)
        .groupBy(month_number().alias("month"), "payment_method")
        .agg(
            count("*").alias("n_transactions"),
            exact_sum().alias("exact"),
            count_if(has_switched).alias("n_switched_in"),
        )
    )
    window = Window.partitionBy("month")
    month_amount = as_double(F.sum("exact").over(window))
    return method_totals.select(
        month_label("month").alias("month_label"),
        "payment_method",
        "n_transactions",
        as_double("exact").alias(AMOUNT),
        (col("n_transactions") / F.sum("n_transactions").over(window)).alias(
            "transaction_share"
        ),
        try_divide(as_double("exact"), month_amount).alias("amount_share"),
        "n_switched_in",
    )


def summarize_coupon_usage(transactions: DataFrame) -> DataFrame:
    """Summarize redemptions, customers, first purchases, sales and date range per coupon."""
    normalized = transactions.withColumn(COUPON, normalize_coupon())
    usage = normalized.groupBy(COUPON).agg(
        count("*").alias("n_transactions"),
        count_distinct("customer_id").alias("n_customers"),
        money_sum().alias(AMOUNT),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
    )
    first_purchases = (
        normalized.filter("customer_id is not null")
        .groupBy("customer_id")
        .agg(min_by(COUPON, struct(DATE, POSITION)).alias(COUPON))
        .groupBy(COUPON)
        .agg(count("*").alias("n_first_purchases"))
    )
    return usage.join(first_purchases, COUPON, "left").select(
        COUPON,
        "n_transactions",
        "n_customers",
        zeroifnull("n_first_purchases").alias("n_first_purchases"),
        AMOUNT,
        "first_date",
        "last_date",
    )
