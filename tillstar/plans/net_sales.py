"""Compute net sales per order by joining help desk refunds to the original sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    least,
    when,
    zeroifnull,
)

from tillstar.functions.dates import DATE
from tillstar.functions.money import (
    AMOUNT,
    as_double,
    exact_amount,
    exact_sum,
    is_finite,
)
from tillstar.ingest.conform import REJECT_REASON
from tillstar.operators.latest import latest_per_key
from tillstar.operators.lookup import lookup
from tillstar.runtime.concurrent import run_concurrently
from tillstar.runtime.scratch import job_scratch, materialize
from tillstar.schema import POSITION
from tillstar.sources.destination import Destination

NET_SALES = "net_sales"
REFUND_QUARANTINE = "quarantine_refunds"

_KEY = ["transaction_id"]
_ORDER = [*_KEY, DATE, "customer_id", "product_id"]


def publish_net_sales(
    transactions: DataFrame, refunds: DataFrame, destination: str
) -> None:
    """Overwrite the net sales table and the quarantine table of invalid or unmatched refunds.

    An order is the latest version of a transaction, provided it has a date and a positive amount.
    Total refunds are capped at that amount, and the remainder is reported as ``excess_amount``.
    """
    published = Destination(transactions.sparkSession, destination)
    with job_scratch(published.spark):
        orders = materialize(_get_valid_orders(transactions), "orders")
        validated_df = materialize(_validate_refunds(refunds, orders), "refunds")
        outputs = {
            NET_SALES: _compute_net_sales(
                orders, validated_df.filter(isnull(REJECT_REASON))
            ),
            REFUND_QUARANTINE: validated_df.filter(isnotnull(REJECT_REASON)),
        }
        tables = run_concurrently(
            published.spark, lambda name: published.write(outputs[name], name), outputs
        )
    published.publish(tables)
    for name, table in tables.items():
        published.put_in_place(name, table)


def _get_valid_orders(transactions: DataFrame) -> DataFrame:
    versions_df = transactions.dropna(subset=_KEY).select(POSITION, *_ORDER, AMOUNT)
    latest_df = latest_per_key(versions_df, _KEY, POSITION).drop(POSITION)
    return latest_df.filter(isnotnull(DATE) & is_finite() & (col(AMOUNT) > 0))


def _validate_refunds(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Drop duplicate refund rows and set ``reject_reason`` to the first failed check, if any."""
    joined_df = lookup(refunds.distinct(), orders.select(*_KEY, DATE), _KEY)
    refund_amount = col("refund_amount")
    refund_date = col("refund_date")
    reject_reason = (
        when(isnull("transaction_id"), "transaction_id:missing")
        .when(isnull(DATE), "transaction_id:no_order")
        .when(
            refund_amount.isNull() | ~is_finite(refund_amount), "refund_amount:missing"
        )
        .when(refund_amount <= 0, "refund_amount:not_positive")
        .when(refund_date.isNull(), "refund_date:missing")
        .when(refund_date < col(DATE), "refund_date:before_order")
    )
    return joined_df.select(*refunds.columns, reject_reason.alias(REJECT_REASON))


def _compute_net_sales(orders: DataFrame, valid_refunds: DataFrame) -> DataFrame:
    """Compute net sales per order, aggregating refunds before the join to avoid fan-out and skew."""
    refund_totals = valid_refunds.groupBy(*_KEY).agg(
        count("*").alias("n_refunds"),
        F.max("refund_date").alias("last_refund_date"),
        exact_sum("refund_amount").alias("paid"),
    )
    total_refund = zeroifnull("paid")
    capped_refund = least(total_refund, exact_amount())
    return orders.join(refund_totals, _KEY, "left").select(
        *_ORDER,
        col(AMOUNT).alias("gross_amount"),
        zeroifnull("n_refunds").alias("n_refunds"),
        "last_refund_date",
        as_double(capped_refund).alias("refunded_amount"),
        as_double(total_refund - capped_refund).alias("excess_amount"),
        coalesce(as_double(exact_amount() - capped_refund), AMOUNT).alias("net_amount"),
    )
