"""Single-aggregation reports. Grouping keys are matched exactly, and nulls form their own group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    stack,
)

from tillstar.functions.coupons import COUPON
from tillstar.functions.dates import DATE
from tillstar.functions.delivery import stated_duration
from tillstar.functions.money import (
    AMOUNT,
    money_mean,
    money_sum,
    round_to_cents,
    rupiah,
)

# Coupon chart labels, Indonesian for "with a coupon" and "without a coupon".
WITH_COUPON = "Menggunakan Kupon"
WITHOUT_COUPON = "Tidak Menggunakan Kupon"


def add_purchase_labels(records: DataFrame) -> DataFrame:
    """Return each record with a display label such as ``Bandung - 2024-01-05 - Rp200.00``."""
    city_and_date = concat_ws(" - ", "city", col(DATE).cast("string"))
    label = concat(city_and_date, lit(" - "), rupiah())
    return records.select("id", "city", DATE, AMOUNT, label.alias("label"))


def city_totals(records: DataFrame) -> DataFrame:
    """Return total sales per city."""
    return records.groupBy("city").agg(money_sum().alias(AMOUNT))


def payment_means(records: DataFrame) -> DataFrame:
    """Return the average amount per payment method, rounded to two decimals."""
    return records.groupBy("payment_method").agg(
        round_to_cents(money_mean()).alias("avg_amount")
    )


def carrier_durations(records: DataFrame) -> DataFrame:
    """Return the average stated duration per carrier to two decimals, or null if none is stated."""
    avg_duration = round_to_cents(avg(stated_duration()))
    return records.groupBy("shipping_method").agg(avg_duration.alias("avg_duration"))


def delivery_counts(records: DataFrame) -> DataFrame:
    """Count records per raw ``delivery_time`` value."""
    return records.groupBy("delivery_time").agg(count("*").alias("n_transactions"))


def coupon_counts(records: DataFrame) -> DataFrame:
    """Count records with and without a coupon, always returning two rows.

    ``n_transactions`` treats both null and '' as no coupon. ``n_by_null_test`` checks only for
    null, which overstates coupon use because the record table stores a missing coupon as ''.
    """
    counts = records.agg(
        count("*").alias("n_all"),
        count_if(col(COUPON) != "").alias("n_with_code"),
        count(COUPON).alias("n_not_null"),
    )
    n_all, n_with_code, n_not_null = map(col, counts.columns)
    unpivot_expr = stack(
        lit(2),
        *(lit(WITH_COUPON), n_with_code, n_not_null),
        *(lit(WITHOUT_COUPON), n_all - n_with_code, n_all - n_not_null),
    )
    return counts.select(
        unpivot_expr.alias("label", "n_transactions", "n_by_null_test")
    )
