"""Top-selling products, product affinity and per-product amount outliers."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    row_number,
    when,
)

from tillstar.functions.money import AMOUNT, is_finite, money_sum
from tillstar.operators.cooccurrence import count_cooccurrences
from tillstar.operators.lookup import lookup
from tillstar.operators.quantiles import exact_quantiles
from tillstar.reports.trend import filter_valid_sales
from tillstar.runtime.scratch import materialize
from tillstar.schema import POSITION


def get_top_products(transactions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each city's ``top_n`` products by sales, breaking ties by lowest product ID."""
    totals = (
        filter_valid_sales(transactions)
        .filter("product_id is not null")
        .groupBy("city", "product_id")
        .agg(money_sum().alias(AMOUNT), count("*").alias("n_transactions"))
    )
    rank_window = Window.partitionBy("city").orderBy(desc(AMOUNT), "product_id")
    return (
        totals.withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top_n)
        .select("city", "sales_rank", "product_id", AMOUNT, "n_transactions")
    )


def find_amount_outliers(
    transactions: DataFrame, min_rows: int = 20, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find amounts more than ``iqr_multiplier`` IQRs below their product's Q1 or above its Q3.

    Products with fewer than ``min_rows`` finite amounts are skipped.
    """
    sales = transactions.filter(isnotnull("product_id") & is_finite())
    sales = sales.select(POSITION, "transaction_id", "product_id", AMOUNT)
    amount = col(AMOUNT)
    q1 = col("q1")
    q3 = col("q3")
    quartiles = exact_quantiles(
        sales, ["product_id"], amount, {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    eligible_products = quartiles.filter(col("n_values") >= min_rows).drop("n_values")
    margin = (q3 - q1) * iqr_multiplier
    side = when(amount > q3 + margin, "high").when(amount < q1 - margin, "low")
    flagged = lookup(sales, eligible_products, ["product_id"], "inner").withColumn(
        "side", side
    )
    return flagged.filter("side is not null")


def compute_product_affinity(
    transactions: DataFrame, min_customers: int = 5
) -> DataFrame:
    """Compute exact counts and lift for product pairs sharing at least ``min_customers`` buyers."""
    purchases = transactions.select("customer_id", "product_id").dropna()
    counts = count_cooccurrences(
        purchases, "customer_id", "product_id", at_least=min_customers
    )
    counts = materialize(counts, "pairs")
    pairs = counts.filter("item_a < item_b").toDF("product_a", "product_b", "n_both")
    buyer_counts = counts.filter("item_a = item_b").drop("item_b")
    n_customers = purchases.agg(count_distinct("customer_id")).scalar()
    lift = expr("double(n_both)") * n_customers / expr("double(n_a) * n_b")
    return (
        pairs.join(buyer_counts.toDF("product_a", "n_a"), "product_a")
        .join(buyer_counts.toDF("product_b", "n_b"), "product_b")
        .select("product_a", "product_b", "n_both", "n_a", "n_b", lift.alias("lift"))
    )
