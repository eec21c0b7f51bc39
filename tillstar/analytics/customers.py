"""Customer analytics. Data may be skewed, as a guest account can hold a large share of all rows."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    first,
    lit,
    row_number,
    unix_date,
    when,
    zeroifnull,
)

from tillstar.functions.dates import DATE, month_label, month_number
from tillstar.functions.money import AMOUNT, as_double, exact_amount, exact_sum
from tillstar.operators.history import History, with_history
from tillstar.operators.ordering import with_running_totals
from tillstar.operators.quantiles import exact_quantiles
from tillstar.reports.trend import filter_valid_sales
from tillstar.runtime.scratch import materialize
from tillstar.schema import POSITION

SCORE_LEVELS = 5
RECENT_DAYS = 30

# A customer gets the first class whose threshold exceeds the cumulative revenue percentage of
# all higher-ranked customers.
REVENUE_CLASSES = (("A", 80), ("B", 95))
LAST_REVENUE_CLASS = "C"


def filter_customer_purchases(transactions: DataFrame) -> DataFrame:
    """Return the rows with a customer ID, a date and a finite amount."""
    return filter_valid_sales(transactions).filter("customer_id is not null")


def compute_rfm_scores(transactions: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is ``1 + floor(5 * p)``, where ``p`` is the fraction of customers that are strictly
    worse on that metric. This equals 1 plus the number of quintile cutoffs the customer exceeds,
    so no global ranking is needed.
    """
    customers = (
        filter_customer_purchases(transactions)
        .groupBy("customer_id")
        .agg(
            F.max(DATE).alias("last_date"),
            count("*").alias("n_transactions"),
            as_double(exact_sum()).alias(AMOUNT),
        )
    )
    customers = materialize(customers, "customers")
    metrics = {
        "r_score": unix_date("last_date"),
        "f_score": col("n_transactions"),
        "m_score": col(AMOUNT),
    }
    metrics_df = customers.select(
        *(value.alias(name) for name, value in metrics.items())
    )
    metrics_df = metrics_df.unpivot([], list(metrics), "score", "measure")
    probabilities = {
        f"cut_{k}": Fraction(k, SCORE_LEVELS) for k in range(1, SCORE_LEVELS)
    }
    quintiles = exact_quantiles(metrics_df, ["score"], col("measure"), probabilities)
    cutoffs = {name: values for name, _, *values in quintiles.collect()}

    def score(name: str) -> Column:
        exceeded = (
            (metrics[name] > cutoff).cast("int") for cutoff in cutoffs.get(name, ())
        )
        return sum(exceeded, lit(1)).alias(name)

    max_date = customers.agg(F.max("last_date")).scalar()
    recency = datediff(max_date, "last_date").alias("recency_days")
    return customers.select(
        "customer_id", recency, "n_transactions", AMOUNT, *map(score, metrics)
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for each cohort, defined by first-purchase month."""
    active_months = (
        transactions.dropna(subset=["customer_id", DATE])
        .groupBy("customer_id", month_number().alias("month"))
        .agg(exact_sum().alias(AMOUNT))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_months = active_months.groupBy("cohort", "month").agg(
        count("*").alias("n_customers"), as_double(F.sum(AMOUNT)).alias(AMOUNT)
    )
    cohort_size = first("n_customers").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return cohort_months.select(
        month_label("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        "n_customers",
        cohort_size.alias("cohort_size"),
        (col("n_customers") / cohort_size).alias("retention"),
        AMOUNT,
    )


def compute_sales_bridge(transactions: DataFrame) -> DataFrame:
    """Break down the month-over-month change in sales by customer activity.

    ``previous_amount`` and the five ``from_`` columns sum to ``total_amount``. The five components
    are new customers, reactivated customers, expansion, contraction and churn.
    """
    month = col("month")
    amount = col("amount")
    prev_amount = col("earlier")
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    spend = (
        filter_customer_purchases(transactions)
        .groupBy("customer_id", month_number().alias("month"))
        .agg(exact_sum().alias("amount"))
        .select(
            month,
            amount,
            first(amount).over(customer_window.rangeBetween(-1, -1)).alias("earlier"),
            (row_number().over(customer_window) == 1).alias("is_new"),
        )
    )
    components = {
        "from_new": when(col("is_new"), amount),
        "from_returned": when(~col("is_new") & prev_amount.isNull(), amount),
        "from_spending_more": when(amount > prev_amount, amount - prev_amount),
        "from_spending_less": when(amount < prev_amount, amount - prev_amount),
    }
    exprs = {**components, "amount": amount, "earlier": prev_amount}
    totals = spend.groupBy(month).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    totals = materialize(totals, "months")

    # A month with no sales still gets a row, with all of the previous month's sales as churn.
    prev_totals = totals.select((month + 1).alias("month"), amount.alias("previous"))
    prev_totals = prev_totals.filter(month <= totals.agg(F.max(month)).scalar())
    columns = {
        "previous_amount": col("previous"),
        **{name: col(name) for name in components},
        "from_absent": zeroifnull(prev_amount) - col("previous"),
        AMOUNT: amount,
    }
    return totals.join(prev_totals, "month", "full").select(
        month_label(month).alias("month_label"),
        *(as_double(zeroifnull(value)).alias(name) for name, value in columns.items()),
    )


def compute_running_spend(transactions: DataFrame) -> DataFrame:
    """Compute each purchase's number, days since the previous one, and running and 30-day spend."""
    purchases = filter_customer_purchases(transactions).select(
        POSITION, "customer_id", DATE, exact_amount().alias(AMOUNT)
    )
    history = History(
        running={"purchase_no": lit(1), "running_amount": col(AMOUNT)},
        previous={"previous_date": col(DATE)},
        trailing={"recent_amount": (col(AMOUNT), RECENT_DAYS)},
    )
    return with_history(purchases, "customer_id", history).select(
        POSITION,
        "customer_id",
        "purchase_no",
        datediff(DATE, "previous_date").alias("days_since_previous"),
        as_double("running_amount").alias("running_amount"),
        as_double("recent_amount").alias(f"amount_{RECENT_DAYS}d"),
    )


def rank_customers_by_revenue(transactions: DataFrame) -> DataFrame:
    """Rank customers with positive revenue, adding their cumulative share and ABC class."""
    revenues = filter_customer_purchases(transactions).groupBy("customer_id")
    revenues = revenues.agg(exact_sum().alias("revenue")).filter("revenue > 0")
    ranked = with_running_totals(
        revenues,
        [desc("revenue"), "customer_id"],
        {"revenue_rank": lit(1), "through": col("revenue")},
    )
    ranked = ranked.withColumn("overall", ranked.agg(F.sum("revenue")).scalar())
    prev_total = col("through") - col("revenue")
    class_exprs = (
        when(prev_total * 100 < col("overall") * pct, name)
        for name, pct in REVENUE_CLASSES
    )
    return ranked.select(
        "customer_id",
        as_double("revenue").alias(AMOUNT),
        "revenue_rank",
        (as_double("through") / as_double("overall")).alias("cumulative_share"),
        coalesce(*class_exprs, lit(LAST_REVENUE_CLASS)).alias("abc_class"),
    )
