"""Deduplicate corrected transactions and build each customer's city history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    isnull,
    lag,
    lead,
    max_by,
    row_number,
    when,
)

from tillstar.functions.dates import DATE
from tillstar.operators.hot_keys import build_hot_key_predicate
from tillstar.operators.latest import latest_per_key
from tillstar.schema import POSITION, TRANSACTION_COLUMNS

# Composite key shared by all versions of a transaction. See ``with_identity``.
IDENTITY_COLUMNS = ("transaction_id", "lone_row")


def with_identity(df: DataFrame, position_column: str) -> DataFrame:
    """Add ``lone_row``, a fallback key that keeps rows with a null transaction id distinct."""
    return df.withColumn(
        "lone_row", when(isnull("transaction_id"), col(position_column))
    )


def get_latest_feed_rows(feed: DataFrame) -> DataFrame:
    """Return the latest feed row for each transaction, including its ``IDENTITY_COLUMNS``."""
    return latest_per_key(with_identity(feed, "seq_no"), IDENTITY_COLUMNS, "seq_no")


def get_latest_versions(transactions: DataFrame) -> DataFrame:
    """Return the latest row for each transaction, with its row and distinct version counts.

    Non-skewed keys are shuffled once. Hot keys are pre-aggregated by version and then reduced,
    which takes two shuffles, but partial aggregation shrinks the data before each.
    """
    df = with_identity(transactions, POSITION)
    is_hot = build_hot_key_predicate(df, IDENTITY_COLUMNS)
    if is_hot is None:
        return _latest_by_window(df)
    return _latest_by_window(df.filter(~is_hot)).union(
        _latest_by_aggregation(df.filter(is_hot))
    )


def build_city_history(transactions: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension of the city each customer bought from.

    The last row of a day determines that day's city. ``valid_to`` is exclusive, and null for the
    current period. Pre-aggregation limits the window input to one row per customer per day.
    """
    daily_cities = (
        transactions.dropna(subset=["customer_id", DATE, "city"])
        .groupBy("customer_id", DATE)
        .agg(max_by("city", POSITION).alias("city"))
    )
    by_date = Window.partitionBy("customer_id").orderBy(DATE)
    all_days = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    city_changes = daily_cities.withColumns(
        {
            "days_left": count("*").over(all_days) - row_number().over(by_date) + 1,
            "stayed": col("city").eqNullSafe(lag("city").over(by_date)),
        }
    ).filter("not stayed")
    return city_changes.select(
        "customer_id",
        row_number().over(by_date).alias("version_no"),
        "city",
        col(DATE).alias("valid_from"),
        lead(DATE).over(by_date).alias("valid_to"),
        (col("days_left") - lead("days_left", default=0).over(by_date)).alias("n_days"),
    )


def _latest_by_window(df: DataFrame) -> DataFrame:
    by_transaction = Window.partitionBy(*IDENTITY_COLUMNS)
    aggregates = {
        "last": F.max(POSITION),
        "n_copies": count("*"),
        "n_versions": F.max("version"),
    }
    version = (
        dense_rank().over(by_transaction.orderBy(*TRANSACTION_COLUMNS)).cast("bigint")
    )
    return (
        df.withColumn("version", version)
        .withColumns(
            {name: expr.over(by_transaction) for name, expr in aggregates.items()}
        )
        .filter(col(POSITION) == col("last"))
        .select(POSITION, *TRANSACTION_COLUMNS, "n_copies", "n_versions")
    )


def _latest_by_aggregation(df: DataFrame) -> DataFrame:
    versions = df.groupBy("lone_row", *TRANSACTION_COLUMNS).agg(
        F.max(POSITION).alias(POSITION), count("*").alias("times_sent")
    )
    latest = latest_per_key(
        versions,
        IDENTITY_COLUMNS,
        POSITION,
        n_copies=F.sum("times_sent"),
        n_versions=count("*"),
    )
    return latest.select(POSITION, *TRANSACTION_COLUMNS, "n_copies", "n_versions")
