"""Upsert late-arriving and corrected rows into a fact table partitioned by month."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    month,
    spark_partition_id,
    year,
    zeroifnull,
)

from tillstar.functions.dates import DATE, month_label, month_number
from tillstar.functions.money import money_sum
from tillstar.operators.lookup import lookup
from tillstar.runtime.limits import BROADCAST_BYTES, fits_size_limit
from tillstar.runtime.scratch import job_scratch, materialize
from tillstar.schema import TRANSACTION_COLUMNS
from tillstar.sources.destination import Destination, Table
from tillstar.warehouse.versions import (
    IDENTITY_COLUMNS,
    get_latest_feed_rows,
    with_identity,
)

MONTHLY_FACT = "fact_by_month"
RESTATEMENT = "last_restatement"
SALTS_PER_MONTH = 16

# Store seq_no so that a feed row without a transaction id can be matched if it is redelivered.
_STORED_COLUMNS = (*TRANSACTION_COLUMNS, "seq_no")


def store_by_month(transactions: DataFrame, destination: str) -> None:
    """Publish the transactions that have a non-null date, partitioned by calendar month."""
    target = Destination(transactions.sparkSession, destination)
    rows = transactions.filter(isnotnull(DATE)).withColumn(
        "seq_no", lit(None).cast("bigint")
    )
    target.publish({MONTHLY_FACT: _write_months(_repartition_by_month(rows), target)})


def restate_months(feed: DataFrame, destination: str) -> DataFrame:
    """Upsert each feed transaction's latest dated version, replacing its stored rows in any month.

    Only months with removed or added rows are rewritten. Return their row counts and amounts
    before and after the restatement.
    """
    target = Destination(feed.sparkSession, destination)
    before = target.table(MONTHLY_FACT)
    dated_feed = feed.filter(isnotnull(DATE)).select(*_STORED_COLUMNS)

    def read_with_keys(table: Table) -> DataFrame:
        return with_identity(target.read(table), "seq_no")

    with job_scratch(target.spark):
        incoming = materialize(get_latest_feed_rows(dated_feed), "incoming")
        # Join only the keys against the full feed. Full rows join just the small set of corrections.
        removed = lookup(
            read_with_keys(before),
            incoming.select(*IDENTITY_COLUMNS),
            IDENTITY_COLUMNS,
            "semi",
        )
        removed = materialize(
            removed.groupBy(*IDENTITY_COLUMNS, DATE).count(), "removed"
        )
        corrected_keys = materialize(
            removed.select(*IDENTITY_COLUMNS).distinct(), "corrected"
        )
        change_counts = target.write(_count_changes(removed, incoming), RESTATEMENT)
        month_labels = (row.month_label for row in target.read(change_counts).collect())
        months = [label.replace("-", "").lstrip("0") for label in month_labels]
        unchanged = lookup(
            read_with_keys(before.only(months)),
            corrected_keys,
            IDENTITY_COLUMNS,
            "anti",
        ).drop("lone_row")
        # A broadcast join preserves the input's partitioning by month, so it needs no repartition.
        unchanged = (
            unchanged
            if fits_size_limit(corrected_keys, BROADCAST_BYTES)
            else _repartition_by_month(unchanged)
        )
        rewritten = _write_months(
            unchanged.unionByName(_repartition_by_month(incoming)), target
        )
    after = before.without(months).plus(rewritten)
    target.publish({MONTHLY_FACT: after, RESTATEMENT: change_counts})

    summaries = [
        _month_totals(target.read(before.only(months)), "before"),
        target.read(change_counts),
        _month_totals(target.read(after.only(months)), "after"),
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    measures = (
        "n_before",
        "n_removed",
        "n_added",
        "n_after",
        "amount_before",
        "amount_after",
    )
    return unioned.groupBy("month_label").agg(
        *(zeroifnull(F.max(name)).alias(name) for name in measures)
    )


def _repartition_by_month(rows: DataFrame) -> DataFrame:
    """Rebalance by salted month, so small months write few files and large ones span many tasks."""
    salt = spark_partition_id() % SALTS_PER_MONTH
    salted = rows.select(
        *_STORED_COLUMNS, month_number().alias("month"), salt.alias("salt")
    )
    return salted.hint("rebalance", "month", "salt").drop("month", "salt")


def _write_months(rows: DataFrame, target: Destination) -> Table:
    """Write one partition per month, labelled yyyyMM."""
    return target.write_parts(rows, MONTHLY_FACT, year(DATE) * 100 + month(DATE))


def _count_changes(removed: DataFrame, added: DataFrame) -> DataFrame:
    changes = removed.select(
        DATE, col("count").alias("leaving"), lit(0).alias("arriving")
    )
    changes = changes.union(added.select(DATE, lit(0), lit(1)))
    return _aggregate_by_month(
        changes, n_removed=F.sum("leaving"), n_added=F.sum("arriving")
    )


def _month_totals(rows: DataFrame, suffix: str) -> DataFrame:
    return _aggregate_by_month(
        rows, **{f"n_{suffix}": count("*"), f"amount_{suffix}": money_sum()}
    )


def _aggregate_by_month(rows: DataFrame, **aggregates: Column) -> DataFrame:
    by_month = rows.groupBy(month_number().alias("month"))
    by_month = by_month.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return by_month.select(month_label("month").alias("month_label"), *aggregates)
