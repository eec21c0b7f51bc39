"""Run fault injection scenarios for the refresh job on real data, in a dedicated destination."""

from collections.abc import Callable
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit
from pyspark.sql.types import StringType, StructField, StructType

from tillstar.errors import InvalidRecordsError, JobError, MissingInputError
from tillstar.plans.refresh import Refresh, RefreshOptions, publish_marts, refresh_marts
from tillstar.runtime.scratch import materialize
from tillstar.sources.csv_tables import read_csv
from tillstar.sources.destination import Destination, get_full_load_folder
from tillstar.warehouse.marts import MARTS


class _InjectedFailure(JobError):
    """Raised deliberately to simulate a job failure."""


class _FailingFactRefresh(Refresh):
    """A refresh that writes its dimension tables but fails on its fact tables."""

    def _rows_of(self, name: str, *inputs) -> DataFrame:
        if name in self._facts:
            raise _InjectedFailure(f"stopped before writing {name}")
        return super()._rows_of(name, *inputs)


def refresh_with_restarts(
    spark: SparkSession, source: str, destination: str, options: RefreshOptions
) -> None:
    """Interrupt a refresh after the extract and again halfway through the load, then complete it.

    Like a scheduler retry, each restart begins at the first task and carries over only the run id.
    """
    first_attempt = Refresh(spark, destination, options)
    first_attempt.extract(source)

    second_attempt = Refresh(spark, destination, options, first_attempt.run_id)
    second_attempt.extract(source)
    second_attempt.transform()
    second_attempt.load(only=second_attempt.tables[: len(second_attempt.tables) // 2])

    refresh_marts(spark, source, destination, options, first_attempt.run_id)


def simulate_bad_inputs(
    transactions: DataFrame, source: str, destination: str
) -> DataFrame:
    """Publish the sales mart, then attempt three refreshes that should leave it unchanged.

    The scenarios are a missing extract that fails, a missing extract that is skipped, and a strict
    refresh from ``source``. Return each attempt's outcome and the published row counts after it.
    """
    spark = transactions.sparkSession
    strict_options = RefreshOptions(marts=("sales",), on_invalid="fail")

    def publish_from_transactions() -> bool:
        publish_marts(transactions, destination, strict_options)
        return True

    def refresh_without_extract(on_missing) -> bool:
        run = Refresh(spark, destination, strict_options)
        return run.transform(on_missing) and run.load()

    def refresh_from_export() -> bool:
        refresh_marts(spark, source, destination, strict_options)
        return True

    attempts = (
        publish_from_transactions,
        lambda: refresh_without_extract("fail"),
        lambda: refresh_without_extract("skip"),
        refresh_from_export,
    )
    reports = []
    for attempt_number, attempt in enumerate(attempts, start=1):
        outcome, n_invalid = _capture_outcome(attempt)
        metadata = {
            "attempt": attempt_number,
            "outcome": outcome,
            "n_invalid": n_invalid,
        }
        counts_df = materialize(
            _count_sales_rows(Destination(spark, destination)), "sizes"
        )
        reports.append(
            counts_df.withColumns(
                {name: lit(value) for name, value in metadata.items()}
            )
        )
    return reduce(DataFrame.unionByName, reports).select(
        "attempt", "outcome", col("n_invalid").cast("bigint"), "n_fact_rows", "n_cities"
    )


def simulate_interrupted_replacement(
    transactions: DataFrame, source: str, destination: str
) -> DataFrame:
    """Publish all marts as CSV, fail midway through a refresh from ``source``, then rerun it.

    Return the row count that a plain CSV reader sees in each fixed folder after each run.
    """
    spark = transactions.sparkSession
    options = RefreshOptions(file_format="csv", on_invalid="reject")

    def snapshot_row_counts(run_number: int) -> DataFrame:
        counts_df = _count_fixed_folder_rows(spark, destination)
        return materialize(counts_df.select(lit(run_number).alias("run"), "*"), "sizes")

    publish_marts(transactions, destination, options)
    initial_counts = snapshot_row_counts(1)
    with suppress(_InjectedFailure):
        failing_run = _FailingFactRefresh(spark, destination, options)
        failing_run.extract(source)
        failing_run.transform()
    counts_after_failure = snapshot_row_counts(2)
    refresh_marts(spark, source, destination, options)
    return initial_counts.union(counts_after_failure).union(snapshot_row_counts(3))


def _count_fixed_folder_rows(spark: SparkSession, destination: str) -> DataFrame:
    """Count the rows of all tables in one job, reading directly from their paths."""
    table_columns = {mart.fact_table: mart.fact_columns for mart in MARTS.values()}
    table_columns |= {
        name: d.columns
        for mart in MARTS.values()
        for name, d in mart.dimensions.items()
    }
    counts_df = spark.range(1).select(explode(lit(list(table_columns))), lit(0))
    for name, columns in table_columns.items():
        schema = StructType([StructField(column, StringType()) for column in columns])
        table_df = read_csv(spark, [get_full_load_folder(destination, name)], schema)
        counts_df = counts_df.union(table_df.select(lit(name), lit(1)))
    return (
        counts_df.toDF("table_name", "n")
        .groupBy("table_name")
        .agg(F.sum("n").alias("n_rows"))
    )


def _capture_outcome(attempt: Callable[[], bool]) -> tuple[str, int]:
    try:
        return ("published" if attempt() else "skipped"), 0
    except MissingInputError:
        return "failed", 0
    except InvalidRecordsError as error:
        return "failed", error.n_invalid


def _count_sales_rows(published: Destination) -> DataFrame:
    facts = published.read("fact_sales").select(lit(True).alias("is_fact"))
    cities = published.read("dim_city").select(lit(False).alias("is_fact"))
    return facts.unionByName(cities).agg(
        count_if("is_fact").alias("n_fact_rows"),
        count_if(~col("is_fact")).alias("n_cities"),
    )
