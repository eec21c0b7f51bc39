"""Incrementally append a feed to published tables.

A feed row's position is its ``seq_no`` plus the maximum position of the file the tables were built
from. Surrogate keys are first-seen positions, so the result equals a full rebuild over both inputs.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tillstar.errors import ConflictError
from tillstar.functions.dates import DATE
from tillstar.operators.lookup import anti_join
from tillstar.runtime.concurrent import run_concurrently
from tillstar.runtime.scratch import job_scratch, materialize
from tillstar.schema import POSITION, TRANSACTION_COLUMNS
from tillstar.sources.destination import Destination, Table
from tillstar.warehouse.dimensions import Dimension, build_dimension
from tillstar.warehouse.marts import Mart, with_dimension_keys


def last_position(transactions: DataFrame) -> int:
    """Return the maximum position in a file, including rejected rows, or 0 if it is empty."""
    return transactions.agg(F.max(POSITION)).first()[0] or 0


def assign_positions(feed: DataFrame, after: int) -> DataFrame:
    """Convert feed rows with a non-null date to transactions, offsetting positions by ``after``."""
    position = (col("seq_no") + after).alias(POSITION)
    return feed.filter(isnotnull(DATE)).select(position, *TRANSACTION_COLUMNS)


def merge_dimensions(
    transactions: DataFrame, destination: str, dimensions: Mapping[str, Dimension]
) -> None:
    """Insert new members into the named dimension tables. Existing keys never change."""
    target = Destination(transactions.sparkSession, destination)
    with job_scratch(target.spark):
        target.publish(extend_dimensions(transactions, target, dimensions))


def get_new_transactions(feed: DataFrame, target: Destination, mart: Mart) -> DataFrame:
    """Return dated feed rows not yet in the mart, positioned after its last rebuild's input."""
    incoming_df = assign_positions(feed, after=target.notes.get(mart.offset_note, 0))
    new_df = incoming_df.dropDuplicates([POSITION])
    if fact := target.tables.get(mart.fact_table):
        if fact.file_format != "parquet" or POSITION not in fact.columns:
            raise ConflictError(
                f"publish {mart.fact_table} as Parquet with keep_positions first"
            )
        min_position = incoming_df.agg(F.min(POSITION)).first()[0]
        # Parquet statistics let this filter skip everything that was loaded before the feed began.
        existing_df = (
            target.read(fact).select(POSITION).filter(col(POSITION) >= min_position)
        )
        new_df = new_df.join(existing_df, POSITION, "anti")
    return materialize(new_df, "arrivals")


def append_to_mart(feed: DataFrame, destination: str, mart: Mart) -> None:
    """Append the dated feed rows that are not yet in the mart's fact table."""
    target = Destination(feed.sparkSession, destination)
    if mart.fact_table not in target.tables:
        raise MissingInputError(f"{destination} has no {mart.fact_table} to append to")
    with job_scratch(target.spark):
        new_df = get_new_transactions(feed, target, mart)
        if not new_df.isEmpty():
            target.publish(extend_mart(new_df, target, mart))


def extend_dimensions(
    transactions: DataFrame, target: Destination, dimensions: Mapping[str, Dimension]
) -> dict[str, Table]:
    """Return the dimension tables with the transactions' new members appended, ready to publish."""

    def extend_dimension(name: str) -> Table:
        dimension = dimensions[name]
        members = build_dimension(transactions, dimension)
        if name in target.tables:
            members = anti_join(members, target.read(name), [dimension.member])
        return target.extended(name, members)

    return run_concurrently(target.spark, extend_dimension, dimensions)


def extend_mart(
    transactions: DataFrame, target: Destination, mart: Mart
) -> dict[str, Table]:
    """Return the mart's five tables with new transactions appended, ready to publish."""
    tables = extend_dimensions(transactions, target, mart.dimensions)
    dim_dfs = {
        dimension: target.read(tables[name])
        for name, dimension in mart.dimensions.items()
        if dimension.surrogate_key
    }
    fact_df = with_dimension_keys(transactions, dim_dfs).select(
        POSITION, *mart.fact_columns
    )
    staged_fact = target.write(fact_df, mart.fact_table)
    return tables | {mart.fact_table: target.extended(mart.fact_table, staged_fact)}
