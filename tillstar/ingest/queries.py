"""Queries for inspecting the raw input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import lenient_date, plain_date
from tillstar.functions.delivery import speed_category, stated_duration
from tillstar.ingest.conform import conform_records, nullify_missing_tokens
from tillstar.ingest.profile import profile_columns
from tillstar.operators.ordering import with_row_number
from tillstar.schema import POSITION
from tillstar.sources import tables
from tillstar.sources.export import read_export

PREVIEW_ROWS = 5


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export into one DataFrame of raw strings, numbering records across files."""
    return read_export(spark, tables.get_export_path(data_dir)).drop("line_text")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw date with both the strict (record import) and lenient (mart) parsers."""
    return tables.import_rows(spark, data_dir).select(
        POSITION,
        plain_date().alias("strict_date"),
        lenient_date().alias("lenient_date"),
    )


def records_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw rows to the record schema and tag invalid rows with a reject reason."""
    return conform_records(nullify_missing_tokens(tables.import_rows(spark, data_dir)))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of a raw file against the record schema."""
    return profile_columns(tables.import_rows(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five transactions in file order."""
    return (
        tables.shop_transactions(spark, data_dir).orderBy(POSITION).limit(PREVIEW_ROWS)
    )


def record_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive 1-based row numbers in load order, since record IDs can have gaps."""
    records = tables.purchase_records(spark, data_dir).select("id", "transaction_id")
    return with_row_number(records, ["id"], POSITION)


def delivery_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the speed category and stated duration from each transaction's delivery text."""
    return tables.shop_transactions(spark, data_dir).select(
        POSITION,
        speed_category().alias("delivery_category"),
        stated_duration().alias("duration"),
    )
