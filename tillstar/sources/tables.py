"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``.

Schemas are declared explicitly, so no data is read for schema inference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillstar.schema import POSITION, TRANSACTION_COLUMNS, TRANSACTION_FIELDS

TRANSACTIONS_SCHEMA = StructType(
    [StructField(POSITION, LongType()), *TRANSACTION_FIELDS]
)
RECORDS_SCHEMA = StructType([StructField("id", LongType()), *TRANSACTION_FIELDS])
FEED_SCHEMA = StructType(
    [
        StructField("seq_no", LongType()),
        StructField("entered_at", TimestampNTZType()),
        *TRANSACTION_FIELDS,
    ]
)
CELLS_SCHEMA = StructType(
    [
        StructField(POSITION, LongType()),
        *(StructField(name, StringType()) for name in TRANSACTION_COLUMNS),
    ]
)
LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_text", StringType()),
    ]
)
OFFERS_SCHEMA = StructType(
    [
        StructField("offer_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("coupon_code", StringType()),
        StructField("valid_from", DateType()),
        StructField("valid_to", DateType()),
        StructField("tier", StringType()),
        StructField("arm", StringType()),
    ]
)
REFUNDS_SCHEMA = StructType(
    [
        StructField("refund_id", LongType()),
        StructField("transaction_id", LongType()),
        StructField("refund_date", DateType()),
        StructField("refund_amount", DoubleType()),
        StructField("reason", StringType()),
    ]
)


def shop_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed transactions with their position in the source file. Any value may be null."""
    return spark.read.schema(TRANSACTIONS_SCHEMA).parquet(
        f"{data_dir}/shop_transactions.parquet"
    )


def read_dated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transactions with a non-null date, as required by the marts."""
    return shop_transactions(spark, data_dir).filter("transaction_date is not null")


def purchase_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the purchase records used by reports. IDs, numeric columns and dates are never null."""
    return spark.read.schema(RECORDS_SCHEMA).parquet(
        f"{data_dir}/purchase_records.parquet"
    )


def transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read new, late and corrected transactions. Rows with the same ``seq_no`` are duplicates."""
    return spark.read.schema(FEED_SCHEMA).parquet(
        f"{data_dir}/transaction_feed.parquet"
    )


def import_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read imported rows that have been split into string columns but not yet cast."""
    return spark.read.schema(CELLS_SCHEMA).parquet(f"{data_dir}/import_rows.parquet")


def coupon_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read coupon offers with their customer, code, validity period and arm (sent or holdout)."""
    return spark.read.schema(OFFERS_SCHEMA).parquet(f"{data_dir}/coupon_offers.parquet")


def sale_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read refunds with their transaction IDs. Rows with the same ``refund_id`` are duplicates."""
    return spark.read.schema(REFUNDS_SCHEMA).parquet(f"{data_dir}/sale_refunds.parquet")


def get_export_path(data_dir: str) -> str:
    """Return the path of the raw CSV export, for jobs that take a source path."""
    return f"{data_dir}/export_lines.parquet"
