"""Six sample transactions and helpers for building small test inputs. All values are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.schema import POSITION, TRANSACTION_COLUMNS
from tillstar.sources.tables import FEED_SCHEMA, TRANSACTIONS_SCHEMA

HEADER = ",".join(TRANSACTION_COLUMNS)
SAMPLE_CSV_LINES = [
    "101,1,2024-01-05,100.0,Cash on Delivery,Tiki,1 hari,GRATISONGKIR,Jakarta,12,1.0",
    "102,2,2024-01-05,200.0,DANA,Tiki,2-3 hari,SALE20,Bandung,3,1.0",
    "103,1,2024-02-10,150.0,DANA,JNE,4-5 hari,,Jakarta,5,1.5",
    "104,3,2024-02-29,350.0,OVO,JNE,1 minggu,,Yogyakarta,3,1.0",
    "105,2,2024-04-01,250.0,DANA,Tiki,2-3 hari,SALE20,Bandung,12,0.5",
    "106,4,2024-04-30,350.0,OVO,GoSend,same day,DISCOUNT10,Medan,7,2.0",
]

_DEFAULT_VALUES = (
    1,
    1,
    date(2024, 1, 5),
    100.0,
    "DANA",
    "JNE",
    "2 hari",
    None,
    "Bandung",
    1,
    1.0,
)


def make_transaction(**values) -> dict:
    """Build a transaction from the defaults, overridden by ``values``."""
    return dict(zip(TRANSACTION_COLUMNS, _DEFAULT_VALUES)) | values


def arrival(seq_no: int, **values) -> dict:
    """Build a feed record from the defaults, overridden by ``values``."""
    return make_transaction(seq_no=seq_no, entered_at=datetime(2024, 5, 1, 12)) | values


def make_csv_line(**values) -> str:
    return ",".join(
        "" if value is None else str(value)
        for value in make_transaction(**values).values()
    )


def write_export(path: Path, lines: Iterable[str], header: str = HEADER) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (header, *lines)), encoding="utf-8")
    return str(path)


def write_feed(path: Path, records: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(FEED_SCHEMA)), path)
    return str(path)


def create_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from ``rows``, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def transactions(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a transactions DataFrame with 1-based row positions."""
    numbered_rows = (
        row | {POSITION: position} for position, row in enumerate(rows, start=1)
    )
    return create_df(spark, numbered_rows, TRANSACTIONS_SCHEMA)


def feed(spark: SparkSession, *records: dict) -> DataFrame:
    return create_df(spark, records, FEED_SCHEMA)


def track_scanned_rows(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator counting rows read across all scans."""
    rows_scanned = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_scanned
