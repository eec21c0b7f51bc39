"""Ingest CSV files as they arrive in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions import ColumnOrName
from tillstar.functions.dates import DATE
from tillstar.functions.money import AMOUNT, money_sum
from tillstar.ingest.conform import (
    BROKEN_RECORD_REASON,
    MART_RULE,
    REJECT_REASON,
    conform,
)
from tillstar.operators.lookup import lookup
from tillstar.plans.staging import stage
from tillstar.runtime.files import FileSystem
from tillstar.runtime.scratch import materialize
from tillstar.schema import TRANSACTION_COLUMNS
from tillstar.sources import export
from tillstar.sources.destination import Destination, Table
from tillstar.streaming.batches import build_landing_reader, publish_batches

INGESTED = "ingested_records"
QUARANTINE = "quarantine_ingest"


def start_export_ingest(
    spark: SparkSession,
    landing_dir: str,
    destination: str,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Cast and append the valid records of each file in ``landing_dir``, and quarantine the rest.

    Files must appear atomically, for example by being moved into the directory. If Spark would
    ignore a CSV file because of its name, the job fails at startup or on its next batch.
    """
    fs = FileSystem(spark, landing_dir)
    lines = export.read_file_lines(
        build_landing_reader(spark, max_files_per_batch), landing_dir
    )
    export.check_no_hidden_files(fs, landing_dir)
    file_name = export.relative_file_path(fs.depth(landing_dir))

    def ingest_batch(batch: DataFrame, published: Destination) -> dict[str, Table]:
        export.check_no_hidden_files(fs, landing_dir)
        # Input splits are fixed when the batch is planned, so line IDs are stable across passes.
        lines = export.with_line_ids(batch)
        headers = export.parse_file_headers(lines, export.build_block_index(lines))
        headers = materialize(headers.withColumn("file_name", file_name), "headers")
        raw_records = export.parse_records(
            lookup(lines, headers, ["file"]), "file_name", "line_text"
        )
        accepted, rejected = stage(conform(raw_records, MART_RULE), published, INGESTED)
        new_rows_by_table = {
            INGESTED: accepted.select("file_name", *TRANSACTION_COLUMNS),
            QUARANTINE: rejected.select("file_name", REJECT_REASON, "line_text"),
        }
        return {
            name: published.extended(name, df) for name, df in new_rows_by_table.items()
        }

    return publish_batches(lines, destination, "export_ingest", ingest_batch, every)


def summarize_ingested_files(
    published: Destination, group_by: ColumnOrName = "file_name"
) -> DataFrame:
    """Return record counts by validation outcome and the total accepted amount for each file.

    ``group_by`` may be a coarser key derived from ``file_name``, such as its directory.
    """
    empty_df = published.spark.createDataFrame(
        [], f"file_name string, {AMOUNT} double, {REJECT_REASON} string"
    )
    records = published.read_or_empty(
        INGESTED, empty_df.drop(REJECT_REASON)
    ).unionByName(
        published.read_or_empty(QUARANTINE, empty_df.drop(AMOUNT)),
        allowMissingColumns=True,
    )
    reason = col(REJECT_REASON)
    is_malformed = reason == BROKEN_RECORD_REASON
    has_bad_date = reason.startswith(f"{DATE}:")
    return records.groupBy(group_by).agg(
        count_if(reason.isNull()).alias("n_accepted"),
        count_if(is_malformed).alias("n_broken"),
        count_if(has_bad_date).alias("n_bad_date"),
        count_if(~is_malformed & ~has_bad_date).alias("n_bad_number"),
        money_sum().alias(AMOUNT),
    )
