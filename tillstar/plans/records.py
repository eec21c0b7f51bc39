"""Full loads and upserts for the purchase records table used by the reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from tillstar.functions.coupons import COUPON, record_coupon
from tillstar.ingest.conform import REJECT_REASON, conform_records
from tillstar.operators.latest import latest_per_key
from tillstar.operators.lookup import semi_join, lookup
from tillstar.plans.staging import OnInvalid, enforce_invalid_policy, stage
from tillstar.runtime.scratch import job_scratch, materialize
from tillstar.schema import PARSED_COLUMNS, POSITION, TRANSACTION_COLUMNS
from tillstar.sources.destination import Destination, Table
from tillstar.sources.export import read_export, pin_file_splits

RECORDS = "purchase_records"
RELOAD_QUARANTINE = "quarantine_records"
UPSERT_QUARANTINE = "quarantine_upsert"
RECORD_COLUMNS = ("id", *TRANSACTION_COLUMNS)

# The table is partitioned into ranges of 2^28 ids. Ids follow load order, so the write needs no
# shuffle, and updates, which mostly affect recent sales, touch few partitions.
PART_BITS = 28

_KEY = ["transaction_id"]


def store_records(
    records: DataFrame, destination: str, part_bits: int = PART_BITS
) -> None:
    """Publish typed records as the purchase records table."""
    published = Destination(records.sparkSession, destination)
    table = published.write_parts(
        records.select(*RECORD_COLUMNS), RECORDS, _part_id(part_bits)
    )
    published.publish({RECORDS: table}, record_part_bits=part_bits)


def reload_records(
    spark: SparkSession,
    source: str,
    destination: str,
    on_invalid: OnInvalid = "fail",
    multi_line: bool = False,
) -> None:
    """Overwrite the table with an export's valid records, using each row's position as its id."""
    published = Destination(spark, destination)
    tables = import_records(source, published, on_invalid, multi_line)
    published.publish(tables, record_part_bits=PART_BITS)


def import_records(
    source: str, published: Destination, on_invalid: OnInvalid, multi_line: bool = False
) -> dict[str, Table]:
    """Stage and validate an export, and return the records and quarantine tables to publish."""
    with job_scratch(published.spark), pin_file_splits(published.spark):
        df = conform_records(read_export(published.spark, source, multi_line))
        staged = stage(
            df.withColumnRenamed(POSITION, "id"),
            published,
            RECORDS,
            _part_id(PART_BITS),
        )
    enforce_invalid_policy(on_invalid, published, staged.rejected)
    return {
        RECORDS: staged.accepted.select(*RECORD_COLUMNS),
        RELOAD_QUARANTINE: staged.rejected.select(
            "id", "file_name", REJECT_REASON, "line_text"
        ),
    }


def upsert_records(feed: DataFrame, destination: str) -> DataFrame:
    """Upsert the latest valid version of each feed transaction into the purchase records table.

    All matching records are updated and keep their ids. New transactions are inserted with an id
    of ``seq_no`` plus the current maximum id. Feed rows with a null id, numeric field or date
    are quarantined. Only the matched partitions and the last partition are rewritten.

    Return the published table with the ``action`` taken on each record.
    """
    published = Destination(feed.sparkSession, destination)
    table = published.table(RECORDS)
    part_id = _part_id(published.notes["record_part_bits"])
    valid_df, rejected_df = _split_feed(feed)
    last_part = sorted(table.parts, key=int)[-1:]

    with job_scratch(published.spark):
        incoming_df = materialize(latest_per_key(valid_df, _KEY, "seq_no"), "incoming")
        # Join only the keys against the full feed. Full records join only the small set of updates.
        keys_df = published.read(table).select(*_KEY, part_id.alias("part"))
        matched_keys = materialize(
            lookup(keys_df, incoming_df.select(*_KEY), _KEY, "semi").distinct(), "known"
        )
        updates_df = materialize(
            semi_join(matched_keys, incoming_df, _KEY), "corrections"
        )
        affected_parts = last_part + [
            str(label) for (label,) in matched_keys.select("part").distinct().collect()
        ]

        existing_df = _apply_updates(
            published.read(table.only(affected_parts)), updates_df
        )
        inserts_df = _build_inserts(
            incoming_df.join(matched_keys, _KEY, "anti"),
            published.read(table.only(last_part)),
        )
        rewritten = published.write_parts(
            existing_df.unionByName(inserts_df), RECORDS, part_id
        )

    unchanged = table.without(affected_parts)
    quarantine = published.write(rejected_df, UPSERT_QUARANTINE)
    published.publish(
        {RECORDS: unchanged.plus(rewritten), UPSERT_QUARANTINE: quarantine}
    )
    unchanged_df = published.read(unchanged).withColumn("action", lit("kept"))
    return unchanged_df.unionByName(published.read(rewritten))


def _part_id(part_bits: int) -> Column:
    return shiftright("id", part_bits)


def _split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid rows with their values in the ``new`` struct, and rejected rows with a reason."""
    null_checks = (when(isnull(name), f"{name}:missing") for name in PARSED_COLUMNS)
    validated_df = feed.withColumn(REJECT_REASON, coalesce(*null_checks))
    valid_df = validated_df.filter(isnull(REJECT_REASON)).withColumn(
        COUPON, record_coupon()
    )
    return (
        valid_df.select(*_KEY, "seq_no", struct(*TRANSACTION_COLUMNS).alias("new")),
        validated_df.filter(isnotnull(REJECT_REASON)).distinct(),
    )


def _apply_updates(records: DataFrame, updates_df: DataFrame) -> DataFrame:
    value_exprs = (
        f"if(new is null, {name}, new.{name}) as {name}" for name in TRANSACTION_COLUMNS
    )
    action_expr = "if(new is null, 'kept', 'updated') as action"
    return lookup(records, updates_df, _KEY).selectExpr("id", *value_exprs, action_expr)


def _build_inserts(unmatched_df: DataFrame, last_part_df: DataFrame) -> DataFrame:
    new_id = col("seq_no") + last_part_df.agg(zeroifnull(F.max("id"))).scalar()
    return unmatched_df.select(
        new_id.alias("id"), "new.*", lit("inserted").alias("action")
    )
