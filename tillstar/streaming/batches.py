"""Apply each micro-batch of a stream to a destination exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillstar.errors import ConflictError
from tillstar.plans.maintenance import compact_by_tier
from tillstar.runtime.scratch import job_scratch
from tillstar.sources.destination import Destination, Table
from tillstar.sources.tables import FEED_SCHEMA
from tillstar.streaming.seen import as_ranges, deduplicate_batch

ApplyBatch = Callable[[DataFrame, Destination], Mapping[str, Table]]


def build_landing_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader for a landing directory that picks up files of any age."""
    # By default Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def read_feed(
    spark: SparkSession, landing_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed as a stream from the Parquet files in ``landing_dir``."""
    return (
        build_landing_reader(spark, max_files_per_batch)
        .schema(FEED_SCHEMA)
        .parquet(landing_dir)
    )


def publish_deduplicated_batches(
    feed: DataFrame,
    destination: str,
    job: str,
    apply_batch: ApplyBatch,
    every: str | None,
) -> StreamingQuery:
    """Like ``publish_batches``, but deduplicate on ``seq_no`` within and across batches.

    Seen sequence numbers are published with the tables, so the query itself is stateless.
    """
    seen_table = f"seen_{job}"

    def apply_new_rows(batch: DataFrame, published: Destination) -> dict[str, Table]:
        new_rows, seen_ranges = deduplicate_batch(
            batch, published.read_or_empty(seen_table, as_ranges(batch))
        )
        return {
            **apply_batch(new_rows, published),
            seen_table: published.write(seen_ranges, seen_table),
        }

    return publish_batches(feed, destination, job, apply_new_rows, every)


def publish_batches(
    stream: DataFrame,
    destination: str,
    job: str,
    apply_batch: ApplyBatch,
    every: str | None,
) -> StreamingQuery:
    """Start a query that publishes the tables returned by ``apply_batch`` for each micro-batch.

    The tables and the batch ID are committed in one release, which makes replays idempotent:
    after a failure, a batch has either had no effect or is detected and skipped. ``every`` is a
    trigger interval, such as ``1 minute``, that keeps the query polling for input.
    """
    spark = stream.sparkSession
    published = Destination(spark, destination)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_query_id, last_batch_id = published.catch_up().notes.get(
            job, (query_id, -1)
        )
        if last_query_id != query_id:
            raise ConflictError(
                f"{job} has lost the saved progress that fed {destination}"
            )
        if batch_id <= last_batch_id:
            return
        with job_scratch(spark):
            tables = apply_batch(batch, published)
        tables = {
            name: compact_by_tier(published, name, table)
            for name, table in tables.items()
        }
        published.publish(tables, **{job: (query_id, batch_id)})

    writer = stream.writeStream.foreachBatch(publish_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{destination}/_progress/{job}")
