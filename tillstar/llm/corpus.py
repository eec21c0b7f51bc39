"""What all corpus operators share: the view of a document, and short-lived scratch tables."""

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tillstar.llm.arrays import BATCH_BYTES, Batches
from tillstar.operators.lookup import broadcast_if_small
from tillstar.runtime.limits import BROADCAST_BYTES, fits_size_limit
from tillstar.runtime.scratch import job_scratch, materialize, new_scratch_path
from tillstar.runtime.session import changed_settings

# Once a step's rows are in the shared folder, nothing reads its shuffle files again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str) -> Column:
    """Null becomes empty, and a byte that is not UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and a valid ``text``."""
    doc_id = col("doc_id").cast("bigint")
    return docs.select(doc_id.alias("doc_id"), sanitize_text("text").alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """One whole row per non-null ``doc_id``: of several, the one whose text sorts last.

    Where ids are unique, which is usual, only the id column is read and shuffled to find that out.
    """
    named = docs.filter(col("doc_id").isNotNull())
    repeated = named.groupBy("doc_id").count().filter("count > 1")
    if repeated.isEmpty():
        return named
    repeated = materialize(repeated, "repeated-ids")
    rows = filter_by_id(named, repeated, "semi").select(struct("*").alias("row"))
    preference = struct("row.text", to_json("row"))
    chosen = rows.groupBy("row.doc_id").agg(max_by("row", preference).alias("row"))
    return filter_by_id(named, repeated, "anti").union(chosen.select("row.*"))


def filter_by_id(docs: DataFrame, stored: DataFrame, how: str) -> DataFrame:
    """The documents whose id a stored table has (``semi``) or lacks (``anti``), unchanged.

    Texts are shuffled only if the wanted ids, measured by themselves, are too many to broadcast.
    """
    ids = stored.select("doc_id")
    ids = broadcast_if_small(
        ids if fits_size_limit(ids, BROADCAST_BYTES) else materialize(ids, "ids")
    )
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


def map_batches(
    rows: DataFrame,
    work: Callable[..., Batches],
    schema: str | StructType,
    /,
    **arguments,
) -> DataFrame:
    """Run ``work`` over each partition's Arrow batches.

    Spark would send texts in batches of 64 MB, and holds several copies of each outside its heap. A
    session that sets no size of its own is therefore given a smaller one, and keeps it.
    """
    settings = rows.sparkSession.conf
    if settings.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        settings.set(_ARROW_BATCH_BYTES_KEY, 4 * BATCH_BYTES)
    return rows.mapInArrow(partial(work, **arguments), schema)


def stored_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a step from DataFrame to DataFrame run at once and leave only its result on disk.

    The result is a table in the shared folder. The step's own scratch tables and shuffle files are
    freed, so a chain of steps needs the disk of its largest step rather than that of all together.
    """

    @wraps(step)
    def run(rows: DataFrame, /, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark, step.__name__.strip("_"))
        with job_scratch(spark), changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
            result = step(rows, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run
