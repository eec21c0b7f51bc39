"""Stage conformed records as accepted and rejected tables in a single pass over the input."""

from typing import Literal, NamedTuple, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from tillstar.errors import InvalidRecordsError
from tillstar.ingest.conform import REJECT_REASON
from tillstar.sources.destination import Destination, Table

OnInvalid = Literal["fail", "reject"]

# Spark sorts each task's rows by partition value on write, and integers sort fastest.
_REJECTED = -1


class StagedTables(NamedTuple):
    """Two tables with the same schema. Only rejected rows keep their ``line_text``."""

    accepted: Table
    rejected: Table


def stage(
    conformed_df: DataFrame,
    destination: Destination,
    name: str,
    partition: Column | None = None,
) -> StagedTables:
    """Write rows without publishing, partitioning accepted rows by a non-negative ``partition``."""
    is_rejected = isnotnull(REJECT_REASON)
    df = conformed_df.drop("is_broken")
    if "line_text" in df.columns:
        df = df.withColumn("line_text", when(is_rejected, col("line_text")))
    partition_col = when(is_rejected, _REJECTED).otherwise(
        0 if partition is None else partition
    )
    staged = destination.write_parts(df, name, partition_col)
    return StagedTables(staged.without([str(_REJECTED)]), staged.only([str(_REJECTED)]))


def enforce_invalid_policy(
    on_invalid: OnInvalid, destination: Destination, rejected: Table
) -> None:
    """In ``fail`` mode, raise an error with counts per reject reason if any rows were rejected."""
    if on_invalid not in get_args(OnInvalid):
        raise ValueError(
            f"on_invalid must be one of {get_args(OnInvalid)}, not {on_invalid!r}"
        )
    if on_invalid == "fail" and rejected.parts:
        reason_counts = (
            destination.read(rejected).groupBy(REJECT_REASON).count().collect()
        )
        raise InvalidRecordsError(dict(reason_counts), destination.folders(rejected)[0])
