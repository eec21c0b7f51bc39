"""Read a shop's raw CSV export into numbered records of string fields.

Each file has its own header, and columns are resolved by name. Blank lines are skipped and each
remaining line after the header is one record. A record is malformed (``is_broken``), with all its
fields null, if it has more fields than its header or if either has invalid quoting. Row ordinals
start at 1 and follow file name and then line order, regardless of how the files are split for
reading; surrogate keys are derived from them.
"""

import re
from contextlib import AbstractContextManager
from itertools import count, islice

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nth_value,
    raise_error,
    regexp_replace,
    replace,
    row_number,
    shiftright,
    transform,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillstar.errors import HiddenFilesError, MissingInputError
from tillstar.functions.cells import null_if_missing
from tillstar.functions.csv_lines import (
    has_cell,
    has_content,
    parse_header,
    join_cells,
    split_cells,
    unquote,
)
from tillstar.functions.dates import DATE
from tillstar.operators.lookup import broadcast_if_small
from tillstar.operators.ordering import with_running_totals
from tillstar.runtime.files import FileSystem
from tillstar.runtime.limits import BROADCAST_BYTES, SINGLE_TASK_BYTES, fits_size_limit
from tillstar.runtime.scratch import materialize
from tillstar.runtime.session import changed_settings
from tillstar.schema import POSITION, TRANSACTION_COLUMNS
from tillstar.sources.tables import LINES_SCHEMA

# Lines of a table are numbered in blocks of at most 2^12 to spread large files across many tasks.
BLOCK_BITS = 12

_BLOCK_KEYS = ["file", "block"]
_CSV_FILE_PATTERN = re.compile(
    r"\.csv(\.(gz|bz2|deflate|lz4|snappy|zst))?$", re.IGNORECASE
)
_MULTI_LINE_OPTIONS = {
    "multiLine": True,
    "escape": '"',
    "unescapedQuoteHandling": "RAISE_ERROR",
    "recursiveFileLookup": True,
}


def read_export(
    spark: SparkSession, source: str, multi_line: bool = False
) -> DataFrame:
    """Read records from a CSV file, a folder of CSV files, or a ``.parquet`` table of their lines.

    Columns: ``row_ordinal``, ``file_name``, ``line_text``, ``is_broken`` and the eleven fields.

    With ``multi_line``, quoted fields in a file may contain line breaks. Each file is then read by
    one task, and text after a closing quote fails the job because the record boundary is ambiguous.
    """
    fs = FileSystem(spark, source)
    if not fs.exists(source):
        raise MissingInputError(f"there is no export at {source}")
    if source.rstrip("/").endswith(".parquet"):
        if multi_line:
            raise ValueError(
                "records can span lines only in CSV files, not in a table of lines"
            )
        return records_from_lines(spark.read.schema(LINES_SCHEMA).parquet(source))

    check_no_hidden_files(fs, source)
    folder_depth = fs.depth(source) - (0 if fs.is_folder(source) else 1)
    if multi_line:
        lines = _read_multi_line_records(spark, source)
    else:
        lines = with_line_ids(read_file_lines(spark.read, source))
    # Line ids are consecutive within a split, so lines can be numbered without a shuffle.
    return _parse_and_number_records(
        lines, relative_file_path(folder_depth), col("line_id") - col("first_id")
    )


def pin_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Keep file splits identical across scans in the context, even if executor counts change."""
    config_key = "spark.sql.files.minPartitionNum"
    n_splits = spark.conf.get(config_key, None) or str(
        spark.sparkContext.defaultParallelism
    )
    return changed_settings(spark, {config_key: n_splits})


def check_no_hidden_files(fs: FileSystem, source: str) -> None:
    """Raise an error if Spark would skip a CSV file as hidden."""
    if fs.is_folder(source):
        hidden = list(
            islice(filter(_CSV_FILE_PATTERN.search, fs.hidden_files(source)), 10)
        )
    else:
        hidden = [source] if source.rpartition("/")[2].startswith(("_", ".")) else []
    if hidden:
        raise HiddenFilesError(
            f"names that open with _ or . cannot be read: {', '.join(hidden)}"
        )


def records_from_lines(lines: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Parse records from an unordered table of ``file_name``, ``line_id`` and ``line_text``."""
    lines = lines.filter(has_content("line_text")).select(
        col("file_name").alias("file"),
        shiftright("line_id", block_bits).alias("block"),
        "line_id",
        "line_text",
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line_id")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    # A duplicate of the header's line id would leave a gap in the ordinals, so it fails the job.
    duplicate_header = (
        nth_value("line_id", 2).over(running_window).eqNullSafe(col("header_id"))
    )
    index = when(~duplicate_header, row_number().over(running_window) - 1)
    return _parse_and_number_records(lines, col("file"), index)


def read_file_lines(
    reader: DataFrameReader | DataStreamReader, source: str
) -> DataFrame:
    """Read non-blank lines along with their file URI and split offset.

    Only LF terminates a line. CR is treated as data unless it immediately precedes an LF.
    """
    raw_df = reader.options(recursiveFileLookup=True, lineSep="\n").text(source)
    line = col("value")
    line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return raw_df.select(*_file_split_columns(), line.alias("line_text")).filter(
        has_content("line_text")
    )


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add line ids that are consecutive within each split. Apply before any shuffle."""
    return lines.withColumn("line_id", monotonically_increasing_id())


def relative_file_path(folder_depth: int) -> Column:
    """Convert a file URI to a path relative to its ancestor folder at depth ``folder_depth``."""
    prefix_pattern = rf"\A[^/]*(?://[^/]*)?+(?:/[^/]+){{{folder_depth}}}/"
    encoded_path = regexp_replace("file", prefix_pattern, "")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def build_block_index(lines: DataFrame) -> DataFrame:
    """Materialize an index with the ``n_lines`` and ``first_id`` of each file block.

    ``line_text`` is the block's first line if it contains the date column name, as the header of
    any file with a valid record does, and is empty otherwise. Few lines match, so grouping by them
    is cheap, whereas aggregating the text of all lines would force a sort-based aggregation.
    """
    header_text = when(has_cell("line_text", DATE), col("line_text")).otherwise("")
    partial_stats = lines.groupBy(*_BLOCK_KEYS, header_text.alias("line_text")).agg(
        F.count("*").alias("n_lines"), F.min("line_id").alias("line_id")
    )
    blocks = partial_stats.groupBy(*_BLOCK_KEYS).agg(
        F.sum("n_lines").alias("n_lines"),
        F.min("line_id").alias("first_id"),
        min_by("line_text", "line_id").alias("line_text"),
    )
    return materialize(blocks, "blocks")


def parse_file_headers(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each file's header line id, header field count and column indices.

    Header text missing from the block index is looked up in ``lines``. If none is missing,
    adaptive query execution eliminates that scan.
    """
    headers = _find_header_ids(blocks)
    join_keys = ["file", "header_id"]
    missing = broadcast_if_small(headers.filter("line_text = ''"))
    fetched = lines.withColumnRenamed("line_id", "header_id").join(
        missing, join_keys, "semi"
    )
    header_lines = headers.filter("line_text != ''").union(
        fetched.select(*headers.columns)
    )
    column_indices = transform(
        lit(list(TRANSACTION_COLUMNS)), lambda name: array_position("names", name) - 1
    )
    return header_lines.withColumn("names", parse_header("line_text")).select(
        "file",
        "header_id",
        array_size("names").alias("header_width"),
        column_indices.cast("array<int>").alias("places"),
    )


def parse_records(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse lines joined to ``parse_file_headers`` output into ``is_broken`` and eleven fields."""
    # One expression per column is twice as fast as transform(), which does not support codegen.
    exprs = (
        f"get(cells, places[{i}]) as {name}"
        for i, name in enumerate(TRANSACTION_COLUMNS)
    )
    return (
        lines.filter("line_id is distinct from header_id")
        .withColumn("cells", split_cells("line_text"))
        .withColumn("cells", expr("if(array_size(cells) <= header_width, cells, null)"))
        .selectExpr(*passthrough_cols, "cells is null as is_broken", *exprs)
        .withColumns({name: unquote(name) for name in TRANSACTION_COLUMNS})
        .withColumns({name: null_if_missing(name) for name in TRANSACTION_COLUMNS})
    )


def _file_split_columns() -> list[Column]:
    metadata = col("_metadata")
    return [
        metadata["file_path"].alias("file"),
        metadata["file_block_start"].alias("block"),
    ]


def _find_header_ids(blocks: DataFrame) -> DataFrame:
    """Return each file's header line id, and the header text if the block index has it."""
    if fits_size_limit(blocks, SINGLE_TASK_BYTES):
        blocks = blocks.coalesce(1)
    return blocks.groupBy("file").agg(
        min_by("first_id", "block").alias("header_id"),
        min_by("line_text", "block").alias("line_text"),
    )


def _read_multi_line_records(spark: SparkSession, source: str) -> DataFrame:
    """Materialize one row per header or record using Spark's multi-line CSV reader.

    The reader needs a fixed column count, so the schema is widened until no record fills the
    last column.
    """
    for n_columns in (32 << 2 * attempt for attempt in count()):
        # With a column left unread, the parser pads short records instead of raising errors.
        *names, unread_col = (f"cell_{i}" for i in range(n_columns + 1))
        reader = spark.read.schema(
            ", ".join(f"{name} string" for name in (*names, unread_col))
        )
        lines = (
            reader.options(**_MULTI_LINE_OPTIONS)
            .csv(source)
            .select(
                *_file_split_columns(),
                join_cells(array(*names)).alias("line_text"),
                isnotnull(names[-1]).alias("is_full"),
                (isnull(coalesce(*names[1:])) & ~has_content(names[0])).alias(
                    "is_blank"
                ),
            )
        )
        lines = materialize(
            with_line_ids(lines.filter("is_blank is not true")), "records"
        )
        if lines.filter("is_full").isEmpty():
            return lines


def _parse_and_number_records(
    lines: DataFrame, file_name: Column, index_in_block: Column
) -> DataFrame:
    """Parse lines and assign row ordinals, given each line's zero-based index within its block."""
    blocks = build_block_index(lines)
    headers = materialize(parse_file_headers(lines, blocks), "headers")
    file_blocks = (
        blocks.drop("line_text")
        .join(headers, "file")
        .withColumn("file_name", file_name)
    )
    n_records = col("n_lines") - (col("first_id") == col("header_id")).cast("int")
    offsets = with_running_totals(
        file_blocks, ["file_name", "block"], {"last_position": n_records}
    )
    if fits_size_limit(blocks, BROADCAST_BYTES):
        offsets = broadcast(offsets)

    n_remaining = col("n_lines") - 1 - col("index")
    position = when(
        (col("index") >= 0) & (n_remaining >= 0), col("last_position") - n_remaining
    )
    position = position.otherwise(
        raise_error("the export, or how it is split, has changed")
    )
    numbered = lines.join(offsets, _BLOCK_KEYS, "left").withColumn(
        "index", index_in_block
    )
    numbered = numbered.withColumn(POSITION, position)
    return parse_records(numbered, POSITION, "file_name", "line_text")
