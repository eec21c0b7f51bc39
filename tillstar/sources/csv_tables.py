"""Read and write typed tables as CSV: UTF-8, a header in each file, doubled quotes and ISO dates.

All values round-trip, except that empty strings are read back as null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Fields may contain line breaks, so files are not splittable. This cap limits their size.
MAX_ROWS_PER_FILE = 5_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV to a new folder. Sort order is preserved when the files are read in name order."""
    # Quote empty values in single-column tables to avoid blank lines, which readers skip.
    null_value = '""' if len(df.columns) == 1 else ""
    df.write.options(
        **_CSV_OPTIONS,
        nullValue=null_value,
        emptyValue=null_value,
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    ).csv(folder)


def read_csv(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the output of ``write_csv``, failing on a header mismatch or a malformed row."""
    reader = spark.read.schema(schema)
    reader = reader.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(list(folders))
