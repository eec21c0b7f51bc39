"""Profile a raw file against the record schema before loading it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tillstar.functions.cells import null_if_missing
from tillstar.ingest.conform import RECORD_RULE
from tillstar.schema import DECLARED_LENGTHS, PARSED_COLUMNS, TRANSACTION_COLUMNS


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return each column's missing, malformed, too-long and distinct counts and maximum length.

    Value counts are computed in a single scan, so the checks run only once per distinct value.
    """
    value_counts = (
        raw_df.unpivot([], list(TRANSACTION_COLUMNS), "column_name", "cell")
        .groupBy("column_name", "cell")
        .agg(count("*").alias("n"))
    )
    column_names_df = raw_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(TRANSACTION_COLUMNS))).alias("column_name")
    )
    value_counts = value_counts.unionByName(column_names_df, allowMissingColumns=True)
    value_counts = value_counts.withColumn("cell", null_if_missing("cell"))

    col_name = col("column_name")
    n_rows = col("n")
    length = F.length("cell")
    parse_checks = (
        when(col_name == c, RECORD_RULE.parse(c, "cell").isNull())
        for c in PARSED_COLUMNS
    )
    length_checks = (
        when(col_name == c, length > limit) for c, limit in DECLARED_LENGTHS.items()
    )
    checks = {
        "n_missing": isnull("cell"),
        "n_malformed": isnotnull("cell") & coalesce(*parse_checks),
        "n_too_long": coalesce(*length_checks),
    }
    return value_counts.groupBy("column_name").agg(
        *(
            zeroifnull(F.sum(when(condition, n_rows))).alias(metric)
            for metric, condition in checks.items()
        ),
        count("cell").alias("n_distinct"),
        F.max(length).alias("max_length"),
    )
