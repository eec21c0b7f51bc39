"""Read and audit published marts, and export tables as CSV."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from tillstar.operators.lookup import lookup
from tillstar.operators.ordering import sort_for_write
from tillstar.sources.destination import Destination
from tillstar.warehouse.dimensions import unpivot_members
from tillstar.warehouse.marts import Mart


def read_star_schema(published: Destination, mart: Mart) -> DataFrame:
    """Read a mart's fact table and join its dimensions to resolve the surrogate keys."""
    df = published.read(mart.fact_table)
    for name, dimension in mart.dimensions.items():
        if dimension.key != dimension.member:
            df = lookup(df, published.read(name), [dimension.key])
    return df


def audit_referential_integrity(
    published: Destination, marts: Iterable[Mart]
) -> DataFrame:
    """Check that each fact key matches exactly one dimension row and no dimension row is unused.

    Return one row per dimension table that has keys on either side. In a valid star schema, all
    counts except ``n_members`` are 0. Uses a union and aggregation to avoid a skewed join.
    """
    key_dfs = (
        _read_dimension_keys(published, mart, table_name).withColumn(
            "mart", lit(mart.name)
        )
        for mart in marts
        for table_name in mart.tables
    )
    keys = reduce(DataFrame.unionByName, key_dfs).groupBy("mart", "dimension", "member")
    keys = keys.agg(
        expr("count_if(in_fact) as uses"), expr("count_if(not in_fact) as entries")
    )
    n_fact_rows = col("uses")
    n_dim_rows = col("entries")
    return keys.groupBy("mart", col("dimension").alias("table_name")).agg(
        F.sum(n_dim_rows).alias("n_members"),
        count_if(n_dim_rows > 1).alias("n_repeated_keys"),
        count_if(n_fact_rows == 0).alias("n_unused_keys"),
        count_if(n_dim_rows == 0).alias("n_orphan_keys"),
        F.sum(when(n_dim_rows == 0, n_fact_rows).otherwise(0)).alias("n_orphan_rows"),
    )


def count_table_rows(published: Destination, marts: Iterable[Mart]) -> DataFrame:
    """Return the row count of each published table in the given marts."""
    count_dfs = (
        published.read(name).select(
            lit(mart.name).alias("mart"),
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
        )
        for mart in marts
        for name in mart.tables
    )
    return reduce(DataFrame.unionByName, count_dfs)


def export_csv(df: DataFrame, destination: str, name: str, sort_column: str) -> None:
    """Publish ``df`` as CSV files that are sorted by ``sort_column`` when read in filename order."""
    published = Destination(df.sparkSession, destination)
    published.publish(
        {name: published.write(sort_for_write(df, sort_column), name, "csv")}
    )


def _read_dimension_keys(
    published: Destination, mart: Mart, table_name: str
) -> DataFrame:
    is_fact = table_name == mart.fact_table
    dimension_names = mart.dimensions if is_fact else [table_name]
    keys = {
        name: col(mart.dimensions[name].key).cast("bigint") for name in dimension_names
    }
    return unpivot_members(published.read(table_name), keys).withColumn(
        "in_fact", lit(is_fact)
    )
