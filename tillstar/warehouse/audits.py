"""Audits across loads: transaction reconciliation, surrogate key drift and orphan keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from tillstar.functions.coupons import COUPON, normalize_coupon
from tillstar.functions.dates import date_id
from tillstar.operators.ordering import with_dense_rank
from tillstar.schema import POSITION, TEXT_COLUMNS, TRANSACTION_COLUMNS
from tillstar.warehouse import dimensions as dim
from tillstar.warehouse.dimensions import (
    get_first_positions,
    unpivot_members,
    get_member_columns,
)

_COMPARED_COLUMNS = sorted(set(TRANSACTION_COLUMNS) - {"transaction_id"})

# Placeholders that older loads of the purchase records use for null strings.
_ABSENT_TEXT = {name: "" if name == COUPON else "nan" for name in TEXT_COLUMNS}


def reconcile_transactions(extract: DataFrame, records: DataFrame) -> DataFrame:
    """Return transactions that differ between the marts' extract and the reports' record table.

    Each side is aggregated to a row count and the latest row per transaction first, so duplicates
    cannot cause join fan-out.
    """
    joined = _get_latest_rows(extract, POSITION, "extract").join(
        _get_latest_rows(records, "id", "records"), "transaction_id", "full"
    )
    column_diffs = (
        when(~equal_null(f"extract.{name}", f"records.{name}"), name)
        for name in _COMPARED_COLUMNS
    )
    in_both = isnotnull("n_extract") & isnotnull("n_records")
    changed_columns = when(in_both, nullif(concat_ws(",", *column_diffs), lit("")))
    status = (
        when(isnull("n_records"), "only_extract")
        .when(isnull("n_extract"), "only_records")
        .when(isnotnull("changed_columns"), "changed")
        .when(col("n_extract") != col("n_records"), "count_differs")
    )
    return (
        joined.withColumn("changed_columns", changed_columns)
        .withColumn("status", status)
        .filter("status is not null")
        .select("transaction_id", "status", "n_extract", "n_records", "changed_columns")
        .fillna(0, ["n_extract", "n_records"])
    )


def map_surrogate_keys(records: DataFrame, transactions: DataFrame) -> DataFrame:
    """Map the surrogate keys of a previous load, given as ``records``, to the current keys."""
    member_columns = get_member_columns(*dim.OPEN_DIMENSIONS) | {
        dim.COUPON_CODE.name: normalize_coupon()
    }
    old_keys = with_dense_rank(
        get_first_positions(records, member_columns, "id"), records, "id", "old_key"
    )
    new_keys = get_first_positions(transactions, member_columns)
    key_mapping = (
        old_keys.unionByName(new_keys, allowMissingColumns=True)
        .groupBy("dimension", "member")
        .agg(F.min("old_key").alias("old_key"), F.min(POSITION).alias("new_key"))
    )
    status = (
        when(isnull("old_key"), "added")
        .when(isnull("new_key"), "dropped")
        .when(col("old_key") == col("new_key"), "same")
        .otherwise("moved")
    )
    return key_mapping.withColumn("status", status)


def find_orphan_keys(transactions: DataFrame, previous_load: DataFrame) -> DataFrame:
    """Return the date, customer and product keys in ``transactions`` but not in ``previous_load``.

    These keys become orphans if the fact table is refreshed while its dimensions still come from
    the previous load. A union and a single aggregation avoid a potentially skewed join.
    """
    key_columns = {
        dim.CALENDAR.name: date_id().cast("bigint"),
        **get_member_columns(dim.CUSTOMER, dim.PRODUCT),
    }
    fact_keys = unpivot_members(transactions, key_columns, POSITION)
    dimension_keys = unpivot_members(previous_load, key_columns).withColumn(
        "is_known", lit(True)
    )
    return (
        fact_keys.unionByName(dimension_keys, allowMissingColumns=True)
        .groupBy("dimension", col("member").alias("orphan_key"))
        .agg(
            count(POSITION).alias("n_fact_rows"),
            F.min(POSITION).alias("first_ordinal"),
            count("is_known").alias("n_known"),
        )
        .filter("n_known = 0")
        .drop("n_known")
    )


def _get_latest_rows(df: DataFrame, position_column: str, side: str) -> DataFrame:
    normalized = df.filter("transaction_id is not null").withColumns(
        {
            name: nullif(name, lit(placeholder))
            for name, placeholder in _ABSENT_TEXT.items()
        }
    )
    return normalized.groupBy("transaction_id").agg(
        count("*").alias(f"n_{side}"),
        max_by(struct(*_COMPARED_COLUMNS), position_column).alias(side),
    )
