"""Dimension, fact and audit queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.ordering import with_row_number
from tillstar.schema import POSITION
from tillstar.sources.tables import (
    read_dated_transactions,
    purchase_records,
    shop_transactions,
)
from tillstar.warehouse import audits, marts, versions
from tillstar.warehouse import dimensions as dim
from tillstar.warehouse.dimensions import (
    build_dimension,
    get_first_positions,
    get_member_columns,
)
from tillstar.warehouse.spellings import cluster_spellings, aggregate_conformed_sales


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates that have sales, with their key, year, month and day."""
    return build_dimension(read_dated_transactions(spark, data_dir), dim.CALENDAR)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customers."""
    return build_dimension(read_dated_transactions(spark, data_dir), dim.CUSTOMER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products."""
    return build_dimension(read_dated_transactions(spark, data_dir), dim.PRODUCT)


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities and their surrogate keys."""
    return build_dimension(read_dated_transactions(spark, data_dir), dim.CITY)


def dim_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment methods and their surrogate keys."""
    return build_dimension(read_dated_transactions(spark, data_dir), dim.PAYMENT_METHOD)


def dim_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coupons and their surrogate keys, with one member for sales without a coupon."""
    return build_dimension(read_dated_transactions(spark, data_dir), dim.COUPON_CODE)


def dim_shipping_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipping methods and their surrogate keys."""
    return build_dimension(
        read_dated_transactions(spark, data_dir), dim.SHIPPING_METHOD
    )


def dim_delivery_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery speed categories present in the data and their surrogate keys."""
    return build_dimension(
        read_dated_transactions(spark, data_dir), dim.DELIVERY_CATEGORY
    )


def first_seen_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers and products separately by first appearance."""
    id_columns = get_member_columns(dim.CUSTOMER, dim.PRODUCT)
    members = get_first_positions(read_dated_transactions(spark, data_dir), id_columns)
    members = members.withColumnsRenamed(
        {"member": "member_id", POSITION: "first_ordinal"}
    )
    return with_row_number(members, ["first_ordinal"], "sort_pos", by=["dimension"])


def keyed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five dimensions that have surrogate keys as a single table."""
    members = get_first_positions(
        read_dated_transactions(spark, data_dir),
        get_member_columns(*dim.KEYED_DIMENSIONS),
    )
    return members.withColumnRenamed(POSITION, "member_id")


def dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every dated transaction with the date and surrogate keys of all three marts."""
    with_keys = marts.with_rebuilt_dimension_keys(
        read_dated_transactions(spark, data_dir), dim.KEYED_DIMENSIONS
    )
    key_columns = (dimension.surrogate_key for dimension in dim.KEYED_DIMENSIONS)
    return with_keys.select(POSITION, "transaction_id", "date_id", *key_columns)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table from the typed transactions."""
    return marts.build_fact(read_dated_transactions(spark, data_dir), marts.SALES)


def fact_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact table from the typed transactions."""
    return marts.build_fact(read_dated_transactions(spark, data_dir), marts.PAYMENT)


def fact_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipping fact table from the typed transactions."""
    return marts.build_fact(read_dated_transactions(spark, data_dir), marts.SHIPPING)


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each transaction, with its copy and version counts."""
    return versions.get_latest_versions(shop_transactions(spark, data_dir))


def customer_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's city history, with one row per period of purchases in one city."""
    return versions.build_city_history(shop_transactions(spark, data_dir))


def copy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that differ between the marts' extract and the purchase records."""
    extract = shop_transactions(spark, data_dir)
    records = purchase_records(spark, data_dir)
    return audits.reconcile_transactions(extract, records)


def surrogate_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's surrogate key between the previous and current loads."""
    return audits.map_surrogate_keys(
        purchase_records(spark, data_dir), read_dated_transactions(spark, data_dir)
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys in a refreshed sales fact that are missing from the previous load's dimensions."""
    current_load = read_dated_transactions(spark, data_dir)
    previous_load = purchase_records(spark, data_dir)
    return audits.find_orphan_keys(current_load, previous_load)


def city_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of a city to its canonical spelling."""
    return cluster_spellings(shop_transactions(spark, data_dir), "city")


def conformed_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by city, combining all spelling variants."""
    return aggregate_conformed_sales(shop_transactions(spark, data_dir), "city")
