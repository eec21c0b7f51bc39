"""Trial runs of the batch jobs against the tables in a data directory.

Each query publishes to a new folder in the shared scratch space and reads its result back.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tillstar.functions.dates import DAY_FIRST, MONTH_FIRST
from tillstar.ingest.conform import REJECT_REASON
from tillstar.plans import append, drills, net_sales, records, restatement
from tillstar.plans.dashboard import CHART_SERIES, refresh_dashboard
from tillstar.plans.published import (
    audit_referential_integrity,
    export_csv,
    read_star_schema,
    count_table_rows,
)
from tillstar.plans.refresh import (
    Refresh,
    RefreshOptions,
    publish_marts,
    read_extract,
    refresh_marts,
)
from tillstar.reports.series import unpack_pages
from tillstar.runtime.scratch import materialize, new_scratch_path
from tillstar.schema import POSITION, TRANSACTION_COLUMNS
from tillstar.sources import tables
from tillstar.sources.destination import Destination
from tillstar.warehouse.dimensions import OPEN_DIMENSIONS
from tillstar.warehouse.marts import MARTS, PAYMENT, SALES, SHIPPING, Mart


def staged_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the extract task and return every typed record with its position and validity flag."""
    destination = new_scratch_path(spark, "warehouse")
    Refresh(spark, destination).extract(tables.get_export_path(data_dir))
    staged_df = read_extract(spark, destination)
    return staged_df.select(
        POSITION, *TRANSACTION_COLUMNS, isnull(REJECT_REASON).alias("is_valid")
    )


def sales_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the sales mart from the export and return its fact table."""
    return _refreshed_fact(spark, data_dir, SALES)


def payment_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the payment mart from the export and return its fact table."""
    return _refreshed_fact(spark, data_dir, PAYMENT)


def shipping_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the shipping mart from the export and return its fact table."""
    return _refreshed_fact(spark, data_dir, SHIPPING)


def warehouse_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sizes of all fifteen tables, after publishing the three marts as CSV from the export."""
    destination = new_scratch_path(spark, "warehouse")
    options = RefreshOptions(file_format="csv", on_invalid="reject")
    run = refresh_marts(spark, tables.get_export_path(data_dir), destination, options)
    counts_df = count_table_rows(Destination(spark, destination), MARTS.values())
    return counts_df.withColumn("n_rejected", lit(run.count_rejected()).cast("bigint"))


def warehouse_fixed_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fixed folder's row count after an initial load, a failed refresh and a rerun."""
    return drills.simulate_interrupted_replacement(
        tables.read_dated_transactions(spark, data_dir),
        tables.get_export_path(data_dir),
        new_scratch_path(spark, "warehouse"),
    )


def date_layout_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the sales facts built with day-first and month-first date parsing."""
    destination = new_scratch_path(spark, "warehouse")
    output_columns = (POSITION, "transaction_id", "date_id", "city_id", "total_amount")

    def build_fact(date_order: str, date_layouts: tuple[str, ...]) -> DataFrame:
        options = RefreshOptions(
            marts=(SALES.name,),
            on_invalid="reject",
            date_layouts=date_layouts,
            keep_positions=True,
        )
        refresh_marts(spark, tables.get_export_path(data_dir), destination, options)
        fact_df = Destination(spark, destination).read(SALES.fact_table)
        return fact_df.select(lit(date_order).alias("date_order"), *output_columns)

    # Materialize the first result because the second refresh overwrites the fact table.
    day_first_df = materialize(build_fact("day_first", DAY_FIRST), "day-first")
    return day_first_df.union(build_fact("month_first", MONTH_FIRST))


def net_sales_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to sales and return each order's gross, refunded and net amounts."""
    destination = new_scratch_path(spark, "warehouse")
    sales = tables.shop_transactions(spark, data_dir)
    refunds = tables.sale_refunds(spark, data_dir)
    net_sales.publish_net_sales(sales, refunds, destination)
    return Destination(spark, destination).read(net_sales.NET_SALES)


def mart_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sizes of all fifteen tables, after publishing the shop's typed transactions."""
    destination = new_scratch_path(spark, "warehouse")
    publish_marts(tables.read_dated_transactions(spark, data_dir), destination)
    return count_table_rows(Destination(spark, destination), MARTS.values())


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated, unused and missing dimension keys, after publishing the three marts."""
    destination = new_scratch_path(spark, "warehouse")
    publish_marts(tables.read_dated_transactions(spark, data_dir), destination)
    return audit_referential_integrity(Destination(spark, destination), MARTS.values())


def mart_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized payment mart after a refresh that is interrupted and resumed twice."""
    destination = new_scratch_path(spark, "warehouse")
    options = RefreshOptions(marts=(PAYMENT.name,), on_invalid="reject")
    drills.refresh_with_restarts(
        spark, tables.get_export_path(data_dir), destination, options
    )
    return read_star_schema(Destination(spark, destination), PAYMENT).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "payment_method_id",
        "payment_method",
        "coupon_id",
        "coupon_code",
        "total_amount",
    )


def mart_publish_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcomes and sales mart row counts for refreshes with missing or invalid input."""
    return drills.simulate_bad_inputs(
        tables.read_dated_transactions(spark, data_dir),
        tables.get_export_path(data_dir),
        new_scratch_path(spark, "warehouse"),
    )


def sales_mart_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales mart from the transactions, append the feed and return the fact table."""
    destination = new_scratch_path(spark, "warehouse")
    options = RefreshOptions(marts=(SALES.name,), keep_positions=True)
    publish_marts(tables.shop_transactions(spark, data_dir), destination, options)
    append.append_to_mart(tables.transaction_feed(spark, data_dir), destination, SALES)
    fact_df = Destination(spark, destination).read(SALES.fact_table)
    key_columns = ("transaction_id", "customer_id", "product_id", "date_id", "city_id")
    return fact_df.select(POSITION, *key_columns, "total_amount")


def dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city, payment method, carrier and coupon members after merging in the feed."""
    destination = new_scratch_path(spark, "warehouse")
    dimensions = {dimension.table: dimension for dimension in OPEN_DIMENSIONS}
    append.merge_dimensions(
        tables.read_dated_transactions(spark, data_dir), destination, dimensions
    )
    max_position = append.last_position(tables.shop_transactions(spark, data_dir))
    incoming_df = append.assign_positions(
        tables.transaction_feed(spark, data_dir), after=max_position
    )
    append.merge_dimensions(incoming_df, destination, dimensions)

    published = Destination(spark, destination)
    member_dfs = (
        published.read(name).select(lit(dimension.name), *dimension.columns)
        for name, dimension in dimensions.items()
    )
    combined_df = reduce(DataFrame.union, member_dfs).toDF(
        "dimension", "member", "member_id"
    )
    return combined_df.withColumn("is_new", col("member_id") > max_position)


def records_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the purchase records table with the export's valid records and return it."""
    destination = new_scratch_path(spark, "reporting")
    records.store_records(tables.purchase_records(spark, data_dir), destination)
    records.reload_records(
        spark, tables.get_export_path(data_dir), destination, on_invalid="reject"
    )
    return Destination(spark, destination).read(records.RECORDS)


def records_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the purchase records table and return each record with its ``action``."""
    destination = new_scratch_path(spark, "reporting")
    records.store_records(tables.purchase_records(spark, data_dir), destination)
    return records.upsert_records(tables.transaction_feed(spark, data_dir), destination)


def late_month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's late-arriving and corrected rows and return the changes per month."""
    destination = new_scratch_path(spark, "warehouse")
    restatement.store_by_month(tables.shop_transactions(spark, data_dir), destination)
    return restatement.restate_months(
        tables.transaction_feed(spark, data_dir), destination
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard from the export and return the data points of its six charts."""
    destination = new_scratch_path(spark, "reporting")
    refresh_dashboard(
        spark, tables.get_export_path(data_dir), destination, on_invalid="reject"
    )
    return unpack_pages(Destination(spark, destination).read(CHART_SERIES))


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions as CSV in source file order and read them back."""
    destination = new_scratch_path(spark, "export")
    export_csv(
        tables.shop_transactions(spark, data_dir), destination, "transactions", POSITION
    )
    return Destination(spark, destination).read("transactions")


def _refreshed_fact(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    destination = new_scratch_path(spark, "warehouse")
    options = RefreshOptions(marts=(mart.name,), on_invalid="reject")
    refresh_marts(spark, tables.get_export_path(data_dir), destination, options)
    return Destination(spark, destination).read(mart.fact_table)
