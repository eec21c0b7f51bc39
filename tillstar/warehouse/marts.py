"""The three star schemas. Fact tables have one row per transaction, keeping duplicates and nulls."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstar.functions.dates import date_id
from tillstar.operators.lookup import lookup
from tillstar.warehouse import dimensions as dim
from tillstar.warehouse.dimensions import Dimension, materialize_dimensions


@dataclass(frozen=True, eq=False)
class Mart:
    """A fact table definition and its dimensions, keyed by their published table names."""

    name: str
    dimensions: Mapping[str, Dimension]
    fact_columns: tuple[str, ...]

    @property
    def fact_table(self) -> str:
        return f"fact_{self.name}"

    @property
    def offset_note(self) -> str:
        """The metadata key that stores the position offset for feed rows."""
        return f"{self.name}_feed_offset"

    @property
    def tables(self) -> list[str]:
        return [*self.dimensions, self.fact_table]

    @property
    def keyed_dimensions(self) -> list[Dimension]:
        return [
            dimension
            for dimension in self.dimensions.values()
            if dimension.surrogate_key
        ]


SALES = Mart(
    "sales",
    {
        "dim_date": dim.CALENDAR,
        "dim_customer": dim.CUSTOMER,
        "dim_product": dim.PRODUCT,
        "dim_city": dim.CITY,
    },
    (
        "transaction_id",
        "customer_id",
        "product_id",
        "date_id",
        "city_id",
        "total_amount",
        "payment_method",
        "shipping_method",
        "delivery_time",
        "coupon_code",
        "sales_factor",
    ),
)
PAYMENT = Mart(
    "payment",
    {
        "dim_date_payment": dim.CALENDAR,
        "dim_customer_payment": dim.CUSTOMER,
        "dim_payment_method": dim.PAYMENT_METHOD,
        "dim_coupon": dim.COUPON_CODE,
    },
    (
        "transaction_id",
        "customer_id",
        "date_id",
        "payment_method_id",
        "coupon_id",
        "total_amount",
        "sales_factor",
    ),
)
SHIPPING = Mart(
    "shipping",
    {
        "dim_date_shipping": dim.CALENDAR,
        "dim_city_shipping": dim.CITY,
        "dim_shipping_method": dim.SHIPPING_METHOD,
        "dim_delivery_category": dim.DELIVERY_CATEGORY,
    },
    (
        "transaction_id",
        "date_id",
        "city_id",
        "shipping_method_id",
        "delivery_category_id",
    ),
)
MARTS = {mart.name: mart for mart in (SALES, PAYMENT, SHIPPING)}


def with_dimension_keys(
    transactions: DataFrame, dimension_tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add ``date_id`` and the surrogate key of each dimension table to dated transactions.

    The date key is derived from the date, which avoids a join.
    """
    with_keys = transactions.withColumn("date_id", date_id())
    for dimension, members in dimension_tables.items():
        members = members.select(dimension.member, dimension.surrogate_key)
        members = members.withColumnRenamed(dimension.member, "_member")
        with_keys = lookup(
            with_keys.withColumn("_member", dimension.value()), members, ["_member"]
        )
    return with_keys.drop("_member")


def with_rebuilt_dimension_keys(
    transactions: DataFrame, dimensions: Collection[Dimension]
) -> DataFrame:
    """Build the dimensions from ``transactions`` and add their keys to each row."""
    return with_dimension_keys(
        transactions, materialize_dimensions(transactions, dimensions)
    )


def build_fact(transactions: DataFrame, mart: Mart) -> DataFrame:
    """Build a mart's fact table from dated transactions without publishing it."""
    return with_rebuilt_dimension_keys(transactions, mart.keyed_dimensions).select(
        *mart.fact_columns
    )
