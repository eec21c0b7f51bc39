"""Definitions and builders for the eight dimensions.

Members are matched by exact value, and null is a valid member. A surrogate key is the position of
the member's first row. Keys are therefore sparse, need no sequence generator and are stable across
appends, but they change when the input is reordered.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, day, month, unix_date, year
from pyspark.sql.types import DataType, DateType

from tillstar.functions.coupons import COUPON, mart_coupon
from tillstar.functions.dates import DATE, date_id
from tillstar.functions.delivery import speed_category
from tillstar.runtime.scratch import new_scratch_path
from tillstar.schema import POSITION
from tillstar.sources.destination import Destination

# The position of a member's last row.
LAST_POSITION = "last_position"


@dataclass(frozen=True)
class Dimension:
    """A dimension definition. ``member`` names its natural key, computed by ``derive`` if set."""

    name: str
    member: str
    surrogate_key: str | None = None
    derive: Callable[[], Column] | None = None
    attributes: tuple[tuple[str, Callable[[str], Column]], ...] = ()

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        """The foreign key column that fact tables use to reference this dimension."""
        return self.surrogate_key or f"{self.name}_id"

    @property
    def columns(self) -> list[str]:
        key_columns = [self.surrogate_key] if self.surrogate_key else []
        return [self.member, *key_columns, *(name for name, _ in self.attributes)]

    def value(self) -> Column:
        """Return the column expression for a transaction's member in this dimension."""
        return self.derive() if self.derive else col(self.member)


CALENDAR = Dimension(
    "date",
    DATE,
    attributes=(("date_id", date_id), ("year", year), ("month", month), ("day", day)),
)
CUSTOMER = Dimension("customer", "customer_id")
PRODUCT = Dimension("product", "product_id")
CITY = Dimension("city", "city", "city_id")
PAYMENT_METHOD = Dimension("payment_method", "payment_method", "payment_method_id")
SHIPPING_METHOD = Dimension("shipping_method", "shipping_method", "shipping_method_id")
COUPON_CODE = Dimension("coupon", COUPON, "coupon_id", derive=mart_coupon)
DELIVERY_CATEGORY = Dimension(
    "delivery_category",
    "delivery_category",
    "delivery_category_id",
    derive=speed_category,
)

# Dimensions based on free-text source columns, where new members can appear at any time.
OPEN_DIMENSIONS = (CITY, PAYMENT_METHOD, SHIPPING_METHOD, COUPON_CODE)
KEYED_DIMENSIONS = (*OPEN_DIMENSIONS, DELIVERY_CATEGORY)


def build_dimension(
    transactions: DataFrame, dimension: Dimension, keep_position: bool = False
) -> DataFrame:
    """Return one row per distinct member, optionally with the position of its first row."""
    members = transactions.groupBy(dimension.value().alias(dimension.member))
    members = _add_attributes(members.agg(F.min(POSITION).alias(POSITION)), dimension)
    return members if keep_position else members.drop(POSITION)


def materialize_dimensions(
    transactions: DataFrame, dimensions: Collection[Dimension], keep_last: bool = False
) -> dict[Dimension, DataFrame]:
    """Materialize the dimensions in a single scan, with first and optionally last positions."""
    if not dimensions:
        return {}
    spark = transactions.sparkSession
    member_columns = get_member_columns(*dimensions)
    types = {
        field.name: field.dataType
        for field in transactions.withColumns(member_columns).schema
    }
    # Every unpivoted row's label is hashed, so numeric labels are much cheaper than full names.
    labels = {name: str(index) for index, name in enumerate(member_columns)}
    string_columns = {
        labels[name]: _as_text(column, types[name])
        for name, column in member_columns.items()
    }
    scratch = Destination(spark, new_scratch_path(spark, "dimensions"))
    member_positions = get_first_positions(
        transactions, string_columns, keep_last=keep_last
    )
    table = scratch.write_parts(member_positions, "members", col("dimension"))

    def read_dimension(dimension: Dimension) -> DataFrame:
        members = scratch.read(table.only([labels[dimension.name]]))
        member = _from_text(col("member"), types[dimension.name])
        return _add_attributes(members.withColumn(dimension.member, member), dimension)

    return {dimension: read_dimension(dimension) for dimension in dimensions}


def unpivot_members(
    df: DataFrame, member_columns: Mapping[str, Column], *id_columns: str
) -> DataFrame:
    """Unpivot to one (``dimension``, ``member``) row per input row and dimension."""
    wide_df = df.select(
        *id_columns, *(column.alias(name) for name, column in member_columns.items())
    )
    return wide_df.unpivot(
        list(id_columns), list(member_columns), "dimension", "member"
    )


def get_first_positions(
    df: DataFrame,
    member_columns: Mapping[str, Column],
    position_column: str = POSITION,
    keep_last: bool = False,
) -> DataFrame:
    """Return the minimum ``position_column`` per dimension and member, in a single scan.

    ``keep_last`` adds the maximum as ``last_position``.
    """
    unpivoted = unpivot_members(df, member_columns, position_column)
    extra_aggs = [F.max(position_column).alias(LAST_POSITION)] if keep_last else []
    return unpivoted.groupBy("dimension", "member").agg(
        F.min(position_column).alias(position_column), *extra_aggs
    )


def get_member_columns(*dimensions: Dimension) -> dict[str, Column]:
    return {dimension.name: dimension.value() for dimension in dimensions}


def _as_text(member: Column, data_type: DataType) -> Column:
    """Encode a member as a string so all types can share a column. ``_from_text`` decodes it."""
    return (unix_date(member) if data_type == DateType() else member).cast("string")


def _from_text(text: Column, data_type: DataType) -> Column:
    return (
        date_from_unix_date(text.cast("int"))
        if data_type == DateType()
        else text.cast(data_type)
    )


def _add_attributes(members: DataFrame, dimension: Dimension) -> DataFrame:
    derived_columns = {
        name: derive(dimension.member) for name, derive in dimension.attributes
    }
    if dimension.surrogate_key:
        derived_columns[dimension.surrogate_key] = col(POSITION)
    position_columns = (
        name for name in (POSITION, LAST_POSITION) if name in members.columns
    )
    return members.withColumns(derived_columns).select(
        *dimension.columns, *position_columns
    )
