"""Convert between "no coupon" values: null in extracts, '' in records and a sentinel in marts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tillstar.functions import ColumnOrName, column

COUPON = "coupon_code"

# Sentinel member of the coupon dimension for sales without a coupon.
NO_COUPON = "NO_COUPON"


def mart_coupon(code: ColumnOrName = COUPON) -> Column:
    """Replace null with the coupon dimension's sentinel. An empty string stays a distinct code."""
    return coalesce(code, lit(NO_COUPON))


def record_coupon(code: ColumnOrName = COUPON) -> Column:
    """Replace null with an empty string, as stored in the record table."""
    return coalesce(code, lit(""))


def normalize_coupon(code: ColumnOrName = COUPON) -> Column:
    """Map null and empty coupon codes to the ``NO_COUPON`` sentinel."""
    code = column(code)
    return when(code != "", code).otherwise(NO_COUPON)


def used_coupon(code: ColumnOrName = COUPON) -> Column:
    return normalize_coupon(code) != NO_COUPON
