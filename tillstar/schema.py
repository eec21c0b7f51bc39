"""The eleven-column transaction schema and the row ordinal column of a load."""

from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField

POSITION = "row_ordinal"

TRANSACTION_FIELDS = (
    StructField("transaction_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("transaction_date", DateType()),
    StructField("total_amount", DoubleType()),
    StructField("payment_method", StringType()),
    StructField("shipping_method", StringType()),
    StructField("delivery_time", StringType()),
    StructField("coupon_code", StringType()),
    StructField("city", StringType()),
    StructField("product_id", LongType()),
    StructField("sales_factor", DoubleType()),
)

TRANSACTION_COLUMNS = tuple(field.name for field in TRANSACTION_FIELDS)
ID_COLUMNS = ("transaction_id", "customer_id", "product_id")

# Declared lengths of the text columns, in code points. Longer values are reported, never truncated.
DECLARED_LENGTHS = {
    "payment_method": 100,
    "shipping_method": 100,
    "delivery_time": 50,
    "coupon_code": 100,
    "city": 100,
}
TEXT_COLUMNS = tuple(DECLARED_LENGTHS)

# Columns that must be parsed from strings, in the order in which errors are reported.
PARSED_COLUMNS = tuple(name for name in TRANSACTION_COLUMNS if name not in TEXT_COLUMNS)
