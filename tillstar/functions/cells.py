"""Parse string values as IDs and numbers. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from tillstar.functions import ColumnOrName, column
from tillstar.functions.money import is_finite

# Missing-value markers written by spreadsheets and DataFrame libraries. Case-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Validate the format first: a plain cast would also accept tabs, "1d", "0x1p3" and "Infinity".
_ID_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_SHORT_DECIMAL_PATTERN = r"\A[0-9]{1,15}\.[0-9]*\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def null_if_missing(name: str) -> Column:
    """Replace ``MISSING_TOKENS`` values in column ``name`` with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return expr(f"if(`{name}` in ({tokens}), null, `{name}`)")


def parse_id(cell: ColumnOrName) -> Column:
    """Parse ASCII digits as a bigint, allowing a sign and surrounding spaces."""
    cell = column(cell)
    return when(cell.rlike(_ID_PATTERN), cell.try_cast("bigint"))


def parse_number(cell: ColumnOrName) -> Column:
    """Parse a finite number such as ``12``, ``.5`` or ``1.25E+07``, allowing surrounding spaces."""
    cell = column(cell)
    number = cell.try_cast("double")
    # Fast path: nearly all values are short decimals, which cannot overflow and are cast only once.
    return when(
        cell.rlike(_SHORT_DECIMAL_PATTERN)
        | (cell.rlike(_NUMBER_PATTERN) & is_finite(number)),
        number,
    )
