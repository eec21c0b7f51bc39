"""Currency formatting and monetary aggregates that are independent of row order and partitioning.

Sums are exact to four decimal places. Values that do not fit the decimal type (NaN, infinities and
magnitudes of 10^34 or more) are excluded from all sums and means. A total that overflows is null.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count_if,
    expr,
    format_string,
    lit,
    rint,
    try_divide,
    when,
)

from tillstar.functions import ColumnOrName, column

AMOUNT = "total_amount"
EXACT_TYPE = "decimal(38,4)"

_DECIMAL_LIMIT = 1e34
# Doubles below this limit scale exactly to integer ten-thousandths, which sum faster than decimals.
_INTEGER_SUM_LIMIT = 1e11


def is_finite(number: ColumnOrName = AMOUNT) -> Column:
    """Return whether the value is neither NaN nor infinite; null for null input."""
    return F.abs(number) < math.inf


def exact_amount(amount: ColumnOrName = AMOUNT) -> Column:
    """Cast a finite amount to a decimal with scale 4, for use in window sums."""
    return column(amount).try_cast(EXACT_TYPE)


def exact_sum(col_name: str = AMOUNT) -> Column:
    """Sum amounts as an exact decimal for further aggregation or comparison; null if there are none.

    Whole units and ten-thousandths are summed as separate integers. Only amounts too large for
    this fast path incur the slower decimal cast before being summed.
    """
    amount = f"`{col_name}`"
    scaled = f"cast({amount} * 1e4 + sign({amount}) * 5e-1 as bigint)"
    small_scaled = f"if(abs({amount}) < {_INTEGER_SUM_LIMIT:e}, {scaled}, null)"
    large_amount = f"if(abs({amount}) < {_INTEGER_SUM_LIMIT:e}, null, try_cast({amount} as {EXACT_TYPE}))"
    small_sum = f"sum({small_scaled} div 10000) + sum({small_scaled} % 10000) * 0.0001"
    combined_sum = f"try_add(try_sum({large_amount}), zeroifnull({small_sum}))"
    return expr(f"if(count({large_amount}) = 0, {small_sum}, {combined_sum})")


def money_sum(col_name: str = AMOUNT) -> Column:
    """Return ``exact_sum`` as a double."""
    return as_double(exact_sum(col_name))


def money_mean(col_name: str = AMOUNT) -> Column:
    """Return the mean of the amounts included in ``money_sum``; null if there are none."""
    return try_divide(money_sum(col_name), count_if(F.abs(col_name) < _DECIMAL_LIMIT))


def as_double(total: ColumnOrName = AMOUNT) -> Column:
    """Cast an exact decimal total to a double for output."""
    return column(total).cast("double")


def round_to_cents(number: Column) -> Column:
    """Round half to even at two decimals in double arithmetic: 0.125 -> 0.12, 1.015 -> 1.01."""
    return rint(number * 100) / 100


def rupiah(amount: ColumnOrName = AMOUNT) -> Column:
    """``Rp12500000.00``: two places, halves away from zero, no exponent; null unless finite."""
    amount = column(amount)
    cents = rint(amount * 100)
    # Fast path: most amounts are whole cents, which need no rounding and skip the slow decimal cast.
    is_whole_cents = (F.abs(amount) < _INTEGER_SUM_LIMIT) & (cents / 100 == amount)
    formatted = coalesce(
        when(is_whole_cents, cents.cast("bigint") * lit(Decimal("0.01"))).cast(
            "string"
        ),
        amount.try_cast("decimal(38,2)").cast("string"),
        format_string("%.2f", amount),
    )
    return when(is_finite(amount), concat(lit("Rp"), formatted))
