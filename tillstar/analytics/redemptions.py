"""Validate coupon redemptions against offers, which the point-of-sale system does not do."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from tillstar.functions.coupons import COUPON, used_coupon
from tillstar.functions.dates import DATE
from tillstar.operators.lookup import lookup
from tillstar.operators.periods import min_over_covering_periods
from tillstar.runtime.scratch import materialize
from tillstar.schema import POSITION

SENT, HELD_OUT = "sent", "held_out"

# Possible statuses of a redemption matched to an offer, in order of precedence.
STATUSES = ("valid", "held_out", "expired", "early")

_JOIN_KEYS = ["customer_id", COUPON]


def filter_valid_offers(offers: DataFrame) -> DataFrame:
    """Return offers with a customer, a coupon code, a non-empty validity period and a known arm."""
    is_complete = (
        isnotnull("customer_id") & used_coupon() & expr("valid_from <= valid_to")
    )
    return offers.filter(is_complete & col("arm").isin(SENT, HELD_OUT))


def audit_redemptions(transactions: DataFrame, offers: DataFrame) -> DataFrame:
    """Return each dated redemption with its ``status``, ``offer_id`` and ``days_outside``.

    Offers are matched on customer and coupon code. A redemption is ``valid`` if a sent offer
    covers its date, and ``held_out`` if a holdout offer does. Otherwise it is ``expired`` or
    ``early`` relative to the nearest sent offer, or ``not_offered`` if there is none. A redemption
    without a customer is ``anonymous``. Ties are broken by lowest offer ID. ``days_outside`` is
    the number of days by which the redemption misses the offer's validity period.
    """
    redemptions = transactions.filter(isnotnull(DATE) & used_coupon()).select(
        POSITION, *_JOIN_KEYS, DATE
    )
    days = redemptions.select(*_JOIN_KEYS, col(DATE).alias("day")).dropna().distinct()
    offers = filter_valid_offers(offers)
    is_sent = col("arm") == SENT
    offer_id = col("offer_id")

    valid, held_out = (
        _audit_result(status, lit(0), offer_id) for status in ("valid", "held_out")
    )
    offer_result = when(is_sent, valid).otherwise(held_out)
    periods = offers.select(*_JOIN_KEYS, "valid_from", "valid_to", offer_result)
    periods = periods.toDF(*_JOIN_KEYS, "first_day", "last_day", "value")
    matches = min_over_covering_periods(
        days, periods, _JOIN_KEYS, otherwise=_find_nearest_offers
    ).toDF(*_JOIN_KEYS, DATE, "best")

    unmatched_status = when(isnull("customer_id"), "anonymous").otherwise("not_offered")
    status = coalesce(get(lit(list(STATUSES)), "best.precedence"), unmatched_status)
    return lookup(
        redemptions, materialize(matches, "findings"), [*_JOIN_KEYS, DATE]
    ).select(
        *redemptions.columns,
        status.alias("status"),
        "best.offer_id",
        "best.days_outside"
    )


def _audit_result(status: str, days_outside: Column, offer_id: Column) -> Column:
    """Build the result struct for one offer and redemption. The best match sorts first."""
    precedence = lit(STATUSES.index(status)).alias("precedence")
    return struct(
        precedence, days_outside.alias("days_outside"), offer_id.alias("offer_id")
    )


def _find_nearest_offers(end_date_window: WindowSpec) -> Column:
    """Match an uncovered date to the most recently expired sent offer, or else the earliest one.

    If no sent offer has expired, they all start after the date, so the earliest is the nearest.
    """
    is_sent = col("value.precedence") == STATUSES.index("valid")
    start = unix_date("first_day")
    end = unix_date("last_day")

    def min_offer_by(sort_key: Column, frame_end: int) -> Column:
        offer = when(is_sent, struct(sort_key.alias("order"), "value.offer_id"))
        return F.min(offer).over(
            end_date_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    last_expired = min_offer_by(-end, Window.currentRow)
    earliest = min_offer_by(start, Window.unboundedFollowing)
    expired = _audit_result(
        "expired", start + last_expired["order"], last_expired["offer_id"]
    )
    early = _audit_result("early", earliest["order"] - end, earliest["offer_id"])
    return when(last_expired.isNotNull(), expired).when(earliest.isNotNull(), early)
