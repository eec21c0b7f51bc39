"""Test reports and audits against hand-computed results, covering nulls, ties and boundary values."""

import math
from collections import Counter
from datetime import date, timedelta

from tests.comparison import collect_row_counts
from tests.examples import arrival, feed, create_df, make_transaction, transactions
from tillstar.analytics import customers, monitoring, sales
from tillstar.analytics.redemptions import audit_redemptions
from tillstar.ingest.profile import profile_columns
from tillstar.plans.net_sales import NET_SALES, REFUND_QUARANTINE, publish_net_sales
from tillstar.sources import tables
from tillstar.sources.destination import Destination
from tillstar.warehouse import audits, versions
from tillstar.warehouse.spellings import aggregate_conformed_sales

COLUMNS = {
    "id": "transaction_id",
    "customer": "customer_id",
    "day": "transaction_date",
    "amount": "total_amount",
    "coupon": "coupon_code",
    "product": "product_id",
    "city": "city",
}


def date_in_2024(month: int, day: int = 1) -> date:
    return date(2024, month, day)


def create_transactions_df(spark, aliases: str, *rows: tuple):
    """Create transactions in the given order, using defaults for columns not listed in `aliases`."""
    columns = [COLUMNS[alias] for alias in aliases.split()]
    return transactions(
        spark, (make_transaction(**dict(zip(columns, row))) for row in rows)
    )


def create_records_df(spark, aliases: str, *rows: tuple):
    return create_transactions_df(spark, aliases, *rows).selectExpr(
        "100 * row_ordinal as id", "* except (row_ordinal)"
    )


def assert_rows(result, *expected: tuple):
    assert collect_row_counts(result) == Counter(expected)


def test_volume_alerts_flag_doubled_and_missing_days_but_not_moderate_increases(spark):
    counts = dict.fromkeys(range(42), 400) | {3: 800, 35: 800, 37: 0, 39: 520}
    daily_counts = [
        (date_in_2024(1) + timedelta(offset), n) for offset, n in counts.items()
    ]
    df = create_df(spark, daily_counts, "transaction_date date, n int")
    df = df.selectExpr(
        "*", "string(null) as payment_method", "explode(array_repeat(0, n))"
    )
    alerts = monitoring.detect_volume_anomalies(df, "payment_method")
    assert_rows(
        alerts.select("sales_date", "n_transactions", "usual_transactions", "alert"),
        (date_in_2024(2, 5), 800, 400, "surge"),
        (date_in_2024(2, 7), 0, 400, "drop"),
    )


def test_feed_lateness(spark):
    orders = [
        (date_in_2024(5), 100.0),
        (date_in_2024(4, 30), math.nan),
        (date_in_2024(4, 30), 50.0),
        (None, 1.0),
        (date_in_2024(5, 2), None),
    ]
    rows = [
        arrival(n, transaction_date=day, total_amount=amount)
        for n, (day, amount) in enumerate(orders)
    ]
    assert_rows(
        monitoring.compute_feed_lateness(feed(spark, *rows, *rows[1:3])),
        (-1, 1, 0, None, 0.25),
        (0, 1, 0, 100, 0.5),
        (1, 2, 2, 50, 1),
    )


def test_sales_bridge(spark):
    q1_orders = [
        (1, date_in_2024(1), 100.0),
        (2, date_in_2024(1, 31), 50.0),
        (1, date_in_2024(2), 130.0),
        (3, date_in_2024(2), 20.0),
    ]
    q2_orders = [
        (2, date_in_2024(4), 10.0),
        (1, date_in_2024(4), 5.0),
        (1, date_in_2024(5), 2.0),
        (None, date_in_2024(5), 9.0),
    ]
    assert_rows(
        customers.compute_sales_bridge(
            create_transactions_df(spark, "customer day amount", *q1_orders, *q2_orders)
        ),
        ("2024-01", 0, 150, 0, 0, 0, 0, 150),
        ("2024-02", 150, 20, 0, 30, 0, -50, 150),
        ("2024-03", 150, 0, 0, 0, 0, -150, 0),
        ("2024-04", 0, 0, 15, 0, 0, 0, 15),
        ("2024-05", 15, 0, 0, 0, -3, -10, 2),
    )


def test_conformed_sales(spark):
    bandung_orders = [
        ("Bandung", 100.0),
        ("Bandung", 100.0),
        (" bandung", 10.0),
        ("Bandun", 1.0),
    ]
    df = create_transactions_df(
        spark, "city amount", *bandung_orders, ("Solo", 7.0), ("Sola", 3.0), (None, 5.0)
    )
    assert_rows(
        aggregate_conformed_sales(df, "city"),
        ("Bandung", 3, 4, 211, 11),
        ("Sola", 2, 2, 10, 7),
        (None, 0, 1, 5, 0),
    )


def test_reconciliation(spark):
    extract_rows = [
        (1, None, math.nan),
        (2,),
        (3, "Solo", 1.0),
        (3,),
        (4, "Old"),
        (4,),
        (None,),
    ]
    stored_rows = [(1, "nan", math.nan, ""), (3,), (3, "Solo", 1.0), (4,), (5,)]
    aliases = "id city amount coupon"
    assert_rows(
        audits.reconcile_transactions(
            create_transactions_df(spark, aliases, *extract_rows),
            create_records_df(spark, aliases, *stored_rows),
        ),
        (2, "only_extract", 1, 0, None),
        (3, "changed", 2, 2, "city,total_amount"),
        (4, "count_differs", 2, 1, None),
        (5, "only_records", 0, 1, None),
    )


def test_key_drift(spark):
    existing_records = create_records_df(
        spark, "city coupon", ("Solo", ""), (None, None), ("Medan", "")
    )
    drift = audits.map_surrogate_keys(
        existing_records,
        create_transactions_df(spark, "city", ("Solo",), ("solo",), (None,)),
    )
    assert_rows(
        drift.filter("dimension in ('city', 'coupon')"),
        ("city", "Solo", 1, 1, "same"),
        ("city", None, 2, 3, "moved"),
        ("city", "Medan", 3, None, "dropped"),
        ("city", "solo", None, 2, "added"),
        ("coupon", "NO_COUPON", 1, 1, "same"),
    )


def test_orphan_keys(spark):
    aliases = "day customer product"
    incoming = create_transactions_df(
        spark,
        aliases,
        (date_in_2024(1), 1, None),
        (date_in_2024(2), None, 2),
        (date_in_2024(2), 1, 2),
    )
    assert_rows(
        audits.find_orphan_keys(
            incoming,
            create_records_df(
                spark, aliases, (date_in_2024(1), 1, None), (date_in_2024(1), 2, 1)
            ),
        ),
        ("date", 20240201, 2, 2),
        ("customer", None, 1, 2),
        ("product", 2, 2, 2),
    )


def test_latest_versions(spark):
    df = create_transactions_df(
        spark, "id city", (1, "A"), (None, "A"), (1, None), (1, "A"), (None, "A")
    )
    assert_rows(
        versions.get_latest_versions(df).select(
            "row_ordinal", "city", "n_copies", "n_versions"
        ),
        (2, "A", 1, 1),
        (4, "A", 3, 2),
        (5, "A", 1, 1),
    )


def test_city_history(spark):
    orders = [
        (date_in_2024(1), "B"),
        (date_in_2024(1), "A"),
        (date_in_2024(2), "A"),
        (date_in_2024(3), None),
        (date_in_2024(4), "B"),
        (date_in_2024(5), "A"),
    ]
    assert_rows(
        versions.build_city_history(
            create_transactions_df(spark, "day city", *orders, (None, "C"))
        ),
        (1, 1, "A", date_in_2024(1), date_in_2024(4), 2),
        (1, 2, "B", date_in_2024(4), date_in_2024(5), 1),
        (1, 3, "A", date_in_2024(5), None, 1),
    )


def test_column_profile(spark):
    raw_values = [("7", "é" * 50), ("7", "x" * 51), ("7.0", "NA"), (None, " ")]
    rows = [
        {"product_id": product, "delivery_time": text} for product, text in raw_values
    ]
    profile = profile_columns(create_df(spark, rows, tables.CELLS_SCHEMA))
    assert_rows(
        profile.filter("column_name in ('product_id', 'delivery_time', 'city')"),
        ("product_id", 1, 1, 0, 2, 3),
        ("delivery_time", 1, 0, 1, 3, 51),
        ("city", 4, 0, 0, 0, None),
    )


def test_tied_customers_get_equal_rfm_scores(spark):
    orders = [
        (1, date_in_2024(1, 1), -5.0),
        (2, date_in_2024(1, 1), 0.3),
        (3, date_in_2024(1, 2), 0.1),
        (3, date_in_2024(1, 9), 0.2),
    ]
    orders += [
        (4, date_in_2024(1, 9), 7.0),
        (5, date_in_2024(1, 10), 8.0),
        (5, date_in_2024(6), math.nan),
        (None, date_in_2024(7), 1.0),
    ]
    assert_rows(
        customers.compute_rfm_scores(
            create_transactions_df(spark, "customer day amount", *orders)
        ),
        (1, 9, 1, -5, 1, 1, 1),
        (2, 9, 1, 0.3, 1, 1, 2),
        (3, 1, 2, 0.3, 3, 5, 2),
        (4, 1, 1, 7, 3, 1, 4),
        (5, 0, 1, 8, 5, 1, 5),
    )


def test_calendar_rollup(spark):
    orders = [
        (1, date_in_2024(1, 31), 1.0),
        (1, date_in_2024(1, 31), 2.0),
        (1, date_in_2024(2), 1e35),
        (None, date_in_2024(2, 2), 4.0),
    ]
    assert_rows(
        sales.build_calendar_rollup(
            create_transactions_df(spark, "customer day amount", *orders)
        ),
        ("day", 2024, 1, 31, 2, 1, 3),
        ("day", 2024, 2, 1, 1, 1, None),
        ("day", 2024, 2, 2, 1, 0, 4),
        ("month", 2024, 1, None, 2, 1, 3),
        ("month", 2024, 2, None, 2, 1, 4),
        ("year", 2024, None, None, 4, 1, 7),
        ("total", None, None, None, 4, 1, 7),
    )


def test_net_sales(spark, destination):
    orders = create_transactions_df(
        spark, "id amount", (1, 5.0), (1, 100.0), (2, 0.3), (3, 9.0), (3, 0.0), (4, 7.0)
    )
    valid_refunds = [
        (1, 1, date_in_2024(1, 5), 60.0),
        (2, 1, date_in_2024(2), 50.0),
        (3, 2, date_in_2024(2), 0.1),
        (3, 2, date_in_2024(2), 0.1),
    ]
    invalid_refunds = [
        (4, 3, date_in_2024(2), 1.0),
        (5, 4, date_in_2024(1, 4), 1.0),
        (6, 4, date_in_2024(2), 0.0),
        (7, None, date_in_2024(2), 1.0),
    ]
    publish_net_sales(
        orders,
        create_df(spark, valid_refunds + invalid_refunds, tables.REFUNDS_SCHEMA),
        destination,
    )
    published = Destination(spark, destination)
    assert_rows(
        published.read(NET_SALES).drop("transaction_date", "customer_id", "product_id"),
        (1, 100, 2, date_in_2024(2), 100, 10, 0),
        (2, 0.3, 1, date_in_2024(2), 0.1, 0, 0.2),
        (4, 7, 0, None, 0, 0, 7),
    )
    assert_rows(
        published.read(REFUND_QUARANTINE).select("refund_id", "reject_reason"),
        (4, "transaction_id:no_order"),
        (5, "refund_date:before_order"),
        (6, "refund_amount:not_positive"),
        (7, "transaction_id:missing"),
    )


def test_redemptions(spark):
    offer_periods = {
        9: (date_in_2024(2), date_in_2024(2, 10), "sent"),
        8: (date_in_2024(2, 10), date_in_2024(2, 10), "sent"),
        1: (date_in_2024(2), date_in_2024(2, 12), "held_out"),
        2: (date_in_2024(2, 14), date_in_2024(3), "sent"),
        3: (date_in_2024(1, 31), date_in_2024(1, 30), "sent"),
    }
    offers = [
        (offer_id, 1, "A", start, end, None, arm)
        for offer_id, (start, end, arm) in offer_periods.items()
    ]
    redemptions = [
        (1, "A", day)
        for day in (
            date_in_2024(1, 30),
            date_in_2024(2),
            date_in_2024(2, 10),
            date_in_2024(2, 12),
            date_in_2024(2, 13),
            None,
        )
    ]
    redemptions += [
        (None, "A", date_in_2024(2)),
        (1, "a", date_in_2024(2)),
        (1, "", date_in_2024(2)),
    ]
    offers = create_df(spark, offers, tables.OFFERS_SCHEMA)
    audit = audit_redemptions(
        create_transactions_df(spark, "customer coupon day", *redemptions), offers
    )
    assert_rows(
        audit.select("row_ordinal", "status", "offer_id", "days_outside"),
        (1, "early", 9, 2),
        (2, "valid", 9, 0),
        (3, "valid", 8, 0),
        (4, "held_out", 1, 0),
        (5, "expired", 8, 3),
        (7, "anonymous", None, None),
        (8, "not_offered", None, None),
    )
