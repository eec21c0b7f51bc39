"""Test streaming jobs with late, duplicate and updated rows, restarting between input batches."""

import os
from datetime import date, datetime, timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import collect_row_counts
from tests.examples import (
    arrival,
    make_csv_line,
    feed,
    make_transaction,
    transactions,
    write_export,
    write_feed,
)
from tillstar.errors import HiddenFilesError
from tillstar.plans import maintenance
from tillstar.plans.append import append_to_mart, merge_dimensions
from tillstar.plans.refresh import RefreshOptions, publish_marts
from tillstar.sources.destination import Destination
from tillstar.streaming import activity, exports, marts, sales
from tillstar.streaming.batches import read_feed
from tillstar.warehouse.dimensions import CUSTOMER
from tillstar.warehouse.marts import SHIPPING

SUNDAY_NIGHT = datetime(2024, 5, 5, 23, 20)


@pytest.fixture
def deliver(spark, tmp_path, destination, with_settings):
    """Return a helper that writes feed rows, processes all available input and opens the destination."""
    with_settings({"spark.sql.shuffle.partitions": "2"})
    input_dir, file_ids = tmp_path / "inbox", count()

    def run_stream(start_query, *rows):
        if rows:
            write_feed(input_dir / f"{next(file_ids)}.parquet", list(rows))
        start_query(read_feed(spark, str(input_dir)), destination).awaitTermination()
        return Destination(spark, destination)

    return run_stream


@pytest.mark.parametrize("fails", ["before publishing", "after publishing"])
def test_batch_replay_is_idempotent(deliver, monkeypatch, fails):
    start_query = partial(marts.start_mart, mart=SHIPPING)
    first_batch = [arrival(1), arrival(2, city=None), arrival(3, transaction_date=None)]
    original_publish = Destination.publish

    def fail_publish(*args, **kwargs):
        if fails == "after publishing":
            original_publish(*args, **kwargs)
        raise OSError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Destination, "publish", fail_publish)
        deliver(start_query, *first_batch)

    published = deliver(
        start_query, *first_batch, arrival(4, city=None), arrival(5, city="Solo")
    )
    key_counts = collect_row_counts(
        published.read("fact_shipping"), "row_ordinal", "city_id"
    )
    assert key_counts == {(1, 1): 1, (2, 2): 1, (4, 2): 1, (5, 5): 1}
    assert published.read("dim_city_shipping").count() == 3
    assert collect_row_counts(published.read("quarantine_shipping_feed"), "seq_no") == {
        (3,): 1
    }


def test_stream_skips_already_appended_rows(spark, destination, deliver):
    options = RefreshOptions(marts=(SHIPPING.name,), keep_positions=True)
    publish_marts(transactions(spark, [make_transaction()]), destination, options)
    append_to_mart(feed(spark, arrival(1), arrival(2)), destination, SHIPPING)
    published = deliver(
        partial(marts.start_mart, mart=SHIPPING), *map(arrival, (1, 2, 3))
    )
    positions = collect_row_counts(published.read("fact_shipping"), "row_ordinal")
    assert positions == {(position,): 1 for position in (1, 2, 3, 4)}


def test_stream_state_stays_bounded(deliver, monkeypatch):
    monkeypatch.setattr(maintenance, "PARTS_PER_TIER", 3)
    ranges_by_batch = {
        (1, 2, 2): [(1, 2)],
        (5, 1, 3): [(1, 3), (5, 5)],
        (5, 6): [(1, 3), (5, 6)],
        (4, 7): [(1, 7)],
        (8,): [(1, 8)],
        (1, 8): [(1, 8)],
    }
    for seq_numbers, expected_ranges in ranges_by_batch.items():
        published = deliver(activity.start_carrier_windows, *map(arrival, seq_numbers))
        assert (
            sorted(published.read("seen_carrier_windows").collect()) == expected_ranges
        )
        assert len(published.table(activity.CARRIER_HOURS).parts) < 3
    assert collect_row_counts(
        activity.read_carrier_windows(published), "n_shipments"
    ) == {(8,): 6}


def test_late_sales_update_monthly_total_and_trend(spark, destination, deliver):
    sales.publish_monthly_trend(transactions(spark, [make_transaction()]), destination)
    march_sale = arrival(2, transaction_date=date(2024, 3, 1), total_amount=400.0)
    deliver(sales.start_monthly_trend, march_sale)
    published = deliver(sales.start_monthly_trend, march_sale, arrival(1))
    assert sorted(sales.read_monthly_trend(published).collect()) == [
        ("2024-01", 1, 200.0, 200.0),
        ("2024-03", 1, 400.0, 400.0),
    ]


def test_keeps_latest_version_regardless_of_arrival_order(deliver):
    null_id_row = arrival(5, transaction_id=None, city="")
    published = deliver(sales.start_city_sales, arrival(2), null_id_row)
    assert set(sales.read_city_sales(published).collect()) == {
        ("Bandung", 1, 100.0),
        ("", 1, 100.0),
    }
    deliver(sales.start_city_sales, arrival(3, city=None, total_amount=None))
    published = deliver(sales.start_city_sales, arrival(1), null_id_row)
    assert set(sales.read_city_sales(published).collect()) == {
        (None, 1, None),
        ("", 1, 100.0),
    }


def test_late_row_merges_two_sessions_across_midnight(deliver):
    def event_time(minutes):
        return SUNDAY_NIGHT + timedelta(minutes=minutes)

    first_batch = [
        arrival(seq_no, entered_at=event_time(minutes))
        for seq_no, minutes in enumerate((0, 60, 91))
    ]
    assert (
        activity.read_visits(deliver(activity.start_visits, *first_batch)).count() == 3
    )
    published = deliver(
        activity.start_visits, arrival(9, entered_at=event_time(30)), first_batch[0]
    )
    assert sorted(activity.read_visits(published).collect()) == [
        (1, event_time(0), event_time(60), 3, 300.0),
        (1, event_time(91), event_time(91), 1, 100.0),
    ]


def test_late_shipment_updates_all_six_sliding_windows(deliver):
    newer_shipment = arrival(
        2, entered_at=SUNDAY_NIGHT + timedelta(hours=2), delivery_time="4 hari"
    )
    deliver(activity.start_carrier_windows, newer_shipment)
    published = deliver(
        activity.start_carrier_windows,
        newer_shipment,
        arrival(1, entered_at=SUNDAY_NIGHT),
    )
    windows = sorted(activity.read_carrier_windows(published).collect())
    assert windows[0].window_start == datetime(2024, 5, 5, 18)
    assert [row[2:] for row in windows] == [(1, 2.0)] * 2 + [(2, 3.0)] * 4 + [
        (1, 4.0)
    ] * 2


def test_new_customer_is_inserted_once_with_first_purchase(spark, destination, deliver):
    merge_dimensions(
        transactions(spark, [make_transaction()]),
        destination,
        {CUSTOMER.table: CUSTOMER},
    )
    deliver(marts.start_new_customers, arrival(4), arrival(5, customer_id=2))
    published = deliver(marts.start_new_customers, arrival(3, customer_id=2, city=None))
    assert marts.read_new_customers(published).collect() == [
        (2, 3, date(2024, 1, 5), None)
    ]
    assert collect_row_counts(published.read(CUSTOMER.table)) == {(1,): 1, (2,): 1}


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, destination):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = sales.start_city_sales(
        read_feed(spark, str(input_dir)), destination, every="1 second"
    )
    try:
        for seq_no in (1, 2):
            staging_path = write_feed(
                tmp_path / "draft", [arrival(seq_no, transaction_id=seq_no)]
            )
            os.rename(staging_path, input_dir / f"{seq_no}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert sales.read_city_sales(Destination(spark, destination)).collect() == [
        ("Bandung", 2, 200.0)
    ]


def test_each_file_is_ingested_once_regardless_of_age(spark, tmp_path, destination):
    input_dir = tmp_path / "inbox"
    # These malformed lines are synthetic test data.
    malformed_lines = [
        '"open',
        make_csv_line(transaction_date="soon"),
        make_csv_line(product_id="x"),
    ]
    write_export(
        input_dir / "b.csv",
        [
            make_csv_line() + "\r",
            make_csv_line(delivery_time="2\rhari"),
            *malformed_lines,
        ],
    )
    exports.start_export_ingest(spark, str(input_dir), destination).awaitTermination()
    write_export(
        input_dir / "a.csv", ["7.5,2024-01-05"], header="total_amount,transaction_date"
    )
    os.utime(input_dir / "a.csv", (SUNDAY_NIGHT.timestamp(),) * 2)
    exports.start_export_ingest(spark, str(input_dir), destination).awaitTermination()
    assert sorted(
        exports.summarize_ingested_files(Destination(spark, destination)).collect()
    ) == [
        ("a.csv", 1, 0, 0, 0, 7.5),
        ("b.csv", 2, 1, 1, 1, 200.0),
    ]
    write_export(input_dir / "_late.csv", [make_csv_line()])
    with pytest.raises(HiddenFilesError, match="_late.csv"):
        exports.start_export_ingest(spark, str(input_dir), destination)
