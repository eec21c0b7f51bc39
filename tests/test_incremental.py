"""Tests that appends, upserts and restatements are idempotent and write only affected data."""

from datetime import date

import pytest

from tests.comparison import collect_row_counts
from tests.examples import (
    arrival,
    make_csv_line,
    feed,
    make_transaction,
    transactions,
    write_export,
)
from tillstar.errors import ConflictError, InvalidRecordsError
from tillstar.plans import records, restatement
from tillstar.plans.append import append_to_mart, merge_dimensions, assign_positions
from tillstar.plans.refresh import RefreshOptions, publish_marts
from tillstar.sources.destination import Destination
from tillstar.warehouse.dimensions import CITY
from tillstar.warehouse.marts import SALES

APPENDABLE = RefreshOptions(marts=("sales",), keep_positions=True)


@pytest.fixture
def read(spark, destination):
    return lambda name: Destination(spark, destination).read(name)


@pytest.fixture
def parts(spark, destination):
    return lambda name: Destination(spark, destination).table(name).parts


@pytest.fixture
def stored_records(spark, destination):
    """Store IDs 1 to 6 in partitions spanning two IDs each. Transaction 20 is duplicated."""
    sales_df = transactions(
        spark, (make_transaction(transaction_id=i) for i in (10, 20, 20, 40, 50, 60))
    )
    records_df = sales_df.withColumnRenamed("row_ordinal", "id")
    records.store_records(records_df, destination, part_bits=1)
    return records_df


def test_append_matches_full_rebuild_and_preserves_existing_files(
    spark, destination, tmp_path, read
):
    existing_df = transactions(
        spark,
        [
            make_transaction(),
            make_transaction(city="Medan"),
            make_transaction(transaction_date=None),
        ],
    )
    new_member_row = arrival(
        2, city=None, customer_id=8, product_id=9, transaction_date=date(2024, 6, 1)
    )
    feed_df = feed(
        spark,
        arrival(1),
        new_member_row,
        new_member_row,
        arrival(3, transaction_date=None),
    )
    new_df = assign_positions(feed_df, after=3)

    publish_marts(existing_df, destination, APPENDABLE)
    existing_files = set(read("fact_sales").inputFiles())
    for _ in range(2):
        append_to_mart(feed_df, destination, SALES)
    assert existing_files < set(read("fact_sales").inputFiles())

    publish_marts(
        existing_df.union(new_df.distinct()), str(tmp_path / "rebuilt"), APPENDABLE
    )
    rebuilt = Destination(spark, str(tmp_path / "rebuilt"))
    for name in SALES.tables:
        assert collect_row_counts(read(name)) == collect_row_counts(rebuilt.read(name))


def test_append_rejects_mart_without_positions(spark, destination):
    publish_marts(
        transactions(spark, [make_transaction()]),
        destination,
        RefreshOptions(marts=("sales",)),
    )
    with pytest.raises(ConflictError, match="keep_positions"):
        append_to_mart(feed(spark, arrival(1)), destination, SALES)


def test_dimension_merge_inserts_null_member_once(spark, destination, read):
    merge_dimensions(
        transactions(spark, [make_transaction()]), destination, {"dim_city": CITY}
    )
    feed_df = feed(spark, arrival(1), arrival(2, city=None))
    for offset in (10, 20):
        merge_dimensions(
            assign_positions(feed_df, offset), destination, {"dim_city": CITY}
        )
    assert collect_row_counts(read("dim_city")) == {("Bandung", 1): 1, (None, 12): 1}


def test_failed_strict_reload_preserves_existing_table(
    spark, stored_records, destination, tmp_path, read
):
    lines = [make_csv_line(product_id=None), make_csv_line(transaction_id=77)]
    source = write_export(tmp_path / "sales.csv", lines)
    with pytest.raises(InvalidRecordsError, match="product_id:missing"):
        records.reload_records(spark, source, destination)
    assert collect_row_counts(read(records.RECORDS)) == collect_row_counts(
        stored_records
    )

    records.reload_records(spark, source, destination, on_invalid="reject")
    assert collect_row_counts(
        read(records.RECORDS), "id", "transaction_id", "coupon_code"
    ) == {(2, 77, ""): 1}
    assert collect_row_counts(read(records.RELOAD_QUARANTINE), "id", "line_text") == {
        (1, lines[0]): 1
    }


def test_upsert_rewrites_only_changed_partitions(
    spark, stored_records, destination, read, parts
):
    changes_df = feed(
        spark,
        arrival(1, transaction_id=20, total_amount=1.0),
        arrival(2, transaction_id=20, total_amount=2.0),
        *[arrival(3, transaction_id=20, total_amount=None)] * 2,
        *[arrival(4, transaction_id=70)] * 2,
    )
    parts_before = parts(records.RECORDS)
    result_df = records.upsert_records(changes_df, destination)
    assert collect_row_counts(
        result_df.filter("action <> 'kept'"), "id", "total_amount", "action"
    ) == {
        (2, 2.0, "updated"): 1,
        (3, 2.0, "updated"): 1,
        (10, 100.0, "inserted"): 1,
    }
    assert {
        label for label, _ in parts_before.items() & parts(records.RECORDS).items()
    } == {"0", "2"}
    assert collect_row_counts(read(records.UPSERT_QUARANTINE), "seq_no") == {(3,): 1}

    records.upsert_records(changes_df, destination)
    assert collect_row_counts(read(records.RECORDS)) == collect_row_counts(
        result_df.drop("action")
    )


def test_interrupted_upsert_preserves_existing_table(
    spark, stored_records, destination, read, monkeypatch
):
    def raise_os_error(*_):
        raise OSError

    monkeypatch.setattr(Destination, "publish", raise_os_error)
    with pytest.raises(OSError):
        records.upsert_records(
            feed(spark, arrival(1, transaction_id=20, city="Solo")), destination
        )
    assert collect_row_counts(read(records.RECORDS)) == collect_row_counts(
        stored_records
    )


def test_restatement_rewrites_only_affected_months(spark, destination, read, parts):
    sales = (
        make_transaction(transaction_id=m, transaction_date=date(2024, m, 9))
        for m in (1, 1, 2, 3)
    )
    restatement.store_by_month(transactions(spark, sales), destination)
    february_partition = parts(restatement.MONTHLY_FACT)["202402"]
    late_arrivals_df = feed(
        spark,
        arrival(
            1, transaction_id=1, transaction_date=date(2024, 3, 1), total_amount=5.0
        ),
        arrival(2, transaction_id=None, transaction_date=date(2024, 4, 1)),
    )
    assert sorted(
        restatement.restate_months(late_arrivals_df, destination).collect()
    ) == [
        ("2024-01", 2, 2, 0, 0, 200.0, 0.0),
        ("2024-03", 1, 0, 1, 2, 100.0, 105.0),
        ("2024-04", 0, 0, 1, 1, 0.0, 100.0),
    ]
    assert parts(restatement.MONTHLY_FACT)["202402"] == february_partition

    first_run_counts = collect_row_counts(read(restatement.MONTHLY_FACT))
    restatement.restate_months(late_arrivals_df, destination)
    assert collect_row_counts(read(restatement.MONTHLY_FACT)) == first_run_counts
