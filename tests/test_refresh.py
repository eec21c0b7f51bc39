"""Test that a refresh is atomic and can resume from any step. Invalid records are synthetic."""

from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from tests.comparison import collect_row_counts
from tests.examples import (
    SAMPLE_CSV_LINES,
    track_scanned_rows,
    make_csv_line,
    make_transaction,
    transactions,
    write_export,
)
from tillstar.errors import ConflictError, InvalidRecordsError, MissingInputError
from tillstar.plans.maintenance import find_unused_folders
from tillstar.plans.published import audit_referential_integrity, read_star_schema
from tillstar.plans.refresh import (
    Refresh,
    RefreshOptions,
    publish_marts,
    read_extract,
    refresh_marts,
)
from tillstar.runtime import files
from tillstar.sources.destination import Destination
from tillstar.warehouse.dimensions import build_dimension
from tillstar.warehouse.marts import MARTS, SALES

SALES_ONLY = RefreshOptions(marts=("sales",))


@pytest.fixture
def dirty_export(tmp_path):
    lines = [
        make_csv_line(transaction_date="2024-02-30"),
        make_csv_line(total_amount="Rp5"),
        '1,"open',
        make_csv_line(transaction_date="5/1/2024", city="Bogor"),
        make_csv_line(city=None, customer_id="NA"),
        make_csv_line(transaction_date="2024-01-05 10:00:00"),
    ]
    return write_export(tmp_path / "dirty.csv", lines)


def collect_published_tables(spark, destination):
    published = Destination(spark, destination)
    return {name: collect_row_counts(published.read(name)) for name in published.tables}


def test_publish_scans_twice_for_all_dimensions_and_once_per_fact(spark, destination):
    sales_df, rows_scanned = track_scanned_rows(
        transactions(spark, [make_transaction()])
    )
    publish_marts(sales_df, destination)
    assert rows_scanned.value == 2 + len(MARTS)


def test_last_position_needs_no_extra_scan_of_valid_rows(spark, destination):
    sales_df, rows_scanned = track_scanned_rows(
        transactions(spark, [make_transaction()])
    )
    run = Refresh(spark, destination, RefreshOptions(("sales",), keep_positions=True))
    run.build(sales_df, transactions(spark, []))
    assert (run.journal.notes["last_position"], rows_scanned.value) == (1, 3)


@pytest.mark.parametrize("dated", [[], [False], [True, False], [False, True, True]])
def test_append_offset_includes_rows_with_null_dates(spark, destination, dated):
    sales = (
        make_transaction() if has_date else make_transaction(transaction_date=None)
        for has_date in dated
    )
    options = RefreshOptions(("sales",), keep_positions=True)
    publish_marts(transactions(spark, sales), destination, options)
    assert Destination(spark, destination).notes[SALES.offset_note] == len(dated)


@pytest.mark.parametrize("ordered", [False, True])
def test_shared_scan_preserves_edge_case_dimension_members(spark, destination, ordered):
    days = [
        date.max,
        date.min,
        date(1582, 10, 10),
        date(1969, 12, 31),
        date(1970, 1, 2),
    ]
    ids = [2**63 - 1, -(2**63), None, 0, 1]
    texts = ["1", "", None, "01", " 1"]
    sales_df = transactions(
        spark,
        (
            make_transaction(
                transaction_date=day,
                customer_id=n,
                product_id=n,
                city=text,
                coupon_code=text,
            )
            for day, n, text in 2 * list(zip(days, ids, texts))
        ),
    )
    publish_marts(sales_df, destination, RefreshOptions(ordered=ordered))
    published = Destination(spark, destination)
    for mart in MARTS.values():
        assert published.read(mart.fact_table).count() == 10
        for name, dimension in mart.dimensions.items():
            expected = build_dimension(sales_df, dimension)
            actual = published.read(name)
            assert (actual.dtypes, collect_row_counts(actual)) == (
                expected.dtypes,
                collect_row_counts(expected),
            )


def test_csv_refresh_is_idempotent_and_preserves_referential_integrity(
    spark, dirty_export, destination
):
    options = RefreshOptions(file_format="csv", on_invalid="reject")
    refresh_marts(spark, dirty_export, destination, options)
    snapshot = collect_published_tables(spark, destination)
    refresh_marts(spark, dirty_export, destination, options)
    assert collect_published_tables(spark, destination) == snapshot
    assert (
        snapshot["dim_date"]
        == snapshot["dim_date_payment"]
        == snapshot["dim_date_shipping"]
    )

    published = Destination(spark, destination)
    audit_df = audit_referential_integrity(published, MARTS.values()).drop(
        "mart", "table_name", "n_members"
    )
    assert collect_row_counts(audit_df) == {(0, 0, 0, 0): 12}
    (folder,) = published.folders(published.table("dim_date_shipping"))
    (csv_text,) = (path.read_text() for path in Path(folder).glob("*.csv"))
    assert (
        csv_text
        == "transaction_date,date_id,year,month,day\n2024-01-05,20240105,2024,1,5\n"
    )


def test_invalid_records_are_quarantined_without_shifting_positions(
    spark, dirty_export, destination
):
    refresh_marts(
        spark,
        dirty_export,
        destination,
        RefreshOptions(("sales",), on_invalid="reject"),
    )
    published = Destination(spark, destination)
    quarantined_rows = (
        published.read("quarantine_sales").orderBy("row_ordinal").collect()
    )
    assert [(row.row_ordinal, row.reject_reason) for row in quarantined_rows] == [
        (1, "transaction_date:malformed"),
        (2, "total_amount:malformed"),
        (3, "record:broken"),
        (4, "transaction_date:malformed"),
    ]
    assert quarantined_rows[2].line_text == '1,"open'
    star_df = read_star_schema(published, SALES)
    assert set(collect_row_counts(star_df, "customer_id", "city", "city_id")) == {
        (None, None, 5),
        (1, "Bandung", 6),
    }


def test_extract_accepts_custom_date_formats(spark, dirty_export, destination):
    run = Refresh(spark, destination, RefreshOptions(date_layouts=("d/M/yyyy",)))
    run.extract(dirty_export)
    assert run.count_rejected() == 3


def test_invalid_input_leaves_published_mart_unchanged(
    spark, export, dirty_export, destination
):
    refresh_marts(spark, export, destination, SALES_ONLY)
    snapshot = collect_published_tables(spark, destination)
    with pytest.raises(
        InvalidRecordsError, match=r"4 invalid.*transaction_date:malformed \(2\)"
    ):
        refresh_marts(spark, dirty_export, destination, SALES_ONLY)
    assert collect_published_tables(spark, destination) == snapshot


def test_staged_extracts_are_isolated_per_run(spark, export, destination, caplog):
    Refresh(spark, destination, run_id="yesterday").extract(export)
    current_run = Refresh(spark, destination, run_id="today")
    with pytest.raises(MissingInputError):
        current_run.transform()
    assert not current_run.transform(on_missing="skip")
    assert not current_run.load(on_missing="skip")
    assert "no staged extract" in caplog.text
    assert not Destination(spark, destination).tables


def test_restart_skips_completed_steps(spark, export, destination, monkeypatch):
    options = RefreshOptions(marts=("sales",), file_format="csv")
    original_write = Destination.write
    write_attempts = []

    def fail_first_dim_product_write(self, df, name, file_format):
        write_attempts.append(name)
        if name == "dim_product" and write_attempts.count(name) == 1:
            raise OSError
        return original_write(self, df, name, file_format)

    def resume_run():
        return Refresh(spark, destination, options, "night")

    monkeypatch.setattr(Destination, "write", fail_first_dim_product_write)
    resume_run().extract(export)
    write_export(Path(export), SAMPLE_CSV_LINES[:1])
    with pytest.raises(OSError):
        resume_run().transform()
    resume_run().transform()
    assert not resume_run().load(only=["dim_date", "dim_city", "fact_sales"])
    assert not Destination(spark, destination).tables

    for _ in range(2):
        refresh_marts(spark, export, destination, options, "night")
    published = Destination(spark, destination)
    assert sorted(write_attempts) == sorted([*SALES.tables, "dim_product"])
    assert (published.release, published.read("fact_sales").count()) == (1, 6)


def test_current_directories_contain_only_latest_load(
    spark, export, destination, monkeypatch
):
    options = RefreshOptions(marts=("sales",), file_format="csv")

    def refresh_and_count_rows(n_records: int) -> int:
        write_export(Path(export), SAMPLE_CSV_LINES[:n_records])
        refresh_marts(spark, export, destination, options)
        assert read_extract(spark, destination, options).count() == n_records
        return spark.read.csv(f"{destination}/current/fact_sales", header=True).count()

    assert (refresh_and_count_rows(6), refresh_and_count_rows(2)) == (6, 2)
    assert not Destination(spark, destination).written()

    # A new process also replaces the previous load, but leaves its cleanup to the retention policy.
    monkeypatch.setattr(files, "_own_folders", defaultdict(set))
    assert refresh_and_count_rows(0) == 0
    assert (
        Destination(spark, destination).open(release=2).read("fact_sales").count() == 2
    )
    assert (
        len(find_unused_folders(spark, destination, keep_releases=1))
        == len(SALES.tables) + 1
    )


def test_retry_recovers_from_interrupted_directory_moves(
    spark, export, destination, monkeypatch
):
    refresh_marts(spark, export, destination, SALES_ONLY)
    write_export(Path(export), SAMPLE_CSV_LINES[:1])
    original_move = files.FileSystem.move

    def fail_dim_city_move(self, source, target):
        if target.endswith("current/dim_city"):
            raise OSError
        original_move(self, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files.FileSystem, "move", fail_dim_city_move)
        refresh_marts(spark, export, destination, SALES_ONLY, "night")
    assert collect_row_counts(
        read_star_schema(Destination(spark, destination), SALES), "city"
    ) == {("Jakarta",): 1}
    refresh_marts(spark, export, destination, SALES_ONLY, "night")
    assert spark.read.parquet(f"{destination}/current/dim_city").collect() == [
        ("Jakarta", 1)
    ]


def test_run_rejects_changed_source_or_options_and_invalid_run_id(
    spark, export, dirty_export, destination
):
    Refresh(spark, destination, SALES_ONLY, "night").extract(export)
    with pytest.raises(ConflictError):
        Refresh(spark, destination, SALES_ONLY, "night").extract(dirty_export)
    with pytest.raises(ConflictError):
        Refresh(spark, destination, RefreshOptions(), "night")
    with pytest.raises(ValueError):
        Refresh(spark, destination, SALES_ONLY, "../night")


def test_audit_detects_stale_and_duplicate_dimension_rows(spark, export, destination):
    refresh_marts(spark, export, destination, SALES_ONLY)
    published = Destination(spark, destination)
    stale_df = spark.sql(
        "values ('Bandung', 2L), ('Bandung', 2L), ('Solo', 9L) as (city, city_id)"
    )
    published.publish({"dim_city": published.write(stale_df, "dim_city")})
    (city_audit,) = (
        audit_referential_integrity(published, [SALES])
        .filter("table_name = 'dim_city'")
        .collect()
    )
    assert city_audit[2:] == (3, 1, 1, 3, 4)
