"""End-to-end tests that invoke the CLI as a scheduler would."""

import pytest

from tests.comparison import collect_row_counts
from tests.examples import arrival, make_csv_line, write_export, write_feed
from tillstar.cli import main
from tillstar.sources.destination import Destination

pytestmark = pytest.mark.usefixtures("spark")


def test_separate_refresh_tasks_followed_by_append(
    spark, export, destination, tmp_path, capsys
):
    refresh_args = [
        "refresh",
        export,
        destination,
        "--marts",
        "sales",
        "--keep-positions",
    ]
    for task in ("extract", "transform", "load"):
        assert not Destination(spark, destination).tables
        assert main([*refresh_args, "--run-id", "2024-05-01", "--tasks", task]) == 0

    feed_path = write_feed(tmp_path / "feed.parquet", [arrival(1, city="Solo")])
    assert main(["append", feed_path, destination, "--mart", "sales"]) == 0
    assert main(["compact", destination, "dim_city"]) == 0
    assert main(["audit", destination, "--marts", "sales"]) == 0
    assert main(["unused", destination]) == 0
    assert f"{destination}/dim_date/" in capsys.readouterr().out

    assert main(["tables", destination]) == 0
    output_rows = (line.split("\t") for line in capsys.readouterr().out.splitlines())
    table_paths = {name: paths for name, _, *paths in output_rows}
    assert ("Solo", 7) in collect_row_counts(
        spark.read.parquet(*table_paths["dim_city"])
    )


def test_refresh_parses_month_first_dates_and_multiline_fields(
    spark, destination, tmp_path
):
    line = make_csv_line(transaction_date="3/5/2024", delivery_time='"2 hari\ntitip"')
    refresh_args = [
        "refresh",
        write_export(tmp_path / "a.csv", [line]),
        destination,
        "--marts",
        "sales",
    ]
    assert main([*refresh_args, "--multi-line", "--date-layouts", "M/d/yyyy"]) == 0
    fact_sales = spark.read.parquet(f"{destination}/current/fact_sales")
    assert collect_row_counts(fact_sales, "date_id", "delivery_time") == {
        (20240305, "2 hari\ntitip"): 1
    }


def test_dashboard_upsert_and_stream_publish_tables(
    spark, export, destination, tmp_path, capsys
):
    input_dir = tmp_path / "inbox"
    write_feed(input_dir / "feed.parquet", [arrival(1)])
    assert main(["dashboard", export, destination]) == 0
    assert main(["show", destination, "chart_series"]) == 0
    assert "[2024-01, 2024-02, 2024-04]" in capsys.readouterr().out
    assert main(["upsert", str(input_dir), destination]) == 0
    assert main(["stream", str(input_dir), destination, "--job", "city-sales"]) == 0
    published = Destination(spark, destination)
    expected_counts = {"chart_series": 6, "purchase_records": 7, "sales_by_city": 1}
    assert {
        name: published.read(name).count() for name in expected_counts
    } == expected_counts


def test_restate_prints_changed_months(data_dirs, destination, tmp_path, capsys):
    feed_path = write_feed(tmp_path / "feed.parquet", [arrival(1)])
    transactions_path = f"{data_dirs['small']}/shop_transactions.parquet"
    assert (
        main(["restate", feed_path, destination, "--start-from", transactions_path])
        == 0
    )
    assert "2024-01" in capsys.readouterr().out


def test_failed_job_prints_error_and_returns_exit_code_1(destination, tmp_path, capsys):
    source_path = write_export(
        tmp_path / "bad.csv", [make_csv_line(total_amount="abc")]
    )
    assert main(["reload", source_path, destination]) == 1
    assert "total_amount:malformed (1)" in capsys.readouterr().err


def test_query_prints_or_writes_results(spark, data_dirs, destination, capsys):
    assert main(["query", data_dirs["small"], "coupon_usage"]) == 0
    assert "Menggunakan Kupon" in capsys.readouterr().out
    assert main(["query", data_dirs["small"], "preview", "--output", destination]) == 0
    assert spark.read.parquet(destination).count() == 5
