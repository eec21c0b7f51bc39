"""Tests for publishing, CSV export, table maintenance and the shared scratch directory."""

import csv
from pathlib import Path

import pytest

from tests.comparison import collect_row_counts
from tests.examples import create_df, make_transaction, transactions
from tillstar.errors import ConflictError, MissingInputError
from tillstar.plans.maintenance import compact_table, find_unused_folders
from tillstar.plans.published import export_csv
from tillstar.runtime.limits import BROADCAST_BYTES, fits_size_limit
from tillstar.runtime.scratch import job_scratch, materialize
from tillstar.sources.destination import Destination


def publish(published, name, n_rows):
    published.publish({name: published.write(published.spark.range(n_rows), name)})


def read_csv_rows(published, name):
    """Yield a table's CSV rows in file name order, as a non-Spark consumer would read them."""
    (folder,) = published.folders(published.table(name))
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            yield from csv.DictReader(file)


def test_writes_are_not_visible_until_published(spark, destination):
    writer = Destination(spark, destination)
    table = writer.write(spark.range(3), "numbers")
    with pytest.raises(MissingInputError):
        Destination(spark, destination).read("numbers")
    writer.publish({"numbers": table})
    assert Destination(spark, destination).read("numbers").count() == 3


def test_reads_have_snapshot_isolation(spark, destination):
    published = Destination(spark, destination)
    publish(published, "numbers", 3)
    snapshot_df = published.read("numbers")
    publish(published, "numbers", 5)
    assert (snapshot_df.count(), published.read("numbers").count()) == (3, 5)
    assert published.open(release=1).read("numbers").count() == 3


def test_concurrent_writers_conflict_only_on_same_table(spark, destination):
    first, second, third = (Destination(spark, destination) for _ in range(3))
    publish(first, "a", 1)
    publish(second, "b", 2)
    with pytest.raises(ConflictError):
        publish(third, "a", 3)
    published = Destination(spark, destination)
    assert {name: published.read(name).count() for name in published.tables} == {
        "a": 1,
        "b": 2,
    }


def test_destination_supports_uri_with_special_characters(spark, tmp_path):
    destination = f"file://{tmp_path}/sales 100% é/"
    for n_rows in range(11):
        publish(Destination(spark, destination), "numbers", n_rows)
    numbers_df = Destination(spark, destination).read("numbers")
    assert numbers_df.count() == 10
    assert fits_size_limit(numbers_df, BROADCAST_BYTES)


def test_append_rejects_schema_mismatch(spark, destination):
    published = Destination(spark, destination)
    publish(published, "numbers", 1)
    with pytest.raises(ConflictError):
        published.extended("numbers", spark.range(1).toDF("other"))


def test_csv_export_overwrites_with_sorted_standard_csv(
    spark, destination, as_if_large
):
    cities = [
        'Solo, "Kota"',
        " pad ",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "a\\",
        "NA",
        "#é",
    ] * 5
    df = transactions(
        spark, (make_transaction(city=city, total_amount=0.1 + 0.2) for city in cities)
    )
    export_csv(df.limit(3), destination, "sales", "row_ordinal")
    export_csv(df.repartition(5), destination, "sales", "row_ordinal")

    published = Destination(spark, destination)
    assert collect_row_counts(published.read("sales")) == collect_row_counts(df)
    actual = [
        (row["city"], row["transaction_date"])
        for row in read_csv_rows(published, "sales")
    ]
    assert actual == [(city, "2024-01-05") for city in cities]


def test_single_column_null_round_trips_through_csv(spark, destination):
    published = Destination(spark, destination)
    ids_df = create_df(spark, zip([1, None]), "customer_id bigint")
    assert collect_row_counts(
        published.read(published.write(ids_df, "ids", "csv"))
    ) == collect_row_counts(ids_df)


def test_compaction_preserves_rows_and_leaves_old_folders_unused(spark, destination):
    published = Destination(spark, destination)
    for n_rows in (2, 0, 3, 4):
        published.publish({"log": published.extended("log", spark.range(n_rows))})
    counts_before = collect_row_counts(published.read("log"))

    assert compact_table(spark, destination, "log", small_bytes=1) == 0
    assert compact_table(spark, destination, "log") == 3
    compacted = Destination(spark, destination)
    assert collect_row_counts(compacted.read("log")) == counts_before

    (current_folder,) = compacted.folders(compacted.table("log"))
    all_folders = {str(path) for path in Path(destination, "log").iterdir()}
    assert set(
        find_unused_folders(spark, destination, keep_releases=1)
    ) == all_folders - {current_folder}
    assert len(find_unused_folders(spark, destination, keep_releases=2)) == 1


def test_job_cleans_up_only_its_own_scratch_tables(spark, tmp_path, with_settings):
    with_settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    with_settings({"spark.checkpoint.dir": str(tmp_path)})
    retained_df = materialize(spark.range(2), "kept")
    with job_scratch(spark):
        materialize(spark.range(2), "passing")
        assert list(tmp_path.rglob("passing-*"))
    assert not list(tmp_path.rglob("passing-*"))
    assert retained_df.count() == 2
