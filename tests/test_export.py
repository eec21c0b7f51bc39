"""Tests for reading CSV exports. The malformed lines are synthetic."""

import gzip
import random

import pytest

from tests.comparison import collect_row_counts
from tests.examples import (
    HEADER,
    track_scanned_rows,
    make_csv_line,
    create_df,
    write_export,
)
from tillstar.errors import HiddenFilesError, MissingInputError
from tillstar.functions.cells import MISSING_TOKENS
from tillstar.sources.export import read_export, records_from_lines
from tillstar.sources.tables import LINES_SCHEMA


def collect_in_order(df, *columns):
    return [tuple(row) for row in df.orderBy("row_ordinal").select(*columns).collect()]


def reference_split_cells(line):
    """Parse a CSV line into cells one character at a time. Return None for malformed quoting."""
    cells, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            cells, state = [*cells, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and character != '"':
            return None
        else:
            cells[-1] += character
            state = {"start": "bare", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else cells


def test_parsing_random_lines_matches_reference_parser(spark):
    rng = random.Random(5)
    tokens = ['"', '"', '""', ",", ",", "a", " ", "\\", "NA", "é"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(1, 9))) for _ in range(3_000)]
    texts.append('"' + 'long, ""note"" ' * 20_000 + '",x')
    columns = ["city", "coupon_code", "delivery_time"]
    lines = [
        (3 * index, "f.csv", text)
        for index, text in enumerate([",".join(columns), *texts])
    ]
    rng.shuffle(lines)

    expected = []
    for cells in (reference_split_cells(text) for text in texts if text.strip(" ")):
        is_malformed = cells is None or len(cells) > len(columns)
        values = (
            []
            if is_malformed
            else [None if cell in MISSING_TOKENS else cell for cell in cells]
        )
        expected.append((is_malformed, *values, *[None] * (len(columns) - len(values))))
    records_df = records_from_lines(create_df(spark, lines, LINES_SCHEMA), block_bits=7)
    assert collect_in_order(records_df, "is_broken", *columns) == expected


def test_row_ordinals_follow_file_and_line_order_across_splits(
    spark, tmp_path, with_settings, either_plan
):
    with_settings(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    rows_per_file = {
        "B 1+1%.csv": 300,
        "a.csv": 1,
        "b.csv": 0,
        "c/late.csv": 900,
        "d.csv": 40,
    }
    n_records = 0
    for name, n_rows in rows_per_file.items():
        ids = range(n_records + 1, n_records + n_rows + 1)
        suffixes = ("\n \t" if i % 7 == 0 else "" for i in ids)
        lines = (
            make_csv_line(transaction_id=i) + suffix for i, suffix in zip(ids, suffixes)
        )
        write_export(tmp_path / name, lines, header=f"\n{HEADER}")
        n_records += n_rows

    records_df = read_export(spark, str(tmp_path))
    expected = [(i, str(i)) for i in range(1, n_records + 1)]
    assert collect_in_order(records_df, "row_ordinal", "transaction_id") == expected
    assert collect_row_counts(records_df, "file_name") == {
        (name,): n for name, n in rows_per_file.items() if n
    }


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes('﻿"city",product_id\r\nSolo,1\r\n'.encode())
    (tmp_path / "2.csv").write_text(
        "product_id,channel,city,city\n2,app,Medan,Other\n3"
    )
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(b"city\n Bogor \ncity\n"))
    (tmp_path / "4.csv").write_text('city,"product_id\nSolo,4\n')
    assert collect_in_order(
        read_export(spark, str(tmp_path)), "is_broken", "city", "product_id"
    ) == [
        (False, "Solo", "1"),
        (False, "Medan", "2"),
        (False, None, "3"),
        (False, " Bogor ", None),
        (False, "city", None),
        (True, None, None),
    ]


def test_header_detection_needs_no_extra_scan(spark):
    headers = [HEADER, '\ufeff"transaction_date",city', "city,transaction_date"]
    input_rows = [(2 * n + 1, f"{n}.csv", "a,b") for n in range(3)]
    input_rows += [(2 * n, f"{n}.csv", header) for n, header in enumerate(headers)]
    lines_df, n_scanned = track_scanned_rows(create_df(spark, input_rows, LINES_SCHEMA))
    row_counts = collect_row_counts(records_from_lines(lines_df), "row_ordinal", "city")
    assert row_counts == {(1, None): 1, (2, "b"): 1, (3, "a"): 1}
    assert n_scanned.value == 2 * len(input_rows)


def test_header_is_first_non_blank_line_regardless_of_content(spark, either_plan):
    files = {
        "a.csv": [None, " ", "city,transaction_date", "transaction_date,city", "Solo"],
        "b.csv": ["city", "transaction_date", "", "Medan"],
        "c.csv": ["transaction_date"],
        "d.csv": ['city,"transaction_date', "Bogor"],
        "e.csv": ["transaction_date,city"] * 2,
        "f.csv": [""],
    }
    input_rows = [(name, text) for name, texts in files.items() for text in texts]
    lines_df = create_df(
        spark, reversed([(n, *line) for n, line in enumerate(input_rows)]), LINES_SCHEMA
    )
    records_df = records_from_lines(lines_df, block_bits=2)
    assert collect_in_order(records_df, "row_ordinal", "is_broken", "city") == [
        (1, False, "transaction_date"),
        (2, False, "Solo"),
        (3, False, "transaction_date"),
        (4, False, "Medan"),
        (5, True, None),
        (6, False, "city"),
    ]


def test_duplicate_line_id_is_allowed_for_records_but_not_headers(spark):
    header = (1, "a.csv", HEADER)
    record = (2, "a.csv", make_csv_line())
    records_df = records_from_lines(
        create_df(spark, [header, record, record], LINES_SCHEMA)
    )
    assert collect_in_order(records_df, "row_ordinal") == [(1,), (2,)]
    with pytest.raises(Exception, match="has changed"):
        records_from_lines(
            create_df(spark, [header, header, record], LINES_SCHEMA)
        ).collect()


def test_bare_carriage_return_is_not_a_line_terminator(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"delivery_time,city\r\n2\rhari,Solo\r\n\r\n3,Medan\r\r\n"
    )
    records = collect_in_order(
        read_export(spark, str(tmp_path)), "row_ordinal", "delivery_time", "city"
    )
    assert records == [(1, "2\rhari", "Solo"), (2, "3", "Medan\r")]


@pytest.mark.parametrize(
    "name", ["_late.csv", "may/.late.CSV.gz", "may/_held/on/late.csv"]
)
def test_hidden_csv_file_raises_error_with_file_name(spark, tmp_path, name):
    for file_name in (
        "a.csv",
        "_SUCCESS",
        "may/.a.csv.part",
        "_temporary/0/b.csv",
        name,
    ):
        write_export(tmp_path / file_name, [make_csv_line()])
    with pytest.raises(HiddenFilesError, match=rf"read: [^,]*/{name}$"):
        read_export(spark, str(tmp_path))


def test_detects_input_split_changes_between_scans(spark, export, with_settings):
    records_df = read_export(spark, export)
    with_settings({"spark.sql.files.maxPartitionBytes": "300"})
    with pytest.raises(Exception, match="has changed"):
        records_df.collect()


def test_parses_multi_line_records_when_enabled(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(
        b'city,product_id\n"a\r\n""b"",\\\rc",1\n \n,\n x ,2,3\n'
    )
    (tmp_path / "2.csv").write_bytes(
        '﻿product_id,city\r\n4,"d\ne"\r\n5,Solo\r\n'.encode()
    )
    (tmp_path / "3.csv").write_text("other," * 40 + "city\n" + "," * 40 + "Wide\n")
    records_df = read_export(spark, str(tmp_path), multi_line=True)
    assert collect_in_order(
        records_df, "row_ordinal", "is_broken", "city", "product_id"
    ) == [
        (1, False, 'a\r\n"b",\\\rc', "1"),
        (2, False, None, None),
        (3, True, None, None),
        (4, False, "d\ne", "4"),
        (5, False, "Solo", "5"),
        (6, False, "Wide", None),
    ]


def test_reads_single_file_export(spark, export):
    assert collect_row_counts(read_export(spark, export), "file_name") == {
        ("six.csv",): 6
    }


def test_missing_export_raises_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_export(spark, str(tmp_path / "absent"))
