"""Generate small input tables with many edge-case values. All rows are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.schema import PARSED_COLUMNS, TRANSACTION_COLUMNS
from tillstar.sources import tables

GUEST_CUSTOMER_ID = 7
CITIES = [
    *["Bandung"] * 6,
    *["Medan"] * 3,
    *(
        None,
        "",
        " ",
        "nan",
        "NA",
        "bandung",
        " Bandung",
        "Bandun",
        "Bandu",
        "Banndung",
        "x",
    ),
    *('Solo, "Kota Lama"', "Brébes", "Brébes", "Ｍedan", "\U0001f3d9 Kota", "a\\b"),
]
PAYMENT_METHODS = ["DANA", "DANA", "DANA", "OVO", "OVO", "ovo", "", "nan", None]
CARRIERS = ["JNE", "JNE", "Tiki", "Tiki ", "nan", None]
DELIVERY_ESTIMATES = [
    *(
        "1 hari",
        "10 hari",
        "2-3 hari",
        "3-5 hari",
        "4-5 hari",
        "SEMINGGU",
        "7 hari",
        "same day",
    ),
    *("٣ hari", "resi 900800700600", "6 jam\ntitip", "", "nan", None),
]
COUPONS = [
    None,
    None,
    None,
    None,
    "",
    " ",
    "NO_COUPON",
    "SALE20",
    "SALE20",
    "sale20",
    "nan",
]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.001,
    0.125,
    1.015,
    12_500_000.0,
]
EDGE_CASE_CELLS = [
    *(
        None,
        "",
        "NA",
        "null",
        " ",
        "abc",
        "1,5",
        "Rp5",
        "1e999",
        "+7",
        " 12 ",
        ".5",
        "5.",
        "1d",
    ),
    *(
        "9223372036854775808",
        "2024-02-30",
        "2024-1-5",
        " 2024-01-05 ",
        "2024-01-05T23:00:00-09:00",
    ),
    *("5/3/2024", "20240305", "0000-01-01", "10:00:00", "１２", "\t3"),
]
EDGE_CASE_LINES = [
    None,
    "",
    " \t",
    '1,"open',
    '1,"a"b,3',
    ",",
    "1,2",
    '""',
    "," * 20,
    'a"b,2',
]


def write(output_dir: Path, n_rows: int = 900, seed: int = 11) -> None:
    rng = random.Random(seed)
    transactions = _generate_transactions(rng, n_rows, first_id=0)
    purchase_records = [
        _mutate_row(rng, row) for row in transactions[: n_rows * 3 // 4]
    ]
    purchase_records += _generate_transactions(rng, n_rows // 20, first_id=-n_rows)
    purchase_records = [
        row
        for row in purchase_records
        if all(row[name] is not None for name in PARSED_COLUMNS)
    ]
    raw_rows = [_to_raw_cells(rng, row) for row in transactions]
    datasets = {
        "shop_transactions": (
            tables.TRANSACTIONS_SCHEMA,
            _assign_sequence_numbers(rng, transactions, "row_ordinal"),
        ),
        "purchase_records": (
            tables.RECORDS_SCHEMA,
            _assign_sequence_numbers(rng, purchase_records, "id"),
        ),
        "transaction_feed": (tables.FEED_SCHEMA, _generate_feed(rng, n_rows)),
        "import_rows": (
            tables.CELLS_SCHEMA,
            _assign_sequence_numbers(rng, raw_rows, "row_ordinal"),
        ),
        "export_lines": (
            tables.LINES_SCHEMA,
            _assign_sequence_numbers(
                rng, _generate_csv_lines(rng, raw_rows), "line_id"
            ),
        ),
        "coupon_offers": (
            tables.OFFERS_SCHEMA,
            _assign_sequence_numbers(
                rng, _generate_offers(rng, transactions), "offer_id"
            ),
        ),
        "sale_refunds": (tables.REFUNDS_SCHEMA, _generate_refunds(rng, transactions)),
    }
    for name, (schema, rows) in datasets.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")


def _generate_transactions(
    rng: random.Random, n_rows: int, first_id: int
) -> list[dict]:
    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    rows = []
    for row_id in range(first_id, first_id + n_rows):
        day_offset = rng.choice([424, rng.randrange(200), rng.randrange(250, 600)])
        transaction_date = date(2023, 1, 1) + timedelta(day_offset)
        typical_amount = rng.randrange(-2_000, 50_000) / 100
        row = {
            "transaction_id": maybe_null(rng.choice([row_id, row_id, row_id - 3, 5])),
            "customer_id": maybe_null(
                rng.choice([GUEST_CUSTOMER_ID, rng.randrange(30), row_id // 9])
            ),
            "transaction_date": maybe_null(transaction_date),
            "total_amount": (
                rng.choice(EDGE_CASE_AMOUNTS) if rng.random() < 0.15 else typical_amount
            ),
            "payment_method": rng.choice(PAYMENT_METHODS),
            "shipping_method": rng.choice(CARRIERS),
            "delivery_time": rng.choice(DELIVERY_ESTIMATES),
            "coupon_code": rng.choice([*COUPONS, f"ONCE{row_id}"]),
            "city": rng.choice([*CITIES, f"Kota {row_id // 50}"]),
            "product_id": maybe_null(
                rng.choice([1, rng.randrange(8), rng.randrange(40)])
            ),
            "sales_factor": maybe_null(
                rng.choice([1.0, 1.0, 0.85, 1.5, 0.0, math.nan])
            ),
        }
        rows.append(rng.choice(rows) if rows and rng.random() < 0.05 else row)
    return rows


def _mutate_row(rng: random.Random, row: dict) -> dict:
    (random_row,) = _generate_transactions(rng, 1, 0)
    return row | {
        name: random_row[name] for name in TRANSACTION_COLUMNS if rng.random() < 0.03
    }


def _assign_sequence_numbers(
    rng: random.Random, rows: list[dict], column: str
) -> list[dict]:
    numbered_rows, seq_no = [], 0
    for row in rows:
        seq_no += rng.choices([1, 2, 5_000, 1 << 30], weights=[80, 17, 2.5, 0.5])[0]
        numbered_rows.append({column: seq_no, **row})
    return numbered_rows


def _generate_feed(rng: random.Random, n_rows: int) -> list[dict]:
    rows, current_time = [], datetime(2024, 9, 28, 22)
    for row in _generate_transactions(rng, n_rows // 2, first_id=n_rows * 2 // 3):
        current_time += timedelta(minutes=rng.choice([0, 1, 15, 30, 30, 31, 240]))
        lateness = timedelta(minutes=rng.choice([0, 0, 0, 0, 45, 9_000]))
        rows.append({"entered_at": current_time - lateness, **row})
    rows = [{"seq_no": 2 * index + 1, **row} for index, row in enumerate(rows)]
    return rows + rng.sample(rows, len(rows) // 10)


def _jitter_date(
    rng: random.Random, base_date: date | None, day_offsets: list[int]
) -> date | None:
    return (
        base_date + timedelta(rng.choice(day_offsets))
        if base_date and rng.random() > 0.05
        else None
    )


def _generate_offers(rng: random.Random, transactions: list[dict]) -> list[dict]:
    rows = []
    for sale in rng.choices(transactions, k=len(transactions)):
        start = _jitter_date(
            rng, sale["transaction_date"], [-25_000, -40, -30, -3, 0, 0, 1, 9]
        )
        end = _jitter_date(rng, start, [-1, 0, 0, 2, 3, 30, 30, 30, 30, 30, 30, 27_000])
        arm = rng.choice(["sent", "sent", "sent", "held_out", "held_out", "Sent", None])
        rows.append(
            sale | {"valid_from": start, "valid_to": end, "tier": None, "arm": arm}
        )
    return rows + rows[::9]


def _generate_refunds(rng: random.Random, transactions: list[dict]) -> list[dict]:
    rows = [
        {
            "transaction_id": rng.choice([sale["transaction_id"]] * 9 + [-77]),
            "refund_date": _jitter_date(rng, sale["transaction_date"], [-1, 0, 5, 400]),
            "refund_amount": rng.choice(
                [sale["total_amount"], 20.1, rng.choice(EDGE_CASE_AMOUNTS)]
            ),
            "reason": rng.choice(["damaged", None]),
        }
        for sale in rng.choices(transactions, k=len(transactions) // 2)
    ]
    rows = _assign_sequence_numbers(rng, rows, "refund_id")
    return rows + rows[::9]


def _to_raw_cells(rng: random.Random, row: dict) -> dict:
    cells = {name: None if value is None else str(value) for name, value in row.items()}
    return cells | {
        name: rng.choice(EDGE_CASE_CELLS) for name in cells if rng.random() < 0.06
    }


def _generate_csv_lines(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    """Generate CSV lines, some malformed, for files with varying header order, width and quoting."""

    def to_csv_line(values) -> str:
        fields = [(value or "").replace("\n", " ") for value in values]
        return ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if "," in field or rng.random() < 0.1
                else field
            )
            for field in fields
        )

    columns = list(TRANSACTION_COLUMNS)
    file_specs = {
        "b.csv": ("", columns, 0.5),
        "B 1+1%.csv": ("﻿", columns[::-1], 0.2),
        "a.csv": ("", ["channel", *columns, "city"], 0.15),
        "é.csv": ("", [name for name in columns if name != "coupon_code"], 0.1),
        "bad header.csv": ('"x"y', columns, 0.01),
        "header only.csv": ("", columns, 0),
    }
    rows = []
    for file_name, (prefix, header, fraction) in file_specs.items() if raw_rows else ():
        lines = [" ", prefix + to_csv_line(header)]
        for record in rng.sample(raw_rows, int(len(raw_rows) * fraction)):
            if rng.random() < 0.08:
                lines.append(rng.choice([*EDGE_CASE_LINES, to_csv_line(header)]))
            else:
                lines.append(to_csv_line(map(record.get, header)))
        rows += [{"file_name": file_name, "line_text": line} for line in lines]
    return rows
