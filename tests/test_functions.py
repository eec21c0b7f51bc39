"""Edge case tests for column expressions. The malformed strings are synthetic."""

import math
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, struct

from tests.examples import create_df
from tillstar.functions import cells, coupons, dates, delivery, money

JANUARY_5 = date(2024, 1, 5)


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_outputs(func, expected: dict, input_type="string"):
        df = create_df(spark, [(value,) for value in expected], f"value {input_type}")
        results = [result for (result,) in df.select(func("value")).collect()]
        assert dict(zip(expected, results)) == expected

    return assert_outputs


def test_missing_tokens_are_matched_exactly(check):
    unchanged = {text: text for text in (" ", "na", "NA ", "none", "0")}
    check(
        cells.null_if_missing, dict.fromkeys([*cells.MISSING_TOKENS, None]) | unchanged
    )


def test_parses_ids(check):
    valid = {"7": 7, " +007 ": 7, "-3": -3, "9223372036854775807": 2**63 - 1}
    invalid = [
        "9223372036854775808",
        "7.0",
        "1e3",
        "7L",
        "\t7",
        "7\n",
        "1 2",
        "１２",
        "-",
        " ",
        None,
    ]
    check(cells.parse_id, valid | dict.fromkeys(invalid))


def test_parses_numbers(check):
    valid = {
        "12": 12.0,
        ".5": 0.5,
        "5.": 5.0,
        " -1.25E+07 ": -12_500_000.0,
        "1e-999": 0.0,
    }
    invalid = [
        "1e999",
        "9" * 400,
        "Infinity",
        "NaN",
        "1,5",
        "Rp5",
        "1d",
        "0x1p3",
        "1e",
        ".",
        "\t1",
    ]
    check(cells.parse_number, valid | dict.fromkeys(invalid))


def test_parses_plain_dates(check):
    valid = {
        "2024-01-05": JANUARY_5,
        "2024-1-5": JANUARY_5,
        "2024-02-29": date(2024, 2, 29),
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-01",
        "24-01-05",
        " 2024-01-05",
        "2024-01-05 10:00",
    ]
    check(dates.plain_date, valid | dict.fromkeys(invalid))


def test_loose_date_ignores_time_and_time_zone(check):
    valid = [
        " 2024-1-5 ",
        "2024-01-05T23:59:00-11:00",
        "2024-01-05 pagi",
        "2024-01-05T",
    ]
    invalid = [
        "2024-01-05Z",
        "2024-01-05\t",
        "2024-01-055",
        "2024-02-30 10:00",
        "10:00:00",
        "5/1/2024",
    ]
    check(dates.loose_date, dict.fromkeys(valid, JANUARY_5) | dict.fromkeys(invalid))


def test_parses_lenient_dates(check):
    valid = ["2024-01-05 10:00", "5/1/2024", " 05/01/2024 ", "20240105"]
    invalid = [
        "1/13/2024",
        "5/1/24",
        "5/1/0000",
        "20240230",
        "2024015",
        "5/1/2024 10:00",
        None,
    ]
    check(dates.lenient_date, dict.fromkeys(valid, JANUARY_5) | dict.fromkeys(invalid))


def test_custom_date_formats_replace_defaults_and_apply_in_order(check):
    formats = ("M/d/yyyy", "dd.MM.yyyy", "MM.dd.yyyy")
    expected = dict.fromkeys(["1/5/2024", "05.01.2024", "2024-1-5"], JANUARY_5)
    expected |= dict.fromkeys(["25/3/2024", "5.1.2024", "05x01x2024", "20240105"])
    expected["01.25.2024"] = date(2024, 1, 25)
    check(lambda text: dates.lenient_date(text, formats), expected)
    for invalid_format in ("d/M/yy", "d/m/yyyy", "d/M/yyyy HH", "d/d/yyyy"):
        with pytest.raises(ValueError):
            dates.lenient_date("value", [invalid_format])


def test_date_keys_and_month_labels(check):
    check(
        dates.date_id,
        {JANUARY_5: 20240105, date(987, 12, 31): 9871231, None: None},
        "date",
    )
    labels = {JANUARY_5: "2024-01", date(987, 12, 31): "0987-12"}
    check(lambda day: dates.month_label(dates.month_number(day)), labels, "date")


def test_parses_delivery_times(check):
    expected = {
        "1 hari": ("Cepat", 1, 1),
        "10 hari": ("Cepat", 10, 10),
        "1 minggu": ("Cepat", 1, 7),
        "2-3 hari": ("Sedang", 2, 3),
        "3-5 HARI": ("Sedang", 3, 5),
        "2 minggu": ("Sedang", 2, 14),
        "±4.5 days": ("Lambat", 4, 4.5),
        "SEMINGGU": ("Lambat", None, 7),
        "resi 900800, 7 hari": ("Tidak Diketahui", 900800, 7),
        "4 hari\\5 hari": ("Lambat", 4, 5),
        "1 hari - 2 minggu": ("Cepat", 1, 14),
        "1,5 hari": ("Cepat", 1, 1.5),
        "6 jam": ("Tidak Diketahui", 6, 0.25),
        "same day": ("Tidak Diketahui", None, 0),
        "٣ hari": ("Tidak Diketahui", None, None),
        None: ("Tidak Diketahui", None, None),
    }
    parsers = (
        delivery.speed_category,
        delivery.stated_duration,
        delivery.promised_days,
    )
    check(lambda text: struct(*(parser(text) for parser in parsers)), expected)


def test_speed_category_uses_custom_rules(check):
    rules = [("express", ["jam", "hari ini"]), ("regular", ["hari"])]
    expected = {"6 JAM": "express", "Hari Ini": "express", "1 hari": "regular"}
    check(lambda text: delivery.speed_category(text, rules), expected)


def test_missing_coupon_representations(check):
    check(coupons.mart_coupon, {None: "NO_COUPON", "": "", "A": "A"})
    check(coupons.record_coupon, {None: "", "NO_COUPON": "NO_COUPON"})
    check(
        coupons.used_coupon,
        {None: False, "": False, "NO_COUPON": False, " ": True, "A": True},
    )


def test_round_to_cents_rounds_half_even_in_double_precision(check):
    expected = {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, None: None}
    check(lambda name: money.round_to_cents(col(name)), expected, "double")


def test_formats_amounts_as_rupiah(check):
    expected = {
        12_500_000.0: "Rp12500000.00",
        -5.5: "Rp-5.50",
        0.07: "Rp0.07",
        -0.0: "Rp0.00",
        -0.001: "Rp0.00",
        1.015: "Rp1.02",
        -0.125: "Rp-0.13",
        1e20: f"Rp1{'0' * 20}.00",
        1e40: f"Rp1{'0' * 40}.00",
    }
    check(money.rupiah, expected | dict.fromkeys([math.nan, math.inf, None]), "double")


def test_sums_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(3)
    amounts = [Decimal(rng.randrange(-(10**9), 10**14)) / 10_000 for _ in range(3_000)]
    amounts += [Decimal(rng.randrange(-(10**15), 10**15)) / 100 for _ in range(1_000)]
    values = [*map(float, amounts), math.nan, math.inf, None]
    df = create_df(spark, [(value,) for value in values], "total_amount double")
    for n_partitions in (1, 7):
        sums = (
            df.repartition(n_partitions)
            .agg(money.exact_sum(), money.money_sum())
            .first()
        )
        assert sums == (sum(amounts), float(sum(amounts)))


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([], None),
        ([math.nan, None], None),
        ([2e11, 0.25], 2e11 + 0.25),
        ([100_000_000_000.01] * 1_000 + [-1e11] * 1_000, 10),
        ([1e33, 0.25, -1e33], 0.25),
        ([1e35, 5.0], 5),
        ([9e33, 9e33], None),
    ],
)
def test_sum_edge_cases(spark, amounts, total):
    df = create_df(spark, [(amount,) for amount in amounts], "total_amount double")
    assert df.agg(money.money_sum(), money.exact_sum()).first() == (total, total)
