"""End-to-end tests from CSV input to published marts and charts, with hand-computed expected values."""

from itertools import cycle

import pytest

from tests.examples import SAMPLE_CSV_LINES, make_csv_line, write_export
from tillstar.plans.dashboard import CHART_SERIES, refresh_dashboard
from tillstar.plans.records import RECORDS
from tillstar.plans.refresh import RefreshOptions, refresh_marts
from tillstar.reports import series, summaries, trend
from tillstar.sources.destination import Destination


def collect_in_file_order(published, table_name):
    df = published.read(table_name).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    return [tuple(row)[:-2] for row in df.orderBy("file_name", "row_index").collect()]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    source = write_export(base_dir / "six.csv", SAMPLE_CSV_LINES)
    destination = str(base_dir / "published")
    refresh_marts(spark, source, destination, RefreshOptions(ordered=True))
    refresh_dashboard(spark, source, destination)
    return Destination(spark, destination)


@pytest.mark.parametrize(
    ("name", "keys"),
    {
        "dim_city": {"Jakarta": 1, "Bandung": 2, "Yogyakarta": 4, "Medan": 6},
        "dim_payment_method": {"Cash on Delivery": 1, "DANA": 2, "OVO": 4},
        "dim_shipping_method": {"Tiki": 1, "JNE": 3, "GoSend": 6},
        "dim_coupon": {"GRATISONGKIR": 1, "SALE20": 2, "NO_COUPON": 3, "DISCOUNT10": 6},
        "dim_delivery_category": {
            "Cepat": 1,
            "Sedang": 2,
            "Lambat": 3,
            "Tidak Diketahui": 6,
        },
    }.items(),
)
def test_surrogate_keys_equal_first_seen_positions(published, name, keys):
    assert collect_in_file_order(published, name) == list(keys.items())


def test_dimensions_without_surrogate_keys(published):
    assert collect_in_file_order(published, "dim_product") == [(12,), (3,), (5,), (7,)]
    assert collect_in_file_order(published, "dim_customer") == [(1,), (2,), (3,), (4,)]
    assert [row[1:] for row in collect_in_file_order(published, "dim_date")] == [
        (20240105, 2024, 1, 5),
        (20240210, 2024, 2, 10),
        (20240229, 2024, 2, 29),
        (20240401, 2024, 4, 1),
        (20240430, 2024, 4, 30),
    ]


def test_fact_tables(published):
    third_sale = (103, 1, 5, 20240210, 1, 150.0, "DANA", "JNE", "4-5 hari", None, 1.5)
    assert collect_in_file_order(published, "fact_sales")[2] == third_sale
    payment_keys = [
        row[3:5] for row in collect_in_file_order(published, "fact_payment")
    ]
    assert payment_keys == [(1, 1), (2, 2), (2, 3), (4, 3), (2, 2), (4, 6)]
    shipping_keys = [
        row[2:] for row in collect_in_file_order(published, "fact_shipping")
    ]
    assert shipping_keys == [
        (1, 1, 1),
        (2, 1, 2),
        (1, 3, 3),
        (4, 3, 1),
        (2, 1, 2),
        (6, 6, 6),
    ]


def test_charts(published):
    charts = {chart.report: chart for chart in published.read(CHART_SERIES).collect()}
    assert {
        name: list(zip(chart.labels, chart["values"])) for name, chart in charts.items()
    } == {
        "monthly_sales": [("2024-01", 300), ("2024-02", 500), ("2024-04", 600)],
        "sales_by_city": [
            ("Bandung", 450),
            ("Jakarta", 250),
            ("Medan", 350),
            ("Yogyakarta", 350),
        ],
        "avg_amount_by_payment": [
            ("Cash on Delivery", 100),
            ("DANA", 200),
            ("OVO", 350),
        ],
        "avg_duration_by_shipping": [("GoSend", None), ("JNE", 2.5), ("Tiki", 1.67)],
        "delivery_distribution": [
            ("1 hari", 1),
            ("1 minggu", 1),
            ("2-3 hari", 2),
            ("4-5 hari", 1),
            ("same day", 1),
        ],
        "coupon_usage": [("Menggunakan Kupon", 4), ("Tidak Menggunakan Kupon", 2)],
    }
    predictions = charts.pop("monthly_sales").predictions
    assert predictions == pytest.approx([342.86, 435.71, 621.43], abs=0.005)
    assert all(chart.predictions is None for chart in charts.values())


def test_chart_pagination_preserves_all_points(published):
    points_df = series.build_chart_points(published.read(RECORDS))
    pages_df = series.to_lists(points_df, points_per_page=2)
    assert max(len(page.labels) for page in pages_df.collect()) == 2
    assert set(series.unpack_pages(pages_df).collect()) == set(points_df.collect())


def test_trend(published):
    records_df = published.read(RECORDS)
    assert trend.compute_trend_coefficients(records_df).first().slope == pytest.approx(
        7800 / 7
    )
    single_month_df = records_df.filter("id <= 2")
    assert trend.compute_trend_coefficients(single_month_df).collect() == [
        (1, 0.0, 300.0)
    ]
    assert trend.sales_trend(single_month_df).collect() == [("2024-01", 300.0, 300.0)]


def test_null_check_counts_every_stored_record_as_having_a_coupon(published):
    counts = summaries.coupon_counts(published.read(RECORDS)).collect()
    assert [row.n_by_null_test for row in counts] == [6, 0]


def test_purchase_labels(published):
    first_row = (
        summaries.add_purchase_labels(published.read(RECORDS)).filter("id = 1").first()
    )
    assert first_row.label == "Jakarta - 2024-01-05 - Rp100.00"


def test_members_first_seen_in_later_rows_get_sparse_surrogate_keys(
    spark, tmp_path, destination
):
    # Surrogate keys from a reference warehouse, and its products in first-seen order.
    cities = {
        1: "Jakarta",
        2: "Bandung",
        4: "Yogyakarta",
        8: "Medan",
        14: "Makassar",
        65: "Denpasar",
        86: "Surabaya",
    }
    payment_methods = {
        1: "Cash on Delivery",
        2: "DANA",
        3: "Transfer Bank",
        4: "OVO",
        14: "GoPay",
    }
    carriers = {1: "Tiki", 3: "JNE", 5: "GrabExpress", 6: "POS Indonesia", 11: "GoSend"}
    coupon_codes = {1: "GRATISONGKIR", 2: "SALE20", 3: "NO_COUPON", 6: "DISCOUNT10"}
    delivery_categories = {1: "Cepat", 2: "Sedang", 3: "Lambat"}
    products = [12, 3, 5, 10, 11, 4, 7, 9, 1, 8, 2, 6]

    lines = (
        make_csv_line(
            city=cities.get(position, cities[1]),
            payment_method=payment_methods.get(position, payment_methods[1]),
            shipping_method=carriers.get(position, carriers[1]),
            coupon_code=coupon_codes.get(position, coupon_codes[1]).replace(
                "NO_COUPON", ""
            ),
            delivery_time={2: "2-3 hari", 3: "4-5 hari"}.get(position, "1 hari"),
            product_id=product,
        )
        for position, product in zip(range(1, 87), cycle(products))
    )
    source = write_export(tmp_path / "sales.csv", lines)
    refresh_marts(spark, source, destination, RefreshOptions(ordered=True))

    published = Destination(spark, destination)
    assert collect_in_file_order(published, "dim_product") == [
        (product,) for product in products
    ]
    for name, members in {
        "dim_city": cities,
        "dim_city_shipping": cities,
        "dim_payment_method": payment_methods,
        "dim_shipping_method": carriers,
        "dim_coupon": coupon_codes,
        "dim_delivery_category": delivery_categories,
    }.items():
        assert collect_in_file_order(published, name) == [
            (member, key) for key, member in members.items()
        ]
