"""Test that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.conftest import LARGE_INPUT_CONF
from tillstar.catalog import QUERIES
from tillstar.definitions import load_sql

# Validated using error bounds, holdout accuracy or a brute-force reference instead of SQL.
WITHOUT_SQL = {
    "amount_model",
    "approx_amount_quantiles",
    "approx_customers_by_city_month",
    "approx_frequent_customers",
    "approx_rolling_active_customers",
    "city_stratified_sample",
    "coupon_propensity",
    "coupon_uplift",
    "customer_segments",
    "delivery_category_model",
    "product_recommendations",
    "repeat_purchase_model",
    "robust_city_trends",
    "seasonal_demand_forecast",
}

# Queries whose execution plan depends on input size or skew.
SIZE_DEPENDENT = [
    "amount_outliers",
    "carrier_speed_matrix",
    "chart_series",
    "city_spelling_clusters",
    "coupon_redemption_audit",
    "csv_ingest",
    "customer_revenue_ranking",
    "customer_running_spend",
    "dimension_lookup",
    "first_seen_order",
    "late_month_restatement",
    "latest_transactions",
    "net_sales_by_order",
    "payment_mix_by_month",
    "record_positions",
    "records_upsert",
    "sales_mart_append",
    "surrogate_key_drift",
]

CASES = [
    (name, dataset, "usual")
    for dataset in ("medium", "awkward", "empty")
    for name in sorted(QUERIES.keys() - WITHOUT_SQL)
] + [(name, "awkward", "large") for name in SIZE_DEPENDENT]


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected cases concurrently, since a single query leaves most cores idle."""
    sessions = {"usual": spark, "large": spark.newSession()}
    for key, value in LARGE_INPUT_CONF.items():
        sessions["large"].conf.set(key, value)

    def run_query(name, dataset, plan):
        return QUERIES[name](sessions[plan], data_dirs[dataset]).toArrow()

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = [test.callspec.params["case"] for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(results, data_dirs, case):
    name, dataset, _ = case
    assert_same_rows(
        results[case].result(), run_sql(load_sql(name), data_dirs[dataset])
    )
