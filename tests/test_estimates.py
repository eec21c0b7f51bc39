"""Tests for sketch error bounds and for stratified sample size and bias."""

import math

import pytest

from tests.comparison import assert_same_rows, run_sql
from tillstar.analytics import queries
from tillstar.analytics.estimates import stratified_sample
from tillstar.sources.tables import shop_transactions

VISITS = "(FROM shop_transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)"


@pytest.fixture(params=["large", "medium", "awkward", "empty"])
def data_dir(request, data_dirs):
    """Return each dataset's directory. Only "large" forces the sketches to approximate."""
    return data_dirs[request.param]


def fetch_sql_rows(sql, data_dir, **results):
    return [
        tuple(row.values()) for row in run_sql(sql, data_dir, **results).to_pylist()
    ]


def is_within_tolerance(estimate, expected, rel_tol, abs_tol):
    return estimate >= 1 and abs(estimate - expected) <= max(
        rel_tol * expected, abs_tol
    )


def test_distinct_customers_per_city_and_month(spark, data_dir):
    sql = f"""
        SELECT city, label, count(*), count(DISTINCT customer_id)
        FROM {VISITS}, unnest([strftime(transaction_date, '%Y-%m'), 'all']) labels(label)
        GROUP BY ALL"""
    expected = {
        (city, label): counts for city, label, *counts in fetch_sql_rows(sql, data_dir)
    }
    result = queries.approx_customers_by_city_month(spark, data_dir).collect()
    assert len(result) == len(expected)
    for city, label, n_transactions, estimate in result:
        n_rows, n_customers = expected[city, label]
        assert n_transactions == n_rows
        assert is_within_tolerance(estimate, n_customers, 0.05, 2)


def test_rolling_active_customers(spark, data_dir):
    sql = f"""
        SELECT DISTINCT transaction_date, count(*) OVER (PARTITION BY transaction_date),
            count(DISTINCT customer_id) OVER (by_day RANGE INTERVAL 29 DAYS PRECEDING),
            count(DISTINCT customer_id) OVER by_day
        FROM {VISITS}
        WINDOW by_day AS (ORDER BY transaction_date)"""
    expected = {day: counts for day, *counts in fetch_sql_rows(sql, data_dir)}
    result = queries.approx_rolling_active_customers(spark, data_dir).collect()
    assert len(result) == len(expected)
    for day, n_transactions, rolling_estimate, cumulative_estimate in result:
        assert n_transactions == expected[day][0]
        assert is_within_tolerance(rolling_estimate, expected[day][1], 0.07, 2)
        assert is_within_tolerance(cumulative_estimate, expected[day][2], 0.07, 2)


def test_percentiles_are_observed_amounts_within_rank_error(spark, data_dir):
    sql = """
        SELECT payment_method, list(total_amount ORDER BY total_amount)
        FROM shop_transactions WHERE isfinite(total_amount) GROUP BY 1"""
    amounts = dict(fetch_sql_rows(sql, data_dir))
    result = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in result} == {
        (m, p) for m in amounts for p in (25, 50, 75, 90, 99)
    }
    for method, percentile, n, estimate in result:
        rank = n * percentile / 100
        tolerance = 0.002 * n + 1
        assert n == len(amounts[method])
        min_rank = max(1, math.ceil(rank - tolerance))
        max_rank = int(rank + tolerance)
        assert estimate in amounts[method][min_rank - 1 : max_rank]


def test_frequent_customers(spark, data_dir):
    sql = """
        SELECT customer_id, count(*) FROM shop_transactions WHERE customer_id NOT NULL GROUP BY 1"""
    expected = dict(fetch_sql_rows(sql, data_dir))
    n_rows = sum(expected.values())
    result = queries.approx_frequent_customers(spark, data_dir).collect()
    assert {c for c, n in expected.items() if n >= 0.002 * n_rows} <= {
        row[0] for row in result
    }
    for customer_id, estimate, n_total in result:
        assert n_total == n_rows
        assert expected[customer_id] >= 0.001 * n_rows
        assert abs(estimate - expected[customer_id]) <= 0.001 * n_rows


def test_sample_takes_one_percent_of_each_city(spark, data_dir):
    sample_df = queries.city_stratified_sample(spark, data_dir)
    actual_sql = "SELECT city, count(DISTINCT row_ordinal) AS k, sum(weight) AS n FROM drawn GROUP BY 1"
    expected_sql = """
        SELECT city, (count(*) + 99) // 100 AS k, count(*)::DOUBLE AS n
        FROM shop_transactions GROUP BY 1"""
    assert_same_rows(
        run_sql(actual_sql, data_dir, drawn=sample_df), run_sql(expected_sql, data_dir)
    )


@pytest.mark.parametrize(
    "order", ["row_ordinal", "total_amount NULLS FIRST, row_ordinal"]
)
def test_sample_has_no_rank_bias(spark, data_dirs, order):
    sql = f"""
        SELECT avg(standing), count(*)
        FROM (
            SELECT row_ordinal, (row_number() OVER (PARTITION BY city ORDER BY {order}) - 0.5)
                / count(*) OVER (PARTITION BY city) AS standing
            FROM shop_transactions
        ) SEMI JOIN drawn USING (row_ordinal)"""
    sample_df = queries.city_stratified_sample(spark, data_dirs["medium"])
    ((mean_percent_rank, n_sampled),) = fetch_sql_rows(
        sql, data_dirs["medium"], drawn=sample_df
    )
    assert abs(mean_percent_rank - 0.5) <= 1.5 / math.sqrt(n_sampled)


def test_sample_depends_on_seed_but_not_on_partitioning(spark, data_dirs):
    df = shop_transactions(spark, data_dirs["small"]).select("row_ordinal", "city")
    sample = set(stratified_sample(df, "city").collect())
    assert set(stratified_sample(df.repartition(7), "city").collect()) == sample
    assert set(stratified_sample(df, "city", seed=1).collect()) != sample
