"""Test the iteratively reweighted least squares trend against a NumPy reference."""

import numpy as np
import pytest

from tests.comparison import run_sql
from tillstar.analytics.queries import robust_city_trends

MONTHLY_SALES_SQL = """
    SELECT city, year(transaction_date) - 2000 + (month(transaction_date) - 1) / 12 AS x,
        sum(total_amount::DECIMAL(38, 4))::DOUBLE AS y
    FROM purchase_records WHERE isfinite(total_amount) GROUP BY ALL"""


def reference_fit(x, y):
    if len(x) == 1:
        return 0.0, y[0]
    coefficients = np.polyfit(x, y, 1)
    huber_threshold = 2 * np.median(abs(y - np.polyval(coefficients, x)))
    for _ in range(10 if len(x) >= 4 and huber_threshold >= 0.01 else 0):
        weights = huber_threshold / np.maximum(
            abs(y - np.polyval(coefficients, x)), huber_threshold
        )
        coefficients = np.polyfit(x, y, 1, w=np.sqrt(weights))
    return coefficients[0], np.polyval(coefficients, max(x))


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
def test_robust_trends_match_numpy(spark, data_dirs, data):
    sql = f"SELECT city, list(x) AS x, list(y) AS y FROM ({MONTHLY_SALES_SQL}) GROUP BY city"
    series_by_city = {
        row["city"]: row for row in run_sql(sql, data_dirs[data]).to_pylist()
    }
    result = robust_city_trends(spark, data_dirs[data]).collect()
    assert len(result) == len(series_by_city)
    for city, n_months, *fit in result:
        x = np.array(series_by_city[city]["x"])
        y = np.array(series_by_city[city]["y"])
        assert n_months == len(x)
        assert fit == pytest.approx(reference_fit(x, y), rel=1e-7, abs=1e-3)
