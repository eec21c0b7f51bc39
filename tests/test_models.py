"""Tests that models beat simple baselines on holdout data and handle edge cases and empty input."""

import random
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.examples import create_df, make_transaction, transactions
from tillstar.definitions import load_sql
from tillstar.models import queries
from tillstar.models.amounts import estimate_coupon_effects, with_expected_amount
from tillstar.models.demand import forecast_demand
from tillstar.models.recommendations import recommend
from tillstar.models.segments import segment_customers

SPLIT_SQL = f"""
    WITH aged AS (
        SELECT *, max(transaction_date) OVER () - transaction_date AS age,
            coalesce(coupon_code NOT IN ('', 'NO_COUPON'), false) AS used_coupon,
            nullif({load_sql("speed_category")}, 'Tidak Diketahui') AS delivery_category,
            isfinite(total_amount) AND total_amount > 0 AS is_sale
        FROM shop_transactions WHERE transaction_date IS NOT NULL
    ), earlier AS (FROM aged WHERE age >= 90), held_out AS (FROM aged WHERE age < 90)
"""

# Per query: SQL for the expected non-prediction columns, and a predicate for valid predictions.
OUTPUT_CHECKS = {
    "amount_model": (
        "SELECT row_ordinal, total_amount FROM held_out WHERE is_sale",
        "isfinite(predicted_amount) AND predicted_amount > 0",
    ),
    "coupon_propensity": (
        "SELECT row_ordinal, used_coupon FROM held_out",
        "coupon_probability > 0 AND coupon_probability < 1",
    ),
    "delivery_category_model": (
        "SELECT row_ordinal, delivery_category FROM held_out WHERE delivery_category NOT NULL",
        "predicted_category IN ('Cepat', 'Sedang', 'Lambat')",
    ),
    "repeat_purchase_model": (
        """SELECT customer_id, (min(age) FILTER (age >= 90) - 89)::INTEGER AS recency_days,
               min(age) < 90 AS bought_again
           FROM aged WHERE customer_id NOT NULL GROUP BY 1 HAVING max(age) >= 90""",
        "buy_probability > 0 AND buy_probability < 1",
    ),
    "seasonal_demand_forecast": (
        """SELECT city, max(transaction_date + age::INTEGER) - back::INTEGER AS sales_date,
               count(*) FILTER (age = back) AS actual_transactions
           FROM aged, range(28) days(back) GROUP BY city, back HAVING max(age) >= 28""",
        "isfinite(forecast_transactions) AND forecast_transactions >= 0",
    ),
    "customer_segments": (
        """SELECT customer_id, count(*) AS n_transactions
           FROM aged WHERE customer_id NOT NULL AND isfinite(total_amount) GROUP BY 1""",
        "segment BETWEEN 0 AND 4",
    ),
    "product_recommendations": (
        """, bought AS (FROM earlier WHERE customer_id NOT NULL AND product_id NOT NULL)
           SELECT customer_id, unnest(generate_series(1, least(10,
               (SELECT count(DISTINCT product_id) FROM bought) - count(DISTINCT product_id)
           )))::INTEGER AS rec_rank FROM bought GROUP BY 1""",
        "product_id NOT NULL",
    ),
    "coupon_uplift": (
        """SELECT coupon_code, count(*) AS n_transactions,
               sum(total_amount) FILTER (isfinite(total_amount)) AS total_amount
           FROM aged WHERE used_coupon GROUP BY 1""",
        "(isfinite(extra_sales) OR total_amount IS NULL) AND uplift > -1 AND uplift_std_error > 0",
    ),
}


@pytest.fixture
def measure(spark, data_dirs):
    """Return a helper that runs a model on the medium dataset and queries its ``result`` in SQL."""

    def evaluate(query, sql) -> pd.DataFrame:
        data_dir = data_dirs["medium"]
        return run_sql(
            SPLIT_SQL + sql, data_dir, result=query(spark, data_dir)
        ).to_pandas()

    return evaluate


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def roc_auc(labels, scores):
    n_positive = labels.sum()
    return (scores.rank()[labels].mean() - (n_positive + 1) / 2) / (
        len(labels) - n_positive
    )


def root_mean_square(errors):
    return np.sqrt(np.square(errors).mean())


@pytest.mark.parametrize("name", OUTPUT_CHECKS)
@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_every_eligible_row_has_valid_prediction(spark, data_dirs, data, name):
    expected_sql, valid_predicate = OUTPUT_CHECKS[name]
    expected = run_sql(SPLIT_SQL + expected_sql, data_dirs[data])
    actual_sql = (
        f"SELECT {', '.join(expected.column_names)} FROM result WHERE {valid_predicate}"
    )
    result_df = getattr(queries, name)(spark, data_dirs[data])
    assert_same_rows(run_sql(actual_sql, data_dirs[data], result=result_df), expected)


def test_amount_model_beats_product_mean_baseline(measure):
    eval_pdf = measure(
        queries.amount_model,
        """, sales AS (FROM earlier WHERE is_sale)
           SELECT result.*, coalesce(typical, (SELECT geomean(total_amount) FROM sales)) AS rule
           FROM result JOIN held_out h USING (row_ordinal)
           LEFT JOIN (
               SELECT product_id, geomean(total_amount) AS typical FROM sales GROUP BY 1
           ) p ON p.product_id IS NOT DISTINCT FROM h.product_id""",
    )
    model_log_rmse = root_mean_square(
        np.log(eval_pdf.predicted_amount / eval_pdf.total_amount)
    )
    assert model_log_rmse <= root_mean_square(
        np.log(eval_pdf.rule / eval_pdf.total_amount)
    )


def test_coupon_propensity_beats_payment_method_rate_baseline(measure):
    eval_pdf = measure(
        queries.coupon_propensity,
        """SELECT result.*, coalesce(rate, 0.5) AS rule
           FROM result JOIN held_out h USING (row_ordinal)
           LEFT JOIN (
               SELECT payment_method, (count_if(used_coupon) + 1) / (count(*) + 2) AS rate
               FROM earlier GROUP BY 1
           ) p ON p.payment_method IS NOT DISTINCT FROM h.payment_method""",
    )
    labels = eval_pdf.used_coupon
    assert log_loss(labels, eval_pdf.coupon_probability) < log_loss(
        labels, eval_pdf.rule
    )


def test_delivery_category_model_beats_carrier_mode_baseline(measure):
    eval_pdf = measure(
        queries.delivery_category_model,
        """SELECT result.*, coalesce(usual, (SELECT mode(delivery_category) FROM earlier)) AS rule
           FROM result JOIN held_out h USING (row_ordinal)
           LEFT JOIN (
               SELECT shipping_method, mode(delivery_category) AS usual FROM earlier GROUP BY 1
           ) c ON c.shipping_method IS NOT DISTINCT FROM h.shipping_method""",
    )
    labels = eval_pdf.delivery_category
    assert (eval_pdf.predicted_category == labels).mean() > (
        eval_pdf.rule == labels
    ).mean()


def test_repeat_purchase_model_matches_or_beats_recency_auc_and_is_calibrated(measure):
    eval_pdf = measure(queries.repeat_purchase_model, "FROM result")
    labels = eval_pdf.bought_again
    recency_auc = roc_auc(labels, -eval_pdf.recency_days)
    assert roc_auc(labels, eval_pdf.buy_probability) >= recency_auc
    assert log_loss(labels, eval_pdf.buy_probability) <= log_loss(labels, labels.mean())


def test_demand_forecast_beats_seasonal_naive_baseline(measure):
    eval_pdf = measure(
        queries.seasonal_demand_forecast,
        """SELECT result.*, coalesce(n, 0) AS rule
           FROM result LEFT JOIN (
               SELECT city, dayofweek(transaction_date) AS weekday, count(*) AS n
               FROM aged WHERE age BETWEEN 28 AND 34 GROUP BY ALL
           ) w ON w.city IS NOT DISTINCT FROM result.city AND weekday = dayofweek(sales_date)""",
    )
    model_rmse = root_mean_square(
        eval_pdf.forecast_transactions - eval_pdf.actual_transactions
    )
    assert model_rmse <= 0.95 * root_mean_square(
        eval_pdf.rule - eval_pdf.actual_transactions
    )


def test_demand_forecast_captures_full_recurring_sale_day_spike(spark):
    forecast_start = date(2024, 11, 1)
    days = (forecast_start - timedelta(days_ago) for days_ago in range(1, 700))
    counts = [("Solo", day, 900 if day.day == day.month else 100) for day in days]
    history_df = create_df(
        spark, counts, "city string, transaction_date date, n_transactions bigint"
    )
    forecast = {
        day.day: n
        for _, day, n in forecast_demand(history_df, forecast_start, 28).collect()
    }
    assert (forecast[11], forecast[12]) == pytest.approx((900, 100), rel=0.05)


def test_coupon_uplift_recovers_known_effect_despite_selection_bias(spark):
    # High spenders use the coupon in 12 of 40 sales and others in 1. The true uplift is 20%.
    sales = []
    for customer_id, sale_index in product(range(20), range(40)):
        base_amount, n_coupons = (400.0, 12) if customer_id < 5 else (100.0, 1)
        code, lift = ("PLUS", 1.2) if sale_index < n_coupons else (None, 1.0)
        sales.append(
            make_transaction(
                customer_id=customer_id,
                coupon_code=code,
                total_amount=base_amount * lift,
            )
        )
    (effect,) = estimate_coupon_effects(transactions(spark, sales)).collect()
    assert effect.uplift == pytest.approx(0.2, abs=0.03)


def test_coupon_uplift_controls_for_correlated_customer_month_and_product(spark):
    # High spenders mostly buy the expensive product in December, and use their coupons in January.
    rng, sales = random.Random(2), []
    for customer_id, sale_index in product(range(40), range(60)):
        is_high_spender = customer_id < 20
        code = (
            ["IDLE", "PLUS"][sale_index % 2]
            if is_high_spender and sale_index < 10
            else None
        )
        month = 12 if not code and is_high_spender == (rng.random() < 0.95) else 1
        is_expensive = not code and is_high_spender == (rng.random() < 0.9)
        amount = (
            100
            * 4**is_high_spender
            * 3**is_expensive
            * 1.5 ** (month == 12)
            * 1.2 ** (code == "PLUS")
        )
        payment_fields = {
            "total_amount": amount * rng.lognormvariate(0, 0.05),
            "coupon_code": code,
        }
        purchase_fields = {
            "transaction_date": date(2024, month, 5),
            "product_id": 7 if is_expensive else None,
        }
        sales.append(
            make_transaction(
                customer_id=customer_id, **payment_fields, **purchase_fields
            )
        )
    sales += [
        make_transaction(coupon_code="PLUS", total_amount=amount)
        for amount in (-5.0, 0.0, None)
    ]
    sales += [make_transaction(coupon_code="ONCE", customer_id=99)]

    effects = {
        row.coupon_code: row
        for row in estimate_coupon_effects(transactions(spark, sales)).collect()
    }
    assert effects["IDLE"].uplift == pytest.approx(0, abs=0.03)
    assert effects["PLUS"].uplift == pytest.approx(0.2, abs=0.03)
    assert 0.05 / 10 < effects["IDLE"].uplift_std_error < 0.03
    assert (effects["PLUS"].n_transactions, effects["PLUS"].n_compared) == (103, 100)
    assert (
        effects["ONCE"].uplift,
        effects["ONCE"].is_thin,
        effects["PLUS"].is_thin,
    ) == (0, True, False)


def test_predicted_amount_scales_by_any_positive_sales_factor(spark):
    df = transactions(
        spark,
        (make_transaction(sales_factor=factor) for factor in (0.001, 500.0, -1.0)),
    )
    scored_df = with_expected_amount(
        transactions(spark, [make_transaction()]), df
    ).orderBy("row_ordinal")
    assert [row.predicted_amount for row in scored_df.collect()] == pytest.approx(
        [0.1, 50_000, 100]
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(measure):
    (counts,) = measure(
        queries.product_recommendations,
        """, bought AS (
               SELECT DISTINCT customer_id, product_id FROM earlier
               WHERE customer_id NOT NULL AND product_id NOT NULL
           ), candidates AS (
               FROM (
                   FROM (SELECT DISTINCT customer_id FROM bought),
                        (SELECT product_id, count(*) AS n FROM bought GROUP BY 1)
               ) ANTI JOIN bought USING (customer_id, product_id)
           ), best_sellers AS (
               FROM candidates
               WINDOW best_first AS (PARTITION BY customer_id ORDER BY n DESC, product_id)
               QUALIFY row_number() OVER best_first <= 10
           )
           SELECT (SELECT count(*) FROM result) AS n_rows,
               (SELECT count(*) FROM candidates NATURAL SEMI JOIN result) AS n_new,
               (SELECT count(*) FROM result NATURAL SEMI JOIN held_out) AS hits,
               (SELECT count(*) FROM best_sellers NATURAL SEMI JOIN held_out) AS rule""",
    ).itertuples()
    assert counts.n_new == counts.n_rows
    assert counts.hits > 1.5 * counts.rule


def test_recommendations_do_not_depend_on_tile_size(spark):
    # Product p is bought by every p-th customer, so no two products have the same score.
    purchases_df = spark.range(12_000).selectExpr(
        "id", "explode(sequence(2L, 25L)) as p"
    )
    purchases_df = purchases_df.where("id % p = 0").toDF("customer_id", "product_id")
    expected = recommend(purchases_df, per_customer=3).toArrow()
    n_buyers = sum(any(i % p == 0 for p in range(2, 26)) for i in range(1, 12_000))
    assert expected.num_rows == 3 * n_buyers
    assert_same_rows(
        recommend(purchases_df, per_customer=3, votes_per_tile=200).toArrow(), expected
    )


def test_recommendations_break_ties_by_lowest_product_id(spark):
    purchases_df = spark.range(40).selectExpr("id as customer_id", "id as product_id")
    recommendations = (
        recommend(purchases_df, per_customer=3).where("customer_id = 1").collect()
    )
    assert sorted(recommendations) == [(1, 1, 0), (1, 2, 2), (1, 3, 3)]


def test_segments_have_lower_inertia_than_frequency_quintiles(measure):
    eval_pdf = measure(
        queries.customer_segments,
        """SELECT segment, ntile(5) OVER (ORDER BY count(*), customer_id) AS rule,
               ln(1 + min(age) - min(min(age)) OVER ()), ln(count(*)),
               ln(1 + greatest(0, avg(total_amount))), avg(used_coupon::INTEGER)
           FROM aged JOIN result USING (customer_id)
           WHERE isfinite(total_amount) GROUP BY customer_id, segment""",
    )
    features = eval_pdf.drop(columns=["segment", "rule"])
    scaled_features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            np.square(
                scaled_features - scaled_features.groupby(labels).transform("mean")
            )
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(eval_pdf.segment).mean().to_numpy()
    nearest_centroid = (
        np.square(scaled_features.to_numpy()[:, None] - centroids)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert len(centroids) == 5
    assert (nearest_centroid == eval_pdf.segment).mean() >= 0.95
    assert compute_inertia(eval_pdf.segment) <= 0.8 * compute_inertia(eval_pdf.rule)


@pytest.mark.parametrize("amounts", [[5.0], [5.0, 5.0], [5.0, 5.0, 900.0]])
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, amounts):
    sales = (
        make_transaction(customer_id=i, total_amount=amount)
        for i, amount in enumerate(amounts)
    )
    segments = segment_customers(transactions(spark, sales)).toPandas().segment
    assert (len(segments), segments.nunique()) == (len(amounts), len(set(amounts)))
