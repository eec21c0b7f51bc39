"""Predict each customer's probability of a repeat purchase."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    when,
    zeroifnull,
)

from tillstar.functions.dates import DATE
from tillstar.runtime.scratch import materialize

# Half-lives, in days, of the exponentially decayed purchase counts.
HALF_LIVES = (45, 240)
RIDGE = 0.01


def predict_purchase_probabilities(
    history: DataFrame, start_date: date, n_days: int
) -> DataFrame:
    """Predict each existing customer's probability of buying within ``n_days`` of ``start_date``.

    The last ``n_days`` before ``start_date`` are the label window. A logistic regression is trained
    on features as of the start of that window, then applied to features as of ``start_date``.
    """
    training_cutoff = start_date - timedelta(days=n_days)
    purchases = history.filter(isnotnull("customer_id") & (col(DATE) < start_date))
    customers = purchases.groupBy("customer_id").agg(
        _customer_features(training_cutoff).alias("then"),
        _customer_features(start_date).alias("now"),
        datediff(lit(start_date), F.max(DATE)).alias("recency_days"),
    )
    customers = materialize(customers, "customers")
    label = (col("recency_days") <= n_days).cast("double")
    train_df = customers.dropna(subset=["then"]).withColumn("bought", label)

    n_examples, n_positive = train_df.agg(
        count("*"), zeroifnull(F.sum("bought"))
    ).first()
    if 0 < n_positive < n_examples:
        regression = GeneralizedLinearRegression(
            family="binomial", labelCol="bought", regParam=RIDGE, tol=1e-3
        )
        model = regression.fit(train_df.withColumn("features", array_to_vector("then")))
        scored = model.transform(
            customers.withColumn("features", array_to_vector("now"))
        )
    else:
        scored = customers.withColumn(
            "prediction", lit((n_positive + 1) / (n_examples + 2))
        )
    probability = least(greatest("prediction", lit(1e-4)), lit(1 - 1e-4))
    return scored.select(
        "customer_id", "recency_days", probability.alias("buy_probability")
    )


def _customer_features(as_of: date) -> Column:
    """Aggregate a customer's rows before ``as_of`` into features, or null if there are none."""
    age_days = when(col(DATE) < as_of, datediff(lit(as_of), DATE))
    n_purchases = count(age_days)
    recency = F.min(age_days)
    tenure = F.max(age_days)
    # Expected number of purchases since the last one, at the customer's historical rate.
    expected_purchases = n_purchases * recency / (tenure - recency + 30)
    decayed_counts = (
        F.sum(F.pow(0.5, age_days / half_life)) for half_life in HALF_LIVES
    )
    features = (n_purchases, recency, tenure, expected_purchases, *decayed_counts)
    return when(n_purchases > 0, array(*map(log1p, features)))
