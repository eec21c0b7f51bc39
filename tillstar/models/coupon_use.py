"""Predict the probability that a transaction uses a coupon."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillstar.functions.coupons import used_coupon
from tillstar.functions.dates import shopping_day
from tillstar.models.effects import LOGISTIC, fit_effects

# Smoothing pseudo-count per categorical feature. Smaller values apply less shrinkage.
COUPON_CATEGORIES = {"payment_method": 3.0, "shopping_day": 100.0, "customer_id": 6.0}


def with_coupon_probability(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Fit on ``train_df`` and add ``coupon_probability`` to ``df``.

    The features are payment method, shopping day type and customer. Returns an empty DataFrame
    if ``train_df`` is empty.
    """
    day_cols = {"shopping_day": shopping_day()}
    target = used_coupon().cast("double")
    model = fit_effects(
        train_df.withColumns(day_cols), target, COUPON_CATEGORIES, LOGISTIC
    )
    if model is None:
        return df.limit(0).withColumn("coupon_probability", lit(None).cast("double"))
    return model.with_prediction(df.withColumns(day_cols), "coupon_probability").drop(
        *day_cols
    )
