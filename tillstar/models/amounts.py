"""Predict transaction amounts and estimate coupon uplift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tillstar.functions.coupons import COUPON, normalize_coupon, used_coupon
from tillstar.functions.dates import DATE, month_number
from tillstar.functions.money import AMOUNT, is_finite, money_sum
from tillstar.models.baseline import fit_baseline
from tillstar.models.effects import fit_effects

# Smoothing pseudo-count per categorical feature. Smaller values apply less shrinkage.
AMOUNT_CATEGORIES = {"product_id": 0.3, "coupon": 10.0, "customer_id": 2.0}

# Variance of the zero-mean prior for a coupon's effect on the log amount.
PRIOR_VARIANCE = 0.3**2
# Estimates based on fewer comparable sales are flagged as low-sample (``is_thin``).
MIN_SALES = 30

# Logarithms of the smallest and largest positive doubles, rounded towards zero.
_LOG_RANGE = (-744.0, 709.0)


def filter_positive_sales(transactions_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null date and a finite, positive amount, so its logarithm is defined."""
    return transactions_df.filter(isnotnull(DATE) & is_finite() & (col(AMOUNT) > 0))


def with_expected_amount(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Fit on ``train_df`` and add ``predicted_amount`` to ``df``.

    An amount is modelled as the row's price multiplier times a factor each for its product,
    coupon and customer. Amounts in ``df`` are ignored and may be missing. Returns an empty
    DataFrame if ``train_df`` has no positive sales.
    """
    coupon_cols = {"coupon": normalize_coupon()}
    model = fit_effects(
        filter_positive_sales(train_df).withColumns(coupon_cols),
        _log_base_amount(),
        AMOUNT_CATEGORIES,
    )
    if model is None:
        return df.limit(0).withColumn("predicted_amount", lit(None).cast("double"))
    scored_df = model.with_prediction(df.withColumns(coupon_cols), "log_base")
    log_min, log_max = map(lit, _LOG_RANGE)
    amount = exp(least(greatest(col("log_base") + _log_multiplier(), log_min), log_max))
    return scored_df.select(*df.columns, amount.alias("predicted_amount"))


def estimate_coupon_effects(transactions_df: DataFrame) -> DataFrame:
    """Compare each coupon's sales with the estimated sales of the same purchases without it.

    The baseline is fitted on non-coupon sales. It jointly controls for customer, month, product
    and price multiplier, so a coupon is not credited for being popular with high spenders or in
    peak season. ``uplift`` is the relative change in the amount, net of the discount. It is
    estimated from the ``n_compared`` positive sales whose customer, month and product also occur
    without a coupon, and is shrunk towards 0 according to its uncertainty. Counts and amounts
    cover all rows with a non-null date. Transaction data cannot identify purchases that would not
    have happened without the coupon, so ``extra_sales`` does not account for them.
    """
    sales_df = filter_positive_sales(transactions_df).withColumn(
        "month", month_number()
    )
    control_df = sales_df.filter(~used_coupon())
    baseline = fit_baseline(
        control_df, _log_base_amount(), "customer_id", ("product_id", "month")
    )
    estimates_df = baseline.mean_excess(sales_df.filter(used_coupon()), COUPON)
    by_coupon = transactions_df.filter(isnotnull(DATE) & used_coupon()).groupBy(COUPON)
    by_coupon = by_coupon.agg(
        count("*").alias("n_transactions"), money_sum().alias(AMOUNT)
    )

    shrinkage_factor = zeroifnull(PRIOR_VARIANCE / (PRIOR_VARIANCE + col("variance")))
    ratio = exp(shrinkage_factor * zeroifnull("excess"))
    amount_without_coupon = try_divide(AMOUNT, ratio)
    n_compared = zeroifnull("n_compared")
    return by_coupon.join(estimates_df, COUPON, "left").select(
        COUPON,
        "n_transactions",
        AMOUNT,
        amount_without_coupon.alias("amount_without_coupon"),
        (col(AMOUNT) - amount_without_coupon).alias("extra_sales"),
        (ratio - 1).alias("uplift"),
        (ratio * sqrt(PRIOR_VARIANCE * (1 - shrinkage_factor))).alias(
            "uplift_std_error"
        ),
        n_compared.alias("n_compared"),
        (n_compared < MIN_SALES).alias("is_thin"),
    )


def _log_multiplier() -> Column:
    """Return the log price multiplier, treating null, non-finite or non-positive values as 1."""
    factor = col("sales_factor")
    return when(is_finite(factor) & (factor > 0), log(factor)).otherwise(0.0)


def _log_base_amount() -> Column:
    return log(AMOUNT) - _log_multiplier()
