"""Forecast daily transactions per city from calendar features."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    datediff,
    dayofweek,
    explode,
    inline,
    last_day,
    lit,
    log1p,
    month,
    sequence,
    struct,
    transform,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tillstar.functions.dates import DATE, shopping_day
from tillstar.runtime.scratch import materialize

# Half-life of the exponential decay that weights past days when estimating a city's level.
HALF_LIFE_DAYS = 90
DAYS_PER_YEAR = 365.25

# L2 penalty. Shrinks rarely observed calendar effects and keeps the fit solvable for unseen ones.
RIDGE = 0.002


def daily_counts(transactions_df: DataFrame) -> DataFrame:
    """Count transactions per city and day. Days without transactions are omitted."""
    return transactions_df.groupBy("city", DATE).agg(count("*").alias("n_transactions"))


def forecast_demand(
    daily_counts_df: DataFrame, forecast_start: date, n_days: int
) -> DataFrame:
    """Predict ``forecast_transactions`` for ``n_days`` from ``forecast_start``.

    Expects historical ``daily_counts``. Most cities have too little data to model separately, so
    one Poisson regression on the daily totals fits trend, weekday, seasonal, payday and sale-day
    effects. The fitted curve is then scaled to each city's recent level.
    """
    train_df = materialize(
        _build_training_days(daily_counts_df, forecast_start), "days"
    )
    curve_df = materialize(
        _predict_daily_totals(train_df, forecast_start, n_days), "curve"
    )
    weight = F.pow(0.5, datediff(lit(forecast_start), DATE) / HALF_LIFE_DAYS)
    is_past = col(DATE) < forecast_start

    weighted_expected = (
        curve_df.filter(is_past).agg(F.sum(weight * col("expected"))).scalar()
    )
    future_totals = (
        curve_df.filter(~is_past).agg(collect_list(struct(DATE, "expected"))).scalar()
    )
    weighted_count = when(is_past, weight * col("n_transactions"))
    cities_df = daily_counts_df.groupBy("city").agg(F.sum(weighted_count).alias("seen"))
    level = zeroifnull(try_divide("seen", weighted_expected))
    return (
        cities_df.select("city", level.alias("level"), future_totals.alias("ahead"))
        .select("city", "level", inline("ahead"))
        .select(
            "city",
            DATE,
            (col("level") * col("expected")).alias("forecast_transactions"),
        )
    )


def _build_training_days(daily_counts_df: DataFrame, forecast_start: date) -> DataFrame:
    """Return the ``total`` transaction count for each day before ``forecast_start``.

    Days without sales are zero-filled, but months without any are omitted as missing data.
    """
    month_dates = sequence(trunc(DATE, "month"), last_day(DATE))
    total_or_zero = when(col("day") == col(DATE), col("total")).otherwise(0)
    return (
        daily_counts_df.groupBy(DATE)
        .agg(F.sum("n_transactions").alias("total"))
        .withColumn("day", explode(month_dates))
        .filter(col("day") < forecast_start)
        .groupBy(col("day").alias(DATE))
        .agg(F.sum(total_or_zero).alias("total"))
    )


def _predict_daily_totals(
    train_df: DataFrame, forecast_start: date, n_days: int
) -> DataFrame:
    """Predict the ``expected`` total for each training and forecast day."""
    forecast_end = forecast_start + timedelta(days=n_days - 1)
    future_df = train_df.sparkSession.range(1, numPartitions=1).select(
        explode(sequence(lit(forecast_start), lit(forecast_end))).alias(DATE)
    )
    dates_df = train_df.select(DATE).unionByName(future_df)

    start_date, min_total, max_total = train_df.agg(
        F.min(DATE), F.min("total"), F.max("total")
    ).first()
    if min_total == max_total:
        return dates_df.withColumn("expected", lit(float(max_total or 0)))
    features = _calendar_features(start_date)
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="total",
        predictionCol="expected",
        regParam=RIDGE,
        tol=1e-3,
    )
    model = regression.fit(train_df.withColumn("features", features))
    return model.transform(dates_df.withColumn("features", features)).select(
        DATE, "expected"
    )


def _calendar_features(start_date: date) -> Column:
    # Under the log link, this term allows linear rather than exponential growth.
    trend = log1p(datediff(DATE, lit(start_date)) / DAYS_PER_YEAR)

    def one_hot(value: Column, min_level: int, max_level: int) -> Column:
        levels = sequence(lit(min_level), lit(max_level))
        return transform(levels, lambda level: (level == value).cast("double"))

    return array_to_vector(
        concat(
            array(trend),
            one_hot(dayofweek(DATE), 1, 7),
            one_hot(month(DATE), 1, 12),
            one_hot(shopping_day(), 0, 31),
        )
    )
