"""Segment customers by purchasing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
)

from tillstar.analytics.customers import filter_customer_purchases
from tillstar.functions.coupons import used_coupon
from tillstar.functions.dates import DATE
from tillstar.functions.money import money_mean
from tillstar.runtime.scratch import materialize

# A standard deviation below this is floating-point noise from a constant feature.
_MIN_STDDEV = 1e-12


def segment_customers(
    transactions: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers by k-means on standardised recency, frequency, spend and coupon use."""
    customers = (
        filter_customer_purchases(transactions)
        .groupBy("customer_id")
        .agg(
            F.max(DATE).alias("last_date"),
            count("*").alias("n_transactions"),
            money_mean().alias("mean_amount"),
            avg(used_coupon().cast("double")).alias("coupon_share"),
        )
    )
    customers = materialize(customers, "customers")
    (latest_date,) = customers.agg(F.max("last_date")).first()
    if latest_date is None:
        return customers.select(
            "customer_id", "n_transactions", lit(0).alias("segment")
        )

    features = (
        log1p(datediff(lit(latest_date), "last_date")),
        log("n_transactions"),
        log1p(greatest("mean_amount", lit(0.0))),
        col("coupon_share"),
    )
    moments = customers.agg(*(array(avg(f), stddev_pop(f)) for f in features)).first()
    scaled = (
        (feature - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    )
    points = customers.withColumn("features", array_to_vector(array(*scaled)))
    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    k_means = KMeans(
        k=n_segments,
        seed=seed,
        maxIter=40,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    )
    return (
        k_means.fit(points)
        .transform(points)
        .select("customer_id", "n_transactions", "segment")
    )
