"""Predict the delivery speed category of a shipment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, struct, zeroifnull

from tillstar.functions.delivery import FAST, MEDIUM, SLOW, speed_category
from tillstar.operators.lookup import lookup
from tillstar.runtime.scratch import materialize

CATEGORIES = (FAST, MEDIUM, SLOW)

# Pseudo-count for hierarchical smoothing: each carrier is shrunk towards the global distribution,
# and each (carrier, city) route towards its carrier's.
PRIOR_SHIPMENTS = 1.5


def with_expected_category(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``predicted_category``, the most likely category for the row's carrier and city.

    Sparse routes back off to their carrier's distribution, and unseen carriers to the global one.
    Returns an empty DataFrame if no shipment in ``train_df`` has a known category.
    """
    route_keys = ["shipping_method", "city"]
    labelled_df = train_df.withColumn("category", speed_category())
    labelled_df = labelled_df.filter(col("category").isin(*CATEGORIES))
    count_exprs = (count_if(col("category") == name).alias(name) for name in CATEGORIES)
    routes_df = materialize(
        labelled_df.groupBy(*route_keys).agg(*count_exprs), "routes"
    )
    sum_exprs = [F.sum(name).alias(name) for name in CATEGORIES]
    carriers_df = materialize(
        routes_df.groupBy("shipping_method").agg(*sum_exprs), "carriers"
    )
    totals = carriers_df.agg(*sum_exprs).first()
    if totals[0] is None:
        return df.limit(0).withColumn("predicted_category", lit(None).cast("string"))

    scored_df = df.withColumns(
        {_share(c): lit(totals[c] / sum(totals)) for c in CATEGORIES}
    )
    for counts_df, join_keys in (
        (carriers_df, route_keys[:1]),
        (routes_df, route_keys),
    ):
        scored_df = (
            lookup(scored_df, counts_df, join_keys)
            .withColumns(_posterior_shares())
            .drop(*CATEGORIES)
        )
    candidates = (
        struct(col(_share(c)).alias("share"), lit(c).alias("name")) for c in CATEGORIES
    )
    return scored_df.select(
        *df.columns, greatest(*candidates)["name"].alias("predicted_category")
    )


def _share(category: str) -> str:
    return f"_share_{category}"


def _posterior_shares() -> dict[str, Column]:
    observed_counts = {name: zeroifnull(name) for name in CATEGORIES}
    n_shipments = sum(observed_counts.values()) + PRIOR_SHIPMENTS
    return {
        _share(name): (count + col(_share(name)) * PRIOR_SHIPMENTS) / n_shipments
        for name, count in observed_counts.items()
    }
