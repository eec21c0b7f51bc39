"""Series for the six charts, formatted for rendering as ordered arrays of labels and values."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillstar.functions.money import AMOUNT
from tillstar.operators.ordering import with_row_number
from tillstar.reports import summaries
from tillstar.reports.trend import sales_trend
from tillstar.runtime.scratch import materialize

# Labels are free text and their cardinality can reach the row count, so long series are paginated.
POINTS_PER_PAGE = 10_000

# Maps each chart to its report function and its label, value and optional prediction columns.
CHARTS = {
    "monthly_sales": (sales_trend, ("month_label", AMOUNT, "predicted_amount")),
    "sales_by_city": (summaries.city_totals, ("city", AMOUNT)),
    "avg_amount_by_payment": (
        summaries.payment_means,
        ("payment_method", "avg_amount"),
    ),
    "avg_duration_by_shipping": (
        summaries.carrier_durations,
        ("shipping_method", "avg_duration"),
    ),
    "delivery_distribution": (
        summaries.delivery_counts,
        ("delivery_time", "n_transactions"),
    ),
    "coupon_usage": (summaries.coupon_counts, ("label", "n_transactions")),
}


def build_chart_points(records: DataFrame) -> DataFrame:
    """Return one row per chart and label. ``sort_pos`` orders each chart by label, nulls first."""
    points = reduce(
        DataFrame.unionByName,
        (_build_points_for_chart(records, chart) for chart in CHARTS),
    )
    numbered = with_row_number(
        materialize(points, "points"), ["label"], "sort_pos", by=["report"]
    )
    return numbered.select("report", "sort_pos", "label", "value", "prediction")


def to_lists(points: DataFrame, points_per_page: int = POINTS_PER_PAGE) -> DataFrame:
    """Collect points into pages of aligned ``labels``, ``values`` and ``predictions`` arrays.

    ``first_pos`` is the sort position of each page's first point.
    """
    position = col("sort_pos")
    page_start = position - (position - 1) % points_per_page
    point = struct("sort_pos", "label", "value", "prediction")
    pages = points.groupBy("report", page_start.alias("first_pos")).agg(
        sort_array(collect_list(point)).alias("points"),
        count("prediction").alias("n_predictions"),
    )
    return pages.select(
        "report",
        "first_pos",
        col("points.label").alias("labels"),
        col("points.value").alias("values"),
        when(col("n_predictions") > 0, col("points.prediction")).alias("predictions"),
    )


def unpack_pages(pages: DataFrame) -> DataFrame:
    """Explode the output of ``to_lists`` back into one row per point."""
    exploded = pages.select("*", posexplode("labels").alias("index", "label"))
    return exploded.select(
        "report",
        (col("first_pos") + col("index")).alias("sort_pos"),
        "label",
        get("values", "index").alias("value"),
        get("predictions", "index").alias("prediction"),
    )


def _build_points_for_chart(records: DataFrame, chart: str) -> DataFrame:
    build_report, (label_col, value_col, *prediction_cols) = CHARTS[chart]
    prediction = (
        col(prediction_cols[0]) if prediction_cols else lit(None).cast("double")
    )
    return build_report(records).select(
        lit(chart).alias("report"),
        col(label_col).alias("label"),
        col(value_col).cast("double").alias("value"),
        prediction.alias("prediction"),
    )
