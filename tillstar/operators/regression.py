"""Least-squares linear regression as aggregate expressions, for any number of series.

A line is a struct of its slope and a point it passes through. Point-slope form avoids the
catastrophic cancellation caused by an intercept two thousand years before the data.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    get,
    greatest,
    lit,
    regr_slope,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tillstar.functions import ColumnOrName, column

NOISE_FLOOR = 0.001

# Iteration count for a robust fit, and the minimum point count and residual cutoff it requires.
REWEIGHTING_STEPS = 10
MIN_ROBUST_POINTS = 4
MIN_ROBUST_CUTOFF = 0.01


def make_line(x: Column, y: Column, slope: Column) -> Column:
    """Build a line struct. A null slope, such as from a single-point fit, becomes 0."""
    return struct(x.alias("x"), y.alias("y"), coalesce(slope, lit(0.0)).alias("slope"))


def fit_line(
    x: ColumnOrName, y: ColumnOrName, over: WindowSpec | None = None
) -> Column:
    """Fit an ordinary least-squares line to a group or window frame."""
    aggregates = (avg(x), avg(y), regr_slope(y, x))
    return make_line(*(agg.over(over) if over else agg for agg in aggregates))


def fit_robust_line(series: DataFrame, points: str, line: str) -> DataFrame:
    """Replace each row's least-squares ``line`` by a Huber fit to its array of (x, y) ``points``.

    A point is downweighted when its residual exceeds twice the median absolute residual of the
    initial line. All iterations run within the row, so no shuffle is needed.
    """
    residuals = sort_array(transform(points, lambda point: _residual(col(line), point)))
    n_points = size(points)
    middle_residuals = (get("_residuals", shiftright(n_points - i, 1)) for i in (0, 1))
    cutoff = col("_cutoff")

    def refit(current: Column, _: Column) -> Column:
        return _fit_weighted_line(
            col(points),
            current,
            lambda p: cutoff / greatest(_residual(current, p), cutoff),
        )

    refitted = aggregate(sequence(lit(1), lit(REWEIGHTING_STEPS)), line, refit)
    can_refit = (n_points >= MIN_ROBUST_POINTS) & (cutoff >= MIN_ROBUST_CUTOFF)
    return (
        series.withColumn("_residuals", residuals)
        .withColumn("_cutoff", sum(middle_residuals))
        .withColumn(line, when(can_refit, refitted).otherwise(col(line)))
        .drop("_residuals", "_cutoff")
    )


def value_at(line: ColumnOrName, x: ColumnOrName) -> Column:
    line = column(line)
    return line["y"] + line["slope"] * (column(x) - line["x"])


def zero_if_negligible(value: Column) -> Column:
    """Replace floating-point noise, such as the slope of a constant series, with 0."""
    return when(F.abs(value) < NOISE_FLOOR, 0.0).otherwise(value)


def _residual(line: Column, point: Column) -> Column:
    return F.abs(point["y"] - value_at(line, point["x"]))


def _fit_weighted_line(
    points: Column, origin: Column, weight_fn: Callable[[Column], Column]
) -> Column:
    """Fit a weighted least-squares line, centring the sums on the (x, y) of the line ``origin``."""
    names = ("w", "x", "y", "xx", "xy")

    def accumulate(sums: Column, point: Column) -> Column:
        w = weight_fn(point)
        x = point["x"] - origin["x"]
        y = point["y"] - origin["y"]
        terms = (w, w * x, w * y, w * x * x, w * x * y)
        return struct(
            *((sums[name] + term).alias(name) for name, term in zip(names, terms))
        )

    def solve(sums: Column) -> Column:
        x = sums["x"] / sums["w"]
        y = sums["y"] / sums["w"]
        slope = try_divide(sums["xy"] - x * sums["y"], sums["xx"] - x * sums["x"])
        return make_line(origin["x"] + x, origin["y"] + y, slope)

    return aggregate(
        points, struct(*(lit(0.0).alias(name) for name in names)), accumulate, solve
    )
