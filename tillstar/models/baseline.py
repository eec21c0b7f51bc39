"""Baseline model with jointly fitted customer, product and month fixed effects.

Fitting categories sequentially confounds their effects: December looks expensive if high spenders
shop then. This module estimates all effects jointly by least squares. Customer effects, whose
cardinality is unbounded, are absorbed by demeaning within each task. The remaining effects, one
per product and per month, are solved by conjugate gradients with one data pass per iteration.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    struct,
    var_pop,
    when,
)

from tillstar.operators.lookup import lookup
from tillstar.runtime.scratch import materialize
from tillstar.runtime.tasks import sent_with_tasks

# Convergence threshold for the row-weighted RMS of the per-level mean residuals.
TOLERANCE = 1e-4
# Fallback residual variance when no degrees of freedom remain to estimate it.
DEFAULT_VARIANCE = 1.0


class Baseline(NamedTuple):
    """Materialized ``effect`` and ``<category>_rows`` per level, plus the residual variance."""

    target: Column
    effects: Mapping[str, DataFrame]
    variance: float

    def mean_excess(self, df: DataFrame, group_col: str) -> DataFrame:
        """Return each group's ``n_compared``, mean residual (``excess``) and its ``variance``.

        Rows with an unseen level are excluded. The variance combines sampling variance with the
        effects' estimation error, which is large when many rows rely on few training rows.
        """
        df = df.select(group_col, *self.effects, self.target.alias("excess"))
        df = materialize(_subtract_effects(df, self.effects), "compared")
        level_structs = (
            struct(lit(name), col(name).cast("string"), f"{name}_rows").cast(
                "struct<category: string, level: string, n_fitted: bigint>"
            )
            for name in self.effects
        )
        levels_df = df.select(group_col, explode(array(*level_structs)).alias("used"))
        levels_df = levels_df.groupBy(group_col, "used").count()
        effect_error_df = levels_df.groupBy(group_col).agg(
            expr("sum(pow(count, 2) / used.n_fitted) as reliance")
        )
        group_stats_df = df.groupBy(group_col).agg(
            count("*").alias("n_compared"),
            avg("excess").alias("excess"),
            greatest(F.variance("excess"), lit(self.variance)).alias("scatter"),
        )
        n = col("n_compared")
        variance = col("scatter") / n + col("reliance") * self.variance / n / n
        return group_stats_df.join(effect_error_df, group_col).select(
            group_col, n, "excess", variance.alias("variance")
        )


def fit_baseline(
    df: DataFrame, target: Column, entity_col: str, feature_cols: Sequence[str]
) -> Baseline:
    """Fit additive effects. Only ``entity_col`` may have more levels than fit on the driver."""
    df = df.select(entity_col, *feature_cols, target.alias("excess"))
    cells_df = df.groupBy(entity_col, *feature_cols).agg(
        count("*").alias("n"), F.sum("excess").alias("sum")
    )
    entities_df = cells_df.groupBy(entity_col).agg(
        collect_list(struct(*feature_cols, "n", "sum")).alias("cells")
    )
    entities_df = materialize(entities_df.select("cells"), "cells")
    level_counts = {
        name: df.groupBy(name).agg(_row_count(name)).toArrow() for name in feature_cols
    }
    levels = {
        name: table[name].combine_chunks() for name, table in level_counts.items()
    }
    weights = np.concatenate(
        [table[f"{name}_rows"].to_numpy() for name, table in level_counts.items()]
    )

    def compute_residuals(effects: np.ndarray, with_target: bool) -> np.ndarray:
        partition_fn = partial(
            _sum_residuals_by_level,
            levels=levels,
            effects=effects,
            with_target=with_target,
        )
        sums_df = (
            entities_df.mapInArrow(partition_fn, "slot bigint, rest double")
            .groupBy("slot")
            .sum("rest")
        )
        level_indices, residuals = (
            column.to_numpy() for column in sums_df.toArrow().columns
        )
        return np.bincount(level_indices, residuals, len(weights))

    solution = _solve_conjugate_gradient(compute_residuals, weights)
    effects = {}
    for name, table in level_counts.items():
        coefficients, solution = np.split(solution, [len(table)])
        table = table.append_column("effect", pa.array(coefficients))
        effects[name] = materialize(df.sparkSession.createDataFrame(table), "effects")

    entity_stats_df = (
        _subtract_effects(df, effects)
        .groupBy(entity_col)
        .agg(
            _row_count(entity_col),
            avg("excess").alias("effect"),
            (var_pop("excess") * count("*")).alias("scatter"),
        )
    )
    entity_stats_df = materialize(entity_stats_df, "effects")
    residual_dof = (
        F.sum(f"{entity_col}_rows") - count("*") - (len(weights) - len(feature_cols))
    )
    variance = when(residual_dof > 0, F.sum("scatter") / residual_dof).otherwise(
        DEFAULT_VARIANCE
    )
    effects[entity_col] = entity_stats_df.drop("scatter")
    return Baseline(target, effects, entity_stats_df.agg(variance).first()[0])


def _row_count(category: str) -> Column:
    return count("*").alias(f"{category}_rows")


def _subtract_effects(df: DataFrame, effects: Mapping[str, DataFrame]) -> DataFrame:
    for category, effects_df in effects.items():
        df = lookup(df, effects_df, [category], "inner")
        df = df.withColumn("excess", col("excess") - col("effect")).drop("effect")
    return df


def _solve_conjugate_gradient(
    compute_residuals: Callable[[np.ndarray, bool], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Solve for effects that zero each level's residual, preconditioned by row-count ``weights``."""
    effects = np.zeros(len(weights))
    residuals = compute_residuals(effects, True)
    direction = residuals / weights
    sq_norm = residuals @ direction
    while sq_norm > TOLERANCE**2 * weights.sum():
        residual_delta = compute_residuals(direction, False)
        step = -sq_norm / (direction @ residual_delta)
        effects = effects + step * direction
        residuals = residuals + step * residual_delta
        sq_norm, prev_sq_norm = residuals @ (residuals / weights), sq_norm
        direction = residuals / weights + sq_norm / prev_sq_norm * direction
    return effects


@sent_with_tasks
def _sum_residuals_by_level(
    batches: Iterator[pa.RecordBatch],
    levels: Mapping[str, pa.Array],
    effects: np.ndarray,
    with_target: bool,
) -> Iterator[pa.RecordBatch]:
    """Sum residuals per level after subtracting the effects and demeaning within each entity."""
    offsets = np.cumsum([0, *map(len, levels.values())])
    totals = np.zeros(len(effects))
    for batch in batches:
        entity_idx, cells = (
            batch["cells"].value_parent_indices().to_numpy(),
            batch["cells"].flatten(),
        )
        n = cells.field("n").to_numpy()
        target_sums = cells.field("sum").to_numpy()
        level_indices = [
            pc.index_in(cells.field(name), values).to_numpy() + offset
            for (name, values), offset in zip(levels.items(), offsets)
        ]
        residuals = target_sums * with_target - n * effects.take(level_indices).sum(
            axis=0
        )
        residuals -= (
            n
            * (np.bincount(entity_idx, residuals) / np.bincount(entity_idx, n))[
                entity_idx
            ]
        )
        totals += sum(
            np.bincount(indices, residuals, len(totals)) for indices in level_indices
        )
    yield pa.record_batch({"slot": np.arange(len(totals)), "rest": totals})
