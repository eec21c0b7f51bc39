"""Additive models over high-cardinality categorical features, such as customers or products.

One-hot encoding would need a coefficient vector with one entry per customer. Instead, each
feature's effects are stored in a table, fitted with one aggregation and applied with one lookup.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    zeroifnull,
)

from tillstar.operators.lookup import lookup
from tillstar.runtime.scratch import materialize


class LinkFunction(NamedTuple):
    """A GLM link: ``score`` maps a mean to the additive scale, and ``mean`` is its inverse."""

    score: Callable[[Column], Column]
    mean: Callable[[Column], Column]


def _log_odds(share: Column) -> Column:
    clipped = least(greatest(share, lit(1e-6)), lit(1 - 1e-6))
    return log(clipped / (1 - clipped))


LINEAR = LinkFunction(lambda mean: mean, lambda score: score)
LOGISTIC = LinkFunction(_log_odds, lambda score: 1 / (1 + exp(-score)))


@dataclass(frozen=True)
class EffectsModel:
    """An overall mean and a materialized table of per-level effects for each categorical column."""

    link: LinkFunction
    overall_mean: float
    effects: Mapping[str, DataFrame] = field(default_factory=dict)

    def with_prediction(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction column. Null is its own level, and unseen levels have zero effect."""
        scored_df = df.withColumn("_score", self.link.score(lit(self.overall_mean)))
        for category, effects_df in self.effects.items():
            scored_df = lookup(scored_df, effects_df, [category])
            scored_df = scored_df.withColumn(
                "_score", col("_score") + zeroifnull("_effect")
            )
            scored_df = scored_df.drop("_effect")
        return scored_df.withColumn(output_col, self.link.mean(col("_score"))).drop(
            "_score"
        )


def fit_effects(
    df: DataFrame,
    target: Column,
    pseudo_counts: Mapping[str, float],
    link: LinkFunction = LINEAR,
) -> EffectsModel | None:
    """Fit each categorical column in turn on the residuals of the previous ones.

    ``pseudo_counts`` maps each column to a smoothing pseudo-count, which shrinks the effects of
    rare levels towards zero. Returns None if there are no non-null targets.
    """
    df = df.select(target.alias("_target"), *pseudo_counts)
    (overall_mean,) = df.agg(avg("_target")).first()
    if overall_mean is None:
        return None
    model = EffectsModel(link, overall_mean)
    for category, pseudo_count in pseudo_counts.items():
        expected_mean = avg("_expected")
        smoothed_mean = (F.sum("_target") + expected_mean * pseudo_count) / (
            count("*") + pseudo_count
        )
        effects = model.with_prediction(df, "_expected").groupBy(category)
        effects = effects.agg(
            (link.score(smoothed_mean) - link.score(expected_mean)).alias("_effect")
        )
        model = replace(
            model, effects={**model.effects, category: materialize(effects, "effects")}
        )
    return model
