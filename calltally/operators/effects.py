"""Additive effects of categorical factors, fitted by backfitting.

Each factor's effects are stored in a DataFrame rather than an in-memory vector, so its cardinality is not limited.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.operators.lookup import lookup_all
from calltally.storage.scratch import materialize_as_parquet

EFFECT = "effect"


def with_total_effect(df: DataFrame, effects: Mapping[str, DataFrame]) -> DataFrame:
    """Add the sum of the factors' effects as ``EFFECT``. Unseen levels contribute zero."""
    effect_cols = {factor: f"_effect_{factor}" for factor in effects}
    lookups = [
        (table.withColumnRenamed(EFFECT, effect_cols[factor]), [factor])
        for factor, table in effects.items()
    ]
    total = sum((F.zeroifnull(column) for column in effect_cols.values()), F.lit(0.0))
    return lookup_all(df, lookups).withColumn(EFFECT, total).drop(*effect_cols.values())


def fit_effects(
    df: DataFrame, factors: Sequence[str], estimator: Callable[[Column], Column]
) -> dict[str, DataFrame]:
    """Fit each entry of ``factors`` in order, holding the other factors fixed.

    ``df`` is read at every step, so it should be aggregated and checkpointed. ``estimator`` takes the
    other factors' total effect on a row and returns an aggregate expression for one level's effect.
    """
    effects: dict[str, DataFrame] = {}
    for factor in factors:
        other_effects = {
            name: table for name, table in effects.items() if name != factor
        }
        by_level = with_total_effect(df, other_effects).groupBy(factor)
        effects[factor] = materialize_as_parquet(
            by_level.agg(estimator(F.col(EFFECT)).alias(EFFECT))
        )
    return effects
