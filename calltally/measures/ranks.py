"""Agent and team ranks over any period.

Filters on the ranked entities hide rows without changing ranks, and entities with no calls are not ranked.

A rank is one plus the number of rows that sort strictly earlier. It is computed from counts here, independently of
the ranking used by the reports, so that reconciliation can detect a bug in either implementation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltally.measures.aggregates import AGGREGATES, aggregate
from calltally.measures.context import (
    AGENT_ATTRIBUTES,
    MANAGER_ATTRIBUTES,
    EvaluationContext,
    unique,
)
from calltally.measures.model import Model
from calltally.operators.groups import (
    Ranking,
    highest_first,
    lowest_first,
    ranks_by_histogram,
)
from calltally.operators.skew import is_small
from calltally.storage.scratch import checkpoint_if_shuffled

AGENT_RANKS = {
    "rank_within_team_by_volume": highest_first("calls_handled"),
    "rank_within_team_by_speed": lowest_first("avg_handle_time_sec"),
}
TEAM_RANK = "team_rank_by_volume"


def rank_agents(
    model: Model, measures: Sequence[str], context: EvaluationContext
) -> DataFrame:
    """Compute the aggregates and agent ranks in ``measures`` for cells grouped by agent."""
    rankings = {
        name: ranking for name, ranking in AGENT_RANKS.items() if name in measures
    }
    agg_measures = [name for name in measures if name in AGGREGATES]
    rank_context = context.unfiltered_on(AGENT_ATTRIBUTES).also_by("team_id")
    cells = aggregate(
        model,
        unique([*agg_measures, *(ranking.column for ranking in rankings.values())]),
        rank_context,
    )
    ranked = _with_ranks(
        cells,
        [*context.without([*AGENT_ATTRIBUTES, *MANAGER_ATTRIBUTES]).grain, "team_id"],
        **rankings,
    )
    return (
        context.only(AGENT_ATTRIBUTES)
        .apply_filters(ranked)
        .select(*context.grain, *agg_measures, *rankings)
    )


def rank_teams(
    model: Model,
    measures: Sequence[str],
    context: EvaluationContext,
    rank_blank_manager: bool,
) -> DataFrame:
    """Compute the aggregates in ``measures`` and the team rank for cells grouped by manager."""
    agg_measures = [name for name in measures if name in AGGREGATES]
    manager_keys = context.only(MANAGER_ATTRIBUTES).grain
    # A filter can be deferred until after ranking only if its attribute has a single value per cell.
    deferred_attributes = (
        MANAGER_ATTRIBUTES if "manager_id" in manager_keys else manager_keys
    )
    cells = aggregate(
        model,
        unique([*agg_measures, "calls_handled"]),
        context.unfiltered_on(deferred_attributes),
    )

    is_eligible = F.lit(rank_blank_manager) | F.col(manager_keys[0]).isNotNull()
    # Nulls sort last, so a group without a score does not affect the other ranks.
    scored = cells.withColumn("score", F.when(is_eligible, F.col("calls_handled")))
    ranked = _with_ranks(
        scored, context.without(MANAGER_ATTRIBUTES).grain, place=highest_first("score")
    )
    rank = F.when(is_eligible, F.col("place")).alias(TEAM_RANK)
    return (
        context.only(deferred_attributes)
        .apply_filters(ranked)
        .select(*context.grain, *agg_measures, rank)
    )


def _with_ranks(
    cells: DataFrame, keys: Sequence[str], **rankings: Ranking
) -> DataFrame:
    """Add rank columns, using window counts for small inputs and a histogram of values otherwise."""
    cells, keys = cells.withColumn("_field", F.lit(0)), ["_field", *keys]
    if not is_small(cells):
        return ranks_by_histogram(checkpoint_if_shuffled(cells), keys, rankings).drop(
            "_field"
        )

    def compute_rank(ranking: Ranking) -> Column:
        window = Window.partitionBy(*keys).orderBy(
            (F.desc if ranking.descending else F.asc)(ranking.column)
        )
        cumulative_count = F.count("*").over(window)
        tie_count = F.count("*").over(window.rangeBetween(0, 0))
        return (cumulative_count - tie_count + 1).cast("int")

    return cells.withColumns(
        {name: compute_rank(ranking) for name, ranking in rankings.items()}
    ).drop("_field")
