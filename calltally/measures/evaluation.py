"""Evaluate each family of measures for all cells at once and combine the results into one DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.errors import InvalidRequestError
from calltally.frames import union_all, with_scalar_columns
from calltally.measures.aggregates import (
    AGGREGATES,
    COUNT_MEASURES,
    UNMAPPED_MEASURES,
    aggregate,
    aggregate_levels,
)
from calltally.measures.context import (
    ATTRIBUTES,
    MANAGER_ATTRIBUTES,
    EvaluationContext,
    Filters,
    unique,
)
from calltally.measures.model import Model
from calltally.measures.ranks import AGENT_RANKS, TEAM_RANK, rank_agents, rank_teams
from calltally.measures.rolling import (
    WORKING_DAY_MEAN,
    ROLLING_MEANS,
    compute_rolling_means,
)
from calltally.measures.validation import (
    DISTINCT_CALLS,
    FACT_INTEGRITY_MEASURES,
    count_distinct_calls,
    check_fact_integrity,
)
from calltally.operators.joins import join_aggregates
from calltally.operators.lookup import lookup
from calltally.schemas import STATUS

MEASURES = (
    *AGGREGATES,
    *AGENT_RANKS,
    TEAM_RANK,
    *ROLLING_MEANS,
    DISTINCT_CALLS,
    *FACT_INTEGRITY_MEASURES,
)


def evaluate(
    model: Model,
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Filters | None = None,
    rank_blank_manager: bool = False,
) -> DataFrame:
    """Return one row per combination of ``by`` that has calls or a rolling value, with a column for each measure.

    Agent ranks and the working-day mean require one agent per row, and the team rank requires one manager,
    either through grouping or a single-value filter; otherwise they are null. Calls without a known manager
    are excluded from the team ranking unless ``rank_blank_manager`` is set. The unmapped measures ignore
    any grouping or filter on mapping status.
    """
    context = _build_validated_context(measures, by, filters)
    context = context.also_by(*filter(context.pins, ["agent_num", "manager_id"]))
    undefined = _undefined_measures(context)
    cells = _evaluate_cells(
        model,
        [name for name in measures if name not in undefined],
        context,
        rank_blank_manager,
    )
    null_columns = {
        name: F.lit(None).cast(data_type) for name, data_type in undefined.items()
    }
    zero_filled_counts = {
        name: F.zeroifnull(name)
        for name in (*COUNT_MEASURES, DISTINCT_CALLS)
        if name in measures
    }
    return cells.withColumns(null_columns | zero_filled_counts).select(*by, *measures)


def evaluate_levels(
    model: Model,
    measures: Sequence[str],
    levels: Mapping[str, Sequence[str]],
    filters: Filters | None = None,
) -> DataFrame:
    """Union the measures at several named grains, as in a drill-down matrix; the ``grain`` column names the level.

    Subtotals are always computed from the calls, never from a finer level's measure values. Simple aggregates
    take one pass for all levels; other measures take one pass per level.
    """
    finest_context = _build_validated_context(
        measures, unique(name for level in levels.values() for name in level), filters
    )
    if (
        set(measures) <= AGGREGATES.keys()
        and not finest_context.only([STATUS, "resolved_flag"]).attributes()
    ):
        return aggregate_levels(model, measures, levels, finest_context)
    needs_call_scan = not {DISTINCT_CALLS, *FACT_INTEGRITY_MEASURES}.isdisjoint(
        measures
    )
    model = _materialize_shared_inputs(
        model, finest_context, len(levels), len(levels) * needs_call_scan
    )
    results = [
        evaluate(model, measures, by, filters).withColumn("grain", F.lit(name))
        for name, by in levels.items()
    ]
    return union_all(results, fill_missing=True).select(
        "grain", *finest_context.grain, *measures
    )


def _evaluate_cells(
    model: Model,
    measures: Sequence[str],
    context: EvaluationContext,
    rank_blank_manager: bool,
) -> DataFrame:
    overrides = _expanded_contexts(measures, context)
    cell_measures = [
        name for name in measures if not any(name in names for names, _ in overrides)
    ]
    totals_measures = [
        name for name in cell_measures if name in (*AGGREGATES, *AGENT_RANKS, TEAM_RANK)
    ]
    rolling_measures = [name for name in cell_measures if name in ROLLING_MEANS]
    needs_distinct = DISTINCT_CALLS in cell_measures
    needs_integrity = not set(cell_measures).isdisjoint(FACT_INTEGRITY_MEASURES)
    model = _materialize_shared_inputs(
        model,
        context,
        bool(totals_measures) + bool(rolling_measures) + len(overrides),
        needs_distinct + needs_integrity,
    )

    results = (
        compute_rolling_means(model, rolling_measures, context)
        if rolling_measures
        else []
    )
    if needs_distinct:
        results.append(count_distinct_calls(model, context))
    if totals_measures or not results:
        results.append(
            _compute_aggregates_and_ranks(
                model, totals_measures, context, rank_blank_manager
            )
        )
    cells = reduce(
        lambda left, right: join_aggregates(left, right, context.grain, "full"),
        reversed(results),
    )

    for names, expanded in overrides:
        result = _compute_aggregates_and_ranks(
            model, names, expanded, rank_blank_manager
        )
        cells = (
            lookup(cells, result, expanded.grain)
            if expanded.grain
            else with_scalar_columns(cells, result)
        )
    return (
        with_scalar_columns(cells, check_fact_integrity(model))
        if needs_integrity
        else cells
    )


def _expanded_contexts(
    measures: Sequence[str], context: EvaluationContext
) -> list[tuple[list[str], EvaluationContext]]:
    """Return ``(measures, expanded context)`` pairs for measures that include calls outside their own cell."""
    # Agent rows show the rank of the whole team, regardless of how agents are grouped or filtered.
    team_context = context.without(["agent_num", "agent_name", "team_id"])
    overrides = [
        ([TEAM_RANK], team_context),
        (UNMAPPED_MEASURES, context.without([STATUS])),
    ]
    requested = [
        ([name for name in names if name in measures], expanded)
        for names, expanded in overrides
    ]
    return [
        (names, expanded)
        for names, expanded in requested
        if names and expanded != context
    ]


def _compute_aggregates_and_ranks(
    model: Model,
    measures: Sequence[str],
    context: EvaluationContext,
    rank_blank_manager: bool,
) -> DataFrame:
    if not AGENT_RANKS.keys().isdisjoint(measures):
        return rank_agents(model, measures, context)
    if TEAM_RANK in measures:
        return rank_teams(model, measures, context, rank_blank_manager)
    return aggregate(model, measures, context)


def _materialize_shared_inputs(
    model: Model, context: EvaluationContext, num_totals_scans: int, num_call_scans: int
) -> Model:
    """Return the model with inputs checkpointed where repeated scans of totals or calls would recompute them."""
    if num_call_scans and num_call_scans + num_totals_scans > 1:
        model = model.with_reusable_calls(context.attributes())
    return (
        model.with_daily_totals(context.attributes()) if num_totals_scans > 1 else model
    )


def _undefined_measures(context: EvaluationContext) -> dict[str, str]:
    """Return the measures that are undefined at this grain, mapped to their data types."""
    undefined = {} if context.only(MANAGER_ATTRIBUTES).grain else {TEAM_RANK: "int"}
    if "agent_num" not in context.grain:
        undefined |= dict.fromkeys(AGENT_RANKS, "int") | {WORKING_DAY_MEAN: "double"}
    return undefined


def _build_validated_context(
    measures: Sequence[str], by: Sequence[str], filters: Filters | None
) -> EvaluationContext:
    context = EvaluationContext(list(by), filters or {})
    for kind, requested, known in (
        ("measure", measures, MEASURES),
        ("attribute", context.attributes(), ATTRIBUTES),
    ):
        if unknown := [name for name in requested if name not in known]:
            raise InvalidRequestError(
                f"Unknown {kind} {', '.join(unknown)}; choose from {', '.join(known)}."
            )
    return context
