"""Aggregate measures: counts, means and rates."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.frames import create_literal_df, union_all
from calltally.functions.metrics import sum_totals
from calltally.measures.context import EvaluationContext, unique
from calltally.measures.model import Model
from calltally.operators.joins import join_aggregates
from calltally.plans.dimensions import is_unmapped
from calltally.schemas import STATUS

# Expressions summed over each cell's totals, which have one row per agent.
TERMS: dict[str, Callable[[], Column]] = {
    "calls": lambda: F.col("calls"),
    "seconds": lambda: F.col("duration_sec"),
    "resolved": lambda: F.col("resolved"),
    "agents": lambda: F.lit(1),
    "unmapped_calls": lambda: F.when(is_unmapped(), F.col("calls")),
    "unmapped_agents": lambda: F.when(is_unmapped(), 1),
}

# Each measure is either a single sum (0 with no calls) or a ratio of two sums (null with no calls).
AGGREGATES = {
    "calls_handled": ("calls",),
    "avg_handle_time_sec": ("seconds", "calls"),
    "resolution_rate": ("resolved", "calls"),
    "active_agents": ("agents",),
    "unmapped_call_count": ("unmapped_calls",),
    "unmapped_agent_count": ("unmapped_agents",),
    "unmapped_call_pct": ("unmapped_calls", "calls"),
}
BASE_MEASURES = (
    "calls_handled",
    "avg_handle_time_sec",
    "resolution_rate",
    "active_agents",
)
UNMAPPED_MEASURES = ("unmapped_call_count", "unmapped_agent_count", "unmapped_call_pct")
COUNT_MEASURES = tuple(name for name, terms in AGGREGATES.items() if len(terms) == 1)


def aggregate(
    model: Model, measures: Sequence[str], context: EvaluationContext
) -> DataFrame:
    """Return one row per cell with calls. The resolved count ignores any grouping or filter on ``resolved_flag``."""
    terms = _required_terms(["calls_handled", *measures])
    ignore_outcome = "resolved" in terms and "resolved_flag" in context.attributes()
    source = model.with_daily_totals(context.attributes()) if ignore_outcome else model

    def sum_terms(names: Iterable[str], term_context: EvaluationContext) -> DataFrame:
        totals = source.totals_in(term_context.also_by(*_agent_keys(measures)))
        return totals.groupBy(*term_context.grain).agg(
            *[F.sum(TERMS[name]()).alias(name) for name in names]
        )

    cells = sum_terms(terms, context)
    if ignore_outcome:
        all_outcomes = context.without(["resolved_flag"])
        cells = join_aggregates(
            cells.drop("resolved"),
            sum_terms(["resolved"], all_outcomes),
            all_outcomes.grain,
            "left",
        )
    return cells.select(*context.grain, *map(_measure_column, measures))


def aggregate_levels(
    model: Model,
    measures: Sequence[str],
    levels: Mapping[str, Sequence[str]],
    finest_context: EvaluationContext,
) -> DataFrame:
    """Roll up totals from the finest grain to all levels in one pass, applying every grouping and filter."""
    terms = _required_terms(measures)
    agent_keys = _agent_keys(measures)
    keys = ["grain", *finest_context.grain]

    def build_cell_key(level: str) -> Column:
        attributes = [
            F.when(F.lit(name in levels[level]), F.col(name)).alias(name)
            for name in finest_context.grain
        ]
        return F.struct(F.lit(level).alias("grain"), *attributes)

    agent_totals = (
        model.totals_in(finest_context.also_by(*agent_keys))
        .withColumn("cell", F.explode(F.array(*map(build_cell_key, levels))))
        .groupBy("cell", *agent_keys)
        .agg(*sum_totals())
        .select("cell.*", *[TERMS[term]().alias(term) for term in terms])
    )
    # Emit a grand total row even when there are no calls.
    grand_totals = create_literal_df(
        agent_totals.sparkSession,
        [[name] for name in levels if not levels[name]],
        "grain string",
    )
    cells = union_all([agent_totals, grand_totals], fill_missing=True).groupBy(*keys)
    return cells.agg(*[F.sum(term).alias(term) for term in terms]).select(
        *keys, *map(_measure_column, measures)
    )


def _required_terms(measures: Iterable[str]) -> list[str]:
    return unique(term for measure in measures for term in AGGREGATES[measure])


def _agent_keys(measures: Collection[str]) -> list[str]:
    return (
        ["agent_num"]
        if set(measures).isdisjoint(UNMAPPED_MEASURES)
        else ["agent_num", STATUS]
    )


def _measure_column(measure: str) -> Column:
    sums = [F.zeroifnull(term) for term in AGGREGATES[measure]]
    return (sums[0] if measure in COUNT_MEASURES else F.try_divide(*sums)).alias(
        measure
    )
