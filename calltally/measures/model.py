"""The reporting model: a call fact table with agent, manager and calendar dimensions.

Calls are aggregated and joined to agents independently of the report code, so that reconciliation compares two
separate implementations.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.errors import InvalidRequestError
from calltally.functions.dates import calendar_columns
from calltally.functions.metrics import TOTAL_COLUMNS, sum_totals
from calltally.functions.text import null_if_empty
from calltally.measures.context import (
    DATE_ATTRIBUTES,
    MANAGER_ATTRIBUTES,
    EvaluationContext,
    unique,
)
from calltally.operators.lookup import lookup
from calltally.schemas import STATUS, UNMAPPED
from calltally.storage.scratch import checkpoint, checkpoint_by, checkpoint_if_shuffled


@dataclass(frozen=True)
class Model:
    """Call facts and their dimensions. A dimension is joined only when a request needs columns the facts lack."""

    calls: DataFrame
    agents: DataFrame | None = None
    managers: DataFrame | None = None
    daily_totals: DataFrame | None = None

    def with_reusable_calls(self, attributes: Collection[str] = ()) -> Model:
        """Return the model with calls pruned to core columns and these attributes, and checkpointed if shuffled."""
        columns = unique(
            [*self._keys(attributes), "call_ref", "duration_sec", "resolved_flag"]
        )
        return replace(self, calls=checkpoint_if_shuffled(self.calls.select(*columns)))

    def with_daily_totals(
        self, attributes: Collection[str] = (), by_agent: bool = False
    ) -> Model:
        """Return the model with calls pre-aggregated by agent, date and these attributes for later requests to reuse.

        ``by_agent`` partitions the totals by agent up front, which helps when several requests join or group by agent.
        """
        if self._has_totals_by(attributes):
            return self
        totals = self.calls.groupBy(*self._keys(attributes)).agg(*_call_sums())
        return replace(
            self,
            daily_totals=(
                checkpoint_by(totals, "agent_num") if by_agent else checkpoint(totals)
            ),
        )

    def call_dates(self) -> DataFrame:
        """Return a DataFrame whose ``call_date`` column contains every date with calls."""
        return (self.calls if self.daily_totals is None else self.daily_totals).select(
            "call_date"
        )

    def rows(self, attributes: Collection[str]) -> DataFrame:
        """Return all calls enriched with the given attributes."""
        calls = _with_calendar(self.calls, attributes)
        agent_dim = self._staff(attributes)
        return (
            calls
            if agent_dim is None
            else _fill_missing_status(lookup(calls, agent_dim, ["agent_num"]))
        )

    def rows_in(self, context: EvaluationContext) -> DataFrame:
        """Return the calls that match the context's filters, enriched with its attributes."""
        return context.apply_filters(
            _nullify_empty_reasons(self.rows(context.attributes()))
        )

    def totals_in(self, context: EvaluationContext) -> DataFrame:
        """Aggregate the calls that match the context's filters to one row per cell and agent.

        Calls are aggregated before any dimension join, and call and date filters are pushed down to the scan.
        """
        reuse_totals = self._has_totals_by(context.attributes())
        facts, sums = (
            (self.daily_totals, sum_totals())
            if reuse_totals
            else (self.calls, _call_sums())
        )
        facts = _nullify_empty_reasons(_with_calendar(facts, context.attributes()))
        fact_context = context.only(facts.columns).also_by("agent_num")
        if reuse_totals and self._is_totalled_at(fact_context.grain):
            totals = (
                fact_context.apply_filters(facts)
                .select(*fact_context.grain, *TOTAL_COLUMNS)
                .fillna(0, list(TOTAL_COLUMNS))
            )
        else:
            totals = (
                fact_context.apply_filters(facts)
                .groupBy(*fact_context.grain)
                .agg(*sums)
            )
        agent_dim = self._staff(context.attributes())
        if agent_dim is None:
            return totals
        # Grouping by free-text reason can give a busy agent an unbounded number of rows, skewing the join key.
        may_be_skewed = "reason" in context.grain
        joined = (
            lookup(totals, agent_dim, ["agent_num"])
            if may_be_skewed
            else totals.join(agent_dim, "agent_num", "left")
        )
        return context.without(facts.columns).apply_filters(
            _fill_missing_status(joined)
        )

    def _keys(self, attributes: Collection[str]) -> list[str]:
        """Return the fact columns that are in ``attributes`` or that a measure may need implicitly."""
        candidate_keys = {"agent_num", "call_date", "team_id", STATUS, *attributes}
        return [name for name in self.calls.columns if name in candidate_keys]

    def _has_totals_by(self, attributes: Collection[str]) -> bool:
        return self.daily_totals is not None and set(self._keys(attributes)) <= set(
            self.daily_totals.columns
        )

    def _is_totalled_at(self, grain: Collection[str]) -> bool:
        """Return whether the daily totals already have one row per agent and cell at this grain."""
        return "date_key" in grain and set(self.daily_totals.columns) == {
            "agent_num",
            "call_date",
            *TOTAL_COLUMNS,
        }

    def _staff(self, attributes: Collection[str]) -> DataFrame | None:
        """Return one row per agent with the attributes missing from the calls, or None if none are missing."""
        missing = set(attributes) - set(self.calls.columns) - set(DATE_ATTRIBUTES)
        if not missing:
            return None
        needs_managers = not missing.isdisjoint(MANAGER_ATTRIBUTES)
        if self.agents is None or (needs_managers and self.managers is None):
            raise InvalidRequestError(
                f"The model has no dimension that gives {', '.join(sorted(missing))}."
            )
        agent_dim = self.agents.withColumnRenamed("manager_id", "team_id")
        if needs_managers:
            agent_dim = agent_dim.join(
                self.managers.withColumn("team_id", F.col("manager_id")),
                "team_id",
                "left",
            )
        return agent_dim


def _call_sums() -> list[Column]:
    terms = {
        "calls": F.lit(1),
        "duration_sec": F.col("duration_sec"),
        "resolved": F.col("resolved_flag"),
    }
    return [F.sum(term.cast("bigint")).alias(name) for name, term in terms.items()]


def _fill_missing_status(df: DataFrame) -> DataFrame:
    return df.fillna({STATUS: UNMAPPED})


def _with_calendar(facts: DataFrame, attributes: Collection[str]) -> DataFrame:
    missing = [
        name
        for name in DATE_ATTRIBUTES
        if name in attributes and name not in facts.columns
    ]
    return facts.withColumns(calendar_columns("call_date", *missing))


def _nullify_empty_reasons(facts: DataFrame) -> DataFrame:
    """Convert empty reasons to null so that both are treated the same when grouping and filtering."""
    return (
        facts.withColumn("reason", null_if_empty(F.col("reason")))
        if "reason" in facts.columns
        else facts
    )
