"""Attributes available for grouping and filtering measures, and the evaluation context of a request."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.functions.dates import CALENDAR_ATTRIBUTES
from calltally.schemas import STATUS

# team_id is the manager ID recorded in the org chart. manager_id is the same value for known managers and
# null otherwise, so gaps in the org chart stay visible as a null group.
CALL_ATTRIBUTES = ("reason", "resolved_flag", "winning_source")
AGENT_ATTRIBUTES = ("agent_num", "agent_name", STATUS, "team_id")
MANAGER_ATTRIBUTES = ("manager_id", "manager_name", "title")
DATE_ATTRIBUTES = tuple(CALENDAR_ATTRIBUTES)
ATTRIBUTES = (
    *CALL_ATTRIBUTES,
    *AGENT_ATTRIBUTES,
    *MANAGER_ATTRIBUTES,
    *DATE_ATTRIBUTES,
)

# Maps each attribute to a value, a list of values, or a predicate function on its column. None matches null.
Filters = Mapping[str, Any]


def unique(names: Iterable[str]) -> list[str]:
    """Deduplicate names, preserving order."""
    return list(dict.fromkeys(names))


@dataclass(frozen=True)
class EvaluationContext:
    """The group-by attributes (grain) and call filters of a request. Each group at that grain is one cell."""

    grain: Sequence[str]
    filters: Filters

    def attributes(self) -> list[str]:
        return unique([*self.grain, *self.filters])

    def only(self, attributes: Collection[str]) -> EvaluationContext:
        grain = [name for name in self.grain if name in attributes]
        return EvaluationContext(
            grain,
            {
                name: criterion
                for name, criterion in self.filters.items()
                if name in attributes
            },
        )

    def without(self, attributes: Collection[str]) -> EvaluationContext:
        return self.only(set(ATTRIBUTES) - set(attributes))

    def also_by(self, *attributes: str) -> EvaluationContext:
        return EvaluationContext(unique([*self.grain, *attributes]), self.filters)

    def unfiltered_on(self, attributes: Collection[str]) -> EvaluationContext:
        """Replace any filters on these attributes with grouping keys so that the filters can be applied later."""
        return EvaluationContext(self.grain, self.without(attributes).filters).also_by(
            *self.only(attributes).filters
        )

    def pins(self, attribute: str) -> bool:
        """Return whether a filter restricts the attribute to a single value."""
        criterion = self.filters.get(attribute, [])
        return not callable(criterion) and len(_as_list(criterion)) == 1

    def apply_filters(self, df: DataFrame) -> DataFrame:
        for attribute, criterion in self.filters.items():
            column = F.col(attribute)
            if callable(criterion):
                df = df.filter(criterion(column))
            else:
                df = df.filter(
                    column.isin(_as_list(criterion))
                    | (column.isNull() & F.lit(None in _as_list(criterion)))
                )
        return df


def _as_list(value: Any) -> list:
    return list(value) if isinstance(value, list | tuple | set) else [value]
