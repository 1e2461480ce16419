"""Input DataFrames shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from calltally.measures import Model
from calltally.plans.calls import agent_days, current_calls
from calltally.plans.dimensions import deduplicate_org_chart
from calltally.sources.tables import InputTables


class Inputs(InputTables):
    """The input tables in a directory, and the calls and agents derived from them."""

    def calls(self) -> DataFrame:
        return current_calls(self.staging())

    def days(self) -> DataFrame:
        return agent_days(self.calls())

    def agents(self) -> DataFrame:
        return deduplicate_org_chart(self.org_chart())

    def model(self) -> Model:
        return Model(self.calls(), self.agents(), self.managers())
