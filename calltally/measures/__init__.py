"""Fifteen dashboard-style measures that can be evaluated at any grain and with any filters.

They are deliberately implemented independently of the reports so that the two layers can be reconciled.
Evaluation order matters: aggregate with the filters that affect the measure, compute ranks or rolling windows,
and only then apply the deferred filters. Applying those earlier would make every rank 1 and truncate windows.
"""

from calltally.measures.aggregates import BASE_MEASURES
from calltally.measures.context import ATTRIBUTES, Filters
from calltally.measures.evaluation import MEASURES, evaluate, evaluate_levels
from calltally.measures.model import Model

__all__ = [
    "ATTRIBUTES",
    "BASE_MEASURES",
    "MEASURES",
    "Filters",
    "Model",
    "evaluate",
    "evaluate_levels",
]
