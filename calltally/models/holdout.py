"""Feature preparation and a time-based train/test split for evaluating models on unseen calls."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.functions.text import topic_of
from calltally.operators.rolling import get_date_bounds
from calltally.plans.dimensions import enrich_calls
from calltally.storage.scratch import checkpoint

HOLDOUT_DAYS = 14


@dataclass(frozen=True)
class Holdout:
    """Calls split into a training set (``earlier``) and a test set (``recent``)."""

    earlier: DataFrame
    recent: DataFrame


def split_by_date(
    calls: DataFrame, agents: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> Holdout:
    """Add team, ``topic`` and ``log_duration`` features to each call and hold out the last ``holdout_days`` days."""
    features = calls.select(
        "call_ref",
        "agent_num",
        "call_date",
        "duration_sec",
        "resolved_flag",
        topic_of(F.col("reason")).alias("topic"),
        F.log(F.greatest("duration_sec", F.lit(1))).alias("log_duration"),
    )
    examples = checkpoint(
        enrich_calls(features, agents).select(*features.columns, "manager_id")
    )
    _, end_date = get_date_bounds(examples, "call_date")
    is_recent = F.datediff(end_date, "call_date") < holdout_days
    return Holdout(
        earlier=examples.filter(~is_recent), recent=examples.filter(is_recent)
    )
