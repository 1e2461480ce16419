"""Predict a call's topic from its agent, duration and outcome using naive Bayes.

Every logged topic is a candidate, so topics are kept in DataFrames. To avoid cross joining calls with topics, calls are
reduced to a ``situation``: an (outcome, duration bucket) pair with fewer than 200 distinct values. Topics that an
agent never used keep their team-level ranking, so the team's top topic is the only extra candidate to score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.models.holdout import Holdout
from calltally.operators.lookup import lookup, lookup_all
from calltally.session import run_in_parallel
from calltally.storage.scratch import materialize_as_parquet

# Pseudo-count for smoothing an agent's topic distribution toward the team's, and the team's toward the global one.
PRIOR_CALLS = 50
# Prior variance of a topic's log durations, weighted as one call. Regularizes rare topics.
PRIOR_VARIANCE = 1.0
BAND_WIDTH = 0.25

# Grouping keys for each level of the hierarchy: global, team, agent. ``floor`` is a constant key for the global level.
LEVELS = (["floor"], ["floor", "manager_id"], ["floor", "manager_id", "agent_num"])


def suggest_topics(holdout: Holdout) -> DataFrame:
    """Return a ``predicted_topic`` for every unlabeled call, and for all recent calls to measure accuracy."""
    situation = F.struct(
        "resolved_flag",
        F.round(F.col("log_duration") / BAND_WIDTH).cast("int").alias("band"),
    )
    scoring_df = holdout.recent.unionByName(
        holdout.earlier.filter(F.col("topic").isNull())
    )
    scoring_df = scoring_df.withColumns({"floor": F.lit(0), "situation": situation})
    train_df = holdout.earlier.filter(F.col("topic").isNotNull()).withColumn(
        "floor", F.lit(0)
    )
    totals = train_df.groupBy(*LEVELS[-1], "topic").agg(
        F.count("*").alias("calls"),
        F.count_if("resolved_flag").alias("resolved"),
        F.sum("log_duration").alias("total"),
        F.sum(F.col("log_duration") ** 2).alias("squares"),
    )
    stats, situations = run_in_parallel(
        scoring_df.sparkSession,
        lambda: materialize_as_parquet(totals),
        lambda: materialize_as_parquet(
            scoring_df.select(*LEVELS[-1], "situation").distinct()
        ),
    )

    priors = materialize_as_parquet(_floor_topic_distribution(stats))
    best_topics = materialize_as_parquet(
        _select_best_candidate(
            _score_candidates(priors, situations, LEVELS[0]), LEVELS[0]
        )
    )
    for keys in LEVELS[1:]:
        priors, best_topics = _refine_topic_distribution(
            priors, best_topics, stats, situations, keys
        )
    predictions = lookup(scoring_df, best_topics, [*LEVELS[-1], "situation"])
    return predictions.select(
        "call_ref", "topic", F.col("offer.topic").alias("predicted_topic")
    )


def _floor_topic_distribution(stats: DataFrame) -> DataFrame:
    """Return each topic's ``share`` of all calls and its ``profile`` of duration and outcome parameters."""
    calls = F.sum("calls")
    mean = F.sum("total") / F.sum("calls")
    profile = F.struct(
        mean.alias("mean"),
        F.sqrt(
            (F.sum("squares") - calls * mean**2 + PRIOR_VARIANCE) / calls
            + BAND_WIDTH**2 / 12
        ).alias("deviation"),
        ((F.sum("resolved") + 1) / (calls + 2)).alias("resolution_rate"),
    )
    topics = stats.groupBy("floor", "topic").agg(
        calls.alias("calls"), profile.alias("profile")
    )
    return topics.withColumn(
        "share", F.col("calls") / stats.agg(F.sum("calls")).scalar()
    ).drop("calls")


def _refine_topic_distribution(
    parent_priors: DataFrame,
    parent_best: DataFrame,
    stats: DataFrame,
    situations: DataFrame,
    keys: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the next level's smoothed priors for its observed topics, and its best topic per situation."""
    group_sizes = stats.groupBy(*keys).agg(F.sum("calls").alias("all_calls"))
    smoothed_total = F.zeroifnull("all_calls") + PRIOR_CALLS
    topic_counts = stats.groupBy(*keys, "topic").agg(F.sum("calls").alias("calls"))
    topic_counts = lookup_all(
        topic_counts, [(parent_priors, [*keys[:-1], "topic"]), (group_sizes, keys)]
    )
    share = (F.col("calls") + PRIOR_CALLS * F.col("share")) / smoothed_total
    priors = materialize_as_parquet(
        topic_counts.select(*keys, "topic", "profile", share.alias("share"))
    )

    group_situations = situations.select(*keys, "situation").distinct()
    group_situations = lookup_all(
        group_situations,
        [(parent_best, [*keys[:-1], "situation"]), (group_sizes, keys)],
    )
    backoff_candidate = F.col("offer").withField(
        "score", F.col("offer.score") + F.log(PRIOR_CALLS / smoothed_total)
    )
    inherited = group_situations.select(
        *keys, "situation", backoff_candidate.alias("offer")
    )
    return priors, materialize_as_parquet(
        _select_best_candidate(
            _score_candidates(priors, situations, keys).unionByName(inherited), keys
        )
    )


def _score_candidates(
    priors: DataFrame, situations: DataFrame, keys: Sequence[str]
) -> DataFrame:
    group_situations = situations.groupBy(*keys).agg(
        F.collect_set("situation").alias("situations")
    )
    candidates = lookup(priors, group_situations, keys, "inner").withColumn(
        "situation", F.explode("situations")
    )
    return candidates.select(
        *keys,
        "situation",
        F.struct(_log_posterior().alias("score"), "topic").alias("offer"),
    )


def _select_best_candidate(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return candidates.groupBy(*keys, "situation").agg(F.max("offer").alias("offer"))


def _log_posterior() -> Column:
    """Return the unnormalized log posterior, assuming log durations are normally distributed within a topic."""
    profile = F.col("profile")
    rate = F.col("profile.resolution_rate")
    outcome_likelihood = F.when(F.col("situation.resolved_flag"), rate).otherwise(
        1 - rate
    )
    z_score = (F.col("situation.band") * BAND_WIDTH - profile["mean"]) / profile[
        "deviation"
    ]
    return (
        F.log(F.col("share") * outcome_likelihood / profile["deviation"])
        - z_score**2 / 2
    )
