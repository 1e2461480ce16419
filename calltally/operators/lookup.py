"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.operators.joins import join_null_safe
from calltally.operators.skew import (
    SLICE_ID,
    SLICE_COUNT,
    HotGroups,
    broadcast_limit,
    find_hot_groups,
    fits_broadcast,
    required_task_count,
)
from calltally.storage.scratch import checkpoint_if_shuffled

# Number of trailing characters to strip from a key to get its prefix, from finest to coarsest.
BLOCK_DIGITS = (0, 2, 4, 6)

_KEY = "_lookup_key"


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe left or inner join to a lookup table, which usually has one row per key.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled, with the partition count
    sized for ``df``. Hot keys are salted, and their lookup rows are replicated for each salt value.
    """
    return lookup_all(df, [(lookup_df, keys)], how)


def lookup_all(
    df: DataFrame, lookups: Iterable[tuple[DataFrame, Sequence[str]]], how: str = "left"
) -> DataFrame:
    """Join several lookup tables to ``df`` as in :func:`lookup`, each on its own join keys."""
    join_specs = [
        (lookup_df, keys, fits_broadcast(lookup_df)) for lookup_df, keys in lookups
    ]
    num_tasks = None
    if not all(can_broadcast for _, _, can_broadcast in join_specs):
        df = checkpoint_if_shuffled(df)
        num_tasks = required_task_count(df)
    joined = df
    for lookup_df, keys, can_broadcast in join_specs:
        if can_broadcast:
            joined = join_null_safe(joined, F.broadcast(lookup_df), keys, how)
        elif hot_groups := find_hot_groups(df, keys):
            joined = _salted_join(joined, lookup_df, hot_groups, how, num_tasks)
        else:
            joined = _shuffle_join(joined, lookup_df, keys, how, num_tasks)
    return joined


def prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prune ``df`` before an exact join on a string key, without shuffling it. False positives may remain.

    A range filter on the keys in ``keys_df`` skips files using min/max statistics. A broadcast semi join then
    filters on the keys or, if they are too large to broadcast, on the longest key prefixes that fit. A single
    very old key therefore retains only the rows sharing its prefix instead of all later history.
    """
    prefixes = [F.left(key, F.length(key) - digits) for digits in BLOCK_DIGITS]
    min_key, max_key, max_key_bytes, *prefix_counts = keys_df.agg(
        F.min(key),
        F.max(key),
        F.zeroifnull(F.max(F.octet_length(key))),
        *map(F.approx_count_distinct, prefixes),
    ).first()
    in_range = df.filter(F.col(key).between(min_key, max_key))
    for prefix, count in zip(prefixes, prefix_counts):
        if count * max_key_bytes <= broadcast_limit(df.sparkSession):
            prefixes_df = F.broadcast(keys_df.select(prefix.alias("_block")).distinct())
            return in_range.join(prefixes_df, prefix == F.col("_block"), "left_semi")
    return in_range


def _shuffle_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    num_tasks: int | None,
) -> DataFrame:
    """Perform a null-safe join. When repartitioning, use a struct key, since ``eqNullSafe`` would shuffle again."""
    if not num_tasks:
        return join_null_safe(df, lookup_df, keys, how)
    df, lookup_df = (
        side.withColumn(_KEY, F.struct(*keys)).repartition(num_tasks, _KEY)
        for side in (df, lookup_df)
    )
    return df.join(lookup_df.drop(*keys), _KEY, how).drop(_KEY)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_groups: HotGroups,
    how: str,
    num_tasks: int | None,
) -> DataFrame:
    """Join with hot keys salted. The salt is a row hash, so partitioning is deterministic across task retries."""
    num_salts = F.coalesce(F.col(SLICE_COUNT), F.lit(1))
    salt = F.pmod(F.xxhash64(*df.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted = (
        join_null_safe(df, hot_groups.groups, hot_groups.keys, "left")
        .withColumn(SLICE_ID, salt)
        .drop(SLICE_COUNT)
    )
    replicated = (
        join_null_safe(lookup_df, hot_groups.groups, hot_groups.keys, "left")
        .withColumn(SLICE_ID, all_salts)
        .drop(SLICE_COUNT)
    )
    return _shuffle_join(
        salted, replicated, [*hot_groups.keys, SLICE_ID], how, num_tasks
    ).drop(SLICE_ID)
