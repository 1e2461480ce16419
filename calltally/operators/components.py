"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.operators.skew import fits_broadcast
from calltally.storage.scratch import materialize_as_parquet


def connected_components(
    edges: DataFrame, finish: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with a ``component``, identified by an arbitrary member.

    Each pass maps every node to the node with the lowest hash among itself and its neighbours. The graph
    shrinks by a constant factor per pass, so even a long chain converges in O(log n) passes.

    Each pass has a fixed planning, thread and broadcast overhead, however few edges remain. If provided,
    ``finish`` labels the remaining nodes in one step once the graph fits within the broadcast threshold.
    """
    edges = _materialize_pass(edges.select("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        if finish and fits_broadcast(edges):
            mappings.append(finish(edges))
            break
        mapping = _materialize_pass(_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = _materialize_pass(_edges_between_components(edges, mapping))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("_final")
        )
        labels = mapping.join(final_labels, "component", "left").select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return labels


def _materialize_pass(df: DataFrame) -> DataFrame:
    """Materialize a pass's result. If it is broadcast-sized, coalesce it to one partition to avoid later shuffles."""
    df = materialize_as_parquet(df)
    return df.coalesce(1) if fits_broadcast(df) else df


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hash_a = F.xxhash64(F.lit(seed), "a")
    hash_b = F.xxhash64(F.lit(seed), "b")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("target"),
        F.least(hash_a, hash_b).alias("priority"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("target", "priority").alias("component")
    )


def _edges_between_components(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabeled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    cross_edges = relabeled.filter(F.col("new_a") != F.col("new_b"))
    return cross_edges.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()
