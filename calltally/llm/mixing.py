"""Temperature-based mixing: weight each source by a power of its token share and sample documents accordingly."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltally.llm.expressions import word_count
from calltally.llm.steps import materialize_narrow

BISECTION_STEPS = 40


@dataclass(frozen=True)
class Mixture:
    """A mixing plan and the documents sampled from it.

    ``sources`` has ``source``, ``n_docs``, ``source_tokens``, ``weight`` and ``budget`` (the number of tokens to sample).
    ``draws`` has one row per use of a document: ``doc_id``, ``source``, ``n_tokens``, ``weight``, ``epoch`` (zero-based)
    and ``position`` in (0, 1]. When sorted by ``position``, any contiguous range of draws follows the source weights.
    """

    exponent: float
    sources: DataFrame
    draws: DataFrame


def mix_sources(
    docs: DataFrame,
    *,
    budget_tokens: int | None = None,
    target_entropy: float = 0.98,
    max_epochs: float = 4.0,
    seed: int = 0,
    tokens: Column | None = None,
) -> Mixture:
    """Sample documents from each ``source`` to fill a total of ``budget_tokens`` (default: the corpus token count).

    The exponent is the largest value in [0, 1] for which the weights' entropy is at least ``target_entropy`` times that
    of uniform weights. It is then increased if needed so that no source is read more than ``max_epochs`` times.
    Each source meets its budget to within half a document: documents are hashed into blocks, each epoch reads the
    blocks in a new seeded order, and the last epoch stops at the budget. ``tokens`` defaults to the word count.

    Documents with a null ID or no tokens (e.g. null or blank text) are never sampled. Null is treated as a separate
    source. Duplicate rows count once, equal-sized sources get equal weights, and texts are never truncated. Empty input
    produces an empty mixture, and other columns are ignored. Rows that share an ID but differ in source or length
    are sampled as separate documents, shortest first within a source.

    Raises ``ValueError`` if the budget exceeds ``max_epochs`` times the token count of a non-empty corpus.
    """
    n_tokens = word_count(F.col("text")) if tokens is None else tokens.cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    token_counts = docs.select(
        "doc_id", F.struct("source").alias("key"), n_tokens.alias("n_tokens")
    )
    valid_docs = materialize_narrow(
        token_counts.filter(F.col("doc_id").isNotNull()).distinct()
    ).filter(F.col("n_tokens") > 0)
    source_stats = materialize_narrow(
        valid_docs.groupBy("key").agg(
            F.count("*").alias("n_docs"), F.sum("n_tokens").alias("source_tokens")
        )
    )

    # Safe to collect: N tokens yield fewer than sqrt(2N) distinct source sizes, regardless of the number of sources.
    histogram = _SourceSizeHistogram(
        dict(source_stats.groupBy("source_tokens").count().collect())
    )
    budget = histogram.total if budget_tokens is None else budget_tokens
    exponent = histogram.exponent_for(budget, target_entropy, max_epochs)
    weight = F.pow("source_tokens", F.lit(exponent)) / (
        histogram.normaliser(exponent) or 1.0
    )
    plan = source_stats.withColumns(
        {"weight": weight, "budget": F.round(weight * budget).cast("long")}
    )
    return Mixture(
        exponent,
        plan.select("key.source", *plan.drop("key").columns),
        _sample_documents(valid_docs, plan, seed),
    )


@dataclass(frozen=True)
class _SourceSizeHistogram:
    """Histogram mapping each token count to the number of sources of that size."""

    counts: dict[int, int]

    @property
    def total(self) -> int:
        return sum(size * count for size, count in self.counts.items())

    def normaliser(self, exponent: float) -> float:
        return math.fsum(count * size**exponent for size, count in self.counts.items())

    def entropy(self, exponent: float) -> float:
        normaliser = self.normaliser(exponent)
        weighted_log_sum = math.fsum(
            count * size**exponent * math.log(size)
            for size, count in self.counts.items()
        )
        return math.log(normaliser) - exponent * weighted_log_sum / normaliser

    def exponent_for(
        self, budget: int, target_entropy: float, max_epochs: float
    ) -> float:
        """Find the largest exponent that meets the entropy target, increasing it if needed to respect ``max_epochs``.

        The smallest source has the most epochs. Both its epoch count and the entropy decrease as the exponent increases.
        """
        if self.counts and budget > max_epochs * self.total:
            raise ValueError(
                f"{budget} tokens take more than {max_epochs} epochs of {self.total}."
            )
        if len(self.counts) < 2:
            return 1.0
        min_entropy = target_entropy * math.log(sum(self.counts.values()))
        min_size = min(self.counts)
        entropy_bound = _bisect_boundary(
            lambda exponent: self.entropy(exponent) >= min_entropy,
            holds_at=0.0,
            towards=1.0,
        )
        epoch_bound = _bisect_boundary(
            lambda exponent: budget * min_size**exponent
            <= max_epochs * min_size * self.normaliser(exponent),
            holds_at=1.0,
            towards=0.0,
        )
        return max(entropy_bound, epoch_bound)


def _bisect_boundary(
    predicate: Callable[[float], bool], holds_at: float, towards: float
) -> float:
    """Use bisection to find the last point from ``holds_at`` to ``towards`` where a monotonic predicate is true."""
    if predicate(towards):
        return towards
    for _ in range(BISECTION_STEPS):
        midpoint = (holds_at + towards) / 2
        holds_at, towards = (
            (midpoint, towards) if predicate(midpoint) else (holds_at, midpoint)
        )
    return holds_at


def _sample_documents(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Sample documents from each source up to its token budget.

    A source with n documents is hashed into sqrt(n) blocks of about sqrt(n) documents each, which bounds the
    window partition size for running totals when sources are skewed.
    """

    def token_offset(tokens: str, partition_cols: list[str], id_col: str) -> Column:
        window_spec = Window.partitionBy(*partition_cols).orderBy(
            F.xxhash64(F.lit(seed), *partition_cols, id_col), id_col, tokens
        )
        return F.sum(tokens).over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(tokens)

    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.sqrt("n_docs")))
    doc_offsets = materialize_narrow(
        docs.join(plan, "key")
        .select("key", block.alias("block"), "doc_id", "n_tokens")
        .withColumn("offset", token_offset("n_tokens", ["key", "block"], "doc_id"))
    )
    block_schedule = (
        doc_offsets.groupBy("key", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .join(plan, "key")
        .withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), F.expr("int(budget div source_tokens)"))),
        )
        .withColumn(
            "start",
            F.expr("epoch * source_tokens")
            + token_offset("block_tokens", ["key", "epoch"], "block"),
        )
        .filter(F.col("start") < F.col("budget"))
    )
    midpoint = F.col("start") + F.col("offset") + F.col("n_tokens") / 2
    return (
        doc_offsets.join(block_schedule, ["key", "block"])
        .filter(midpoint <= F.col("budget"))
        .select(
            "doc_id",
            "key.source",
            "n_tokens",
            "weight",
            "epoch",
            (midpoint / F.col("budget")).alias("position"),
        )
    )
