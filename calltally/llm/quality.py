"""Hierarchical empirical Bayes quality filter that combines a document's text score with a prior from its site.

Each path's rate of good documents is shrunk towards its host's rate, and each host's towards the corpus rate. The
shrinkage strength is estimated from the variance between paths and between hosts (Efron and Morris, JASA 1975).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.llm.quality_evidence import train_classifier
from calltally.llm.steps import (
    select_texts_with_id,
    deduplicate_by_id,
    materialize_narrow,
)

DEFAULT_CRITERIA = MappingProxyType({"quality": 1, "toxic": 0})

# Bounds on the prior strength: the weight of the parent's rate, as a pseudo-count of documents.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1e9
# Clip site priors so that a document's text score can always override them.
MAX_PRIOR = 0.999


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    host: Column,
    path: Column,
    positive_labels: Mapping[str, int] = DEFAULT_CRITERIA,
    threshold: float = 0.5,
    max_examples: int = 20_000,
) -> DataFrame:
    """Score every document on each criterion and flag those that pass all of them.

    ``positive_labels`` maps each criterion, a column of ``labels``, to its passing value. The classifier is trained on
    at most ``max_examples`` labelled documents. Site rates come from its scores for all documents; a document's own
    label is not looked up. ``host`` and ``path`` identify a document's site, such as a URL's host and first segment.

    Returns one row per document: ``doc_id``, ``host``, ``path``, for each criterion ``<name>_alone`` (the probability
    of passing from the text alone), ``<name>_prior`` (from the site's other documents) and ``<name>_passes`` (the
    posterior from both), and ``keep``, which is true if the text has words and every posterior reaches ``threshold``.

    Texts that are null or have no words are not kept and do not affect site priors. A null host or path is treated as
    a regular value. Rows without an id are dropped, duplicate rows count once, and identical texts from one site get
    identical scores. Texts are never truncated. A criterion with no negative examples passes every document, and empty
    input returns no rows. An id with several texts uses the lowest-scoring one with words. Other columns are ignored.
    """
    # Wrap the join keys in structs to make joins on host and path null-safe.
    host_key = F.struct(host.alias("host"))
    texts = select_texts_with_id(
        docs, F.struct(host_key.alias("host_key"), path.alias("path")).alias("site")
    )
    classifier = train_classifier(
        texts.drop("site"), labels, positive_labels, max_examples
    )
    scored = materialize_narrow(_keep_lowest_score_per_id(classifier.log_odds(texts)))

    has_words = F.col("n_words") > 0
    text_probs = [_sigmoid(F.col("log_odds")[i]) for i in range(len(positive_labels))]
    votes = F.array(*(F.when(has_words, prob).otherwise(0.0) for prob in text_probs))
    with_priors = with_site_priors(
        scored.withColumns({"voters": has_words.cast("long"), "votes": votes}),
        len(positive_labels),
    )

    columns, keep = {}, has_words
    for i, (name, criterion) in enumerate(classifier.criteria.items()):
        prior = F.col("priors")[i]
        posterior = _sigmoid(
            F.col("log_odds")[i] - criterion.base_log_odds + F.log(prior / (1 - prior))
        )
        columns |= {
            f"{name}_alone": text_probs[i],
            f"{name}_prior": prior,
            f"{name}_passes": posterior,
        }
        keep &= posterior >= threshold
    score_cols = [value.alias(name) for name, value in columns.items()]
    return with_priors.select(
        "doc_id", "site.host_key.host", "site.path", *score_cols, keep.alias("keep")
    )


def with_site_priors(scored: DataFrame, n_criteria: int) -> DataFrame:
    """Add ``priors``: the leave-one-out posterior mean pass rate of each document's ``site``, per criterion.

    ``votes`` holds the document's probabilities, and ``voters`` is its weight: 1, or 0 for an excluded document.
    """
    criteria = range(n_criteria)
    paths = materialize_narrow(
        _sum_votes(scored, F.col("site"), criteria).toDF(
            "site", "path_voters", "path_votes"
        )
    )
    hosts = _sum_votes(
        paths.toDF("site", "voters", "votes"), F.col("site.host_key"), criteria
    )
    hosts = materialize_narrow(hosts.toDF("host_key", "host_voters", "host_votes"))
    sites = materialize_narrow(
        paths.join(hosts, F.col("site.host_key") == F.col("host_key")).drop("host_key")
    )

    n_docs, *prob_sums = hosts.agg(
        F.sum("host_voters"), *(F.sum(F.col("host_votes")[i]) for i in criteria)
    ).first()
    corpus_rates = [total / n_docs if n_docs else 0.5 for total in prob_sums]
    host_strengths = _estimate_concentrations(
        hosts, "host", [F.lit(rate) for rate in corpus_rates]
    )

    def estimate_rate(
        level: str, i: int, parent_rate: Column, strength: float, leave_one_out: bool
    ) -> Column:
        prob_sum = F.col(f"{level}_votes")[i]
        count = F.col(f"{level}_voters")
        if leave_one_out:
            prob_sum = prob_sum - F.col("votes")[i]
            count = count - F.col("voters")
        return (prob_sum + strength * parent_rate) / (count + strength)

    def estimate_host_rate(i: int, leave_one_out: bool) -> Column:
        return estimate_rate(
            "host", i, F.lit(corpus_rates[i]), host_strengths[i], leave_one_out
        )

    path_strengths = _estimate_concentrations(
        sites, "path", [estimate_host_rate(i, False) for i in criteria]
    )
    priors = [
        estimate_rate("path", i, estimate_host_rate(i, True), path_strengths[i], True)
        for i in criteria
    ]
    clipped = [
        F.greatest(F.least(prior, F.lit(MAX_PRIOR)), F.lit(1 - MAX_PRIOR))
        for prior in priors
    ]
    return scored.join(sites, "site").select(
        *scored.columns, F.array(*clipped).alias("priors")
    )


def _keep_lowest_score_per_id(scored: DataFrame) -> DataFrame:
    """Deduplicate by id deterministically, preferring rows with words, then the lowest log odds on any criterion."""
    sort_keys = (F.col("n_words") == 0).alias("wordless"), F.array_min(
        "log_odds"
    ).alias("weakest")
    return deduplicate_by_id(scored.select(*sort_keys, "*")).select(*scored.columns)


def _sum_votes(scored: DataFrame, key: Column, criteria: range) -> DataFrame:
    return scored.groupBy(key).agg(
        F.sum("voters"), F.array(*(F.sum(F.col("votes")[i]) for i in criteria))
    )


def _estimate_concentrations(
    groups: DataFrame, level: str, parent_rates: Sequence[Column]
) -> list[float]:
    """Estimate the beta-binomial concentration of groups around their parent rates by the method of moments.

    A group of size n with parent rate m has E[n (rate - m)²] = m (1 - m) (1 + (n - 1) / (strength + 1)).
    """
    count = F.col(f"{level}_voters")
    correlations = []
    for i, mean in enumerate(parent_rates):
        weighted_sq_error = count * (F.col(f"{level}_votes")[i] / count - mean) ** 2
        variance = mean * (1 - mean)
        correlations.append(
            F.try_divide(
                F.sum(weighted_sq_error - variance), F.sum(variance * (count - 1))
            )
        )
    estimates = groups.filter(count > 0).agg(*correlations).first()
    return [
        max(1 / max(correlation or 0.0, 1 / MOST_STRENGTH) - 1, LEAST_STRENGTH)
        for correlation in estimates
    ]


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2
