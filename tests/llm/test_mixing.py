from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from calltally.frames import create_literal_df
from calltally.llm.mixing import mix_sources
from tests.comparing import assert_same_rows
from tests.llm.corpora import add_conflicting_columns

MAX_DOC_LENGTH = 30
SOURCES = ["hot"] * 1500 + ["news"] * 300 + [None] * 150 + ["rare"] * 20
LENGTHS = [
    random.Random(doc_id).randint(1, MAX_DOC_LENGTH) for doc_id in range(len(SOURCES))
]
ROWS = [
    (doc_id, "word\n" * length, source)
    for doc_id, (length, source) in enumerate(zip(LENGTHS, SOURCES))
]
TOKENS_BY_SOURCE = {
    name: sum(length for length, source in zip(LENGTHS, SOURCES) if source == name)
    for name in set(SOURCES)
}


def make_documents_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, text string, source string")


def test_weights_meet_target_entropy_and_draws_match_weights(any_spark):
    edge_cases = [
        (-1, None, "hot"),
        (-2, "", "silent"),
        (-3, " \t", "news"),
        (None, "no id", "rare"),
        *ROWS[:50],
    ]
    docs = add_conflicting_columns(
        make_documents_df(any_spark, ROWS + edge_cases),
        "key",
        "block",
        "n_tokens",
        "weight",
        "epoch",
    )
    mixture = mix_sources(docs, target_entropy=0.9, max_epochs=100)
    weights = {row.source: row.weight for row in mixture.sources.collect()}
    raw_weights = {
        source: tokens**mixture.exponent for source, tokens in TOKENS_BY_SOURCE.items()
    }
    assert weights == pytest.approx(
        {source: raw / sum(raw_weights.values()) for source, raw in raw_weights.items()}
    )
    assert -sum(
        weight * math.log(weight) for weight in weights.values()
    ) == pytest.approx(0.9 * math.log(4))

    draws = mixture.draws.collect()
    assert len({(draw.doc_id, draw.epoch) for draw in draws}) == len(draws)
    n_draws = Counter(draw.doc_id for draw in draws)
    for source, weight in weights.items():
        budget, source_draws = weight * sum(LENGTHS), [
            draw for draw in draws if draw.source == source
        ]
        for fraction in (0.25, 1):
            sampled_tokens = sum(
                draw.n_tokens for draw in source_draws if draw.position <= fraction
            )
            assert abs(sampled_tokens - fraction * budget) <= MAX_DOC_LENGTH / 2 + 1
        epochs = budget / TOKENS_BY_SOURCE[source]
        assert {n_draws[doc_id] for doc_id, _, name in ROWS if name == source} == {
            math.floor(epochs),
            math.ceil(epochs),
        }


def test_max_epochs_overrides_target_entropy(spark):
    mixture = mix_sources(
        make_documents_df(spark, ROWS), target_entropy=1.0, max_epochs=3
    )
    assert max(
        row.budget / row.source_tokens for row in mixture.sources.collect()
    ) == pytest.approx(3)
    assert max(Counter(draw.doc_id for draw in mixture.draws.collect()).values()) == 3
    with pytest.raises(ValueError, match="epochs"):
        mix_sources(
            make_documents_df(spark, ROWS),
            budget_tokens=3 * sum(LENGTHS) + 1,
            max_epochs=3,
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents_df(spark, ROWS)
    draws = mix_sources(docs, budget_tokens=5000).draws.collect()
    assert_same_rows(mix_sources(docs.repartition(7), budget_tokens=5000).draws, draws)
    reseeded_draws = mix_sources(docs, budget_tokens=5000, seed=1).draws.collect()
    assert {draw.doc_id for draw in reseeded_draws} != {draw.doc_id for draw in draws}


def test_equal_sized_sources_are_sampled_once_without_truncating_long_texts(spark):
    docs = make_documents_df(
        spark, [(1, "a " * 500_000, "one"), (2, "b " * 500_000, "other")]
    )
    expected = [(1, 500_000, 0.5, 0), (2, 500_000, 0.5, 0)]
    assert_same_rows(
        mix_sources(docs).draws.select("doc_id", "n_tokens", "weight", "epoch"),
        expected,
    )


def test_empty_table_with_custom_token_counts(spark):
    mixture = mix_sources(
        make_documents_df(spark, []), tokens=F.length("text"), budget_tokens=10
    )
    assert mixture.draws.collect() == mixture.sources.collect() == []


def test_distinct_rows_with_same_id_are_sampled_separately_shortest_first(spark):
    rows = [(1, "one two three", "web"), (1, "one", "web")]
    for input_rows in (rows, rows[::-1]):
        draws = mix_sources(make_documents_df(spark, input_rows)).draws
        assert_same_rows(draws.select("n_tokens", "position"), [(1, 0.125), (3, 0.625)])
