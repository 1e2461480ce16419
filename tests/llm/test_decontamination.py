from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from calltally.frames import create_literal_df
from calltally.llm import decontamination
from calltally.llm.decontamination import find_contamination
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_near_duplicate,
    random_words,
    generate_corpus,
    add_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def sample_benchmark_items(texts, seed):
    rng = random.Random(seed)
    long_texts = [
        text.split() for text in texts.values() if text and len(text.split()) > 40
    ]
    excerpts = [
        make_near_duplicate(rng, words[5 : 5 + rng.randrange(10, 35)], rng.randrange(2))
        for words in long_texts[:12]
    ]
    items = [
        (item_id, ", ".join(words).upper()) for item_id, words in enumerate(excerpts)
    ]
    edge_cases = [
        (20, None),
        (21, ""),
        (22, "?!"),
        (23, "One"),
        (24, "two-words"),
        (25, "w1 w0 w1"),
        (None, "ünï"),
    ]
    return [*items, items[0], (100, items[1][1]), *edge_cases, (None, "here")]


def test_matches_brute_force_with_edge_cases_and_conflicting_columns(any_spark):
    texts = generate_corpus(1)
    items = sample_benchmark_items(texts, 1)
    docs = make_documents_df(
        any_spark, [*texts.items(), *list(texts.items())[:20], (None, "one")]
    )
    conflicting_columns = ("token", "n_words", "position", "span", "contaminated")
    benchmark = add_conflicting_columns(
        make_benchmark_df(any_spark, items), *conflicting_columns
    )
    result = find_contamination(
        add_conflicting_columns(docs, "item_id", *conflicting_columns), benchmark
    )
    assert_same_rows(
        result.drop("hit_spans"), brute_force.compute_contamination(texts, items)
    )


def test_partial_containment_with_saturated_prefilter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_SCREEN_BITS", 64)
    texts = generate_corpus(2, count=20)
    items = sample_benchmark_items(texts, 2)
    settings = {"window": 10, "shingle": 2, "containment": 0.7}
    result = find_contamination(
        make_documents_df(spark, texts.items()),
        make_benchmark_df(spark, items),
        **settings,
    )
    assert_same_rows(
        result.drop("hit_spans"),
        brute_force.compute_contamination(texts, items, **settings),
    )


def test_flags_five_percent_overlap_and_scans_long_texts_fully(spark):
    item = [f"q{i}" for i in range(13)]
    filler = random_words(random.Random(3), 400_000)
    texts = {
        1: filler[:247] + item,
        2: filler[:248] + item,
        3: item[:12],
        4: filler + item,
    }
    docs = make_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    result = find_contamination(docs, make_benchmark_df(spark, [(7, " ".join(item))]))
    expected = [
        (1, [(247, 260)], True),
        (2, [(248, 261)], False),
        (3, [], False),
        (4, [(400_000, 400_013)], False),
    ]
    assert_same_rows(result.select("doc_id", "hit_spans", "contaminated"), expected)


def test_empty_tables(spark):
    docs = make_documents_df(spark, [(1, "some words")])
    benchmark = make_benchmark_df(spark, [(1, "some words")])
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert_same_rows(
        find_contamination(docs, benchmark.limit(0)), [(1, 2, 0, [], [], False)]
    )


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="containment"):
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, []), containment=0
        )


def test_merges_hits_across_texts_with_same_id(spark):
    docs = make_documents_df(
        spark, [(1, "some words"), (1, "a clean and longer text"), (1, None)]
    )
    result = find_contamination(docs, make_benchmark_df(spark, [(7, "some words")]))
    assert_same_rows(result, [(1, 5, 2, [(0, 2)], ["7"], True)])


def test_shared_instructions_are_verified_once_and_attributed_to_all_items(
    spark, monkeypatch
):
    instructions = " ".join(f"i{i}" for i in range(20))
    items = [(item_id, f"{instructions} question{item_id}") for item_id in range(2000)]
    docs = [(doc_id, f"{instructions} stop " * 5) for doc_id in range(30)]
    match_counts = []
    original_hits = decontamination._hits

    def spy_hits(matches, item_sets):
        match_counts.append(matches.count())
        return original_hits(matches, item_sets)

    monkeypatch.setattr(decontamination, "_hits", spy_hits)
    result = find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    assert_same_rows(
        result.select("doc_id", "n_hit", F.size("item_ids")),
        [(doc_id, 100, 2000) for doc_id, _ in docs],
    )
    assert match_counts == [30 * 5 * 8]
