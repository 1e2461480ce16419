from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from calltally.llm import block_routing, substring_dedup
from calltally.llm.substring_dedup import remove_repeated_spans
from calltally.llm.suffix_automaton import SuffixAutomaton
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    random_words,
    generate_corpus,
    add_conflicting_columns,
)


def collect_tokenized_rows(df):
    return [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            brute_force.whitespace_tokens(row.text),
        )
        for row in df.collect()
    ]


@given(st.lists(st.text("abc", max_size=12), min_size=1, max_size=4), st.integers(0, 3))
def test_matching_statistics_are_the_longest_earlier_matches(passages, query_index):
    automaton = SuffixAutomaton()
    query_index = query_index % len(passages)
    for i, passage in enumerate(passages):
        automaton.add(passage, 100 * i)
    query = passages[query_index]
    preceding_text = "|".join([*passages[:query_index], ""])
    expected = [
        max(
            length
            for length in range(end + 1)
            if query[end - length : end] in preceding_text + query[: end - 1]
        )
        for end in range(1, len(query) + 1)
    ]
    assert list(automaton.matching_statistics(query, 100 * query_index)) == expected


def test_matches_brute_force_with_edge_cases_and_conflicting_columns(spark):
    texts = generate_corpus(1)
    duplicates = list(texts.items())[:20]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*texts.items(), *duplicates, (None, "one")]),
        "shard",
        "block",
        "n_words",
    )
    expected = brute_force.remove_repeated_passages(texts)
    expected += [row for row in expected if row[0] in dict(duplicates)]
    assert_same_rows(collect_tokenized_rows(remove_repeated_spans(docs_df)), expected)


@pytest.mark.parametrize("min_words", [1, 7, 20, 150])
def test_matches_brute_force_with_non_broadcast_shards_and_shared_blocks(
    strained_spark, monkeypatch, min_words
):
    monkeypatch.setattr(substring_dedup, "VISITORS_PER_COPY", 2)
    texts = generate_corpus(2)
    docs_df = make_documents_df(strained_spark, texts.items(), partitions=8)
    deduped_df = remove_repeated_spans(
        docs_df, min_words=min_words, shard_blocks=2, broadcast_shards=1
    )
    assert_same_rows(
        collect_tokenized_rows(deduped_df),
        brute_force.remove_repeated_passages(texts, min_words),
    )


def test_preserves_whitespace_and_does_not_truncate_long_texts(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    filler = " ".join(random_words(random.Random(3), 300_000))
    texts = {
        1: f"{filler} {passage}",
        2: f"Title\n\n{passage}\nlast  line\n",
        3: passage.partition(" ")[2],
    }
    deduped_df = remove_repeated_spans(make_documents_df(spark, texts.items())).select(
        "doc_id", "removed_spans", "text"
    )
    assert_same_rows(
        deduped_df,
        [(1, [], texts[1]), (2, [(1, 21)], "Title\n\nlast  line\n"), (3, [], texts[3])],
    )


def test_bucket_split_across_batches_links_all_but_first_occurrence(monkeypatch):
    monkeypatch.setattr(block_routing, "SIGHTINGS_PER_SORT", 3)
    doc_ids = random.Random(4).sample(range(20), 20)
    chunks = [
        block_routing._Occurrences(
            np.ones(1, np.uint64), np.array([doc_id]), np.zeros(1, np.int32)
        )
        for doc_id in doc_ids
    ]
    batches = block_routing._link_buckets(chunk.packed(5) for chunk in chunks)
    links = [row for batch in batches for row in batch.to_pylist()]
    assert sorted(link["doc_id"] for link in links) == list(range(1, 20))
    assert all(link["ref_id"] < link["doc_id"] for link in links)


def test_empty_table(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []


def test_span_removal_does_not_affect_other_texts_with_same_id(spark):
    passage, unique_text = (
        " ".join(f"{letter}{i}" for i in range(200)) for letter in "pc"
    )
    rows = [
        (1, passage),
        (2, passage),
        (2, unique_text),
        (2, f"own words {passage}"),
        (2, None),
    ]
    deduped_df = remove_repeated_spans(make_documents_df(spark, rows)).select(
        "doc_id", "n_removed", "text"
    )
    assert_same_rows(
        deduped_df,
        [
            (1, 0, passage),
            (2, 200, ""),
            (2, 0, unique_text),
            (2, 200, "own words "),
            (2, 0, ""),
        ],
    )
