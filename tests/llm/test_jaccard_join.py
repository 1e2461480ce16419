from __future__ import annotations

import random
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from calltally.frames import create_literal_df
from calltally.llm import jaccard_join
from calltally.llm.jaccard_join import cluster_similar_documents
from calltally.llm.jaccard_tiles import candidates
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_near_duplicate,
    random_words,
    generate_corpus,
    add_conflicting_columns,
)


def test_matches_brute_force_with_edge_cases_and_conflicting_columns(spark):
    texts = generate_corpus(1)
    docs = make_documents_df(
        spark, [*texts.items(), *list(texts.items())[:40], (None, "one")]
    )
    docs_with_conflicts = add_conflicting_columns(
        docs, "group", "size", "tokens", "copies", "n_shingles", "component_id"
    )
    assert_same_rows(
        cluster_similar_documents(docs_with_conflicts),
        brute_force.cluster_near_duplicates(texts),
    )


@pytest.mark.parametrize(("n", "threshold"), [(5, 0.75), (2, 0.4), (3, 1.0)])
def test_finds_all_links_with_small_tiles_and_shuffle_joins(
    strained_spark, n, threshold
):
    texts = generate_corpus(2)
    result = cluster_similar_documents(
        make_documents_df(strained_spark, texts.items()),
        n=n,
        threshold=threshold,
        slice_size=4,
    )
    assert_same_rows(result, brute_force.cluster_near_duplicates(texts, n, threshold))


def test_components_are_unchanged_without_link_counts(spark):
    texts = generate_corpus(3, count=250)
    result = cluster_similar_documents(
        make_documents_df(spark, texts.items()), count_links=False, slice_size=3
    )
    assert_same_rows(
        result, [row[:3] for row in brute_force.cluster_near_duplicates(texts)]
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    original = random_words(rng, 200)
    docs = make_documents_df(
        spark,
        [
            (doc_id, " ".join(make_near_duplicate(rng, original, 2)))
            for doc_id in range(2000)
        ],
    )
    original_seats = jaccard_join._TiledJoin._seats
    tile_row_counts = []

    def spy_seats(tiled_join, groups):
        assignments = original_seats(tiled_join, groups)
        tile_row_counts.extend(row.seat.partners for row in assignments.collect())
        return assignments

    monkeypatch.setattr(jaccard_join._TiledJoin, "_seats", spy_seats)
    result = cluster_similar_documents(docs, count_links=False, slice_size=20)
    assert {row.component_id for row in result.collect()} == {0}
    assert sum(tile_row_counts) < 15 * 2000


def test_similarity_threshold_is_inclusive_for_long_texts(spark):
    words = [f"w{i}" for i in range(200_004)]
    texts = {1: words, 2: words[:150_004], 3: words[50_001:]}
    docs = make_documents_df(
        spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in texts.items()]
    )
    assert_same_rows(
        cluster_similar_documents(docs),
        [(1, 200_000, 1, 1), (2, 150_000, 1, 1), (3, 149_999, 3, 0)],
    )


def test_additional_orderings_prune_candidates_without_false_negatives():
    rng = np.random.default_rng(5)
    sets = [
        np.sort(rng.choice(24, 12, replace=False)).astype(np.uint64) for _ in range(150)
    ]
    sets += [tokens[1:] for tokens in sets[:30]]
    is_similar = np.array(
        [[4 * len({*a} & {*b}) >= 3 * len({*a} | {*b}) for b in sets] for a in sets]
    )
    candidate_masks = [
        candidates(sets, np.ones_like(is_similar), Fraction(3, 4), n_orders)
        for n_orders in (1, 2, 3)
    ]
    assert (
        candidate_masks[0].sum() > candidate_masks[1].sum() > candidate_masks[2].sum()
    )
    assert candidate_masks[2][is_similar].all()


@pytest.mark.parametrize("count_links", [True, False])
def test_empty_table(spark, count_links):
    assert (
        cluster_similar_documents(
            make_documents_df(spark, []), count_links=count_links
        ).collect()
        == []
    )


def make_chain_edges_df(session, nodes):
    return create_literal_df(session, pairwise(nodes), "doc_id long, root long")


def test_small_graph_job_count_is_bounded_regardless_of_chain_length(spark):
    def count_jobs(length):
        nodes = random.Random(length).sample(range(length), length)
        job_group = f"chain of {length}"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            assert_same_rows(
                jaccard_join._find_connected_components(
                    make_chain_edges_df(spark, nodes)
                ),
                [(node, 0) for node in nodes],
            )
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert max(count_jobs(2), count_jobs(2000)) <= 10


@pytest.mark.parametrize("broadcast_limit", ["-1", "4k"])
def test_components_are_independent_of_contraction_cutoff(spark, broadcast_limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    chains = [random.Random(0).sample(range(-50, 250), 300), [2**63 - 1, 2**62]]
    edges = make_chain_edges_df(session, chains[0]).union(
        make_chain_edges_df(session, chains[1] * 2)
    )
    assert_same_rows(
        jaccard_join._find_connected_components(edges),
        [(node, min(chain)) for chain in chains for node in chain],
    )
