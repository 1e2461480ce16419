from __future__ import annotations

import math
import random

import pytest

from calltally.frames import create_literal_df
from calltally.llm.top_k import top_k_inner_product
from tests.comparing import assert_same_rows, physical_plan
from tests.llm.corpora import add_conflicting_columns


def make_vectors_df(spark, rows, element_type="long"):
    return create_literal_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_top_k(queries, corpus, k, exclude_self=True):
    rows = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in corpus
            if vec_id != query_id or not exclude_self
        ]
        neg_scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neg_scores[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(
    "tiling",
    [{}, {"tile_values": 40, "fan_in": 2}],
    ids=["few tiles", "deep merge tree"],
)
def test_matches_brute_force_with_ties_edge_cases_and_conflicting_columns(
    spark, tiling
):
    rng = random.Random(1)
    corpus = [
        (vec_id, [rng.randrange(-2, 3) for _ in range(4)])
        for vec_id in rng.sample(range(-50, 900), 200)
    ]
    corpus += [(vec_id, [2, 2, 2, 2]) for vec_id in range(1000, 1100)] + [
        (2000, []),
        (2001, [5]),
        (2002, [0] * 4),
    ]
    queries = corpus[::12] + corpus[-3:-1]
    invalid_rows = [(3000, None), (3001, [9, None, 9, 9]), (None, [9, 9, 9, 9])]
    input_dfs = (
        make_vectors_df(spark, rows + rows[:5] + invalid_rows)
        for rows in (queries, corpus)
    )
    top_k_df = top_k_inner_product(
        *(
            add_conflicting_columns(df, "vector", "shard", "rank", "score")
            for df in input_dfs
        ),
        **tiling,
    )
    assert not any(
        node in physical_plan(top_k_df)
        for node in ("Cartesian", "NestedLoop", "Broadcast")
    )
    assert_same_rows(top_k_df, brute_force_top_k(dict(queries).items(), corpus, 10))


@pytest.mark.parametrize("large", [2**28, 2**31 - 3])
def test_scores_beyond_double_precision_are_exact(spark, large):
    corpus = [(1, [large, 1]), (2, [large, 2]), (3, [large, 3]), (4, [-large, large])]
    assert_same_rows(
        top_k_inner_product(*[make_vectors_df(spark, corpus)] * 2, k=2),
        brute_force_top_k(corpus, corpus, 2),
    )


def test_float_vectors_with_fewer_rows_than_k(spark):
    corpus = [(1, [0.5, -1.25]), (2, [2.0, 0.125]), (3, [-0.75, 4.0])]
    vectors_df = make_vectors_df(
        spark,
        [*corpus, (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (6, [1.0, -math.inf])],
        "double",
    )
    assert_same_rows(
        top_k_inner_product(vectors_df, vectors_df, exclude_self=False),
        brute_force_top_k(corpus, corpus, 10, False),
    )


def test_empty_tables_and_single_vector(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [1, 2])])
    for queries_df, corpus_df in [
        (empty_df, empty_df),
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert top_k_inner_product(queries_df, corpus_df).collect() == []


@pytest.mark.parametrize("direction", [1, -1])
def test_duplicate_id_uses_min_vector_regardless_of_row_order(spark, direction):
    rows = [(1, [1, 0]), (2, [5, 0]), (2, [1, 7]), (2, [1, 9])][::direction]
    vectors_df = create_literal_df(spark, rows, "vec_id long, embedding array<long>")
    queries_df = create_literal_df(
        spark, [(9, [1, 1])], "vec_id long, embedding array<long>"
    )
    assert_same_rows(
        top_k_inner_product(queries_df, vectors_df), [(9, 1, 2, 8), (9, 2, 1, 1)]
    )
