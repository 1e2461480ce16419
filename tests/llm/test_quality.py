"""Quality classifier tests on a synthetic corpus with corrupted texts and a nonsense word as the toxic term."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from calltally.frames import create_literal_df
from calltally.llm.quality import classify_quality, with_site_priors
from tests.llm.corpora import random_words, add_conflicting_columns

PRIOR_OFFSETS = [("/worse", -0.1), ("/better", 0.1)]
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[:8] for _ in range(10)),
]


def classify(spark, docs, labels, **options):
    docs = create_literal_df(
        spark, docs, "doc_id long, text string, source string, section string"
    )
    labels = create_literal_df(spark, labels, "doc_id long, quality int, toxic int")
    extra_cols = ("site", "good", "keep", "log_odds", "votes")
    docs = add_conflicting_columns(docs, "quality", *extra_cols)
    labels = add_conflicting_columns(labels, "text", *extra_cols)
    scores = classify_quality(
        docs, labels, host=F.col("source"), path=F.col("section"), **options
    ).collect()
    assert len({row.doc_id for row in scores}) == len(scores)
    return {row.doc_id: row for row in scores}


@pytest.fixture(scope="module")
def corpus():
    """Return documents and ground-truth labels. About 90% are junk on the host "farm", and 10% on other hosts."""
    rng, docs, labels = random.Random(1), [], []
    for doc_id in range(1600):
        host = rng.choice(["farm", "news", "wiki", "blog", None])
        words = random_words(rng, rng.randrange(30, 200))
        junk = rng.random() < (0.9 if host == "farm" else 0.1)
        toxic = rng.random() < 0.15
        words[:0] = ["grumblewort"] * toxic
        docs.append(
            (
                doc_id,
                (rng.choice(TEXT_CORRUPTIONS) if junk else " ".join)(words),
                host,
                rng.choice(["a", "b", None]),
            )
        )
        labels.append((doc_id, int(not junk), int(toxic)))
    return docs, labels


def test_classifies_held_out_documents_and_edge_cases(any_spark, corpus):
    docs, labels = corpus
    clean_text = next(doc[1] for doc, label in zip(docs, labels) if label[1:] == (1, 0))
    edge_docs = [
        (-1, None, "news", "a"),
        (-2, " ?! ", "news", "a"),
        (None, clean_text, "news", "a"),
        *docs[:30],
    ]
    edge_docs += [
        (-3, clean_text, "farm", "a"),
        (-4, clean_text, "news", "a"),
        (-5, clean_text, "news", "a"),
        (-6, clean_text, "new host", "a"),
    ]
    edge_docs += [
        (
            -7,
            " ".join(random_words(random.Random(2), 300_000) + ["grumblewort"]),
            "news",
            "a",
        )
    ]
    edge_labels = [
        (None, 1, 0),
        (9999, 0, 1),
        (-1, 1, 0),
        (1000, None, None),
        *labels[:30],
    ]
    scores = classify(
        any_spark, docs + edge_docs, labels[:800] + edge_labels, max_examples=600
    )

    correct = [
        scores[doc_id].keep == (quality and not toxic)
        for doc_id, quality, toxic in labels[800:]
    ]
    assert sum(correct) / len(correct) > 0.99
    assert len(scores) == len(docs) + 7 and not scores[-1].keep and not scores[-2].keep
    assert scores[-4][1:] == scores[-5][1:] and scores[-7].toxic_passes < 0.5
    farm_row = scores[-3]
    new_host_row = scores[-6]
    news_row = scores[-4]
    assert farm_row.quality_alone == pytest.approx(news_row.quality_alone)
    assert (
        farm_row.quality_passes < new_host_row.quality_passes < news_row.quality_passes
    )
    assert new_host_row.quality_prior == pytest.approx(0.74, abs=0.03)


def test_out_of_vocabulary_words_are_scored_by_subwords(spark):
    # Each synthetic toxic word occurs once, so none can enter a whole-word vocabulary.
    rng, docs, labels = random.Random(3), [], []
    for doc_id in range(900):
        words, toxic = random_words(rng, rng.randrange(30, 200)), doc_id % 7 == 0
        rare_word = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=13))
        docs.append(
            (
                doc_id,
                " ".join([*words, "grumble" + rare_word[7:] if toxic else rare_word]),
                "news",
                "a",
            )
        )
        labels.append((doc_id, 1, int(toxic)))
    scores = classify(spark, docs, labels[:600])
    rejected = [
        [not scores[doc_id].keep for doc_id, _, toxic in labels[600:] if toxic == label]
        for label in (0, 1)
    ]
    assert (
        sum(rejected[1]) / len(rejected[1]) >= 0.98
        and sum(rejected[0]) / len(rejected[0]) <= 0.01
    )


def compute_group_priors(spark, groups):
    """Return the prior of the first document, a negative example, in each ``(host, path, total, positives)`` group."""
    rows = [
        (((host,), path), n, 1, [float(n >= total - positives)])
        for host, path, total, positives in groups
        for n in range(total)
    ]
    schema = "site struct<host_key: struct<host: string>, path: string>, n int, voters long, votes array<double>"
    first_docs = (
        with_site_priors(create_literal_df(spark, rows, schema), 1)
        .filter("n = 0")
        .collect()
    )
    return {
        (row.site.host_key.host, row.site.path): row.priors[0] for row in first_docs
    }


def test_sparse_sites_shrink_to_parent_prior_and_dense_sites_keep_observed_rate(spark):
    rates = {f"host {i}": 0.5 + i / 50 for i in range(20)}
    groups = [
        (host, path, 200, int(200 * (rate + offset)))
        for host, rate in rates.items()
        for path, offset in PRIOR_OFFSETS
    ]
    priors = compute_group_priors(
        spark,
        [
            *groups,
            ("dense", "/", 1000, 0),
            ("sparse", "/", 2, 0),
            ("host 19", "/new", 1, 0),
        ],
    )
    assert priors["dense", "/"] < 0.01 and 0.4 < priors["sparse", "/"] < 0.61
    assert priors["host 19", "/new"] == pytest.approx(0.88, abs=0.02)
    assert (
        0.78 < priors["host 19", "/worse"] < 0.82
        and 0.94 < priors["host 19", "/better"] < 0.98
    )


def test_homogeneous_sites_get_global_rate(spark):
    priors = compute_group_priors(
        spark, [(f"host {i}", "/", 50, 39 + i % 3) for i in range(12)]
    )
    assert list(priors.values()) == pytest.approx([0.8] * 12)


def test_empty_tables(spark, corpus):
    docs, labels = corpus
    assert classify(spark, [], labels) == {}
    assert [row.keep for row in classify(spark, docs[:20], []).values()] == [True] * 20


def test_duplicate_id_uses_worst_score_regardless_of_row_order(spark, corpus):
    docs, labels = corpus
    clean_text = next(doc[1] for doc, label in zip(docs, labels) if label[1:] == (1, 0))
    texts_by_id = {
        -1: [clean_text, f"{clean_text} grumblewort"],
        -2: [f"{clean_text} grumblewort", clean_text],
        -3: [None, clean_text],
        -4: [clean_text],
    }
    extra_docs = [
        (doc_id, text, "news", "a")
        for doc_id, texts in texts_by_id.items()
        for text in texts
    ]
    scores = classify(spark, docs[:600] + extra_docs, labels[:600])
    assert [scores[doc_id].keep for doc_id in texts_by_id] == [False, False, True, True]
    assert scores[-1][3:] == pytest.approx(scores[-2][3:]) and scores[-3][
        3:
    ] == pytest.approx(scores[-4][3:])
