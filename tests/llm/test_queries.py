"""The ready-made queries on the sample tables: against their SQL, or against what is known of the sample corpus."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from calltally.llm import queries
from calltally.queries.cross_check import sql_for
from tests.comparing import assert_matches_sql, physical_plan
from tests.llm.corpora import SAMPLE_SECRET_PATTERN

SAMPLE_PII_PATTERN = r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d+(?:\.\d+){3}\b"
QUERIES_WITH_SQL = [
    "benchmark_overlap",
    "nearest_vectors",
    "near_duplicate_classes",
    "repeated_passages",
    "url_verdicts",
]


@pytest.fixture(scope="module")
def texts(spark, medium_dir) -> dict[int, str]:
    return dict(
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


def collect_asserting_no_python_udfs(df) -> list:
    assert not re.search("Python|Pandas|Arrow", physical_plan(df))
    return df.collect()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, medium_dir), medium_dir, sql_for(name)
    )


def test_redacts_all_sample_secrets_and_nothing_else(spark, medium_dir, texts):
    redacted = collect_asserting_no_python_udfs(
        queries.redact_document_secrets(spark, medium_dir)
    )
    assert (
        sum(row.n_candidates for row in redacted)
        > sum(row.n_secrets for row in redacted)
        > 0
    )
    expected = {
        doc_id: re.sub(SAMPLE_SECRET_PATTERN, "<SECRET>", text)
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.text for row in redacted} == expected


def test_pseudonymizes_sample_pii_and_preserves_other_texts(spark, medium_dir, texts):
    pseudonymized = collect_asserting_no_python_udfs(
        queries.pseudonymize_documents(spark, medium_dir)
    )
    assert len(pseudonymized) == len(texts) and any(
        row.n_entities for row in pseudonymized
    )
    for row in pseudonymized:
        assert not any(
            contact in row.text
            for contact in re.findall(SAMPLE_PII_PATTERN, texts[row.doc_id])
        )
        assert row.text == texts[row.doc_id] or re.search(r"@|\d\d", row.text)


def test_classifier_accuracy_and_recall_on_held_out_sample_labels(spark, medium_dir):
    docs, labels = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    held_out = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    scores = (
        queries.score_by_source(docs, labels.where(~held_out))
        .join(labels.where(held_out), "doc_id")
        .collect()
    )
    clean_retained = [row.keep for row in scores if row.quality and not row.toxic]
    assert (
        sum((row.quality_passes >= 0.5) == row.quality for row in scores) / len(scores)
        >= 0.98
    )
    assert (
        sum((row.toxic_passes < 0.5) == row.toxic for row in scores) / len(scores)
        >= 0.93
    )
    assert sum(clean_retained) / len(clean_retained) >= 0.98
    toxic_detected = [row.toxic_passes < 0.5 for row in scores if row.toxic]
    assert sum(toxic_detected) / len(toxic_detected) >= 0.85
