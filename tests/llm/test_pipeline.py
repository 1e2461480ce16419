"""Pipeline tests on the small sample corpus plus synthetic duplicates, contamination, junk, secrets and edge cases."""

from __future__ import annotations

import re
import shutil
from collections import Counter

import pytest

import corpus_pipeline
from calltally.frames import create_literal_df
from calltally.llm.queries import read_table
from tests.llm import brute_force
from tests.llm.corpora import SAMPLE_SECRET_PATTERN, add_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
JUNK, BLANK, NULL, LONG = 9001, 9002, 9003, 9004
LATER_STAGES = corpus_pipeline.STAGES[1:]


def write_tables_with_documents(docs, small_dir, output_dir) -> str:
    add_conflicting_columns(
        docs, "keep", "component_id", "contaminated", "secrets", "epoch"
    ).write.parquet(str(output_dir / "documents.parquet"))
    for name in ("labels", "benchmark"):
        shutil.copy(f"{small_dir}/{name}.parquet", output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def passed_on(spark, small_dir, tmp_path_factory) -> list[list]:
    """Run the pipeline and return the input rows of each stage, followed by the final output rows."""
    sample = read_table(spark, small_dir, "documents").collect()
    clean_labels = (
        read_table(spark, small_dir, "labels")
        .filter("quality = 1 AND toxic = 0")
        .collect()
    )
    texts = sorted(
        {
            row.text
            for row in sample
            if row.doc_id in {label.doc_id for label in clean_labels}
        },
        key=len,
    )
    benchmark_text = read_table(spark, small_dir, "benchmark").first().text
    extra_texts = {
        9000: texts[-1] + " postscript",
        JUNK: " | ".join(texts[-2].upper().split()),
        BLANK: " ",
        NULL: None,
        LONG: "\n".join(texts[:-1]) + " password=0a1b2c3d4e5f6a7b8c",
        9005: f"{texts[len(texts) // 3][:400]} {benchmark_text}",
        None: texts[-3][::-1],
    }
    rows = [
        (
            row.doc_id,
            row.text,
            row.lang,
            "hot" if row.doc_id % 2 else row.source,
            row.n_chars,
        )
        for row in sample
    ]
    rows += [
        (doc_id, text, None, None, None) for doc_id, text in extra_texts.items()
    ] + rows[:10]
    data_dir = write_tables_with_documents(
        create_literal_df(spark, rows, SCHEMA),
        small_dir,
        tmp_path_factory.mktemp("corpus"),
    )
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs, sf_dir):
            stage_inputs.append(docs.collect())
            return stage(session, docs, sf_dir)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        output_rows = corpus_pipeline.run(spark, data_dir).collect()
    return [*stage_inputs, output_rows]


def texts_by_id(rows) -> dict:
    return {row.doc_id: row.text for row in rows}


def test_intermediate_stages_return_document_columns(passed_on):
    assert [list(rows[0].asDict()) for rows in passed_on[1:-1]] == [
        corpus_pipeline.DOCUMENT_COLUMNS
    ] * 4


def test_quality_filter_drops_junk_and_keeps_clean_documents(
    spark, small_dir, passed_on
):
    retained_texts = texts_by_id(passed_on[1])
    assert (
        not retained_texts.keys() & {JUNK, BLANK, NULL, None} and LONG in retained_texts
    )
    labels = read_table(spark, small_dir, "labels").filter("toxic = 0").collect()
    assert all((label.doc_id in retained_texts) == label.quality for label in labels)


def test_deduplication_keeps_lowest_id_per_cluster(passed_on):
    expected_ids = {
        component
        for _, _, component, _ in brute_force.cluster_near_duplicates(
            texts_by_id(passed_on[1])
        )
    }
    assert (
        sorted(row.doc_id for row in passed_on[2]) == sorted(expected_ids)
        and 9000 not in expected_ids
    )


def test_drops_contaminated_documents(spark, small_dir, passed_on):
    reference = brute_force.compute_contamination(
        texts_by_id(passed_on[2]), read_table(spark, small_dir, "benchmark").collect()
    )
    assert texts_by_id(passed_on[3]).keys() == {
        row[0] for row in reference if not row[-1]
    } and len(reference) > len(passed_on[3])


def test_masks_secrets_and_updates_n_chars(passed_on):
    masked = {
        doc_id: re.sub(SAMPLE_SECRET_PATTERN, "<SECRET>", text)
        for doc_id, text in texts_by_id(passed_on[3]).items()
    }
    assert texts_by_id(passed_on[4]) == masked and masked[LONG].endswith(
        "password=<SECRET>"
    )
    assert all(
        row.n_chars == len(row.text) for row in passed_on[4] if "<SECRET>" in row.text
    )


def test_mix_downsamples_dominant_source_and_upsamples_others(passed_on):
    before, after = (
        sum(row.source == "hot" for row in rows) / len(rows) for rows in passed_on[4:]
    )
    assert (
        after < 0.6 * before
        and 1 < max(Counter(row.doc_id for row in passed_on[5]).values()) <= 4
    )
    assert texts_by_id(passed_on[5]).items() <= texts_by_id(passed_on[4]).items()


def test_downstream_stages_handle_null_texts_and_ids_in_isolation(spark, small_dir):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (3, "word", None, None, 4),
        (None, "x", "en", "a", 1),
    ]
    docs = add_conflicting_columns(
        create_literal_df(spark, rows + rows[2:3], SCHEMA),
        "component_id",
        "secrets",
        "position",
    )
    id_counts = [
        Counter(row.doc_id for row in stage(spark, docs, small_dir).collect())
        for _, stage in LATER_STAGES
    ]
    assert id_counts == [
        {1: 1, 2: 1, 3: 1},
        {1: 1, 2: 1, 3: 2},
        {1: 1, 2: 1, 3: 2, None: 1},
        {3: 1},
    ]


def test_empty_corpus_produces_empty_output(spark, small_dir, tmp_path):
    assert corpus_pipeline.run(
        spark,
        write_tables_with_documents(
            create_literal_df(spark, [], SCHEMA), small_dir, tmp_path
        ),
    ).isEmpty()


def test_duplicate_ids_keep_first_text_in_sort_order(spark, small_dir):
    texts = [(1, "first text"), (1, "second text"), (2, "yet another"), (2, "one more")]
    docs = create_literal_df(
        spark,
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts],
        SCHEMA,
    )
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix):
        output_rows = stage(spark, docs, small_dir).select("doc_id", "text").collect()
        assert sorted(map(tuple, output_rows)) == [(1, "first text"), (2, "one more")]
