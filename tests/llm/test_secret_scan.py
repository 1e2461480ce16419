"""Secret scanning tests. All credentials are fake, generated from random characters."""

from __future__ import annotations

import random
import string
import uuid
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from calltally.frames import create_literal_df
from calltally.llm.queries import read_table
from calltally.llm.secret_examples import train_default_forest
from calltally.llm.secret_scan import (
    CANDIDATE_PATTERN,
    PLACEHOLDER_WORDS,
    contexts,
    redact_secrets,
    train_forest,
)
from tests.comparing import assert_same_rows, physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, add_conflicting_columns

HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits
FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)


def random_string(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def make_files_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, text string, path string")


@pytest.fixture(scope="module")
def forest(spark, small_dir):
    return train_default_forest(read_table(spark, small_dir, "documents"))


def test_redacts_held_out_secrets_but_not_hard_negatives(spark, forest):
    rng, secrets, negatives = random.Random(1), [], []
    for _ in range(40):
        secrets += [
            ("then set password={} and restart", random_string(rng, HEX, 18)),
            ('service.token = "{}" in the file', random_string(rng, HEX, 40)),
            (
                "she pasted {} by mistake",
                "AKIA" + random_string(rng, string.ascii_uppercase + "234567", 16),
            ),
            ("use {} for the build", "ghp_" + random_string(rng, BASE62, 36)),
            ("APP_SECRET: {}\n", random_string(rng, BASE62 + "+/", 40).lstrip("+/")),
            ("mysql://app:{}@db.example.org/shop", random_string(rng, BASE62, 20)),
        ]
        negatives += [
            f"fixed in commit {random_string(rng, HEX, 40)} last week",
            f"trace id {uuid.UUID(int=rng.getrandbits(128))} failed",
            f"order number {random_string(rng, string.digits, 16)} has shipped",
            f"api_key = {'_'.join(rng.sample(PLACEHOLDER_WORDS, 3))}",
            f"password={'x' * rng.randrange(6, 20)}",
            f"the {random_string(rng, ['tion', 'ing', 'ble', 'th', 'er', 'an'], 8).upper()} of it",
        ]
    texts = [template.format(secret) for template, secret in secrets] + negatives
    files_df = make_files_df(
        spark, [(doc_id, text, "src/main.py") for doc_id, text in enumerate(texts)]
    )
    scanned = sorted(redact_secrets(files_df, forest, path=F.col("path")).collect())
    assert all(row.n_candidates == 1 for row in scanned)
    redacted = [
        row.text == template.format("<SECRET>")
        for row, (template, _) in zip(scanned, secrets)
    ]
    unchanged = [
        row.text == text for row, text in zip(scanned[len(secrets) :], negatives)
    ]
    assert (
        sum(redacted) / len(redacted) >= 0.98
        and sum(unchanged) / len(unchanged) >= 0.98
    )


def test_redacts_values_and_preserves_long_key_names(spark, forest):
    # The values are fake credentials.
    rng, cases = random.Random(5), []
    for _ in range(10):
        cases += [
            ('AWS_SECRET_ACCESS_KEY="{}"', random_string(rng, BASE62, 40)),
            ('DATABASE_PASSWORD="{}"', random_string(rng, HEX, 32)),
            ("export PAYMENT_SERVICE_TOKEN={}", random_string(rng, HEX, 40)),
            ('"oauth_client_secret": "{}",', random_string(rng, BASE62, 32)),
            (
                'DATABASE_PASSWORD="{0}"\nAWS_SECRET_ACCESS_KEY="{0}"\n',
                random_string(rng, HEX, 40),
            ),
            (f'RELEASE_FILE_CHECKSUM="{random_string(rng, HEX, 40)}"', None),
        ]
    files_df = make_files_df(
        spark,
        [
            (doc_id, template.format(value), "web")
            for doc_id, (template, value) in enumerate(cases)
        ],
    )
    scanned = sorted(redact_secrets(files_df, forest, path=F.col("path")).collect())
    mismatches = [
        row.text
        for row, (template, _) in zip(scanned, cases, strict=True)
        if row.text != template.format("<SECRET>")
    ]
    assert len(mismatches) == 0


def test_contexts_match_source_text_even_when_spanning_other_candidates(spark):
    # Fake credentials with spacing that ranges from adjacent to far apart.
    rng = random.Random(6)
    fragments = [
        "key=abcdef ",
        'DATABASE_PASSWORD="',
        "x://a:abcd@",
        " wörd 😀 ",
        " " * 60,
        random_string(rng, HEX, 70) + ";",
    ]
    texts = [
        "",
        "key=abcdef," * 70,
        *(random_string(rng, fragments, length) for length in range(1, 200, 9)),
    ]
    split_cols = {
        "found": F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0),
        "gaps": F.split("text", CANDIDATE_PATTERN),
    }
    files_df = make_files_df(spark, [(0, text, "") for text in texts]).withColumns(
        split_cols
    )
    for row in files_df.withColumn(
        "contexts", contexts(F.col("found"), F.col("gaps"))
    ).collect():
        end_offsets = accumulate(
            len(gap + candidate) for gap, candidate in zip(row.gaps, row.found)
        )
        full_contexts = [
            (row.text[: end - len(candidate)], row.text[end:])
            for end, candidate in zip(end_offsets, row.found)
        ]
        assert row.contexts == [
            (before[-48:], after[:48]) for before, after in full_contexts
        ]


def test_forest_learns_path_feature_from_labelled_findings(spark):
    rng = random.Random(2)
    paths = ["config/prod.yaml", "tests/data.py"] * 60
    findings = [
        (random_string(rng, HEX, 32), "token=", None, path, path.startswith("config"))
        for path in paths
    ]
    findings += [(None, "", "", "", True), ("unlabelled", "", "", None, None)]
    custom_forest = train_forest(
        create_literal_df(spark, findings, FINDINGS_SCHEMA), [], max_examples=100
    )
    files_df = make_files_df(
        spark,
        [
            (doc_id, f"token={random_string(rng, HEX, 32)}", path)
            for doc_id, path in enumerate(paths)
        ],
    )
    scanned = redact_secrets(files_df, custom_forest, path=F.col("path")).collect()
    assert all(len(row.secrets) == row.path.startswith("config") for row in scanned)
    with pytest.raises(ValueError, match="no labelled findings"):
        train_forest(create_literal_df(spark, findings[-2:], FINDINGS_SCHEMA), [])


def test_handles_edge_cases_long_texts_and_conflicting_columns_without_shuffle(
    spark, forest
):
    secret = random_string(random.Random(3), HEX, 24)
    filler = "wörd 😀 " * 200_000
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    secret_rows = [(None, f"password={secret} {filler}token={secret}", None)] * 2
    files_df = add_conflicting_columns(
        make_files_df(spark, rows + secret_rows), "secrets", "gaps", "scores", "row"
    )
    scanned_df = redact_secrets(files_df, forest, path=F.col("path"), mask="#")
    assert not any(node in physical_plan(scanned_df) for node in ("Exchange", "Python"))
    expected = [(doc_id, text, [], [], "clutter") for doc_id, text, _ in rows]
    expected += [
        (
            None,
            f"password=# {filler}token=#",
            [9, 40 + len(filler)],
            [24, 24],
            "clutter",
        )
    ] * 2
    assert_same_rows(
        scanned_df.select("doc_id", "text", "secrets.start", "secrets.length", "gaps"),
        expected,
    )


def test_redacts_credential_dump_and_preserves_large_base64_blob(spark, forest):
    rng = random.Random(4)
    dump = "".join(f"token={random_string(rng, HEX, 32)}\n" for _ in range(3000))
    blob = f"data:image/png;base64,i{random_string(rng, BASE62 + '+/', 500_000)}"
    files_df = make_files_df(spark, [(1, dump, "web"), (2, blob, "web")])
    dump_row, blob_row = sorted(
        redact_secrets(files_df, forest, path=F.col("path")).collect()
    )
    assert [secret.start for secret in dump_row.secrets] == list(
        range(6, len(dump), 39)
    )
    assert dump_row.text == "token=<SECRET>\n" * 3000 and blob_row.text == blob


def test_empty_table(spark):
    files_df = make_files_df(spark, [])
    assert (
        redact_secrets(
            files_df, train_default_forest(files_df), path=F.col("path")
        ).collect()
        == []
    )
