"""Tests for PII pseudonymization. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hmac
import re

import pytest
from pyspark.sql import functions as F

from calltally.llm.pii import hmac_sha256, replace_pii
from calltally.llm.pii_entities import GIVEN_NAMES
from calltally.llm.queries import GIVEN_NAMES_SETTING, pseudonymize_documents
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_conflicting_columns,
)

KEY = b"a key for the tests"
TEXTS = [
    "Write to Jo.Doe42@Mail.example.com or иван@example.org.",
    "Call +1 (212) 555-0147, 212.555.0147 or +49 30 5550199 from 203.0.113.7!",
    "Pay with 4111 1111 1111 1111 or 4111111111111111 198.51.100.23, id 078-05-1120.",
    "Ms. Maria Lopez met Mr. Lopez and Peter O'Neill. Later Maria left; Lopez stayed.",
    "Иван Петров и Анна Петрова; Ελένη Παπαδοπούλου.",
    "Again: jo.doe42@mail.example.com, Maria Lopez.",
]


def replaced(spark, texts, key=KEY):
    return sorted(
        replace_pii(make_documents_df(spark, enumerate(texts)), key).collect()
    )


@pytest.fixture(scope="module")
def results(spark):
    return replaced(spark, TEXTS)


def get_surrogates(row):
    return [entity.surrogate for entity in row.entities]


def shape(text):
    for pattern, placeholder in [
        ("[0-9]", "9"),
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
    ]:
        text = re.sub(pattern, placeholder, text)
    return text


def test_replaces_all_pii(results):
    pii_pattern = "Doe42|doe42|иван|555.0147|5550199|203.0.113.7|1111|198.51|078-05|Lopez|Neill|Петров|Παπαδοπ"
    assert not re.search(pii_pattern, repr(results))
    kinds = [[entity.kind for entity in row.entities] for row in results[:3]]
    assert kinds == [
        ["email"] * 2,
        ["phone"] * 3 + ["ip"],
        ["card", "card", "ip", "national_id"],
    ]


def test_preserves_formats_and_scripts(results):
    assert [shape(row.text) for row in results[:3]] == [
        shape(text) for text in TEXTS[:3]
    ]
    assert [email[-4:] for email in get_surrogates(results[0])] == [".com", ".org"]
    us_phone, _, de_phone, ip = get_surrogates(results[1])
    assert (
        us_phone.startswith("+1 (")
        and de_phone.startswith("+49 ")
        and max(map(int, ip.split("."))) < 256
    )
    card = get_surrogates(results[2])[1]
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(card))
    )
    assert card[0] == "4" and sum(map(int, luhn_digits)) % 10 == 0


def test_preserves_gender_and_script_of_names(results):
    (male, male_surname), (female, female_surname), (greek, greek_surname) = (
        name.split() for name in get_surrogates(results[4])
    )
    assert (
        male in GIVEN_NAMES["Cyrillic, masculine"]
        and female in GIVEN_NAMES["Cyrillic, feminine"]
    )
    assert (
        re.fullmatch("[А-Я][а-я]{3}ов", male_surname)
        and female_surname == male_surname + "а"
        and (male, female) != ("Иван", "Анна")
    )
    assert greek in GIVEN_NAMES["Greek, feminine"] and re.fullmatch(
        "[Α-Ω][α-ω]+ου", greek_surname
    )


def test_mentions_of_same_entity_get_consistent_surrogates(results):
    email, full_name = get_surrogates(results[5])
    given, surname = full_name.split()
    assert given in GIVEN_NAMES["Latin, feminine"] and given != "Maria"
    other_name = get_surrogates(results[3])[2]
    assert (
        results[3].text
        == f"Ms. {full_name} met Mr. {surname} and {other_name}. Later {given} left; {surname} stayed."
    )
    assert get_surrogates(results[0])[0].lower() == email
    for first, second in (
        get_surrogates(results[1])[:2],
        get_surrogates(results[2])[:2],
    ):
        assert re.sub(r"\D", "", first).endswith(re.sub(r"\D", "", second))


def test_surrogates_depend_on_key_but_not_query_plan(strained_spark, results):
    assert replaced(strained_spark, TEXTS) == results
    assert all(
        row.text != baseline.text
        for row, baseline in zip(replaced(strained_spark, TEXTS, b"other"), results)
    )


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_space(spark):
    names = [
        f"Dr. {first}{second}" for first in "BDFGHKLMNPRSTVWZ" for second in "aeiou"
    ]
    addresses = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    surrogates = [row.text for row in replaced(spark, names + addresses)]
    assert len(set(surrogates)) == len(surrogates) == len(
        names + addresses
    ) and not set(surrogates) & set(names + addresses)


def test_edge_cases_near_misses_long_texts_and_conflicting_columns(spark):
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "Order 4111111111111112, version 1.2.3.4.5, 999.1.1.1, pages 100-2000, a@b, Maria said.",
    ]
    long_text = "word " * 300_000 + "203.0.113.7"
    rows = [
        *enumerate(non_pii_texts),
        (None, long_text),
        (50, "203.0.113.7"),
        (50, "203.0.113.7"),
    ]
    result = replace_pii(
        add_conflicting_columns(
            make_documents_df(spark, rows), "entities", "row", "row_id", "kind"
        ),
        KEY,
    )
    assert result.columns == ["doc_id", "text", "entities", "row", "row_id", "kind"]
    surrogate = result.filter("doc_id = 50").first().text
    expected = [
        (doc_id, text and text.replace("203.0.113.7", surrogate), "clutter")
        for doc_id, text in rows
    ]
    assert surrogate != "203.0.113.7"
    assert_same_rows(result.select("doc_id", "text", "row"), expected)


def test_detects_common_names_without_title_and_ignores_other_capitalised_pairs(spark):
    with_names, without_names = replaced(
        spark, ["Dear Robert Smith, Jennifer Lee is in New York.", "The United Nations"]
    )
    assert re.fullmatch(r"Dear \w+ \w+, \w+ \w+ is in New York\.", with_names.text)
    assert not re.search("Robert|Smith|Jennifer|Lee", with_names.text)
    assert (without_names.text, without_names.entities) == ("The United Nations", [])


def test_query_joins_large_given_names_table(spark, tmp_path):
    session = spark.newSession()
    name = F.concat(
        F.lit("Z"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    )
    names = session.range(100_000).select(
        "id", name.alias("name"), (F.col("id") % 2).alias("group")
    )
    names.write.parquet(str(tmp_path / "names"))
    texts = {
        row.id: f"Ask {row.name} Miller."
        for row in names.filter("id % 499 = 0").collect()
    }
    make_documents_df(session, texts.items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    session.conf.set(GIVEN_NAMES_SETTING, str(tmp_path / "names"))
    rows = pseudonymize_documents(session, str(tmp_path)).collect()
    assert len({row.text for row in rows}) == len(texts)
    assert all(
        set(row.text.split()) & set(texts[row.doc_id].split()) == {"Ask"}
        for row in rows
    )


def test_empty_table(spark):
    assert replaced(spark, []) == []


@pytest.mark.parametrize("key", [b"", KEY, KEY * 9])
def test_hmac_sha256_matches_stdlib(spark, key):
    digest = spark.range(1).select(hmac_sha256(key, F.lit("Grüße"))).first()[0]
    assert digest == hmac.new(key, "Grüße".encode(), "sha256").hexdigest()
