from __future__ import annotations

import random

import pytest

from calltally.frames import create_literal_df
from calltally.llm.url_filter import apply_url_rules
from tests.comparing import assert_same_rows
from tests.llm.corpora import add_conflicting_columns

RULES = [
    ("net", "/", "block"),
    ("Example.NET", "/en/", "allow"),
    ("example.org", None, "block"),
    ("com", "/", None),
]


def make_pages_df(spark, urls):
    return create_literal_df(spark, enumerate(urls), "page_id long, url string")


def make_rules_df(spark, rules):
    return create_literal_df(spark, rules, "host string, path string, verdict string")


@pytest.mark.parametrize("trie_bytes", [2**20, 400], ids=["one trie", "several tries"])
def test_applies_longest_matching_rule(spark, trie_bytes):
    rng = random.Random(1)

    def random_host_path(max_labels):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return host, "".join(rng.choices(["/x", "/xy", "/", "/a"], k=rng.randrange(4)))

    rules = [
        (*random_host_path(3), rng.choice(["allow", "block"])) for _ in range(80)
    ] + [("", "/a/x", "block")]
    host_paths = [random_host_path(4) for _ in range(1500)]
    expected = []
    for page_id, (host, path) in enumerate(host_paths):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if (not rule_host or f".{host}".endswith(f".{rule_host}"))
            and path.startswith(rule_path)
        ]
        _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
        expected.append((page_id, host, path, rule, verdict))
    pages_df = make_pages_df(
        spark, [f"https://{host}{path}?from=//a/x" for host, path in host_paths]
    )
    assert_same_rows(
        apply_url_rules(
            pages_df, make_rules_df(spark, rules + rules[:9]), trie_bytes=trie_bytes
        ).drop("url"),
        expected,
    )


def test_edge_case_urls_duplicate_rows_and_conflicting_columns(spark):
    long_path = "/en/" + "deep/" * 100_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.É.Example.Net/en/A#/x": (
            "www.É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.org": ("example.org", "", "example.org", "block"),
        "http://guest@example.org.:8080/": ("example.org", "/", "example.org", "block"),
        "http://example.com/": ("example.com", "/", None, "allow"),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    }
    pages_df = add_conflicting_columns(
        make_pages_df(spark, [*cases, *cases]).drop("page_id"),
        "row",
        "best",
        "host",
        "path",
    )
    expected = [(url, "clutter", "clutter", *result) for url, result in cases.items()]
    assert_same_rows(
        apply_url_rules(pages_df, make_rules_df(spark, RULES)), expected * 2
    )


def test_unnormalized_host_falls_back_to_default_block(spark):
    pages_df = make_pages_df(spark, ["http://example.net:80/en/"])
    result_df = apply_url_rules(
        pages_df, make_rules_df(spark, RULES), default="block", bare_hosts=False
    )
    assert_same_rows(
        result_df.select("host", "rule", "verdict"), [("example.net:80", None, "block")]
    )


def test_empty_tables_and_unknown_verdicts(spark):
    assert (
        apply_url_rules(make_pages_df(spark, []), make_rules_df(spark, RULES)).collect()
        == []
    )
    assert (
        apply_url_rules(
            make_pages_df(spark, ["http://example.net/"]), make_rules_df(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="allow or block"):
        apply_url_rules(
            make_pages_df(spark, []), make_rules_df(spark, [("net", "/", "deny")])
        )
