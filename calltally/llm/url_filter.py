"""URL allowlist and blocklist filtering with a broadcast trie over reversed host labels and path segments."""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from calltally.llm.steps import restored, with_working_columns, stored

VERDICTS = ("allow", "block")
_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if absent."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?``, ``#`` or the end; empty if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    bare_hosts: bool = True,
    trie_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Match the ``url`` column against the rules, adding ``host``, ``path``, the matched ``rule`` and its ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all
    subdomains when its path is a prefix of the URL's path; a null or empty host or path is a wildcard. The longest
    rule takes precedence, with ties broken by the longer host, then block over allow. If no rule matches, ``rule`` is
    null and the verdict is ``default``. ``bare_hosts`` strips the userinfo, port and trailing dot from the host so
    they cannot be used to bypass a rule.

    Each broadcast trie holds up to roughly ``trie_bytes`` of rule text. Larger rule sets are hash-partitioned into
    several tries, which are applied sequentially.

    A null URL or one without ``://`` gets an empty host and path. URLs are never truncated. Each input row, including
    duplicates, produces one output row. Input columns are preserved unless a result column has the same name. Rules
    with a null verdict are ignored and the rest are deduplicated. Either DataFrame may be empty.
    """
    normalized_rules = rules.where(F.col("verdict").isNotNull()).select(
        _lower_ascii(F.coalesce("host", F.lit(""))).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    rule_bytes, invalid_count = normalized_rules.agg(
        F.sum(F.octet_length(F.concat(*normalized_rules.columns))),
        F.count_if(~F.col("verdict").isin(*VERDICTS)),
    ).first()
    if invalid_count or default not in VERDICTS:
        raise ValueError("A verdict must be allow or block.")

    host = extract_host(F.col("url"))
    if bare_hosts:
        host = F.regexp_replace(
            F.substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", ""
        )
    df = with_working_columns(
        pages,
        host=host,
        path=extract_path(F.col("url")),
        best=F.lit(None).cast(from_arrow_type(_MATCH_TYPE)),
    )
    num_shards = math.ceil((rule_bytes or 0) / trie_bytes)
    for shard_id in range(num_shards):
        shard = normalized_rules.where(
            F.pmod(F.hash("host", "path"), F.lit(num_shards)) == shard_id
        ).distinct()
        trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(shard.collect()))
        df = (stored(df) if shard_id else df).withColumn(
            "best", F.greatest("best", _longest_match(trie))
        )
    verdict = F.coalesce("best.verdict", F.lit(default))
    return restored(
        df,
        pages,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("best.rule"),
        verdict=verdict,
    )


class RuleMatch(NamedTuple):
    """A matched rule. When several rules match, the greatest tuple takes precedence."""

    length: int
    host_length: int
    verdict: str
    rule: str


class UrlTrie:
    """A trie keyed by reversed host labels followed by complete path segments.

    Each rule is stored at the node before its final path segment, which is matched as a prefix. Nodes are integer IDs
    and all edges are in one dictionary, which keeps the broadcast small and avoids recursion.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._edges: dict[tuple[int, str], int] = {}
        self._rules: dict[tuple[int, str], RuleMatch] = {}
        for host, path, verdict in rules:
            *segments, prefix = path.split("/")
            node = 0
            for label in [
                *_reversed_host_labels(host),
                *(f"{segment}/" for segment in segments),
            ]:
                node = self._edges.setdefault((node, label), len(self._edges) + 1)
            match = RuleMatch(len(host + path), len(host), verdict, host + path)
            self._rules[node, prefix] = max(
                match, self._rules.get((node, prefix), match)
            )
        self._rest_lengths = {len(prefix) for _, prefix in self._rules}

    def longest_match(self, host: str, path: str) -> RuleMatch | None:
        segments = path.split("/")
        path_labels = [f"{segment}/" for segment in segments[:-1]]
        candidates = (
            self._rules.get((node, segment[:length]))
            for host_node in self._walk(0, _reversed_host_labels(host))
            for node, segment in zip(self._walk(host_node, path_labels), segments)
            for length in self._rest_lengths
        )
        return max(filter(None, candidates), default=None)

    def _walk(self, node: int, labels: Iterable[str]) -> Iterator[int]:
        yield node
        for label in labels:
            if (node := self._edges.get((node, label))) is None:
                return
            yield node


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_match(trie: Broadcast) -> Column:
    @F.arrow_udf(from_arrow_type(_MATCH_TYPE))
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            list(map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())),
            _MATCH_TYPE,
        )

    return longest_match("host", "path")
