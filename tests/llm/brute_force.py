"""Brute-force reference implementations of the operators in plain Python."""

from __future__ import annotations

import math
import re
from fractions import Fraction
from itertools import combinations

Texts = dict[int, str | None]


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def whitespace_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def runs(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def shingles(words: list[str], n: int) -> list[tuple[str, ...]]:
    return runs(words, min(n, len(words))) if words else []


def compute_contamination(
    texts: Texts,
    items: list[tuple],
    window: int = 13,
    shingle: int = 4,
    containment: float = 1,
) -> list:
    """Return ``(doc_id, n_words, n_hit, item_ids, contaminated)`` for each document."""

    def is_match(item_ngram: tuple, doc_ngram: tuple) -> bool:
        if containment == 1:
            return item_ngram == doc_ngram
        matches = [
            left == right
            for left, right in zip(
                shingles(item_ngram, shingle), shingles(doc_ngram, shingle)
            )
        ]
        return sum(matches) >= math.ceil(Fraction(str(containment)) * len(matches))

    item_ngrams = {
        (item_id, ngram)
        for item_id, text in items
        for ngram in shingles(alphanumeric_tokens(text), window)
    }
    rows = []
    for doc_id, text in texts.items():
        words, hits, matched_ids = alphanumeric_tokens(text), set(), set()
        ngrams_by_length = {
            length: runs(words, length)
            for length in {len(ngram) for _, ngram in item_ngrams}
        }
        for item_id, item_ngram in item_ngrams:
            for start, doc_ngram in enumerate(ngrams_by_length[len(item_ngram)]):
                if is_match(item_ngram, doc_ngram):
                    hits.update(range(start, start + len(item_ngram)))
                    matched_ids.add(item_id)
        item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        rows.append(
            (
                doc_id,
                len(words),
                len(hits),
                item_ids,
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return rows


def cluster_near_duplicates(
    texts: Texts, n: int = 5, threshold: float = 0.75
) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each document."""
    sets = {
        doc_id: set(shingles(whitespace_tokens(lower_ascii(text)), n))
        for doc_id, text in texts.items()
    }
    components, link_counts = {doc_id: doc_id for doc_id in sets}, dict.fromkeys(
        sets, 0
    )
    for left_id, right_id in combinations(sets, 2):
        overlap = len(sets[left_id] & sets[right_id])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(sets[left_id]) + len(sets[right_id]) - overlap
        ):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            min_label, max_label = sorted([components[left_id], components[right_id]])
            if min_label != max_label:
                components = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in components.items()
                }
    return [
        (doc_id, len(sets[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in sets
    ]


def remove_repeated_passages(texts: Texts, min_words: int = 20) -> list[tuple]:
    """Return ``(doc_id, n_words, n_removed, remaining_words)`` for each document."""
    seen, rows = set(), []
    for doc_id in sorted(texts):
        words, removed = whitespace_tokens(texts[doc_id]), set()
        for start, ngram in enumerate(runs(words, min_words)):
            if ngram in seen:
                removed.update(range(start, start + min_words))
            seen.add(ngram)
        rows.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return rows
