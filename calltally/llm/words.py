"""Words and word n-grams of whole texts as 64-bit hashes, computed inside tasks a chunk of texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
CHUNK_BYTES = 2**20
ROW_BYTES = 16
LONG_WORD_BYTES = 64
MIN_NGRAM_LENGTH = 3

_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)
# The increment and the multipliers of SplitMix64.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64
)

# A word rule is a table for ``bytes.translate`` that turns every separator into a space.
# Bytes beyond ASCII always belong to words and never change.
VERBATIM = bytes(SPACE if bytes([byte]).isspace() else byte for byte in range(256))
LOWER_CASED = VERBATIM.lower()
ALPHANUMERIC = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into pieces of about a megabyte of ``text``, which bounds a task's working arrays."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES, prepend=-1))
        for start, end in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, end - start)


def combine(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit values. With either one fixed, it permutes the other."""
    mixed = first * _GOLDEN
    mixed += second
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


class TokenizedTexts:
    """The words of several texts as one sequence, in which text ``i`` holds ``bounds[i]`` up to ``bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], rule: bytes):
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(rule)
        in_word = np.frombuffer(self._data, np.uint8) != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts, self._ends = edges[::2], edges[1::2]
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    @classmethod
    def of(cls, chunk: pa.RecordBatch, rule: bytes) -> TokenizedTexts:
        return cls(chunk["text"].to_pylist(), rule)

    @cached_property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """For each word, how many words of its text come before it."""
        return np.arange(len(self._starts)) - np.repeat(self.bounds[:-1], self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of all bytes of each word, taken eight at a time."""
        eights = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        lengths = self._ends - self._starts
        hashes = combine(
            lengths.astype(np.uint64),
            eights[self._starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)],
        )
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, LONG_WORD_BYTES, 8):
            left = lengths[longer] - done
            next_bytes = (
                eights[self._starts[longer] + done]
                & _BYTE_PREFIX_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = combine(hashes[longer], next_bytes)
            longer = longer[left > 8]
        for word in longer:
            hashes[word] = int.from_bytes(
                blake2b(self.passage(word, word + 1), digest_size=8).digest(), "little"
            )
        return hashes

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of every run of ``n`` words that lies within one text."""
        firsts = np.flatnonzero(
            self.positions <= np.repeat(self.counts - n, self.counts)
        )
        return firsts, _rolling_hashes(self.hashes, n)[firsts]

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all n-grams and the bounds of each text's. A shorter text with words is one shingle."""
        counts = np.maximum(self.counts - n + 1, 0)
        hashes = self.ngrams(n)[1]
        for length in np.unique(self.counts[(self.counts > 0) & (self.counts < n)]):
            short = np.flatnonzero(self.counts == length)
            their_words = self.hashes[
                (self.bounds[short, None] + np.arange(length)).ravel()
            ]
            hashes = np.insert(
                hashes,
                np.cumsum(counts)[short],
                _rolling_hashes(their_words, length)[::length],
            )
            counts[short] = 1
        return hashes, np.concatenate([[0], np.cumsum(counts)])

    def fragments(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all runs of three to eight bytes in the chosen words, and how many each word has.

        A word includes the space on either side of it, so its beginning and its end differ from its middle.
        """
        eights = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        starts = self._starts[chosen] - 1
        ends = self._ends[chosen] + 1
        n_places = ends - starts - MIN_NGRAM_LENGTH + 1
        word = np.repeat(np.arange(len(chosen)), n_places)
        places = np.arange(len(word)) + (starts - np.cumsum(n_places) + n_places)[word]
        lengths = np.arange(MIN_NGRAM_LENGTH, 9)
        fits = lengths <= (ends[word] - places)[:, None]
        runs = (eights[places, None] & _BYTE_PREFIX_MASKS[lengths])[fits]
        return combine(runs, _GOLDEN), np.bincount(
            word, fits.sum(axis=1), len(chosen)
        ).astype(np.int64)

    def passage(self, first: int, end: int) -> bytes:
        """Words ``first`` up to ``end``, with one or more spaces between them."""
        return self._data[self._starts[first] : self._ends[end - 1]]

    def byte_offset(self, text: int, position: int) -> int:
        """Where in its text the word at this position starts; the text's length for the position after the last."""
        if position >= self.counts[text]:
            return self._text_starts[text + 1] - self._text_starts[text] - 1
        return self._starts[self.bounds[text] + position] - self._text_starts[text]


def _rolling_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive values, built by doubling."""
    if n == 1:
        return hashes
    halves = _rolling_hashes(hashes, n // 2)
    doubled = combine(halves[: -(n // 2)], halves[n // 2 :])
    return combine(doubled[:-1], hashes[n - 1 :]) if n % 2 else doubled
