"""A word-level suffix automaton that tracks the first occurrence of each substring (Blumer et al., TCS 1985)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Recognises every contiguous word sequence in the passages added to it.

    Each word has a global position that increases in corpus order. Passages must be added in that order.
    """

    def __init__(self) -> None:
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        self._first_end = [0]

    def add(self, words: Iterable[bytes], start_position: int) -> None:
        transitions = self._moves
        suffix_link = self._link
        max_length = self._longest
        last = 0
        for position, word in enumerate(words, start_position):
            if word in transitions[last]:
                last = self._exact_successor(last, word)
                continue
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            self._first_end.append(position)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = suffix_link[state]
            if state >= 0:
                suffix_link[last] = self._exact_successor(state, word)

    def matching_statistics(
        self, words: Iterable[bytes], start_position: int
    ) -> Iterator[int]:
        """For each word, yield the length of the longest sequence ending there that was added at an earlier position."""
        transitions = self._moves
        suffix_link = self._link
        max_length = self._longest
        first_end = self._first_end
        state = length = 0
        for position, word in enumerate(words, start_position):
            while True:
                target = transitions[state].get(word)
                if target and first_end[target] < position:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = suffix_link[state]
                length = max_length[state]
            yield length

    def repeated_spans(
        self, words: Iterable[bytes], start_position: int, min_length: int
    ) -> list[list[int]]:
        """Return the maximal ``[start, end]`` spans (end exclusive) covered by matches of ``min_length`` or more words."""
        spans: list[list[int]] = []
        for end, length in enumerate(
            self.matching_statistics(words, start_position), 1
        ):
            if length >= min_length:
                if spans and end - length <= spans[-1][1]:
                    spans[-1][1] = end
                else:
                    spans.append([end - length, end])
        return spans

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning the target if needed."""
        transitions = self._moves
        suffix_link = self._link
        max_length = self._longest
        target = transitions[state][word]
        if max_length[target] == max_length[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        self._first_end.append(self._first_end[target])
        suffix_link[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = suffix_link[state]
        return clone
