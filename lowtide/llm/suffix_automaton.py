"""A word-level suffix automaton over multiple passages (Blumer et al., 1985)."""

import io
import pickle
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NoReturn, Self


class _RestrictedUnpickler(pickle.Unpickler):
    """Loads only containers, strings and numbers, so pickles read from shared storage cannot execute arbitrary code."""

    def find_class(self, module: str, name: str) -> NoReturn:
        raise pickle.UnpicklingError(
            f"A stored automaton holds only plain data, not {module}.{name}."
        )


class SuffixAutomaton:
    """Accepts every word-level substring of its passages and tracks the smallest document id containing each.

    A state represents the substrings that share the same end positions. It stores its transitions by word, the length
    of its longest substring, its suffix link, and the id of the first document that reached it.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[str]]]):
        """Build the automaton in linear time from ``(doc_id, words)`` pairs."""
        self._moves: list[dict[str, int]] = [{}]
        self._lengths = [0]
        self._links = [-1]
        self._earliest = [0]
        intern_word = {}.setdefault
        for doc_id, words in sorted(passages, key=lambda passage: passage[0]):
            state = 0
            for word in words:
                state = self._extend(state, intern_word(word, word), doc_id)

    def matching_statistics(
        self, words: Iterable[str], before_doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with ids below ``before_doc_id``."""
        transitions = self._moves
        lengths = self._lengths
        links = self._links
        min_doc_ids = self._earliest
        state = match_length = 0
        for word in words:
            while (target := transitions[state].get(word)) is None or min_doc_ids[
                target
            ] >= before_doc_id:
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            else:
                state, match_length = target, match_length + 1
            yield match_length

    def maximal_spans(
        self, words: Iterable[str], before_doc_id: int, min_words: int
    ) -> list[list[int]]:
        """Return the start and end of each maximal span covered by matches of at least ``min_words`` words."""
        spans = []
        for end, match_length in enumerate(
            self.matching_statistics(words, before_doc_id), 1
        ):
            if match_length >= min_words:
                if spans and end - match_length <= spans[-1][1]:
                    spans[-1][1] = end
                else:
                    spans.append([end - match_length, end])
        return spans

    def to_bytes(self) -> bytes:
        return zlib.compress(
            pickle.dumps((self._moves, self._lengths, self._links, self._earliest)), 1
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        automaton = cls([])
        tables = _RestrictedUnpickler(io.BytesIO(zlib.decompress(data))).load()
        automaton._moves, automaton._lengths, automaton._links, automaton._earliest = (
            tables
        )
        return automaton

    def _extend(self, last: int, word: str, doc_id: int) -> int:
        transitions, links = self._moves, self._links
        if word in transitions[last]:
            return self._exact_target(last, word)
        state = self._add_state({}, self._lengths[last] + 1, 0, doc_id)
        while last >= 0 and word not in transitions[last]:
            transitions[last][word] = state
            last = links[last]
        if last >= 0:
            links[state] = self._exact_target(last, word)
        return state

    def _exact_target(self, source: int, word: str) -> int:
        """Return the state whose longest substring is that of ``source`` plus ``word``, cloning a state if needed."""
        transitions = self._moves
        lengths = self._lengths
        links = self._links
        target = transitions[source][word]
        if lengths[target] == lengths[source] + 1:
            return target
        clone = self._add_state(
            dict(transitions[target]),
            lengths[source] + 1,
            links[target],
            self._earliest[target],
        )
        links[target] = clone
        while source >= 0 and transitions[source].get(word) == target:
            transitions[source][word] = clone
            source = links[source]
        return clone

    def _add_state(
        self, transitions: dict[str, int], length: int, link: int, min_doc_id: int
    ) -> int:
        self._moves.append(transitions)
        self._lengths.append(length)
        self._links.append(link)
        self._earliest.append(min_doc_id)
        return len(self._moves) - 1
