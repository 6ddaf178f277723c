"""Fuzzy lexicon lookup by edit distance.

The matcher is the intersection of a word's Levenshtein automaton with the lexicon trie, made deterministic
over the word's characters. A state is the set of trie nodes reachable from the current prefix, each with
its minimum edit distance. Nodes that exceed the edit limit of all their terms are pruned, so most words
are rejected after a few characters. Words with a common prefix share cached transitions.
"""

from array import array
from collections.abc import Sequence
from typing import NamedTuple

from claimwright.llm.automata import Machine

MAX_TRANSITIONS = 300_000


class Match(NamedTuple):
    edits: int
    term: int


def allowed_edits(term: str) -> int:
    """Return the edit limit: 0 below four characters (one edit gives a different word), 1 below eight, else 2."""
    return min(len(term) // 4, 2)


class FuzzyLexicon(Machine):
    def __init__(self, terms: Sequence[str], max_transitions: int = MAX_TRANSITIONS):
        super().__init__(max_transitions)
        self._terms = terms
        self._children: list[dict[str, int]] = [{}]
        self._term_at: dict[int, int] = {}
        self._most_edits = [max(map(allowed_edits, terms), default=0)]
        for term_id, term in enumerate(terms):
            self._term_at.setdefault(self._insert(term), term_id)
        distances: dict[int, int] = {}
        self._reach(distances, 0, 0)
        self._start = self.state(_encode_state(distances))

    def match(self, word: str) -> Match | None:
        """Return the closest match for ``word`` within its term's edit limit, or None. Ties go to the first term."""
        state, best_match = self._start, None
        for character in word:
            state, best_match = state[character]
            if not state.label:
                break
        return best_match

    def advance(self, label: bytes, symbol: str) -> tuple[bytes, Match | None]:
        distances: dict[int, int] = {}
        for position in array("i", label):
            node, edits = divmod(position, 4)
            if (matching_child := self._children[node].get(symbol)) is not None:
                self._reach(distances, matching_child, edits)
            if edits < self._most_edits[node]:
                # Treat the symbol as an insertion, or as a substitution for the term's next character.
                self._reach(distances, node, edits + 1)
                for child in self._children[node].values():
                    self._reach(distances, child, edits + 1)
        candidates = (
            Match(distances[node], self._term_at[node])
            for node in distances.keys() & self._term_at.keys()
        )
        accepted = (
            match
            for match in candidates
            if match.edits <= allowed_edits(self._terms[match.term])
        )
        return _encode_state(distances), min(accepted, default=None)

    def _insert(self, term: str) -> int:
        node = 0
        for character in term:
            if character not in self._children[node]:
                self._children[node][character] = len(self._children)
                self._children.append({})
                self._most_edits.append(0)
            node = self._children[node][character]
            self._most_edits[node] = max(self._most_edits[node], allowed_edits(term))
        return node

    def _reach(self, distances: dict[int, int], node: int, edits: int) -> None:
        """Update the minimum edit distance to ``node`` and propagate it to its descendants as deletions."""
        if edits < distances.get(node, self._most_edits[node] + 1):
            distances[node] = edits
            if edits < self._most_edits[node]:
                for child in self._children[node].values():
                    self._reach(distances, child, edits + 1)


def _encode_state(distances: dict[int, int]) -> bytes:
    return array(
        "i", sorted(4 * node + edits for node, edits in distances.items())
    ).tobytes()
