"""Fuzzy lexicon matching using a Levenshtein automaton intersected with the lexicon's trie.

A state is the set of trie nodes reachable from the input so far, each with its minimum edit distance. States and
transitions are built lazily and cached, so after warm-up a word costs one lookup per character regardless of lexicon
size, and most words exit early in the dead state. Nodes and states are identified by integer IDs.
"""

from array import array
from collections.abc import Mapping
from itertools import batched, chain

# The state cache is cleared when it exceeds this size, which bounds memory use per process.
_MAX_STATES = 150_000
_ROOT = 0
_DEAD, _START = 0, 1


class FuzzyMatcher:
    """Matches words against terms, each with its own maximum Levenshtein distance."""

    def __init__(self, allowed_edits: Mapping[str, int]):
        self._allowed_edits = allowed_edits
        self._children: list[dict[str, int]] = [{}]
        self._most_edits = {_ROOT: max(allowed_edits.values(), default=0)}
        self._terms: dict[int, str] = {}
        for term, edits in allowed_edits.items():
            node = _ROOT
            for char in term:
                node = self._children[node].setdefault(char, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                self._most_edits[node] = max(self._most_edits.get(node, 0), edits)
            self._terms[node] = term
        self._forget_states()

    def __reduce__(self):
        return FuzzyMatcher, (self._allowed_edits,)

    def closest(self, word: str) -> tuple[int, str] | None:
        """Return (edit distance, term) for the closest match, or None. Ties are broken lexicographically."""
        if len(self._moves) > _MAX_STATES:
            self._forget_states()
        state, transitions = _START, self._moves
        for char in word:
            next_state = transitions[state].get(char)
            state = self._move(state, char) if next_state is None else next_state
            if state == _DEAD:
                return None
        return self._matches[state]

    def _forget_states(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._reached: list[bytes] = []
        self._moves: list[dict[str, int]] = []
        self._matches: list[tuple[int, str] | None] = []
        for frontier in ([], [(_ROOT, 0)]):
            self._state(frontier)

    def _move(self, state: int, char: str) -> int:
        frontier = []
        for node, edits in batched(array("i", self._reached[state]), 2):
            children = self._children[node]
            if char in children:
                frontier.append((children[char], edits))
            if edits < self._most_edits[node]:
                frontier += [
                    (target, edits + 1) for target in (node, *children.values())
                ]
        next_state = self._moves[state][char] = self._state(frontier)
        return next_state

    def _state(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state for ``frontier`` and the nodes reachable from it by skipping term characters."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._most_edits[node] + 1):
                min_edits[node] = edits
                if edits < self._most_edits[node]:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state_key = array("i", chain.from_iterable(sorted(min_edits.items()))).tobytes()
        if state_key not in self._numbers:
            candidates = [
                (edits, self._terms[node])
                for node, edits in min_edits.items()
                if node in self._terms
            ]
            self._numbers[state_key] = len(self._reached)
            self._reached.append(state_key)
            self._moves.append({})
            self._matches.append(
                min(
                    (
                        match
                        for match in candidates
                        if match[0] <= self._allowed_edits[match[1]]
                    ),
                    default=None,
                )
            )
        return self._numbers[state_key]
