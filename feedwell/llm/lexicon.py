"""Fuzzy matching of words against a lexicon.

The lexicon is stored as a trie. Its product with the Levenshtein automaton has (trie node, edit
count) states and is determinised lazily: each state set is computed and cached the first time a
word reaches it (Schulz and Mihov, IJDAR 2002). After that, matching costs one lookup per character
regardless of lexicon size, and most words are rejected within a few characters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

# A term ending in this wildcard is a stem and matches any word with that prefix.
STEM_WILDCARD = "*"

_MAX_CACHED_PAIRS = 1 << 20


def max_edit_distance(term: str) -> int:
    """Return the allowed edit distance: 0 for stems and short terms, to avoid false positives."""
    return 0 if term.endswith(STEM_WILDCARD) else (len(term) >= 5) + (len(term) >= 9)


class Match(NamedTuple):
    """The Levenshtein distance to a matched term, and the index of that term."""

    edits: int
    term: int


@dataclass(eq=False, slots=True)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: int | None = None
    # Maximum edit distance allowed by any term in this subtree.
    allowance: int = 0
    takes_any_letter: bool = False


@dataclass(eq=False, slots=True)
class _AutomatonState:
    pairs: frozenset[tuple[_TrieNode, int]]
    match: Match | None
    following: dict[str, _AutomatonState] = field(default_factory=dict)


class Lexicon:
    """A list of terms indexed for closest-match lookup by edit distance."""

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        self._root = _TrieNode()
        for term_index, term in enumerate(self.terms):
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].term, path[-1].takes_any_letter = term_index, term.endswith(
                STEM_WILDCARD
            )
            for node in path:
                node.allowance = max(node.allowance, max_edit_distance(term))
        self._forget()

    def __reduce__(self):
        return Lexicon, (self.terms,)

    def _forget(self) -> None:
        self._states, self._remembered = {}, 0
        self._start = self._state([(self._root, 0)])

    def _state(self, pending: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Return the state for the epsilon closure of ``pending`` (skipping term characters)."""
        min_edits: dict[_TrieNode, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, node.allowance + 1):
                min_edits[node] = edits
                if (
                    wildcard := node.children.get(STEM_WILDCARD)
                ) and wildcard.takes_any_letter:
                    pending.append((wildcard, edits))
                if edits < node.allowance:
                    pending += [(child, edits + 1) for child in node.children.values()]
        pairs = frozenset(min_edits.items())
        if pairs not in self._states:
            candidates = [
                Match(edits, node.term)
                for node, edits in pairs
                if node.term is not None
            ]
            matches = [
                m
                for m in candidates
                if m.edits <= max_edit_distance(self.terms[m.term])
            ]
            self._states[pairs] = _AutomatonState(pairs, min(matches, default=None))
            self._remembered += len(pairs)
        return self._states[pairs]

    def _advance(self, state: _AutomatonState, char: str) -> _AutomatonState:
        pending = []
        for node, edits in state.pairs:
            if node.takes_any_letter:
                pending.append((node, edits))
            if char in node.children:
                pending.append((node.children[char], edits))
            if edits < node.allowance:
                pending += [
                    (target, edits + 1) for target in (node, *node.children.values())
                ]
        self._remembered += 1
        state.following[char] = self._state(pending)
        return state.following[char]

    def nearest(self, word: str) -> Match | None:
        """Return the closest term within its edit limit, or None. Ties go to the first term."""
        if self._remembered > _MAX_CACHED_PAIRS:
            self._forget()
        state = self._start
        for char in word:
            state = state.following.get(char) or self._advance(state, char)
            if not state.pairs:
                return None
        return state.match
