"""Fuzzy matching of words against a lexicon by edit distance.

Terms are stored in a trie. Intersecting it with Levenshtein automata gives a single DFA whose
states are the sets of trie nodes reachable from the input so far, each with its minimum number of
insertions, deletions and substitutions. States and transitions are built lazily and cached in a
transition table, so all words in a text advance by one character in a single vectorised lookup.
"""

from collections.abc import Sequence

import numpy as np

_DEAD, _START, _UNKNOWN = 0, 1, -1
# The transition table is a cache that is reset once it exceeds this many entries.
_MAX_CACHED = 4_000_000

_State = frozenset[tuple[int, int]]


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance, which is lower for short terms to limit false hits."""
    return 0 if len(term) < 4 else 1 if len(term) < 9 else 2


class FuzzyLexicon:
    """Matches each word to the nearest term within that term's maximum edit distance."""

    def __init__(self, terms: Sequence[str]):
        self._terms = list(terms)
        alphabet = sorted({ord(char) for term in terms for char in term})
        # Characters outside the alphabet map to symbol 0. The last slot is 0 for clipped lookups.
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._width = len(alphabet) + 1

        self._children: list[dict[int, int]] = [{}]
        self._most_edits_below = [0]
        self._term_at: dict[int, int] = {}
        for term_index, term in enumerate(terms):
            self._insert(term_index, term)
        self._forget_states()

    def match(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching term index and edit distance for each word ``codes[start:end]``.

        The index is -1 if no term matches. Ties go to the term listed first.
        """
        if self._cached > _MAX_CACHED:
            self._forget_states()
        final_states = np.full(len(starts), _DEAD)
        word_ids = np.arange(len(starts))
        pos = starts
        states = np.full(len(starts), _START)
        while len(word_ids):
            states = self._advance(states, self._symbols.take(codes[pos], mode="clip"))
            pos = pos + 1
            at_end = pos == ends
            final_states[word_ids[at_end]] = states[at_end]
            active = np.flatnonzero(~at_end & (states != _DEAD))
            word_ids = word_ids[active]
            pos = pos[active]
            ends = ends[active]
            states = states[active]
        edits, terms = np.array(self._accepted).T
        return terms[final_states], edits[final_states]

    def _insert(self, term_index: int, term: str) -> None:
        path = [0]
        for char in term:
            symbol = int(self._symbols[ord(char)])
            path.append(
                self._children[path[-1]].setdefault(symbol, len(self._children))
            )
            if path[-1] == len(self._children):
                self._children.append({})
                self._most_edits_below.append(0)
        for node in path:
            self._most_edits_below[node] = max(
                self._most_edits_below[node], allowed_edits(term)
            )
        self._term_at.setdefault(path[-1], term_index)

    def _forget_states(self) -> None:
        self._states: list[_State] = []
        self._numbers: dict[_State, int] = {}
        self._accepted: list[tuple[int, int]] = []
        self._transitions = np.full(2 * self._width, _UNKNOWN, np.int32)
        self._cached = 0
        start_state: dict[int, int] = {}
        self._reach(start_state, 0, 0)
        self._number_of({})
        self._number_of(start_state)

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        offsets = states * self._width + symbols
        for offset in set(
            offsets[self._transitions.take(offsets) == _UNKNOWN].tolist()
        ):
            next_state = self._number_of(self._step(*divmod(offset, self._width)))
            self._transitions[offset] = next_state
        return self._transitions.take(offsets)

    def _step(self, state: int, symbol: int) -> dict[int, int]:
        """Compute the next state by consuming a symbol as an insertion, match or substitution."""
        reachable: dict[int, int] = {}
        for node, edits in self._states[state]:
            self._reach(reachable, node, edits + 1)
            for expected, child in self._children[node].items():
                self._reach(reachable, child, edits + (expected != symbol))
        return reachable

    def _reach(self, reachable: dict[int, int], node: int, edits: int) -> None:
        """Add a node and the descendants reachable from it by deletions (its epsilon closure)."""
        if edits < reachable.get(node, self._most_edits_below[node] + 1):
            reachable[node] = edits
            for child in self._children[node].values():
                self._reach(reachable, child, edits + 1)

    def _number_of(self, reachable: dict[int, int]) -> int:
        state = frozenset(reachable.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            candidates = [
                (edits, self._term_at[node])
                for node, edits in state
                if node in self._term_at
            ]
            matches = [
                c for c in candidates if c[0] <= allowed_edits(self._terms[c[1]])
            ]
            self._accepted.append(min(matches, default=(0, -1)))
            # Each entry in a state uses about as much memory as 25 transitions.
            self._cached += self._width + 25 * len(state)
            if len(self._states) * self._width > len(self._transitions):
                padding = np.full_like(self._transitions, _UNKNOWN)
                self._transitions = np.concatenate((self._transitions, padding))
        return self._numbers[state]
