"""Fuzzy matching of words against a lexicon within a bounded edit distance."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from cityvane.llm.words import Words

NO_TERM = -1

# Wildcard that matches one or more characters at the end of a term.
ANY_ENDING = "*"

_DEAD, _START, _UNKNOWN = 0, 1, -1

# Maximum number of transitions cached between batches.
_CACHED_TRANSITIONS = 1 << 23


class LexiconAutomaton:
    """A Levenshtein automaton intersected with the trie of ``terms``, with per-term limits in ``max_edits``.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit count. States and
    transitions are built lazily and cached in a transition table, which advances all words in a batch together.
    """

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]) -> None:
        alphabet = sorted(
            {ord(character) for term in (*terms, ANY_ENDING) for character in term}
        )
        # Symbol 0 represents any character outside the lexicon's alphabet.
        self._symbols = np.zeros(max(alphabet) + 2, np.int32)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._width, self._any = len(alphabet) + 1, int(self._symbols[ord(ANY_ENDING)])
        self._children: list[dict[int, int]] = [{}]
        self._most_edits = [max(max_edits, default=0)]
        self._endings: dict[int, tuple[int, int]] = {}
        for term_id, (term, edit_limit) in enumerate(zip(terms, max_edits)):
            node = 0
            for symbol in self._symbols[list(map(ord, term))].tolist():
                node = self._children[node].setdefault(symbol, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._most_edits.append(0)
                self._most_edits[node] = max(self._most_edits[node], edit_limit)
            if term.endswith(ANY_ENDING):
                self._children[node][self._any] = node
            self._endings.setdefault(node, (term_id, edit_limit))
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._table = np.full((2, self._width), _UNKNOWN, np.int32)
        self._outcomes = np.zeros((2, 2), np.int32)
        self._state([])
        self._state([(0, 0)])

    def _state(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state id for these ``(node, edits)`` pairs and their closure under character deletions."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._most_edits[node] + 1):
                min_edits[node] = edits
                if edits < self._most_edits[node]:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            if state_id == len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
                self._outcomes = np.vstack([self._outcomes, self._outcomes])
            terminals = [
                (edits, *self._endings[node])
                for node, edits in state
                if node in self._endings
            ]
            accepted = [
                (edits, term_id)
                for edits, term_id, edit_limit in terminals
                if edits <= edit_limit
            ]
            self._outcomes[state_id] = min(accepted, default=(0, NO_TERM))
        return self._numbers[state]

    def _follow(self, state: int, symbol: int) -> int:
        frontier = []
        for node, edits in self._states[state]:
            children = self._children[node]
            frontier += [
                (children[label], edits)
                for label in (symbol, self._any)
                if label in children
            ]
            if edits < self._most_edits[node]:
                frontier += [
                    (next_node, edits + 1) for next_node in (node, *children.values())
                ]
        return self._state(frontier)

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        table_indices = states * self._width + symbols
        next_states = self._table.take(table_indices)
        cache_misses = np.flatnonzero(next_states == _UNKNOWN)
        for table_index in np.unique(table_indices[cache_misses]).tolist():
            state, symbol = divmod(table_index, self._width)
            next_state = self._follow(state, symbol)
            self._table[state, symbol] = next_state
        next_states[cache_misses] = self._table.take(table_indices[cache_misses])
        return next_states

    def match(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (or `NO_TERM`) and edit distance. Ties resolve to the first term."""
        if self._table.size > _CACHED_TRANSITIONS:
            self._forget()
        code_points = np.frombuffer(
            words.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        symbols = self._symbols.take(code_points, mode="clip")
        continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
        positions, ends = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (words.starts, words.ends)
        )
        final_states = np.full(len(words), _START, np.int32)
        active = np.arange(len(words))
        states = final_states
        while len(active):
            final_states[active] = states = self._step(states, symbols[positions])
            pending = np.flatnonzero((states != _DEAD) & (positions + 1 < ends))
            active = active[pending]
            states = states[pending]
            positions = positions[pending] + 1
            ends = ends[pending]
        return self._outcomes[final_states, 1], self._outcomes[final_states, 0]
