"""Build the suffix automaton of a sample text, and greedily parse other texts into substrings of the sample."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Pads the last window of a text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_UNSEEN, _PADDED = 0, 1

# Number of trailing bytes used to predict the state at the end of a window.
_WARMUP_LENGTH = 64


class Transitions(NamedTuple):
    """The transitions of an automaton with start state 0. There are at most three per byte of the sample."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray


def build_suffix_automaton(sample: bytes) -> Transitions:
    """Build the minimal automaton that matches exactly the substrings of ``sample``, in linear time."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last_state = 0
    for symbol in sample:
        state, new_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[last_state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol], state = new_state, suffix_links[state]
        if state >= 0:
            suffix_links[new_state] = next_state = transitions[state][symbol]
            if max_lengths[next_state] > max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[next_state]))
                suffix_links.append(suffix_links[next_state])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[new_state] = suffix_links[next_state] = clone
                while state >= 0 and transitions[state][symbol] == next_state:
                    transitions[state][symbol], state = clone, suffix_links[state]
        last_state = new_state
    edges = [
        (state, symbol, target)
        for state, outgoing in enumerate(transitions)
        for symbol, target in outgoing.items()
    ]
    return Transitions(*np.array(edges, np.int32).reshape(-1, 3).T)


class PhraseCounter:
    """A dense transition table in which a mismatch begins the next phrase from the start state.

    The first rows are copies of the states reached after one symbol. They are only entered at the start
    of a phrase, so the number of visits to those rows equals the number of phrases.
    """

    def __init__(self, edges: Transitions):
        alphabet = np.unique(edges.symbols)
        self._width = width = len(alphabet) + 2
        self._codes = np.full(256, _UNSEEN, np.uint8)
        self._codes[alphabet], self._codes[PADDING] = np.arange(2, width), _PADDED
        self._resting = width
        start_state = self._resting + 1
        table = np.tile(
            np.arange(width, dtype=np.int32), (start_state + edges.targets.max() + 1, 1)
        )
        table[:, _PADDED] = self._resting
        table[start_state + edges.sources, self._codes[edges.symbols]] = (
            start_state + edges.targets
        )
        table[2:width] = table[table[start_state, 2:]]
        table *= width
        self._table = table.ravel()

    @property
    def n_bytes(self) -> int:
        """The size of the transition table in bytes."""
        return self._table.nbytes

    def count(self, windows: np.ndarray, is_continuation: np.ndarray) -> np.ndarray:
        """Count the phrases starting in each byte column; ``is_continuation`` marks those extending the previous column.

        A phrase is the longest substring found in the sample, or a single byte that is not in the sample.
        All columns are parsed in lockstep, each from the predicted exit state of the previous column. Greedy
        parses synchronize quickly, so mispredictions are rare; the affected columns are reparsed sequentially.
        """
        codes = self._codes[windows]
        idle_states = np.full(
            len(is_continuation), self._resting * self._width, np.int32
        )
        predicted_states, _ = self._advance_all(idle_states, codes[-_WARMUP_LENGTH:])
        entry_states = np.where(
            is_continuation, np.roll(predicted_states, 1), idle_states
        )
        exit_states, n_phrases = self._advance_all(entry_states, codes)
        for column in np.flatnonzero(
            is_continuation & (entry_states != np.roll(exit_states, 1))
        ).tolist():
            while (
                column < len(is_continuation)
                and is_continuation[column]
                and entry_states[column] != exit_states[column - 1]
            ):
                entry_states[column] = exit_states[column - 1]
                exit_states[column], n_phrases[column] = self._advance_one(
                    int(entry_states[column]), codes[:, column]
                )
                column += 1
        return n_phrases

    def _advance_all(
        self, states: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_phrases = np.zeros(len(states), np.int32)
        for row in codes:
            states = self._table.take(states + row)
            n_phrases += states < self._width * self._width
        return states, n_phrases

    def _advance_one(self, state: int, codes: np.ndarray) -> tuple[int, int]:
        table, n_phrases = memoryview(self._table), 0
        for code in codes.tolist():
            state = table[state + code]
            n_phrases += state < self._width * self._width
        return state, n_phrases
