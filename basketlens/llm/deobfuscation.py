"""A noisy-channel decoder that restores words obfuscated by leetspeak, spacing or repetition.

Each character run in a suspect word has several candidate decodings, each with a channel cost measuring
how unlikely that obfuscation is. The candidates form a lattice, and the Viterbi algorithm finds the path
that minimizes the sum of channel costs and character-model costs. The unchanged word is always one of
the paths. Words with no alternative decoding are skipped.
"""

from __future__ import annotations

import itertools
import re
import string
from collections import Counter
from collections.abc import Sequence

import numpy as np

from basketlens.functions.arrays import concat_ranges
from basketlens.llm.character_model import (
    N_CONTEXTS,
    NGRAM_ORDER,
    UNICODE_PLANE_SIZE,
    N_SYMBOLS,
    Alphabet,
    CharacterStream,
    ngram_indices,
)

# Maps each substitute character to the letters it may represent.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
    "£": "l",
    "*": "aeiou",
}

# Separators that may be inserted between the letters of a word.
SEPARATOR_CHARS = " .-_*/~"

# Channel costs, in nats.
_SUBSTITUTION_COST = 1.5
_SPACING_COST = 0.5
_REPETITION_COST = 5.0
_LITERAL_COST = 4.0

# Most gaps between longer chunks are word boundaries, so removing one must save this many nats to suggest obfuscation.
_SPLIT_COST = 5.0
_SHORT_CHUNK = 2

# Numbers, currency amounts and arithmetic also consist of substitute characters, but are not obfuscated.
_NUMBER_PATTERN = re.compile(
    r"""["'(\[]*[-+$€£]?\d+(?:[-+*/=.,:][$€£]?\d+)*[$€£+%*]?["'!?.,;:)\]]*"""
)

_MAX_CACHE_ENTRIES = 200_000
_MAX_CACHED_LENGTH = 64


def _build_membership_table(characters: str) -> np.ndarray:
    table = np.zeros(UNICODE_PLANE_SIZE, bool)
    table[list(map(ord, characters))] = True
    return table


def _candidate_decodings(character: str, run_length: int) -> list[tuple[str, float]]:
    """Return ``(decoding, channel cost)`` candidates for a character run, starting with the unchanged run."""
    literal_cost = (
        _LITERAL_COST * run_length if character in CHAR_SUBSTITUTIONS else 0.0
    )
    candidates = [(character * run_length, literal_cost)]
    if character.isalpha():
        candidates += [
            (character * n, _REPETITION_COST) for n in (1, 2) if n < run_length
        ]
    for letter in CHAR_SUBSTITUTIONS.get(character, ""):
        candidates += [
            (letter * n, _SUBSTITUTION_COST * n + _REPETITION_COST * (n < run_length))
            for n in (1, 2)
            if n <= run_length
        ]
    if character in SEPARATOR_CHARS:
        candidates.append(("", _SPACING_COST))
    return candidates


class Deobfuscator:
    """Deobfuscates batches of texts using the costs from ``fit_character_model``."""

    def __init__(self, costs: np.ndarray):
        self.alphabet = Alphabet()
        self._costs = costs
        self._stand_in = _build_membership_table("".join(CHAR_SUBSTITUTIONS))
        self._spacer = _build_membership_table(SEPARATOR_CHARS)
        self._blank = _build_membership_table(string.whitespace)
        self._digit = _build_membership_table(string.digits)
        self._meant = self.alphabet.symbol.copy()
        self._meant[list(map(ord, CHAR_SUBSTITUTIONS))] = self._meant[
            [ord(letters[0]) for letters in CHAR_SUBSTITUTIONS.values()]
        ]
        self._decoded: dict[str, str] = {}
        self._arcs: dict[tuple[str, int], list[tuple[str, list[int], float]]] = {}

    def restore(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return the deobfuscated texts and the number of words changed in each."""
        stream = self.alphabet.read(texts)
        starts, ends = self._suspect_words(stream)
        text_indices = np.searchsorted(stream.starts, starts, side="right") - 1
        restored = list(texts)
        n_changed = np.zeros(len(texts), np.int32)
        spans = zip(
            text_indices.tolist(),
            *(
                (offsets - stream.starts[text_indices]).tolist()
                for offsets in (starts, ends)
            ),
        )
        for text_idx, text_spans in itertools.groupby(spans, lambda span: span[0]):
            text, parts, cursor = texts[text_idx], [], 0
            for _, start, end in text_spans:
                if (decoded := self._remembered(text[start:end])) != text[start:end]:
                    parts += [text[cursor:start], decoded]
                    cursor = end
                    n_changed[text_idx] += (
                        Counter(decoded.split()) - Counter(text[start:end].split())
                    ).total() or 1
            restored[text_idx] = "".join([*parts, text[cursor:]])
        return restored, n_changed

    def decode(self, word: str) -> str:
        """Return the lowest-cost decoding of ``word`` by Viterbi search, using n-gram contexts as states."""
        costs = memoryview(self._costs)
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for character, run in itertools.groupby(word):
            next_paths: dict[int, tuple[float, tuple]] = {}
            for candidate, symbols, channel_cost in self._arcs_of(
                character, len(list(run))
            ):
                for context, (cost, backpointer) in paths.items():
                    cost += channel_cost
                    for symbol in symbols:
                        ngram = context * N_SYMBOLS + symbol
                        cost = cost + costs[ngram]
                        context = ngram % N_CONTEXTS if symbol else 0
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = cost, (candidate, backpointer)
            paths = next_paths
        backpointer = paths[
            min(paths, key=lambda state: paths[state][0] + costs[state * N_SYMBOLS])
        ][1]
        parts = []
        while backpointer:
            candidate, backpointer = backpointer
            parts.append(candidate)
        return "".join(reversed(parts))

    def _remembered(self, word: str) -> str:
        if len(self._decoded) + len(self._arcs) > _MAX_CACHE_ENTRIES:
            self._decoded, self._arcs = {}, {}
        if len(word) > _MAX_CACHED_LENGTH:
            return self.decode(word)
        if word not in self._decoded:
            self._decoded[word] = self.decode(word)
        return self._decoded[word]

    def _arcs_of(
        self, character: str, run_length: int
    ) -> list[tuple[str, list[int], float]]:
        if (character, run_length) not in self._arcs:
            self._arcs[character, run_length] = [
                (
                    candidate,
                    [
                        int(self.alphabet.symbol[min(ord(c), UNICODE_PLANE_SIZE - 1)])
                        for c in candidate
                    ],
                    cost,
                )
                for candidate, cost in _candidate_decodings(character, run_length)
            ]
        return self._arcs[character, run_length]

    def _suspect_words(self, stream: CharacterStream) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of possibly obfuscated words; spaced-out letters and chunks count as one word."""

        def lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
            return np.roll(values, offset)

        def lead(values: np.ndarray, offset: int = 1) -> np.ndarray:
            return np.roll(values, -offset)

        code_points = stream.points
        is_letter = stream.letters > 0
        is_substitute, is_separator, is_whitespace = (
            table.take(code_points)
            for table in (self._stand_in, self._spacer, self._blank)
        )
        # An exclamation mark or three identical symbols after a word count as punctuation, not substitution.
        is_punctuation = (code_points == ord("!")) | (
            code_points == lead(code_points)
        ) & (code_points == lead(code_points, 2))
        is_suspect = is_substitute & (
            lead(is_letter) | lag(is_letter) & ~is_punctuation
        )

        is_word_char = is_letter | is_substitute & (code_points != ord("|"))
        is_isolated = is_word_char & ~lead(is_word_char) & ~lag(is_word_char)
        is_gap = is_separator & lead(is_isolated) & lag(is_isolated)
        is_spaced = (
            is_gap
            & (lead(is_gap, 2) | lag(is_gap, 2))
            & (lead(is_letter) | lag(is_letter))
        )
        is_suspect |= is_spaced | is_separator & ~is_whitespace & lead(is_letter) & lag(
            is_letter
        )

        is_repeated = is_letter & (stream.letters == lag(stream.letters))
        is_suspect |= is_repeated & lag(is_repeated)
        is_suspect[self._unlikely(np.flatnonzero(is_repeated), code_points)] = True

        is_intraword_gap = is_gap & (is_spaced | lead(is_spaced, 2) | lag(is_spaced, 2))
        is_letter_like = is_letter | is_substitute & ~is_punctuation & (
            is_suspect | lead(is_suspect) | lag(is_suspect)
        )
        gap_indices = self._inner_gaps(
            code_points, is_separator, is_word_char & ~is_separator, is_letter_like
        )
        is_intraword_gap[gap_indices] = is_suspect[gap_indices] = True
        boundaries = np.flatnonzero(is_whitespace & ~is_intraword_gap)

        def find_word_indices(mask: np.ndarray) -> np.ndarray:
            return np.unique(np.searchsorted(boundaries, np.flatnonzero(mask)))

        is_digit = self._digit.take(code_points)
        is_mixed_pair = (
            is_substitute
            & lead(is_substitute & ~is_punctuation)
            & (code_points != lead(code_points))
        )
        mixed_word_indices = find_word_indices(
            is_mixed_pair & ~(is_digit & lead(is_digit))
        )
        is_non_numeric = [
            not _NUMBER_PATTERN.fullmatch(
                stream.text, boundaries[i - 1] + 1, boundaries[i]
            )
            for i in mixed_word_indices
        ]
        word_indices = np.union1d(
            find_word_indices(is_suspect), mixed_word_indices[is_non_numeric]
        )
        return boundaries[word_indices - 1] + 1, boundaries[word_indices]

    def _inner_gaps(
        self,
        code_points: np.ndarray,
        is_separator: np.ndarray,
        is_word_char: np.ndarray,
        is_letter_like: np.ndarray,
    ) -> np.ndarray:
        """Return indices of possible intraword separators: between single characters or chunks more likely when joined."""
        edges = np.flatnonzero(is_separator[1:] != is_separator[:-1])
        left, right = edges[::2], edges[1::2] + 1
        between_single_chars = (
            is_word_char[left]
            & ~is_word_char[left - 1]
            & is_word_char[right]
            & ~is_word_char[right + 1]
        )
        continues_chain = (
            between_single_chars
            & np.roll(between_single_chars, 1)
            & (left == np.roll(right, 1))
        )
        chain_ids = np.cumsum(~continues_chain)
        has_letter = between_single_chars & (
            is_letter_like[left] | is_letter_like[right]
        )
        is_intraword = (continues_chain | np.roll(continues_chain, -1)) & np.isin(
            chain_ids, chain_ids[has_letter]
        )

        between_letters = is_letter_like[left] & is_letter_like[right]
        splits_word = self._splits_a_word(
            self._meant.take(code_points) * is_letter_like,
            is_separator,
            left[between_letters],
            right[between_letters],
        )
        # A split word may extend through the short chunks on either side.
        chain_ids = np.cumsum(
            ~(
                between_letters
                & np.roll(between_letters, 1)
                & (left - np.roll(right, 1) < _SHORT_CHUNK)
            )
        )
        is_intraword |= np.isin(chain_ids, chain_ids[between_letters][splits_word])
        return concat_ranges(left[is_intraword] + 1, (right - left - 1)[is_intraword])

    def _splits_a_word(
        self,
        symbols: np.ndarray,
        is_separator: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Flag gaps whose removal, alone or with adjacent gaps, lowers the model cost by more than ``_SPLIT_COST``."""
        left_offsets = np.arange(2 - NGRAM_ORDER, 1)
        right_offsets = np.arange(NGRAM_ORDER - 1)
        symbols, non_separator_indices = symbols * ~is_separator, np.flatnonzero(
            ~is_separator
        )

        def get_ngram_costs(*positions: np.ndarray) -> np.ndarray:
            return self._costs.take(ngram_indices(symbols.take(np.hstack(positions))))

        def get_context_windows(
            edge: np.ndarray, offsets: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return (
                edge[:, None] + offsets,
                non_separator_indices[
                    np.searchsorted(non_separator_indices, edge)[:, None] + offsets
                ],
            )

        original_costs = get_ngram_costs(
            left[:, None] + left_offsets,
            left[:, None] + 1,
            right[:, None] + right_offsets,
        )
        candidate_gaps = np.flatnonzero(original_costs.max(axis=1) > _SPLIT_COST)
        original_costs = original_costs[candidate_gaps]
        splits_word = np.zeros(len(left), bool)
        for windows in itertools.product(
            get_context_windows(left[candidate_gaps], left_offsets),
            get_context_windows(right[candidate_gaps], right_offsets),
        ):
            # Removing any gap saves the cost of starting a word, so also compare the maximum per-symbol costs.
            joined_costs = get_ngram_costs(*windows)
            cost_reduction = np.minimum(
                original_costs.sum(axis=1) - joined_costs.sum(axis=1),
                original_costs.max(axis=1) - joined_costs.max(axis=1),
            )
            splits_word[candidate_gaps[cost_reduction > _SPLIT_COST]] = True
        return splits_word

    def _unlikely(
        self, repeat_indices: np.ndarray, code_points: np.ndarray
    ) -> np.ndarray:
        """Return indices of repeated letters whose removal lowers the model cost by more than ``_REPETITION_COST``."""
        windows = self.alphabet.symbol.take(
            code_points[
                repeat_indices[:, None] + np.arange(1 - NGRAM_ORDER, NGRAM_ORDER)
            ]
        )
        deduped_windows = np.delete(windows, NGRAM_ORDER - 1, axis=1)
        original_costs, deduped_costs = (
            self._costs.take(ngram_indices(symbols)).sum(axis=1)
            for symbols in (windows, deduped_windows)
        )
        return repeat_indices[original_costs - deduped_costs > _REPETITION_COST]
