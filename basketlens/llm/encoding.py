"""Byte-level BPE tokenization with a per-worker cache that avoids re-encoding repeated words.

The tokenizer first splits text into pre-tokens, and a space followed by a non-whitespace character
always starts a new pre-token. Text split at those positions can therefore be encoded segment by segment.
This module refers to the segments as words.
"""

from __future__ import annotations

import itertools
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from basketlens.functions.arrays import concat_ranges
from basketlens.llm.texts import lengths_to_offsets, split_at_offsets, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Possible leading bytes of a UTF-8 whitespace character.
_BLANK_LEADS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_SPACE = 0x20
_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 64


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a tokenizer's JSON definition, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    settings = json.loads(tokenizer_json)
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(settings.get(step) for step in ("normalizer", "truncation", "padding"))
        or any(
            " " in t["content"] or t["lstrip"] or t["rstrip"]
            for t in settings["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


@dataclass(frozen=True)
class EncodedWords:
    """A batch of texts as encoded words.

    Attributes:
        byte_bounds: the byte offsets delimiting each word in the batch.
        text_bounds: the word offsets delimiting each text.
        token_bounds: the offsets delimiting each word's tokens in ``ids()``.
    """

    byte_bounds: np.ndarray
    text_bounds: np.ndarray
    token_bounds: np.ndarray
    _store: np.ndarray
    _places: np.ndarray

    def ids(self) -> np.ndarray:
        """Return the concatenated token ids of all texts."""
        return self._store[concat_ranges(self._places, np.diff(self.token_bounds))]


class Encoder:
    """Encodes batches of texts using a size-bounded cache of encoded words."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._opens_word = np.ones(256, bool)
        self._opens_word[_BLANK_LEADS] = False
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            content_bytes = added_token.content.encode()
            self._token_bytes[token_id] = len(content_bytes)
            self._opens_word[content_bytes[0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> EncodedWords:
        """Encode a batch, producing the same tokens as encoding each full text without adding special tokens."""
        data, offsets = utf8_bytes(texts)
        is_boundary = self._cuts(data, offsets)
        is_boundary[offsets] = True
        byte_bounds = np.flatnonzero(is_boundary)
        words = split_at_offsets(data, byte_bounds).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)
        word_indices = words.indices.to_numpy()
        token_starts = self._bounds[cache_indices]
        token_counts = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        text_bounds = np.searchsorted(byte_bounds, offsets)
        return EncodedWords(
            byte_bounds,
            text_bounds,
            lengths_to_offsets(token_counts[word_indices]),
            self._ids,
            token_starts[word_indices],
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces that start a pre-token regardless of the preceding text."""
        is_boundary = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(data[:-1] == _SPACE)
        is_boundary[space_indices] = self._opens_word[data[space_indices + 1]]
        is_boundary[offsets[1:] - 1] = False
        return is_boundary

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int64)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._known.nbytes > _CACHE_BYTES:
            self._forget()
        match_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        if (is_miss := cache_indices < 0).any():
            cache_indices[is_miss] = len(self._known) + np.arange(is_miss.sum())
            self._learn(words.filter(is_miss))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache words, concatenating several per tokenizer call and splitting the tokens by byte length."""
        data, offsets = utf8_bytes(words)
        is_chunk_start = ~self._cuts(data, offsets)[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = split_at_offsets(
            data, offsets[is_chunk_start], pa.string()
        ).to_pylist()
        encoded = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        token_ids = np.fromiter(itertools.chain.from_iterable(encoded), "<u4")
        token_ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), offsets[1:]
        )
        self._known = pa.concat_arrays([self._known, words])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + token_ends])
        self._ids = np.concatenate([self._ids, token_ids])
