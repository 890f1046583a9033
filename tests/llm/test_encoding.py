"""Test that word-by-word encoding produces the same token ids as encoding the full text."""

from __future__ import annotations

import itertools
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.llm import encoding
from basketlens.llm.texts import text_batches
from tests.llm.corpora import EDGE_CASE_TEXTS

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x85",
    "\x1c",
    *"aé's7.<",
    "ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return encoding.Encoder(encoding.read_tokenizer())


def encode_per_text(encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    ids = encoded.ids().tolist()
    return [
        ids[start:end]
        for start, end in itertools.pairwise(encoded.token_bounds[encoded.text_bounds])
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5)
)
def test_matches_tokenizer_on_whitespace_and_special_tokens(encoder, plain_ids, texts):
    assert encode_per_text(encoder, texts) == [plain_ids(text) for text in texts]


def test_cache_eviction_preserves_token_ids(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(encoding, "_CACHE_BYTES", 10)
    for _ in range(2):
        assert encode_per_text(encoder, EDGE_CASE_TEXTS[1:]) == [
            plain_ids(text) for text in EDGE_CASE_TEXTS[1:]
        ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        encoding.read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_splits_batches_by_byte_size_without_dropping_rows():
    texts = ["a" * 4, None, "b" * 4, "c" * 50, "", "d"]
    batches = [
        batch.to_pylist()
        for _, batch in text_batches([pa.record_batch({"text": texts})], max_bytes=6)
    ]
    assert batches == [["aaaa", "", "bbbb"], ["c" * 50], ["", "d"]]
