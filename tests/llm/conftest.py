"""Shared fixtures for the text operator tests."""

from __future__ import annotations

import random
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from basketlens.llm.encoding import read_tokenizer


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets token ids by calling the tokenizer directly on the full text."""
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
