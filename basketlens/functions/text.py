"""Column expressions for tokenizing descriptions and building n-grams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    zip_with,
)

# A token is a run of two or more letters, digits or underscores, in any script.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokenize(text: Column, lowercase: bool = True) -> Column:
    """Split text into an ordered array of tokens. Null text produces an empty array."""
    text = coalesce(text, lit(""))
    return regexp_extract_all(lower(text) if lowercase else text, lit(TOKEN_PATTERN), 0)


def ngrams(tokens: Column, min_n: int = 1, max_n: int = 2) -> Column:
    """Return all n-grams of ``min_n`` to ``max_n`` tokens, shortest first."""

    def build_ngrams(n: int) -> Column:
        ngram_count = greatest(size(tokens) - (n - 1), lit(0))
        terms = F.slice(tokens, 1, ngram_count)
        for start in range(2, n + 1):
            next_tokens = F.slice(tokens, start, ngram_count)
            terms = zip_with(
                terms, next_tokens, lambda prefix, token: concat_ws(" ", prefix, token)
            )
        return terms

    return concat(*(build_ngrams(n) for n in range(min_n, max_n + 1)))
