"""A character 4-gram model of word spelling, fitted on the full corpus."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.texts import (
    lengths_to_offsets,
    map_batches,
    text_batches,
    valid_text,
)

# Symbol 0 is any non-letter, 1 to 26 are a to z, and all other letters are hashed into the remaining symbols.
N_SYMBOLS = 40
NGRAM_ORDER = 4
N_CONTEXTS = N_SYMBOLS ** (NGRAM_ORDER - 1)

UNICODE_PLANE_SIZE = 0x10000

_TEXT_PADDING = "\n" * NGRAM_ORDER
_PRIOR_STRENGTH = 20.0


class CharacterStream(NamedTuple):
    """A concatenated batch of texts, each padded with newlines so that no n-gram spans two texts.

    Attributes:
        text: the concatenated texts.
        starts: the start offset of each input text in ``text``.
        points: the code points of ``text``, clamped to the Basic Multilingual Plane.
        letters: the lowercased code points, with 0 for non-letters.
    """

    text: str
    starts: np.ndarray
    points: np.ndarray
    letters: np.ndarray


class Alphabet:
    """Lookup tables from code points to lower-case letters and to the model's symbols."""

    def __init__(self) -> None:
        characters = map(chr, range(UNICODE_PLANE_SIZE))
        self.letter = np.array(
            [ord(c.lower()[0]) if c.isalpha() else 0 for c in characters], np.uint16
        )
        ascii_symbols = np.where(self.letter > 0, self.letter - (ord("a") - 1), 0)
        self.symbol = np.where(
            self.letter > ord("z"), 27 + self.letter % (N_SYMBOLS - 27), ascii_symbols
        ).astype(np.int32)

    def read(self, texts: Sequence[str]) -> CharacterStream:
        """Concatenate the texts into a padded character stream."""
        joined_text = _TEXT_PADDING.join(["", *texts, ""])
        starts = lengths_to_offsets([len(text) + len(_TEXT_PADDING) for text in texts])[
            :-1
        ] + len(_TEXT_PADDING)
        code_points = np.minimum(
            np.frombuffer(joined_text.encode("utf-32-le"), np.uint32),
            UNICODE_PLANE_SIZE - 1,
        ).astype(np.uint16)
        return CharacterStream(
            joined_text, starts, code_points, self.letter.take(code_points)
        )


def ngram_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the flat model index of each window of ``NGRAM_ORDER`` symbols along the last axis."""
    ngram_count = symbols.shape[-1] - NGRAM_ORDER + 1
    indices = symbols[..., :ngram_count].copy()
    for offset in range(1, NGRAM_ORDER):
        indices *= N_SYMBOLS
        indices += symbols[..., offset : offset + ngram_count]
    return indices


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit on ``docs(text)`` and return costs, ``-ln P(symbol | context)`` in nats, indexed by ``ngram_indices``.

    Each task accumulates partial counts in a fixed-size table, and Spark sums them. Each order is smoothed
    towards the next lower order, and contexts do not cross word boundaries.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = None
        counts = np.zeros(N_CONTEXTS * N_SYMBOLS, np.int64)
        for _, texts in text_batches(batches):
            alphabet = alphabet or Alphabet()
            np.add.at(
                counts,
                ngram_indices(
                    alphabet.symbol.take(alphabet.read(texts.to_pylist()).points)
                ),
                1,
            )
        observed_ngrams = np.flatnonzero(counts)
        yield pa.record_batch({"ngram": observed_ngrams, "n": counts[observed_ngrams]})

    partial_counts = map_batches(
        docs.select(valid_text()), count_ngrams, "ngram bigint, n bigint"
    )
    totals = partial_counts.groupBy("ngram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((N_SYMBOLS,) * NGRAM_ORDER)
    counts.flat[totals["ngram"].to_numpy()] = totals["n"].to_numpy()
    counts[..., 0, 0] = 0

    probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = counts.sum(axis=tuple(range(NGRAM_ORDER - order)))
        lower_order_probs = probs
        probs = (order_counts + _PRIOR_STRENGTH * lower_order_probs) / (
            order_counts.sum(axis=-1, keepdims=True) + _PRIOR_STRENGTH
        )
        for axis in range(1, order - 1):
            np.moveaxis(probs, axis, 0)[0] = lower_order_probs.take(0, axis - 1)
    # Consecutive word separators cost the same as a single one.
    probs[..., 0, 0] = 1
    return -np.log(probs).astype(np.float32).ravel()
