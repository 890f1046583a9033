"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language sample, which the sample's
suffix automaton finds in one pass. Each phrase costs about ``log2`` of the sample size in bits, so the
phrase count times that cost estimates the text's cross-entropy regardless of sample size. The language
with the lowest cross-entropy is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    xxhash64,
)

from basketlens.functions.arrays import concat_ranges
from basketlens.llm.learning import labelled_sample
from basketlens.llm.suffix_automaton import (
    PADDING,
    Transitions,
    PhraseCounter,
    build_suffix_automaton,
)
from basketlens.llm.texts import (
    MEGABYTE,
    lengths_to_offsets,
    split_at_offsets,
    map_texts,
    parent_indices,
    broadcast_model,
    utf8_bytes,
)
from basketlens.operators.ordering import top_per_group
from basketlens.runtime import compute_num_parts
from basketlens.settings import Limits

UNDETERMINED = "und"

# Texts are parsed in parallel windows of this many bytes. Phrases can span window boundaries.
WINDOW = 512

_PASSAGE_CHARS = 512
_SPACE = 0x20
_EDGE_BYTES_PER_SAMPLE_BYTE = 40
_TABLE_BYTES = 128 * MEGABYTE

# Softmax temperature: the estimate is noisy by about one phrase, so it takes this many bits to make
# a language e times as likely.
_BITS_PER_NAT = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """A language's name, the size of its sample in bytes, and the sample's suffix automaton."""

    name: str
    n_bytes: int
    automaton: Transitions


def fit_languages(
    docs: DataFrame, sample_docs: int = 512, sample_bytes: int = 98_304
) -> list[LanguageModel]:
    """Fit a model per language in ``docs(doc_id, text, lang)`` on a bounded sample; return them sorted by name.

    Rows with a null id or language are ignored, and languages whose sample has no letters are skipped.

    Args:
        sample_docs: the maximum number of documents sampled per language.
        sample_bytes: the maximum bytes per language, taken from passages sampled by hash. The limit is
            lowered for all languages if their automata would exceed ``broadcast_bytes`` in total.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    n_languages = max(labels.select("label").distinct().count(), 1)
    max_sample_bytes = Limits.of(docs.sparkSession).broadcast_bytes // (
        n_languages * _EDGE_BYTES_PER_SAMPLE_BYTE
    )
    byte_budget = min(sample_bytes, max_sample_bytes)
    if byte_budget < 2:
        raise ValueError(f"no room for samples of {n_languages} languages")

    def build_model(passages: pa.Table) -> pa.Table:
        sample = utf8_bytes(
            normalize_texts(passages.sort_by("rank")["text"].combine_chunks())
        )[0][:byte_budget]
        edges = np.stack(build_suffix_automaton(sample.tobytes()))
        return pa.table(
            {
                "name": passages["label"][:1],
                "n_bytes": [len(sample)],
                "edges": [edges.tobytes()],
            }
        )

    passage_array = regexp_extract_all(
        make_valid_utf8("text"), lit(rf"(?s)\p{{L}}.{{0,{_PASSAGE_CHARS}}}"), 0
    )
    training_docs = labelled_sample(docs, labels, min(sample_docs, max_sample_bytes))
    passages = training_docs.select("label", explode(passage_array).alias("text"))
    n_passages = 4 * compute_num_parts(byte_budget, _PASSAGE_CHARS)
    sampled_passages = top_per_group(
        passages, ["label"], [xxhash64("text"), "text"], max(n_passages, sample_docs)
    )
    models = sampled_passages.groupBy("label").applyInArrow(
        build_model, "name string, n_bytes bigint, edges binary"
    )
    return [
        LanguageModel(
            name, n_bytes, Transitions(*np.frombuffer(edges, np.int32).reshape(3, -1))
        )
        for name, n_bytes, edges in sorted(models.collect())
    ]


def identify_language(
    docs: DataFrame,
    languages: Sequence[LanguageModel],
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict the language of each row of ``docs(text)``.

    The output starts with ``keep_cols``, which are passed through and may hold any values.

    Returns:
        lang_pred: the language with the lowest cross-entropy; ties go to the first in ``languages``. It is
            ``und`` for a text that is null or has no letters, and for all texts if ``languages`` is empty.
        score: that language's likelihood, normalized over all languages; 0 for ``und``.
        bits_per_byte: the estimated cross-entropy, which is high for unknown languages; null for ``und``.
    """
    worker = broadcast_model(
        docs.sparkSession, list(languages), _make_language_identifier
    )
    output_schema = "lang_pred string, score double, bits_per_byte double"
    return map_texts(docs, worker, output_schema, keep_cols, 4 * MEGABYTE)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and collapse each run of non-letter ASCII characters to one space."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | (data >= ord("a")) & (data <= ord("z"))
    keep_mask = np.append(is_letter, True)
    keep_mask[1:] |= is_letter
    keep_mask[offsets] = True
    normalized = np.where(is_letter, data, np.uint8(_SPACE))[keep_mask[:-1]]
    return split_at_offsets(
        normalized, offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    )


def _make_language_identifier(
    languages: Sequence[LanguageModel],
) -> Callable[[pa.Array], tuple]:
    """Build the batch predictor. It caches phrase counters up to a memory limit and rebuilds the rest on demand."""
    names = np.array([*(language.name for language in languages), UNDETERMINED], object)
    counter_cache: dict[str, PhraseCounter] = {}

    def get_counter(language: LanguageModel) -> PhraseCounter:
        counter = counter_cache.get(language.name) or PhraseCounter(language.automaton)
        if (
            sum(cached.n_bytes for cached in counter_cache.values()) + counter.n_bytes
            <= _TABLE_BYTES
        ):
            counter_cache[language.name] = counter
        return counter

    def predict_batch(texts: pa.Array) -> tuple:
        if not languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts), [None] * len(texts)
        data, offsets = utf8_bytes(normalize_texts(texts))
        lengths = np.diff(offsets)
        window_offsets = lengths_to_offsets(-(-lengths // WINDOW))
        padded = np.full(window_offsets[-1] * WINDOW, PADDING, np.uint8)
        padded[concat_ranges(window_offsets[:-1] * WINDOW, lengths)] = data
        windows = np.ascontiguousarray(padded.reshape(-1, WINDOW).T)
        text_indices = parent_indices(window_offsets)
        is_continuation = np.diff(text_indices, prepend=-1) == 0

        phrase_counts = [
            np.bincount(
                text_indices,
                get_counter(lang).count(windows, is_continuation),
                len(texts),
            )
            for lang in languages
        ]
        bits = np.stack(phrase_counts, axis=1) * [
            math.log2(lang.n_bytes + 256) for lang in languages
        ]
        min_bits = bits.min(axis=1)
        scores = 1 / np.exp((min_bits[:, None] - bits) / _BITS_PER_NAT).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        entropy = pa.array(min_bits / np.maximum(lengths, 1), mask=~has_letter)
        return (
            names[np.where(has_letter, bits.argmin(axis=1), -1)],
            scores * has_letter,
            entropy,
        )

    return predict_batch
