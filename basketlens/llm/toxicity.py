"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first deobfuscated by the noisy-channel decoder, whose character model is fitted on the whole
corpus. A sparse logistic model then scores the restored text on the character n-grams of its words, so it
generalizes to inflected forms of known words. A text scores at least as high as its most toxic passage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    ln,
    try_divide,
)

from basketlens.llm.character_model import CharacterStream, fit_character_model
from basketlens.llm.deobfuscation import Deobfuscator
from basketlens.llm.learning import fit_logistic, labelled_sample
from basketlens.llm.scratch import materialize_narrow_stage
from basketlens.llm.texts import (
    MEGABYTE,
    lengths_to_offsets,
    map_texts,
    broadcast_model,
)
from basketlens.runtime import materialize

_NGRAM_LENGTHS = range(3, 7)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 18

# Cap on an n-gram's count per text. It is above 1 because repeated use is stronger evidence than a single use.
_MAX_TERM_FREQUENCY = 3

# An n-gram is selected as a feature only if it is this many times as frequent in toxic as in non-toxic texts.
_MIN_LIFT = 6

# Length normalization scales features up in texts shorter than this and down in longer ones, within these bounds.
_REFERENCE_CHARS = 2500
_LENGTH_NORM_BOUNDS = (0.5, 2.5)

# Overlapping passages of this length are also scored separately, so a long text cannot dilute a toxic passage.
_PASSAGE_CHARS = 1500


class NgramOccurrences(NamedTuple):
    """The text index, position within that text, and hash of each n-gram occurrence in a batch."""

    texts: np.ndarray
    places: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, and the logistic regression ``weights`` for the sorted n-gram hashes in ``grams``."""

    character_costs: np.ndarray
    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_label: int = 3000,
    max_features: int = 3000,
    penalty: float = 0.02,
) -> ToxicityModel:
    """Fit the character model on all of ``docs(doc_id, text)`` and the classifier on ``labels(doc_id, toxic)``.

    Labels other than 0 and 1, and those without a matching document, are ignored. Unless both classes are
    present, every text gets the same score: 1 if all labels are 1, and otherwise 0.

    Args:
        max_docs_per_label: the maximum number of training documents sampled per label. The sample is
            reweighted to the true class proportions, so scores are probabilities.
        max_features: the maximum number of n-gram features; those most associated with toxic texts are selected.
        penalty: the elastic-net penalty on the classifier weights, in nats over the whole sample.
    """
    costs = fit_character_model(docs)
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).filter("label in (0, 1)")
    valid_labels = materialize_narrow_stage(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    n_labelled = dict(valid_labels.groupBy("label").count().collect())
    if len(n_labelled) < 2:
        return ToxicityModel(
            costs,
            np.zeros(0, np.int64),
            np.zeros(0),
            math.inf if 1 in n_labelled else -math.inf,
        )

    sample = materialize(
        labelled_sample(docs, valid_labels, max_docs_per_label), "sample"
    )
    ngrams = _select_toxic_ngrams(_with_ngrams(sample, costs), max_features)
    if not len(ngrams):
        return ToxicityModel(
            costs, ngrams, np.zeros(0), math.log(n_labelled[1] / n_labelled[0])
        )

    n_sampled = dict(sample.groupBy("label").count().collect())
    class_weight = lit([n_labelled[label] / n_sampled[label] for label in (0, 1)])[
        col("label")
    ]
    vocabulary = list(map(str, ngrams))
    terms = col("grams").cast("array<string>")
    examples = _with_ngrams(sample, costs, ngrams).select(
        terms.alias("terms"), "scale", "label", class_weight.alias("weight")
    )
    weights, intercepts = fit_logistic(
        examples, vocabulary, penalty / sum(n_sampled.values()), l1_share=0.5
    )
    is_nonzero = weights[:, 0] != 0
    return ToxicityModel(
        costs, ngrams[is_nonzero], weights[is_nonzero, 0], float(intercepts[0])
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each row of ``docs(text)``. The ``keep`` columns, of any type, are passed through before the results.

    Returns:
        score: the probability that the text is toxic. A null or empty text scores as one with no matching n-grams.
        toxic: whether the score is at least ``threshold``.
        n_restored: the number of words that the decoder changed.
        restored_text: the text that was scored; null if no word changed.
    """
    get_scorer = broadcast_model(
        docs.sparkSession,
        model,
        lambda local_model: _make_scorer(local_model, threshold),
    )
    columns_ddl = "score double, toxic boolean, n_restored int, restored_text string"
    return map_texts(docs, get_scorer, columns_ddl, keep)


def _extract_ngrams(
    stream: CharacterStream, sieve: np.ndarray | None = None
) -> NgramOccurrences:
    """Extract the n-grams within each word, including its boundaries. ``sieve`` is a hash-prefix prefilter mask."""
    values = stream.letters + np.uint64(1)
    is_letter = stream.letters > 0
    hashes = values * _HASH_MULTIPLIER
    within_word = np.ones(len(values), bool)
    positions, ngram_hashes = [], []
    for length in range(2, _NGRAM_LENGTHS.stop):
        hashes = (hashes[:-1] + values[length - 1 :]) * _HASH_MULTIPLIER
        within_word = (
            within_word[:-1] & is_letter[length - 2 : -1]
            if length > 2
            else within_word[:-1]
        )
        if length in _NGRAM_LENGTHS:
            positions.append(
                np.flatnonzero(
                    within_word
                    if sieve is None
                    else within_word & sieve.take(_hash_prefixes(hashes))
                )
            )
            ngram_hashes.append(hashes[positions[-1]])
    letter_positions = np.concatenate(positions) + 1
    text_indices = np.searchsorted(stream.starts, letter_positions, side="right") - 1
    return NgramOccurrences(
        text_indices,
        letter_positions - stream.starts[text_indices],
        np.concatenate(ngram_hashes).view(np.int64),
    )


def _capped_ngram_indices(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return n-gram indices sorted by group, keeping at most ``_MAX_TERM_FREQUENCY`` per hash in each group."""
    order = np.argsort(hashes)
    order = order[
        np.argsort(
            groups[order].astype(np.min_scalar_type(groups.max(initial=0))),
            kind="stable",
        )
    ]
    groups = groups[order]
    hashes = hashes[order]
    lag = _MAX_TERM_FREQUENCY
    within_cap = np.ones(len(order), bool)
    within_cap[lag:] = (groups[lag:] != groups[:-lag]) | (hashes[lag:] != hashes[:-lag])
    return order[within_cap]


def _length_norm(n_chars: np.ndarray | int) -> np.ndarray:
    return np.clip(np.sqrt(_REFERENCE_CHARS / (n_chars + 1)), *_LENGTH_NORM_BOUNDS)


def _hash_prefixes(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> 64 - _PREFILTER_BITS).view(np.int64)


def _make_ngram_extractor(
    vocabulary: np.ndarray,
) -> Callable[[CharacterStream], NgramOccurrences]:
    """Return a version of ``_extract_ngrams`` restricted to the sorted hashes in ``vocabulary``."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[_hash_prefixes(vocabulary)] = True

    def extract(stream: CharacterStream) -> NgramOccurrences:
        candidates = _extract_ngrams(stream, prefilter)
        in_vocabulary = (
            vocabulary.take(np.searchsorted(vocabulary, candidates.hashes), mode="clip")
            == candidates.hashes
        )
        return NgramOccurrences(*(column[in_vocabulary] for column in candidates))

    return extract


def _with_ngrams(
    sample: DataFrame, costs: np.ndarray, vocabulary: np.ndarray | None = None
) -> DataFrame:
    """Return each restored text's ``label``, ``grams`` (limited to ``vocabulary`` if given) and length ``scale``."""

    def make_featurizer(character_costs: np.ndarray) -> Callable[[pa.Array], tuple]:
        decoder = Deobfuscator(character_costs)
        extract = (
            _extract_ngrams if vocabulary is None else _make_ngram_extractor(vocabulary)
        )

        def featurize(texts: pa.Array) -> tuple:
            ngrams = extract(
                decoder.alphabet.read(decoder.restore(texts.to_pylist())[0])
            )
            indices = _capped_ngram_indices(ngrams.texts, ngrams.hashes)
            offsets = np.searchsorted(ngrams.texts[indices], range(len(texts) + 1))
            return pa.ListArray.from_arrays(
                offsets, ngrams.hashes[indices]
            ), _length_norm(pc.utf8_length(texts).to_numpy())

        return featurize

    get_featurizer = broadcast_model(sample.sparkSession, costs, make_featurizer)
    return map_texts(
        sample,
        get_featurizer,
        "grams array<bigint>, scale double",
        ["label"],
        MEGABYTE // 4,
    )


def _select_toxic_ngrams(sample: DataFrame, max_features: int) -> np.ndarray:
    """Return the sorted hashes of the n-grams most associated with toxic texts, selected by the G statistic.

    With so many candidates, some associations are spurious, and these add up in a long text. To correct for
    multiple testing, each n-gram's likelihood ratio must exceed the square root of the number of candidates.
    """
    counts = sample.select("label", explode("grams").alias("gram")).groupBy("gram")
    counts = materialize_narrow_stage(
        counts.agg(F.sum("label").alias("toxic"), count("*").alias("all")),
        "gram-counts",
    )
    n_candidates, n_toxic, n_total = counts.agg(
        count_if(col("toxic") > 0), F.sum("toxic"), F.sum("all")
    ).first()
    toxic_rate = n_toxic / n_total if n_total else 0.0
    toxic, total = col("toxic"), col("all")

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return coalesce(
            observed * ln(try_divide(observed, total * expected_rate)), lit(0.0)
        )

    log_likelihood_ratio = g_test_term(toxic, toxic_rate) + g_test_term(
        total - toxic, 1 - toxic_rate
    )
    exceeds_min_lift = (
        toxic * (1 - toxic_rate) > _MIN_LIFT * (total - toxic) * toxic_rate
    )
    top_ngrams = (
        counts.filter(
            exceeds_min_lift & (log_likelihood_ratio > math.log1p(n_candidates) / 2)
        )
        .orderBy(log_likelihood_ratio.desc(), "gram")
        .limit(max_features)
    )
    return np.sort(np.array([row["gram"] for row in top_ngrams.collect()], np.int64))


def _toxicity_evidence(
    ngrams: NgramOccurrences, weights: np.ndarray, n_chars: np.ndarray
) -> np.ndarray:
    """Return the length-normalized weight sum of each text or of its most toxic passage, whichever is higher."""
    indices = _capped_ngram_indices(ngrams.texts, ngrams.hashes)
    evidence = np.bincount(
        ngrams.texts[indices], weights[indices], len(n_chars)
    ) * _length_norm(n_chars)
    offsets = lengths_to_offsets(n_chars // _PASSAGE_CHARS + 2)
    for shift in (0, _PASSAGE_CHARS // 2):
        passage_ids = offsets[ngrams.texts] + (ngrams.places + shift) // _PASSAGE_CHARS
        indices = _capped_ngram_indices(passage_ids, ngrams.hashes)
        passage_max = np.maximum.reduceat(
            np.bincount(passage_ids[indices], weights[indices], offsets[-1]),
            offsets[:-1],
        )
        evidence = np.maximum(evidence, passage_max * _length_norm(_PASSAGE_CHARS))
    return evidence


def _make_scorer(model: ToxicityModel, threshold: float) -> Callable[[pa.Array], tuple]:
    decoder = Deobfuscator(model.character_costs)
    extract = _make_ngram_extractor(model.grams)

    def score(texts: pa.Array) -> tuple:
        restored, n_restored = decoder.restore(texts.to_pylist())
        ngrams = extract(decoder.alphabet.read(restored))
        weights = model.weights[np.searchsorted(model.grams, ngrams.hashes)]
        log_odds = model.intercept + _toxicity_evidence(
            ngrams, weights, pc.utf8_length(texts).to_numpy()
        )
        scores = np.exp(-np.logaddexp(0, -log_odds))
        changed_texts = [text if n else None for text, n in zip(restored, n_restored)]
        return scores, scores >= threshold, n_restored, changed_texts

    return score
