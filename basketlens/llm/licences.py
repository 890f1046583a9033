"""Detect licence notices with a paragraph classifier and validate them against templates.

Multinomial logistic regression on word unigrams and bigrams classifies each paragraph as ordinary prose, a
known licence family, or ``unknown`` (a notice for any other licence). It is trained on synthetic notices
generated from known licence text and embedded in passages from the corpus. A fifth of the examples is held
out to calibrate the probabilities and choose the confidence threshold for assigning a family.
"""

from __future__ import annotations

import random
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, regexp_extract_all, xxhash64

from basketlens.functions.arrays import SparseRows
from basketlens.llm import licence_texts as wording
from basketlens.llm.learning import fit_logistic, labelled_sample
from basketlens.llm.texts import (
    lengths_to_offsets,
    split_at_offsets,
    map_texts,
    parent_indices,
    broadcast_model,
    split_words,
    utf8_bytes,
)
from basketlens.runtime import create_small_table
from basketlens.settings import DEFAULT_SEED

UNKNOWN = "unknown"

_PROSE, _OTHER, _FIRST_FAMILY = 0, 1, 2
_PASSAGE_PATTERN = r"[^\n]{1,1500}"
_HELD_OUT_EVERY = 5
_MIN_CLAUSE_WORDS = 8
_TEMPERATURES = np.geomspace(0.25, 4, 25)
_FINDINGS_SCHEMA = (
    "findings array<struct<start: bigint, length: bigint, family: string, predicted: string,"
    " probability: double, template: string, similarity: double>>"
)


class NgramVectorizer:
    """Encode texts as binary word unigram and bigram features, ignoring out-of-vocabulary n-grams."""

    def __init__(self, texts: Sequence[str]):
        alphanumeric = (string.ascii_lowercase + string.digits).encode()
        self._spelled = np.full(256, ord(" "), np.uint8)
        self._spelled[0x80:] = np.arange(0x80, 0x100)
        self._spelled[list(alphanumeric)] = self._spelled[
            list(alphanumeric.upper())
        ] = list(alphanumeric)
        texts = pa.array(texts, pa.string())
        self._words = pc.unique(self._split(texts)[0])
        vocab_codes = np.unique(self._codes(texts)[1])
        self.size, self.is_pair = len(vocab_codes), vocab_codes >= len(self._words)
        self._feature = np.full(len(self._words) * (len(self._words) + 1), -1, np.int32)
        self._feature[vocab_codes] = np.arange(self.size)

    def of(self, texts: pa.Array) -> SparseRows:
        """Return a sparse binary feature matrix with one row per text."""
        rows, codes = self._codes(texts)
        features = self._feature[codes]
        flat_indices = np.sort((rows * self.size + features)[features >= 0])
        rows, features = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], self.size
        )
        return SparseRows(
            np.bincount(rows, minlength=len(texts)), features, np.ones(len(features))
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = utf8_bytes(texts)
        return split_words(
            pc.replace_substring(
                split_at_offsets(self._spelled[data], offsets, pa.string()),
                "licenc",
                "licens",
            )
        )

    def _codes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = self._split(texts)
        word_ids = pc.index_in(words, self._words).fill_null(-1).to_numpy()
        positions = np.flatnonzero(word_ids >= 0)
        rows = parent_indices(offsets)[positions]
        word_ids = word_ids[positions].astype(np.int64)
        bigram_starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        bigram_codes = (word_ids[bigram_starts] + 1) * len(self._words) + word_ids[
            bigram_starts + 1
        ]
        return np.concatenate([rows, rows[bigram_starts]]), np.concatenate(
            [word_ids, bigram_codes]
        )


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated classifier over ``classes``, with the templates and template features of each family."""

    classes: Sequence[str | None]
    ngrams: NgramVectorizer
    weights: np.ndarray
    intercepts: np.ndarray
    least_probability: float
    templates: Mapping[str, Sequence[tuple[str, frozenset[int]]]]


def fit_licence_model(
    docs: DataFrame,
    families: Mapping[str, wording.LicenceFamily] = wording.FAMILIES,
    max_passages: int = 2000,
    notices_per_class: int = 250,
    miss_rate: float = 0.01,
) -> LicenceModel:
    """Train the classifier, sampling negative examples from ``docs(doc_id, text)``, which may be empty.

    Args:
        families: the names and clauses of each licence family to classify.
        max_passages: the maximum number of corpus passages to train on. Those matching a template are excluded.
        notices_per_class: the number of synthetic notices for each family and for the unknown class.
        miss_rate: the fraction of correctly classified held-out notices allowed to fall back to ``unknown``.
    """
    classes = [None, UNKNOWN, *families]
    known_texts = [
        text
        for family in families.values()
        for text in (*family.names, *family.clauses)
    ]
    names = [
        name + version
        for family in families.values()
        for name in family.names
        for version in wording.VERSIONS
    ]
    notices = (
        grant.format(name) for grant in wording.GRANT_TEMPLATES for name in names
    )
    vectorizer = NgramVectorizer(
        [*known_texts, *notices, *wording.COPYRIGHT_NOTICES, *wording.NEGATIVE_EXAMPLES]
    )
    templates = {
        name: _build_templates([*family.names, *family.clauses], vectorizer)
        for name, family in families.items()
    }

    passages = _sample_passages(docs, max_passages)
    notice_templates = _build_templates([*known_texts, "licensed under"], vectorizer)
    prose = [
        p
        for p, features in zip(passages, _extract_feature_sets(passages, vectorizer))
        if _best_template_match(features, notice_templates)[0] < 0.5
    ]
    texts, labels = map(
        np.array,
        zip(*_generate_examples(families, prose, notices_per_class)),
        (object, int),
    )
    held_out = np.arange(len(texts)) % _HELD_OUT_EVERY == 0

    terms = (
        [str(feature) for feature in sorted(features)]
        for features in _extract_feature_sets(texts[~held_out], vectorizer)
    )
    examples = create_small_table(
        docs.sparkSession,
        zip(terms, labels[~held_out].tolist()),
        "terms array<string>, label int",
    )
    examples = examples.withColumns({"scale": lit(1.0), "weight": lit(1.0)})
    weights, intercepts = fit_logistic(
        examples, list(map(str, range(vectorizer.size))), penalty=5e-5, l1_share=0.1
    )

    logits = (
        vectorizer.of(pa.array(texts[held_out], pa.string())).dot(weights) + intercepts
    )
    held_out_labels = labels[held_out]
    temperature, min_probability = _calibrate(logits, held_out_labels, miss_rate)
    return LicenceModel(
        classes,
        vectorizer,
        weights / temperature,
        intercepts / temperature,
        min_probability,
        templates,
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_similarity: float = 0.6,
    separator: str = "\n",
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Detect licence notices in each row of ``docs(text)``.

    Paragraphs are split on ``separator``; pass two line breaks for hard-wrapped text. A paragraph is a notice
    if its prose probability is below 0.5. It is assigned the predicted family if it meets the model's confidence
    threshold and contains at least ``min_similarity`` of the bigrams in one of that family's templates;
    otherwise it is ``unknown``. The output starts with ``passthrough_cols``, which may be of any type.

    Returns:
        licence: the family with the highest summed probability, with ties going to the first found. Licence grants
            outrank proprietary notices, which outrank ``unknown``. Null if there is no notice, as in null or empty text.
        families: the sorted, distinct families of all notices.
        findings: each notice's ``start`` and ``length`` in code points, its ``family``, the ``predicted`` class
            with its ``probability``, and the closest ``template`` with its ``similarity``.
    """
    get_scanner = broadcast_model(
        docs.sparkSession,
        model,
        lambda local_model: _make_scanner(local_model, min_similarity, separator),
    )
    output_schema = f"licence string, families array<string>, {_FINDINGS_SCHEMA}"
    return map_texts(docs, get_scanner, output_schema, passthrough_cols)


def _make_scanner(
    model: LicenceModel, min_similarity: float, separator: str
) -> Callable[[pa.Array], tuple]:
    def classify_notice(probs: np.ndarray, features: frozenset[int]) -> dict:
        best_class = _OTHER + int(probs[_OTHER:].argmax())
        predicted = model.classes[best_class]
        similarity, template = _best_template_match(
            features, model.templates.get(predicted, ())
        )
        confirmed = (
            probs[best_class] >= model.least_probability
            and similarity >= min_similarity
        )
        result = {"family": predicted if confirmed else UNKNOWN, "predicted": predicted}
        return result | {
            "probability": probs[best_class],
            "template": template,
            "similarity": similarity,
        }

    def select_primary_family(findings: Sequence[dict]) -> str | None:
        scores: dict[str, float] = defaultdict(float)
        for finding in findings:
            scores[finding["family"]] += finding["probability"]
        return max(
            scores,
            key=lambda f: (f != UNKNOWN, f != wording.PROPRIETARY, scores[f]),
            default=None,
        )

    def scan(texts: pa.Array) -> tuple:
        split = pc.split_pattern(texts, separator)
        paragraphs = split.flatten()
        doc_offsets = split.offsets.to_numpy()
        probs = _softmax(
            model.ngrams.of(paragraphs).dot(model.weights) + model.intercepts
        )
        notice_indices = np.flatnonzero(probs[:, _PROSE] < 0.5)
        lengths = pc.utf8_length(paragraphs).to_numpy()
        doc_indices = parent_indices(doc_offsets)
        starts = lengths_to_offsets(lengths + len(separator))

        findings: list[list[dict]] = [[] for _ in range(len(texts))]
        for i, features in zip(
            notice_indices,
            _extract_feature_sets(paragraphs.take(notice_indices), model.ngrams),
        ):
            span = {
                "start": starts[i] - starts[doc_offsets[doc_indices[i]]],
                "length": lengths[i],
            }
            findings[doc_indices[i]].append(span | classify_notice(probs[i], features))
        families = [
            sorted({finding["family"] for finding in doc_findings})
            for doc_findings in findings
        ]
        return list(map(select_primary_family, findings)), families, findings

    return scan


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, miss_rate: float
) -> tuple[float, float]:
    """Return the temperature that minimizes held-out log loss and the probability threshold for assigning a family."""

    def true_class_probs(temperature: float) -> np.ndarray:
        return _softmax(logits / temperature)[np.arange(len(labels)), labels]

    temperature = max(
        _TEMPERATURES, key=lambda t: np.log(true_class_probs(t) + 1e-300).sum()
    )
    confidences = true_class_probs(temperature)[
        (labels >= _FIRST_FAMILY) & (logits.argmax(axis=1) == labels)
    ]
    return float(temperature), float(np.quantile(confidences, miss_rate))


def _extract_feature_sets(
    texts: Sequence[str] | pa.Array, vectorizer: NgramVectorizer
) -> list[frozenset[int]]:
    rows = vectorizer.of(pa.array(texts, pa.string()))
    return [
        frozenset(rows.columns[start : start + n].tolist())
        for start, n in zip(rows.starts, rows.lengths)
    ]


def _build_templates(
    texts: Sequence[str], vectorizer: NgramVectorizer
) -> list[tuple[str, frozenset[int]]]:
    """Pair each text with its bigram features, falling back to the unigram for single-word texts."""
    featurized = zip(texts, _extract_feature_sets(texts, vectorizer))
    return [
        (text, frozenset(f for f in features if vectorizer.is_pair[f]) or features)
        for text, features in featurized
    ]


def _best_template_match(
    features: frozenset[int], templates: Sequence[tuple[str, frozenset]]
) -> tuple[float, str | None]:
    """Return the containment score and text of the template best covered by ``features``; ties go to the longest."""
    scores = (
        (len(features & template_features) / len(template_features), len(text), text)
        for text, template_features in templates
    )
    containment, _, text = max(scores, default=(0.0, 0, None))
    return containment, text


def _sample_passages(docs: DataFrame, n_passages: int) -> list[str]:
    sampled_docs = labelled_sample(
        docs, docs.select("doc_id", lit(_PROSE).alias("label")), n_passages
    )
    passages = sampled_docs.select(
        explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)).alias("text")
    )
    return [
        row["text"]
        for row in passages.distinct().orderBy(xxhash64("text")).take(n_passages)
    ]


def _generate_examples(
    families: Mapping[str, wording.LicenceFamily],
    prose: Sequence[str],
    n_per_class: int,
) -> Iterator[tuple[str, int]]:
    """Yield labelled training paragraphs, randomly embedding notices in prose and cropping long clauses."""
    rng, prose = random.Random(DEFAULT_SEED), prose or [""]

    def maybe_embed_in_prose(text: str) -> str:
        return (
            text
            if rng.random() < 0.6
            else f"{rng.choice(prose)} {text} {rng.choice(prose)}"
        )

    def generate_grant(name: str) -> str:
        copyright_notice = (
            rng.choice(wording.COPYRIGHT_NOTICES) if rng.random() < 0.2 else ""
        )
        return f"{copyright_notice} {rng.choice(wording.GRANT_TEMPLATES).format(name + rng.choice(wording.VERSIONS))}"

    def sample_clause(family: wording.LicenceFamily) -> str:
        words = rng.choice(family.clauses).split()
        if len(words) > _MIN_CLAUSE_WORDS and rng.random() < 0.7:
            start = rng.randrange(len(words) - _MIN_CLAUSE_WORDS + 1)
            words = words[start : rng.randint(start + _MIN_CLAUSE_WORDS, len(words))]
        return " ".join(words)

    yield from ((passage, _PROSE) for passage in prose)
    for _ in range(n_per_class):
        yield maybe_embed_in_prose(
            rng.choice(["", *rng.choice(wording.GRANT_TEMPLATES).split()])
        ), _PROSE
        yield maybe_embed_in_prose(rng.choice(wording.NEGATIVE_EXAMPLES)), _PROSE
    for _ in range(n_per_class):
        yield maybe_embed_in_prose(
            generate_grant("Unheard" + rng.choice(("", " License", " Public License")))
        ), _OTHER
    for label, family in enumerate(families.values(), _FIRST_FAMILY):
        for _ in range(n_per_class):
            use_name = family.names and (not family.clauses or rng.random() < 0.6)
            yield maybe_embed_in_prose(
                generate_grant(rng.choice(family.names))
                if use_name
                else sample_clause(family)
            ), label
