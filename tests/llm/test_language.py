"""Test cross-parsing against naive substring search, and language identification accuracy on held-out texts."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.llm.language import WINDOW, fit_languages, identify_language
from basketlens.llm.learning import labelled_sample
from basketlens.llm.suffix_automaton import (
    PADDING,
    PhraseCounter,
    build_suffix_automaton,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    generate_text,
    table,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def count_phrases_reference(sample, text):
    n_phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


def count_phrases_per_text(sample, texts, width):
    windows = [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(0, len(text), width)
    ]
    data = b"".join(
        texts[i][offset : offset + width].encode().ljust(width, bytes([PADDING]))
        for i, offset in windows
    )
    text_indices, offsets = np.array(windows, int).reshape(-1, 2).T
    counter = PhraseCounter(build_suffix_automaton(sample.encode()))
    phrase_counts = counter.count(
        np.frombuffer(data, np.uint8).reshape(-1, width).T, offsets > 0
    )
    return np.bincount(text_indices, phrase_counts, len(texts)).tolist()


@settings(max_examples=300, deadline=None)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", max_size=40)),
    st.integers(1, 45),
)
def test_phrase_counts_match_greedy_parse_for_any_window_width(sample, texts, width):
    assert count_phrases_per_text(sample, texts, width) == [
        count_phrases_reference(sample, text) for text in texts
    ]
    assert len(build_suffix_automaton(sample.encode()).sources) <= 3 * len(sample)


def test_handles_phrases_longer_than_window_and_non_converging_parses(draw):
    sample = generate_text(draw, 1000) + "z" * 7
    texts = [sample, "z" * 5000, generate_text(draw, 3000)]
    assert count_phrases_per_text(sample, texts, WINDOW) == [
        1,
        715,
        count_phrases_reference(sample, texts[2]),
    ]


def test_classifies_unseen_texts_with_imbalanced_training_data(spark, draw):
    class_sizes = {"north": 300, "south": 6, "east": 40}
    rows = [
        (generate_text(draw, 120, name), name)
        for name, n in class_sizes.items()
        for _ in range(n)
    ]
    rows += [(None, "north"), ("no label", None), ("123", "digits")]
    languages = fit_languages(
        table(
            spark,
            [(i, *row) for i, row in enumerate(rows)] + [(None, "a", "x")],
            LABELLED_SCHEMA,
        )
    )
    assert [language.name for language in languages] == sorted(SYLLABLES)

    expected_labels = [*SYLLABLES] * 60
    texts = [
        generate_text(draw, draw.randint(6, 200), name).upper()
        for name in expected_labels
    ]
    # This text starts in its minority language, so classifying it correctly requires reading the full text.
    texts += [
        generate_text(draw, 20_000, "north") + generate_text(draw, 60_000, "south"),
        *EDGE_CASE_TEXTS,
    ]
    predictions = identify_language(make_documents(spark, texts), languages).collect()
    assert [row.lang_pred for row in predictions[: len(expected_labels) + 1]] == [
        *expected_labels,
        "south",
    ]
    for text, row in zip(texts, predictions):
        has_letters = any(character.isalpha() for character in text or "")
        assert (
            (row.lang_pred != "und")
            == has_letters
            == (row.score > 0)
            == (row.bits_per_byte is not None)
        )
        assert 0 <= row.score <= 1
    assert (
        sorted(
            identify_language(
                make_documents(spark, texts).repartition(5), languages
            ).collect()
        )
        == predictions
    )


def test_breaks_ties_by_name_and_preserves_null_and_duplicate_ids(spark):
    languages = fit_languages(
        table(
            spark, [(1, "same text", "b"), (2, "same text", "a")] * 2, LABELLED_SCHEMA
        )
    )
    rows = identify_language(
        table(spark, [(None, "text"), (3, "same"), (3, "same")]), languages
    ).collect()
    assert [row[:3] for row in rows] == [(None, "a", 0.5), (3, "a", 0.5), (3, "a", 0.5)]


def test_handles_empty_training_data(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    assert fit_languages(empty_df) == []
    assert identify_language(empty_df, []).collect() == []
    assert identify_language(make_documents(spark, ["text"]), []).first()[1:] == (
        "und",
        0.0,
        None,
    )


@pytest.mark.parametrize("bound", [1, 40])
def test_caps_sample_size_per_label(spark, bound):
    docs = table(
        spark,
        [(i, f"text {i}", "hot" if i > 2 else "rare") for i in range(2000)],
        LABELLED_SCHEMA,
    )
    sample = labelled_sample(docs, docs.selectExpr("doc_id", "lang as label"), bound)
    assert dict(sample.groupBy("label").count().collect()) == {
        "hot": bound,
        "rare": min(bound, 3),
    }
