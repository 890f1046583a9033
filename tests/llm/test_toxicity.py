"""Test the decoder against exhaustive search, and the toxicity classifier on unseen obfuscations.

The insults and their obfuscated forms are synthetic test data.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.llm.character_model import N_SYMBOLS, fit_character_model, ngram_indices
from basketlens.llm.deobfuscation import Deobfuscator, _candidate_decodings
from basketlens.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text, table

INSULTS = ["idiot", "stupid", "loser", "moron", "worthless", "trash"]
LABELS_SCHEMA = "doc_id bigint, toxic int"

OBFUSCATIONS = {
    "plain": lambda word: word,
    "shouted": lambda word: word.upper() + "!!",
    "leetspeak": lambda word: word.translate(str.maketrans("ioesa", "103$4")),
    "spaced": " ".join,
    "dotted": ".".join,
    "widely spaced": "  ".join,
    "dotted and spaced": ". ".join,
    "dashed and spaced": " - ".join,
    "split": lambda word: f"{word[:2]} {word[2:]}",
    "in pairs": lambda word: " ".join(word[n : n + 2] for n in range(0, len(word), 2)),
    "stretched": lambda word: word[:2] + word[2] * 5 + word[3:],
    "doubled": lambda word: word[:2] + word[2] * 2 + word[3:],
    "all at once": lambda word: "-".join(word.replace("o", "0")),
}


def generate_toxic_text(rng, obfuscate=str):
    return " ".join(
        f"{generate_text(rng, 25)} {obfuscate(rng.choice(INSULTS))}" for _ in range(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        generate_toxic_text(rng) if n % 8 == 0 else generate_text(rng, 80)
        for n in range(800)
    ]
    labels = [
        *((n, int(n % 8 == 0)) for n in range(600)),
        (0, 1),
        (700, None),
        (None, 1),
        (701, 7),
        (9999, 1),
    ]
    return fit_toxicity(
        make_documents(spark, texts + EDGE_CASE_TEXTS),
        table(spark, labels, LABELS_SCHEMA),
    )


@pytest.fixture(scope="module")
def decoder(model):
    return Deobfuscator(model.character_costs)


def test_character_model_is_independent_of_partitioning(spark, draw):
    docs = make_documents(
        spark, [*EDGE_CASE_TEXTS, *(generate_text(draw, 50) for _ in range(50))]
    )
    costs = fit_character_model(docs)
    assert np.array_equal(costs, fit_character_model(docs.repartition(3)))
    within_word_probs = np.exp(-costs.reshape((N_SYMBOLS,) * 4))[:, :, 1:]
    assert np.allclose(within_word_probs.sum(axis=-1), 1, atol=1e-5)


@settings(max_examples=150, deadline=None)
@given(st.text("iodts10$. ", min_size=1, max_size=7))
def test_viterbi_finds_minimum_cost_path(model, decoder, word):
    def compute_lm_cost(text):
        symbols = decoder.alphabet.symbol[
            [ord(character) for character in f"   {text} "]
        ]
        return model.character_costs[ngram_indices(symbols)].sum()

    lattice = [
        _candidate_decodings(character, len(list(run)))
        for character, run in itertools.groupby(word)
    ]
    paths = [
        ("".join(s for s, _ in path), sum(cost for _, cost in path))
        for path in itertools.product(*lattice)
    ]
    totals = [
        (compute_lm_cost(text) + channel_cost, text) for text, channel_cost in paths
    ]
    assert decoder.decode(word) in {
        text for total, text in totals if total <= min(totals)[0] + 1e-3
    }


def test_restores_obfuscated_words_and_preserves_other_text(decoder):
    texts = [
        "the 1d10t, a $tup1d l0ser.",
        "heed m o r o n then t.r.a.s.h",
        "stuuuupid worthlessss",
    ]
    texts.append("in 2024, 3 + 4 = 7!")
    restored, n_changed = decoder.restore(texts)
    assert restored == [
        "the idiot, a stupid loser.",
        "heed moron then trash",
        "stupid worthless",
        texts[3],
    ]
    assert n_changed.tolist() == [3, 2, 2, 0]


def test_merges_word_fragments_across_separators(decoder):
    texts = [
        "m  o  r  o  n",
        "m. o. r. o. n",
        "m - 0 - r - 0 - n",
        "id iot",
        "1d 10t",
        "id - iot",
    ]
    assert decoder.restore(texts)[0] == ["moron"] * 3 + ["idiot"] * 3


def test_does_not_merge_ordinary_words(decoder, draw):
    text = generate_text(draw, 5000)
    assert len(decoder.restore([text])[0][0].split()) == len(text.split())


def test_restores_fully_substituted_words_and_preserves_numbers(spark):
    decoder = Deobfuscator(
        fit_character_model(make_documents(spark, ["what an ass it is"] * 50))
    )
    numbers = "455 $55 (4+5) 15! $$$"
    assert decoder.restore(["what an @$$", "4$$", numbers])[0] == [
        "what an ass",
        "ass",
        numbers,
    ]


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_detects_insults_with_unseen_obfuscations(spark, draw, model, disguise):
    rows = score_toxicity(
        make_documents(
            spark,
            [generate_toxic_text(draw, OBFUSCATIONS[disguise]) for _ in range(60)],
        ),
        model,
    ).collect()
    assert np.mean([row.toxic for row in rows]) >= 0.95


def test_accepts_clean_and_edge_case_texts_and_scores_long_texts_in_full(
    spark, draw, model
):
    long_text = generate_text(draw, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(draw, 150) for _ in range(200)),
        long_text,
        f"{long_text} {generate_toxic_text(draw)}",
    ]
    rows = score_toxicity(
        table(spark, [(None, text) for text in texts]), model
    ).collect()
    assert [row.toxic for row in rows] == [False] * (len(texts) - 1) + [True]
    assert all(0 <= row.score <= 1 for row in rows) and rows[0].score == rows[1].score


@pytest.mark.parametrize(
    "labels, score",
    [([], 0.0), ([(0, 0)], 0.0), ([(0, 1)], 1.0), ([(0, 0), (1, 1)], 0.5)],
)
def test_insufficient_training_data_yields_constant_score(spark, labels, score):
    docs = make_documents(spark, ["", None])
    fitted_model = fit_toxicity(docs, table(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in score_toxicity(docs, fitted_model).collect()] == [
        score
    ] * 2


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert (
        score_toxicity(
            empty_df, fit_toxicity(empty_df, table(spark, [], LABELS_SCHEMA))
        ).collect()
        == []
    )
