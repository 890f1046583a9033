"""Test each pipeline stage on synthetic cases, edge-case rows and empty input."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from basketlens.runtime import materialize, create_small_table
from tests.llm.corpora import generate_text, replace_random_words, table

N_CLEAN = 240
TOXIC = range(1000, 1040)
COPIES = range(2000, 2020)
NEAR_COPIES = range(3000, 3020)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(5)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: generate_text(rng, 300) for n in range(N_CLEAN)}
    # The insults are synthetic test data.
    texts |= {
        n: f"{generate_text(rng, 40)} idiot {generate_text(rng, 40)} {'l0$er' if n % 5 == 0 else 'loser'}"
        for n in TOXIC
    }
    texts |= {n: texts[n % 7].replace(" ", "  ") for n in COPIES}
    texts |= {n: replace_random_words(rng, texts[n % 9], 2) for n in NEAR_COPIES}
    texts |= {4000: None, 4001: "", 4002: generate_text(rng, 30_000)}
    rows = [
        (n, text, None, ["hot", "hot", "hot", "hot", "b", None][n % 6])
        for n, text in texts.items()
    ]
    rows += [rows[11], (None, "no id", "en", "b")]
    docs = table(spark, rows, "doc_id bigint, text string, lang string, source string")
    docs.withColumn("odd.name", create_map(lit(1), lit(2))).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(n, int(n in TOXIC)) for n in texts if n % 5]
    create_small_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_rows(spark, folder, plain_ids):
    docs = original = spark.read.parquet(f"{folder}/documents.parquet")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.collect(), materialize(stage(spark, docs, folder), name)
        after = docs.collect()
        assert docs.dtypes == original.dtypes
        assert all(row in before for row in after)
        removed_ids[name] = Counter(row.doc_id for row in before) - Counter(
            row.doc_id for row in after
        )
    assert removed_ids["toxicity"] == Counter(TOXIC)
    assert removed_ids["exact_dedup"] == Counter([*COPIES, 4001, 11, None])
    assert removed_ids["near_duplicates"] == Counter(NEAR_COPIES)
    assert (
        sum(n % 6 < 4 for n in removed_ids["mixing"])
        > 0.8 * len(removed_ids["mixing"])
        > 10
    )

    n_tokens = Counter()
    for piece in corpus_pipeline.pack(spark, docs, folder).collect():
        n_tokens[piece.doc_id] += piece.length
    assert n_tokens == {row.doc_id: len(plain_ids(row.text)) + 1 for row in after}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_standalone_stage_handles_edge_cases_and_empty_input(
    spark, folder, name, stage
):
    rows = [(1, "twice", "a"), (1, "twice", "a"), (None, "no id", "a"), (2, None, None)]
    docs = table(spark, rows, "doc_id bigint, text string, source string")
    is_row_level = name in ("toxicity", "packing")
    retained_ids = Counter(row.doc_id for row in stage(spark, docs, folder).collect())
    assert retained_ids == Counter([1, 1, None, 2] if is_row_level else [1, 2])
    assert stage(spark, docs.limit(0), folder).collect() == []
