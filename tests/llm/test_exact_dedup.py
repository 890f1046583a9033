"""Test exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import md5, substring

from basketlens.llm.exact_dedup import exact_dedup
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text, table


def expected_dedup_rows(texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


@pytest.fixture
def texts(draw):
    originals = [generate_text(draw, 20) for _ in range(200)]
    separators = [" ", "\t", " \x0b\x0c", "\r\n"]
    whitespace_variants = [
        text.replace(" ", draw.choice(separators))
        for text in draw.choices(originals, k=200)
    ]
    long_text = generate_text(draw, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *whitespace_variants,
        *["hot"] * 1200,
        "Hot",
        "hot ",
        "hot\u00a0",
        long_text,
        long_text,
        long_text + ".",
    ]
    return draw.sample(texts, len(texts))


@pytest.mark.parametrize(
    "n_partitions, run_length, fan_in", [(1, 256, 16), (11, 20, 2), (7, 5000, 3)]
)
def test_keeps_smallest_id_regardless_of_tree_shape(
    spark, texts, n_partitions, run_length, fan_in
):
    result_df = exact_dedup(
        make_documents(spark, texts).repartition(n_partitions), run_length, fan_in
    )
    assert sorted(map(tuple, result_df.collect())) == expected_dedup_rows(texts)


def test_hash_collisions_are_not_treated_as_duplicates(spark, texts):
    result_df = exact_dedup(
        make_documents(spark, texts), digest=lambda text: substring(md5(text), 1, 2)
    )
    assert sorted(row[:4] for row in result_df.collect()) == [
        row[:4] for row in expected_dedup_rows(texts)
    ]


def test_keeps_one_row_per_text_with_duplicate_and_null_ids(spark):
    rows = [(None, "a"), (5, "a"), (5, "a"), (None, "b"), (None, "b")]
    actual = Counter(row[:4] for row in exact_dedup(table(spark, rows)).collect())
    expected = [
        (None, 5, 3, False),
        (5, 5, 3, True),
        (5, 5, 3, False),
        (None, None, 2, True),
        (None, None, 2, False),
    ]
    assert actual == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup(make_documents(spark, [])).collect() == []
