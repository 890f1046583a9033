"""Test that the fingerprint peeling decoder recovers the exact set differences between paragraph digests."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from basketlens.llm.fingerprints import (
    WIDTH,
    diff_fingerprints,
    fingerprint,
    paragraph_digests,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, table


def lines(start, end):
    return "\n".join(f"paragraph {n}" for n in range(start, end))


def compare(spark, pairs, retry=True):
    text_columns = col("old"), col("new")
    versions_df = table(spark, pairs, "old string, new string").select(
        *text_columns,
        *(
            fingerprint(text).alias(name)
            for name, text in zip(("a", "b"), text_columns)
        ),
        *(
            paragraph_digests(text).alias(name)
            for name, text in zip(("had", "has"), text_columns)
        ),
    )
    return versions_df.withColumn(
        "change", diff_fingerprints(col("a"), col("b"), text_columns if retry else None)
    ).collect()


def test_recovers_diffs_of_varying_sizes(spark):
    pairs = [
        (lines(0, n), lines(offset, n + 2 * offset))
        for n in (1, 9, 60, 700)
        for offset in (0, 1, 4, 9, 12, 50)
    ]
    pairs += [
        (lines(0, 20_000), lines(15_000, 21_000)),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
    ]
    rows = compare(spark, pairs)
    for row in rows:
        old, new = set(row.had), set(row.has)
        assert row.change.complete
        assert (row.change.removed, row.change.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.change.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.a == row.b) == (old == new)
        assert len(row.a) < 2000
    assert {row.change.width for row in rows} >= {WIDTH, 4 * WIDTH}


def test_recovers_only_small_diffs_without_source_text(spark):
    small_diff, large_diff = compare(
        spark,
        [(lines(0, 5000), lines(2, 5001)), (lines(0, 300), lines(200, 400))],
        retry=False,
    )
    assert (
        len(small_diff.change.removed),
        len(small_diff.change.added),
        small_diff.change.likeness,
    ) == (2, 1, 4998 / 5001)
    assert (large_diff.change.complete, large_diff.change.likeness) == (False, None)


def test_fingerprint_ignores_paragraph_order_duplicates_and_surrounding_whitespace(
    spark,
):
    texts = [
        "a\nb",
        "b\r\n\n  a\nb",
        "a\nc",
        None,
        " \n",
        "x" * 200 + "y",
        "x" * 200 + "z",
    ]
    fingerprints = [
        row[0]
        for row in make_documents(spark, texts)
        .select(fingerprint(col("text")))
        .collect()
    ]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
    assert fingerprints[3] == fingerprints[4] == "0"
    assert fingerprints[5] != fingerprints[6]


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert compare(spark, []) == []
    fingerprints_df = spark.range(3).select(fingerprint(col("id").cast("string")))
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )
