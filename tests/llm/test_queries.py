"""Test the text queries on the supplied tables using reference SQL or held-out accuracy."""

from __future__ import annotations

import duckdb
import pytest

import corpus_pipeline
from basketlens.llm import queries, queries_sql
from basketlens.llm.queries import read_corpus_table


@pytest.fixture(scope="module")
def folder(table_sets):
    return table_sets["sf0.01"]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    ],
    ids=["exact_duplicates", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as conn:
        conn.execute(f"create view documents as from '{folder}/documents.parquet'")
        expected = conn.execute(statement).fetchall()
    assert sorted(map(tuple, query(spark, folder).collect())) == sorted(expected)


def test_held_out_language_accuracy(spark, folder):
    docs = read_corpus_table(spark, folder)
    predictions = (
        queries.document_languages(spark, folder)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        predictions.selectExpr("avg(cast(lang = lang_pred as int))").first()[0] >= 0.99
    )


def test_held_out_toxicity_f1_score(spark, folder):
    labels = read_corpus_table(spark, folder, "labels")
    predictions = (
        queries.toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id")
    )
    assert (
        predictions.selectExpr(
            "2 * sum(toxic * predicted) / sum(toxic + predicted)"
        ).first()[0]
        >= 0.9
    )


def test_detects_all_licence_notices(spark, folder):
    notices = queries.licence_notices(spark, folder).join(
        read_corpus_table(spark, folder), "doc_id"
    )
    has_notice = "text rlike '(?i)licen[sc]e|rights reserved'"
    outcomes = notices.selectExpr(
        has_notice, "coalesce(licence <> 'unknown', false)", "licence is not null"
    ).distinct()
    assert sorted(outcomes.collect()) == [(False, False, False), (True, True, True)]


def test_urls_without_matching_rule_are_classified_by_words(spark, folder):
    unmatched_urls = queries.url_verdicts(spark, folder).filter("rule is null")
    outcomes = unmatched_urls.selectExpr(
        "host rlike 'casino|bets|pills|adult|spam|ads-'", "verdict"
    ).distinct()
    assert sorted(outcomes.collect()) == [(False, "allow"), (True, "block")]


def test_mixed_stream_includes_every_document(spark, folder):
    first_pieces = queries.mixed_stream(spark, folder).filter("start = 0")
    assert first_pieces.count() == read_corpus_table(spark, folder).count()


@pytest.mark.parametrize("query", [queries.packed_pieces, corpus_pipeline.run])
def test_packing_efficiency_exceeds_threshold(spark, folder, query):
    assert (
        query(spark, folder)
        .selectExpr("sum(length) / 2048 / count(distinct sequence_id)")
        .first()[0]
        > 0.995
    )
