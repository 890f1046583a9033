"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import re
from fractions import Fraction

import pytest

from basketlens.llm import jaccard_join as joining
from basketlens.llm.components import connected_components
from basketlens.llm.jaccard_join import jaccard_join
from basketlens.llm.shingles import count_private_shingles
from basketlens.runtime import create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    replace_random_words,
    table,
)


def shingles(text, n_words):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, bool(words)))
    }


def brute_force_clusters(texts, n_words, threshold):
    shingle_sets = [shingles(text, n_words) for text in texts]
    roots, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and Fraction(
            overlap, len(a) + len(b) - overlap
        ) >= Fraction(str(threshold)):
            n_links[i], n_links[j] = n_links[i] + 1, n_links[j] + 1
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (i, len(doc_shingles), roots[i], n_links[i])
        for i, doc_shingles in enumerate(shingle_sets)
    ]


@pytest.fixture
def texts(draw):
    base_text = generate_text(draw, 120)
    shared_prefix = generate_text(draw, 80)
    long_text = generate_text(draw, 30_000)
    edit_chain = list(
        itertools.accumulate(
            range(40),
            lambda text, _: replace_random_words(draw, text, 1),
            initial=generate_text(draw, 90),
        )
    )
    number_sequences = [
        " ".join(f"n{i}" for i in range(n)) for n in (11, 12, 13, 14, 20, 24)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "Two words",
            "two  WORDS",
            "É x",
            "é x",
            long_text,
            replace_random_words(draw, long_text, 200),
            long_text[:100_000],
        ),
        *(
            replace_random_words(draw, base_text, draw.randint(0, 4))
            for _ in range(150)
        ),
        *(
            f"{shared_prefix} {generate_text(draw, draw.randint(1, 30))}"
            for _ in range(60)
        ),
        *(" ".join(draw.choices("ab", k=draw.randint(5, 60))) for _ in range(80)),
        *(generate_text(draw, 50) for _ in range(50)),
        *edit_chain,
        *number_sequences,
    ]
    return draw.sample(texts, len(texts))


@pytest.mark.parametrize(
    "n_words, threshold, options",
    [(3, 0.9, {}), (5, 0.8, {"tile_load": 9000, "n_orders": 4})],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, texts, n_words, threshold, options
):
    result_df = jaccard_join(
        make_documents(spark, texts), n_words, threshold, **options
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_clusters(
        texts, n_words, threshold
    )


def test_skips_pairs_within_cluster_core_when_not_counting_links(
    spark, texts, monkeypatch
):
    pair_counts = []
    original_compare = joining.compare_in_tiles

    def compare_spy(candidates_df, *args):
        side_counts_df = (
            candidates_df.groupBy("meeting").pivot("asking", [True, False]).count()
        )
        pair_counts.append(
            side_counts_df.selectExpr("sum(`true` * `false`)").first()[0] or 0
        )
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(joining, "compare_in_tiles", compare_spy)
    near_duplicates = [
        " ".join(f"c{i}" for i in range(100)) + f" last{n}" for n in range(1500)
    ]
    result_df = jaccard_join(
        make_documents(spark, texts + near_duplicates),
        count_links=False,
        tile_load=9000,
    )
    expected_cluster = [
        (len(texts) + n, 97, len(texts)) for n in range(len(near_duplicates))
    ]
    assert (
        sorted(map(tuple, result_df.collect()))
        == [row[:3] for row in brute_force_clusters(texts, 5, 0.8)] + expected_cluster
    )
    assert sum(pair_counts) < len(near_duplicates) ** 2 / 20


def test_counts_shingles_unique_to_each_row(spark, texts, monkeypatch):
    monkeypatch.setattr("basketlens.llm.shingles._TEXT_BYTES_PER_BUCKET", 20_000)
    shingle_sets = [shingles(text, 3) for text in texts]
    seen, shared = set(), set()
    for doc_shingles in shingle_sets:
        shared |= doc_shingles & seen
        seen |= doc_shingles
    actual = (
        count_private_shingles(make_documents(spark, texts), 3)
        .select("doc_id", "size", "n_private")
        .collect()
    )
    assert sorted(actual) == [
        (i, len(doc_shingles), len(doc_shingles - shared))
        for i, doc_shingles in enumerate(shingle_sets)
    ]


def test_links_duplicate_rows_and_drops_null_ids(spark):
    rows = [(4, "a b"), (4, "a b"), (4, "other"), (9, "A B"), (None, "a b")]
    actual = sorted(map(tuple, jaccard_join(table(spark, rows)).collect()))
    assert actual == [(4, 1, 4, 0), (4, 1, 4, 2), (4, 1, 4, 2), (9, 1, 4, 2)]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents(spark, [])).collect() == []


def test_connected_components_on_long_chain_and_large_star_graphs(spark, draw):
    chain = draw.sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((3000, n) for n in range(1000, 3001)),
        (7000, 7000),
    ]
    actual = dict(
        connected_components(
            create_small_table(spark, edges, "node bigint, root bigint")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        range(1001, 3001), 1000
    )
