"""Tests for the large-catalog and data-skew code paths, triggered on small data by lowering limits."""

from __future__ import annotations

import tracemalloc
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id
from basketlens.models.history import History
from basketlens.models.implicit import _solve_customers
from basketlens.models.interests import fit_latent_interests
from basketlens.models.recommender import Recommender, build_scoring_grid
from basketlens.operators import gram, scorers
from basketlens.operators.blockwise import sum_over_batches
from basketlens.operators.cleaning import _flag_duplicate_candidates, dedup_rows
from basketlens.operators.matrix import RatingMatrix
from basketlens.operators.ordering import Axis
from basketlens.operators.similarity import bought_together
from basketlens.operators.skew import salted_join
from basketlens.operators.vector_search import approximate_top_n
from basketlens.queries import inputs
from basketlens.runtime import create_small_table
from basketlens.sources.tables import PURCHASE_FIELDS
from tests import brute_force
from tests.helpers import (
    TIGHT_LIMITS,
    assert_ranked_lists,
    assert_rows,
    limits,
    purchases,
)
from tests.shop import make_line
from tests.test_queries_against_brute_force import EXPECTED


@pytest.fixture(scope="module")
def shop(table_sets):
    return brute_force.load(table_sets["awkward"])


@pytest.fixture(scope="module")
def fitted(spark, shop):
    return inputs.fit_default_recommender(spark, shop.folder)


@pytest.fixture(
    params=[TIGHT_LIMITS, {"broadcast_bytes": 100}],
    ids=["many bands", "one heavy band"],
)
def model(request, spark, fitted):
    with limits(spark, **request.param):
        history = History(
            fitted.history.ratings, fitted.history.line_counts, fitted.history.catalog
        )
        yield Recommender(history, fitted.content, fitted.svd)


@pytest.mark.parametrize(("limit", "fits"), [(2000, True), (1000, False)])
def test_catalog_broadcast_uses_total_size_when_row_sizes_vary(spark, limit, fits):
    history = History.of(
        purchases(spark, [make_line(1, product) for product in ("A", "B", "C" * 1500)])
    )
    with limits(spark, broadcast_bytes=limit):
        broadcast = build_scoring_grid(history).broadcast
    assert len(broadcast.value) == 3 if fits else broadcast is None


def test_partial_sums_too_large_to_collect_are_merged_in_stages(spark):
    weights = np.arange(600_000.0).reshape(-1, 3)
    with limits(spark, broadcast_bytes=1, fan_in=3):
        total = sum_over_batches(
            spark.range(0, 100, 1, 11), weights, lambda batch, w: len(batch) * w
        )
    assert (total == 100 * weights).all()


@pytest.mark.parametrize(
    "tight", [{}, {"block_width": 128, "fan_in": 4}], ids=["few blocks", "salted"]
)
def test_bought_together_handles_basket_with_entire_catalog(spark, tight):
    lines = [make_line(1, f"{number:04}", invoice_no="ALL") for number in range(2500)]
    lines += [make_line(2, product, invoice_no="PAIR") for product in ("0007", "2499")]

    with limits(spark, **tight):
        top_pairs = bought_together(purchases(spark, lines), n=1).select(
            "product_id", "other_product_id"
        )

    special_cases = {"0000": "0001", "0007": "2499", "2499": "0007"}
    assert_rows(
        top_pairs,
        [(f"{n:04}", special_cases.get(f"{n:04}", "0000")) for n in range(2500)],
    )


def test_latent_interests_match_between_join_and_broadcast_paths(spark):
    lines = [
        make_line(c, f"{c % 2}-{p}") for c in range(12) for p in range(6) if (c + p) % 5
    ]
    ratings = History.of(purchases(spark, lines)).ratings
    with limits(spark, band_width=4):
        rows = fit_latent_interests(ratings, n_interests=2, passes=4).collect()
    assert_rows(
        rows, fit_latent_interests(ratings, n_interests=2, passes=4), tolerance=1e-9
    )
    # Separating two customer groups with disjoint product sets doubles the likelihood of each purchase.
    assert brute_force.interest_gain(
        rows, brute_force.Dense.of(lines, set()), 2
    ) > 0.9 * np.log(2)


def test_approximate_top_n_splits_oversized_cells_and_backfills_results(spark):
    rng = np.random.default_rng(3)
    items = np.repeat(rng.normal(size=(20, 6)), 20, axis=0) + rng.normal(
        scale=0.05, size=(400, 6)
    )
    items[:130] = items[0]
    queries = items[::2] + rng.normal(scale=0.05, size=(200, 6))
    scores = queries @ items.T
    # For the first query, exclude all but its three lowest-scoring items.
    excluded = [(0, item) for item in np.argsort(-scores[0])[:-3]] + [
        (q, 2 * q) for q in range(1, 200)
    ]
    scores[tuple(np.transpose(excluded))] = -np.inf

    with limits(spark, group_rows=40):
        rows = approximate_top_n(
            create_small_table(
                spark, enumerate(queries), "query long, vector array<double>"
            ),
            create_small_table(
                spark, enumerate(items), "item long, vector array<double>"
            ),
            create_small_table(spark, excluded, "query long, item long"),
            5,
        ).collect()

    assert_ranked_lists(rows, {0: 3, **dict.fromkeys(range(1, 200), 5)})
    assert [row.score for row in rows] == pytest.approx(
        [scores[row.query, row.item] for row in rows]
    )
    top_5_cutoffs = np.sort(scores)[:, -5]
    assert (
        np.mean([row.score >= top_5_cutoffs[row.query] - 1e-6 for row in rows]) >= 0.9
    )


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recommend_ranks_within_partitions_without_cross_join(fitted):
    plan = physical_plan(fitted.recommend())
    assert "MapInArrow" in plan
    assert not any(
        keyword in plan
        for keyword in ("CartesianProduct", "NestedLoop", "Window", "SinglePartition")
    )


def test_pair_scoring_does_not_compute_full_score_rows(
    spark, shop, fitted, monkeypatch
):
    for scorer_name in ("content", "svd"):
        monkeypatch.delattr(scorers, scorer_name)
    assert_rows(
        fitted.hybrid_product(inputs.load_requested_pairs(spark, shop.folder)),
        EXPECTED["hybrid_product"](shop),
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed = session.range(90_000).selectExpr(
        "id", "case id % 3 when 0 then 0 when 1 then id end as key"
    )
    key_counts = create_small_table(
        session, [(0, 30_000), (1, 1)], "key long, n long"
    ).hint("merge")
    joined = salted_join(skewed, key_counts, ["key"], "n", "id", "left")
    partition_counts = (
        joined.groupBy(spark_partition_id()).agg(count("*"), count("n")).collect()
    )
    assert [sum(column) for column in zip(*partition_counts)][1:] == [90_000, 30_001]
    assert (
        len(partition_counts) == 8 and max(row[1] for row in partition_counts) < 18_000
    )


def test_cleaning_pushes_down_filters_and_deduplicates_before_shuffle(spark, shop):
    plan = physical_plan(
        inputs.load_cleaned_lines(spark, shop.folder).filter(col("value") > 0)
    )
    map_side_plan = plan[plan.index("Exchange") :]
    assert plan.count("Exchange") == 1 and "HashAggregate" in map_side_plan
    assert "GreaterThan(quantity,0)" in map_side_plan


@pytest.mark.parametrize(
    ("band_width", "raw_ratings_meet"), [(1000, True), (32, False)]
)
def test_fold_in_shuffles_raw_ratings_only_for_small_catalogs(
    spark, fitted, band_width, raw_ratings_meet
):
    ratings = spark.range(10**9).selectExpr(
        "id % 3 customer_id", "string(id) product_id", "1D rating"
    )
    with limits(spark, band_width=band_width):
        history = History(ratings, fitted.history.line_counts, fitted.history.catalog)
        plan = physical_plan(fitted.svd.fold_in(history.gathered_ratings))
    map_side_plan = plan[plan.index("Exchange hashpartitioning") :]
    assert plan.count("Exchange hashpartitioning") == 1
    assert ("partial_sum" not in map_side_plan) == raw_ratings_meet


def test_gathered_ratings_partition_count_scales_with_input(spark, fitted):
    ratings = spark.range(3_000_000).selectExpr(
        "id div 10 as customer_id", "string(id % 10) as product_id"
    )
    partitioned = History(
        ratings, fitted.history.line_counts, fitted.history.catalog
    ).gathered_ratings
    assert (
        partitioned.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 275_000
    )


def test_sum_over_batches_does_not_collect_every_partial_sum(spark):
    weights = np.ones((5000, 50))
    rows = spark.range(0, 100, 1, 8)
    to_arrow, collected = type(rows).toArrow, []

    def to_arrow_spy(df):
        collected.append(to_arrow(df))
        return collected[-1]

    with mock.patch.object(type(rows), "toArrow", to_arrow_spy):
        assert (
            sum_over_batches(rows, weights, lambda batch, w: len(batch) * w) == 100
        ).all()
    assert sum(table.nbytes for table in collected) < 2 * weights.nbytes


@pytest.mark.parametrize(("n_words", "most_suspects"), [(2**20, 8), (1, 60)])
def test_dedup_compares_full_rows_only_for_duplicate_candidates(
    spark, tmp_path, n_words, most_suspects
):
    prices = [0.0, -0.0, float("nan"), -float("nan"), None, None, 2.5, 2.5]
    duplicates = [{**make_line(None, "A"), "unit_price": price} for price in prices]
    unique_lines = [
        {**make_line(customer, "B"), "unit_price": -0.0} for customer in range(300)
    ]
    purchases(spark, duplicates + unique_lines).write.parquet(
        f"{tmp_path}/100% of lines"
    )
    lines = spark.read.parquet(f"{tmp_path}/100% of lines")
    expected = (
        lines.groupBy(*PURCHASE_FIELDS)
        .agg(F.min("line_no").alias("line_no"))
        .select(*lines.columns)
    )
    with limits(spark, unsifted_bytes=1), mock.patch(
        "basketlens.operators.cleaning._BITMAP_WORDS", n_words
    ):
        assert (
            len(duplicates)
            <= _flag_duplicate_candidates(lines).filter("suspect").count()
            <= most_suspects
        )
        actual = dedup_rows(lines, "line_no")
    assert "partial_count" in physical_plan(actual) and "partial_min" in physical_plan(
        actual
    )
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


@pytest.mark.parametrize(
    ("tight", "regrouped"), [({}, False), ({"band_width": 2}, True)]
)
def test_normal_equations_are_shuffled_only_with_multiple_bands(
    spark, capsys, tight, regrouped
):
    y = np.array([[1.0, 2], [0.5, -1], [3, 0]])
    weights = np.array([[1.0, 0, 2], [0, 4, 0]])
    rows = [(f"P{j}", j, list(factors)) for j, factors in enumerate(y)]
    products = create_small_table(
        spark, rows, "product_id string, position long, factors array<double>"
    )
    entries = [(i, f"P{j}", weights[i, j]) for i, j in np.argwhere(weights)]
    ratings = create_small_table(
        spark, entries, "customer_id long, product_id string, rating double"
    )
    with limits(spark, **tight):
        matrix = RatingMatrix(ratings, Axis(products.drop("factors"), 3))
        customer_factors = _solve_customers(matrix, products.drop("position"), 2, 0.1)
    customer_factors.explain()
    assert ("FlatMapGroupsInArrow" in capsys.readouterr().out) == regrouped
    equations = [
        (
            y.T * (1 + w) @ y + 0.1 * np.count_nonzero(w) * np.eye(2),
            (1 + w) * (w > 0) @ y,
        )
        for w in weights
    ]
    assert_rows(
        customer_factors,
        [
            (i, np.linalg.solve(*equation).tolist())
            for i, equation in enumerate(equations)
        ],
    )


def test_gram_aggregates_only_one_tile_per_symmetric_pair(spark):
    dense = np.random.default_rng(0).random((12, 6))
    entries = create_small_table(
        spark,
        [(*idx, dense[idx]) for idx in np.ndindex(12, 6)],
        "id long, position long, value double",
    )
    merge_patch = mock.patch.object(gram, "merge_in_stages", wraps=gram.merge_in_stages)
    with limits(spark, block_width=2, group_cells=20), merge_patch as merge_spy:
        actual = gram.Gram(gram.BlockedRows.of(entries, "id", "value")).top_partners(5)
    assert_rows(
        actual.drop("rank"),
        [(i, j, dense[:, i] @ dense[:, j]) for i, j in np.ndindex(6, 6) if i != j],
    )
    assert (
        merge_spy.call_args.args[0].select("left_band", "right_band").distinct().count()
        == 6
    )
