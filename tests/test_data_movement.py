"""Tests for shuffle volume and per-task data size. All purchases and offers are synthetic."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from basketlens.models.content import ContentModel, fit_content
from basketlens.models.evaluation import matrix_shape
from basketlens.models.history import History
from basketlens.models.merchants import new_product_audience
from basketlens.models.recommender import Recommender
from basketlens.operators.cleaning import dedup_rows, build_duplicate_filter
from basketlens.operators.grid import Grid
from basketlens.operators.ledger import filter_new_lines
from basketlens.operators.ordering import Axis
from basketlens.operators.profiling import describe_numeric
from basketlens.operators.ratings import first_descriptions, pair_totals
from basketlens.operators.sieve import DuplicateHashFilter, _pack_fingerprints
from basketlens.operators.tfidf import english_stop_words
from basketlens.runtime import materialize, create_small_table
from basketlens.settings import ModelSettings
from tests.helpers import assert_rows, frame, limits, purchases
from tests.shop import make_line


@pytest.fixture
def session(spark):
    """A session with automatic broadcast joins disabled, to mimic plans for large tables."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return new_session


def collect_shuffle_metrics(df, metric: str = "shuffleRecordsWritten") -> list[int]:
    """Execute ``df`` and return the value of ``metric`` for each shuffle in its plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    metric_values = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            metric_values.append(node.metrics().apply(metric).value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return metric_values


def test_first_descriptions_aggregates_by_product_before_shuffle(spark):
    lines = spark.range(0, 6000, 1, 2).selectExpr(
        "string(id % 3) product_id",
        "string(id) description",
        "nullif(id div 6, if(id = 5999, 999, -1)) file",
        "-id at",
    )
    descriptions = first_descriptions(lines, ["file", "at"])
    assert max(collect_shuffle_metrics(descriptions)) < 20
    assert_rows(
        descriptions, [("0", "3", 0, -3), ("1", "4", 0, -4), ("2", "5999", None, -5999)]
    )


@pytest.fixture(scope="module")
def model(spark):
    """A recommender fitted on ten customers with 18 products each and two cold-start customers."""
    bought = [(c, p) for c in range(10) for p in range(24) if (c + p) % 4] + [
        (10, 0),
        (10, 0),
        (11, 5),
    ]
    lines = [
        make_line(c, f"P{p}", description=f"KIND{p % 5} SIZE{p % 7}", quantity=n)
        for n, (c, p) in enumerate(bought, 1)
    ]
    return Recommender.fit(
        History.of(purchases(spark, lines)),
        english_stop_words(spark),
        ModelSettings(n_factors=3),
    )


def test_hybrid_switch_does_not_shuffle_individual_ratings(spark, model):
    rows = [(c, f"P{p}") for c in (0, 1, 10, 11, 99) for p in (0, 7, 99)]
    pairs = create_small_table(spark, rows, "customer_id long, product_id string")
    ratings = model.history.ratings
    scored = model.hybrid_switch(pairs)
    known_pairs = model.history.known_pairs(pairs)
    assert max(collect_shuffle_metrics(scored)) <= len(rows)
    content_scores = model.content.score(
        ratings, known_pairs.filter("cold")
    ).withColumn("source", lit("content"))
    svd_scores = model.svd.score(ratings, known_pairs.filter("not cold")).withColumn(
        "source", lit("svd")
    )
    assert_rows(scored, content_scores.unionByName(svd_scores).drop("cold"))


@pytest.mark.parametrize(
    ("kind", "labels"), [("int", [1, None, -(2**31)]), ("string", ["yes", None, ""])]
)
def test_hybrid_switch_preserves_input_columns(spark, model, kind, labels):
    rows = list(zip([0, 0, 10], ["P7", "P0", "P7"], labels))
    pairs = create_small_table(
        spark,
        [*rows, (99, "P0", labels[0])],
        f"customer_id long, product_id string, label {kind}",
    )
    assert_rows(model.hybrid_switch(pairs).drop("score", "source"), rows)


def test_customer_factors_match_for_packed_and_unpacked_ratings(model):
    entries = model.history.matrix.row_entries()
    assert_rows(
        model.svd.customer_factors(entries),
        model.svd.customer_factors(model.history.ratings),
    )


def test_grid_limits_customers_per_task_for_small_catalog(spark):
    customers = spark.range(5_000_000).toDF("customer_id")
    assert Grid.of(customers, 5_000_000, Axis(spark.range(30), 30)).n_tasks >= 50


def test_new_product_audience_does_not_shuffle_individual_profile_weights(spark):
    texts = [" ".join(f"WORD{product}X{n}" for n in range(30)) for product in range(4)]
    history = History.of(
        purchases(
            spark,
            [make_line(c, f"P{c % 4}", description=texts[c % 4]) for c in range(4000)],
        )
    )
    listings = create_small_table(
        spark,
        [(1, "NEW", texts[1])],
        "listing_id long, product_id string, description string",
    )
    stop_words = english_stop_words(spark)
    audience = new_product_audience(
        history, fit_content(history.catalog, stop_words), listings, stop_words
    )
    assert max(collect_shuffle_metrics(audience)) <= 4000
    assert_rows(audience, [("NEW", n + 1, 4 * n + 1, 1.0) for n in range(10)])


def test_long_descriptions_spread_profiles_over_more_partitions(spark):
    history = History.of(
        purchases(spark, [make_line(customer, "A") for customer in range(600)])
    )
    terms = spark.range(2000).selectExpr(
        "'A' product_id", "id term_index", "sqrt(1 / 2000) weight"
    )
    original_method = ContentModel.customer_profiles
    with mock.patch.object(
        ContentModel, "customer_profiles", autospec=True, side_effect=original_method
    ) as spy:
        shapes = matrix_shape(history, ContentModel(Axis(terms, 2000), terms))
    assert_rows(
        shapes.filter("matrix = 'profiles'"), [("profiles", 600, 2000, 1_200_000, 1.0)]
    )
    partition_counts = spy.call_args.args[1].groupBy(spark_partition_id()).count()
    assert 2000 * partition_counts.agg(F.max("count")).first()[0] <= 500_000


def test_content_score_shuffles_only_terms_of_requested_products(session):
    weights = [("LONG", n, 0.1) for n in range(100)] + [("SHORT", 7, 1.0)]
    vectors = create_small_table(
        session, weights, "product_id string, term_index long, weight double"
    )
    ratings, pairs = (
        session.range(50).selectExpr("id customer_id", f"'{p}' product_id")
        for p in ("LONG", "SHORT")
    )
    content = ContentModel(Axis(vectors, 100), broadcast(vectors))
    scored = content.score(
        materialize(ratings, "ratings").repartition(8, "customer_id"),
        materialize(pairs, "pairs"),
    )
    assert max(collect_shuffle_metrics(scored)) <= 50
    assert_rows(scored, [(customer, "SHORT", 0.1) for customer in range(50)])


def make_stored_lines(spark, start: int, end: int, invoice_expr: str = "id"):
    """Return file-backed purchase lines; lines with the same ``invoice_expr`` value are duplicates."""
    template = purchases(spark, [{**make_line(1, "A"), "country": None}]).drop(
        "line_no", "invoice_no"
    )
    line_ids = spark.range(start, end, 1, 2).selectExpr(
        "id line_no", f"string({invoice_expr}) invoice_no"
    )
    return materialize(line_ids.crossJoin(broadcast(template)), "lines")


def test_dedup_shuffles_few_bytes_per_line(spark):
    lines = make_stored_lines(spark, 0, 60_100, "id % 60000")
    with limits(spark, unsifted_bytes=1):
        summary = dedup_rows(lines, "line_no").agg(count("*"), F.max("line_no"))
    assert sum(collect_shuffle_metrics(summary, "shuffleBytesWritten")) < 6 * 60_100
    assert_rows(summary, [(60_000, 59_999)])


def test_summary_counts_duplicates_once_across_files_and_shards(spark):
    lines = make_stored_lines(spark, 0, 3000, "if(id % 3 = 0, -1, id % 1500)")
    with limits(spark, unsifted_bytes=1), mock.patch(
        "basketlens.operators.sieve._MARKS_PER_TASK", (100, 100)
    ):
        assert build_duplicate_filter(lines).n_shards == 30
        summary = describe_numeric(
            {"cleaned": (dedup_rows(lines, "line_no"), ["line_no"])}
        )
    assert_rows(
        summary.select("n", "minimum", "q50", "maximum"), [(1001, 0.0, 749.0, 1499.0)]
    )


@pytest.mark.parametrize("n_lines", [20_000, 80_000])
def test_summary_partition_size_stays_bounded_as_ratings_grow(session, n_lines):
    session.conf.set("spark.sql.shuffle.partitions", "2")
    # AQE would otherwise coalesce all partitions smaller than 1 MB.
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    lines = session.range(n_lines).selectExpr(
        "xxhash64(id) customer_id", "string(id % 7) product_id", "1d value"
    )
    index_in_partition = monotonically_increasing_id() % 2**33
    ratings = pair_totals(materialize(lines, "cleaned")).withColumn(
        "place", index_in_partition
    )
    original_conf = session.conf.getAll
    with mock.patch("basketlens.runtime._GROUPED_BYTES_PER_TASK", 32_000):
        summary = describe_numeric({"ratings": (ratings, ["place"])}).first()
    assert summary["n"] == n_lines and summary["maximum"] < 6000
    assert session.conf.getAll == original_conf


def test_pack_fingerprints_bounds_batch_size_and_caps_duplicates():
    batch = pa.record_batch(
        {"shard": np.int32([2] * 99 + [0]), "mark": np.int32([-7] * 99 + [-7])}
    )
    with mock.patch("basketlens.operators.sieve._MARKS_PER_STEP", 200):
        packed_batches = [
            packed.to_pydict() for packed in _pack_fingerprints(iter([batch] * 3))
        ]
    assert packed_batches == [
        {"shard": [0, 2], "marks": [[-7] * n, [-7, -7]]} for n in (2, 1)
    ]


def test_duplicate_filter_has_few_false_positives_as_bitmap_fills(spark):
    lines = make_stored_lines(spark, 0, 20_400, "id % 20000")
    candidates = DuplicateHashFilter(lines, 100).flag(lines).filter("suspect")
    assert candidates.filter("line_no % 20000 < 400").count() == 800
    assert candidates.count() < 800 + 0.02 * 19_600


def test_filter_new_lines_shuffles_only_possible_ledger_matches(session):
    ledger = make_stored_lines(session, 0, 5000)
    incoming = make_stored_lines(session, 4900, 9000)
    with limits(session, unsifted_bytes=1):
        new_lines = filter_new_lines(incoming, ledger)
    summary = new_lines.agg(count("*"), F.min("line_no"))
    assert (
        new_lines.columns == incoming.columns
        and max(collect_shuffle_metrics(summary)) < 200
    )
    assert_rows(summary, [(4000, 5000)])


@pytest.fixture(scope="module")
def shown(spark):
    rows = [(1, 10, "P0", 1), (2, 99, "P0", 0), (3, 10, "P99", 0)]
    offers = create_small_table(
        spark, rows, "offer_id long, customer_id long, product_id string, bought int"
    )
    return offers.withColumn("shown_at", lit("2024-05-01").cast("timestamp_ntz"))
