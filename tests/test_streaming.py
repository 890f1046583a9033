"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries or failure points."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from basketlens.queries import streams_sql
from basketlens.runtime import session_option
from basketlens.streaming.feeds import JOBS, create_job_from_tables
from tests import brute_force, shop
from tests.helpers import assert_rows, run_sql, stopping
from tests.shop import NOON, as_deliveries, as_purchases, make_line
from tests.test_queries_against_brute_force import EXPECTED


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_option(spark, "spark.sql.shuffle.partitions", "2"):
        yield


class StreamJobHarness:
    """Feed a streaming job one file at a time, recreating the job on each run to simulate a process restart."""

    def __init__(self, spark, name: str, base_dir: Path, **static_tables: list[dict]):
        self.spark = spark
        self.job = JOBS[name]
        self.folder = base_dir
        self.n_files = 0
        for table in self.job.static_inputs:
            shop.write_table(
                base_dir / f"{table}.parquet", table, static_tables.get(table, [])
            )

    def receive(self, rows: list[dict]) -> None:
        self.n_files += 1
        shop.write_table(
            self.folder / f"{self.job.feed}.parquet/{self.n_files}.parquet",
            self.job.feed,
            rows,
        )

    def catch_up(self):
        return create_job_from_tables(
            self.job, self.spark, str(self.folder), f"{self.folder}/out", 1
        ).catch_up()

    def set_aside(self):
        return self.spark.read.parquet(f"{self.folder}/out/set_aside").select(
            "delivery_no", "reason"
        )


@pytest.mark.parametrize("name", JOBS)
def test_result_is_invariant_to_ordering_batching_failures_and_replays(
    spark, table_sets, tmp_path, name
):
    tables = shop.make_edge_case_tables()
    harness = StreamJobHarness(spark, name, tmp_path, **tables)
    events = tables[harness.job.feed][::-1]
    # Read the latest deliveries first, then the rest in random order.
    events[120:] = random.Random(1).sample(events[120:], len(events[120:]))

    harness.receive(events[:120])
    harness.catch_up()
    harness.receive(events[120:250])
    for after_publishing in (False, True):
        with stopping("tables", after_publishing), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            harness.catch_up()
    harness.receive(events[250:])

    data_dir = table_sets["awkward"]
    query_name = f"stream_{name}"
    if query_name in EXPECTED:
        assert_rows(
            harness.catch_up(),
            EXPECTED[query_name](brute_force.load(data_dir)),
            tolerance=1e-7,
        )
    else:
        assert_rows(
            harness.catch_up(),
            run_sql(getattr(streams_sql, query_name.upper()), data_dir),
        )


def test_malformed_events_are_quarantined_once_and_signed_zero_prices_are_deduplicated(
    spark, tmp_path
):
    harness = StreamJobHarness(spark, "clean_purchases", tmp_path)
    harness.receive(
        as_deliveries(
            [None, make_line(1, "A", None), make_line(1, "A", unit_price=0.0)]
        )
    )
    harness.catch_up()
    harness.receive(
        as_deliveries(
            [make_line(1, "A", unit_price=-0.0), make_line(1, "A", -1)], first=4
        )
    )

    assert harness.catch_up().count() == 1
    assert_rows(harness.set_aside(), [(1, "no properties"), (2, "no quantity")])


def test_lateness_depends_only_on_per_event_delay(spark, tmp_path):
    harness = StreamJobHarness(spark, "hourly_purchases", tmp_path)
    next_year = NOON.replace(year=2025)
    next_day = NOON.replace(day=2)
    harness.receive(as_deliveries([make_line(1, "A", invoice_date=next_year)]))
    harness.catch_up()
    invalid = [
        make_line(1, "B", received_at=next_day.replace(second=1)),
        make_line(1, "C", invoice_date="soon"),
    ]
    harness.receive(
        as_deliveries([*invalid, make_line(1, "B", 2, received_at=next_day)], first=2)
    )

    assert_rows(
        harness.catch_up(), [(next_year, "FR", 1, 1, 1.0), (NOON, "FR", 1, 2, 2.0)]
    )
    assert_rows(harness.set_aside(), [(2, "too late"), (3, "undated")])


def test_catalog_upsert_keeps_earliest_delivery_when_read_out_of_order(spark, tmp_path):
    harness = StreamJobHarness(
        spark, "catalog_upsert", tmp_path, purchases=as_purchases([make_line(1, "OLD")])
    )
    for first_delivery_no, text in ((50, "SECOND"), (90, "THIRD"), (10, None)):
        harness.receive(
            as_deliveries(
                [make_line(1, p, description=text) for p in ("NEW", "OLD")],
                first_delivery_no,
            )
        )
        catalog_df = harness.catch_up()
    assert_rows(
        catalog_df, [("OLD", "THING OLD", "history", None), ("NEW", None, "stream", 10)]
    )


def test_earlier_delivery_supersedes_cold_start_exit(spark, tmp_path):
    harness = StreamJobHarness(spark, "cold_start_exits", tmp_path)
    for first_delivery_no, products, exit_no in (
        (10, "ABC", None),
        (20, "DEF", 21),
        (1, "GHI", 11),
        (5, "AE", 6),
    ):
        harness.receive(
            as_deliveries(
                [make_line(1, product) for product in products], first_delivery_no
            )
        )
        assert_rows(
            harness.catch_up().select("customer_id", "delivery_no"),
            [(1, exit_no)] * bool(exit_no),
        )


def test_recommendations_are_deleted_when_customer_has_bought_all_products(
    spark, tmp_path
):
    history = as_purchases([make_line(1, "A"), make_line(2, "B")])
    harness = StreamJobHarness(
        spark, "refresh_recommendations", tmp_path, purchases=history
    )
    harness.receive(
        as_deliveries(
            [make_line(1, "B"), make_line(3, "A"), make_line(4, "NOT IN THE CATALOG")]
        )
    )
    assert_rows(
        harness.catch_up().select("customer_id", "product_id"), [(2, "A"), (3, "B")]
    )
