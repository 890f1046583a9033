"""Test source mixing against a reference earliest-deadline-first scheduler and its deviation bound."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from basketlens.llm.mixing import mix_sources, temperature_weights
from tests.llm.corpora import table

SCHEMA = "doc_id bigint, source string, text string"


def reference_schedule(weights, n_blocks):
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    schedule, counts = [], Counter()
    while True:
        released = [
            name
            for name in shares
            if math.floor(counts[name] / shares[name]) <= len(schedule)
        ]
        next_source = min(
            released,
            key=lambda name: (math.ceil((counts[name] + 1) / shares[name]), name),
        )
        if counts[next_source] == n_blocks[next_source]:
            return schedule
        schedule.append(next_source)
        counts[next_source] += 1


@pytest.mark.parametrize(
    "weights",
    [{"a": 7, "b": 2, "c": 2}, {"a": 50, **dict.fromkeys("bcdefghijk", 5), "l": 1}],
)
def test_schedule_is_earliest_deadline_first(spark, weights):
    rows = [
        (100 * i + n, name, "x") for i, name in enumerate(weights) for n in range(100)
    ]
    mixed = mix_sources(
        table(spark, rows, SCHEMA), weights, block_size=1, size=lit(1)
    ).collect()
    selected = sorted((row for row in mixed if row.selected), key=lambda row: row.slot)
    assert [row.source for row in selected] == reference_schedule(
        weights, dict.fromkeys(weights, 100)
    )
    assert all(row.release <= row.slot < row.deadline for row in mixed)
    assert len({row.slot for row in mixed}) == len(mixed) == len(rows)


def test_slots_are_contiguous_and_deviation_is_below_one_block(spark, draw):
    sources = draw.choices(["hot", "b", "c", "tiny", None], [60, 20, 15, 3, 2], k=900)
    lengths = [60_000, 0, *(draw.randint(0, 900) for _ in sources[2:])]
    rows = [
        (i, source, "x" * n or None)
        for i, (source, n) in enumerate(zip(sources, lengths))
    ]
    weights = {"hot": 4, "b": 3, "c": 2, None: 1, "absent": 5}
    mixed = mix_sources(
        table(spark, rows, SCHEMA), weights, block_size=500, epochs=2
    ).collect()

    total_lengths = Counter()
    for row in mixed:
        total_lengths[row.doc_id, row.epoch] += row.length
    assert total_lengths == {
        (i, epoch): max(n, 1) for i, n in enumerate(lengths) for epoch in (0, 1)
    }
    source_by_slot = {
        row.slot: row.source if row.source in weights else None
        for row in mixed
        if row.selected
    }
    assert (
        sorted(source_by_slot) == list(range(len(source_by_slot)))
        and len(source_by_slot) > 500
    )
    counts = Counter()
    for slot in range(len(source_by_slot)):
        counts[source_by_slot[slot]] += 1
        assert all(
            abs(counts[name] - Fraction(weights[name], 10) * (slot + 1)) < 1
            for name in ("hot", "b", "c", None)
        )
    rerun_df = mix_sources(
        table(spark, rows[::-1], SCHEMA).repartition(3),
        weights,
        block_size=500,
        epochs=2,
    )
    assert set(rerun_df.collect()) == set(mixed)


def test_temperature_weights_downweight_largest_source_and_cover_all_sources(spark):
    sizes = [
        ("hot", 6400),
        ("b", 1600),
        (None, 100),
        *((f"s{n}", 1) for n in range(1500)),
    ]
    weights = temperature_weights(
        table(spark, sizes, "source string, size bigint"), block_size=100
    )
    expected = {"hot": 9, "b": 5, None: 1} | {f"s{n}": 1 for n in range(1500)}
    assert {row.source: row.parts for row in weights.collect()} == expected


def test_long_tail_sources_get_individual_weights_and_deadlines(spark):
    sizes = {"hot": 600, **{f"s{n}": 1 + n % 3 for n in range(600)}}
    docs = table(
        spark,
        [(i, source, "x" * n) for i, (source, n) in enumerate(sizes.items())],
        SCHEMA,
    )
    scale = sum(sizes.values()) / sum(map(math.sqrt, sizes.values()))
    quotas = {
        source: min(n, math.ceil(scale * math.sqrt(n))) for source, n in sizes.items()
    }
    mixed = mix_sources(docs, block_size=1).collect()
    selected = sorted((row.slot, row.source) for row in mixed if row.selected)
    assert selected == list(enumerate(reference_schedule(quotas, sizes)))
    assert {row.source for row in mixed if not row.selected} == {"hot"}
    assert all(row.weight == quotas[row.source] / sum(quotas.values()) for row in mixed)
    assert all(row.release <= row.slot < row.deadline for row in mixed)


@pytest.mark.parametrize("rare", ["rare", None])
def test_large_mix_retains_rare_source(spark, rare):
    sizes = {"hot": 4000, **{f"s{n}": 400 + n for n in range(19)}, rare: 1}
    docs = table(
        spark,
        [(i, source, "x" * n) for i, (source, n) in enumerate(sizes.items())],
        SCHEMA,
    )
    mixed = mix_sources(docs, block_size=1).collect()
    selected_counts = Counter(row.source for row in mixed if row.selected)
    assert selected_counts.total() > 8000 and selected_counts["hot"] < 2000
    assert all(
        selected_counts[source] == n for source, n in sizes.items() if source != "hot"
    )
    assert all(row.release <= row.slot < row.deadline for row in mixed)
    assert sorted(row.slot for row in mixed if row.selected) == list(
        range(selected_counts.total())
    )


def test_long_cycle_is_earliest_deadline_first(spark, draw):
    weights = {
        "hot": 15_001,
        **{f"s{n}": draw.randint(1, 2 ** (n % 13)) for n in range(39)},
        "warm": 5000,
    }
    docs = table(
        spark,
        [(i, source, "x" * n) for i, (source, n) in enumerate(weights.items())],
        SCHEMA,
    )
    selected = (
        mix_sources(docs, weights, block_size=1)
        .filter("selected")
        .select("slot", "source")
        .collect()
    )
    assert sorted(selected) == list(enumerate(reference_schedule(weights, weights)))


def test_handles_null_and_duplicate_ids_and_unweighted_sources(spark):
    docs = table(
        spark,
        [
            (None, "a", "x"),
            (1, "a", "x"),
            (1, "a", "x"),
            (2, "b", "x"),
            (3, None, None),
        ],
        SCHEMA,
    )
    mixed = mix_sources(docs, {"a": 1, "b": 0}).collect()
    assert Counter((row.doc_id, row.selected, row.slot) for row in mixed) == Counter(
        [
            (None, True, 0),
            (1, True, 0),
            (1, True, 0),
            (2, False, None),
            (3, False, None),
        ]
    )
    assert not any(row.selected for row in mix_sources(docs, {}).collect())
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(docs, {"a": 0.5})


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, [], SCHEMA)).collect() == []
