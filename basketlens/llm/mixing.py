"""Interleave sources at target weights with proportionate-fair (Pfair) scheduling, using only built-in functions.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. With weight ``w``,
block ``j`` (zero-based) is released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Slots
are assigned to released blocks in earliest-deadline-first (EDF) order. After any ``t`` slots, every source has
contributed more than ``w t - 1`` and fewer than ``w t + 1`` blocks.

Weights are integers, so the schedule repeats with a period equal to their sum. One cycle is computed
in parallel by recursively bisecting slot ranges; the slots of later blocks are derived arithmetically.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from basketlens.llm.expressions import int_div
from basketlens.llm.scratch import materialize_narrow_stage
from basketlens.llm.texts import text_or_empty
from basketlens.operators.ordering import add_running_total
from basketlens.operators.sets import join_null_safe
from basketlens.runtime import materialize, create_small_table
from basketlens.settings import DEFAULT_SEED

Weights = Mapping[str | None, int]

_TURNS_PER_RUN = 4096
_HALVINGS_PER_SHUFFLE = 6


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    block_size: int = 8192,
    size: Column | None = None,
    epochs: int = 1,
    exponent: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Interleave the sources of ``docs(doc_id, source, text)``, assigning each document segment a stream position.

    The mix ends when the first source is exhausted; later segments are returned with ``selected`` set to false.
    Deadline ties are broken by source name. Rows with null or duplicate ids are scheduled like
    any others.

    Args:
        weights: integer weights per source, such as ``{"web": 7, "books": 3}``. The schedule needs one row per
            unit of weight after dividing by the GCD. The key None groups the null source with all unlisted
            sources. A source without a positive weight is never selected, and one without documents is ignored.
            Defaults to ``temperature_weights``.
        block_size: the size of a block, in the same units as ``size``.
        size: the size of a document, by default its character count. Nulls and values below 1 count as 1.
        epochs: the maximum number of passes over a source, which is reshuffled for each pass.
        exponent: see ``temperature_weights``.

    Returns one row per document, epoch and overlapping block: ``doc_id, source, epoch``, the
    segment's ``start, length``, the source's ``weight``, the ``block`` with its ``release``,
    ``deadline`` and ``slot``, the segment's ``position`` in the stream, and ``selected``.
    """
    if block_size < 1 or epochs < 1:
        raise ValueError(
            f"block_size and epochs must be positive, got {block_size} and {epochs}"
        )
    doc_size = greatest(
        (length(text_or_empty()) if size is None else size).cast("long"), lit(1)
    )
    sizes = materialize(
        docs.select("doc_id", col("source").cast("string"), doc_size.alias("size")),
        "sizes",
    )
    if weights is None:
        source_groups = temperature_weights(
            sizes, block_size, exponent
        ).withColumnRenamed("source", "lane")
        sizes = sizes.withColumn("lane", col("source"))
    else:
        sizes, source_groups = _assign_source_lanes(sizes, weights)
    source_groups = source_groups.select(
        "lane",
        "parts",
        _count_blocks(col("size") * epochs, block_size).alias("n_blocks"),
    )
    return _schedule_blocks(
        _split_into_blocks(sizes, block_size, epochs, seed),
        materialize(source_groups, "lanes"),
        block_size,
    )


def temperature_weights(
    sizes: DataFrame, block_size: int, exponent: float = 0.5
) -> DataFrame:
    """Compute weights for ``sizes(source, size)`` that downsample large sources without oversampling small ones.

    A source's share of the corpus is proportional to its block count raised to ``exponent``, capped at
    its available blocks. Returns ``source, size, parts`` for every source, including the null source.
    ``parts`` is that share in whole blocks, so a single cycle covers every source's share.
    """
    source_sizes = materialize_narrow_stage(
        sizes.groupBy("source").agg(F.sum("size").alias("size")), "source-sizes"
    )
    n_blocks = _count_blocks(col("size"), block_size)
    # Safe to collect: sources totalling n blocks have fewer than sqrt(2 n) distinct block counts.
    histogram = source_sizes.groupBy(n_blocks).count().collect()
    scale = sum(n * n_sources for n, n_sources in histogram) / (
        math.fsum(n**exponent * n_sources for n, n_sources in histogram) or 1
    )
    return source_sizes.withColumn(
        "parts", least(n_blocks, ceil(scale * F.pow(n_blocks, float(exponent))))
    )


def _assign_source_lanes(
    sizes: DataFrame, weights: Weights
) -> tuple[DataFrame, DataFrame]:
    """Assign each document to a lane, a group of sources that share one weight.

    Returns ``sizes`` with a ``lane`` column, and ``(lane, parts, size)`` for non-empty lanes with a positive weight.
    """
    if any(not isinstance(weight, int) or weight < 0 for weight in weights.values()):
        raise ValueError(f"weights must be whole numbers from 0, got {dict(weights)}")
    is_listed = col("source").isin([name for name in weights if name is not None])
    sizes = sizes.withColumn("lane", when(is_listed, col("source")))
    group_sizes = {
        group: size
        for group, size in sizes.groupBy("lane").agg(F.sum("size")).collect()
        if weights.get(group)
    }
    divisor = math.gcd(*(weights[group] for group in group_sizes))
    group_rows = [
        (group, weights[group] // divisor, size) for group, size in group_sizes.items()
    ]
    return sizes, create_small_table(
        sizes.sparkSession, group_rows, "lane string, parts bigint, size bigint"
    )


def _count_blocks(size: Column, block_size: int) -> Column:
    return int_div(size + block_size - 1, block_size)


def _release_time(block: Column, weight: Column, period: int) -> Column:
    return call_function("div", block.cast("decimal(19, 0)") * period, weight)


def _deadline(block: Column, weight: Column, period: int) -> Column:
    return call_function(
        "div", (block + 1).cast("decimal(19, 0)") * period + weight - 1, weight
    )


def _split_into_blocks(
    sizes: DataFrame, block_size: int, epochs: int, seed: int
) -> DataFrame:
    """Compute document offsets per lane with a distributed running total, then split at block boundaries."""
    doc_epochs = sizes.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
    with_sort_key = doc_epochs.withColumn(
        "draw", xxhash64(lit(seed), "epoch", "doc_id")
    )
    with_offsets = add_running_total(
        with_sort_key,
        ["lane"],
        ["epoch", "draw", "doc_id", "source", "size"],
        col("size"),
    )
    doc_start = col("before")
    doc_end = col("before") + col("size")
    overlapping_blocks = sequence(
        int_div(doc_start, block_size), int_div(doc_end - 1, block_size)
    )
    block_start = col("block") * block_size
    segment_start = greatest(doc_start, block_start)
    return with_offsets.withColumn("block", explode(overlapping_blocks)).withColumns(
        {
            "start": segment_start - doc_start,
            "length": least(doc_end, block_start + block_size) - segment_start,
            "within": segment_start - block_start,
        }
    )


def _build_edf_cycle(source_groups: DataFrame, period: int) -> DataFrame:
    """Build one EDF cycle, mapping each ``lane`` and block index (``turn``) to its slot in the cycle (``phase``)."""
    weight = col("parts")
    chunk_start = col("first")
    block_index = col("turn")
    chunks = source_groups.withColumn(
        "first", explode(sequence(lit(0), weight - 1, lit(_TURNS_PER_RUN)))
    )
    chunks = chunks.repartition(
        source_groups.sparkSession.sparkContext.defaultParallelism
    )
    blocks = chunks.withColumn(
        "turn",
        explode(sequence(chunk_start, least(chunk_start + _TURNS_PER_RUN, weight) - 1)),
    )
    timing_cols = _release_time(block_index, weight, period).alias(
        "ready_0"
    ), _deadline(block_index, weight, period).alias("deadline")
    scheduled = _assign_edf_spans(
        blocks.select("lane", "turn", *timing_cols, lit(1).alias("load")),
        0,
        (period - 1).bit_length(),
    )
    return scheduled.select("lane", "turn", col("span").alias("phase"))


def _assign_edf_spans(
    blocks: DataFrame, start_level: int, root_level: int
) -> DataFrame:
    """Add the ``span`` of ``2**start_level`` slots, out of ``2**root_level``, in which EDF schedules each block.

    Uses Dekel and Sahni's parallel matching algorithm. A span of ``2**n`` slots takes the earliest-deadline
    pending blocks whose ``ready_n`` is at most its index. In the bottom-up pass, blocks that become ready in a
    span's second half and overflow it are deferred to the next span. In the top-down pass, each span fills its
    first half with the earliest-deadline blocks that are ready for it and assigns the rest to its second half.

    A block that is due in the span where it becomes ready stays there, so higher levels aggregate these blocks
    into one row with their total ``load``. This bounds the number of rows per lane in each window partition.
    """
    end_level = min(start_level + _HALVINGS_PER_SHUFFLE, root_level)

    def fits_in_span(load: Column, span_col: str, level: int) -> Column:
        deadline_window = Window.partitionBy("home", span_col).orderBy(
            "deadline", "lane"
        )
        return (
            F.sum(load).over(deadline_window.rowsBetween(Window.unboundedPreceding, 0))
            <= 2**level
        )

    blocks = blocks.withColumn(
        "home", shiftright(f"ready_{start_level}", end_level - start_level)
    ).repartition("home")
    for level in range(start_level, end_level):
        is_deferred = ~fits_in_span(col("load"), f"ready_{level}", level)
        blocks = blocks.withColumn(
            f"ready_{level + 1}",
            shiftright(col(f"ready_{level}") + is_deferred.cast("int"), 1),
        )

    if end_level == root_level:
        blocks = blocks.withColumn("span", col("home"))
    else:
        blocks = materialize_narrow_stage(blocks, "turns")
        ready_span = col(f"ready_{end_level}")
        due_in_span = col("deadline") <= (ready_span + 1) * 2**end_level
        aggregated = (
            blocks.filter(due_in_span)
            .groupBy(ready_span)
            .agg(F.sum("load").alias("load"), F.max("deadline").alias("deadline"))
        )
        aggregated = aggregated.withColumn(f"joint_{end_level}", lit(True))
        reassigned = _assign_edf_spans(
            blocks.filter(~due_in_span).unionByName(
                aggregated, allowMissingColumns=True
            ),
            end_level,
            root_level,
        )
        reassigned = reassigned.filter(col(f"joint_{end_level}").isNull()).select(
            *blocks.columns, "span"
        )
        blocks = (
            blocks.filter(due_in_span)
            .withColumn("span", ready_span)
            .unionByName(reassigned)
        )
        blocks = blocks.withColumn("home", col("span")).repartition("home")

    for level in reversed(range(start_level, end_level)):
        is_ready = col(f"ready_{level}") <= 2 * col("span")
        in_first_half = is_ready & fits_in_span(
            when(is_ready, col("load")), "span", level
        )
        blocks = blocks.withColumn(
            "span", 2 * col("span") + (~in_first_half).cast("int")
        )
    return blocks


def _schedule_blocks(
    segments: DataFrame, source_groups: DataFrame, block_size: int
) -> DataFrame:
    """Assign each block a slot using its lane's integer weight (``parts``) and ``n_blocks``."""
    period = source_groups.agg(F.sum("parts")).first()[0] or 0
    block = col("block")
    weight = col("parts")
    cycle = materialize_narrow_stage(_build_edf_cycle(source_groups, period), "cycle")
    slot = int_div(block, weight) * period + col("phase")

    def with_phase(blocks: DataFrame, how: str) -> DataFrame:
        return join_null_safe(
            blocks.withColumn("turn", block % weight), cycle, ["lane", "turn"], how
        )

    first_missing = with_phase(
        source_groups.withColumnRenamed("n_blocks", "block"), "inner"
    )
    n_slots = first_missing.agg(F.min(slot)).first()[0] or 0
    scheduled = with_phase(
        join_null_safe(segments, source_groups, ["lane"], "left"), "left"
    )
    return scheduled.select(
        *("doc_id", "source", "epoch", "start", "length"),
        coalesce(try_divide(weight, lit(period)), lit(0.0)).alias("weight"),
        "block",
        _release_time(block, weight, period).alias("release"),
        _deadline(block, weight, period).alias("deadline"),
        slot.alias("slot"),
        (slot * block_size + col("within")).alias("position"),
        coalesce(slot < n_slots, lit(False)).alias("selected"),
    )
