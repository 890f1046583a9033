"""A cheap deduplication prefilter, so that only candidate duplicate lines need a full comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    ifnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from basketlens.runtime import input_size_exceeds, compute_num_tasks
from basketlens.settings import Limits
from basketlens.sources.tables import PURCHASE_FIELDS

_MARKS_PER_TASK = (100_000, 500_000)
_MARKS_PER_STEP = 2_000_000
# A unique line is a false positive only if all its bits are set, which stays rare as the bitmap fills.
_BITS_PER_FINGERPRINT = 4


def should_prefilter(lines: DataFrame) -> bool:
    """Return whether the input files are large enough that extra scans cost less than a full shuffle."""
    return not lines.isStreaming and input_size_exceeds(
        lines, Limits.of(lines.sparkSession).unsifted_bytes
    )


def _group_fingerprints_by_shard(packed_keys: np.ndarray) -> pa.RecordBatch:
    """Group fingerprints by shard, keeping at most two occurrences of each.

    Each key holds the shard in its high 32 bits and the fingerprint in its low 32 bits.
    """
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    capped_keys = np.repeat(unique_keys, np.minimum(counts, 2))
    shards, offsets = np.unique(capped_keys >> 32, return_index=True)
    fingerprints = pa.ListArray.from_arrays(
        np.append(offsets, len(capped_keys)), capped_keys.astype(np.int32)
    )
    return pa.record_batch({"shard": shards.astype(np.int32), "marks": fingerprints})


def _pack_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(
            batch["shard"].to_numpy().astype(np.int64) << 32
            | batch["mark"].to_numpy().view(np.uint32)
        )
        n_buffered += len(batch)
        if n_buffered >= _MARKS_PER_STEP:
            yield _group_fingerprints_by_shard(np.concatenate(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _group_fingerprints_by_shard(np.concatenate(buffer))


class DuplicateHashFilter:
    """A blocked Bloom filter of the line hashes that occur more than once.

    Each line's hash determines a shard and a 32-bit fingerprint (the ``mark`` column). Fingerprints are
    shuffled as arrays, and the shard count scales to keep each shard small, so per-task memory is
    independent of both the file split size and the table size.
    """

    def __init__(self, lines: DataFrame, n_words: int):
        self.n_words = n_words
        self.n_shards = compute_num_tasks(
            lines.sparkSession, lines.count(), *_MARKS_PER_TASK
        )
        packed = (
            self._marked(lines)
            .select("shard", "mark")
            .mapInArrow(_pack_fingerprints, "shard int, marks array<int>")
        )
        fingerprints = packed.repartitionById(self.n_shards, "shard").select(
            "shard", explode("marks").alias("mark")
        )
        duplicates = (
            fingerprints.groupBy("shard", "mark").count().filter(col("count") > 1)
        )
        word_idx, mask = self._place()
        self.bitmap = duplicates.groupBy(word_idx.alias("word")).agg(
            bit_or(mask).alias("bits")
        )

    def _marked(self, lines: DataFrame) -> DataFrame:
        hash_parts = {
            "shard": pmod("hash", lit(self.n_shards)),
            "mark": shiftright("hash", 32),
        }
        hashed = lines.withColumn("hash", xxhash64(*PURCHASE_FIELDS))
        return hashed.withColumns(
            {name: part.cast("int") for name, part in hash_parts.items()}
        )

    def _place(self) -> tuple[Column, Column]:
        """Return the bitmap word index and bit mask for a shard and fingerprint."""
        word_idx = pmod(shiftright(xxhash64("shard", "mark"), 32), lit(self.n_words))
        return word_idx, expr(
            " | ".join(
                f"shiftleft(1L, shiftright(mark, {6 * n}) & 63)"
                for n in range(_BITS_PER_FINGERPRINT)
            )
        )

    def flag(self, lines: DataFrame) -> DataFrame:
        """Add a ``suspect`` column that is true for every duplicated line and for occasional false positives."""
        word_idx, mask = self._place()
        joined = (
            self._marked(lines)
            .withColumn("word", word_idx)
            .join(broadcast(self.bitmap), "word", "left")
        )
        return joined.select(
            *lines.columns,
            (ifnull("bits", lit(0)).bitwiseAND(mask) == mask).alias("suspect"),
        )
