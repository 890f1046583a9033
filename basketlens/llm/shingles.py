"""Compute sets of word shingles as 64-bit hashes, and count the shingles unique to each document."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from basketlens.functions.arrays import concat_ranges
from basketlens.llm.texts import (
    MEGABYTE,
    lengths_to_offsets,
    split_at_offsets,
    map_batches,
    map_texts,
    parent_indices,
    split_words,
    text_batches,
    utf8_bytes,
    valid_text,
)
from basketlens.runtime import compute_num_parts, compute_num_tasks

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BYTES_PER_BUCKET = 8 * MEGABYTE
_BUCKETS_PER_TASK = 2
_SHARED_ROW_SENTINEL = 0xFFFF
_DOC_METADATA_DTYPE = np.dtype([("doc_id", "<i8"), ("size", "<i8"), ("digest", "V16")])


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text in a batch, as a flat array with per-text offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each text's shingle set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(self.hashes[a:b])
            for a, b in itertools.pairwise(self.bounds.tolist())
        ]


def shingle(texts: pa.Array, n_words: int) -> ShingleSets:
    """Hash the ``n_words``-word shingles of each ASCII-lowercased text. A shorter text yields one shingle."""
    words, word_offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that its shingles do not extend into the next text.
    lengths = np.diff(word_offsets)
    starts = lengths_to_offsets(lengths + n_words - 1)
    padded = np.zeros(starts[-1] + n_words, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(n_words):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32

    n_shingles = np.maximum(lengths - n_words + 1, lengths > 0)
    hashes = hashes[concat_ranges(starts[:-1], n_shingles)]
    offsets = lengths_to_offsets(n_shingles)
    for start, end in itertools.pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_duplicate = np.zeros(len(hashes) + 1, bool)
    is_duplicate[1:-1] = hashes[1:] == hashes[:-1]
    is_duplicate[offsets] = False
    return ShingleSets(
        hashes[~is_duplicate[:-1]],
        offsets - np.searchsorted(np.flatnonzero(is_duplicate), offsets),
    )


def shingle_sets(docs: DataFrame, n_words: int) -> DataFrame:
    """Return each ``doc_id`` with the ``digest`` and the hashes (``tokens``) of its shingle set."""

    def shingle_batch(texts: pa.Array) -> tuple:
        sets = shingle(texts, n_words)
        return sets.digests(), pa.ListArray.from_arrays(
            sets.bounds, sets.hashes.view(np.int64)
        )

    return map_texts(docs, lambda: shingle_batch, "digest binary, tokens array<bigint>")


def count_private_shingles(docs: DataFrame, n_words: int) -> DataFrame:
    """Return each row's ``doc_id``, set ``size`` and ``digest``, and ``n_private``, its count of unshared shingles.

    This is the only step that shuffles every shingle in the corpus, so each is packed into six bytes:
    32 bits of its hash and its row index within the batch. The remaining hash bits select a bucket of
    bounded size. A hash collision can only make a shingle look shared, so ``n_private`` is a lower bound.

    A retried task may batch its rows differently. All of a task's document metadata (``roster``) is therefore
    shuffled together, so each row is reported once and counts only apply to the batch they were computed for.
    """
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = compute_num_parts(n_bytes, _TEXT_BYTES_PER_BUCKET)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for batch, texts in text_batches(batches, 4 * MEGABYTE):
            yield _partition_shingles(
                batch["doc_id"].to_numpy(),
                shingle(texts, n_words),
                n_buckets,
                partition_id,
            )

    reply_schema = "origin bigint, batch binary, roster binary, rows binary"
    packed_df = map_batches(
        docs.select("doc_id", valid_text()),
        partition_batches,
        f"bucket int, {reply_schema}, keys binary",
    )
    # Buckets are equal in size, so round-robin assignment balances tasks better than hash partitioning.
    n_tasks = compute_num_tasks(docs.sparkSession, n_buckets, 1, _BUCKETS_PER_TASK)
    by_bucket = packed_df.repartitionById(n_tasks, "bucket").groupBy("bucket")
    by_batch = (
        by_bucket.applyInArrow(_find_private_shingle_rows, reply_schema)
        .repartition("origin")
        .groupBy("origin", "batch")
    )
    return by_batch.applyInArrow(
        _aggregate_private_counts,
        "doc_id bigint, size bigint, digest binary, n_private bigint",
    )


def _partition_shingles(
    doc_ids: np.ndarray, sets: ShingleSets, n_buckets: int, partition_id: int
) -> pa.RecordBatch:
    """Pack a batch's shingles into one record per bucket, plus one record of document metadata.

    A shingle shared within the batch is emitted once with a sentinel row index, limiting skew from frequent ones.
    """
    doc_metadata = np.array(
        list(zip(doc_ids, np.diff(sets.bounds), sets.digests())), _DOC_METADATA_DTYPE
    ).tobytes()
    order = np.argsort(sets.hashes)
    hashes = sets.hashes[order]
    row_indices = parent_indices(sets.bounds).astype(np.uint16)[order]
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    row_indices[~is_first[1:]] = _SHARED_ROW_SENTINEL
    hashes = hashes[is_first[:-1]]
    row_indices = row_indices[is_first[:-1]]

    bucket_ids = ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    offsets = np.append(starts, [len(hashes)] * 2)
    return pa.record_batch(
        {
            "bucket": np.append(bucket_ids[starts], partition_id % n_buckets).astype(
                np.int32
            ),
            "origin": [partition_id] * (len(starts) + 1),
            "batch": [xxhash.xxh3_128_digest(doc_metadata)] * (len(starts) + 1),
            "roster": [b""] * len(starts) + [doc_metadata],
            "rows": split_at_offsets(row_indices, offsets),
            "keys": split_at_offsets(hashes.astype(np.uint32), offsets),
        }
    )


def _unpack_column(
    parcels: pa.Table, column: str, dtype: type | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(parcels[column].combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _find_private_shingle_rows(parcels: pa.Table) -> pa.Table:
    """For each packed record in a bucket, return the row indices of its shingles that occur only once."""
    (keys, offsets), (row_indices, _) = _unpack_column(
        parcels, "keys", np.uint32
    ), _unpack_column(parcels, "rows", np.uint16)
    sorted_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    duplicates = np.flatnonzero((sorted_keys[1:] ^ sorted_keys[:-1]) >> 32 == 0)
    is_private = row_indices != _SHARED_ROW_SENTINEL
    is_private[sorted_keys[duplicates].astype(np.uint32)] = is_private[
        sorted_keys[duplicates + 1].astype(np.uint32)
    ] = False
    private_rows = split_at_offsets(
        row_indices[is_private],
        offsets - np.searchsorted(np.flatnonzero(~is_private), offsets),
    )
    return parcels.select(["origin", "batch", "roster"]).append_column(
        "rows", private_rows
    )


def _aggregate_private_counts(replies: pa.Table) -> pa.Table:
    """Count the private shingles of each row in a batch."""
    doc_metadata = _unpack_column(replies, "roster", _DOC_METADATA_DTYPE)[0]
    row_indices = _unpack_column(replies, "rows", np.uint16)[0]
    return pa.table(
        {
            "doc_id": doc_metadata["doc_id"].copy(),
            "size": doc_metadata["size"].copy(),
            "digest": pa.array(doc_metadata["digest"].tolist(), pa.binary()),
            "n_private": np.bincount(row_indices, minlength=len(doc_metadata))[
                : len(doc_metadata)
            ],
        }
    )
