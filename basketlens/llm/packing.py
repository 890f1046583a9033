"""Pack tokenized documents into as few training sequences as possible.

Spark builds a histogram of piece lengths, which has one entry per length regardless of corpus size.
A single bin-packing plan for the whole corpus is computed from that histogram. Spark then ranks the pieces
by length and maps each rank to a sequence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from basketlens.llm.bin_patterns import (
    BinPattern,
    best_fit_decreasing,
    reduce_by_dominance,
)
from basketlens.llm.encoding import Encoder, read_tokenizer
from basketlens.llm.expressions import int_div
from basketlens.llm.scratch import materialize_stage
from basketlens.llm.texts import (
    MEGABYTE,
    lengths_to_offsets,
    split_at_offsets,
    map_batches,
    parent_indices,
    broadcast_model,
    text_batches,
    valid_text,
)
from basketlens.operators.ordering import build_axis
from basketlens.runtime import create_small_table

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENTS_SCHEMA = (
    "length bigint, first_position bigint, n_pieces bigint, per_sequence bigint,"
    " first_sequence bigint, first_offset bigint, fixed boolean"
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents with ``tokenize_pieces`` and pack the result with ``pack_pieces``."""
    return pack_pieces(
        tokenize_pieces(docs, capacity, tokenizer_path, eos_id), capacity
    )


def tokenize_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row of ``docs(doc_id, text)``, append ``eos_id`` and split into pieces that fit a sequence.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the others are
    full. Null or empty text produces one piece containing only ``eos_id``. Rows with null or duplicate ids are
    processed like any others. ``tokenizer_path`` is passed to ``read_tokenizer``.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian unsigned 32-bit token ids.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, got {capacity}")
    get_encoder = broadcast_model(
        docs.sparkSession, read_tokenizer(tokenizer_path), Encoder
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, 2 * MEGABYTE):
            encoded = get_encoder().encode(texts)
            token_offsets = encoded.token_bounds[encoded.text_bounds]
            ids = np.insert(encoded.ids(), token_offsets[1:], eos_id)
            n_tokens = np.diff(token_offsets) + 1
            piece_offsets = lengths_to_offsets(-(-n_tokens // capacity))
            doc_indices = parent_indices(piece_offsets)
            piece = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            end = (n_tokens[doc_indices] - 1) % capacity + 1 + piece * capacity
            length = np.minimum(end, capacity)
            columns = {
                "piece": piece.astype(np.int32),
                "start": end - length,
                "length": length,
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    **columns,
                    "ids": split_at_offsets(ids, lengths_to_offsets(length)),
                }
            )

    return map_batches(
        docs.select(col("doc_id").cast("long"), valid_text()),
        tokenize_batches,
        _PIECES_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row from ``tokenize_pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and filled from offset 0, both without gaps. ``fixed`` marks those that
    the dominance reduction proved to be part of an optimal packing. Pieces of equal length are placed in
    order of ``doc_id``.
    """
    staged = pieces.select("doc_id", "piece", "start", "length", "ids")
    staged = materialize_stage(
        staged.withColumn("row", monotonically_increasing_id()), "pieces"
    )
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, n_pieces in staged.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{n_pieces} pieces do not have 1 to {capacity} tokens")
        counts[length] = n_pieces

    fixed_patterns, remaining_counts = reduce_by_dominance(counts)
    plan = _iter_placements(
        [*fixed_patterns, *best_fit_decreasing(remaining_counts)],
        len(fixed_patterns),
        counts,
    )
    placements = broadcast(
        create_small_table(pieces.sparkSession, plan, _PLACEMENTS_SCHEMA)
    )
    ranked = build_axis(
        staged.select("length", "doc_id", "row"), ["length", "doc_id", "row"]
    ).frame
    relative_rank = col("position") - col("first_position")
    assignments = ranked.join(placements, "length").filter(
        (relative_rank >= 0) & (relative_rank < col("n_pieces"))
    )
    assignments = assignments.select(
        "row",
        (col("first_sequence") + int_div(relative_rank, col("per_sequence"))).alias(
            "sequence_id"
        ),
        (
            col("first_offset") + relative_rank % col("per_sequence") * col("length")
        ).alias("offset"),
        "fixed",
    )
    return staged.join(assignments.hint("shuffle_hash"), "row").drop("row")


def _iter_placements(
    patterns: Sequence[BinPattern], n_fixed: int, counts: np.ndarray
) -> Iterator[tuple]:
    """Yield the range of ranked pieces assigned to each pattern and piece length."""
    next_position = lengths_to_offsets(counts).tolist()
    sequence_id = 0
    for pattern_index, (contents, n_sequences) in enumerate(patterns):
        offset = 0
        for length, per_sequence in contents:
            n_pieces = per_sequence * n_sequences
            yield length, next_position[
                length
            ], n_pieces, per_sequence, sequence_id, offset, pattern_index < n_fixed
            next_position[length] += n_pieces
            offset += length * per_sequence
        sequence_id += n_sequences


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build training rows of ``sequence_id, n_tokens, ids``, with ``pieces`` metadata for attention masks."""
    piece_struct = struct("offset", "length", "doc_id", "piece", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece_struct)).alias("pieces"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        aggregate(
            "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
        ).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
