"""Helpers for mapping functions over documents in size-bounded Arrow batches and accessing their raw bytes."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from basketlens.runtime import scoped_broadcast
from basketlens.settings import Limits

T = TypeVar("T")
U = TypeVar("U")

MEGABYTE = 1 << 20
MAX_BATCH_ROWS = 30_000

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def valid_text(name: str = "text") -> Column:
    """Cast a column to an Arrow-safe string, converting invalid UTF-8 to the replacement character."""
    return make_valid_utf8(col(name).cast("string")).alias(name)


def broadcast_model(
    spark: SparkSession, model: T, prepare: Callable[[T], U]
) -> Callable[[], U]:
    """Broadcast a model whose size is bounded by its parameters; return a task-side getter for ``prepare(model)``.

    The model is prepared once per Python worker, so all of the worker's tasks reuse its tables and caches.
    """
    serialized = cloudpickle.dumps(model)
    limit = Limits.of(spark).broadcast_bytes
    if len(serialized) > limit:
        raise ValueError(
            f"the model takes {len(serialized)} bytes; fit a smaller one or raise broadcast_bytes"
        )
    broadcast = scoped_broadcast(spark, {"packed": serialized})

    def get_prepared_model() -> U:
        cache = broadcast.value
        if "prepared" not in cache:
            cache["prepared"] = prepare(pickle.loads(cache["packed"]))
        return cache["prepared"]

    return get_prepared_model


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MEGABYTE
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield batch slices and their null-filled texts, each at most ``max_bytes`` of text excluding its last row."""
    for batch in batches:
        texts = batch["text"].fill_null("")
        _, offsets = utf8_bytes(texts)
        start = 0
        while start < len(texts):
            end = int(
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right")
            )
            n_rows = min(end - start, len(texts) - start, MAX_BATCH_ROWS)
            yield batch.slice(start, n_rows), texts.slice(start, n_rows)
            start += n_rows


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on text rows. An unset Arrow batch size is set to 8 MB for the rest of the session.

    Spark defaults to 64 MB batches, and the executor and its Python worker hold several off-heap copies of each.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_CONF, conf.get(_BATCH_BYTES_CONF, "8m"))
    return df.mapInArrow(func, schema)


def map_texts(
    docs: DataFrame,
    get_transform: Callable[[], Callable[[pa.Array], Sequence]],
    columns_ddl: str,
    keep: Sequence[str] = ("doc_id",),
    max_bytes: int = MEGABYTE,
) -> DataFrame:
    """Return the ``keep`` columns and the new columns in ``columns_ddl`` for every row, without a shuffle.

    ``get_transform``, usually from ``broadcast_model``, returns a function mapping a text batch to the new columns.
    """
    added_schema = DataType.fromDDL(columns_ddl)
    arrow_types = to_arrow_schema(added_schema).types
    keep = [name for name in keep if name.lower() not in added_schema.names]
    input_df = docs.select(valid_text(), *(name for name in keep if name != "text"))
    schema = StructType([*input_df.select(*keep).schema.fields, *added_schema.fields])

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, max_bytes):
            results = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(get_transform()(texts), arrow_types)
            ]
            yield pa.record_batch(
                [*(batch[name] for name in keep), *results], schema.names
            )

    return map_batches(input_df, transform_batches, schema)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and value offsets of a string or binary array that has no nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        texts.offset + len(texts) + 1,
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(
    values: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow array with one binary or string value per slice."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive slices to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the slice that each element belongs to, given the slice ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and per-text offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    return words.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )
