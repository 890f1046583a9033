"""A growing basis with one row per product, stored as a local array or a DataFrame of slices.

Both implementations start from the same random columns and support the same four operations:

* ``inner_products(width)``: return the inner products of all columns with the last ``width`` columns.
* ``append_image(width)``: append R^T R times the last ``width`` columns, and return the new inner products.
* ``recombine(n_kept, weights)``: replace the columns after the first ``n_kept`` with ``basis @ weights``.
* ``as_table()``: return the rows as ``(position, vector)``.
"""

from __future__ import annotations

import io
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from basketlens.functions.arrays import SparseRows, to_lists
from basketlens.functions.draws import explode_shard_ids, assign_shard
from basketlens.operators.blockwise import sum_over_batches
from basketlens.operators.matrix import RatingMatrix
from basketlens.runtime import materialize, compute_num_parts, compute_num_tasks
from basketlens.settings import DEFAULT_SEED, Limits

BasisUpdate = tuple[int, np.ndarray]

# Every stage of a pass reads and writes this schema. ``rows`` and ``columns`` hold the
# same rating tile in row-major and column-major order.
_ROW_SCHEMA = "slice long, shard int, phase int, vectors binary, rows binary, columns binary, products binary"
_ENTRIES_PER_TASK = 50_000


def _random_slice(
    slice_id: int, height: int, slice_height: int, width: int
) -> np.ndarray:
    n_rows = min(slice_height, height - slice_id * slice_height)
    return np.random.default_rng([DEFAULT_SEED, slice_id]).standard_normal(
        (n_rows, width)
    )


def _apply_updates(vectors: np.ndarray, changes: Iterable[BasisUpdate]) -> np.ndarray:
    for n_kept, weights in changes:
        vectors = np.hstack([vectors[:, :n_kept], vectors @ weights])
    return vectors


def _gram_term(batch: pa.RecordBatch, block: np.ndarray) -> np.ndarray:
    rows = SparseRows.from_arrow(batch["cells"])
    return rows.transpose(len(block)).dot(rows.dot(block))


class ArrayBasis:
    """Driver-side basis for single-band catalogs. Each pass broadcasts the newest columns to the full rating rows."""

    def __init__(self, matrix: RatingMatrix, width: int):
        self.rows = matrix.rows.select("cells")
        self.height = matrix.products.size
        slice_height = Limits.of(matrix.spark).block_width
        slice_ids = range(compute_num_parts(self.height, slice_height))
        self.vectors = np.vstack(
            [
                _random_slice(slice_id, self.height, slice_height, width)
                for slice_id in slice_ids
            ]
        )

    def inner_products(self, width: int) -> np.ndarray:
        return self.vectors.T @ self.vectors[:, -width:]

    def append_image(self, width: int) -> np.ndarray:
        image = sum_over_batches(
            self.rows, np.ascontiguousarray(self.vectors[:, -width:]), _gram_term
        )
        self.vectors = np.hstack([self.vectors, image])
        return self.inner_products(width)

    def recombine(self, n_kept: int, weights: np.ndarray) -> None:
        self.vectors = _apply_updates(self.vectors, [(n_kept, weights)])

    def as_table(self) -> DataFrame:
        table = pa.table(
            {"position": np.arange(self.height), "vector": to_lists(self.vectors)}
        )
        return self.rows.sparkSession.createDataFrame(table)


class SlicedBasis:
    """Distributed basis for catalogs of any size, partitioned into slices of ``block_width`` products.

    Ratings are tiled once by customer shard and product slice. Tasks stream through sorted tiles, so
    they hold only one slice or one shard's vectors in memory, regardless of customer or product skew.
    Recombinations are applied lazily by the next task that reads a slice, so each pass writes only once.
    """

    def __init__(self, matrix: RatingMatrix, width: int):
        self.limits = limits = Limits.of(matrix.spark)
        self.height = matrix.products.size
        self.step = limits.block_width
        self.n_slices = compute_num_parts(self.height, self.step)
        n_entries = matrix.entries.count()
        self.n_tasks = compute_num_tasks(
            matrix.spark, n_entries, _ENTRIES_PER_TASK, limits.group_cells
        )
        n_shards = max(self.n_tasks, compute_num_parts(n_entries, limits.group_cells))
        entries = matrix.entries.withColumn(
            "shard", assign_shard(n_shards, "customer_id")
        )
        self.tiles = materialize(_build_tiles(entries, self.step), "rating-tiles")
        self.changes: list[BasisUpdate] = []
        self.n_columns = width
        height, slice_height = self.height, self.step

        def init_slices(rows: Iterator[dict]) -> Iterator[dict]:
            return (
                {
                    **row,
                    "vectors": _serialize_arrays(
                        _random_slice(row["slice"], height, slice_height, width)
                    ),
                }
                for row in rows
            )

        slice_ids = matrix.spark.range(self.n_slices, numPartitions=self.n_tasks).toDF(
            "slice"
        )
        self.slices = materialize(_map_rows(slice_ids, init_slices), "basis")

    def inner_products(self, width: int) -> np.ndarray:
        changes = list(self.changes)

        def sum_inner_products(batch: pa.RecordBatch, _: np.ndarray) -> np.ndarray:
            slices = (
                _apply_updates(*_deserialize_arrays(payload.as_py()), changes)
                for payload in batch["vectors"]
            )
            return sum(vectors.T @ vectors[:, -width:] for vectors in slices)

        return sum_over_batches(
            self.slices.select("vectors"),
            np.zeros((self.n_columns, width)),
            sum_inner_products,
        )

    def append_image(self, width: int) -> np.ndarray:
        changes, self.changes = self.changes, []
        # Replicate each slice across several tasks when there are fewer slices than tasks.
        n_replicas = compute_num_parts(self.n_tasks, self.n_slices)
        replicas = self.slices.withColumn("copy", explode_shard_ids(n_replicas))
        slices_and_tiles = replicas.unionByName(
            self.tiles.withColumn("copy", col("shard") % n_replicas)
        )
        routed = self._by(
            slices_and_tiles,
            ["slice", "copy"],
            partial(_route_tiles, changes=changes, width=width),
        )
        partial_sums = self._by(
            routed, ["shard"], partial(_multiply_shard, width=width)
        )
        extended = self._by(
            partial_sums.unionByName(self.slices),
            ["slice"],
            partial(_append_basis_columns, changes=changes, width=width),
        )
        self.slices = materialize(extended, "basis", compression="none")
        self.n_columns += width

        def sum_inner_products(batch: pa.RecordBatch, _: np.ndarray) -> np.ndarray:
            return sum(
                _deserialize_arrays(payload.as_py())[0] for payload in batch["products"]
            )

        inner_products = self.slices.select("products")
        template = np.zeros((self.n_columns, width))
        fits_on_driver = self.n_slices * template.nbytes <= self.limits.broadcast_bytes
        return (
            sum_inner_products(inner_products.toArrow(), template)
            if fits_on_driver
            else sum_over_batches(inner_products, template, sum_inner_products)
        )

    def recombine(self, n_kept: int, weights: np.ndarray) -> None:
        self.changes.append((n_kept, weights))
        self.n_columns = n_kept + weights.shape[1]

    def as_table(self) -> DataFrame:
        changes = list(self.changes)
        slice_height = self.step

        def unpack_slices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                vectors = _apply_updates(*_deserialize_arrays(row["vectors"]), changes)
                positions = row["slice"] * slice_height + np.arange(len(vectors))
                yield pa.record_batch(
                    {"position": positions, "vector": to_lists(vectors)}
                )

        return self.slices.select("slice", "vectors").mapInArrow(
            unpack_slices, "position long, vector array<double>"
        )

    def _by(
        self,
        df: DataFrame,
        keys: Sequence[str],
        func: Callable[[Iterator[dict]], Iterator[dict]],
    ) -> DataFrame:
        """Stream each key's rows through ``func`` in ``phase`` order. Basis slices have a null phase and sort first."""

        def map_groups(rows: Iterator[dict]) -> Iterator[dict]:
            for _, group in itertools.groupby(rows, itemgetter(*keys)):
                yield from func(group)

        sorted_df = df.repartition(self.n_tasks, *keys).sortWithinPartitions(
            *keys, "phase", "slice", "shard"
        )
        return _map_rows(sorted_df, map_groups)


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def _deserialize_arrays(payload: bytes) -> list[np.ndarray]:
    buffer, arrays = io.BytesIO(payload), []
    while buffer.tell() < len(payload):
        arrays.append(np.load(buffer))
    return arrays


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]]
) -> DataFrame:
    spark_schema = DataType.fromDDL(_ROW_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pylist([row], arrow_schema)
            for row in func(_iter_rows(batches))
        ),
        spark_schema,
    )


def _build_tiles(entries: DataFrame, slice_height: int) -> DataFrame:
    """Build one sparse tile per non-empty (slice, shard), indexing only the customers and products in it."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(_ROW_SCHEMA))

    def build_tile(key: tuple, ratings: pa.Table) -> pa.Table:
        ratings = ratings.sort_by(
            [("customer_id", "ascending"), ("position", "ascending")]
        )
        customers, lengths = np.unique(
            ratings["customer_id"].to_numpy(), return_counts=True
        )
        products, columns = np.unique(
            ratings["position"].to_numpy() % slice_height, return_inverse=True
        )
        row_major = SparseRows(lengths, columns, ratings["rating"].to_numpy())
        layouts = {
            "rows": (customers, row_major),
            "columns": (products, row_major.transpose(len(products))),
        }
        row = {
            name: _serialize_arrays(
                ids, s.lengths, s.columns.astype(np.int32), s.values
            )
            for name, (ids, s) in layouts.items()
        }
        return pa.Table.from_pylist(
            [{"slice": key[0].as_py(), "shard": key[1].as_py(), "phase": 0, **row}],
            arrow_schema,
        )

    sliced = entries.select(
        expr(f"position div {slice_height}").alias("slice"),
        "shard",
        "customer_id",
        "position",
        "rating",
    )
    return sliced.groupBy("slice", "shard").applyInArrow(build_tile, _ROW_SCHEMA)


def _route_tiles(
    rows: Iterator[dict], changes: Sequence[BasisUpdate], width: int
) -> Iterator[dict]:
    """Route each tile of a slice to its shard in three phases: customer IDs, inputs to R @ block, and R^T."""
    block = _apply_updates(*_deserialize_arrays(next(rows)["vectors"]), changes)[
        :, -width:
    ]
    for tile in rows:
        tile_key = {"slice": tile["slice"], "shard": tile["shard"]}
        customers, products = (
            _deserialize_arrays(tile[layout])[0] for layout in ("rows", "columns")
        )
        yield {**tile_key, "phase": 0, "rows": _serialize_arrays(customers)}
        yield {
            **tile_key,
            "phase": 1,
            "rows": tile["rows"],
            "vectors": _serialize_arrays(block[products]),
        }
        yield {
            **tile_key,
            "phase": 2,
            "rows": _serialize_arrays(customers),
            "columns": tile["columns"],
        }


def _multiply_shard(rows: Iterator[dict], width: int) -> Iterator[dict]:
    """Yield one shard's partial sum of R^T R @ block for each slice in which it has ratings."""
    phases = (tiles for _, tiles in itertools.groupby(rows, itemgetter("phase")))
    customers = np.array(
        sorted(
            {
                customer_id
                for tile in next(phases)
                for customer_id in _deserialize_arrays(tile["rows"])[0].tolist()
            }
        )
    )
    projections = np.zeros((len(customers), width))
    for tile in next(phases):
        tile_customers, *ratings = _deserialize_arrays(tile["rows"])
        projections[np.searchsorted(customers, tile_customers)] += SparseRows(
            *ratings
        ).dot(*_deserialize_arrays(tile["vectors"]))
    for tile in next(phases):
        products, *ratings = _deserialize_arrays(tile["columns"])
        partial_sum = SparseRows(*ratings).dot(
            projections[np.searchsorted(customers, *_deserialize_arrays(tile["rows"]))]
        )
        yield {
            "slice": tile["slice"],
            "shard": tile["shard"],
            "phase": 0,
            "vectors": _serialize_arrays(products, partial_sum),
        }


def _append_basis_columns(
    rows: Iterator[dict], changes: Sequence[BasisUpdate], width: int
) -> Iterator[dict]:
    """Append the summed shard results to a slice as new columns, and compute their inner products."""
    slice_row = next(rows)
    vectors = np.pad(
        _apply_updates(*_deserialize_arrays(slice_row["vectors"]), changes),
        ((0, 0), (0, width)),
    )
    for row in rows:
        products, partial_sum = _deserialize_arrays(row["vectors"])
        vectors[products, -width:] += partial_sum
    yield {
        "slice": slice_row["slice"],
        "vectors": _serialize_arrays(vectors),
        "products": _serialize_arrays(vectors.T @ vectors[:, -width:]),
    }
