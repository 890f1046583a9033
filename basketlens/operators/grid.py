"""Process all customer-product pairs without materializing the cross join.

The grid is split into tiles of about a million cells. A task scores each tile with one dense matrix
multiplication and emits only the required output, such as top scores or a sum. There are two
execution strategies:

* If the catalog has one band and its measured size is within the broadcast limit, it is broadcast
  and customers are processed in batches.
* Otherwise, the catalog is split into bands and the customers into shards, and the two are cogrouped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from basketlens.functions.arrays import SparseRows, to_lists, to_matrix
from basketlens.functions.draws import explode_shard_ids, assign_shard
from basketlens.operators.blockwise import apply_cogrouped, replicate_across_shards
from basketlens.operators.matrix import RatingMatrix
from basketlens.operators.ordering import Axis
from basketlens.runtime import (
    compute_num_parts,
    scoped_broadcast,
    shared_property,
    compute_num_tasks,
)
from basketlens.settings import Limits
from basketlens.sources.tables import PAIR

_TILE_CELLS = 1_000_000
_TASK_CELLS = 500_000_000
_TASK_CUSTOMERS = 100_000

# Product columns available to scorers, mapped to SQL expressions for their broadcast size in bytes.
_PRODUCT_BYTES = {
    "position": "8",
    "product_id": "4 + octet_length(product_id)",
    "popularity": "8",
    "factors": "4 + 8 * coalesce(array_size(factors), 0)",
    "terms": "8 + 12 * coalesce(array_size(terms.columns), 0)",
    "traits": "4 + 8 * coalesce(array_size(traits), 0)",
    "markets": "8 + 16 * coalesce(array_size(markets.columns), 0)",
}


class Band:
    """The products of one band, held in task memory and sorted by position."""

    def __init__(self, products: pa.Table):
        self.products = products.sort_by("position")
        self.ids = self.products["product_id"].combine_chunks()
        self.width = len(products)
        self.first_position = self.products["position"][0].as_py()
        self.term_indices = np.empty(0)
        if "factors" in products.column_names:
            self.factors = to_matrix(self.products["factors"])
        if "terms" in products.column_names:
            vectors = SparseRows.from_arrow(self.products["terms"])
            self.term_indices, columns = np.unique(vectors.columns, return_inverse=True)
            self.vectors = SparseRows(vectors.lengths, columns, vectors.values)


class Tile:
    """A batch of customers, sorted by id, paired with one band of products."""

    def __init__(self, customers: pa.RecordBatch, band: Band):
        self.customers = customers
        self.band = band
        self.shape = (len(customers), band.width)
        self._scores: dict[Scorer, np.ndarray] = {}

    def cells(self, name: str = "rated") -> SparseRows:
        """Return the sparse cells in column ``name`` for this tile."""
        return SparseRows.from_arrow(self.customers[name])

    def cold(self) -> np.ndarray:
        """Return a mask of cold-start customers, all False if the grid has no ``cold`` column."""
        if "cold" not in self.customers.column_names:
            return np.zeros(len(self.customers), dtype=bool)
        return self.customers["cold"].to_numpy(zero_copy_only=False)

    def scores(self, scorer: Scorer) -> np.ndarray:
        """Score every cell with ``scorer``. The result is cached and shared, so callers must not mutate it."""
        if scorer not in self._scores:
            self._scores[scorer] = scorer(self)
        return self._scores[scorer]


Scorer = Callable[[Tile], np.ndarray]
CellScorer = Callable[[Tile, SparseRows], np.ndarray]
Visitor = Callable[[Iterator[Tile]], Iterator[pa.RecordBatch]]


def _iter_tiles(batches: Iterable[pa.RecordBatch], band: Band) -> Iterator[Tile]:
    rows_per_tile = max(1, _TILE_CELLS // max(band.width, len(band.term_indices)))
    for batch in batches:
        for offset in range(0, len(batch), rows_per_tile):
            yield Tile(batch.slice(offset, rows_per_tile), band)


@dataclass(frozen=True)
class Grid:
    """A customer-by-product grid with the feature columns that scorers need.

    Attributes:
        rows: one row per ``customer_id`` and ``band``.
        n_customers: the number of customers, used to size tasks.
        products: the products, with any of ``factors``, ``terms``, ``popularity``, ``traits`` and ``markets``.
    """

    rows: DataFrame
    n_customers: int
    products: Axis

    @classmethod
    def of(cls, customers: DataFrame, n_customers: int, products: Axis) -> Grid:
        """Build a grid from a DataFrame with one row per customer."""
        n_bands = compute_num_parts(
            products.size, Limits.of(customers.sparkSession).band_width
        )
        return cls(
            customers.withColumn("band", explode_shard_ids(n_bands)),
            n_customers,
            products,
        )

    @classmethod
    def of_ratings(cls, matrix: RatingMatrix) -> Grid:
        """Build a grid from a rating matrix, storing its entries in the ``rated`` column."""
        if matrix.n_bands == 1:
            rows = matrix.rows.withColumnRenamed("cells", "rated")
            return cls(rows, matrix.n_customers, matrix.products)
        grid = cls.of(matrix.customers, matrix.n_customers, matrix.products)
        return grid.with_cells("rated", matrix)

    def with_cells(self, name: str, matrix: RatingMatrix, how: str = "left") -> Grid:
        """Join the entries of ``matrix`` as column ``name``. The matrix must use the same product axis."""
        cells = matrix.rows.withColumnRenamed("cells", name)
        if self.n_bands == 1:
            return self.with_customers(cells.drop("band"), how)
        return replace(self, rows=self.rows.join(cells, ["customer_id", "band"], how))

    def with_customers(self, features: DataFrame, how: str = "left") -> Grid:
        """Join a feature table with at most one row per customer."""
        return replace(self, rows=self.rows.join(features, "customer_id", how))

    def with_products(self, features: DataFrame) -> Grid:
        """Join a feature table with at most one row per product."""
        joined = self.products.frame.join(features, "product_id", "left")
        return replace(self, products=Axis(joined, self.products.size))

    @cached_property
    def limits(self) -> Limits:
        """The session's size limits."""
        return Limits.of(self.rows.sparkSession)

    @property
    def n_bands(self) -> int:
        """The number of product bands. With a single band, each tile covers all products."""
        return compute_num_parts(self.products.size, self.limits.band_width)

    @cached_property
    def n_tasks(self) -> int:
        """The number of scan tasks, based on cell count because input size is a poor estimate of the work.

        Each task also sorts its customers, so customers per task are capped even for small catalogs.
        """
        n_cells = self.n_customers * self.products.size
        max_cells = min(_TASK_CELLS, _TASK_CUSTOMERS * max(self.products.size, 1))
        return compute_num_tasks(
            self.rows.sparkSession, n_cells, min(_TILE_CELLS // 2, max_cells), max_cells
        )

    @property
    def n_visits(self) -> int:
        """The number of visitor calls per scan."""
        return self._n_shards * self.n_bands if self.broadcast is None else self.n_tasks

    @property
    def _n_shards(self) -> int:
        min_shards = compute_num_parts(self.n_customers, self.limits.group_rows)
        return max(min_shards, compute_num_parts(self.n_tasks, self.n_bands))

    @shared_property
    def broadcast(self) -> Broadcast | None:
        """The broadcast product table, or None if it is empty, spans multiple bands or exceeds the size limit."""
        if self.n_bands > 1 or self.products.size == 0:
            return None
        products = self._band_columns
        max_bytes = self.limits.broadcast_bytes
        row_bytes = expr(" + ".join(_PRODUCT_BYTES[name] for name in products.columns))
        # Rows within an equal share of the limit are safe to collect together, and usually all rows qualify.
        table = products.where(row_bytes <= max_bytes // self.products.size).toArrow()
        if len(table) < self.products.size:
            if products.agg(F.sum(row_bytes)).first()[0] > max_bytes:
                return None
            table = products.toArrow()
        return scoped_broadcast(products.sparkSession, table)

    @property
    def _band_columns(self) -> DataFrame:
        """The products pruned to the columns that scorers may read, dropping others such as descriptions."""
        products = self.products.frame
        return products.select(
            *(name for name in _PRODUCT_BYTES if name in products.columns)
        )

    def scan(
        self,
        visitor: Visitor,
        schema: str,
        in_order: bool = False,
        sparse: bool = False,
    ) -> DataFrame:
        """Apply ``visitor`` to tiles covering every cell exactly once, and return its output.

        With ``in_order`` and broadcast products, the result is globally sorted by customer. Set ``sparse``
        when the visitor's cost is proportional to input size, so the rows do not need repartitioning.
        """
        products_bc = self.broadcast
        if products_bc is None:
            return self._scan_cogrouped(visitor, schema)
        repartition = (
            self.rows.repartitionByRange if in_order else self.rows.repartition
        )
        rows = (
            self.rows if sparse else repartition(self.n_tasks, "customer_id")
        ).sortWithinPartitions("customer_id")
        return rows.mapInArrow(
            lambda batches: visitor(_iter_tiles(batches, Band(products_bc.value))),
            schema,
        )

    def _scan_cogrouped(self, visitor: Visitor, schema: str) -> DataFrame:
        def visit_group(
            customers: pa.Table, products: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            return visitor(
                _iter_tiles(
                    customers.sort_by("customer_id").to_batches(), Band(products)
                )
            )

        band = expr(f"cast(position div {self.limits.band_width} as int)")
        customers = self.rows.withColumn(
            "shard", assign_shard(self._n_shards, "customer_id")
        )
        products = replicate_across_shards(
            self.products.frame.withColumn("band", band), self._n_shards
        )
        return apply_cogrouped(
            customers, products, ["shard", "band"], self.n_tasks, visit_group, schema
        )


def densify_scores(grid: Grid, scorer: Scorer) -> DataFrame:
    """Return all scores, including zeros, as one ``(customer_id, first_position, scores)`` per customer and band."""

    def score_tiles(tiles: Iterator[Tile]) -> Iterator[pa.RecordBatch]:
        for tile in tiles:
            yield pa.record_batch(
                {
                    "customer_id": tile.customers["customer_id"],
                    "first_position": np.full(tile.shape[0], tile.band.first_position),
                    "scores": to_lists(tile.scores(scorer)),
                }
            )

    return grid.scan(
        score_tiles, "customer_id bigint, first_position bigint, scores array<double>"
    )


def score_pairs(
    grid: Grid, pairs: DataFrame, scorers: Mapping[str, CellScorer]
) -> DataFrame:
    """Add ``cold`` and one column per scorer to the distinct ``pairs``, dropping pairs outside the grid."""
    extra_dtypes = pairs.drop(*PAIR).dtypes
    # A single extra integer column, such as a label, is passed through as the cell value to avoid a join.
    passthrough_cols = [
        name
        for name, dtype in extra_dtypes
        if dtype == "int" and len(extra_dtypes) == 1
    ]

    def score_cells(tiles: Iterator[Tile]) -> Iterator[pa.RecordBatch]:
        for tile in tiles:
            cells = tile.cells("asked")
            yield pa.record_batch(
                {
                    "customer_id": tile.customers["customer_id"].take(cells.rows),
                    "product_id": tile.band.ids.take(cells.columns),
                    "cold": tile.cold()[cells.rows],
                    **{name: scorer(tile, cells) for name, scorer in scorers.items()},
                    **{
                        name: pa.array(cells.values, from_pandas=True).cast(pa.int32())
                        for name in passthrough_cols
                    },
                }
            )

    value = col(passthrough_cols[0]) if passthrough_cols else lit(1.0)
    pair_matrix = RatingMatrix(
        pairs.select(*PAIR, value.alias("rating")), grid.products
    )
    schema = "customer_id bigint, product_id string, cold boolean"
    schema += "".join(f", {name} double" for name in scorers) + "".join(
        f", `{name}` int" for name in passthrough_cols
    )
    scored = grid.with_cells("asked", pair_matrix, "inner").scan(
        score_cells, schema, sparse=True
    )
    return pairs.join(scored, PAIR) if extra_dtypes and not passthrough_cols else scored
