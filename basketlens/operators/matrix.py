"""Convert long-format tables to sparse matrices whose rows are split into bands of bounded width."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from basketlens.operators.ordering import Axis
from basketlens.runtime import materialize, compute_num_parts, shared_property
from basketlens.settings import Limits

# Schema of a sparse row. The fields must be nullable so Arrow can represent null rows from an outer join.
CELLS_TYPE = "struct<columns: array<int>, values: array<double>>"


def pack_cells(
    df: DataFrame,
    keys: Sequence[str],
    index: Column,
    value_col: str,
    partitioned: bool = False,
) -> DataFrame:
    """Aggregate each key's entries into ``cells``, a sparse row sorted by column index.

    Callers must bound the number of columns per key. Partial aggregation would not reduce the data size,
    so entries are shuffled before aggregating, unless they are already ``partitioned`` by key.
    """
    entry = struct(
        index.cast("int").alias("column"), col(value_col).cast("double").alias("value")
    )
    partitioned_df = df if partitioned else df.repartition(*keys)
    packed = partitioned_df.groupBy(*keys).agg(
        sort_array(collect_list(entry)).alias("e")
    )
    return packed.select(
        *keys, struct("e.column", "e.value").cast(CELLS_TYPE).alias("cells")
    )


def pack_banded_rows(
    entries: DataFrame, row_col: str, value_col: str, width: int
) -> DataFrame:
    """Pack entries by ``position`` into ``(row_col, band, cells)``, with at most ``width`` cells per row."""
    banded = entries.withColumn("band", expr(f"cast(position div {width} as int)"))
    return pack_cells(banded, [row_col, "band"], col("position") % width, value_col)


class RatingMatrix:
    """A sparse customer-by-product rating matrix over a product axis; missing cells are 0.

    Ratings for products that are not on the axis are excluded.
    """

    def __init__(self, ratings: DataFrame, products: Axis):
        self.spark = ratings.sparkSession
        self.products = products
        self.entries = ratings.join(products.positions("product_id"), "product_id")
        self.band_width = Limits.of(self.spark).band_width
        self.n_bands = compute_num_parts(products.size, self.band_width)

    def can_broadcast(self, width: int) -> bool:
        """Return whether the matrix has one band and ``width`` doubles per product fit the broadcast limit."""
        n_bytes = 8 * width * self.products.size
        return self.n_bands == 1 and n_bytes <= Limits.of(self.spark).broadcast_bytes

    @shared_property
    def rows(self) -> DataFrame:
        """The ``(customer_id, band, cells)`` rows, materialized for reuse across passes."""
        rows = pack_banded_rows(self.entries, "customer_id", "rating", self.band_width)
        return materialize(rows, "rating-rows")

    def row_entries(self) -> DataFrame:
        """Explode ``rows`` into ratings, so that per-customer sums benefit from map-side aggregation."""
        cells = self.rows.select(
            "customer_id", "band", inline(arrays_zip("cells.columns", "cells.values"))
        )
        position = col("band").cast("long") * self.band_width + col("column")
        with_positions = cells.toDF(
            "customer_id", "band", "column", "rating"
        ).withColumn("position", position)
        with_product_ids = with_positions.join(
            self.products.positions("product_id"), "position"
        )
        return with_product_ids.select("customer_id", "product_id", "rating")

    @shared_property
    def customers(self) -> DataFrame:
        """The distinct customer ids in the matrix."""
        ids = self.rows.select("customer_id")
        return ids if self.n_bands == 1 else ids.distinct()

    @shared_property
    def n_customers(self) -> int:
        """The number of customers in the matrix."""
        return self.customers.count()


def pivot_ratings(matrix: RatingMatrix) -> DataFrame:
    """Return one sparse vector per customer, with the sorted column indices and values of its non-zero cells."""
    offset = col("band").cast("long") * matrix.band_width
    cells = zip_with(
        "cells.columns",
        "cells.values",
        lambda column, value: struct(
            (offset + column).alias("column"), value.alias("value")
        ),
    )
    rows = pack_banded_rows(matrix.entries, "customer_id", "rating", matrix.band_width)
    rows = rows.withColumn("cells", F.filter(cells, lambda cell: cell["value"] != 0))
    if matrix.n_bands > 1:
        bands = sort_array(collect_list(struct("band", "cells")))
        rows = rows.groupBy("customer_id").agg(flatten(bands["cells"]).alias("cells"))
    return rows.select(
        "customer_id",
        lit(matrix.products.size).cast("long").alias("n_columns"),
        col("cells.column").alias("column_indices"),
        col("cells.value").alias("cell_values"),
    )


def pivot_columns(
    ratings: DataFrame, product_ids: Sequence[str], fill: float = 0.0
) -> DataFrame:
    """Pivot ratings to one row per customer and one column per product, for inspecting a few products.

    If a product id collides with "customer_id", the key column is prefixed with underscores until unique.
    """

    def build_rating_column(product_id: str) -> Column:
        rating = F.max(when(col("product_id") == product_id, col("rating")))
        return coalesce(rating, lit(fill)).alias(product_id)

    key = "customer_id"
    while key in product_ids:
        key = f"_{key}"
    grouped = ratings.groupBy(col("customer_id").alias(key))
    return (
        grouped.agg(*map(build_rating_column, product_ids))
        if product_ids
        else grouped.count().select(key)
    )
