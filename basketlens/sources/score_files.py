"""Read and write scores as CSV: an unlabelled customer-by-product matrix, or ``x,y,value`` triples.

Neither format contains ids, so both are stored with id lists that map positions to ids::

    <folder>/matrix/      one line per customer, one number per product; part files in name order
    <folder>/triples/     x,y,value, with a header
    <folder>/customers/   position,customer_id
    <folder>/products/    position,product_id

The part files of a large matrix are compressed with Zstandard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    inline,
    lit,
    min_by,
    octet_length,
    replace,
    sort_array,
    struct,
    transform,
)

from basketlens.functions.arrays import to_lists, to_matrix
from basketlens.functions.scores import quantize_score, quantize_score_array
from basketlens.operators.grid import Grid, Scorer, Tile
from basketlens.operators.ordering import Axis
from basketlens.runtime import (
    checkpoint,
    run_in_parallel,
    materialize,
    compute_num_parts,
    session_option,
    compute_num_tasks,
)
from basketlens.settings import Limits
from basketlens.sources.text import (
    ORIGIN,
    ORIGIN_SCHEMA,
    ZSTD_CODEC,
    ZSTD_SUFFIX,
    number_lines,
    read_lines,
)

TRIPLES_SCHEMA = "x bigint, y bigint, value double"

_ID_LISTS = {
    "customers": ("customer_id", "bigint"),
    "products": ("product_id", "string"),
}
# Product ids are free text, so quotes, line breaks and surrounding whitespace must be preserved.
_ID_LIST_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINE_STATS_SCHEMA = (
    "n_values long, readable boolean, score_sum double, best long, best_score double"
)
_CELLS_PER_PARSE_BATCH = 1_000_000
_CELLS_PER_FILE = 16_000_000
# Small column chunks share a shuffle block, which then stores their customer ids only once.
_LINES_PER_CHUNK = 128
# Compressed files are not splittable, so keep them small.
_COMPRESSED_FILE_CELLS = 4_000_000
# Numeric text has few repeated sequences, so a higher compression level gains nothing.
_COMPRESSION = {"compression": ZSTD_CODEC, "parquet.compression.codec.zstd.level": 1}
# Arrow batches that fit in the CPU cache parse a third faster than Spark's default 64 MB batches.
_SMALL_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", "1m")


class MatrixError(ValueError):
    """Raised when a stored matrix does not match its id lists or contains non-numeric values."""


def write_id_lists(customers: Axis, products: Axis, folder: str) -> None:
    """Write both id lists in matrix order."""

    def write_id_list(name: str, axis: Axis) -> None:
        ids = axis.frame.select("position", _ID_LISTS[name][0]).orderBy("position")
        ids.write.options(**_ID_LIST_FORMAT).csv(f"{folder}/{name}")

    spark = customers.frame.sparkSession
    run_in_parallel(
        spark,
        partial(write_id_list, "customers", customers),
        partial(write_id_list, "products", products),
    )


def read_id_list(spark: SparkSession, folder: str, name: str) -> Axis:
    """Read the "customers" or "products" id list, raising ``MatrixError`` on gaps or duplicates."""
    id_col, id_type = _ID_LISTS[name]
    reader = spark.read.schema(f"position bigint, {id_col} {id_type}").options(
        **_ID_LIST_FORMAT
    )
    ids = (
        reader.option("multiLine", id_type == "string")
        .csv(f"{folder}/{name}")
        .fillna("")
    )
    size, n_ids, n_positions, min_position, max_position = ids.agg(
        count("*"),
        count_distinct(id_col),
        count_distinct("position"),
        F.min("position"),
        F.max("position"),
    ).first()
    if size and (n_ids, n_positions, min_position, max_position) != (
        size,
        size,
        0,
        size - 1,
    ):
        raise MatrixError(
            f"{folder}/{name} does not number {size} different ids from 0"
        )
    return Axis(ids, size)


def write_score_triples(
    scores: DataFrame, customers: Axis, products: Axis, folder: str
) -> None:
    """Write ``(customer_id, product_id, score)`` rows as position-indexed triples, along with the id lists."""
    indexed_scores = scores.join(products.positions("product_id", "y"), "product_id")
    indexed_scores = indexed_scores.join(
        customers.positions("customer_id", "x"), "customer_id"
    )
    triples = indexed_scores.select("x", "y", col("score").alias("value"))
    triples.write.option("header", True).csv(f"{folder}/triples")
    write_id_lists(customers, products, folder)


def read_score_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Read score triples, failing on a header mismatch or a malformed line."""
    reader = spark.read.schema(TRIPLES_SCHEMA)
    return reader.options(header=True, enforceSchema=False, mode="FAILFAST").csv(
        f"{folder}/triples"
    )


def write_score_matrix(
    grid: Grid,
    scorer: Scorer,
    customers: Axis,
    folder: str,
    audit: Callable[[Tile, np.ndarray], int] | None = None,
) -> int:
    """Write the full score matrix and its id lists, and return the sum of ``audit(tile, scores)`` over all tiles.

    ``customers`` indexes the grid's customers in id order. Each score is written in the shortest form that
    round-trips to the same double. When products are broadcast, customers are sorted before scoring,
    so no cells are shuffled. A matrix with more than ``Limits.plain_cells`` cells is compressed.
    """
    spark = grid.rows.sparkSession
    audit_total = spark.sparkContext.accumulator(0)

    def serialize_tiles(tiles: Iterator[Tile]) -> Iterator[pa.RecordBatch]:
        for tile in tiles:
            if audit:
                audit_total.add(audit(tile, tile.scores(scorer)))
            score_strings = to_lists(tile.scores(scorer) + 0.0).cast(
                pa.list_(pa.string())
            )
            row_keys = tile.customers.select(["customer_id", "band"])
            yield row_keys.append_column("line", pc.binary_join(score_strings, ","))

    lines = grid.scan(
        serialize_tiles, "customer_id bigint, band int, line string", in_order=True
    )
    if grid.broadcast is None:
        line_segments = checkpoint(lines).repartitionByRange(
            grid.n_tasks, "customer_id"
        )
        full_line = array_join(
            sort_array(collect_list(struct("band", "line")))["line"], ","
        )
        lines = line_segments.groupBy("customer_id").agg(full_line.alias("line"))
        lines = lines.sortWithinPartitions("customer_id")
    options = {}
    if customers.size * grid.products.size > grid.limits.plain_cells:
        options = {
            **_COMPRESSION,
            "maxRecordsPerFile": compute_num_parts(
                _COMPRESSED_FILE_CELLS, grid.products.size
            ),
        }
    run_in_parallel(
        spark,
        # Write as text: the lines are already valid CSV, and the CSV writer would rescan every character.
        lambda: lines.select("line").write.options(**options).text(f"{folder}/matrix"),
        lambda: write_id_lists(customers, grid.products, folder),
    )
    return audit_total.value


def _parse_numbers(cells: pa.Array, width: int) -> np.ndarray:
    """Parse a line's cells as doubles. Return all NaN unless there are ``width`` cells and all are numeric."""
    try:
        return (
            cells.cast(pa.float64()).to_numpy()
            if len(cells) == width
            else np.full(width, np.nan)
        )
    except pa.ArrowInvalid:
        return np.full(width, np.nan)


def _parse_lines(
    batches: Iterator[pa.RecordBatch], width: int, with_scores: bool
) -> Iterator[pa.RecordBatch]:
    lines_per_slice = max(1, _CELLS_PER_PARSE_BATCH // width)
    for batch in batches:
        for offset in range(0, len(batch), lines_per_slice):
            lines = batch.slice(offset, lines_per_slice)
            cells = pc.split_pattern(lines["value"], ",")
            scores = np.array([_parse_numbers(line.values, width) for line in cells])
            best_indices = quantize_score_array(scores).argmax(axis=1)
            yield pa.record_batch(
                {
                    **{name: lines[name] for name in ORIGIN},
                    "n_values": pc.list_value_length(cells).cast(pa.int64()),
                    "readable": np.isfinite(scores).all(axis=1),
                    "score_sum": scores.sum(axis=1),
                    "best": best_indices,
                    "best_score": scores[np.arange(len(scores)), best_indices],
                    **({"scores": to_lists(scores)} if with_scores else {}),
                }
            )


def _parse_whole_files(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Parse lines into ``(file, line, scores)`` rows. Files must not be split across tasks."""
    start_by_file: dict[str, int] = {}
    for lines in _parse_lines(batches, width, with_scores=True):
        origins = zip(lines["file"].to_pylist(), lines["sequence"].to_pylist())
        line_numbers = [
            sequence - start_by_file.setdefault(file, sequence)
            for file, sequence in origins
        ]
        yield pa.record_batch(
            {"file": lines["file"], "line": line_numbers, "scores": lines["scores"]}
        )


def _to_column_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Transpose each short run of consecutive rows into one chunk per column."""
    for batch in batches:
        row_indices = batch["row_index"].to_numpy()
        customer_ids = batch["customer_id"].to_numpy()
        scores = to_matrix(batch["scores"])
        width = scores.shape[1]
        is_boundary = (np.diff(row_indices) != 1) | (
            row_indices[1:] % _LINES_PER_CHUNK == 0
        )
        for run in np.split(
            np.arange(len(row_indices)), np.flatnonzero(is_boundary) + 1
        ):
            yield pa.record_batch(
                {
                    "column_index": np.arange(width),
                    "first_row": np.full(width, row_indices[run[0]]),
                    "customer_id": to_lists(np.tile(customer_ids[run], (width, 1))),
                    "score": to_lists(scores[run].T),
                }
            )


class StoredMatrix:
    """A CSV score matrix and its id lists. Reads raise ``MatrixError`` if any part of it is invalid."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.customers, self.products = run_in_parallel(
            spark, *(partial(read_id_list, spark, folder, name) for name in _ID_LISTS)
        )

    def with_checked_shape(self) -> StoredMatrix:
        """Check for one line per customer and one value per product, without parsing values. Return ``self``."""
        width = self.products.size
        n_commas = octet_length("value") - octet_length(replace("value", lit(",")))
        n_lines, n_malformed = self._text.agg(
            count("*"), count_if(n_commas != width - 1)
        ).first()
        self._check_height(n_lines)
        if n_malformed:
            raise MatrixError(
                f"{n_malformed} lines of {self.folder} do not have {width} values"
            )
        return self

    @property
    def _text(self) -> DataFrame:
        return read_lines(self.spark, f"{self.folder}/matrix")

    def _check_height(self, n_lines: int) -> None:
        if n_lines != self.customers.size:
            raise MatrixError(
                f"{self.folder} has {n_lines} lines for {self.customers.size} customers"
            )

    def _read(self, with_scores: bool) -> DataFrame:
        width = self.products.size
        schema = f"{ORIGIN_SCHEMA}, {_LINE_STATS_SCHEMA}" + (
            ", scores array<double>" * with_scores
        )
        parse = partial(_parse_lines, width=max(width, 1), with_scores=with_scores)
        with session_option(self.spark, *_SMALL_BATCHES):
            lines = number_lines(self._text.mapInArrow(parse, schema))
        self._check_height(lines.size)
        malformed_lines = lines.frame.filter(
            ~col("readable") | (col("n_values") != width)
        )
        first_malformed = malformed_lines.agg(
            F.min(struct("position", "n_values"))
        ).first()[0]
        if first_malformed:
            reason = "a cell that is not a number"
            if first_malformed["n_values"] != width:
                reason = f"{first_malformed['n_values']} values for {width} products"
            raise MatrixError(
                f"line {first_malformed['position']} of {self.folder} has {reason}"
            )
        return lines.frame.withColumnRenamed("position", "row_index")

    @property
    def _rows(self) -> DataFrame:
        return self.customers.positions("customer_id", "row_index")

    def lines(self) -> DataFrame:
        """Return ``(row_index, scores)`` rows, with the scores in product list order.

        Uncompressed files may be split differently on each scan, so their parsed lines are materialized.
        Compressed files are never split, so one scan validates them and the next re-parses them without a copy.
        """
        text = self._text
        if not all(name.endswith(ZSTD_SUFFIX) for name in text.inputFiles()):
            return self._read(with_scores=True).select("row_index", "scores")
        file_offsets = (
            self._read(with_scores=False)
            .groupBy("file")
            .agg(F.min("row_index").alias("start"))
        )
        parse = partial(_parse_whole_files, width=max(self.products.size, 1))
        lines = text.mapInArrow(parse, "file string, line long, scores array<double>")
        lines_with_offsets = lines.join(
            broadcast(materialize(file_offsets, "file-starts")), "file"
        )
        return lines_with_offsets.select(
            (col("start") + col("line")).alias("row_index"), "scores"
        )

    def line_summaries(self) -> DataFrame:
        """Return each line's customer, value count, score sum and top product. Ties go to the lowest column index."""
        return (
            self._read(with_scores=False)
            .join(self._rows, "row_index")
            .join(
                self.products.positions("product_id").toDF("best_product_id", "best"),
                "best",
            )
            .select(
                "customer_id",
                "row_index",
                "n_values",
                "score_sum",
                "best_product_id",
                "best_score",
            )
        )

    def scores_of(self, pairs: DataFrame) -> DataFrame:
        """Look up the ``score`` of each customer-product pair, dropping pairs that are not in the matrix.

        If the requested positions fit the broadcast limit, they are broadcast so only the selected cells are shuffled.
        """
        indexed_pairs = pairs.join(self.products.frame, "product_id").join(
            self._rows, "customer_id"
        )
        indexed_pairs = materialize(indexed_pairs, "placed-pairs")
        lookup = indexed_pairs.groupBy("row_index").agg(
            collect_set(col("position").cast("int")).alias("position")
        )
        lookup = materialize(lookup, "wanted-cells")
        n_bytes = lookup.agg(F.sum(16 + 4 * F.size("position"))).first()[0] or 0
        join_hint = (
            "broadcast"
            if n_bytes <= Limits.of(self.spark).broadcast_bytes
            else "shuffle_hash"
        )
        lines = self.lines().join(lookup.hint(join_hint), "row_index")
        selected = lines.withColumn(
            "score", transform("position", lambda position: get("scores", position))
        )
        cells = selected.select("row_index", inline(arrays_zip("position", "score")))
        with session_option(self.spark, *_SMALL_BATCHES):
            cells = materialize(cells, "picked-cells")
        return indexed_pairs.join(cells, ["row_index", "position"]).select(
            *pairs.columns, "score"
        )

    def cells_by_product(self) -> DataFrame:
        """Unpivot to ``(product_id, column_index, customer_id, score)`` rows, ordered by product and row index.

        Cells are shuffled as column chunks and only then exploded into rows. Partitions are balanced by
        cell count, so a long column spans several. If the customer list fits the broadcast limit, lines
        are joined to customer ids and chunked map-side, so the chunk shuffle is the only one.
        """
        height = self.customers.size
        n_cells = height * self.products.size
        n_tasks = compute_num_tasks(
            self.spark, n_cells, _CELLS_PER_PARSE_BATCH // 4, _CELLS_PER_FILE
        )
        line_partition_id = expr(
            f"cast(row_index div {compute_num_parts(height, n_tasks)} as int)"
        )
        chunk_partition_id = expr(
            f"cast((column_index * {height} + first_row) div {compute_num_parts(n_cells, n_tasks)} as int)"
        )
        schema = "column_index long, first_row long, customer_id array<long>, score array<double>"
        limit = Limits.of(self.spark).broadcast_bytes
        products = self.products.positions("product_id", "column_index")
        if 16 * height <= limit:
            lines = self.lines().join(broadcast(self._rows), "row_index")
        else:
            lines = (
                self.lines()
                .join(self._rows, "row_index")
                .repartitionById(n_tasks, line_partition_id)
            )
            lines = lines.sortWithinPartitions("row_index")
        if (
            products.agg(F.sum(12 + octet_length("product_id"))).first()[0] or 0
        ) <= limit:
            products = broadcast(products)
        return (
            lines.mapInArrow(_to_column_chunks, schema)
            .join(products, "column_index")
            .repartitionById(n_tasks, chunk_partition_id)
            .sortWithinPartitions("column_index", "first_row")
            .select(
                "product_id", "column_index", inline(arrays_zip("customer_id", "score"))
            )
        )


def column_summaries(cells: DataFrame) -> DataFrame:
    """Aggregate labelled cells into each product's cell count, score sum and top-scoring customer.

    The maximum score is computed first and joined back to find its customer, which avoids sorting the cells.
    """
    column_stats = cells.groupBy("product_id", "column_index").agg(
        count("*").alias("n_customers"),
        F.sum("score").alias("score_sum"),
        F.max(quantize_score("score")).alias("level"),
    )
    column_stats = materialize(column_stats, "columns")
    return (
        cells.drop("product_id")
        .join(column_stats, "column_index")
        .filter(quantize_score("score") >= col("level"))
        .groupBy("product_id", "column_index", "n_customers", "score_sum")
        .agg(
            F.min("customer_id").alias("best_customer_id"),
            min_by("score", "customer_id").alias("best_score"),
        )
    )
