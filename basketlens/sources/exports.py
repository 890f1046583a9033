"""Read and parse analytics service exports: JSON arrays of events with purchase data in ``properties``.

No schema is inferred. Each file is parsed as an array of variants, preserving the JSON types, and each
purchase field is then validated against its declared type. An invalid field becomes null without
rejecting its event or file, and values such as "3 pcs" or 3.5 are never coerced to a quantity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    format_string,
    from_json,
    get,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    schema_of_variant,
    substring_index,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)

from basketlens.functions.times import parse_event_time
from basketlens.operators.ordering import build_axis
from basketlens.runtime import materialize, scratch_folder, session_option
from basketlens.settings import Limits
from basketlens.sources.stores import Table, TableStore
from basketlens.sources.tables import PURCHASE_FIELDS, PURCHASE_SCHEMA, PURCHASE_TYPES
from basketlens.sources.text import number_lines, read_lines

# Sort key that puts exported lines in their original file order.
EXPORT_ORDER = ("export_id", "position")

LINES_SCHEMA = f"export_id bigint, position int, {PURCHASE_SCHEMA}"
QUARANTINE_SCHEMA = "export_id bigint, position int, reason string, content string"

_PARSED_SCHEMA = f"{LINES_SCHEMA}, reason string, content string, seal bigint"
_FILE_SCHEMA = "array<variant>"
_PROPERTIES_SCHEMA = (
    f"struct<{', '.join(f'{name} variant' for name in PURCHASE_FIELDS)}>"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# With this option a duplicate key takes its last value; without it the whole file fails to parse.
_ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Spark keeps 38 digits of precision and rejects a file with a 1,000-digit number, so numbers over 38
# characters are quoted before parsing. The pattern advances from one to the next, skipping JSON strings.
_MANY_DIGITS = r"\d{39}"
_LONG_NUMBER = (
    r"(?=[-+.\deE]{39})-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?(?=\s*[,\]}])"
)
_UP_TO_LONG_NUMBER = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_LONG_NUMBER})[-\d][-+.\deE]*+)*+)({_LONG_NUMBER})'

# Size of the export ID range reserved for each JSON Lines file.
_LINES_PER_FILE = 10**11
# Estimated broadcast size of a file metadata row, excluding the file name.
_FILE_ROW_BYTES = 64


def _assign_file_numbers(files: DataFrame, registry: str | None) -> DataFrame:
    """Add ``file_no`` to each ``file`` row, reusing registered numbers and numbering new files by name."""
    files = materialize(files, "files")
    if registry is None:
        return build_axis(files, ["file"]).frame.withColumnRenamed(
            "position", "file_no"
        )
    store = TableStore(
        files.sparkSession, registry, {"files": Table("file string, file_no bigint")}
    )
    registered_files = store.read("files")
    new_files = build_axis(files.join(registered_files, "file", "left_anti"), ["file"])
    if new_files.size:
        file_no = (col("position") + registered_files.count()).alias("file_no")
        store.commit("files", files=new_files.frame.select("file", file_no))
    return files.join(store.read("files"), "file")


def _join_files(contents: DataFrame, files: DataFrame) -> DataFrame:
    """Join per-file metadata, broadcasting it when small enough to avoid shuffling the file contents."""
    n_bytes = files.agg(F.sum(octet_length("file") + _FILE_ROW_BYTES)).first()[0] or 0
    can_broadcast = n_bytes <= Limits.of(files.sparkSession).broadcast_bytes
    return contents.join(broadcast(files) if can_broadcast else files, "file")


def read_events(
    spark: SparkSession,
    path: str,
    json_lines: bool = False,
    registry: str | None = None,
) -> DataFrame:
    """Read export files as ``(export_id, body)`` rows, assigning IDs in file name order.

    A JSON array cannot be split across tasks, so large exports should use multiple files or
    ``json_lines`` with one event per line. Each line is then treated as a separate export.

    Incremental jobs that skip processed exports need a ``registry``: a directory that persists file
    numbers by name, so existing files keep their IDs and new files get new ones.
    """
    if json_lines:
        contents = number_lines(read_lines(spark, path)).frame
        files = contents.groupBy("file").agg(F.min("position").alias("first"))
        export_id = col("file_no") * _LINES_PER_FILE + col("position") - col("first")
        body = concat(lit("["), "value", lit("]"))
    else:
        contents = (
            spark.read.format("binaryFile").load(path).withColumnRenamed("path", "file")
        )
        files = contents.select("file")
        export_id = col("file_no")
        body = col("content").cast("string")
    joined = _join_files(contents, _assign_file_numbers(files, registry))
    return joined.select(export_id.alias("export_id"), body.alias("body"))


def _body_hash() -> Column:
    """Return a checksum of the export ID and body, usable as a sentinel as a body won't contain its own hash."""
    return xxhash64("export_id", "body").alias("seal")


def exports_digest(exports: DataFrame) -> tuple:
    """Compute an order-independent digest from either raw exports or ``ParsedExports.seals``."""
    checksum = col("seal") if "body" not in exports.columns else _body_hash()
    return tuple(
        exports.agg(count("*"), F.sum(checksum.cast("decimal(38, 0)"))).first()
    )


def _parse_events(exports: DataFrame) -> DataFrame:
    """Add the ``seal`` checksum and the parsed ``events``, which is null unless the whole body is one JSON array.

    Oversized numbers are encoded as the string ``"<seal>:<number>"``.
    """
    checksum, body = col("seal"), col("body")
    quoted = regexp_replace(
        body, lit(_UP_TO_LONG_NUMBER), format_string('$1"%d:$2"', checksum)
    )
    # The parser ignores trailing content, so append the checksum as a sentinel to verify it read the whole body.
    body_with_sentinel = concat(
        lit("["),
        when(body.rlike(_MANY_DIGITS), quoted).otherwise(body),
        format_string(",[%d]]", checksum),
    )
    parsed = from_json(body_with_sentinel, f"array<{_FILE_SCHEMA}>", _STRICT_JSON)
    files = exports.select("*", _body_hash()).withColumn("parsed", parsed)
    is_fully_parsed = get(get("parsed", 1), 0).try_cast("bigint") == checksum
    return files.select(
        "export_id",
        "body",
        "seal",
        when(is_fully_parsed, get("parsed", 0)).alias("events"),
    )


def _cast_json_value(value: Column, target_type: str) -> Column:
    """Cast a JSON value to ``target_type``, returning null on a type mismatch."""
    variant_type = schema_of_variant(value)
    text = value.try_cast("string")
    if target_type == "timestamp_ntz":
        return parse_event_time(text)
    if target_type == "bigint":
        return when(variant_type == "BIGINT", value.try_cast(target_type))
    is_oversized = (variant_type == "STRING") & text.startswith(col("mark"))
    number = substring_index(text, ":", -1)
    if target_type == "double":
        is_numeric = variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
        return when(is_numeric, value.try_cast(target_type)).when(
            is_oversized, number.try_cast(target_type)
        )
    overflows_bigint = (
        variant_type.rlike(r"^DECIMAL\(\d+,0\)") & value.try_cast("bigint").isNull()
    )
    integer_text = when(number.rlike(r"^-?\d+$"), number)
    return when(is_oversized, integer_text).when(
        variant_type.isin("STRING", "BIGINT") | overflows_bigint, text
    )


@dataclass(frozen=True)
class ParsedExports:
    """Parse results, with one row per event and one row for each file without events."""

    rows: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ParsedExports:
        """Load the output of ``parse_exports`` from ``path``."""
        return cls(spark.read.schema(_PARSED_SCHEMA).parquet(path))

    @property
    def lines(self) -> DataFrame:
        """One purchase line per event with properties; missing or invalid fields are null."""
        accepted = self.rows.filter(
            col("reason").isNull() & col("position").isNotNull()
        )
        return accepted.select(*EXPORT_ORDER, *PURCHASE_FIELDS)

    @property
    def quarantine(self) -> DataFrame:
        """Unparseable files (null ``position``) and rejected events, with the error reason and content."""
        return self.rows.filter(col("reason").isNotNull()).select(
            *EXPORT_ORDER, "reason", "content"
        )

    @property
    def seals(self) -> DataFrame:
        """One row per export, with its ID and checksum (``seal``)."""
        return self.rows.filter(coalesce("position", lit(0)) == 0).select(
            "export_id", "seal"
        )

    @property
    def export_ids(self) -> DataFrame:
        """Export IDs, one row per export."""
        return self.seals.select("export_id")


def parse_exports(exports: DataFrame, path: str | None = None) -> ParsedExports:
    """Parse and validate ``(export_id, body)`` rows, reading each body once.

    The result is written to ``path``, which defaults to a scratch directory.
    """
    spark = exports.sparkSession
    path = path or scratch_folder(spark, "parsed-exports")
    exports = exports.select("export_id", "body")
    n_cores = spark.sparkContext.defaultParallelism
    if exports.rdd.getNumPartitions() < n_cores:
        exports = exports.repartition(n_cores, "export_id")

    file_error = (
        when(col("events").isNotNull(), None)
        .when(col("body").isNull(), "no body")
        .when(col("body").rlike(r"\A\s*\["), "invalid JSON")
        .otherwise("not a JSON array")
    )
    corrupt_body = when(col("events").isNull(), col("body"))
    number_prefix = format_string("%d:", "seal")
    files = _parse_events(exports).withColumns(
        {"file_fault": file_error, "body": corrupt_body, "mark": number_prefix}
    )
    events = files.select(
        "export_id",
        "file_fault",
        "body",
        "seal",
        "mark",
        posexplode_outer("events").alias("position", "event"),
    ).withColumn(
        "properties", try_variant_get("event", "$.properties", _PROPERTIES_SCHEMA)
    )

    is_rejected = col("position").isNotNull() & col("properties").isNull()
    event_error = when(
        schema_of_variant("event").startswith("OBJECT"), "properties is not an object"
    ).otherwise("event is not an object")
    event_json = regexp_replace(
        to_json("event"), format_string('"%s([^"]*)"', "mark"), lit("$1")
    )
    rows = events.select(
        *EXPORT_ORDER,
        *(
            _cast_json_value(col(f"properties.{name}"), dtype).alias(name)
            for name, dtype in PURCHASE_TYPES.items()
        ),
        when(is_rejected, event_error).otherwise(col("file_fault")).alias("reason"),
        when(is_rejected, event_json).otherwise(col("body")).alias("content"),
        "seal",
    )
    with session_option(spark, _ALLOW_DUPLICATE_KEYS, "true"):
        rows.write.parquet(path)
    return ParsedExports.load(spark, path)
