"""Schemas of the input tables, and batch and streaming readers for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eight fields of a purchase line, with their types.
PURCHASE_TYPES = {
    "invoice_no": "string",
    "customer_id": "bigint",
    "product_id": "string",
    "description": "string",
    "quantity": "bigint",
    "unit_price": "double",
    "invoice_date": "timestamp_ntz",
    "country": "string",
}
PURCHASE_FIELDS = tuple(PURCHASE_TYPES)
PURCHASE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PURCHASE_TYPES.items()
)

# Events have the same fields, but the timestamp is an unparsed string.
EVENT_PROPERTIES = f"struct<{PURCHASE_SCHEMA.replace('timestamp_ntz', 'string')}>"

# The composite key of a rating or a score.
PAIR = ["customer_id", "product_id"]

SCHEMAS = {
    "purchases": f"line_no bigint, {PURCHASE_SCHEMA}",
    "event_exports": "export_id bigint, fetched_at timestamp_ntz, body string",
    "purchase_events": (
        f"delivery_no bigint, received_at timestamp_ntz, event string, properties {EVENT_PROPERTIES}"
    ),
    "offer_outcomes": (
        "offer_id bigint, customer_id bigint, product_id string, shown_at timestamp_ntz,"
        " country string, bought int"
    ),
    "score_requests": (
        "request_id bigint, customer_id bigint, product_id string, requested_at timestamp_ntz"
    ),
    "merchant_listings": (
        "listing_id bigint, merchant_id bigint, product_id string, description string,"
        " listed_at timestamp_ntz"
    ),
    "stop_words": "word string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, processing files in the order they were written."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
