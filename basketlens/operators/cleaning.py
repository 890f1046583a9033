"""Flatten raw events into purchase lines, then filter and deduplicate them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketlens.functions.purchases import line_amount, purchase_strength
from basketlens.functions.times import parse_event_time
from basketlens.operators.sieve import DuplicateHashFilter, should_prefilter
from basketlens.sources.tables import PURCHASE_FIELDS

# Size of the duplicate filter's bitmap in 64-bit words. Saturation only increases the false positive rate.
_BITMAP_WORDS = 2**20


def flatten_properties(
    events: DataFrame, keep: Sequence[str] = ("delivery_no",)
) -> DataFrame:
    """Flatten each event, regardless of its name, into the ``keep`` columns followed by typed purchase fields."""
    lines = events.select(*keep, *(f"properties.{name}" for name in PURCHASE_FIELDS))
    return lines.withColumn("invoice_date", parse_event_time(col("invoice_date")))


def drop_returns(lines: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity. A purchase that was later returned still shows interest."""
    return lines.filter(col("quantity") > 0)


def build_duplicate_filter(lines: DataFrame) -> DuplicateHashFilter:
    """Build a duplicate prefilter for ``lines`` that is small enough to broadcast at any row count."""
    return DuplicateHashFilter(lines, _BITMAP_WORDS)


def _flag_duplicate_candidates(lines: DataFrame) -> DataFrame:
    return build_duplicate_filter(lines).flag(lines)


def dedup_rows(lines: DataFrame, sequence_col: str | None = None) -> DataFrame:
    """Deduplicate purchase lines, keeping the minimum ``sequence_col`` value if that column is given.

    Duplicates are combined map-side before each shuffle, so a heavily duplicated line creates no hot key.
    Large inputs are first scanned for repeated hashes, so only duplicate candidates are buffered, shuffled
    and compared in full.
    """
    columns = (
        [*PURCHASE_FIELDS] if sequence_col is None else [sequence_col, *PURCHASE_FIELDS]
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        if sequence_col is None:
            return df.select(columns).distinct()
        return (
            df.groupBy(*PURCHASE_FIELDS)
            .agg(F.min(sequence_col).alias(sequence_col))
            .select(columns)
        )

    if not should_prefilter(lines):
        return deduplicate(lines)
    flagged = _flag_duplicate_candidates(lines.select(columns))
    # Grouping normalizes a price of -0.0 to 0.0; adding zero does the same for lines that skip grouping.
    unique_lines = flagged.filter("not suspect").withColumn(
        "unit_price", col("unit_price") + 0
    )
    return unique_lines.select(columns).unionByName(
        deduplicate(flagged.filter("suspect"))
    )


def with_strength(lines: DataFrame) -> DataFrame:
    """Add each line's ``amount`` and its purchase strength, ``value``."""
    with_amount = lines.withColumn("amount", line_amount())
    return with_amount.withColumn("value", purchase_strength(col("amount")))


def clean_lines(lines: DataFrame, sequence_col: str | None = None) -> DataFrame:
    """Drop returns, deduplicate, and add each line's amount and purchase strength."""
    return with_strength(dedup_rows(drop_returns(lines), sequence_col))
