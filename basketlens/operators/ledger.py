"""A ledger of processed purchase lines, for jobs that must deduplicate against the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from basketlens.operators.cleaning import build_duplicate_filter
from basketlens.operators.sets import join_null_safe, union_all
from basketlens.operators.sieve import should_prefilter
from basketlens.sources.tables import PURCHASE_FIELDS


def sort_for_ledger(lines: DataFrame) -> DataFrame:
    """Select the ledger columns and sort each partition by ``invoice_date`` to enable data skipping on read."""
    return lines.select(*PURCHASE_FIELDS).sortWithinPartitions("invoice_date")


def _anti_join_ledger(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    duplicates = join_null_safe(ledger, batch, PURCHASE_FIELDS, "left_semi")
    return join_null_safe(batch, duplicates, PURCHASE_FIELDS, "left_anti")


def filter_new_lines(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the lines in ``batch`` that are not in the much larger ``ledger``, using null-safe equality.

    Duplicates share a timestamp, so only the batch's time range is read from the ledger. That range is
    semi-joined to the batch first, which avoids shuffling the ledger when the batch is small enough to
    broadcast. Large batches are prefiltered by hash, so only candidate duplicates are joined.
    """
    invoice_date = col("invoice_date")
    *date_bounds, n_null_dates = batch.agg(
        F.min(invoice_date).cast("string"),
        F.max(invoice_date).cast("string"),
        count_if(invoice_date.isNull()),
    ).first()
    in_range = invoice_date.between(
        *(lit(bound).cast("timestamp_ntz") for bound in date_bounds)
    )
    pruned_ledger = ledger.filter(
        in_range | invoice_date.isNull() if n_null_dates else in_range
    )
    if not should_prefilter(batch):
        return _anti_join_ledger(batch, pruned_ledger)
    prefilter = build_duplicate_filter(
        union_all(
            batch.select(*PURCHASE_FIELDS), pruned_ledger.select(*PURCHASE_FIELDS)
        )
    )
    flagged = prefilter.flag(batch)
    confirmed_new = _anti_join_ledger(
        flagged.filter("suspect"), prefilter.flag(pruned_ledger).filter("suspect")
    )
    return union_all(flagged.filter("not suspect"), confirmed_new).drop("suspect")
