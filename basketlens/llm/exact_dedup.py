"""Exact deduplication by merging sorted runs of digests up a binomial tree, using only built-in functions.

The digest space is split into ranges of about ``run_length`` distinct texts each. For each range, every
input partition is a leaf holding a sorted run of its digests. In a binomial exchange, node ``i`` sends
its runs to the node numbered ``i`` with the lowest set bit cleared; ``fan_in`` = 2^k performs k such
exchanges in one shuffle, followed by a multiway merge. Every merge keeps one entry per text, with the
smallest id so far, so a text costs one entry per node regardless of how many duplicates it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    conv,
    count,
    flatten,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    rpad,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from basketlens.llm.expressions import merge_by_key, int_div
from basketlens.llm.scratch import materialize_stage, materialize_narrow_stage
from basketlens.llm.texts import text_or_empty
from basketlens.operators.skew import salted_join
from basketlens.runtime import compute_num_parts

# Matches runs of ASCII whitespace, except single spaces, which are already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# The length and an independent checksum guard against digest collisions.
_DEDUP_KEYS = ["digest", "n_bytes", "checksum"]
_RANGE_DIGITS = 15


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of a text as lowercase hex."""
    return sha2(text, 256)


def exact_dedup(
    docs: DataFrame,
    run_length: int = 256,
    fan_in: int = 16,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Map each row of ``docs(doc_id, text)`` to the surviving row of its duplicate group.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; a null
    text is treated as empty. Exactly one row per group is marked ``kept``, one with the smallest id, even
    if that row is repeated. Null ids sort last. The result does not depend on ``run_length`` or
    ``fan_in``.

    Returns ``doc_id, keep_id, group_size, kept, text_digest``; the last is the hex output of ``digest``.
    """
    if run_length < 1 or fan_in < 2:
        raise ValueError(
            f"need run_length >= 1 and fan_in >= 2, got {run_length} and {fan_in}"
        )
    keyed_docs = materialize_stage(_compute_dedup_keys(docs, digest), "digests")
    n_rows, max_node = keyed_docs.agg(count("*"), F.max("node")).first()
    runs = _build_leaf_runs(keyed_docs, compute_num_parts(n_rows, run_length))
    while max_node:
        runs = _merge_level(runs, fan_in)
        max_node = max_node // fan_in

    root_entries = runs.select(inline("run")).filter(col("group_size") > 1)
    duplicates = materialize_narrow_stage(
        root_entries.select("text.*", "keeper", "group_size"), "copied-texts"
    )
    survivor = coalesce("keeper", _survivor_priority())
    return salted_join(
        keyed_docs, duplicates, _DEDUP_KEYS, "group_size", "row", "left"
    ).select(
        "doc_id",
        survivor["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (survivor["row"] == col("row")).alias("kept"),
        lower(F.hex("digest")).alias("text_digest"),
    )


def _compute_dedup_keys(
    docs: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Replace each text with its deduplication keys, a unique row id and its leaf node (the partition id)."""
    normalized = docs.select(
        "doc_id",
        regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
            "text"
        ),
    )
    return normalized.select(
        "doc_id",
        unhex(digest(col("text"))).alias("digest"),
        octet_length("text").alias("n_bytes"),
        xxhash64("text").alias("checksum"),
        monotonically_increasing_id().alias("row"),
        spark_partition_id().alias("node"),
    )


def _survivor_priority() -> Column:
    """Return the sort key that ranks duplicates; the row with the smallest key is kept."""
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row")


def _build_leaf_runs(keyed_docs: DataFrame, n_ranges: int) -> DataFrame:
    """Build a sorted run per leaf and digest range, aggregating each leaf's duplicates before the shuffle."""
    entries = keyed_docs.groupBy("node", *_DEDUP_KEYS).agg(
        F.min(_survivor_priority()).alias("keeper"), count("*").alias("group_size")
    )
    digest_prefix = conv(rpad(F.hex("digest"), _RANGE_DIGITS, "0"), 16, 10)
    digest_range = int_div(
        digest_prefix, compute_num_parts(16**_RANGE_DIGITS, n_ranges)
    )
    entry = struct(struct(*_DEDUP_KEYS).alias("text"), "keeper", "group_size")
    run = sort_array(collect_list(entry))
    return entries.groupBy(digest_range.alias("range"), "node").agg(run.alias("run"))


def _merge_level(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge the runs of ``fan_in`` adjacent nodes into the run of their parent."""

    def merge_duplicates(survivor: Column, duplicate: Column) -> Column:
        return survivor.withField(
            "group_size", survivor["group_size"] + duplicate["group_size"]
        )

    parent = int_div(col("node"), fan_in).alias("node")
    parent_runs = runs.groupBy("range", parent).agg(
        flatten(collect_list("run")).alias("run")
    )
    return parent_runs.withColumn(
        "run", merge_by_key(col("run"), lambda entry: entry["text"], merge_duplicates)
    )
