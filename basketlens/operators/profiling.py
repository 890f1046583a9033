"""Profiling reports for exploring purchase history before model training."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    try_subtract,
    when,
)

from basketlens.operators.cleaning import dedup_rows, drop_returns, with_strength
from basketlens.operators.ordering import (
    top_n_rows,
    build_axis,
    rank_by_measure,
    top_per_group,
)
from basketlens.operators.ratings import is_rated, pair_totals, ratings, drop_null_ids
from basketlens.operators.sets import union_with_label
from basketlens.operators.skew import salted_join
from basketlens.operators.statistics import (
    describe_values,
    distinct_counts,
    finite_values,
)
from basketlens.runtime import run_in_parallel, materialize, create_small_table
from basketlens.settings import ModelSettings
from basketlens.sources.tables import PAIR

ID_COUNTS = {"n_customers": "customer_id", "n_products": "product_id"}
LINE_COUNTS = {**ID_COUNTS, "n_descriptions": "description"}


def stage_report(lines: DataFrame) -> DataFrame:
    """Report row counts, distinct counts and quantities per stage: 'raw', 'bought', 'cleaned' and 'ratings'."""
    quantity_aggs = (
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
        F.sum("quantity").alias("net_quantity"),
    )
    purchases = drop_returns(lines)
    stages = {"raw": lines, "bought": purchases, "cleaned": dedup_rows(purchases)}
    line_stats = {
        name: distinct_counts(df, LINE_COUNTS, *quantity_aggs)
        for name, df in stages.items()
    }
    # Duplicate lines affect a rating's value but not whether it exists, so deduplication is skipped.
    rating_stats = {
        "ratings": distinct_counts(ratings(with_strength(purchases)), ID_COUNTS)
    }
    return union_with_label("stage", line_stats).unionByName(
        union_with_label("stage", rating_stats), allowMissingColumns=True
    )


def describe_numeric(
    stages: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Compute exact summary statistics for the given numeric columns of each stage, including empty ones."""
    keys = ["stage", "column_name"]
    values = union_with_label(
        "stage", {name: finite_values(*stage) for name, stage in stages.items()}
    )
    expected_keys = [
        (name, column) for name, (_, columns) in stages.items() for column in columns
    ]
    keys_df = create_small_table(
        values.sparkSession, expected_keys, "stage string, column_name string"
    )
    return keys_df.join(describe_values(values, keys), keys, "left").fillna({"n": 0})


def net_quantity(lines: DataFrame, key: str) -> DataFrame:
    """Rank products or customers by units purchased minus units returned, in descending order."""
    by_key = lines.filter(col(key).isNotNull()).groupBy(key)
    totals = by_key.agg(coalesce(F.sum("quantity"), lit(0)).alias("net_quantity"))
    return rank_by_measure(totals, "net_quantity", [key])


def customer_quantity_frequency(lines: DataFrame) -> DataFrame:
    """Count purchase and return lines per customer and quantity, ranked by ascending frequency."""
    keys = ["customer_id", "quantity"]
    valid_lines = lines.filter(
        col("customer_id").isNotNull() & col("quantity").isNotNull()
    )
    counts = valid_lines.groupBy(*keys).agg(count("*").alias("n_lines"))
    return rank_by_measure(counts, "n_lines", keys, ascending=True)


def customer_activity(cleaned: DataFrame) -> DataFrame:
    """Count cleaned lines and rated products per customer, ranked by descending line count."""
    by_customer = pair_totals(cleaned).groupBy("customer_id")
    counts = by_customer.agg(
        F.sum("n_cleaned").alias("n_lines"), count_if(is_rated()).alias("n_products")
    )
    return rank_by_measure(counts, "n_lines", ["customer_id"])


def cold_start_summary(
    cleaned: DataFrame, threshold: int = ModelSettings.cold_threshold
) -> DataFrame:
    """Count 'cold' and 'warm' customers and compute exact summary statistics of their line counts."""
    by_customer = cleaned.filter(col("customer_id").isNotNull()).groupBy("customer_id")
    counts = by_customer.agg(count("*").cast("double").alias("number"))
    segment = when(col("number") < threshold, "cold").otherwise("warm")
    summary = describe_values(counts.withColumn("segment", segment), ["segment"])
    return summary.withColumnRenamed("n", "n_customers")


def product_popularity(cleaned: DataFrame) -> DataFrame:
    """Count lines, invoices, customers and repeat customers per product, ranked by customer count."""
    keys = ["product_id", "customer_id", "invoice_no"]
    orders = cleaned.filter(col("product_id").isNotNull()).groupBy(*keys).count()
    orders = orders.withColumn("invoiced", col("invoice_no").isNotNull())
    # Grouping sets yield a row per customer and a row per invoice in one pass; the ungrouped id is null.
    grouping_sets = [["product_id", "customer_id"], ["product_id", "invoice_no"]]
    groups = orders.groupingSets(grouping_sets, *keys).agg(
        (F.sum("count") * grouping("invoice_no")).alias("buyer_lines"),
        count_if("invoiced").alias("n_orders"),
    )
    counts = groups.groupBy("product_id").agg(
        F.sum("buyer_lines").alias("n_lines"),
        count("invoice_no").alias("n_invoices"),
        count("customer_id").alias("n_customers"),
        count(when(col("n_orders") >= 2, col("customer_id"))).alias(
            "n_repeat_customers"
        ),
    )
    return rank_by_measure(counts, "n_customers", ["product_id"])


def largest_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` purchases and the top ``n`` returns by absolute quantity."""
    lines = lines.select("line_no", *PAIR, "quantity")
    quantity = col("quantity")
    top_by_kind = {
        "purchase": top_n_rows(
            lines.filter(quantity > 0), [quantity.desc(), "line_no"], n
        ),
        "return": top_n_rows(
            lines.filter(quantity < 0), [quantity.asc(), "line_no"], n
        ),
    }
    abs_quantity = F.abs(quantity.cast("decimal(20, 0)"))
    ranked = top_per_group(
        union_with_label("kind", top_by_kind),
        ["kind"],
        [abs_quantity.desc(), "line_no"],
        n,
    )
    return ranked.select("kind", "rank", *lines.columns)


def reversed_purchases(lines: DataFrame, min_quantity: int = 1) -> DataFrame:
    """Find purchases that have a return with the same customer, product and quantity."""
    lines = drop_null_ids(lines).select("line_no", *PAIR, "quantity")
    quantity = col("quantity")
    is_return = quantity <= -min_quantity
    is_purchase = quantity >= min_quantity
    units = (
        when(is_return, try_subtract(lit(0), quantity))
        .otherwise(quantity)
        .alias("quantity")
    )
    totals = lines.groupBy(*PAIR, units).agg(
        count_if(is_purchase).alias("n_purchases"),
        count_if(is_return).alias("n_returns"),
        F.min(when(is_return, col("line_no"))).alias("first_return_line_no"),
    )
    totals = materialize(totals.filter("n_purchases > 0 and n_returns > 0"), "returns")
    matches = salted_join(
        lines.filter(is_purchase), totals, [*PAIR, "quantity"], "n_purchases", "line_no"
    )
    return matches.select(*lines.columns, "n_returns", "first_return_line_no")


def description_conflicts(cleaned: DataFrame) -> DataFrame:
    """List the descriptions of products that have more than one, flagging the one used in the catalog."""
    by_description = cleaned.filter(col("product_id").isNotNull()).groupBy(
        "product_id", "description"
    )
    descriptions = materialize(
        by_description.agg(
            count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
        ),
        "wordings",
    )
    products = descriptions.groupBy("product_id").agg(
        count("description").alias("n_wordings"),
        F.min("first_line_no").alias("kept_line_no"),
    )
    conflicts = descriptions.filter(col("description").isNotNull()).join(
        products.filter(col("n_wordings") >= 2), "product_id"
    )
    is_canonical = col("first_line_no") == col("kept_line_no")
    return conflicts.select(*descriptions.columns, is_canonical.alias("kept"))


def id_index(lines: DataFrame) -> DataFrame:
    """Assign zero-based indices to rated customers and catalog products, by id and by first purchase."""
    purchases = with_strength(drop_returns(lines))
    has_rating = col("product_id").isNotNull() & col("value").isNotNull()

    def build_index(key: str, is_eligible: Column) -> DataFrame:
        ids = purchases.filter(col(key).isNotNull()).groupBy(key)
        ids = ids.agg(
            F.min("line_no").alias("line_no"), bool_or(is_eligible).alias("qualifies")
        )
        by_id = build_axis(ids.filter("qualifies"), [key]).frame
        by_first_seen = build_axis(
            by_id.withColumnRenamed("position", "sorted_index"), ["line_no"]
        ).frame
        first_seen = col("position").alias("first_seen_index")
        return by_first_seen.select(
            col(key).cast("string").alias("id"), "sorted_index", first_seen
        )

    customers, products = run_in_parallel(
        lines.sparkSession,
        lambda: build_index("customer_id", has_rating),
        lambda: build_index("product_id", lit(True)),
    )
    return union_with_label("axis", {"customer": customers, "product": products})
