"""Purchase aggregations by country and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    hour,
    lit,
    sequence,
)

from basketlens.functions.times import time_slots
from basketlens.operators.cleaning import drop_returns
from basketlens.operators.ordering import top_per_group
from basketlens.operators.ratings import drop_null_ids
from basketlens.runtime import materialize
from basketlens.sources.tables import PAIR

_SLOT_KEYS = ["dimension", "slot"]
_MAX_SLOT = 12


def purchases_by_country(cleaned_lines: DataFrame) -> DataFrame:
    """Aggregate lines, customers, quantity and amount by raw country value; nulls form their own group."""
    return cleaned_lines.groupBy("country").agg(
        count("*").alias("n_lines"),
        count_distinct("customer_id").alias("n_customers"),
        F.sum("quantity").alias("total_quantity"),
        coalesce(F.sum("amount"), lit(0.0)).alias("total_amount"),
    )


def purchases_by_hour(cleaned_lines: DataFrame) -> DataFrame:
    """Compute the count and share of lines per hour of day; lines without a timestamp have a null hour."""
    by_hour = cleaned_lines.groupBy(hour("invoice_date").alias("hour_of_day"))
    counts = materialize(by_hour.agg(count("*").alias("n_lines")), "hours")
    return counts.withColumn(
        "share", col("n_lines") / counts.agg(F.sum("n_lines")).scalar()
    )


def context_top_products(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return each country's top ``n`` products by distinct buyers, per period of day, weekday and month."""
    slots = time_slots("invoice_date")
    valid_lines = drop_null_ids(drop_returns(lines)).filter(
        col("invoice_date").isNotNull() & col("country").isNotNull()
    )
    # Encode slots as bitmasks so each buyer of a product is shuffled once rather than once per slot.
    buyers = (
        valid_lines.withColumns(slots)
        .groupBy("country", *PAIR)
        .agg(*(expr(f"bit_or(shiftleft(1, {name}))").alias(name) for name in slots))
    )
    buyer_slots = (
        buyers.unpivot(["country", "product_id"], [*slots], "dimension", "bits")
        .withColumn("slot", explode(sequence(lit(0), lit(_MAX_SLOT))))
        .filter(bit_get("bits", "slot") == 1)
    )
    group_keys = ["country", *_SLOT_KEYS]
    counts = buyer_slots.groupBy(*group_keys, "product_id").agg(
        count("*").alias("n_customers")
    )
    top_products = top_per_group(
        counts, group_keys, [desc("n_customers"), "product_id"], n
    )
    return top_products.select(*group_keys, "rank", "product_id", "n_customers")


def customer_time_preferences(cleaned_lines: DataFrame) -> DataFrame:
    """Compute each customer's share of lines per time slot and its lift over the all-customer baseline."""
    slots = time_slots("invoice_date")
    valid_lines = cleaned_lines.filter(
        col("customer_id").isNotNull() & col("invoice_date").isNotNull()
    )
    line_slots = valid_lines.withColumns(slots).unpivot(
        "customer_id", [*slots], *_SLOT_KEYS
    )
    counts = materialize(
        line_slots.groupBy("customer_id", *_SLOT_KEYS).agg(count("*").alias("n_lines")),
        "slots",
    )

    def share_within(*keys: str) -> Column:
        return col("n_lines") / F.sum("n_lines").over(Window.partitionBy(*keys))

    baseline = counts.groupBy(*_SLOT_KEYS).agg(F.sum("n_lines").alias("n_lines"))
    baseline = baseline.select(
        *_SLOT_KEYS, share_within("dimension").alias("usual_share")
    )
    shares = counts.withColumn("share", share_within("customer_id", "dimension"))
    # Safe to broadcast: at most 4 + 7 + 12 rows (periods of day, weekdays and months).
    return shares.join(broadcast(baseline), _SLOT_KEYS).select(
        *shares.columns, (col("share") / col("usual_share")).alias("lift")
    )
