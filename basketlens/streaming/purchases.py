"""Streaming jobs that maintain tables of purchase lines, ratings, products and totals from the purchase feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
    try_subtract,
    unix_date,
    when,
)

from basketlens.functions.times import truncate_to_hour
from basketlens.operators.cleaning import (
    drop_returns,
    flatten_properties,
    with_strength,
)
from basketlens.operators.ratings import (
    RATINGS_SCHEMA,
    product_catalog,
    ratings,
    drop_null_ids,
)
from basketlens.runtime import materialize
from basketlens.sources.stores import Table
from basketlens.sources.tables import PAIR, PURCHASE_SCHEMA
from basketlens.streaming.job import (
    StreamJob,
    deduplicate_stream,
    deduplicate_purchases,
)

_DAYS_PER_PERIOD = 3


class CleanPurchases(StreamJob):
    """Appends deduplicated purchases with amount and strength. Malformed events go to the dead-letter sink."""

    tables = {"lines": Table(f"{PURCHASE_SCHEMA}, amount double, value double")}

    def changes(self) -> DataFrame:
        return with_strength(
            deduplicate_purchases(drop_returns(flatten_properties(self.stream)))
        )

    def set_aside(self) -> DataFrame:
        reason = when(col("properties").isNull(), "no properties").otherwise(
            "no quantity"
        )
        return self.stream.filter(col("properties.quantity").isNull()).withColumn(
            "reason", reason
        )


class RatingsUpsert(StreamJob):
    """Maintains ratings from the purchase feed, upserting only the customer-product pairs that changed."""

    tables = {"ratings": Table(RATINGS_SCHEMA, key=(*PAIR,), bucket_by="customer_id")}
    output_mode = "update"

    def changes(self) -> DataFrame:
        lines = drop_null_ids(drop_returns(flatten_properties(self.stream)))
        return ratings(with_strength(deduplicate_purchases(lines)))


class HourlyPurchases(StreamJob):
    """Maintains the line count, total quantity and total amount per purchase hour and country.

    An event is rejected as late if it arrives more than ``max_delay_hours`` after its own purchase time. Unlike a
    watermark, this rule does not depend on other events, so batch boundaries cannot change the totals.
    """

    tables = {
        "totals": Table(
            "window_start timestamp_ntz, country string, n_lines bigint, total_quantity bigint,"
            " total_amount double",
            key=("window_start", "country"),
            bucket_by="window_start",
        )
    }
    output_mode = "update"

    def __init__(self, events: DataFrame, output: str, max_delay_hours: int = 24):
        super().__init__(events, output)
        deadline = col("invoice_date") + make_dt_interval(hours=lit(max_delay_hours))
        reason = when(deadline.isNull(), "undated").when(
            col("received_at") > deadline, "too late"
        )
        purchases = drop_returns(
            flatten_properties(events, keep=("delivery_no", "received_at"))
        )
        self.lines = purchases.withColumn("reason", reason)

    def changes(self) -> DataFrame:
        lines = with_strength(
            deduplicate_purchases(self.lines.filter(col("reason").isNull()))
        )
        return lines.groupBy(
            truncate_to_hour("invoice_date").alias("window_start"), "country"
        ).agg(
            count("*").alias("n_lines"),
            F.sum("quantity").alias("total_quantity"),
            coalesce(F.sum("amount"), lit(0.0)).alias("total_amount"),
        )

    def set_aside(self) -> DataFrame:
        return self.lines.filter(col("reason").isNotNull())


class CatalogUpsert(StreamJob):
    """Upserts products on their first sale into a catalog seeded from ``purchases``.

    A product's description comes from its earliest delivery, so a stored row is overwritten only by an
    out-of-order event with a lower ``delivery_no``. Rows seeded from the history are never overwritten.
    """

    tables = {
        "catalog": Table(
            "product_id string, description string, origin string, first_delivery_no bigint",
            key=("product_id",),
            bucket_by="product_id",
        )
    }
    static_inputs = ("purchases",)

    def __init__(self, events: DataFrame, output: str, purchases: DataFrame):
        super().__init__(events, output)
        self.purchases = purchases

    @staticmethod
    def _rows(
        products: DataFrame, origin: str, delivery_no: Column
    ) -> dict[str, DataFrame]:
        columns = lit(origin).alias("origin"), delivery_no.cast("long").alias(
            "first_delivery_no"
        )
        return {"catalog": products.select("product_id", "description", *columns)}

    def starting_rows(self) -> dict[str, DataFrame]:
        return self._rows(product_catalog(self.purchases), "history", lit(None))

    def changes(self) -> DataFrame:
        return flatten_properties(self.stream).select(
            "delivery_no", "product_id", "description", "quantity"
        )

    def rows_for(self, batch: DataFrame) -> dict[str, DataFrame]:
        incoming = materialize(
            product_catalog(batch, ["delivery_no"]), "sold", self.spark
        )
        joined = incoming.join(
            self.store.read("catalog", near=incoming).drop("description"),
            "product_id",
            "left",
        )
        is_earliest = col("origin").isNull() | (
            col("delivery_no") < col("first_delivery_no")
        )
        return self._rows(joined.filter(is_earliest), "stream", col("delivery_no"))


class ReversedPurchases(StreamJob):
    """Appends each match of a purchase with a full return at most ``max_days`` later, in either arrival order."""

    tables = {
        "reversals": Table(
            "customer_id bigint, product_id string, quantity bigint, purchased_at timestamp_ntz,"
            " returned_at timestamp_ntz"
        )
    }

    def __init__(self, events: DataFrame, output: str, max_days: int = 30):
        super().__init__(events, output)
        self.max_days = max_days

    def changes(self) -> DataFrame:
        lines = drop_null_ids(flatten_properties(self.stream)).filter(
            col("invoice_date").isNotNull()
        )

        def build_join_side(quantity: Column, time_col: str) -> DataFrame:
            signed_lines = lines.select(
                *PAIR, quantity.alias("quantity"), col("invoice_date").alias(time_col)
            )
            return deduplicate_stream(drop_returns(signed_lines))

        def to_period(time_col: str, days_before: int = 0) -> Column:
            return floor(
                (unix_date(col(time_col).cast("date")) - days_before) / _DAYS_PER_PERIOD
            )

        # Binned range join: explode returns (the smaller side) over every period that could contain the purchase.
        # Adding the period to the join key reduces skew from a customer's recurring orders.
        purchases = build_join_side(col("quantity"), "purchased_at").withColumn(
            "period", to_period("purchased_at")
        )
        returns = build_join_side(
            try_subtract(lit(0), "quantity"), "returned_at"
        ).withColumn(
            "period",
            explode(
                sequence(
                    to_period("returned_at", self.max_days), to_period("returned_at")
                )
            ),
        )
        deadline = col("purchased_at") + make_dt_interval(days=lit(self.max_days))
        matches = purchases.join(returns, [*PAIR, "quantity", "period"])
        return matches.filter(
            col("returned_at").between(col("purchased_at"), deadline)
        ).drop("period")
