"""Streaming jobs that refresh and serve recommendations."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from basketlens.models.history import History, catalog_axis, materialize_pair_totals
from basketlens.models.recommender import Recommender
from basketlens.operators.cleaning import (
    dedup_rows,
    drop_returns,
    flatten_properties,
    with_strength,
)
from basketlens.operators.ledger import sort_for_ledger, filter_new_lines
from basketlens.operators.ordering import top_n_rows, top_per_group
from basketlens.operators.ratings import (
    RATINGS_SCHEMA,
    merge_pair_totals,
    customer_history,
)
from basketlens.operators.sets import union_all
from basketlens.operators.skew import salted_join
from basketlens.runtime import run_in_parallel, materialize
from basketlens.settings import ModelSettings
from basketlens.sources.stores import Table
from basketlens.sources.tables import PURCHASE_FIELDS, PURCHASE_SCHEMA
from basketlens.sources.versions import Versions
from basketlens.streaming.job import StreamJob, deduplicate_stream

_RECOMMENDATION_COLUMNS = ["rank", "product_id", "score", "source"]
_RECOMMENDATION_SCHEMA = "rank int, product_id string, score double, source string"


def _customer_lines(lines: DataFrame) -> DataFrame:
    return drop_returns(lines).filter(col("customer_id").isNotNull())


def _customer_bucketed_table(columns: str, keyed: bool = True) -> Table:
    return Table(
        f"customer_id bigint, {columns}",
        ("customer_id",) * keyed,
        bucket_by="customer_id",
    )


class ColdStartExits(StreamJob):
    """Emits a signal per customer for the delivery at which their cleaned line count reaches ``threshold``.

    Lines are counted in delivery order, regardless of processing order. The job stores each cold-start
    customer's first ``threshold`` distinct lines, historical lines first, so an earlier delivery that arrives
    out of order supersedes their signal. At most ``threshold`` lines are stored or joined per customer.
    """

    tables = {
        "signals": _customer_bucketed_table(
            "history_lines bigint, delivery_no bigint, received_at timestamp_ntz"
        ),
        "first_lines": _customer_bucketed_table(
            f"warm boolean, lines array<struct<delivery_no bigint, received_at timestamp_ntz, {PURCHASE_SCHEMA}>>"
        ),
    }
    static_inputs = ("purchases",)

    def __init__(
        self,
        events: DataFrame,
        output: str,
        purchases: DataFrame,
        threshold: int = ModelSettings.cold_threshold,
    ):
        super().__init__(events, output)
        self.purchases = purchases
        self.threshold = threshold

    def _first_lines(self, lines: DataFrame) -> DataFrame:
        """Collect each customer's first distinct ``lines`` by delivery. Historical lines (null delivery) sort first."""
        first_delivery = F.min(struct("delivery_no", "received_at")).alias("delivery")
        distinct_lines = (
            lines.groupBy(*PURCHASE_FIELDS)
            .agg(first_delivery)
            .select("delivery.*", *PURCHASE_FIELDS)
        )
        earliest_lines = top_per_group(
            distinct_lines, ["customer_id"], ["delivery_no"], self.threshold
        )
        sorted_lines = sort_array(collect_list(struct(*distinct_lines.columns)))
        return earliest_lines.groupBy("customer_id").agg(sorted_lines.alias("lines"))

    def starting_rows(self) -> dict[str, DataFrame]:
        null_delivery_cols = {
            "delivery_no": lit(None).cast("long"),
            "received_at": lit(None).cast("timestamp_ntz"),
        }
        history = self._first_lines(
            _customer_lines(self.purchases).withColumns(null_delivery_cols)
        )
        is_warm = size("lines") >= self.threshold
        return {
            "first_lines": history.withColumns(
                {"warm": is_warm, "lines": when(~is_warm, col("lines"))}
            )
        }

    def changes(self) -> DataFrame:
        return _customer_lines(
            flatten_properties(self.stream, keep=("delivery_no", "received_at"))
        )

    def rows_for(self, batch: DataFrame) -> dict[str, DataFrame]:
        incoming = materialize(self._first_lines(batch), "arrivals", self.spark)
        existing = materialize(
            customer_history(self.store.read("first_lines", near=incoming), incoming),
            "known",
        )
        cold_start = union_all(
            incoming.join(existing.filter("warm"), "customer_id", "left_anti"),
            existing.drop("warm"),
        )
        merged = self._first_lines(cold_start.select(inline("lines")))
        changed = materialize(
            merged.join(existing, ["customer_id", "lines"], "left_anti"), "changed"
        )
        threshold_line = col("lines")[self.threshold - 1]
        signals = changed.filter(size("lines") == self.threshold).select(
            "customer_id",
            (self.threshold - size(array_compact("lines.delivery_no")))
            .cast("long")
            .alias("history_lines"),
            threshold_line["delivery_no"].alias("delivery_no"),
            threshold_line["received_at"].alias("received_at"),
        )
        return {
            "signals": signals,
            "first_lines": changed.withColumn("warm", lit(False)),
        }


class RefreshRecommendations(StreamJob):
    """Rescores customers with new purchase lines, using the model saved when the job first started.

    Each customer's list is stored as one row, so a shorter or empty list fully overwrites the previous one.
    """

    tables = {
        "lists": _customer_bucketed_table(
            f"picks array<struct<{_RECOMMENDATION_SCHEMA}>>"
        ),
        "totals": Table(f"{RATINGS_SCHEMA}, n_cleaned bigint", bucket_by="customer_id"),
        "counted_lines": Table(PURCHASE_SCHEMA),
    }
    static_inputs = ("purchases", "stop_words")

    def __init__(
        self,
        events: DataFrame,
        output: str,
        purchases: DataFrame,
        stop_words: DataFrame,
        settings: ModelSettings = ModelSettings(),
    ):
        super().__init__(events, output)
        self.purchases = purchases
        self.stop_words = stop_words
        self.settings = settings
        self.models = Versions(self.spark, f"{output}/model")

    @cached_property
    def model(self) -> Recommender:
        """The saved model."""
        return Recommender.load(
            self.spark, self.models.current(), self.settings.cold_threshold
        )

    @staticmethod
    def _lists(recommender: Recommender) -> DataFrame:
        ranked_recs = sort_array(collect_list(struct(*_RECOMMENDATION_COLUMNS))).alias(
            "picks"
        )
        rec_lists = recommender.recommend().groupBy("customer_id").agg(ranked_recs)
        return recommender.history.matrix.customers.join(
            rec_lists, "customer_id", "left"
        )

    def starting_rows(self) -> dict[str, DataFrame]:
        lines, catalog = run_in_parallel(
            self.spark,
            lambda: materialize(dedup_rows(_customer_lines(self.purchases)), "lines"),
            lambda: catalog_axis(self.purchases),
        )
        totals = materialize_pair_totals(with_strength(lines))
        model = Recommender.fit(
            History.of_totals(totals, catalog), self.stop_words, self.settings
        )
        with self.models.publish() as model_dir:
            rec_lists, _ = run_in_parallel(
                self.spark, lambda: self._lists(model), lambda: model.save(model_dir)
            )
        return {
            "lists": rec_lists,
            "totals": totals,
            "counted_lines": sort_for_ledger(lines),
        }

    def changes(self) -> DataFrame:
        return _customer_lines(flatten_properties(self.stream, keep=()))

    def rows_for(self, batch: DataFrame) -> dict[str, DataFrame]:
        incoming = materialize(dedup_rows(batch), "arrivals", self.spark)
        new_lines = materialize(
            filter_new_lines(incoming, self.store.read("counted_lines")), "new-lines"
        )
        deltas = materialize_pair_totals(with_strength(new_lines))
        # Union the stored totals and the deltas before the join, so aggregating them needs no second shuffle.
        buyers = deltas.select("customer_id").distinct()
        totals = merge_pair_totals(
            union_all(self.store.read("totals", near=deltas), deltas).join(
                buyers, "customer_id"
            )
        )
        rec_lists = self._lists(self.model.applied_to(totals))
        return {
            "lists": rec_lists,
            "totals": deltas,
            "counted_lines": sort_for_ledger(new_lines),
        }

    def result(self) -> DataFrame:
        return self.store.read("lists").select("customer_id", inline("picks"))


class ServeRecommendations(StreamJob):
    """Answers each request once with the customer's top recommendation, excluding the product being viewed.

    Falls back to the best seller for visitors without recommendations. The model is fitted when the job
    first starts; its recommendations are published then and never refreshed.
    """

    tables = {
        "answers": Table(
            "request_id bigint, customer_id bigint, recommended_product_id string, source string"
        ),
        "recommendations": _customer_bucketed_table(
            _RECOMMENDATION_SCHEMA, keyed=False
        ),
        "best_sellers": Table("product_id string, popularity bigint"),
    }
    feed = "score_requests"
    static_inputs = ("purchases", "stop_words")

    def __init__(
        self,
        requests: DataFrame,
        output: str,
        purchases: DataFrame,
        stop_words: DataFrame,
        settings: ModelSettings = ModelSettings(),
    ):
        super().__init__(requests, output)
        self.purchases = purchases
        self.stop_words = stop_words
        self.settings = settings

    def starting_rows(self) -> dict[str, DataFrame]:
        recommender = Recommender.fit(
            History.of(self.purchases), self.stop_words, self.settings
        )
        return {
            "recommendations": recommender.recommend(),
            "best_sellers": recommender.history.popularity(),
        }

    @cached_property
    def _best_sellers(self) -> list[str]:
        """The two best-selling product ids. A request excludes at most one product, so two are enough."""
        top_products = top_n_rows(
            self.store.read("best_sellers"), [desc("popularity"), "product_id"], 2
        )
        return [row["product_id"] for row in top_products.collect()]

    def changes(self) -> DataFrame:
        # Retries are exact duplicates of the original request.
        return deduplicate_stream(
            self.stream.select("request_id", "customer_id", "product_id")
        )

    def rows_for(self, batch: DataFrame) -> dict[str, DataFrame]:
        requests = materialize(batch, "requests", self.spark)
        top_recs = self.store.read("recommendations", near=requests).filter(
            col("rank") <= 2
        )
        rec_lists = (
            top_recs.join(requests.groupBy("customer_id").count(), "customer_id")
            .groupBy("customer_id", "count", "source")
            .agg(
                sort_array(collect_list(struct("rank", "product_id")))[
                    "product_id"
                ].alias("own")
            )
        )

        def get_first_alternative(products: Column) -> Column:
            return get(
                F.filter(products, lambda p: ~p.eqNullSafe(col("product_id"))), 0
            )

        personalized_rec = get_first_alternative(col("own"))
        fallback_rec = get_first_alternative(
            lit(self._best_sellers).cast("array<string>")
        )
        joined = salted_join(
            requests,
            materialize(rec_lists, "lists"),
            ["customer_id"],
            "count",
            "request_id",
            "left",
        )
        responses = joined.select(
            "request_id",
            "customer_id",
            coalesce(personalized_rec, fallback_rec).alias("recommended_product_id"),
            when(personalized_rec.isNull(), "popular")
            .otherwise(col("source"))
            .alias("source"),
        )
        return {"answers": responses}
