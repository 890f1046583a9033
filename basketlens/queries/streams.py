"""Streaming queries, each running its job until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.runtime import scratch_folder
from basketlens.streaming import purchases, recommendations
from basketlens.streaming.feeds import create_job_from_tables
from basketlens.streaming.job import StreamJob


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return create_job_from_tables(
        job, spark, data_dir, scratch_folder(spark, "stream")
    ).catch_up()


def stream_clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed's purchase lines, dropping duplicates regardless of how late they arrive."""
    return _run_stream_job(purchases.CleanPurchases, spark, data_dir)


def stream_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ratings from the feed and return the resulting table."""
    return _run_stream_job(purchases.RatingsUpsert, spark, data_dir)


def stream_hourly_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, quantity and amount by hour and country, dropping events over a day late."""
    return _run_stream_job(purchases.HourlyPurchases, spark, data_dir)


def stream_reversed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases in the feed that were returned in full within 30 days."""
    return _run_stream_job(purchases.ReversedPurchases, spark, data_dir)


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the historical catalog with products first purchased in the feed."""
    return _run_stream_job(purchases.CatalogUpsert, spark, data_dir)


def stream_cold_start_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed delivery at which each cold-start or new customer reached five cleaned lines."""
    return _run_stream_job(recommendations.ColdStartExits, spark, data_dir)


def stream_refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all customers with purchases in the feed and return the published recommendations."""
    return _run_stream_job(recommendations.RefreshRecommendations, spark, data_dir)


def stream_serve_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one recommended product for each app request."""
    return _run_stream_job(recommendations.ServeRecommendations, spark, data_dir)
