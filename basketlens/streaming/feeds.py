"""Registry of streaming jobs, and a factory that builds them from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from basketlens.sources.tables import read_table, stream_table
from basketlens.streaming import purchases, recommendations
from basketlens.streaming.job import StreamJob

JOBS: dict[str, type[StreamJob]] = {
    "clean_purchases": purchases.CleanPurchases,
    "ratings_upsert": purchases.RatingsUpsert,
    "hourly_purchases": purchases.HourlyPurchases,
    "catalog_upsert": purchases.CatalogUpsert,
    "reversed_purchases": purchases.ReversedPurchases,
    "cold_start_exits": recommendations.ColdStartExits,
    "refresh_recommendations": recommendations.RefreshRecommendations,
    "serve_recommendations": recommendations.ServeRecommendations,
}


def create_job_from_tables(
    job_cls: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    output: str,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Create a job with default settings that reads its streaming and static inputs from ``data_dir``."""
    stream = stream_table(spark, data_dir, job_cls.feed, files_per_batch)
    return job_cls(
        stream,
        output,
        *(read_table(spark, data_dir, name) for name in job_cls.static_inputs),
    )
