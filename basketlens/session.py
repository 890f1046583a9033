"""SparkSession configuration for the CLI. The library itself works with any session."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_OPTIONS = {
    "spark.ui.enabled": "false",
    # Model fitting runs more distinct stages than the default 100-entry codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up its checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended options; master and memory are left to ``spark-submit``."""
    return SparkSession.builder.appName("basketlens").config(map=RECOMMENDED_OPTIONS)
