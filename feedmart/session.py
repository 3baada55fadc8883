"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site adds several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session; master and resource settings come from ``spark-submit`` or ``overrides``."""
    spark_conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("feedmart").config(map=spark_conf).getOrCreate()
