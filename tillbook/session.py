"""SparkSession factory and the default configuration used by the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build generates several hundred classes. The default cache of 100 would keep recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillbook", conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts are left to the cluster.

    These settings do not affect the library's results, so any other session works as well.
    """
    conf = {**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
