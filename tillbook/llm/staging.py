"""Checkpoint intermediate results between the phases of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.toolkit.scratch import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files.

    Otherwise shuffle files remain until the next JVM garbage collection, and peak disk usage is
    the sum of all phases instead of that of the largest one.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
