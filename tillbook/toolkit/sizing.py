"""Size-based broadcast and partitioning decisions. Estimating a size does not trigger a Spark job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

# Spark assigns each task at least 4 MB of Parquet, so a table in this range keeps one to three cores
# busy for seconds while the rest are idle. A smaller table is faster to process than to shuffle.
LOW_PARALLELISM_BYTE_RANGE = range(1024**2, 12 * 1024**2)
REPARTITION_COUNT = 32
SCAN_TASKS_PER_CORE = 3
MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the ``EXPLAIN COST`` size estimate: close for stored tables, far too high after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_if_low_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a table that only a few tasks would read, ahead of expensive per-row work.

    A larger table is already read in parallel and is not shuffled.
    """
    if df.isStreaming or estimate_size_bytes(df) not in LOW_PARALLELISM_BYTE_RANGE:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(num_cores, REPARTITION_COUNT), *keys)


@contextmanager
def short_scan_tasks(spark: SparkSession) -> Iterator[None]:
    """Use several scan tasks per core within the block, unless the session already sets a minimum.

    Spark targets one task per core and usually creates one extra, which becomes a straggler.
    Smaller tasks also use less memory when they sort or aggregate.
    """
    if spark.conf.get(MIN_SCAN_PARTITIONS_CONF, None) is not None:
        yield
        return
    spark.conf.set(
        MIN_SCAN_PARTITIONS_CONF,
        SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    try:
        yield
    finally:
        spark.conf.unset(MIN_SCAN_PARTITIONS_CONF)
