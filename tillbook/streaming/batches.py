"""Exactly-once updates of stored tables from a stream.

A duplicate may arrive years after the original line, so no watermark can safely expire
deduplication state. That state is therefore kept in Parquet *state tables* on shared storage, not
in executor state. Each micro-batch commits its state tables and results as one version. Replay
after a restart is idempotent: either nothing was committed, or all of the batch's lines are
already in the state table and have no effect.

Tables used for lookups are partitioned into *buckets*: by month if they have a date column,
otherwise by a hash of their first column. A batch reads only the buckets that its rows map to.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    month,
    pmod,
    xxhash64,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.table_set import BUCKET_COLUMN, TableSet
from tillbook.toolkit.folders import Folder, get_current_version, version_after
from tillbook.toolkit.joins import flag_existing_rows
from tillbook.toolkit.scratch import materialize, short_lived_scratch

DATE_COLUMN = "sale_date"
# Each batch adds a part to each table. Tiered compaction merges this many parts of the same tier
# into one, so even a million batches leave only a few dozen folders to read.
PARTS_PER_MERGE = 16
# The stored table layout depends on this value, so it must not change once a stream has run.
NUM_HASH_BUCKETS = 32


def start(
    stream: DataFrame,
    output: str,
    apply_batch: Callable[[DataFrame, TableSet], None],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch to the tables in ``output``.

    ``every`` is the trigger interval. If unset, the query processes all available data and stops.
    """
    latest_version = Folder(stream.sparkSession, output).latest_version()

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal latest_version
        root = Folder(batch_df.sparkSession, output)
        with short_lived_scratch(), version_after(root, latest_version) as version:
            tables = TableSet.continued_in(version, latest_version)
            apply_batch(batch_df, tables)
            tables.write_manifest(batch_id=batch_id)
        latest_version = version

    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_dir = Folder(stream.sparkSession, output) / "_checkpoint"
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_dir.path).start()


def load_committed_tables(spark: SparkSession, output: str) -> TableSet:
    """Load a streaming job's tables as of its last committed batch."""
    return TableSet.committed_in(get_current_version(spark, output))


def _count_parts_to_compact(batch_number: int) -> int:
    """Return how many of the newest parts to compact after this batch, cascading across tiers."""
    num_parts = 1
    while batch_number % PARTS_PER_MERGE == 0:
        batch_number //= PARTS_PER_MERGE
        num_parts += PARTS_PER_MERGE - 1
    return num_parts


def _sort_by_date(rows: DataFrame) -> DataFrame:
    return (
        rows.sortWithinPartitions(DATE_COLUMN) if DATE_COLUMN in rows.columns else rows
    )


def _hash_bucket(rows: DataFrame) -> Column:
    if DATE_COLUMN in rows.columns:
        return coalesce(year(DATE_COLUMN) * 100 + month(DATE_COLUMN), lit(0))
    return pmod(xxhash64(rows.columns[0]), lit(NUM_HASH_BUCKETS))


def _repartition_by_bucket(rows: DataFrame) -> DataFrame:
    """Repartition by bucket to limit the file count, sorting by date or else the first column.

    The rebalance hint splits skewed buckets.
    """
    bucketed_df = rows.withColumn(BUCKET_COLUMN, _hash_bucket(rows)).hint(
        "rebalance", BUCKET_COLUMN
    )
    return bucketed_df.sortWithinPartitions(
        BUCKET_COLUMN, DATE_COLUMN if DATE_COLUMN in rows.columns else rows.columns[0]
    )


def read_matching_buckets(rows: DataFrame, tables: TableSet, name: str) -> DataFrame:
    """Read a stored table, pruned to the buckets and dates that could match ``rows``."""
    buckets = [
        bucket for (bucket,) in rows.select(_hash_bucket(rows)).distinct().collect()
    ]
    stored_df = tables.read_shelves(name, buckets)
    return (
        stored_df.filter(_build_date_filter(rows))
        if DATE_COLUMN in rows.columns
        else stored_df
    )


def append(
    rows: DataFrame,
    tables: TableSet,
    name: str,
    apply_layout: Callable[[DataFrame], DataFrame] = _sort_by_date,
    compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Append a batch's rows to a table and return them as stored.

    When compaction is due, ``compact`` is applied to the rows of the parts being merged.
    """
    appended_df = tables.append(name, apply_layout(rows))
    num_parts = _count_parts_to_compact(tables.version.number)
    if num_parts > 1:
        tables.merge_newest(name, num_parts, lambda df: apply_layout(compact(df)))
    return appended_df


def _build_date_filter(rows: DataFrame) -> Column:
    """Build a filter on the dates in ``rows`` that can be pushed down to the Parquet scan.

    Collecting the distinct dates is safe because there is at most one per calendar day.
    """
    dates = [date for (date,) in rows.select(DATE_COLUMN).distinct().collect()]
    date_filter = col(DATE_COLUMN).isin([date for date in dates if date])
    return date_filter | isnull(DATE_COLUMN) if None in dates else date_filter


def insert_unseen_rows(
    rows: DataFrame, keys: Sequence[str], tables: TableSet, state_table: str
) -> DataFrame:
    """Insert and return the ``rows`` whose unique ``keys`` are not yet in ``state_table``."""
    if state_table in tables:
        rows = materialize(rows)
        flagged_df = flag_existing_rows(
            rows, read_matching_buckets(rows, tables, state_table), keys, "seen"
        )
        rows = flagged_df.filter(~col("seen")).drop("seen")
    return append(rows, tables, state_table, _repartition_by_bucket)


def upsert(
    changed: DataFrame, keys: Sequence[str], tables: TableSet, name: str
) -> None:
    """Append only the changed rows as new revisions; :func:`latest` drops old ones on read."""

    def add_revision(rows: DataFrame) -> DataFrame:
        return rows.withColumn("revision", lit(tables.version.number))

    append(
        add_revision(changed),
        tables,
        name,
        _repartition_by_bucket,
        lambda df: add_revision(latest(df, keys)),
    )


def latest(revisions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest revision for each key of a table written by :func:`upsert`."""
    value_columns = revisions_df.drop(*keys, "revision").columns
    latest_df = revisions_df.groupBy(*keys).agg(
        *(max_by(name, "revision") for name in value_columns)
    )
    return latest_df.toDF(*keys, *value_columns)
