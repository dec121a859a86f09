"""Cleaning stage: write the staging rows, the exception rows and a cleaning summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.operators import cleaning
from tillbook.schema import STAGING, STATUSES
from tillbook.sources.csv_tables import TIMESTAMP_FORMAT_SECONDS, write_csv
from tillbook.sources.lines import standardize_columns
from tillbook.sources.table_set import TableSet
from tillbook.toolkit.folders import Folder, new_version
from tillbook.toolkit.parallel import run_concurrently
from tillbook.toolkit.sizing import short_scan_tasks

CLEANING_SUMMARY_PATH = "cleaning/summary.json"


def clean_lines(raw_df: DataFrame, output: str) -> DataFrame:
    """Clean the raw lines, write the stage's output files and return the staging table."""
    spark = raw_df.sparkSession
    lines = standardize_columns(raw_df)
    with short_scan_tasks(spark), new_version(spark, output) as version:
        tables = TableSet(version)
        staging = tables.replace(STAGING.name, cleaning.clean(lines))
        run_concurrently(
            version.spark,
            lambda: write_summary(
                cleaning.compute_load_counts(
                    cleaning.count_rows_by_sheet(lines), staging
                ),
                version,
            ),
            lambda: write_cleaned_lines(staging, version),
        )
        tables.write_manifest()
    return staging


def quarantine_exceptions(raw_df: DataFrame, output: str) -> DataFrame:
    """Write only the non-sale lines and return them as read back from the output."""
    exceptions = cleaning.clean_exceptions(standardize_columns(raw_df))
    with new_version(raw_df.sparkSession, output) as version:
        return write_exceptions(exceptions, version)


def _write_lines(lines: DataFrame, folder: Folder) -> DataFrame:
    return write_csv(
        lines, folder, compression="gzip", timestamps=TIMESTAMP_FORMAT_SECONDS
    )


def write_exceptions(staging: DataFrame, version: Folder) -> DataFrame:
    return _write_lines(
        cleaning.filter_exceptions(staging), version / "cleaning" / "exceptions"
    )


def write_cleaned_lines(staging: DataFrame, version: Folder) -> None:
    """Write ``staging``, which should already be materialized, and its exceptions as gzip CSV."""
    run_concurrently(
        version.spark,
        lambda: _write_lines(staging, version / "cleaning" / "staging"),
        lambda: write_exceptions(staging, version),
    )


def write_summary(load_counts: DataFrame, version: Folder) -> None:
    staging_counts = load_counts.filter(col("record_status").isin(*STATUSES))
    summary, status_counts = run_concurrently(
        version.spark,
        cleaning.cleaning_summary(load_counts).first,
        staging_counts.groupBy("record_status").sum("lines").collect,
    )
    version.write_json(
        CLEANING_SUMMARY_PATH,
        {**summary.asDict(), "record_status_counts": dict(sorted(status_counts))},
    )
