"""Clean, deduplicate and classify lines as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import invoice_date
from tillbook.operators import cleaning
from tillbook.schema import BUSINESS_COLUMNS, STAGING
from tillbook.sources.table_set import TableSet
from tillbook.streaming import batches
from tillbook.toolkit.parallel import run_concurrently

EXCEPTIONS_TABLE = "exceptions"


def start(lines: DataFrame, output: str, every: str | None = None) -> StreamingQuery:
    """Stream the first occurrence of each line to staging, and non-sales to the exceptions table."""
    return batches.start(lines, output, _apply_batch, every)


def _apply_batch(lines: DataFrame, tables: TableSet) -> None:
    # Staging cannot be the dedup state: it converts quantities to integers and fills descriptions.
    deduplicated_df = cleaning.deduplicate(cleaning.parse_lines(lines)).drop(
        "duplicates_removed"
    )
    with_date_df = deduplicated_df.withColumn(batches.DATE_COLUMN, invoice_date())
    staged_df = cleaning.to_staging(
        batches.insert_unseen_rows(with_date_df, BUSINESS_COLUMNS, tables, "seen_lines")
    )
    run_concurrently(
        lines.sparkSession,
        lambda: batches.append(staged_df, tables, STAGING.name),
        lambda: batches.append(
            cleaning.filter_exceptions(staged_df), tables, EXCEPTIONS_TABLE
        ),
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the staging table as of the last committed batch."""
    return batches.load_committed_tables(spark, output).read(STAGING.name, STAGING.ddl)


def read_exceptions(spark: SparkSession, output: str) -> DataFrame:
    """Read the staged non-sale lines as of the last committed batch."""
    return batches.load_committed_tables(spark, output).read(
        EXCEPTIONS_TABLE, STAGING.ddl
    )
