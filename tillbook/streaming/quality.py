"""Monitor per-sheet data quality metrics as lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators import cleaning
from tillbook.schema import STATUSES
from tillbook.sources.table_set import TableSet
from tillbook.streaming import batches

SHEET_QUALITY_TABLE = "sheet_quality"
SHEET_KEYS = ("source_sheet",)
# Count column for each status, in the same order as STATUSES.
STATUS_COUNT_COLUMNS = (
    "sales",
    "cancellations",
    "returns",
    "missing_required",
    "invalid_quantity",
    "invalid_price",
)


def compute_sheet_quality(lines: DataFrame) -> DataFrame:
    """Count each sheet's lines by status, including duplicates, for streaming or batch input.

    A single unparseable date fails the warehouse's date check, so it sets ``blocks_build``.
    """
    status = col("record_status")
    return (
        cleaning.classify_raw_lines(lines, *SHEET_KEYS)
        .groupBy(*SHEET_KEYS)
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(status == s).alias(name)
                for s, name in zip(STATUSES, STATUS_COUNT_COLUMNS)
            ),
            count_if(isnull("invoice_timestamp")).alias("invalid_dates"),
        )
        .withColumn("blocks_build", col("invalid_dates") > 0)
    )


def start(lines: DataFrame, output: str, every: str | None = None) -> StreamingQuery:
    """Start a query that updates the quality table. Spark's state store holds one row per sheet."""

    def upsert_batch(batch_df: DataFrame, tables: TableSet) -> None:
        batches.upsert(batch_df, SHEET_KEYS, tables, SHEET_QUALITY_TABLE)

    return batches.start(
        compute_sheet_quality(lines), output, upsert_batch, every, mode="update"
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the quality table as of the last committed batch."""
    return batches.latest(
        batches.load_committed_tables(spark, output).read(SHEET_QUALITY_TABLE),
        SHEET_KEYS,
    )
