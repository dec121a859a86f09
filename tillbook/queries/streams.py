"""Queries that run a streaming job until its source is exhausted and return the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries.inputs import load_warehouse, get_table_path
from tillbook.schema import BUSINESS_COLUMNS
from tillbook.streaming import quality, staging, totals
from tillbook.streaming.arrivals import read_line_stream
from tillbook.toolkit.scratch import create_scratch_dir


def stream_staging_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the refresh lines as a stream, and return the staging rows."""
    stream_df = read_line_stream(spark, get_table_path(data_dir, "refresh_lines"))
    output = create_scratch_dir(spark)
    staging.start(stream_df, output).awaitTermination()
    staging_df = staging.read(spark, output)
    return staging_df.select(
        "source_line_id", *BUSINESS_COLUMNS, "line_revenue", "record_status"
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the invoice line stream into sales by day and country."""
    stream_df = read_line_stream(spark, get_table_path(data_dir, "invoice_lines"))
    output = create_scratch_dir(spark)
    totals.start_daily_revenue(stream_df, output).awaitTermination()
    return totals.read_daily_revenue(spark, output)


def stream_sheet_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each incoming sheet's lines by status and flag sheets that would fail the date check."""
    stream_df = read_line_stream(spark, get_table_path(data_dir, "refresh_lines"))
    output = create_scratch_dir(spark)
    quality.start(stream_df, output).awaitTermination()
    return quality.read(spark, output)


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue per customer in the refresh lines, with repeat and new flags."""
    stream_df = read_line_stream(spark, get_table_path(data_dir, "refresh_lines"))
    output = create_scratch_dir(spark)
    existing_customers_df = load_warehouse(spark, data_dir).customers
    totals.start_customer_totals(
        stream_df, existing_customers_df, output
    ).awaitTermination()
    return totals.read_customer_totals(spark, output)
