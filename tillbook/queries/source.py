"""Ingestion and profiling queries on the source files and the raw lines before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import anomalies, profiling, sheets, sketches
from tillbook.plans.ingest import (
    ingest_sheets,
    ingest_workbooks,
    load_delivery,
    drop_rejection_details,
)
from tillbook.plans.profile import profile_lines
from tillbook.queries.inputs import invoice_lines, sheet_files, load_workbook_files
from tillbook.toolkit.scratch import create_scratch_dir


def sheet_schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's missing and extra columns, and whether its header is valid."""
    return sheets.validate_headers(sheet_files(spark, data_dir))


def sheet_checksum_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's size and whether it matches the sender's declared checksum."""
    return sheets.validate_checksums(sheet_files(spark, data_dir))


def sheet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files and return the valid lines with their sheet and line number."""
    return ingest_sheets(sheet_files(spark, data_dir), create_scratch_dir(spark)).loaded


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered workbooks and return their lines with workbook, tab and row number."""
    ingest_result = ingest_workbooks(
        load_workbook_files(spark, data_dir), create_scratch_dir(spark)
    )
    return ingest_result.loaded.drop("sheet_no")


def delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sheets and workbooks atomically and return per-file results and the load status."""
    file_dfs = sheet_files(spark, data_dir), load_workbook_files(spark, data_dir)
    return drop_rejection_details(
        load_delivery(*file_dfs, create_scratch_dir(spark)).verdicts
    )


def sheet_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines in accepted files so that their senders can correct them."""
    return sheets.find_malformed_lines(sheet_files(spark, data_dir))


def source_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint of the raw lines that is independent of row order and file layout."""
    return profiling.fingerprint(invoice_lines(spark, data_dir))


def raw_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile files and return the thirty counts by section and metric."""
    return profile_lines(invoice_lines(spark, data_dir), create_scratch_dir(spark))


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and distinct counts of invoices, customers, products and countries."""
    return profiling.coverage(invoice_lines(spark, data_dir))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and null rate of each source column."""
    return profiling.missing_cells(invoice_lines(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines that are exact duplicates of another line."""
    return profiling.count_exact_duplicates(invoice_lines(spark, data_dir))


def profile_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often an invoice, or a product within an invoice, has multiple lines."""
    return profiling.grain(invoice_lines(spark, data_dir))


def profile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable, zero and negative quantities and prices, and unparseable dates."""
    return profiling.profile_measure_quality(invoice_lines(spark, data_dir))


def profile_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations and lines whose quantity sign conflicts with their invoice prefix."""
    return profiling.cancellations(invoice_lines(spark, data_dir))


def profile_by_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and date range of each sheet."""
    return profiling.summarize_sheets(invoice_lines(spark, data_dir))


def profile_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each sheet."""
    return profiling.infer_column_types(invoice_lines(spark, data_dir))


def approx_profile_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per sheet and overall, using one scan and a minimal shuffle."""
    return sketches.approx_coverage(invoice_lines(spark, data_dir))


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unparseable quantity, price or date with its count and first occurrence."""
    return anomalies.find_unparseable_cells(invoice_lines(spark, data_dir))


def sheet_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sheet's duplicate lines, grouped by the sheet of their first occurrence."""
    return anomalies.sheet_overlap(invoice_lines(spark, data_dir))
