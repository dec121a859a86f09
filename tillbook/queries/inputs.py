"""Loaders for the input tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import settings
from tillbook.sources.lines import standardize_columns
from tillbook.sources.warehouse import Warehouse


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw invoice lines for a full build."""
    return standardize_columns(
        spark.read.parquet(get_table_path(data_dir, "invoice_lines"))
    )


def refresh_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incremental raw lines that arrived after the stored warehouse was loaded."""
    return standardize_columns(
        spark.read.parquet(get_table_path(data_dir, "refresh_lines"))
    )


def sheet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files, one row per file."""
    return spark.read.parquet(get_table_path(data_dir, "sheet_files"))


def load_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered workbooks, one row per file."""
    return spark.read.parquet(get_table_path(data_dir, "workbook_files"))


def load_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Load the ``stored_*`` tables, or the current tables if ``data_dir`` is a build output."""
    return Warehouse.open(spark, str(data_dir))


def baseline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the expected metric values for baseline reconciliation."""
    return settings.read_expected_metrics(
        spark, get_table_path(data_dir, "baseline_figures")
    )


def dashboard_slicers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dashboard's slicers (saved filters)."""
    return settings.read_slicers(spark, get_table_path(data_dir, "dashboard_slicers"))
