"""Queries that run warehouse-level jobs. Each returns its job's summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.build import build_warehouse
from tillbook.plans.dashboard import refresh_dashboard
from tillbook.plans.export import export_star_schema
from tillbook.plans.publish import publish_star_schema, compute_control_totals
from tillbook.plans.reanalyse import reanalyse
from tillbook.plans.repair import repair_warehouse
from tillbook.plans.verify import verify_build
from tillbook.queries.inputs import baseline_figures, invoice_lines, load_warehouse
from tillbook.toolkit.scratch import create_scratch_dir


def star_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven tables and return row counts and revenue read back from the output."""
    return compute_control_totals(
        publish_star_schema(invoice_lines(spark, data_dir), create_scratch_dir(spark))
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full build, gated by the model checks and the release baseline."""
    expected_df = baseline_figures(spark, data_dir)
    return build_warehouse(
        invoice_lines(spark, data_dir), expected_df, create_scratch_dir(spark)
    )


def artifact_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a build and verify that its artifacts are consistent with each other and the source."""
    lines_df = invoice_lines(spark, data_dir)
    output = create_scratch_dir(spark)
    build_warehouse(lines_df, baseline_figures(spark, data_dir), output)
    return verify_build(lines_df, output).rows


def warehouse_reanalysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eleven reports for the stored warehouse, continuing even if checks fail."""
    warehouse = load_warehouse(spark, data_dir)
    expected_df = baseline_figures(spark, data_dir)
    return reanalyse(
        warehouse, expected_df, create_scratch_dir(spark), stop_on_failure=False
    )


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored warehouse from its staging table and return the changed sales rows."""
    return repair_warehouse(
        load_warehouse(spark, data_dir), create_scratch_dir(spark)
    ).changes


def bi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored star schema as CSV and return each table's round-trip check results."""
    return export_star_schema(
        load_warehouse(spark, data_dir), create_scratch_dir(spark)
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard from an export and return its measures alongside the warehouse's."""
    warehouse = load_warehouse(spark, data_dir)
    export_dir = create_scratch_dir(spark)
    export_star_schema(warehouse, export_dir)
    return refresh_dashboard(warehouse, export_dir, create_scratch_dir(spark))
