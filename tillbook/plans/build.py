"""End-to-end pipeline from raw invoice lines to a validated warehouse, reports and CSV export."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.operators import checks, cleaning, profiling
from tillbook.operators.constraints import TableScans
from tillbook.plans import reports
from tillbook.plans.clean import write_cleaned_lines, write_summary
from tillbook.plans.export import export_star_schema
from tillbook.plans.profile import lazy_sheet_stats, write_profile
from tillbook.plans.publish import complete_warehouse
from tillbook.schema import FACT, FAIL, PASS, STAGING, STAR_TABLES
from tillbook.sources.lines import standardize_columns
from tillbook.sources.table_set import MANIFEST_PATH, TableSet
from tillbook.sources.warehouse import Warehouse
from tillbook.toolkit.folders import new_version
from tillbook.toolkit.parallel import memoize, run_concurrently
from tillbook.toolkit.reshape import create_literal_df
from tillbook.toolkit.scratch import checkpoint
from tillbook.toolkit.sieve import DuplicateSplit
from tillbook.toolkit.sizing import short_scan_tasks

RUN_SUMMARY_PATH = "run_summary.json"


def build_warehouse(
    raw_df: DataFrame,
    figures: DataFrame,
    output: str,
    baseline: str = reports.RELEASE_BASELINE,
    expected_fingerprint: int | None = None,
) -> DataFrame:
    """Profile, clean, publish, validate, analyse, reconcile and export. Return the run summary.

    A column or fingerprint mismatch raises before any output is written. A failed model or
    baseline check stops the run after its report is written: the summary status is then FAIL and
    the export is skipped.
    """
    spark = raw_df.sparkSession
    lines = standardize_columns(raw_df)
    get_sheet_stats = lazy_sheet_stats(lines, profiling.sum_row_hashes())
    verify_source = memoize(
        lambda: profiling.verify_fingerprint(
            lines, expected_fingerprint, get_sheet_stats()
        )
    )
    if expected_fingerprint is not None:
        verify_source()
    with short_scan_tasks(spark), new_version(spark, output) as version:
        tables = TableSet(version)
        get_duplicate_split = memoize(
            lambda: cleaning.split_duplicate_candidates(lines)
        )
        get_table_scans = memoize(lambda: checks.scan_tables(Warehouse.of(tables)))
        row_counts, *_ = run_concurrently(
            spark,
            lambda: _clean_and_publish(
                lines, get_sheet_stats, get_duplicate_split(), tables, get_table_scans
            ),
            lambda: write_profile(lines, get_sheet_stats, get_duplicate_split, version),
            verify_source,
        )
        tables.write_manifest(source=verify_source(), row_counts=row_counts)
        warehouse = Warehouse.of(tables)
        reports_by_name = reports.write_reports(
            warehouse, figures, baseline, version, scanned=get_table_scans()
        )
        summary = _build_run_summary(version.read_json(MANIFEST_PATH), reports_by_name)
        if summary["status"] == PASS:
            export_star_schema(warehouse, version)
            summary["tables_exported"] = len(STAR_TABLES)
        version.write_json(RUN_SUMMARY_PATH, summary)
    column_types = dict.fromkeys(summary, "bigint") | {
        "status": "string",
        "failed_stage": "string",
    }
    return create_literal_df(spark, column_types, [summary.values()])


def _clean_and_publish(
    lines: DataFrame,
    get_sheet_stats: Callable[[], DataFrame],
    duplicate_split: DuplicateSplit,
    tables: TableSet,
    get_table_scans: Callable[[], TableScans],
) -> dict[str, int]:
    staging = tables.replace(STAGING.name, cleaning.clean(lines, duplicate_split))
    get_load_counts = memoize(
        lambda: checkpoint(cleaning.compute_load_counts(get_sheet_stats(), staging))
    )
    row_counts, *_ = run_concurrently(
        lines.sparkSession,
        lambda: complete_warehouse(get_load_counts(), tables, get_table_scans),
        lambda: write_summary(get_load_counts(), tables.version),
        lambda: write_cleaned_lines(staging, tables.version),
    )
    return row_counts


def _build_run_summary(
    manifest: dict, reports_by_name: dict[str, reports.Report]
) -> dict:
    failed_reports = [
        report for report in reports_by_name.values() if report.failed_checks
    ]
    reconciliation = reports_by_name.get(reports.BASELINE_RECONCILIATION)
    return {
        "status": FAIL if failed_reports else PASS,
        "failed_stage": failed_reports[0].name if failed_reports else None,
        "source_rows": manifest["source"]["row_count"],
        "staging_rows": manifest["row_counts"][STAGING.name],
        "fact_rows": manifest["row_counts"][FACT.name],
        "validation_checks": reports_by_name[reports.MODEL_CHECKS].row_count,
        "baseline_checks": reconciliation.row_count if reconciliation else 0,
        "failed_checks": sum(len(report.failed_checks) for report in failed_reports),
        "analysis_queries": len(reports_by_name.keys() & reports.ANALYSES.keys()),
        "tables_exported": 0,
    }
