"""Rerun all reports on an existing warehouse without rebuilding or modifying it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.plans.reports import RELEASE_BASELINE, write_reports
from tillbook.sources.warehouse import Warehouse
from tillbook.toolkit.folders import new_version
from tillbook.toolkit.reshape import create_literal_df

OVERVIEW_TYPES = {"report": "string", "row_count": "bigint", "failed_checks": "bigint"}


def reanalyse(
    warehouse: Warehouse,
    baseline_metrics: DataFrame,
    output: str,
    baseline: str = RELEASE_BASELINE,
    stop_on_failure: bool = True,
) -> DataFrame:
    """Write the eleven reports and return one summary row per report.

    By default, a failed check raises after its report is written. With ``stop_on_failure=False``
    all reports are written, which helps when debugging a corrupted warehouse.
    """
    with new_version(warehouse.spark, output) as version:
        reports = write_reports(
            warehouse, baseline_metrics, baseline, version, stop=stop_on_failure
        )
    overview_rows = []
    for report in reports.values():
        if stop_on_failure:
            report.require_pass()
        failure_count = (
            None if report.failed_checks is None else len(report.failed_checks)
        )
        overview_rows.append((report.name, report.row_count, failure_count))
    return create_literal_df(warehouse.spark, OVERVIEW_TYPES, overview_rows)
