"""Reporting stages: validation, analyses, findings and baseline reconciliation.

Each stage writes its report and returns the rows read back from storage, so downstream stages use
the small report outputs instead of rescanning the fact table for the same metric.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.errors import ChecksFailedError
from tillbook.operators import analyses, baseline, checks, findings
from tillbook.operators.constraints import TableScans
from tillbook.sources.csv_tables import write_csv
from tillbook.sources.warehouse import Warehouse
from tillbook.toolkit.folders import Folder, new_version
from tillbook.toolkit.parallel import map_concurrently, memoize, run_concurrently
from tillbook.toolkit.reshape import create_literal_df
from tillbook.toolkit.scratch import checkpoint, materialize

MODEL_CHECKS = "model_checks"
BASELINE_RECONCILIATION = "baseline_reconciliation"
BUSINESS_FINDINGS = "business_findings"
RELEASE_BASELINE = "release"

VALIDATION_SUMMARY_PATH = "validation/summary.json"
ANALYSIS_MANIFEST_PATH = "analyses/manifest.json"
BASELINE_SUMMARY_PATH = "baseline/summary.json"

Analysis = Callable[[Warehouse], DataFrame]

ANALYSES: dict[str, Analysis] = {
    "core_kpis": lambda w: analyses.core_kpis(w.fact),
    "monthly_revenue": lambda w: analyses.monthly_revenue(w.fact, w.dates),
    "country_performance": lambda w: analyses.country_performance(w.fact, w.locations),
    "product_performance": lambda w: analyses.product_performance(w.fact, w.products),
    "customer_performance": lambda w: analyses.customer_performance(
        w.fact, w.customers
    ),
    "revenue_concentration": lambda w: analyses.revenue_concentration(w.fact),
    "repeat_customers": lambda w: analyses.repeat_customers(w.fact),
    "yearly_order_behavior": lambda w: analyses.yearly_order_behavior(w.fact),
}
# Analyses that the findings and the baseline metrics depend on.
HEADLINE_ANALYSES = (
    "core_kpis",
    "monthly_revenue",
    "country_performance",
    "revenue_concentration",
    "repeat_customers",
)


@dataclass(frozen=True)
class Report:
    """A persisted report. ``failed_checks`` is None unless the report holds check results."""

    name: str
    rows: DataFrame
    row_count: int
    failed_checks: list[str] | None = None

    def require_pass(self) -> None:
        """Raise ``ChecksFailedError`` listing the failed checks, if there are any."""
        if self.failed_checks:
            raise ChecksFailedError(self.name, self.failed_checks)


def _compute_headline_totals(fact_df: DataFrame) -> DataFrame:
    """Compute the single-row totals eagerly so that consumers do not each shuffle the sales."""
    totals_df = analyses.headline_totals(fact_df)
    return create_literal_df(
        fact_df.sparkSession, dict(totals_df.dtypes), totals_df.collect()
    )


def _analyses_from_totals(get_totals: Callable[[], DataFrame]) -> dict[str, Analysis]:
    return ANALYSES | {
        "core_kpis": lambda _: analyses.core_kpis_from_totals(get_totals()),
        "repeat_customers": lambda _: analyses.repeat_customers_from_totals(
            get_totals()
        ),
    }


def _analyses_from_subtotals(
    invoice_totals: DataFrame, product_totals: DataFrame
) -> dict[str, Analysis]:
    """Return analyses that use subtotals; only top-product order counts scan the fact table."""
    return {
        "monthly_revenue": lambda w: analyses.monthly_revenue(invoice_totals, w.dates),
        "country_performance": lambda w: analyses.country_performance(
            invoice_totals, w.locations
        ),
        "product_performance": lambda w: analyses.product_performance(
            w.fact, w.products, by_product=product_totals
        ),
        "customer_performance": lambda w: analyses.customer_performance(
            invoice_totals, w.customers
        ),
        "revenue_concentration": lambda _: analyses.revenue_concentration(
            invoice_totals, by_product=product_totals
        ),
        "yearly_order_behavior": lambda _: analyses.yearly_order_behavior(
            invoice_totals
        ),
    }


def compute_headline_results(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Compute the inputs to the findings and baseline metrics when no reports are available."""
    get_totals = memoize(lambda: _compute_headline_totals(warehouse.fact))
    analysis_fns = _analyses_from_totals(get_totals)
    results = map_concurrently(
        warehouse.spark,
        HEADLINE_ANALYSES,
        lambda name: checkpoint(analysis_fns[name](warehouse)),
    )
    return results | {"headline_totals": get_totals()}


def get_results_by_name(reports: Iterable[Report]) -> dict[str, DataFrame]:
    return {report.name: report.rows for report in reports}


def run_model_checks(
    warehouse: Warehouse, output: str | Folder, scanned: TableScans | None = None
) -> Report:
    """Run the twenty model checks and write their results and summary."""
    return write_check_report(checks.model_checks(warehouse, scanned), output)


def write_check_report(results_df: DataFrame, output: str | Folder) -> Report:
    with new_version(results_df.sparkSession, output) as version:
        report_df = write_csv(results_df, version / "validation" / MODEL_CHECKS)
        summary = checks.summarize(report_df).first()
        version.write_json(VALIDATION_SUMMARY_PATH, summary.asDict())
    return Report(
        MODEL_CHECKS, report_df, summary.checks_executed, summary.failed_checks
    )


def run_analyses(
    warehouse: Warehouse,
    output: str | Folder,
    analysis_fns: Mapping[str, Analysis] = ANALYSES,
) -> list[Report]:
    """Write each analysis as CSV, along with a manifest of row counts and locations."""
    with new_version(warehouse.spark, output) as version:

        def write_analysis(name: str) -> Report:
            report_df = write_csv(
                analysis_fns[name](warehouse), version / "analyses" / name
            )
            return Report(name, report_df, report_df.count())

        reports = map_concurrently(warehouse.spark, analysis_fns, write_analysis)
        manifest_entries = {
            name: {"row_count": report.row_count, "location": f"analyses/{name}"}
            for name, report in reports.items()
        }
        version.write_json(ANALYSIS_MANIFEST_PATH, {"reports": manifest_entries})
    return list(reports.values())


def write_findings_report(
    results: Mapping[str, DataFrame], output: str | Folder
) -> Report:
    """Write the KPI extract and the five findings as JSON."""
    spark = results["core_kpis"].sparkSession
    findings_df = findings.business_findings(
        results["monthly_revenue"],
        results["country_performance"],
        results["revenue_concentration"],
        results["repeat_customers"],
    )
    with new_version(spark, output) as version:
        path = (version / "findings" / BUSINESS_FINDINGS).path
        kpi_row, _ = run_concurrently(
            spark,
            results["core_kpis"].drop("sales_date_min", "sales_date_max").first,
            lambda: findings_df.write.json(path, ignoreNullFields=False),
        )
        kpi_values = {
            name: float(value) if isinstance(value, Decimal) else value
            for name, value in kpi_row.asDict().items()
        }
        version.write_json("findings/kpis.json", kpi_values)
    report_df = spark.read.schema(findings_df.schema).json(path)
    return Report(BUSINESS_FINDINGS, report_df, report_df.count())


def reconcile_baseline(
    warehouse: Warehouse,
    results: Mapping[str, DataFrame],
    expected_df: DataFrame,
    output: str | Folder,
    only: str | None = None,
) -> Report:
    """Reconcile metrics against ``expected_df``, filtered to the baseline ``only`` if given."""
    if only is not None:
        expected_df = expected_df.filter(col("baseline") == only)
    reconciled_df = baseline.reconcile(
        baseline.baseline_metrics(warehouse, results), expected_df
    )
    with new_version(warehouse.spark, output) as version:
        report_df = write_csv(
            reconciled_df, version / "baseline" / BASELINE_RECONCILIATION
        )
        summaries = sorted(baseline.summarize(report_df).collect())
        version.write_json(
            BASELINE_SUMMARY_PATH, [summary.asDict() for summary in summaries]
        )
    return Report(
        BASELINE_RECONCILIATION,
        report_df,
        row_count=sum(summary.checks_executed for summary in summaries),
        failed_checks=[name for summary in summaries for name in summary.failed_checks],
    )


def write_reports(
    warehouse: Warehouse,
    expected_df: DataFrame,
    baseline_name: str,
    version: Folder,
    stop: bool = True,
    scanned: TableScans | None = None,
) -> dict[str, Report]:
    """Run all reporting stages in order. If ``stop`` is set, skip the rest if validation fails."""
    reports = [run_model_checks(warehouse, version, scanned)]
    if not (stop and reports[0].failed_checks):
        invoice_totals, product_totals = run_concurrently(
            warehouse.spark,
            lambda: materialize(analyses.invoice_subtotals(warehouse.fact)),
            lambda: materialize(analyses.subtotals_by(warehouse.fact, "product_key")),
        )
        get_totals = memoize(lambda: _compute_headline_totals(invoice_totals))
        reports += run_analyses(
            warehouse,
            version,
            _analyses_from_totals(get_totals)
            | _analyses_from_subtotals(invoice_totals, product_totals),
        )
        results = get_results_by_name(reports) | {"headline_totals": get_totals()}
        reports += run_concurrently(
            warehouse.spark,
            lambda: write_findings_report(results, version),
            lambda: reconcile_baseline(
                warehouse, results, expected_df, version, only=baseline_name
            ),
        )
    return {report.name: report for report in reports}
