"""Data quality, reconciliation and anomaly queries over the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import anomalies, baseline, checks, constraints, reconciliation
from tillbook.plans import reports
from tillbook.queries.inputs import baseline_figures, load_warehouse
from tillbook.toolkit.scratch import create_scratch_dir


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven staging table checks."""
    return checks.staging_checks(load_warehouse(spark, data_dir))


def fact_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight fact table checks."""
    return checks.fact_checks(load_warehouse(spark, data_dir))


def dimension_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five checks on the dimensions and the foreign keys that reference them."""
    return checks.dimension_checks(load_warehouse(spark, data_dir))


def model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validation report and return the results of all twenty checks."""
    return reports.run_model_checks(
        load_warehouse(spark, data_dir), create_scratch_dir(spark)
    ).rows


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the twenty checks in one row with the overall status and failed check names."""
    return checks.summarize(checks.model_checks(load_warehouse(spark, data_dir)))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each declared not-null, key, unique and positive-value constraint."""
    return constraints.constraint_violations(load_warehouse(spark, data_dir))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 21 headline metrics as strings, to reconcile or to save as the next baseline."""
    warehouse = load_warehouse(spark, data_dir)
    return baseline.baseline_metrics(
        warehouse, reports.compute_headline_results(warehouse)
    )


def baseline_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reconciliation report for all baselines and return one row per expected metric."""
    warehouse = load_warehouse(spark, data_dir)
    expected_df = baseline_figures(spark, data_dir)
    results = reports.compute_headline_results(warehouse)
    return reports.reconcile_baseline(
        warehouse, results, expected_df, create_scratch_dir(spark)
    ).rows


def baseline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall status and failed checks for each baseline."""
    actual_df = baseline_metrics(spark, data_dir)
    expected_df = baseline_figures(spark, data_dir)
    return baseline.summarize(baseline.reconcile(actual_df, expected_df))


def sheet_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sheet's audit counts with the current staging and fact row counts."""
    warehouse = load_warehouse(spark, data_dir)
    return reconciliation.sheet_load_reconciliation(
        warehouse.staging, warehouse.fact, warehouse.audit
    )


def fact_staging_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that differ between the fact table and the staged sales."""
    warehouse = load_warehouse(spark, data_dir)
    return reconciliation.fact_staging_diff(warehouse.staging, warehouse.fact)


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices whose lines have conflicting customers, locations or dates."""
    return anomalies.find_invoice_conflicts(load_warehouse(spark, data_dir).fact)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced above or below their product's median by a factor of five or more."""
    return anomalies.find_price_outliers(load_warehouse(spark, data_dir).fact)
