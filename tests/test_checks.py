"""Tests that each check passes on a valid warehouse and fails on the corruption it targets."""

import pytest
from pyspark.sql.functions import expr

from tests.support import (
    current_version_path,
    read_output_json,
    create_baseline_df,
    create_df,
    collect_as_dict,
    collect_single_row,
    rows,
)
from tillbook.errors import ConstraintViolationError, ChecksFailedError
from tillbook.operators import baseline, checks, constraints, reconciliation
from tillbook.plans import reports
from tillbook.schema import AUDIT, CUSTOMERS, DATES, FACT, STAGING, WAREHOUSE_TABLES
from tillbook.sources.warehouse import Warehouse

FIRST_LINE = "source_line_id = 's:2'"
FIRST_SALE = "sales_line_id = 's:2'"
IS_CANCELLATION = "record_status = 'CANCELLATION'"


def update_rows(condition, **values):
    return lambda df: df.withColumns(
        {
            name: expr(f"if({condition}, {value}, {name})")
            for name, value in values.items()
        }
    )


def duplicate_rows(condition):
    return lambda df: df.union(df.filter(condition))


def delete_rows(condition):
    return lambda df: df.filter(f"NOT ({condition})")


def corrupt_warehouse(warehouse, table, corrupt_fn):
    tables = {t: warehouse[t] for t in WAREHOUSE_TABLES}
    return Warehouse(warehouse.spark, tables | {table: corrupt_fn(warehouse[table])})


CORRUPTION_CASES = {
    "a cancellation loaded twice": (
        STAGING,
        duplicate_rows(IS_CANCELLATION),
        "raw_to_staging_row_reconciliation staging_row_count_matches_audit "
        "staging_source_line_id_is_unique staging_has_no_exact_business_duplicates",
    ),
    "a line on hold without a date": (
        STAGING,
        update_rows(IS_CANCELLATION, invoice_timestamp="null", record_status="'HELD'"),
        "staging_dates_are_valid staging_statuses_cover_every_row",
    ),
    "a return counted as a sale": (
        STAGING,
        update_rows(FIRST_LINE, return_flag="true"),
        "valid_sale_definition_is_enforced cancellations_and_returns_are_excluded_from_fact",
    ),
    "a sale loaded twice": (
        FACT,
        duplicate_rows(FIRST_SALE),
        "fact_row_count_matches_audit fact_rows_match_sale_status_rows "
        "fact_sales_line_id_is_unique fact_revenue_reconciles_to_staging_sales",
    ),
    "lost keys": (
        FACT,
        update_rows(FIRST_SALE, product_key="null", customer_key="0"),
        "fact_required_fields_are_not_null fact_foreign_keys_resolve "
        "anonymous_sales_map_to_unknown_customer",
    ),
    "a price of zero": (
        FACT,
        update_rows(FIRST_SALE, unit_price="0"),
        "fact_measures_are_positive fact_revenue_formula_is_valid",
    ),
    "revenue at the line tolerance": (
        FACT,
        update_rows(FIRST_SALE, revenue="10.0001"),
        "",
    ),
    "revenue at the total tolerance": (
        FACT,
        update_rows(FIRST_SALE, revenue="10.01"),
        "fact_revenue_formula_is_valid",
    ),
    "a customer with two keys": (
        CUSTOMERS,
        update_rows("customer_key = 1", customer_id="'9'"),
        "dimension_keys_and_natural_keys_are_unique",
    ),
    "a mistyped day": (
        DATES,
        update_rows("date_key = 20240201", date="date'2042-02-01'"),
        "date_dimension_is_continuous fact_date_range_matches_date_dimension_bounds",
    ),
    "an unreadable audit entry": (
        AUDIT,
        update_rows("metric = 'starting_row_count'", metric_value="'12 '"),
        "raw_to_staging_row_reconciliation",
    ),
}


def test_valid_warehouse_passes_and_every_check_has_a_corruption_case(warehouse):
    covered_checks = {
        name for _, _, names in CORRUPTION_CASES.values() for name in names.split()
    }
    statuses = collect_as_dict(checks.model_checks(warehouse), "check_name", "status")
    assert statuses == dict.fromkeys(covered_checks, "PASS")
    assert len(statuses) == 20


@pytest.mark.parametrize("case", CORRUPTION_CASES)
def test_corruption_fails_only_expected_checks(warehouse, case):
    table, corrupt_fn, expected = CORRUPTION_CASES[case]
    summary_df = checks.summarize(
        checks.model_checks(corrupt_warehouse(warehouse, table, corrupt_fn))
    )
    assert collect_single_row(summary_df).failed_checks == sorted(expected.split())


def test_require_pass_raises_after_report_is_written(spark, warehouse, output):
    report = reports.run_model_checks(
        corrupt_warehouse(warehouse, DATES, delete_rows("day = 15")), output
    )
    with pytest.raises(ChecksFailedError, match="date_dimension_is_continuous"):
        report.require_pass()
    summary = read_output_json(spark, output, reports.VALIDATION_SUMMARY_PATH)
    assert (
        summary.items()
        >= {"status": "FAIL", "checks_passed": 19, "checks_failed": 1}.items()
    )
    (csv_path,) = current_version_path(spark, output).rglob("*.csv")
    header, *lines = csv_path.read_text().splitlines()
    assert header == "check_name,actual_value,expected_value,status"
    assert lines == sorted(lines)


def test_constraint_violations_are_reported_with_names_and_counts(warehouse):
    corrupted = corrupt_warehouse(
        warehouse, CUSTOMERS, duplicate_rows("customer_key > 1")
    )
    corrupted = corrupt_warehouse(
        corrupted, FACT, update_rows(FIRST_SALE, quantity="-1", location_key="null")
    )
    with pytest.raises(ConstraintViolationError) as exc_info:
        constraints.require_no_violations(constraints.constraint_violations(corrupted))
    assert exc_info.value.breaches == [
        "stored_customers.customer_id UNIQUE: 2",
        "stored_customers.customer_key PRIMARY_KEY: 2",
        "stored_fact.location_key NOT_NULL: 1",
        "stored_fact.quantity POSITIVE: 1",
    ]


def test_reconciliation_traces_missing_fact_row_to_sheet_and_line(warehouse):
    staging_df = warehouse.staging
    fact_df = delete_rows(FIRST_SALE)(warehouse.fact)
    sheet_reconciliation_df = reconciliation.sheet_load_reconciliation(
        staging_df, fact_df, warehouse.audit
    )
    assert rows(sheet_reconciliation_df) == [("s", 12, 2, 10, 7, 10, 6, "FAIL")]
    diff_df = reconciliation.fact_staging_diff(staging_df, fact_df)
    assert rows(diff_df) == [("s:2", "MISSING_IN_FACT", 1, 0, -4, -10)]


def test_baseline_metrics_are_compared_as_strings_or_within_tolerance(spark):
    metrics = [("rate", "0.500000"), ("day", "2024-01-01"), ("absent", None)]
    passing = [
        ("rate", "0.500000", None),
        ("rate", "0.51", "0.01"),
        ("day", "2024-01-01", "0"),
    ]
    failing = [
        ("rate", "0.5", None),
        ("rate", "0.510000000001", "0.01"),
        ("rate", "5e-1", "1"),
        ("rate", "0.500000", "-1"),
        ("Rate", "0.500000", None),
        ("day", "2024-01-01", "1"),
        ("absent", None, None),
    ]
    reconciled_df = baseline.reconcile(
        create_df(spark, "check_name string, actual string", metrics),
        create_baseline_df(spark, *passing, *failing),
    )
    failed_names = [name for name, _, _ in failing]
    assert collect_single_row(baseline.summarize(reconciled_df)) == (
        "release",
        10,
        3,
        7,
        "FAIL",
        failed_names,
    )
