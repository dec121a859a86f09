"""Tests that shared scans read less data and match separate scans. All rows are synthetic."""

import pytest

from tests import shop
from tests.event_log import recorded
from tests.support import (
    configured,
    create_fact_df,
    create_baseline_df,
    make_raw_line,
    create_raw_df,
    rows,
    make_sale,
    make_staging_row,
    create_staging_df,
    create_standardized_df,
)
from tillbook.errors import ConstraintViolationError
from tillbook.operators import analyses, checks, constraints, profiling
from tillbook.plans import reports
from tillbook.plans.build import build_warehouse
from tillbook.plans.verify import verify_build
from tillbook.schema import FACT, LOCATIONS, STAGING, WAREHOUSE_TABLES
from tillbook.sources.warehouse import Warehouse
from tillbook.toolkit.folders import new_version

FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "10000"}
EDGE_CASE_SALES = [
    make_sale(),
    make_sale(),
    make_sale(customer=0, revenue="2.0049"),
    make_sale(location=2, product=2, revenue="0.0001"),
    make_sale(at="2023-12-31 23:59:59", date_key=20240101, revenue="7"),
    make_sale(at="2024-01-01", revenue="-3"),
    make_sale(invoice=2, customer=99, product=99, location=99),
    *(make_sale(invoice=3, revenue="5") | {column: None} for column in FACT.columns),
]


def replace_tables(warehouse, replacements):
    return Warehouse(
        warehouse.spark,
        {table: warehouse[table] for table in WAREHOUSE_TABLES} | replacements,
    )


@pytest.fixture
def damaged(spark, warehouse):
    staging_rows = [
        make_staging_row(),
        make_staging_row(),
        make_staging_row(3, at=None, record_status=None, return_flag=None),
    ]
    replacements = {
        FACT: create_fact_df(spark, EDGE_CASE_SALES),
        STAGING: create_staging_df(spark, staging_rows),
        LOCATIONS: warehouse.locations.union(warehouse.locations),
    }
    return replace_tables(warehouse, replacements)


@pytest.fixture
def empty(spark, warehouse):
    return replace_tables(
        warehouse,
        {FACT: create_fact_df(spark, []), STAGING: create_staging_df(spark, [])},
    )


def test_build_and_verify_limit_table_scans(spark, output, tmp_path):
    raw_df = create_raw_df(spark, shop.LINES)
    with configured(spark, FULL_PATHS_CONF), recorded(spark, tmp_path) as run:
        summary = build_warehouse(raw_df, create_baseline_df(spark), output).first()
        assert verify_build(raw_df, output).failed_checks == []
    assert 1 <= run.rows_scanned("tables/staging_clean") / summary.staging_rows <= 10
    assert 1 <= run.rows_scanned("tables/fact_sales") / summary.fact_rows <= 8


@pytest.mark.parametrize(
    "records",
    [
        [],
        [
            make_raw_line(),
            make_raw_line(),
            make_raw_line(source_sheet=None, invoice=None),
            make_raw_line(source_sheet="t", price=""),
        ],
    ],
)
def test_fingerprint_from_sheet_metrics_matches_direct_computation(spark, records):
    lines_df = create_standardized_df(spark, records)
    sheet_metrics = profiling.compute_sheet_metrics(
        lines_df, profiling.sum_row_hashes()
    )
    assert rows(profiling.fingerprint(lines_df, sheet_metrics)) == rows(
        profiling.fingerprint(lines_df)
    )


def test_shared_scan_finds_same_check_failures_and_constraint_violations(
    damaged, at_any_size
):
    scan_results = checks.scan_tables(damaged)
    assert rows(checks.model_checks(damaged, scan_results)) == rows(
        checks.model_checks(damaged)
    )
    with pytest.raises(ConstraintViolationError) as separate_scan_error:
        constraints.validate_and_count_rows(damaged)
    with pytest.raises(
        ConstraintViolationError, match="revenue POSITIVE: 1"
    ) as shared_scan_error:
        constraints.validate_and_count_rows(damaged, scan_results)
    assert str(shared_scan_error.value) == str(separate_scan_error.value)


def test_shared_scan_of_empty_tables_returns_zero_counts(empty):
    scan_results = checks.scan_tables(empty)
    assert rows(checks.model_checks(empty, scan_results)) == rows(
        checks.model_checks(empty)
    )
    counts = constraints.validate_and_count_rows(empty, scan_results)
    assert (counts[STAGING.name], counts[FACT.name]) == (0, 0)


@pytest.mark.parametrize("state", ["damaged", "empty"])
def test_reports_from_subtotals_match_reports_from_fact_rows(
    request, spark, output, state
):
    tables = request.getfixturevalue(state)
    with new_version(spark, output) as version:
        written_reports = reports.write_reports(
            tables, create_baseline_df(spark), "any", version, stop=False
        )
    for name, analysis in reports.ANALYSES.items():
        expected_df = analysis(tables)
        assert (
            written_reports[name].rows.dtypes,
            rows(written_reports[name].rows),
        ) == (expected_df.dtypes, rows(expected_df))
    totals_df = analyses.headline_totals(analyses.invoice_subtotals(tables.fact))
    assert rows(totals_df) == rows(analyses.headline_totals(tables.fact))
