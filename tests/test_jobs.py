"""Tests for batch job outputs, failure handling and reruns."""

import csv
import gzip
import shutil
from pathlib import Path
from unittest.mock import patch

import pytest

from tests import shop
from tests.support import (
    current_version_path,
    read_output_json,
    create_baseline_df,
    make_raw_line,
    collect_as_dict,
    collect_single_row,
    create_raw_df,
    rows,
)
from tillbook.errors import (
    ConstraintViolationError,
    ChecksFailedError,
    MissingInputError,
    SourceChangedError,
    SchemaMismatchError,
)
from tillbook.plans import reports
from tillbook.plans.build import RUN_SUMMARY_PATH, build_warehouse
from tillbook.plans.clean import CLEANING_SUMMARY_PATH
from tillbook.plans.dashboard import refresh_dashboard
from tillbook.plans.export import EXPORT_MANIFEST_PATH, export_star_schema, read_export
from tillbook.plans.profile import PROFILE_PATH
from tillbook.plans.publish import publish_star_schema
from tillbook.plans.reanalyse import reanalyse
from tillbook.plans.verify import verify_build
from tillbook.schema import FACT, LOCATIONS, STAGING, STAR_TABLES, WAREHOUSE_TABLES
from tillbook.sources.warehouse import Warehouse

MATCHING_FIGURES = [("orders", "5", None), ("total_revenue_gbp", "199", "1")]


def build(spark, output, lines=shop.LINES, figures=MATCHING_FIGURES, **options):
    raw_df = create_raw_df(spark, lines)
    baseline_df = create_baseline_df(spark, *figures)
    return collect_single_row(build_warehouse(raw_df, baseline_df, output, **options))


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a warehouse from the sample shop data and return its output directory."""
    output = str(tmp_path_factory.mktemp("built"))
    assert build(spark, output) == ("PASS", None, 12, 10, 7, 20, 2, 0, 8, 5)
    return output


def read_csv_records(directory):
    records = []
    for path in sorted(directory.glob("part-*")):
        with (gzip.open if path.suffix == ".gz" else open)(
            path, "rt", newline=""
        ) as file:
            records += csv.DictReader(file)
    return records


def replace_table(warehouse, table, replacement_df):
    tables = {t: warehouse[t] for t in WAREHOUSE_TABLES}
    return Warehouse(warehouse.spark, tables | {table: replacement_df})


def test_build_writes_summaries(spark, built):
    assert read_output_json(spark, built, RUN_SUMMARY_PATH)["status"] == "PASS"
    assert (
        read_output_json(spark, built, PROFILE_PATH)["coverage"]["date_min"]
        == "2023-11-01 00:00:00"
    )
    assert read_output_json(spark, built, CLEANING_SUMMARY_PATH)[
        "record_status_counts"
    ] == {
        "CANCELLATION": 1,
        "INVALID_PRICE": 1,
        "RETURN": 1,
        "SALE": 7,
    }
    kpis = read_output_json(spark, built, "findings/kpis.json")
    assert repr([kpis["average_order_value_gbp"], kpis["total_orders"]]) == "[40.0, 5]"
    assert (
        read_output_json(spark, built, EXPORT_MANIFEST_PATH)["tables"][FACT.name][
            "row_count"
        ]
        == 7
    )


def test_build_csv_output_is_readable_without_spark(spark, built):
    version_dir = current_version_path(spark, built)
    staging_records = read_csv_records(version_dir / "cleaning" / "staging")
    assert list(staging_records[0]) == STAGING.columns
    assert (
        min(record["invoice_timestamp"] for record in staging_records)
        == "2023-11-01 00:00:00"
    )
    assert (
        len(staging_records),
        len(read_csv_records(version_dir / "cleaning" / "exceptions")),
    ) == (10, 3)
    for entry in read_output_json(spark, built, reports.ANALYSIS_MANIFEST_PATH)[
        "reports"
    ].values():
        assert (
            len(read_csv_records(version_dir / entry["location"])) == entry["row_count"]
        )


def test_built_tables_and_export_match_separately_published_warehouse(
    spark, built, warehouse
):
    published = Warehouse.open(spark, built)
    exported = read_export(spark, built)
    for table in WAREHOUSE_TABLES:
        assert rows(published[table]) == rows(warehouse[table])
        assert table not in STAR_TABLES or rows(exported[table]) == rows(
            warehouse[table]
        )


def test_invalid_input_fails_build_before_writing(spark, output):
    with pytest.raises(SourceChangedError):
        build(spark, output, expected_fingerprint=1)
    with pytest.raises(SchemaMismatchError):
        build_warehouse(
            create_raw_df(spark, shop.LINES).drop("price"),
            create_baseline_df(spark),
            output,
        )
    assert not Path(output).exists()


def test_failed_model_check_writes_report_and_leaves_no_stale_export(
    spark, built, output
):
    shutil.copytree(built, output)
    summary = build(
        spark, output, lines=[make_raw_line(), make_raw_line(invoicedate="soon")]
    )
    assert summary == ("FAIL", "model_checks", 2, 2, 1, 20, 0, 1, 0, 0)
    validation = read_output_json(spark, output, reports.VALIDATION_SUMMARY_PATH)
    assert validation["failed_checks"] == ["staging_dates_are_valid"]
    with pytest.raises(MissingInputError):
        read_export(spark, output)


def test_failed_baseline_check_skips_export(spark, output):
    summary = build(spark, output, figures=[("orders", "6", None)])
    assert summary == ("FAIL", "baseline_reconciliation", 12, 10, 7, 20, 1, 1, 8, 0)
    assert not (current_version_path(spark, output) / "export").exists()


def test_crash_or_constraint_violation_preserves_previous_version(spark, built, output):
    shutil.copytree(built, output)
    simulated_crash = patch(
        "tillbook.plans.publish.in_time_order", side_effect=OSError("disk lost")
    )
    with simulated_crash, pytest.raises(OSError):
        build(spark, output, lines=[make_raw_line()])
    with pytest.raises(ConstraintViolationError, match="revenue NOT_NULL"):
        publish_star_schema(
            create_raw_df(spark, [make_raw_line(quantity="1e13", price="1e13")]), output
        )
    assert Warehouse.open(spark, output).fact.count() == 7
    assert list(Path(output).iterdir()) == [current_version_path(spark, output)]


@pytest.mark.parametrize(
    ("lost", "failing"),
    [
        ("nothing", []),
        ("export/fact_sales/*part-*", ["all_powerbi_tables_exported"]),
        ("tables/dim_product", ["generated_database_exists"]),
        ("tables/staging_clean/*/*", ["generated_database_exists"]),
        ("tables/dim_customer/*/part-00000*", ["generated_database_exists"]),
        (PROFILE_PATH, ["raw_to_staging_rows_reconcile"]),
    ],
)
def test_verification_detects_missing_files(spark, built, output, lost, failing):
    def ignore_matching_files(directory, names):
        return [name for name in names if Path(directory, name).match(lost)]

    shutil.copytree(built, output, ignore=ignore_matching_files)
    assert (
        verify_build(create_raw_df(spark, shop.LINES), output).failed_checks == failing
    )
    report = read_output_json(
        spark, current_version_path(spark, output) / "integrity", "report.json"
    )
    assert (report["checks_executed"], report["failed_checks"]) == (8, failing)


def test_verification_detects_truncated_file(spark, built, output):
    shutil.copytree(built, output)
    part_file = next(
        current_version_path(spark, output).glob("tables/fact_sales/*/part-*")
    )
    part_file.write_bytes(part_file.read_bytes()[:100])
    expected_failures = ["generated_database_exists", "staging_to_fact_rows_reconcile"]
    assert (
        verify_build(create_raw_df(spark, shop.LINES), output).failed_checks
        == expected_failures
    )
    report = read_output_json(
        spark, current_version_path(spark, output) / "integrity", "report.json"
    )
    assert (report["status"], report["failed_checks"]) == ("FAIL", expected_failures)


def test_verification_detects_changed_source_or_missing_build(
    spark, built, output, tmp_path
):
    shutil.copytree(built, output)
    changed_source_df = create_raw_df(spark, [*shop.LINES[1:], make_raw_line()])
    assert verify_build(changed_source_df, output).failed_checks == [
        "source_workbook_hash_matches"
    ]
    assert (
        len(verify_build(changed_source_df, str(tmp_path / "absent")).failed_checks)
        == 8
    )


def test_reanalysis_raises_on_failed_check_unless_stop_on_failure_is_disabled(
    spark, warehouse, output
):
    corrupted = replace_table(
        warehouse, FACT, warehouse.fact.filter("invoice_no != '4'")
    )
    baseline_df = create_baseline_df(spark, *MATCHING_FIGURES)
    overview_df = reanalyse(corrupted, baseline_df, output, stop_on_failure=False)
    counts = collect_as_dict(overview_df, "report", "row_count", "failed_checks")
    assert (counts["model_checks"], counts["baseline_reconciliation"]) == (
        (20, 3),
        (2, 2),
    )
    assert (len(counts), counts["monthly_revenue"]) == (11, (3, None))

    with pytest.raises(ChecksFailedError, match="fact_row_count_matches_audit"):
        reanalyse(corrupted, baseline_df, output)
    assert [
        path.name for path in current_version_path(spark, output).glob("[a-z]*")
    ] == ["validation"]


def test_dashboard_detects_stale_export(spark, built, warehouse, output):
    updated_warehouse = replace_table(
        warehouse, FACT, warehouse.fact.filter("sales_line_id != 's:2'")
    )
    mismatches_df = refresh_dashboard(updated_warehouse, built, output).filter(
        "status = 'FAIL'"
    )
    assert collect_as_dict(
        mismatches_df, "measure", "warehouse_value", "dashboard_value"
    ) == {
        "total_revenue": (190, 200),
        "units_sold": (23, 27),
        "average_order_value": (38, 40),
    }
    top_customers = read_csv_records(
        current_version_path(spark, output) / "dashboard" / "top_customers"
    )
    assert sorted(record["customer_id"] for record in top_customers) == [
        "10",
        "71",
        "9",
    ]


def test_dashboard_rejects_duplicate_dimension_keys(spark, warehouse, tmp_path):
    corrupted = replace_table(
        warehouse, LOCATIONS, warehouse.locations.union(warehouse.locations)
    )
    export_star_schema(corrupted, str(tmp_path / "export"))
    with pytest.raises(ConstraintViolationError, match="location_key PRIMARY_KEY"):
        refresh_dashboard(
            corrupted, str(tmp_path / "export"), str(tmp_path / "dashboard")
        )
