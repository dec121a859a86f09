"""Tests for repairing a deliberately corrupted copy of the sample warehouse."""

from pyspark.sql.functions import lit

from tests.support import (
    current_version_path,
    read_output_json,
    collect_as_dict,
    rows,
    make_staging_row,
    create_staging_df,
)
from tillbook.plans import reports
from tillbook.plans.repair import REPAIR_REPORTS_DIR, SET_ASIDE, repair_warehouse
from tillbook.schema import CUSTOMERS, DATES, FACT, LOCATIONS, STAGING, WAREHOUSE_TABLES
from tillbook.sources.warehouse import Warehouse
from tillbook.toolkit.folders import Folder


def replace_tables(warehouse, replacements):
    return Warehouse(
        warehouse.spark, {t: warehouse[t] for t in WAREHOUSE_TABLES} | replacements
    )


def test_repair_reports_changes_and_is_idempotent(spark, warehouse, tmp_path):
    invalid_rows = [
        make_staging_row(10, invoice_no="other"),
        make_staging_row(50, at=None),
        make_staging_row(51, return_flag=True),
    ]
    duplicate_fact_df = warehouse.fact.filter("sales_line_id = 's:4'")
    corrupted = replace_tables(
        warehouse,
        {
            STAGING: warehouse.staging.union(warehouse.staging).union(
                create_staging_df(spark, invalid_rows)
            ),
            FACT: warehouse.fact.filter("sales_line_id != 's:2'").union(
                duplicate_fact_df
            ),
            CUSTOMERS: warehouse.customers.filter(
                "customer_id NOT IN ('9', '[UNKNOWN]')"
            ),
            LOCATIONS: warehouse.locations.withColumn("location_key", lit(9))
            .limit(1)
            .union(warehouse.locations),
            DATES: warehouse.dates.limit(3),
        },
    )
    changes_df, validation = repair_warehouse(corrupted, str(tmp_path / "once"))
    assert (validation.row_count, validation.failed_checks) == (17, [])
    assert collect_as_dict(
        changes_df, "sales_line_id", "action", "rows_before", "revenue_change"
    ) == {
        "s:2": ("INSERTED", 0, 10),
        "s:4": ("REPLACED", 2, -20),
        "s:10": ("DELETED", 1, -100),
    }
    quarantine_path = (
        current_version_path(spark, tmp_path / "once" / REPAIR_REPORTS_DIR)
        / "tables"
        / SET_ASIDE
    )
    reasons = collect_as_dict(
        spark.read.parquet(f"{quarantine_path}/*"), "source_line_id", "reason"
    )
    assert reasons == {"s:10": "CONFLICTING_ID", "s:50": "UNDATED"}

    repaired = Warehouse.open(spark, str(tmp_path / "once"))
    assert (
        collect_as_dict(repaired.staging, "source_line_id", "record_status")["s:51"]
        == "RETURN"
    )
    for table in (CUSTOMERS, LOCATIONS, DATES):
        assert rows(repaired[table]) == rows(warehouse[table])
    assert repair_warehouse(repaired, str(tmp_path / "twice")).changes.isEmpty()
    repaired_twice = Warehouse.open(spark, str(tmp_path / "twice"))
    assert all(
        rows(repaired_twice[table]) == rows(repaired[table])
        for table in WAREHOUSE_TABLES
    )


def test_repair_that_fails_validation_is_reported_but_not_published(
    spark, warehouse, output
):
    duplicate_keys_df = warehouse.locations.withColumn(
        "location_key", lit(1).cast("bigint")
    )
    _, validation = repair_warehouse(
        replace_tables(warehouse, {LOCATIONS: duplicate_keys_df}), output
    )
    assert validation.failed_checks == ["dimension_keys_and_natural_keys_are_unique"]
    assert Folder(spark, output).versions() == []
    summary = read_output_json(
        spark, f"{output}/{REPAIR_REPORTS_DIR}", reports.VALIDATION_SUMMARY_PATH
    )
    assert summary["status"] == "FAIL"
