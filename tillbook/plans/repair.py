"""Rebuild the star schema of a warehouse that fails validation, preserving its surrogate keys."""

from __future__ import annotations

from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from tillbook.errors import ChecksFailedError
from tillbook.functions.dates import date_key, invoice_date
from tillbook.operators import checks, cleaning, repair, star
from tillbook.plans import reports
from tillbook.plans.publish import in_time_order, count_table_rows
from tillbook.schema import AUDIT, CUSTOMERS, DATES, FACT, LOCATIONS, PRODUCTS, STAGING
from tillbook.sources.table_set import TableSet
from tillbook.sources.warehouse import Warehouse
from tillbook.toolkit.folders import Folder, new_version
from tillbook.toolkit.parallel import run_concurrently

REPAIR_REPORTS_DIR = "repairs"
CHANGES, SET_ASIDE = "changed_sales", "set_aside"


class RepairResult(NamedTuple):
    """The fact rows changed by a repair and the validation report for the repaired warehouse."""

    changes: DataFrame
    validation: reports.Report


def repair_warehouse(warehouse: Warehouse, output: str) -> RepairResult:
    """Write a repaired copy to ``output`` if it passes the seventeen non-audit checks.

    The check results, changed sales and quarantined staging rows are always written to the
    ``repairs`` subfolder. The audit table records past loads, so it is copied unchanged.
    """
    spark = warehouse.spark
    flagged_staging = repair.with_quarantine_reason(warehouse.staging)
    with suppress(ChecksFailedError), new_version(spark, output) as version:
        tables = TableSet(version)
        _write_tables(flagged_staging.filter(isnull("reason")), warehouse, tables)
        repaired = Warehouse.of(tables)
        with new_version(
            spark, (Folder(spark, output) / REPAIR_REPORTS_DIR).path
        ) as report_version:
            report_tables = TableSet(report_version)
            changes, validation, *_ = run_concurrently(
                spark,
                lambda: report_tables.replace(
                    CHANGES, repair.diff_fact_rows(warehouse.fact, repaired.fact)
                ),
                lambda: reports.write_check_report(
                    checks.checks_without_audit(repaired), report_version
                ),
                lambda: report_tables.replace(
                    SET_ASIDE, flagged_staging.filter(isnotnull("reason"))
                ),
                lambda: tables.write_manifest(row_counts=count_table_rows(repaired)),
            )
            report_tables.write_manifest()
        validation.require_pass()
    return RepairResult(changes, validation)


def _write_tables(
    valid_staging: DataFrame, warehouse: Warehouse, tables: TableSet
) -> None:
    sales = cleaning.filter_sales(
        tables.replace(STAGING.name, repair.repair_staging(valid_staging))
    )
    *dimensions, _ = run_concurrently(
        warehouse.spark,
        lambda: tables.replace(
            CUSTOMERS.name, repair.repair_customers(sales, warehouse.customers)
        ),
        lambda: tables.replace(
            PRODUCTS.name, repair.repair_products(sales, warehouse.products)
        ),
        lambda: tables.replace(
            LOCATIONS.name, repair.repair_locations(sales, warehouse.locations)
        ),
        lambda: tables.replace(DATES.name, star.dim_date(sales)),
    )
    daily_counts = sales.groupBy(date_key(invoice_date()).alias("date_key")).count()
    tables.replace(
        FACT.name, in_time_order(star.fact_sales(sales, *dimensions), daily_counts)
    )
    if AUDIT in warehouse:
        tables.replace(AUDIT.name, warehouse.audit)
