"""Tests for incrementally merging new invoice lines into a warehouse."""

import shutil
from unittest.mock import patch

import pytest

from tests import shop
from tests.support import (
    current_version_path,
    day,
    make_raw_line,
    collect_as_dict,
    collect_single_row,
    create_raw_df,
    rows,
)
from tillbook.errors import ConstraintViolationError, ConcurrentWriteError
from tillbook.operators import analyses, checks, merging
from tillbook.plans.publish import publish_star_schema
from tillbook.plans.refresh import MONTHLY_TOTALS_TABLE, refresh_warehouse
from tillbook.schema import CUSTOMERS, STAGING, WAREHOUSE_TABLES
from tillbook.sources.csv_tables import read_csv
from tillbook.sources.table_set import TableSet
from tillbook.sources.warehouse import Warehouse
from tillbook.toolkit.folders import Folder, get_current_version

NEW_SHEET = {"sheet_no": 2, "source_sheet": "t"}
NEW_LINES = [
    shop.LINES[0] | {"quantity": "400"},
    shop.LINES[2] | NEW_SHEET,
    make_raw_line(
        **NEW_SHEET, invoice="1", description="Old name", invoicedate="2023-12-28"
    ),
    make_raw_line(
        **NEW_SHEET,
        stockcode="BOWL",
        customer_id="1",
        country="Chile",
        invoicedate="2024-04-01"
    ),
    make_raw_line(**NEW_SHEET, invoice="C9", customer_id="2"),
]


def copy_warehouse(warehouse, folder):
    shutil.copytree(warehouse.version.parent.path, folder)
    return Warehouse.open(warehouse.spark, str(folder))


def refresh_in_place(warehouse, monthly=False, new_lines=NEW_LINES):
    lines_df = create_raw_df(warehouse.spark, new_lines)
    changes_df = refresh_warehouse(
        warehouse, lines_df, warehouse.version.parent.path, monthly
    )
    return collect_as_dict(changes_df, "table_name", "rows_inserted", "rows_updated")


def read_monthly_totals(spark, folder):
    return TableSet.committed_in(get_current_version(spark, str(folder))).read(
        MONTHLY_TOTALS_TABLE
    )


@pytest.fixture(scope="module")
def folder(warehouse, tmp_path_factory):
    """Refresh a copy of the sample warehouse and its monthly totals after a mid-refresh failure."""
    folder = tmp_path_factory.mktemp("refreshed")
    warehouse_copy = copy_warehouse(warehouse, folder / "warehouse")
    with patch.object(merging, "missing_dates", side_effect=OSError), pytest.raises(
        OSError
    ):
        refresh_in_place(warehouse_copy, monthly=True)
    assert refresh_in_place(warehouse_copy, monthly=True) == {
        "stored_staging": (3, 0),
        "stored_fact": (2, 0),
        "stored_dates": (2 + 30, 0),
        "stored_customers": (1, 0),
        "stored_products": (1, 1),
        "stored_locations": (1, 0),
    }
    return folder


@pytest.fixture(scope="module")
def refreshed(spark, folder):
    return Warehouse.open(spark, str(folder / "warehouse"))


def test_preserves_existing_surrogate_keys_and_appends_new_ones(warehouse, refreshed):
    assert rows(refreshed.customers) == [
        *rows(warehouse.customers),
        (4, "1", "IDENTIFIED"),
    ]
    assert rows(refreshed.locations) == [*rows(warehouse.locations), (3, "Chile")]
    assert rows(refreshed.fact)[:7] == rows(warehouse.fact)


def test_late_arriving_sale_updates_first_date_but_not_product_name(refreshed):
    mug = collect_single_row(refreshed.products.filter("stock_code = 'MUG'"))
    assert mug == (2, "MUG", "SKY MUG", day("2023-12-28"), day("2024-03-02"))


def test_refresh_passes_all_checks_and_matches_full_rebuild(spark, refreshed, output):
    assert (
        collect_single_row(
            checks.summarize(checks.model_checks(refreshed))
        ).failed_checks
        == []
    )
    rebuilt = publish_star_schema(
        create_raw_df(spark, shop.LINES + NEW_LINES[1:]), output
    )
    assert rows(analyses.core_kpis(refreshed.fact)) == rows(
        analyses.core_kpis(rebuilt.fact)
    )
    assert rows(refreshed.dates) == rows(rebuilt.dates)


def test_in_place_refresh_writes_only_new_fact_rows(spark, folder):
    (part_path,) = (
        current_version_path(spark, folder / "warehouse") / "tables" / "fact_sales"
    ).iterdir()
    assert spark.read.parquet(str(part_path)).count() == 2


def test_monthly_totals_match_full_recomputation(spark, folder, refreshed):
    monthly_df = read_monthly_totals(spark, folder / "warehouse")
    recomputed_df = merging.monthly_totals(refreshed.fact)
    assert rows(monthly_df, *recomputed_df.columns) == rows(recomputed_df)
    states = list(collect_as_dict(monthly_df, "month_start", "state").values())
    assert states == ["RESTATED", "UNCHANGED", "UNCHANGED", "NEW"]


def test_refresh_that_loses_rows_is_rolled_back(spark, refreshed, tmp_path):
    warehouse_copy = copy_warehouse(refreshed, tmp_path / "warehouse")
    large_sale_lines, small_sale_lines = (
        [
            make_raw_line(
                sheet_no=3, source_sheet="u", quantity=quantity, invoicedate=date
            )
        ]
        for quantity, date in (("800", "2024-01-07"), ("1", "2024-03-07"))
    )
    drop_rows_patch = patch(
        "tillbook.plans.refresh.in_time_order", lambda fact, _: fact.limit(0)
    )
    with drop_rows_patch, pytest.raises(
        ConstraintViolationError, match=r"fact_sales has 9 rows, not 9 \+ 1"
    ):
        refresh_in_place(warehouse_copy, new_lines=large_sale_lines)
    refresh_in_place(warehouse_copy, new_lines=small_sale_lines)
    recomputed_df = merging.monthly_totals(
        Warehouse.open(spark, str(tmp_path / "warehouse")).fact
    )
    monthly_df = read_monthly_totals(spark, tmp_path / "warehouse")
    assert rows(monthly_df, *recomputed_df.columns) == rows(recomputed_df)


def test_orphan_foreign_key_blocks_publish(spark, warehouse, output):
    tables = {table: warehouse[table] for table in WAREHOUSE_TABLES}
    tables_without_unknown_member = tables | {
        CUSTOMERS: warehouse.customers.filter("customer_key != 0")
    }
    anonymous_sale_df = create_raw_df(
        spark, [make_raw_line(**NEW_SHEET, customer_id=None)]
    )
    with pytest.raises(ConstraintViolationError, match="1 new fact rows"):
        refresh_warehouse(
            Warehouse(spark, tables_without_unknown_member), anonymous_sale_df, output
        )
    assert Folder(spark, output).versions() == []


def test_refresh_to_different_output_writes_full_copy_and_new_exceptions(
    spark, warehouse, output
):
    refresh_warehouse(warehouse, create_raw_df(spark, NEW_LINES), output)
    fact_df = Warehouse.open(spark, output).fact
    assert fact_df.count() == 9 and all(output in path for path in fact_df.inputFiles())
    assert warehouse.version.parent.versions() == [warehouse.version]
    exceptions_df = read_csv(
        get_current_version(spark, output) / "cleaning/exceptions", STAGING.ddl
    )
    assert rows(exceptions_df, "invoice_no") == [("C9",)]


def test_refresh_is_idempotent(spark, folder, refreshed, tmp_path):
    warehouse_copy = copy_warehouse(refreshed, tmp_path / "warehouse")
    assert set(refresh_in_place(warehouse_copy).values()) == {(0, 0)}
    refreshed_twice = Warehouse.open(spark, str(tmp_path / "warehouse"))
    assert all(
        rows(refreshed_twice[table]) == rows(refreshed[table])
        for table in WAREHOUSE_TABLES
    )
    assert set(rows(read_monthly_totals(spark, tmp_path / "warehouse"), "state")) == {
        ("UNCHANGED",)
    }

    with pytest.raises(ConcurrentWriteError):
        refresh_in_place(warehouse_copy)
