"""Tests for the scans and shuffles in physical plans, which determine cost on large tables."""

import re

import pytest

from tests.event_log import recorded
from tests.support import as_if_large, configured, day, get_physical_plan
from tillbook.operators import dashboard
from tillbook.queries.catalog import QUERIES


@pytest.fixture
def plan(spark, data_root):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda name: get_physical_plan(
            QUERIES[name](spark, str(data_root / "sf0.001"))
        )


def get_scanned_columns(plan_text):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan_text)
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


def test_cleaning_scans_once_and_partially_deduplicates_before_single_shuffle(plan):
    plan_text = plan("classify_lines")
    _, pre_shuffle_plan = plan_text.split("Exchange")
    assert "partial_min" in pre_shuffle_plan
    assert len(get_scanned_columns(plan_text)) == 1


def test_each_column_is_parsed_once_despite_downstream_filters(plan):
    plan_text = plan("dim_date")
    assert plan_text.count("as decimal(18,4)) AS") == 2
    assert plan_text.count("as timestamp_ntz)") == 1
    assert "hashpartitioning" not in plan_text


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("repeat_customers", "invoice_no customer_key"),
        ("revenue_concentration", "customer_key product_key revenue"),
        ("core_kpis", "invoice_no invoice_timestamp customer_key quantity revenue"),
        ("profile_by_sheet", "source_sheet invoicedate"),
        ("dim_date", "invoice stockcode quantity invoicedate price country"),
    ],
)
def test_query_scans_once_with_column_pruning(plan, name, columns):
    assert get_scanned_columns(plan(name)) == [set(columns.split())]


def test_filters_are_pushed_down_to_scan(plan, warehouse):
    assert "Not(EqualTo(customer_key,0))" in plan("repeat_customers")
    assert "In(record_status" in plan("product_return_rates")
    start_date = day("2024-02-01")
    filtered_df = dashboard.measures(
        warehouse.fact, warehouse.dates, warehouse.locations, start_date
    )
    assert "GreaterThanOrEqual(date_key,20240201)" in get_physical_plan(filtered_df)


@pytest.mark.parametrize("name", ["dashboard_cards", "dashboard_top_products"])
def test_slicer_fan_out_is_reduced_before_shuffle(plan, name):
    shuffle_keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan(name))
    assert [keys.count("#") for keys in shuffle_keys if "slicer_id" in keys] == [1]


def test_slicer_join_is_salted_when_too_large_to_broadcast(spark, plan):
    with as_if_large(spark):
        shuffle_keys = re.findall(
            r"hashpartitioning\((scope.*?), \d+\)", plan("dashboard_cards")
        )
    assert shuffle_keys and all("_salt" in keys for keys in shuffle_keys)


def test_sheet_overlap_scans_once(plan):
    assert len(get_scanned_columns(plan("sheet_overlap"))) == 1


def test_build_limits_scans_and_avoids_slow_operators(spark, plan, data_root, tmp_path):
    with recorded(spark, tmp_path) as run:
        summary = QUERIES["warehouse_build"](spark, str(data_root / "sf0.01")).first()
    assert summary.status == "PASS"
    assert 1 <= run.rows_scanned("invoice_lines") / summary.source_rows <= 6
    assert 1 <= run.rows_scanned("tables/staging_clean") / summary.staging_rows <= 12
    assert 1 <= run.rows_scanned("tables/fact_sales") / summary.fact_rows <= 15
    assert not re.search("Cartesian|NestedLoop|Python", " ".join(run.operators()))


def test_large_dimensions_add_one_scan_to_fact_build(spark, plan, data_root, tmp_path):
    with recorded(spark, tmp_path) as run, as_if_large(spark):
        totals_df = QUERIES["star_publish"](spark, str(data_root / "sf0.001"))
    staging_row_count = (
        totals_df.filter("table_name = 'staging_clean'").first().row_count
    )
    assert 1 <= run.rows_scanned("tables/staging_clean") / staging_row_count <= 7
