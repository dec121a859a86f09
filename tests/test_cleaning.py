"""Tests for profiling raw lines, cleaning them into staging and building the star schema."""

import hashlib
from decimal import Decimal

import pytest

from tests import shop
from tests.support import (
    day,
    create_df,
    make_raw_line,
    collect_as_dict,
    parse_datetime,
    collect_single_row,
    create_raw_df,
    rows,
    create_standardized_df,
)
from tillbook.errors import SourceChangedError, SchemaMismatchError
from tillbook.operators import cleaning, profiling, star
from tillbook.schema import RAW_TO_STANDARD_COLUMN, HEADER_TO_COLUMN, STAGING
from tillbook.sources.lines import RAW_DDL, standardize_columns


def clean_raw_lines(spark, *lines):
    return cleaning.clean(create_standardized_df(spark, lines))


def test_schema_mismatch_reports_missing_and_extra_columns(spark):
    with pytest.raises(SchemaMismatchError) as exc_info:
        standardize_columns(
            create_raw_df(spark, [make_raw_line()]).withColumnRenamed("price", "cost")
        )
    assert (exc_info.value.missing, exc_info.value.extra) == (["price"], ["cost"])


def test_standardize_columns_accepts_header_names_and_numeric_ids(spark):
    ids = [12345678.0, 1.5, float("nan")]
    lines = [
        make_raw_line(source_row_number=row_number, customer_id=id_)
        for row_number, id_ in enumerate(ids)
    ]
    raw_df = create_df(
        spark, RAW_DDL.replace("customer_id string", "customer_id double"), lines
    )
    standardized_df = standardize_columns(
        raw_df.withColumnsRenamed(dict(zip(RAW_TO_STANDARD_COLUMN, HEADER_TO_COLUMN)))
    )
    assert rows(standardized_df, "customer_id") == [(None,), ("1.5",), ("12345678",)]


def test_profile_metrics_describe_uncleaned_lines(spark):
    lines_df = create_standardized_df(spark, shop.LINES)
    sheet_metrics = profiling.compute_sheet_metrics(lines_df)
    distinct_metrics = profiling.compute_distinct_metrics(lines_df)
    combined_metrics = profiling.combine_profile_metrics(
        sheet_metrics, distinct_metrics
    )
    metrics = collect_as_dict(
        profiling.unpivot_profile_metrics(combined_metrics), "metric", "metric_value"
    )
    assert len(metrics) == 30
    assert {name: count for name, count in metrics.items() if count} == {
        "original_row_count": 12,
        "column_count": 8,
        "unique_invoices": 9,
        "unique_customers": 5,
        "unique_products": 4,
        "unique_countries": 3,
        "exact_duplicate_rows_including_first": 2,
        "exact_duplicate_extra_rows": 1,
        "invoices_with_multiple_lines": 3,
        "invoice_product_pairs_with_multiple_lines": 1,
        "rows_in_repeated_invoice_product_pairs": 2,
        "quantity_negative": 2,
        "price_zero": 1,
        "cancellation_rows": 1,
        "cancellation_invoices": 1,
        "negative_quantity_non_cancellation_rows": 1,
        "description": 1,
        "customer_id": 1,
    }


def test_fingerprint_sums_row_hashes_and_rejects_changed_source(spark):
    values = dict.fromkeys(RAW_TO_STANDARD_COLUMN) | {"invoice": "é", "stockcode": ""}
    lines_df = create_standardized_df(
        spark, [make_raw_line(**values), make_raw_line(**values, source_sheet="other")]
    )
    expected = 2 * int(hashlib.sha256("2:é0:------".encode()).hexdigest()[:15], 16)
    assert profiling.verify_fingerprint(lines_df, expected)["row_count"] == 2
    with pytest.raises(SourceChangedError, match=f"{expected}.*12345"):
        profiling.verify_fingerprint(lines_df, 12345)


def test_first_matching_rule_determines_record_status(spark):
    cases = [
        ("CANCELLATION", make_raw_line(invoice=" c1")),
        ("CANCELLATION", make_raw_line(invoice="C2", quantity="-1", country=None)),
        ("RETURN", make_raw_line(quantity="-1", country=None)),
        ("MISSING_REQUIRED", make_raw_line(invoicedate="2023-02-29", quantity="0")),
        ("MISSING_REQUIRED", make_raw_line(stockcode=" .0")),
        ("INVALID_QUANTITY", make_raw_line(quantity="1.5", price="0")),
        ("INVALID_QUANTITY", make_raw_line(quantity="NaN")),
        ("INVALID_PRICE", make_raw_line(price="0.00004")),
        ("INVALID_PRICE", make_raw_line(price="inf")),
        ("SALE", make_raw_line(customer_id=None, description=" ")),
    ]
    staging_df = clean_raw_lines(spark, *(raw_line for _, raw_line in cases))
    statuses = collect_as_dict(staging_df, "source_row_number", "record_status")
    assert list(statuses.values()) == [status for status, _ in cases]
    assert dict(staging_df.dtypes) == STAGING.types


def test_deduplicate_keeps_first_row_in_workbook_order(spark):
    positions = [(2, "a", 2), (1, "z", 2), (1, "y", 10), (1, "y", 9)]
    duplicates = [
        make_raw_line(sheet_no=sheet_no, source_sheet=name, source_row_number=n)
        for sheet_no, name, n in positions
    ]
    row = collect_single_row(
        cleaning.deduplicate(
            cleaning.parse_lines(create_standardized_df(spark, duplicates))
        )
    )
    assert (row.source_sheet, row.source_row_number, row.duplicates_removed) == (
        "y",
        9,
        3,
    )


def test_deduplication_compares_parsed_values_before_defaults_and_truncation(spark):
    invalid_prices = [make_raw_line(price="n/a"), make_raw_line(price=None)]
    missing_descriptions = [
        make_raw_line(description=None),
        make_raw_line(description="[no description]"),
    ]
    staging_df = clean_raw_lines(
        spark,
        *invalid_prices,
        *missing_descriptions,
        make_raw_line(quantity="2.5"),
        make_raw_line(quantity="2"),
    )
    assert collect_as_dict(
        staging_df, "source_row_number", "description", "quantity", "line_revenue"
    ) == {
        2: ("BLUE MUG", 2, None),
        4: ("[NO DESCRIPTION]", 2, Decimal("2.5")),
        5: ("[NO DESCRIPTION]", 2, Decimal("2.5")),
        6: ("BLUE MUG", 2, Decimal("3.125")),
        7: ("BLUE MUG", 2, Decimal("2.5")),
    }


def test_cleaning_summary_accounts_for_every_row(spark, warehouse):
    sheet_counts = cleaning.count_rows_by_sheet(
        create_standardized_df(spark, shop.LINES)
    )
    summary_df = cleaning.cleaning_summary(
        cleaning.compute_load_counts(sheet_counts, warehouse.staging)
    )
    sales_metrics = (
        parse_datetime("2023-12-30 09:00"),
        parse_datetime("2024-03-02"),
        200,
    )
    assert collect_single_row(summary_df) == (
        12,
        2,
        10,
        7,
        3,
        1,
        1,
        1,
        2,
        2,
        1,
        0,
        *sales_metrics,
    )


def test_dimensions_are_built_from_valid_sales_only(warehouse):
    assert collect_as_dict(
        warehouse.customers, "customer_key", "customer_id", "customer_type"
    ) == {
        0: ("[UNKNOWN]", "ANONYMOUS"),
        1: ("10", "IDENTIFIED"),
        2: ("71", "IDENTIFIED"),
        3: ("9", "IDENTIFIED"),
    }
    assert rows(warehouse.locations) == [(1, "Norway"), (2, shop.UK)]
    assert rows(warehouse.products) == [
        (1, "JUG", "JUG", day("2023-12-30"), day("2024-03-02")),
        (2, "MUG", "SKY MUG", day("2023-12-30"), day("2024-03-02")),
        (3, "TRAY", "[NO DESCRIPTION]", day("2024-01-20"), day("2024-01-20")),
    ]
    date_rows = rows(warehouse.dates)
    assert len(date_rows) == 2 + 31 + 29 + 2
    assert date_rows[0] == (
        20231230,
        day("2023-12-30"),
        30,
        12,
        "December",
        4,
        2023,
        "Saturday",
        True,
    )


def test_anonymous_sale_maps_to_unknown_customer(warehouse):
    anonymous_sale = collect_single_row(warehouse.fact.filter("customer_key = 0"))
    assert anonymous_sale == (
        "s:8",
        "3",
        parse_datetime("2024-01-20"),
        20240120,
        0,
        3,
        2,
        5,
        8,
        40,
    )


def test_latest_description_breaks_ties_by_sheet_name(spark):
    staging_df = clean_raw_lines(
        spark,
        make_raw_line(sheet_no=1, source_sheet="b", description="by name"),
        make_raw_line(sheet_no=2, source_sheet="a", description="by number"),
        make_raw_line(sheet_no=3, source_sheet="c", description="by number"),
    )
    assert (
        collect_single_row(star.dim_product(staging_df)).product_description
        == "BY NAME"
    )


def test_dim_customer_rejects_reserved_unknown_member_id(spark):
    with pytest.raises(Exception, match="reserved id"):
        star.dim_customer(
            clean_raw_lines(spark, make_raw_line(customer_id="[UNKNOWN]"))
        ).collect()


def test_fact_sales_rejects_duplicate_natural_keys(warehouse, at_any_size):
    sales_df = cleaning.filter_sales(warehouse.staging)
    duplicated_locations_df = warehouse.locations.union(warehouse.locations)
    with pytest.raises(Exception, match="dim_location lists '.*' twice"):
        star.fact_sales(
            sales_df, warehouse.customers, warehouse.products, duplicated_locations_df
        ).collect()
