"""Tests against hand-calculated results, mostly using the small shop dataset."""

from decimal import Decimal

import pytest

from tests import shop
from tests.support import (
    day,
    create_fact_df,
    create_df,
    make_raw_line,
    collect_as_dict,
    parse_datetime,
    rows,
    make_sale,
    make_staging_row,
    create_staging_df,
    create_standardized_df,
)
from tillbook.operators import (
    anomalies,
    customers,
    dashboard,
    products,
    profiling,
    returns,
)
from tillbook.schema import ALL, NO_DESCRIPTION, ddl
from tillbook.sources.settings import SLICER_TYPES


@pytest.fixture
def sales(warehouse):
    return dashboard.filterable_sales(
        warehouse.fact, warehouse.dates, warehouse.locations
    )


@pytest.fixture
def slicers(spark):
    """Three filters: a January date range, Norway on all dates, and a country with no sales."""
    settings = [
        (1, day("2024-01-05"), day("2024-01-20"), None),
        (2, None, None, ["Norway", "Norway"]),
        (3, None, None, ["Peru"]),
    ]
    return create_df(spark, ddl(SLICER_TYPES), settings)


def test_cohort_retention_includes_inactive_months_up_to_latest_month(warehouse):
    december, january, march = map(day, ("2023-12-01", "2024-01-01", "2024-03-01"))
    assert rows(customers.cohort_retention(warehouse.fact)) == [
        (december, 0, 1, 1, 1.0, 30),
        (december, 1, 1, 1, 1.0, 5),
        (december, 2, 1, 0, 0.0, 0),
        (december, 3, 1, 0, 0.0, 0),
        (january, 0, 1, 1, 1.0, 5),
        (january, 1, 1, 0, 0.0, 0),
        (january, 2, 1, 0, 0.0, 0),
        (march, 0, 1, 1, 1.0, 120),
    ]


def test_cube_counts_repeat_customers_separately_per_grouping(sales):
    cube = {(row[0], row[2]): row[3:] for row in rows(dashboard.measures_cube(sales))}
    assert len(cube) == 20
    assert cube["ALL", ALL] == (200, 5, 27, 40.0, 3, 1, 1 / 3)
    assert cube["ALL", shop.UK] == (75, 3, 12, 25.0, 1, 1, 1.0)
    assert cube["2023", shop.UK] == (30, 1, 5, 30.0, 1, 0, 0.0)
    assert cube["2024", shop.UK] == (45, 2, 7, 22.5, 1, 0, 0.0)
    assert cube["2024-Q1", "Norway"] == (125, 2, 15, 62.5, 2, 0, 0.0)
    assert cube["2024-01", ALL] == (50, 3, 9, 50 / 3, 2, 0, 0.0)


def test_kpi_cards_and_charts_apply_slicer_filters(warehouse, sales, slicers):
    assert rows(dashboard.kpi_cards(sales, slicers)) == [
        (1, 50, 3, 9, 50 / 3, 2, 0, 0.0),
        (2, 125, 2, 15, 62.5, 2, 0, 0.0),
        (3, None, 0, None, None, 0, 0, None),
    ]
    assert rows(dashboard.revenue_by_month(sales, slicers)) == [
        (1, day("2024-01-01"), 50, 3),
        (2, day("2024-01-01"), 5, 1),
        (2, day("2024-03-01"), 120, 1),
    ]
    by_country = rows(dashboard.revenue_by_country(sales, slicers))
    assert by_country == [
        (1, "Norway", 5, 0.1),
        (1, shop.UK, 45, 0.9),
        (2, "Norway", 125, 1.0),
    ]
    assert rows(dashboard.top_products(sales, slicers, warehouse.products)) == [
        (1, "MUG", "SKY MUG", 10, 2),
        (1, "TRAY", NO_DESCRIPTION, 40, 1),
        (2, "JUG", "JUG", 100, 1),
        (2, "MUG", "SKY MUG", 25, 2),
    ]
    top_customers = rows(dashboard.top_customers(sales, slicers, warehouse.customers))
    assert top_customers == [
        (1, "71", 5, 1),
        (1, "9", 5, 1),
        (2, "10", 120, 1),
        (2, "9", 5, 2),
    ]


def test_reversal_reduces_net_revenue_in_the_month_it_occurs(warehouse):
    assert rows(returns.monthly_net_revenue(warehouse.staging)) == [
        (day("2023-12-01"), 30, 0, 0, 30, 0, 0.0),
        (day("2024-01-01"), 50, Decimal("-2.5"), 0, Decimal("47.5"), 1, 0.05),
        (day("2024-03-01"), 120, 0, 0, 120, 0, 0.0),
        (day("2024-04-01"), 0, 0, -40, -40, 0, None),
    ]


def test_product_families_link_transitively_and_ignore_missing_descriptions(spark):
    sold_products = [
        ("C", "X"),
        ("B", "X"),
        ("B", "Y"),
        ("D", "Y"),
        ("A", NO_DESCRIPTION),
    ]
    lines = [
        make_staging_row(stock_code=code, description=name)
        for code, name in sold_products
    ]
    lines += [make_staging_row(stock_code="D", description=NO_DESCRIPTION)]
    lines += [make_staging_row(stock_code="A", description="X", record_status="RETURN")]
    families = rows(products.product_families(create_staging_df(spark, lines)))
    assert families == [
        ("A", "A", 1, 1),
        ("B", "B", 3, 5),
        ("C", "B", 3, 5),
        ("D", "B", 3, 5),
    ]


def test_sheet_profile_reports_type_drift_and_missing_values(spark):
    second_sheet = {"source_sheet": "t", "customer_id": None}
    lines_df = create_standardized_df(
        spark,
        [
            make_raw_line(),
            make_raw_line(**second_sheet, quantity="1.5", invoicedate="2024-05-02"),
            make_raw_line(
                **second_sheet, quantity="2", invoicedate="soon", invoice="C1"
            ),
            make_raw_line(
                **second_sheet, quantity=None, invoicedate="2024-04-01 08:00"
            ),
        ],
    )
    assert rows(profiling.summarize_sheets(lines_df)) == [
        (
            "s",
            1,
            8,
            parse_datetime("2024-03-01 09:30"),
            parse_datetime("2024-03-01 09:30"),
        ),
        ("t", 3, 8, parse_datetime("2024-04-01 08:00"), parse_datetime("2024-05-02")),
    ]
    column_types = {
        row[:2]: row[2:] for row in rows(profiling.infer_column_types(lines_df))
    }
    assert [
        column_types[sheet, column]
        for column in ("quantity", "invoicedate")
        for sheet in "st"
    ] == [
        (1, 1, 1, 0, "integer"),
        (2, 2, 1, 0, "number"),
        (1, 0, 0, 1, "timestamp"),
        (3, 0, 0, 2, "text"),
    ]
    assert column_types["t", "invoice"] == (3, 2, 2, 0, "text")
    assert column_types["t", "customer_id"] == (0, 0, 0, 0, "empty")
    missing_df = profiling.missing_cells(lines_df).filter("missing_count > 0")
    assert rows(missing_df) == [("customer_id", 3, 0.75), ("quantity", 1, 0.25)]


def test_unparseable_cells_report_count_and_first_line_id(spark):
    lines = [
        make_raw_line(price=None),
        make_raw_line(price="£2"),
        make_raw_line(price="£2", invoicedate="2024-02-30"),
    ]
    assert rows(
        anomalies.find_unparseable_cells(create_standardized_df(spark, lines))
    ) == [
        ("invoice_timestamp", "2024-02-30", 1, "s:4"),
        ("unit_price", "£2", 2, "s:3"),
    ]


def test_duplicates_are_attributed_to_first_sheet_in_workbook_order(spark):
    first = {"sheet_no": 1, "source_sheet": "z"}
    second = {"sheet_no": 2, "source_sheet": "a"}
    lines = [
        make_raw_line(**second),
        make_raw_line(**second, quantity="2.0"),
        make_raw_line(**first),
        make_raw_line(**first),
    ]
    lines += [
        make_raw_line(**second, country=None),
        make_raw_line(**second, country=" "),
        make_raw_line(**first, invoice="9"),
    ]
    overlap = rows(anomalies.sheet_overlap(create_standardized_df(spark, lines)))
    assert overlap == [("a", "a", 1), ("a", "z", 2), ("z", "z", 1)]


def test_detects_invoices_with_conflicting_customers_locations_or_dates(spark):
    sales_rows = [
        make_sale(1),
        make_sale(1, at="2024-03-01 23:59"),
        make_sale(1, location=None),
        make_sale(2),
    ]
    sales_rows += [
        make_sale(2, customer=0),
        make_sale(3),
        make_sale(3, at="2024-03-02", location=2, revenue="4"),
    ]
    conflicts = rows(
        anomalies.find_invoice_conflicts(create_fact_df(spark, sales_rows))
    )
    assert conflicts == [
        ("2", True, False, False, 2, 2),
        ("3", False, True, True, 2, 5),
    ]


def test_flags_prices_a_factor_of_five_from_median_as_outliers(spark):
    prices = ["0.4", "0.41", "2", "2", "3", "9.99", "10", "200"]
    sales_rows = [make_sale(revenue=price, sales_line_id=price) for price in prices]
    outliers_df = anomalies.find_price_outliers(
        create_fact_df(spark, [*sales_rows, make_sale(product=2, revenue="900")])
    )
    assert collect_as_dict(outliers_df, "sales_line_id", "usual_price") == {
        "0.4": 2,
        "10": 2,
        "200": 2,
    }
