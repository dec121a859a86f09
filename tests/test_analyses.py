"""Test the analyses against hand-computed values, mostly using the ``tests.shop`` dataset."""

import itertools
import random
from collections import Counter
from decimal import Decimal
from functools import partial

import pytest

from tests.shop import UK
from tests.support import (
    day,
    create_fact_df,
    collect_as_dict,
    collect_single_row,
    rows,
    make_sale,
    make_staging_row,
    create_staging_df,
)
from tillbook.operators import (
    analyses,
    baskets,
    customers,
    dashboard,
    findings,
    products,
    returns,
    trends,
)

DECEMBER, JANUARY, FEBRUARY, MARCH = (
    day(f"{month}-01") for month in ("2023-12", "2024-01", "2024-02", "2024-03")
)


def test_core_kpis(warehouse):
    date_range = day("2023-12-30"), day("2024-03-02")
    expected = (200, 5, 27, 3, 40, Decimal("53.33"), 0.333333, 0.2, *date_range)
    assert collect_single_row(analyses.core_kpis(warehouse.fact)) == expected


def test_shared_invoice_counts_once_overall_and_once_per_customer(spark):
    fact_df = create_fact_df(
        spark,
        [make_sale(1, customer=1), make_sale(1, customer=2), make_sale(2, customer=2)],
    )
    kpis = collect_single_row(analyses.core_kpis(fact_df))
    assert (kpis.total_orders, kpis.anonymous_revenue_share) == (2, None)
    assert collect_single_row(analyses.repeat_customers(fact_df)) == (1, 2, 0.5)


def test_monthly_growth_skips_gaps_and_peak_excludes_partial_month(warehouse):
    monthly_df = analyses.monthly_revenue(warehouse.fact, warehouse.dates)
    assert monthly_df.collect() == [
        (DECEMBER, 30, 1, 5, None, None, None, True),
        (JANUARY, 50, 3, 9, 30, 20, 0.666667, True),
        (MARCH, 120, 1, 13, 50, 70, 1.4, False),
    ]
    assert collect_single_row(analyses.peak_month(monthly_df)) == (JANUARY, 50, 3)


def test_country_performance_and_top_country(warehouse):
    countries_df = analyses.country_performance(warehouse.fact, warehouse.locations)
    assert countries_df.collect() == [
        ("Norway", 125, 2, 15, 0.625),
        (UK, 75, 3, 12, 0.375),
    ]
    assert collect_single_row(analyses.top_country(countries_df)) == (
        "Norway",
        125,
        0.625,
        75,
        0.375,
    )
    assert (
        collect_single_row(
            analyses.top_country(countries_df, home="Chile")
        ).home_revenue
        is None
    )


def test_rankings_and_concentration(warehouse):
    fact_df = warehouse.fact
    assert analyses.product_performance(
        fact_df, warehouse.products, ranks=2
    ).collect() == [
        ("JUG", "JUG", 120, 6, 2, 1),
        ("MUG", "SKY MUG", 40, 16, 4, 2),
        ("TRAY", "[NO DESCRIPTION]", 40, 5, 1, 2),
    ]
    assert analyses.customer_performance(
        fact_df, warehouse.customers, ranks=2
    ).collect() == [
        ("10", 120, 1, 13, 1),
        ("71", 35, 2, 7, 2),
    ]
    assert collect_single_row(analyses.revenue_concentration(fact_df, top=2)) == (
        155,
        0.775,
        160,
        0.8,
    )


def test_yearly_order_behavior(warehouse):
    assert analyses.yearly_order_behavior(warehouse.fact).collect() == [
        (2023, 30, 1, 5, 30, 30, 5.0, None, "PARTIAL: starts December 30"),
        (2024, 170, 4, 22, 42.5, 22.5, 5.5, 4.666667, "PARTIAL: ends March 2"),
    ]


def collect_findings(fact_df, warehouse):
    findings_df = findings.business_findings(
        analyses.monthly_revenue(fact_df, warehouse.dates),
        analyses.country_performance(fact_df, warehouse.locations),
        analyses.revenue_concentration(fact_df),
        analyses.repeat_customers(fact_df),
    )
    return collect_as_dict(
        findings_df, "finding_id", "subject", "metric", "metric_display"
    )


def test_findings_include_formatted_metrics(warehouse):
    assert collect_findings(warehouse.fact, warehouse) == {
        "geographic_concentration": (
            "Norway",
            0.625,
            "62.5% of valid revenue (£125.00).",
        ),
        "customer_concentration": (None, 0.8, "80.0% of valid revenue (£160.00)."),
        "product_concentration": (None, 1.0, "100.0% of valid revenue (£200.00)."),
        "repeat_customers": (None, 0.333333, "33.3%: 1 of 3 identified customers."),
        "peak_month": ("January 2024", 50.0, "£50.00 across 3 valid sales invoices."),
    }


def test_findings_are_null_when_metrics_are_undefined(spark, warehouse):
    anonymous_sales = [make_sale(at=JANUARY, customer=0, revenue="1234567.005")]
    offsetting_sales = [make_sale(at=FEBRUARY, customer=0, revenue="-1234567.005")]
    findings_by_id = collect_findings(
        create_fact_df(spark, anonymous_sales + offsetting_sales), warehouse
    )
    assert (
        findings_by_id.pop("peak_month")[2]
        == "£1,234,567.01 across 1 valid sales invoices."
    )
    assert set(findings_by_id.values()) == {(None, None, None)}


def test_repeat_customers_are_counted_after_filtering(warehouse):
    compute_measures = partial(
        dashboard.measures, warehouse.fact, warehouse.dates, warehouse.locations
    )
    assert collect_single_row(compute_measures(countries=[UK])) == (
        75,
        3,
        12,
        25,
        1,
        1,
        1,
    )
    assert rows(compute_measures(JANUARY, day("2024-01-20"), by=["country"])) == [
        ("Norway", 5, 1, 2, 5, 1, 0, 0),
        (UK, 45, 2, 7, 22.5, 1, 0, 0),
    ]
    assert collect_single_row(compute_measures(MARCH, JANUARY)) == (
        None,
        0,
        None,
        None,
        0,
        0,
        None,
    )


def test_rolling_window_excludes_sales_after_thirty_days(warehouse):
    measures_by_date = {
        row[0]: row[1:]
        for row in trends.rolling_daily_measures(warehouse.fact).collect()
    }
    assert measures_by_date[day("2024-01-28")] == (80, 4, 2, 1)
    assert measures_by_date[day("2024-01-29")] == (50, 3, 2, 0)
    assert measures_by_date[day("2024-02-19")] == (0, 0, 0, 0)


def test_year_over_year_compares_partial_month_with_same_days(spark, warehouse):
    sales = [
        make_sale(at="2023-03-10"),
        make_sale(at="2023-03-11"),
        make_sale(at="2024-03-10", revenue="3"),
    ]
    yoy_df = trends.country_year_over_year(
        create_fact_df(spark, sales), warehouse.locations
    )
    assert rows(yoy_df)[-1] == ("Norway", MARCH, 3, 1, 2, False)


def test_customer_flow_reorder_intervals_and_rfm(warehouse):
    assert rows(customers.monthly_customer_flow(warehouse.fact)) == [
        (DECEMBER, 1, 1, 0, 0, 0),
        (JANUARY, 2, 1, 1, 0, 0),
        (FEBRUARY, 0, 0, 0, 0, 2),
        (MARCH, 1, 1, 0, 0, 0),
    ]
    assert rows(customers.reorder_intervals(warehouse.fact)) == [(2, 2, 21, 21, 21, 21)]
    assert rows(customers.customer_rfm(warehouse.fact)) == [
        (1, 0, 1, 120, 4, 1, 4),
        (2, 42, 2, 35, 2, 4, 2),
        (3, 57, 1, 5, 1, 1, 1),
    ]


def test_product_starting_at_abc_threshold_is_in_next_class(spark):
    sales = [
        make_sale(product=key, revenue=amount)
        for key, amount in enumerate(["80", "15", "5", "0"])
    ]
    classes_df = products.abc_classes(create_fact_df(spark, sales))
    assert collect_as_dict(classes_df, "product_key", "abc_class") == {
        0: "A",
        1: "B",
        2: "C",
    }


def test_reverted_description_starts_new_version(spark):
    dated_descriptions = [
        ("01-01", "A"),
        ("02-01", "A"),
        ("02-02", "B"),
        ("02-02", "A"),
        ("03-01", "A"),
    ]
    lines = [
        make_staging_row(row_number, f"2024-{month_day}", description=description)
        for row_number, (month_day, description) in enumerate(dated_descriptions)
    ]
    history_df = products.description_history(create_staging_df(spark, lines))
    assert collect_as_dict(
        history_df, "version", "description", "sales_lines", "is_current"
    ) == {
        1: ("A", 2, False),
        2: ("B", 1, False),
        3: ("A", 2, True),
    }


def test_cancellation_matching_and_return_rates(warehouse):
    matched_df = returns.match_cancellations(warehouse.staging)
    assert collect_as_dict(
        matched_df, "source_line_id", "sale_line_id", "days_since_sale"
    ) == {
        "s:7": ("s:5", 4),
        "s:12": ("s:10", 30),
    }
    rates_df = returns.product_return_rates(warehouse.staging)
    assert collect_as_dict(rates_df, "stock_code", "return_rate") == {
        "JUG": 2 / 6,
        "MUG": 1 / 16,
        "TRAY": 0,
    }


@pytest.mark.parametrize("min_orders", [1, 5])
def test_pair_counts_are_exact_for_oversized_multi_block_and_small_baskets(
    spark, min_orders
):
    rng = random.Random(0)
    basket_sizes = [150] * 7 + [rng.randint(1, 30) for _ in range(120)]
    basket_items = [
        sorted(rng.sample(range(max(size + 50, 60)), size)) for size in basket_sizes
    ]
    sales = [
        make_sale(invoice_no, product=key)
        for invoice_no, basket in enumerate(basket_items)
        for key in basket
    ]
    fact_df = create_fact_df(spark, [*sales, *sales[:200], make_sale(0, product=None)])
    pair_counts = Counter(
        pair for basket in basket_items for pair in itertools.combinations(basket, 2)
    )
    pairs_df = baskets.product_pairs(fact_df, min_orders, block_size=8)
    assert {(row[0], row[1]): row.pair_orders for row in pairs_df.collect()} == {
        pair: count for pair, count in pair_counts.items() if count >= min_orders
    }


def test_full_catalogue_basket_avoids_quadratic_pair_expansion(spark):
    catalogue_df = spark.range(200_000).toDF("product_key")
    pair_invoices_expr = (
        "explode(transform(sequence(1, 4), n -> concat(product_key div 2, '/', n)))"
    )
    fact_df = catalogue_df.selectExpr("*", "'everything' AS invoice_no").union(
        catalogue_df.selectExpr("*", pair_invoices_expr)
    )
    assert baskets.product_pairs(fact_df).count() == 100_000
