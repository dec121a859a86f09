"""Standard business reporting queries on the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import analyses, findings, sketches, trends
from tillbook.plans import reports
from tillbook.queries.inputs import load_warehouse
from tillbook.toolkit.scratch import create_scratch_dir


def core_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders, units, customers, order value, repeat rate and anonymous share."""
    return analyses.core_kpis(load_warehouse(spark, data_dir).fact)


def kpi_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight numeric headline KPIs as name/value rows for use in a scorecard."""
    return findings.kpi_extract(core_kpis(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and units by month, with the month-over-month change."""
    warehouse = load_warehouse(spark, data_dir)
    return analyses.monthly_revenue(warehouse.fact, warehouse.dates)


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete month with the highest revenue."""
    return analyses.peak_month(monthly_revenue(spark, data_dir))


def country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders, units and revenue share by country."""
    warehouse = load_warehouse(spark, data_dir)
    return analyses.country_performance(warehouse.fact, warehouse.locations)


def top_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country with the highest revenue alongside the home market."""
    return analyses.top_country(country_performance(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 products by revenue."""
    warehouse = load_warehouse(spark, data_dir)
    return analyses.product_performance(warehouse.fact, warehouse.products)


def customer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 identified customers by revenue."""
    warehouse = load_warehouse(spark, data_dir)
    return analyses.customer_performance(warehouse.fact, warehouse.customers)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue contribution of the top 10 customers and the top 10 products."""
    return analyses.revenue_concentration(load_warehouse(spark, data_dir).fact)


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the identified customers with more than one order."""
    return analyses.repeat_customers(load_warehouse(spark, data_dir).fact)


def yearly_order_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, mean and exact median order value, growth and coverage by year."""
    return analyses.yearly_order_behavior(load_warehouse(spark, data_dir).fact)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate order value quantiles by year."""
    return sketches.approx_order_value_quantiles(load_warehouse(spark, data_dir).fact)


def country_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's monthly revenue year over year on a like-for-like basis."""
    warehouse = load_warehouse(spark, data_dir)
    return trends.country_year_over_year(warehouse.fact, warehouse.locations)


def business_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPI extract and the findings report, and return the five findings."""
    results = reports.compute_headline_results(load_warehouse(spark, data_dir))
    return reports.write_findings_report(results, create_scratch_dir(spark)).rows
