"""Queries for the dashboard's KPI cards and charts, by slicer (saved filter) and by period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import dashboard, sketches, trends
from tillbook.plans.dashboard import write_daily_summaries
from tillbook.queries.inputs import dashboard_slicers, load_warehouse
from tillbook.sources.warehouse import Warehouse
from tillbook.toolkit.scratch import create_scratch_dir


def _get_filterable_sales(warehouse: Warehouse) -> DataFrame:
    return dashboard.filterable_sales(
        warehouse.fact, warehouse.dates, warehouse.locations
    )


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven dashboard measures for each slicer."""
    warehouse = load_warehouse(spark, data_dir)
    return dashboard.kpi_cards(
        _get_filterable_sales(warehouse), dashboard_slicers(spark, data_dir)
    )


def dashboard_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and orders by month for each slicer."""
    warehouse = load_warehouse(spark, data_dir)
    return dashboard.revenue_by_month(
        _get_filterable_sales(warehouse), dashboard_slicers(spark, data_dir)
    )


def dashboard_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue share by country for each slicer."""
    warehouse = load_warehouse(spark, data_dir)
    return dashboard.revenue_by_country(
        _get_filterable_sales(warehouse), dashboard_slicers(spark, data_dir)
    )


def dashboard_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 best-selling products for each slicer."""
    warehouse = load_warehouse(spark, data_dir)
    slicers_df = dashboard_slicers(spark, data_dir)
    return dashboard.top_products(
        _get_filterable_sales(warehouse), slicers_df, warehouse.products
    )


def dashboard_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 identified customers for each slicer."""
    warehouse = load_warehouse(spark, data_dir)
    slicers_df = dashboard_slicers(spark, data_dir)
    return dashboard.top_customers(
        _get_filterable_sales(warehouse), slicers_df, warehouse.customers
    )


def approx_dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily summaries and estimate revenue, orders and customers per slicer from them."""
    warehouse = load_warehouse(spark, data_dir)
    slicers_df = dashboard_slicers(spark, data_dir)
    summaries_df = write_daily_summaries(warehouse.fact, create_scratch_dir(spark))
    return sketches.approx_kpi_cards(
        summaries_df, warehouse.dates, warehouse.locations, slicers_df
    )


def measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven measures by month, quarter, year and all time, per country and overall."""
    return dashboard.measures_cube(
        _get_filterable_sales(load_warehouse(spark, data_dir))
    )


def rolling_daily_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 30-day revenue, orders, and active and repeat customers for each day."""
    return trends.rolling_daily_measures(load_warehouse(spark, data_dir).fact)
