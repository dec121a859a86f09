"""Queries that incrementally load new lines into a copy of the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.refresh import IncrementalRefresh, refresh_warehouse
from tillbook.queries.inputs import refresh_lines, load_warehouse
from tillbook.schema import CUSTOMERS, FACT, LOCATIONS, PRODUCTS, STAGING
from tillbook.toolkit.scratch import create_scratch_dir


def _create_refresh(spark: SparkSession, data_dir: str) -> IncrementalRefresh:
    return IncrementalRefresh(
        load_warehouse(spark, data_dir), refresh_lines(spark, data_dir)
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all tables and return the existing, inserted and updated row counts for each."""
    warehouse = load_warehouse(spark, data_dir)
    lines_df = refresh_lines(spark, data_dir)
    return refresh_warehouse(warehouse, lines_df, create_scratch_dir(spark))


def staging_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged staging table and return the merge action for each cleaned line."""
    refresh = _create_refresh(spark, data_dir)
    refresh.write([STAGING], create_scratch_dir(spark))
    return refresh.judged.select(
        "source_line_id", "record_status", "line_revenue", "action"
    )


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension with new customers inserted, and return all its rows."""
    refresh = _create_refresh(spark, data_dir)
    refresh.write([CUSTOMERS], create_scratch_dir(spark))
    return refresh.customers


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stock codes, descriptions and dates into the product dimension and return it."""
    refresh = _create_refresh(spark, data_dir)
    refresh.write([PRODUCTS], create_scratch_dir(spark))
    return refresh.products


def fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the updated fact table and location dimension, and return the appended fact rows."""
    refresh = _create_refresh(spark, data_dir)
    refresh.write([FACT, LOCATIONS], create_scratch_dir(spark))
    return refresh.new_facts


def monthly_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the refreshed monthly totals and return them along with their changes."""
    refresh = _create_refresh(spark, data_dir)
    refresh.write([], create_scratch_dir(spark), monthly=True)
    return refresh.months
