"""Queries that train an ML model on the stored warehouse and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.learning.categories import learn_categories
from tillbook.learning.forecast import forecast_revenue
from tillbook.learning.repeat_purchase import learn_repeat_purchases
from tillbook.learning.segments import learn_segments
from tillbook.queries.inputs import load_warehouse
from tillbook.toolkit.scratch import create_scratch_dir


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the identified customers into five segments."""
    return learn_segments(
        load_warehouse(spark, data_dir).fact, create_scratch_dir(spark)
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast revenue by country for a holdout of the last four weeks."""
    warehouse = load_warehouse(spark, data_dir)
    return forecast_revenue(
        warehouse.fact, warehouse.locations, create_scratch_dir(spark)
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted order probability and actual label for the last 90 days."""
    return learn_repeat_purchases(
        load_warehouse(spark, data_dir).fact, create_scratch_dir(spark)
    )


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products, units and revenue by model-assigned product category."""
    warehouse = load_warehouse(spark, data_dir)
    return learn_categories(
        warehouse.fact, warehouse.products, create_scratch_dir(spark)
    )
