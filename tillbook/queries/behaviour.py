"""Customer, product and returns analytics on the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import baskets, customers, products, returns
from tillbook.queries.inputs import load_warehouse


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each identified customer."""
    return customers.customer_rfm(load_warehouse(spark, data_dir).fact)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retained customers and revenue by first-purchase cohort and subsequent month."""
    return customers.cohort_retention(load_warehouse(spark, data_dir).fact)


def customer_monthly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new, retained, reactivated and churned customers by month."""
    return customers.monthly_customer_flow(load_warehouse(spark, data_dir).fact)


def reorder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time between orders for each repeat customer."""
    return customers.reorder_intervals(load_warehouse(spark, data_dir).fact)


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue concentration (Pareto) curve with each product's ABC class."""
    return products.abc_classes(load_warehouse(spark, data_dir).fact)


def product_description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period during which a stock code was sold under the same description."""
    return products.description_history(load_warehouse(spark, data_dir).staging)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes into connected components linked by shared descriptions."""
    return products.product_families(load_warehouse(spark, data_dir).staging)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur on at least five invoices, with their lift."""
    return baskets.product_pairs(load_warehouse(spark, data_dir).fact)


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units sold, cancelled and returned for each product."""
    return returns.product_return_rates(load_warehouse(spark, data_dir).staging)


def monthly_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue bridge from gross sales to net of cancellations and returns."""
    return returns.monthly_net_revenue(load_warehouse(spark, data_dir).staging)


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation or return to the customer's latest prior purchase of the product."""
    return returns.match_cancellations(load_warehouse(spark, data_dir).staging)
