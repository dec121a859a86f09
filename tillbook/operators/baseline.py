"""Compute headline metrics as strings and reconcile them against expected baseline values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    when,
)

from tillbook.functions.parsing import parse_plain_decimal
from tillbook.operators import analyses, checks
from tillbook.schema import HOME_COUNTRY
from tillbook.sources.warehouse import Warehouse
from tillbook.toolkit.reshape import alias_columns, combine_single_rows

# Maps each baseline metric name to its source column in the results.
METRIC_SOURCES = {
    "original_rows": "starting_row_count",
    "duplicates_removed": "duplicate_rows_removed",
    "cleaned_staging_rows": "cleaned_staging_row_count",
    "analytical_sales_rows": "fact_rows",
    "products": "product_rows",
    "orders": "total_orders",
    "identified_customers": "unique_identified_customers",
    "date_min": "sales_date_min",
    "date_max": "sales_date_max",
    "total_revenue_gbp": "total_revenue_gbp",
    "units_sold": "units_sold",
    "average_order_value_gbp": "average_order_value_gbp",
    "repeat_customers": "repeat_customers",
    "repeat_customer_rate": "repeat_customer_rate",
    "uk_revenue_gbp": "home_revenue",
    "uk_revenue_share": "revenue_share",
    "top_10_customer_share": "top_10_customer_share",
    "top_10_product_share": "top_10_product_share",
    "peak_month": "month_start",
    "peak_month_revenue_gbp": "revenue",
    "peak_month_orders": "orders",
}


def baseline_metrics(
    warehouse: Warehouse, results: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the 21 headline metrics from the warehouse and analysis ``results``, keyed by name."""
    home_share = analyses.country_share(results["country_performance"], HOME_COUNTRY)
    metrics = combine_single_rows(
        checks.audit_totals(warehouse.audit),
        results["headline_totals"].select("fact_rows"),
        warehouse.products.agg(count("*").alias("product_rows")),
        results["core_kpis"],
        results["repeat_customers"].select("repeat_customers"),
        home_share.withColumnRenamed("revenue", "home_revenue"),
        results["revenue_concentration"],
        analyses.peak_month(results["monthly_revenue"]),
    )
    dtypes = dict(metrics.dtypes)

    def cast_to_string(name: str) -> Column:
        is_rate = dtypes[name] == "double"
        return (col(name).cast("decimal(38,6)") if is_rate else col(name)).cast(
            "string"
        )

    string_columns = {
        metric: cast_to_string(name) for metric, name in METRIC_SOURCES.items()
    }
    return metrics.select(*alias_columns(string_columns)).unpivot(
        [], None, "check_name", "actual"
    )


def freeze_baseline(metrics: DataFrame, baseline_name: str) -> DataFrame:
    """Snapshot :func:`baseline_metrics` as a baseline that later builds must match exactly."""
    return metrics.filter(isnotnull("actual")).select(
        array_position(lit(list(METRIC_SOURCES)), col("check_name")).alias("figure_id"),
        lit(baseline_name).alias("baseline"),
        "check_name",
        col("actual").alias("expected"),
        lit(0).alias("tolerance"),
    )


def reconcile(metrics: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Compare each expected value with the 21 rows of :func:`baseline_metrics`.

    Without a tolerance, the strings must be equal. With one, both values must be plain decimals
    that differ by at most the tolerance. Anything that cannot be compared, such as an unknown
    metric, fails.
    """
    actual = col("actual")
    expected = col("expected")
    tolerance = coalesce(col("tolerance").cast("decimal(18,6)"), lit(0))
    abs_diff = F.abs(parse_plain_decimal(actual) - parse_plain_decimal(expected))
    is_match = when(tolerance == 0, actual == expected).otherwise(abs_diff <= tolerance)
    return expected_df.join(broadcast(metrics), "check_name", "left").select(
        "figure_id",
        "baseline",
        "check_name",
        "actual",
        "expected",
        tolerance.alias("tolerance"),
        checks.pass_or_fail(is_match).alias("status"),
    )


def summarize(reconciled: DataFrame) -> DataFrame:
    """Return one summary row per baseline, with failed checks ordered by ``figure_id``."""
    return reconciled.groupBy("baseline").agg(
        *checks.status_aggregates(), checks.collect_failed_names("figure_id")
    )
