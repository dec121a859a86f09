"""Refresh the dashboard tables from the CSV export and store pre-aggregates for fast filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, struct

from tillbook.functions.numbers import round_money, average_money, rounded_ratio
from tillbook.operators import analyses, constraints, dashboard, sketches
from tillbook.operators.checks import pass_or_fail
from tillbook.plans.export import read_export
from tillbook.sources.csv_tables import write_csv
from tillbook.sources.settings import unfiltered_slicer
from tillbook.sources.table_set import TableSet
from tillbook.sources.warehouse import Warehouse
from tillbook.toolkit.folders import new_version
from tillbook.toolkit.parallel import map_concurrently
from tillbook.toolkit.reshape import explode_rows, combine_single_rows
from tillbook.toolkit.scratch import materialize

DAILY_SUMMARIES_TABLE = "daily_summaries"
CHART_COLUMNS = (
    "invoice_no",
    "customer_key",
    "product_key",
    "date",
    "country",
    "quantity",
    "revenue",
)


def refresh_dashboard(warehouse: Warehouse, export_path: str, output: str) -> DataFrame:
    """Write the KPI cards and four charts from the export, and reconcile KPIs with the warehouse.

    A dashboard can look correct even when its data model is wrong, so each measure is also computed
    independently from the warehouse. Raises if an exported dimension has duplicate primary keys.
    """
    spark = warehouse.spark
    model = read_export(spark, export_path)
    duplicate_keys = constraints.find_duplicate_keys(model)
    constraints.require_no_violations(
        duplicate_keys.filter(col("constraint_type") == constraints.PRIMARY_KEY)
    )
    # CSV parsing is slow, so materialize once and reuse the result for all five visuals.
    sales = materialize(
        dashboard.filterable_sales(model.fact, model.dates, model.locations).select(
            *CHART_COLUMNS
        )
    )
    slicer = unfiltered_slicer(spark)
    visuals = {
        "cards": lambda: dashboard.kpi_cards(sales, slicer),
        "revenue_by_month": lambda: dashboard.revenue_by_month(sales, slicer),
        "revenue_by_country": lambda: dashboard.revenue_by_country(sales, slicer),
        "top_products": lambda: dashboard.top_products(sales, slicer, model.products),
        "top_customers": lambda: dashboard.top_customers(
            sales, slicer, model.customers
        ),
    }
    with new_version(spark, output) as version:
        folder = version / "dashboard"
        written_visuals = map_concurrently(
            spark,
            visuals,
            lambda name: write_csv(visuals[name]().drop("slicer_id"), folder / name),
        )
        return write_csv(
            _reconcile_measures(written_visuals["cards"], warehouse.fact),
            folder / "comparison",
        )


def _reconcile_measures(cards: DataFrame, fact: DataFrame) -> DataFrame:
    """Return one row per measure comparing warehouse and dashboard values, rounded identically."""
    card = col("card")
    measure_columns = {
        "total_revenue": ("total_revenue_gbp", round_money(card.total_revenue)),
        "total_orders": ("total_orders", card.total_orders),
        "units_sold": ("units_sold", card.units_sold),
        "average_order_value": (
            "average_order_value_gbp",
            average_money(card.total_revenue, card.total_orders),
        ),
        "identified_customers": ("identified_customers", card.identified_customers),
        "repeat_customers": ("repeat_customers", card.repeat_customers),
        "repeat_customer_rate": (
            "repeat_customer_rate",
            rounded_ratio(card.repeat_customers, card.identified_customers),
        ),
    }
    kpis = combine_single_rows(
        analyses.core_kpis(fact).drop("repeat_customer_rate"),
        analyses.repeat_customers(fact),
        cards.select(struct("*").alias("card")),
    )
    value_columns = ("warehouse_value", "dashboard_value")
    rows = [
        (
            measure,
            col(warehouse_col).cast("decimal(38,6)"),
            dashboard_expr.cast("decimal(38,6)"),
        )
        for measure, (warehouse_col, dashboard_expr) in measure_columns.items()
    ]
    comparison = kpis.select(explode_rows(("measure", *value_columns), rows))
    return comparison.withColumn("status", pass_or_fail(equal_null(*value_columns)))


def write_daily_summaries(fact: DataFrame, output: str) -> DataFrame:
    """Write the daily summaries that :func:`sketches.approx_kpi_cards` queries for any filter."""
    with new_version(fact.sparkSession, output) as version:
        tables = TableSet(version)
        summaries = tables.replace(
            DAILY_SUMMARIES_TABLE, sketches.daily_summaries(fact)
        )
        tables.write_manifest()
    return summaries
