"""Load stage: build the star schema and publish it with its staging and audit tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, left, length, lit, pmod, xxhash64

from tillbook.functions.dates import date_key
from tillbook.functions.numbers import money_sum
from tillbook.operators import cleaning, constraints, star
from tillbook.schema import (
    AUDIT,
    CUSTOMERS,
    DATES,
    FACT,
    LOCATIONS,
    PRODUCTS,
    STAGING,
    WAREHOUSE_TABLES,
)
from tillbook.sources.lines import standardize_columns
from tillbook.sources.table_set import TableSet
from tillbook.sources.warehouse import Warehouse
from tillbook.toolkit.folders import new_version
from tillbook.toolkit.ordering import cumulative_window
from tillbook.toolkit.parallel import map_concurrently, memoize, run_concurrently
from tillbook.toolkit.reshape import build_date_spine, union_by_name
from tillbook.toolkit.scratch import checkpoint, materialize
from tillbook.toolkit.sizing import short_scan_tasks

REVENUE_COLUMN_BY_TABLE = {STAGING: "line_revenue", FACT: "revenue"}
# Approximate maximum rows per fact file. Small tables are not split into files below 1% of this.
FACT_ROWS_PER_FILE = 4_000_000


def publish_star_schema(raw_df: DataFrame, output: str) -> Warehouse:
    """Clean the raw lines and replace the warehouse in ``output`` with the seven new tables."""
    spark = raw_df.sparkSession
    lines = standardize_columns(raw_df)
    with short_scan_tasks(spark), new_version(spark, output) as version:
        tables = TableSet(version)
        staging = tables.replace(STAGING.name, cleaning.clean(lines))
        load_counts = checkpoint(
            cleaning.compute_load_counts(cleaning.count_rows_by_sheet(lines), staging)
        )
        tables.write_manifest(row_counts=complete_warehouse(load_counts, tables))
    return Warehouse.of(tables)


def complete_warehouse(
    load_counts: DataFrame,
    tables: TableSet,
    get_table_scans: Callable[[], constraints.TableScans] | None = None,
) -> dict[str, int]:
    """Add the star schema and audit table to an uncommitted version, and return all row counts.

    The version must already contain the staging table. Raises if the written tables violate a
    declared constraint, which prevents the commit. Jobs that also run the model checks pass
    ``get_table_scans`` so that both steps share the same scans.
    """
    spark = load_counts.sparkSession
    sales = cleaning.filter_sales(tables.read(STAGING.name, STAGING.ddl))
    sales_counts = cleaning.filter_sales(load_counts)
    daily_counts = sales_counts.groupBy(date_key(col("day")).alias("date_key")).agg(
        F.sum("lines").alias("count")
    )
    dates = star.derive_date_attributes(
        build_date_spine(sales_counts, col("day"), "date")
    )
    get_customer_countries = memoize(
        lambda: materialize(sales.select("customer_id", "country").distinct())
    )

    def write_dimensions_and_fact() -> None:
        dimensions = run_concurrently(
            spark,
            lambda: tables.replace(
                CUSTOMERS.name, star.dim_customer(get_customer_countries())
            ),
            lambda: tables.replace(PRODUCTS.name, star.dim_product(sales)),
            lambda: tables.replace(
                LOCATIONS.name, star.dim_location(get_customer_countries())
            ),
        )
        tables.replace(
            FACT.name, in_time_order(star.fact_sales(sales, *dimensions), daily_counts)
        )

    *_, audit_row_count = run_concurrently(
        spark,
        write_dimensions_and_fact,
        lambda: tables.replace(DATES.name, dates),
        lambda: tables.replace(
            AUDIT.name, cleaning.build_load_audit(load_counts)
        ).count(),
    )
    row_counts = constraints.validate_and_count_rows(
        Warehouse.of(tables), get_table_scans() if get_table_scans else None
    )
    return row_counts | {AUDIT.name: audit_row_count}


def in_time_order(fact: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Cluster fact rows by date and invoice, given the row ``count`` for each ``date_key``.

    This single shuffle speeds up downstream queries: date filters can skip whole files, and
    per-invoice aggregations benefit from map-side combining. Partition boundaries come from the
    counts, which avoids recomputing the input to sample it. When a date spans multiple files,
    adjacent lines of an invoice stay in one partition, while very large invoices are still split.
    """
    total_rows = daily_counts.agg(F.sum("count")).first()[0] or 1
    parallelism = fact.sparkSession.sparkContext.defaultParallelism
    num_files = max(
        total_rows // FACT_ROWS_PER_FILE + 1,
        min(100 * total_rows // FACT_ROWS_PER_FILE, parallelism),
    )
    date_offset = F.sum("count").over(
        cumulative_window(Window.orderBy("date_key"))
    ) - col("count")
    line_id_prefix = left("sales_line_id", length("sales_line_id") - 3)
    row_position = col("before") + pmod(
        xxhash64("invoice_no", line_id_prefix), col("count")
    )
    # The daily counts have one row per date, so they are small enough to broadcast.
    return (
        fact.join(
            broadcast(daily_counts.withColumn("before", date_offset)),
            "date_key",
            "left",
        )
        .select(
            *fact.columns,
            (row_position / total_rows * num_files).cast("int").alias("file"),
        )
        .repartitionById(num_files, "file")
        .drop("file")
        .sortWithinPartitions("date_key", "invoice_no", "sales_line_id")
    )


def count_table_rows(warehouse: Warehouse) -> dict[str, int]:
    """Return the row count of each table in the warehouse, keyed by published name."""
    existing_tables = [table for table in WAREHOUSE_TABLES if table in warehouse]
    row_counts = map_concurrently(
        warehouse.spark, existing_tables, lambda table: warehouse[table].count()
    )
    return {table.name: count for table, count in row_counts.items()}


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each table, plus total revenue for the staging and fact tables."""
    totals = [
        warehouse[table].agg(
            lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            money_sum(REVENUE_COLUMN_BY_TABLE.get(table, lit(None))).alias("revenue"),
        )
        for table in WAREHOUSE_TABLES
    ]
    return union_by_name(*totals)
