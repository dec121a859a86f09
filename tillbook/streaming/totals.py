"""Running sales totals with exact order counts, by day and country or by customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import invoice_date
from tillbook.functions.numbers import money_sum
from tillbook.operators import cleaning
from tillbook.operators.analyses import MIN_REPEAT_ORDERS
from tillbook.schema import BUSINESS_COLUMNS
from tillbook.sources.table_set import TableSet
from tillbook.streaming import batches
from tillbook.toolkit.joins import flag_existing_rows
from tillbook.toolkit.reshape import union_by_name

TOTALS_TABLE = "totals"
DAY_COUNTRY_KEYS = (batches.DATE_COLUMN, "country")
CUSTOMER_KEYS = ("customer_id",)


def _compute_updated_totals(
    lines: DataFrame, keys: Sequence[str], tables: TableSet
) -> DataFrame:
    """Return updated totals for each key that has new sales in this micro-batch.

    An invoice is counted as an order only in the batch that first inserts it into ``seen_orders``,
    so the distinct order count can be maintained as a sum.
    """
    sales = (
        cleaning.filter_sales(cleaning.classify(cleaning.parse_lines(lines)))
        .select(*BUSINESS_COLUMNS, invoice_date().alias(batches.DATE_COLUMN))
        .dropna(subset=list(keys))
        .distinct()
    )
    new_sales = batches.insert_unseen_rows(
        sales, BUSINESS_COLUMNS, tables, "seen_lines"
    )
    orders = new_sales.select(*keys, "invoice_no").distinct()
    new_orders = batches.insert_unseen_rows(
        orders, orders.columns, tables, "seen_orders"
    )
    partial_totals = [
        new_orders.select(*keys, lit(1).alias("orders")),
        new_sales.select(
            *keys,
            lit(1).alias("sales_lines"),
            col("quantity").cast("bigint").alias("units"),
            cleaning.line_revenue().alias("revenue"),
            col("invoice_timestamp").alias("first_sale"),
            col("invoice_timestamp").alias("last_sale"),
        ),
    ]
    if TOTALS_TABLE in tables:
        affected_keys = new_sales.select(*keys).distinct()
        stored_totals = batches.read_matching_buckets(
            affected_keys, tables, TOTALS_TABLE
        )
        partial_totals.append(
            batches.latest(
                stored_totals.join(affected_keys, list(keys), "left_semi"), keys
            )
        )
    return (
        union_by_name(*partial_totals)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("sales_lines", "orders", "units")),
            money_sum("revenue").alias("revenue"),
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
        )
    )


def _read(
    spark: SparkSession, output: str, keys: Sequence[str], *columns: str
) -> DataFrame:
    revisions = batches.load_committed_tables(spark, output).read(TOTALS_TABLE)
    return batches.latest(revisions, keys).select(*keys, *columns)


def start_daily_revenue(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream of daily sales by country. Late data updates its invoice date, however old."""

    def apply_batch(batch_df: DataFrame, tables: TableSet) -> None:
        updated_totals = _compute_updated_totals(batch_df, DAY_COUNTRY_KEYS, tables)
        batches.upsert(updated_totals, DAY_COUNTRY_KEYS, tables, TOTALS_TABLE)

    return batches.start(lines, output, apply_batch, every)


def read_daily_revenue(spark: SparkSession, output: str) -> DataFrame:
    return _read(
        spark, output, DAY_COUNTRY_KEYS, "sales_lines", "orders", "units", "revenue"
    )


def start_customer_totals(
    lines: DataFrame, known_customers: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts per-customer totals and flags repeat and new customers."""

    def apply_batch(batch_df: DataFrame, tables: TableSet) -> None:
        updated_totals = _compute_updated_totals(batch_df, CUSTOMER_KEYS, tables)
        flags = {
            "is_repeat": col("orders") >= MIN_REPEAT_ORDERS,
            "is_new": ~col("known"),
        }
        flagged_df = flag_existing_rows(
            updated_totals, known_customers, CUSTOMER_KEYS, "known"
        ).withColumns(flags)
        batches.upsert(flagged_df.drop("known"), CUSTOMER_KEYS, tables, TOTALS_TABLE)

    return batches.start(lines, output, apply_batch, every)


def read_customer_totals(spark: SparkSession, output: str) -> DataFrame:
    columns = ("orders", "revenue", "first_sale", "last_sale", "is_repeat", "is_new")
    return _read(spark, output, CUSTOMER_KEYS, *columns)
