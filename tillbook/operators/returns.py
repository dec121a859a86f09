"""Cancellation and return metrics, computed from staging since the fact table holds only sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from tillbook.functions.dates import invoice_date, invoice_month
from tillbook.functions.numbers import money_sum_or_zero, safe_divide, sum_or_zero
from tillbook.operators.cleaning import is_sale
from tillbook.schema import CANCELLATION, RETURN, SALE
from tillbook.toolkit.joins import lookup_join
from tillbook.toolkit.ordering import forward_fill


def _filter_sales_and_reversals(staging: DataFrame) -> DataFrame:
    """Filter to sales and reversals (cancellations and returns)."""
    return staging.filter(col("record_status").isin(SALE, CANCELLATION, RETURN))


def _if_status(status: str, value: Column) -> Column:
    return when(col("record_status") == status, value)


def product_return_rates(staging: DataFrame) -> DataFrame:
    """Compute units sold, cancelled and returned, and the return rate, per stock code."""
    outbound_units = greatest("quantity", lit(0))
    inbound_units = -least("quantity", lit(0))
    product_totals = (
        _filter_sales_and_reversals(staging)
        .filter(isnotnull("stock_code"))
        .groupBy("stock_code")
        .agg(
            sum_or_zero(_if_status(SALE, outbound_units)).alias("sold_units"),
            sum_or_zero(_if_status(CANCELLATION, inbound_units)).alias(
                "cancelled_units"
            ),
            sum_or_zero(_if_status(RETURN, inbound_units)).alias("returned_units"),
            count_if(~is_sale()).alias("reversal_lines"),
        )
    )
    reversed_units = col("cancelled_units") + col("returned_units")
    return product_totals.withColumn(
        "return_rate", safe_divide(reversed_units, col("sold_units"))
    )


def monthly_net_revenue(staging: DataFrame) -> DataFrame:
    """Compute gross and net revenue by month. A reversal counts in the month it was booked."""
    revenue = col("line_revenue")
    gross = money_sum_or_zero(_if_status(SALE, revenue))
    net = money_sum_or_zero(revenue)
    return (
        _filter_sales_and_reversals(staging)
        .filter(isnotnull("invoice_timestamp"))
        .groupBy(invoice_month().alias("month_start"))
        .agg(
            gross.alias("gross_revenue"),
            money_sum_or_zero(_if_status(CANCELLATION, revenue)).alias(
                "cancellation_revenue"
            ),
            money_sum_or_zero(_if_status(RETURN, revenue)).alias("return_revenue"),
            net.alias("net_revenue"),
            count_distinct(_if_status(CANCELLATION, col("invoice_no"))).alias(
                "cancelled_invoices"
            ),
            safe_divide(gross - net, gross).alias("reversal_share"),
        )
    )


def match_cancellations(staging: DataFrame) -> DataFrame:
    """Match each cancellation or return to that customer's latest prior sale of the product.

    This is an as-of join that avoids generating candidate pairs: sales and reversals are ordered
    by timestamp within each customer and product, and the latest sale is forward-filled.
    """
    purchase_keys = ["customer_id", "stock_code"]
    event_keys = [*purchase_keys, "invoice_timestamp"]
    transactions = _filter_sales_and_reversals(staging).select(
        "source_line_id", "record_status", *event_keys
    )
    reversals = transactions.filter(~is_sale())
    sale = struct(
        col("source_line_id").alias("sale_line_id"),
        col("invoice_timestamp").alias("sale_timestamp"),
    )
    reversed_purchases = reversals.select(*purchase_keys).distinct()
    timeline = (
        lookup_join(
            transactions.dropna(subset=event_keys),
            reversed_purchases,
            purchase_keys,
            "inner",
        )
        .groupBy(*event_keys)
        .agg(
            F.max(when(is_sale(), sale)).alias("sale"),
            bool_or(~is_sale()).alias("reversed"),
        )
    )
    filled = forward_fill(timeline, purchase_keys, ["invoice_timestamp"], "sale")
    matches = filled.filter("reversed").select(*event_keys, "sale.*")
    days_since_sale = datediff(invoice_date(), col("sale_timestamp").cast("date"))
    return lookup_join(reversals, matches, event_keys).select(
        *reversals.columns,
        "sale_line_id",
        "sale_timestamp",
        days_since_sale.alias("days_since_sale"),
    )
