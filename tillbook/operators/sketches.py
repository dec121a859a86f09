"""Approximate metrics from mergeable sketches, for when exact aggregation is too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from tillbook.functions.numbers import EXACT_MONEY_TYPE, money_sum, sum_or_zero
from tillbook.operators.analyses import yearly_orders
from tillbook.operators.dashboard import apply_slicers, filterable_sales
from tillbook.operators.profiling import DISTINCT_COUNTS, parse_profile_columns
from tillbook.operators.star import is_identified
from tillbook.schema import ALL
from tillbook.toolkit.reshape import create_literal_df, union_by_name

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
PERCENTILES = (25, 50, 75, 90, 99)


def _build_hll_sketch(values: Column) -> Column:
    """Build a HyperLogLog sketch of non-null values, hashed so empty strings are not skipped."""
    return hll_sketch_agg(when(values.isNotNull(), xxhash64(values)), HLL_PRECISION)


def _estimate_distinct_count(sketch_column: str) -> Column:
    """Estimate the distinct count from a group's sketches, or return 0 if it has none.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    makes the estimate depend only on the set of values.
    """
    merged = hll_union_agg(sketch_column)
    return coalesce(hll_sketch_estimate(hll_union(merged, merged)), lit(0))


def approx_coverage(lines: DataFrame) -> DataFrame:
    """Estimate distinct invoices, customers, products and countries, per sheet and overall."""
    sheet_sketches = (
        parse_profile_columns(lines)
        .groupBy("source_sheet")
        .agg(
            count("*").alias("row_count"),
            *(
                _build_hll_sketch(col(column)).alias(name)
                for name, column in DISTINCT_COUNTS.items()
            ),
        )
        .withColumn("all_sheets", explode(lit([False, True])))
    )
    total_row = create_literal_df(
        lines.sparkSession, {"all_sheets": "boolean"}, [[True]]
    )
    label = when(col("all_sheets"), ALL).otherwise(col("source_sheet"))
    return (
        union_by_name(sheet_sketches, total_row)
        .groupBy("all_sheets", label.alias("source_sheet"))
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            *(_estimate_distinct_count(name).alias(name) for name in DISTINCT_COUNTS),
        )
    )


def daily_summaries(fact: DataFrame) -> DataFrame:
    """Aggregate exact revenue and invoice and customer sketches by date key and location key."""
    return fact.groupBy("date_key", "location_key").agg(
        money_sum("revenue").alias("revenue"),
        _build_hll_sketch(col("invoice_no")).alias("invoices"),
        _build_hll_sketch(when(is_identified(), col("customer_key"))).alias(
            "customers"
        ),
    )


def approx_kpi_cards(
    summaries: DataFrame, dates: DataFrame, locations: DataFrame, slicers: DataFrame
) -> DataFrame:
    """Compute revenue and estimate orders and customers per slicer from :func:`daily_summaries`."""
    filtered = apply_slicers(filterable_sales(summaries, dates, locations), slicers)
    return (
        union_by_name(filtered, slicers.select("slicer_id"))
        .groupBy("slicer_id")
        .agg(
            money_sum("revenue").alias("total_revenue"),
            _estimate_distinct_count("invoices").alias("total_orders"),
            _estimate_distinct_count("customers").alias("identified_customers"),
        )
    )


def approx_order_value_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate order value quantiles per year."""
    fractions = [percentile / 100 for percentile in percentiles]
    yearly_stats = (
        yearly_orders(fact)
        .groupBy("year")
        .agg(
            count("*").alias("orders"),
            F.min("revenue").alias("least"),
            F.max("revenue").alias("greatest"),
            percentile_approx("revenue", fractions, QUANTILE_ACCURACY).alias("values"),
        )
    )
    quantiles = explode(map_from_arrays(lit(list(percentiles)), "values"))
    # The sketch stores doubles, so very large amounts can round to just outside the min/max range.
    clamped_value = greatest("least", least("greatest", "value")).cast(EXACT_MONEY_TYPE)
    return yearly_stats.select("*", quantiles.alias("percent", "value")).select(
        "year", "percent", "orders", clamped_value.alias("order_value")
    )
