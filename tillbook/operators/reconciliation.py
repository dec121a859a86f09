"""Reconciliation: find the sheets, lines and rows that cause a mismatch between two tables.

Both sides are unioned and aggregated rather than joined, so duplicate ids cause no join fan-out.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from tillbook.functions.numbers import money_sum_or_zero, sum_or_zero
from tillbook.functions.parsing import parse_count
from tillbook.functions.text import sheet_of
from tillbook.operators.checks import pass_or_fail
from tillbook.operators.cleaning import filter_sales
from tillbook.schema import AUDIT_METRICS
from tillbook.toolkit.reshape import union_by_name

LOGGED_COUNTS = (
    "logged_raw_rows",
    "logged_duplicates",
    "logged_staging_rows",
    "logged_sales_rows",
)


def sheet_load_reconciliation(
    staging: DataFrame, fact: DataFrame, audit: DataFrame
) -> DataFrame:
    """Reconcile each sheet's audit counts against the current staging and fact row counts."""
    source_sheet = sheet_of(col("sales_line_id"))
    combined = union_by_name(
        audit,
        staging.select("source_sheet", lit(True).alias("staged")),
        fact.select(source_sheet.alias("source_sheet"), lit(True).alias("sold")),
    )
    logged_count = parse_count(col("metric_value"))
    sheet_counts = combined.groupBy("source_sheet").agg(
        *(
            F.max(when(col("metric") == metric, logged_count)).alias(name)
            for metric, name in zip(AUDIT_METRICS, LOGGED_COUNTS)
        ),
        count("staged").alias("staging_rows"),
        count("sold").alias("fact_rows"),
    )
    logged_raw, logged_duplicates, logged_staging, logged_sales = map(
        col, LOGGED_COUNTS
    )
    counts_match = (
        (col("staging_rows") == logged_staging)
        & (col("staging_rows") + logged_duplicates == logged_raw)
        & (col("fact_rows") == logged_sales)
    )
    is_unaudited = reduce(or_, map(isnull, LOGGED_COUNTS))
    status = when(is_unaudited, "UNAUDITED").otherwise(pass_or_fail(counts_match))
    return sheet_counts.withColumn("status", status)


def _union_with_sign(positive: DataFrame, negative: DataFrame) -> DataFrame:
    return union_by_name(
        positive.withColumn("sign", lit(1)), negative.withColumn("sign", lit(-1))
    )


def fact_staging_diff(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Return line ids where fact and staged sales mismatch, with quantity and revenue deltas."""
    columns = ("line_id", "quantity", "revenue")
    sign = col("sign")
    lines = (
        _union_with_sign(
            fact.select("sales_line_id", "quantity", "revenue").toDF(*columns),
            filter_sales(staging)
            .select("source_line_id", "quantity", "line_revenue")
            .toDF(*columns),
        )
        .groupBy("line_id")
        .agg(
            count_if(sign < 0).alias("staging_rows"),
            count_if(sign > 0).alias("fact_rows"),
            sum_or_zero(sign * col("quantity")).alias("quantity_difference"),
            money_sum_or_zero(sign * col("revenue")).alias("revenue_difference"),
        )
    )
    values_differ = (col("quantity_difference") != 0) | (col("revenue_difference") != 0)
    mismatch_type = (
        when(col("fact_rows") == 0, "MISSING_IN_FACT")
        .when(col("staging_rows") == 0, "NOT_A_STAGED_SALE")
        .when(greatest("fact_rows", "staging_rows") > 1, "REPEATED")
        .when(values_differ, "VALUES_DIFFER")
    )
    classified = lines.select(
        "line_id", mismatch_type.alias("problem"), *lines.columns[1:]
    )
    return classified.filter(isnotnull("problem"))


def compare_digests(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare two tables by row count and summed row hashes, without shuffling their rows."""
    columns, sign = source.columns, col("sign")
    # xxhash64 ignores nulls, so hash a null indicator for each column as well.
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(19,0)")
    return _union_with_sign(source, target).agg(
        count_if(sign > 0).alias("original_rows"),
        count_if(sign < 0).alias("copied_rows"),
        ((sum_or_zero(sign) == 0) & (sum_or_zero(sign * row_hash) == 0)).alias(
            "digests_agree"
        ),
    )


def count_differing_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the exact row count of the tables' symmetric difference, including duplicates."""
    net_counts = (
        _union_with_sign(source, target)
        .groupBy(*source.columns)
        .agg(F.sum("sign").alias("sign"))
    )
    return net_counts.agg(sum_or_zero(F.abs("sign")).alias("differing_rows"))
