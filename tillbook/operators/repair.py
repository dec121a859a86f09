"""Repair a corrupted warehouse from its staging table when the raw source is unavailable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillbook.functions.numbers import EXACT_MONEY_TYPE
from tillbook.operators import cleaning, merging, star
from tillbook.schema import (
    BUSINESS_COLUMNS,
    CUSTOMERS,
    FACT,
    FLAG_COLUMNS,
    LOCATIONS,
    NO_DESCRIPTION,
    PRODUCTS,
    STAGING,
    Table,
)
from tillbook.toolkit.joins import lookup_join
from tillbook.toolkit.reshape import union_by_name


def with_quarantine_reason(staging: DataFrame) -> DataFrame:
    """Add a quarantine ``reason`` column: CONFLICTING_ID, UNDATED, or null for valid rows."""
    row = struct(*STAGING.columns)
    duplicate_ids = staging.groupBy("source_line_id").count().filter(col("count") > 1)
    # Duplicate ids are rare, so shuffle full rows only for those ids.
    conflicts = (
        lookup_join(staging, duplicate_ids, "source_line_id", "inner")
        .groupBy("source_line_id")
        .agg((F.min(row) != F.max(row)).alias("conflicts"))
        .filter("conflicts")
    )
    reason = when(col("conflicts"), "CONFLICTING_ID")
    reason = reason.when(isnull("invoice_timestamp"), "UNDATED").alias("reason")
    return lookup_join(staging, conflicts, "source_line_id").select(
        *STAGING.columns, reason
    )


def repair_staging(valid_rows: DataFrame) -> DataFrame:
    """Deduplicate on the business columns, keeping the smallest line id, and reclassify the rows.

    Existing flags are preserved, since staging no longer shows that a quantity was fractional or
    a description was imputed. Revenue is recomputed for sales.
    """
    other_columns = [name for name in STAGING.columns if name not in BUSINESS_COLUMNS]
    deduplicated = valid_rows.groupBy(*BUSINESS_COLUMNS).agg(
        F.min(struct(*other_columns)).alias("stored")
    )
    flags = {
        flag: col(flag) | col("stored")[flag].eqNullSafe(True) for flag in FLAG_COLUMNS
    }
    revenue = when(cleaning.is_sale(), cleaning.line_revenue()).otherwise(
        col("line_revenue")
    )
    return (
        cleaning.classify(deduplicated.select("*", "stored.*"))
        .withColumns(flags)
        .withColumn("record_status", cleaning.status_from_flags())
        .withColumn("line_revenue", revenue)
        .select(*STAGING.columns)
    )


def _deduplicate_members(members: DataFrame, dimension: Table) -> DataFrame:
    """Deduplicate on the natural key, keeping the row with the smallest surrogate key."""
    first_row = F.min(struct(*dimension.columns)).alias("first")
    return members.groupBy(dimension.natural_key).agg(first_row).select("first.*")


def repair_customers(sales: DataFrame, existing: DataFrame) -> DataFrame:
    new_members = merging.find_new_members(
        star.customer_members(sales), existing, CUSTOMERS
    )
    unknown_member = star.unknown_customer(sales.sparkSession).join(
        existing, "customer_key", "left_anti"
    )
    return _deduplicate_members(
        union_by_name(existing, new_members, unknown_member), CUSTOMERS
    )


def repair_locations(sales: DataFrame, existing: DataFrame) -> DataFrame:
    new_members = merging.find_new_members(
        star.location_members(sales), existing, LOCATIONS
    )
    return _deduplicate_members(union_by_name(existing, new_members), LOCATIONS)


def repair_products(sales: DataFrame, existing: DataFrame) -> DataFrame:
    filled_sales = sales.fillna({"description": NO_DESCRIPTION})
    return _deduplicate_members(
        merging.upsert_products(filled_sales, existing), PRODUCTS
    )


def diff_fact_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per changed line id, labelled INSERTED, DELETED or REPLACED."""
    row = struct(*FACT.columns)
    before_by_id = before.groupBy("sales_line_id").agg(
        count("*").alias("rows_before"),
        F.sum("revenue").alias("was"),
        F.min(row).alias("old"),
    )
    action = (
        when(isnull("old"), merging.INSERTED)
        .when(isnull("new"), "DELETED")
        .when((col("rows_before") > 1) | (col("old") != col("new")), "REPLACED")
    )
    revenue_change = coalesce("new.revenue", lit(0)) - coalesce("was", lit(0))
    return (
        before_by_id.join(
            after.select("sales_line_id", row.alias("new")), "sales_line_id", "full"
        )
        .select(
            "sales_line_id",
            action.alias("action"),
            coalesce("rows_before", lit(0)).alias("rows_before"),
            *(
                f"new.{name}"
                for name in ("customer_key", "product_key", "location_key", "revenue")
            ),
            revenue_change.cast(EXACT_MONEY_TYPE).alias("revenue_change"),
        )
        .filter(isnotnull("action"))
    )
