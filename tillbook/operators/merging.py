"""Incremental merge of new lines into each table of an existing warehouse.

Existing rows keep their keys and no rule depends on a line's age, so late-arriving and
redelivered sheets are safe to load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    struct,
    substring_index,
    when,
)

from tillbook.functions.dates import invoice_date, invoice_month
from tillbook.functions.numbers import EXACT_MONEY_TYPE, money_sum, money_sum_or_zero
from tillbook.functions.parsing import parse_count
from tillbook.operators import cleaning, star
from tillbook.schema import AUDIT_METRICS, BUSINESS_COLUMNS, PRODUCTS, Table
from tillbook.toolkit.joins import lookup_join, flag_existing_rows
from tillbook.toolkit.reshape import build_date_spine, alias_columns, union_by_name
from tillbook.toolkit.scratch import materialize

INSERTED = "INSERTED"
UPDATED = "UPDATED"
KEPT = "KEPT"


def _flag_existing_ids(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Add an ``id_stored`` flag, shuffling only existing ids from the same sheets as ``lines``."""
    sheet = substring_index("source_line_id", ":", 1)
    return flag_existing_rows(
        lines, existing, ["source_line_id"], "id_stored", coarse_key=sheet
    )


def assign_merge_actions(cleaned: DataFrame, staging: DataFrame) -> DataFrame:
    """Add each line's ``action``: ALREADY_LOADED by id, DUPLICATE by value, or INSERTED."""
    cleaned = materialize(cleaned)
    # This filter is pushed down to the scan, so the value comparison does not read older history.
    timestamp = col("invoice_timestamp")
    recent = staging.filter(
        timestamp.isNull() | (timestamp >= cleaned.agg(F.min(timestamp)).scalar())
    )
    flagged = flag_existing_rows(
        _flag_existing_ids(cleaned, staging),
        recent,
        BUSINESS_COLUMNS,
        "values_stored",
        keys_from=cleaned,
        coarse_key=invoice_date(),
    )
    action = (
        when(col("id_stored"), "ALREADY_LOADED")
        .when(col("values_stored"), "DUPLICATE")
        .otherwise(INSERTED)
    )
    return flagged.select(*cleaned.columns, action.alias("action"))


def find_new_members(
    members: DataFrame, existing: DataFrame, dimension: Table
) -> DataFrame:
    """Return members missing from the dimension, with surrogate keys continuing from its max."""
    existing_keys = existing.select(dimension.natural_key).distinct()
    new_members = members.join(existing_keys, dimension.natural_key, "left_anti")
    max_key = existing.agg(coalesce(F.max(dimension.primary_key), lit(0))).scalar()
    return star.assign_surrogate_keys(new_members, dimension, after=max_key)


def with_action(df: DataFrame, action: str) -> DataFrame:
    return df.withColumn("action", lit(action))


def upsert_products(new_sales: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the full upserted product dimension. Late sales never replace a newer description."""
    members = materialize(star.product_members(new_sales))
    updates = members.toDF("stock_code", "new_description", "new_first", "new_last")
    is_latest = col("new_last") >= col("last_sale_date")
    attributes = {
        "product_description": when(is_latest, col("new_description")).otherwise(
            col("product_description")
        ),
        "first_sale_date": least("first_sale_date", "new_first"),
        "last_sale_date": greatest("last_sale_date", "new_last"),
    }
    action = when(
        struct(*alias_columns(attributes)) == struct(*attributes), KEPT
    ).otherwise(UPDATED)
    merged = lookup_join(existing, updates, "stock_code").withColumns(
        {**attributes, "action": action}
    )
    inserts = with_action(find_new_members(members, existing, PRODUCTS), INSERTED)
    return union_by_name(merged.select(*PRODUCTS.columns, "action"), inserts)


def missing_dates(new_sales: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows the date dimension needs to span its dates and the sales without gaps."""
    all_dates = union_by_name(
        existing.select("date"), new_sales.select(invoice_date().alias("date"))
    )
    date_spine = build_date_spine(all_dates, col("date"), "date")
    return star.derive_date_attributes(date_spine.join(existing, "date", "left_anti"))


def filter_new_sales(new_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Return sales whose line id is not in the fact table, whether or not it is in staging."""
    existing_ids = fact.select(col("sales_line_id").alias("source_line_id"))
    return (
        _flag_existing_ids(new_sales, existing_ids)
        .filter(~col("id_stored"))
        .drop("id_stored")
    )


def update_audit(inserted: DataFrame, audit: DataFrame) -> DataFrame:
    """Add the counts of inserted lines and their removed duplicates to the audit table.

    Skipped lines are not logged, which keeps reloads idempotent. Existing values that are not
    valid counts are left unchanged.
    """
    row_count = count("*")
    duplicate_count = F.sum("duplicates_removed")
    counts = dict(
        zip(
            AUDIT_METRICS,
            (
                row_count + duplicate_count,
                duplicate_count,
                row_count,
                count_if(cleaning.is_sale()),
            ),
        )
    )
    increments = cleaning.unpivot_audit_counts(
        inserted.groupBy("source_sheet").agg(*alias_columns(counts))
    )
    join_keys = ["source_sheet", "metric"]
    total = parse_count(col("metric_value")) + parse_count(col("added"))
    return audit.join(increments.toDF(*join_keys, "added"), join_keys, "full").select(
        *join_keys,
        coalesce(total.cast("string"), "metric_value", "added").alias("metric_value"),
    )


def _aggregate_by_month(lines: DataFrame, *extra_aggregates) -> DataFrame:
    return lines.groupBy(invoice_month().alias("month_start")).agg(
        money_sum("revenue").alias("revenue"),
        count_distinct("invoice_no").alias("orders"),
        F.sum("quantity").alias("units"),
        *extra_aggregates,
    )


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Compute exact revenue, orders and units for each month with sales."""
    return _aggregate_by_month(fact)


def recompute_affected_months(appended_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Recompute totals only for months with appended sales, and report the revenue added."""
    # There are few enough months to broadcast. Filtering on the earliest skips older files.
    months = appended_sales.select(invoice_month().alias("month")).distinct()
    earliest_month = months.agg(F.min("month").cast("timestamp_ntz")).scalar()
    existing_sales = fact.filter(col("invoice_timestamp") >= earliest_month).join(
        broadcast(months), invoice_month() == col("month"), "left_semi"
    )
    new_sales = appended_sales.select(
        "invoice_no",
        "invoice_timestamp",
        "quantity",
        col("line_revenue").alias("revenue"),
    )
    is_new = isnull("sales_line_id")
    return _aggregate_by_month(
        union_by_name(existing_sales, new_sales),
        money_sum_or_zero(when(is_new, col("revenue"))).alias("added_revenue"),
        when(bool_and(is_new), "NEW").otherwise("RESTATED").alias("state"),
    )


def merge_monthly_totals(restated: DataFrame, existing_totals: DataFrame) -> DataFrame:
    """Combine the restated months with the existing totals of all other months."""
    unchanged = existing_totals.join(restated, "month_start", "left_anti").withColumns(
        {"added_revenue": lit(0).cast(EXACT_MONEY_TYPE), "state": lit("UNCHANGED")}
    )
    return union_by_name(restated, unchanged)
