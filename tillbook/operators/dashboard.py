"""The dashboard's seven KPI measures and four charts, filtered by date and country.

A sale can match many slicers (saved filters) and many cube cells. To avoid shuffling that fan-out,
rows are pre-aggregated to one per invoice (or customer, or product), day and country, then
repartitioned by that key, so they are exploded and re-aggregated within a partition.
Pre-aggregation also limits skew: a hot key contributes at most days × countries rows to a task.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    when,
)

from tillbook.functions.dates import month_start
from tillbook.functions.numbers import EXACT_MONEY_TYPE, money_sum, safe_divide
from tillbook.functions.text import concat_text
from tillbook.operators.analyses import PRODUCT_LABELS
from tillbook.operators.star import is_identified, with_country, with_date
from tillbook.schema import ALL
from tillbook.toolkit.joins import join_to_many, lookup_join
from tillbook.toolkit.ordering import filter_top_ranks
from tillbook.toolkit.reshape import explode_rows, union_by_name

ALL_TIME = "ALL"

FanOut = Callable[[DataFrame], DataFrame]


def filterable_sales(
    fact: DataFrame, dates: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add the ``date`` and ``country`` filter columns to fact rows; null where unmatched."""
    return with_country(with_date(fact, dates, "left"), locations, "left")


def apply_slicers(rows: DataFrame, slicers: DataFrame) -> DataFrame:
    """Return each row once per slicer that matches its ``date`` and ``country``.

    A slicer gets one join key per country, or the wildcard ``*`` if it lists none. A row gets two
    join keys: its own country and ``*``.
    """
    country_keys = transform(
        array_distinct("countries"), lambda country: concat_text("=", country)
    )
    keyed_slicers = slicers.select(
        "slicer_id",
        "date_from",
        "date_to",
        explode(when(size("countries") > 0, country_keys).otherwise(lit(["*"]))).alias(
            "scope"
        ),
    )
    scopes = array(lit("*"), concat_text("=", col("country")))
    keyed_rows = rows.withColumn("scope", explode(scopes))
    date = col("date")
    return (
        join_to_many(keyed_rows, keyed_slicers, "scope")
        .filter(isnull("date_from") | (date >= col("date_from")))
        .filter(isnull("date_to") | (date <= col("date_to")))
        .select("slicer_id", *rows.columns)
    )


def _aggregate_by_member(
    sales: DataFrame,
    member_key: str,
    fan_out: FanOut,
    by: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by ``member_key`` and ``by``. The ``aggregates`` must accept their own output."""
    daily = (
        sales.groupBy(member_key, "date", "country")
        .agg(*aggregates)
        .repartition(member_key)
    )
    return fan_out(daily).groupBy(member_key, *by).agg(*aggregates)


def _sum_revenue() -> Column:
    return F.sum("revenue").alias("revenue")


def invoice_bounds(sales: DataFrame, *by: str) -> tuple[DataFrame, list[Column]]:
    """Return identified customers' invoices and the min/max invoice number aggregates.

    ``least`` and ``greatest`` differ exactly when there are multiple invoices and, unlike a
    distinct count, can be re-aggregated across days. Spark uses a sort-based aggregate for them,
    so lines are deduplicated to invoices first.
    """
    invoice = col("invoice_no")
    invoices = (
        sales.filter(is_identified()).select("customer_key", invoice, *by).distinct()
    )
    rows = invoices.withColumns({"least": invoice, "greatest": invoice})
    return rows, [F.min("least").alias("least"), F.max("greatest").alias("greatest")]


def _compute_kpi_measures(
    sales: DataFrame, fan_out: FanOut, by: Sequence[str], *placeholder_groups: DataFrame
) -> DataFrame:
    units = F.sum("quantity").alias("quantity")
    customer_invoices, bounds = invoice_bounds(sales, "date", "country")
    members = union_by_name(
        _aggregate_by_member(sales, "invoice_no", fan_out, by, _sum_revenue(), units),
        _aggregate_by_member(customer_invoices, "customer_key", fan_out, by, *bounds),
        *placeholder_groups,
    )
    orders = count("invoice_no")
    customers = count("customer_key")
    repeat_customers = count_if(col("least") != col("greatest"))
    return members.groupBy(*by).agg(
        money_sum("revenue").alias("total_revenue"),
        orders.alias("total_orders"),
        F.sum("quantity").alias("units_sold"),
        safe_divide(F.sum("revenue"), orders).alias("average_order_value"),
        customers.alias("identified_customers"),
        repeat_customers.alias("repeat_customers"),
        safe_divide(repeat_customers, customers).alias("repeat_customer_rate"),
    )


def measures(
    fact: DataFrame,
    dates: DataFrame,
    locations: DataFrame,
    date_from: datetime.date | None = None,
    date_to: datetime.date | None = None,
    countries: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the seven KPI measures for an ad-hoc filter.

    ``by`` may contain ``date``, ``month_start`` and ``country``; if empty, one row is returned.
    """
    in_period = lit(True)
    if date_from:
        in_period &= col("date") >= date_from
    if date_to:
        in_period &= col("date") <= date_to
    if date_from or date_to:
        # Filter on a date_key range so the predicate is pushed down and the scan can skip files.
        min_key, max_key = (
            dates.filter(in_period).agg(F.min("date_key"), F.max("date_key")).first()
        )
        fact = fact.filter(col("date_key").between(min_key, max_key))
    sales = filterable_sales(fact, dates, locations).filter(in_period)
    if countries:
        sales = sales.filter(col("country").isin(*countries))
    return _compute_kpi_measures(sales, _with_month, by)


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month_start", month_start("date"))


def kpi_cards(sales: DataFrame, slicers: DataFrame) -> DataFrame:
    """Compute the seven KPI measures per slicer, including slicers that match no sales."""
    fan_out = partial(apply_slicers, slicers=slicers)
    return _compute_kpi_measures(
        sales, fan_out, ["slicer_id"], slicers.select("slicer_id")
    )


def measures_cube(sales: DataFrame) -> DataFrame:
    """Compute the seven KPIs by month, quarter, year and all time, per country and overall."""
    periods = [
        date_format("date", pattern) for pattern in ("yyyy-MM", "yyyy-'Q'Q", "yyyy")
    ]
    country_levels = explode_rows(
        ("all_countries", "place"), [(False, col("country")), (True, ALL)]
    )

    def explode_cube_cells(rows: DataFrame) -> DataFrame:
        period_rows = rows.withColumn("period", explode(array(*periods, lit(ALL_TIME))))
        return period_rows.select("*", country_levels).withColumn(
            "country", col("place")
        )

    monthly = sales.dropna(subset=["date", "country"]).withColumn(
        "date", month_start("date")
    )
    return _compute_kpi_measures(
        monthly, explode_cube_cells, ["period", "all_countries", "country"]
    )


def revenue_by_month(sales: DataFrame, slicers: DataFrame) -> DataFrame:
    """Compute revenue and order count per slicer and month."""
    group_keys = ["slicer_id", "month_start"]
    orders = _aggregate_by_member(
        sales.filter(isnotnull("date")),
        "invoice_no",
        lambda rows: _with_month(apply_slicers(rows, slicers)),
        group_keys,
        _sum_revenue(),
    )
    return orders.groupBy(*group_keys).agg(
        money_sum("revenue").alias("total_revenue"), count("*").alias("total_orders")
    )


def revenue_by_country(sales: DataFrame, slicers: DataFrame) -> DataFrame:
    """Compute revenue per slicer and country, and its share of the slicer's total."""
    daily = (
        sales.filter(isnotnull("country"))
        .groupBy("date", "country")
        .agg(_sum_revenue())
    )
    countries = (
        apply_slicers(daily, slicers)
        .groupBy("slicer_id", "country")
        .agg(money_sum("revenue").alias("total_revenue"))
    )
    slicer_total = F.sum("total_revenue").over(Window.partitionBy("slicer_id"))
    return countries.withColumn(
        "revenue_share", safe_divide(col("total_revenue"), slicer_total)
    )


def _remap_to_canonical_key(
    sales: DataFrame, members: DataFrame, key: str
) -> DataFrame:
    """Remap sales to the smallest key among members that have identical labels."""
    labels = members.drop(key).columns
    label_groups = members.groupBy(*labels).agg(
        F.min(key).alias("first_key"), count("*").alias("keys")
    )
    key_mapping = lookup_join(
        members, label_groups.filter(col("keys") > 1), labels, "inner"
    )
    joined = lookup_join(sales, key_mapping.select(key, "first_key"), key)
    return joined.withColumn(key, coalesce("first_key", key))


def _rank_top_members(
    sales: DataFrame, slicers: DataFrame, members: DataFrame, key: str, top_n: int
) -> DataFrame:
    """Rank ``members`` (key and labels) by revenue per slicer, merging identical labels."""
    fan_out = partial(apply_slicers, slicers=slicers)
    sales = _remap_to_canonical_key(sales, members, key)
    totals = _aggregate_by_member(
        sales, key, fan_out, ["slicer_id"], _sum_revenue()
    ).join(members, key)
    total_revenue = col("revenue").cast(EXACT_MONEY_TYPE).alias("total_revenue")
    labelled = totals.select("slicer_id", *members.drop(key).columns, total_revenue)
    return filter_top_ranks(
        labelled, "total_revenue", top_n, "revenue_rank", by=["slicer_id"]
    )


def top_products(
    sales: DataFrame, slicers: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue per slicer, including ties."""
    members = products.select("product_key", *PRODUCT_LABELS)
    return _rank_top_members(sales, slicers, members, "product_key", top_n)


def top_customers(
    sales: DataFrame, slicers: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top identified customers by revenue per slicer, including ties."""
    members = customers.select("customer_key", "customer_id")
    return _rank_top_members(
        sales.filter(is_identified()), slicers, members, "customer_key", top_n
    )
