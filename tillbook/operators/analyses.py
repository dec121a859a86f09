"""Standard business analyses over the star schema.

Fact rows are not deduplicated, and only final metrics are rounded. Unpartitioned windows run only
over monthly, yearly or country aggregates, never over individual sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    grouping,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    when,
    year,
)

from tillbook.functions.dates import invoice_date, month_start, incomplete_month
from tillbook.functions.numbers import (
    round_money,
    average_money,
    rounded_growth,
    rounded_ratio,
    sum_or_zero,
)
from tillbook.functions.text import concat_text
from tillbook.operators.star import is_identified, with_country, with_date
from tillbook.schema import HOME_COUNTRY
from tillbook.toolkit.joins import lookup_join
from tillbook.toolkit.ordering import add_running_totals, filter_top_ranks
from tillbook.toolkit.reshape import union_by_name
from tillbook.toolkit.scratch import materialize

PRODUCT_LABELS = ("stock_code", "product_description")
MIN_REPEAT_ORDERS = 2


def _subtotal_aggregates() -> list[Column]:
    return [F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity")]


def invoice_subtotals(fact: DataFrame) -> DataFrame:
    """Pre-aggregate fact rows by invoice, day, customer and country, with a ``lines`` count.

    Analyses that do not involve products return the same result from these subtotals as from the
    fact table. ``invoice_timestamp`` is truncated to the day.
    """
    day = invoice_date().alias("invoice_timestamp")
    grouped = fact.groupBy(
        "invoice_no", day, "date_key", "customer_key", "location_key"
    )
    return grouped.agg(*_subtotal_aggregates(), count("*").alias("lines"))


def subtotals_by(fact: DataFrame, key: str) -> DataFrame:
    """Sum ``revenue`` and ``quantity`` by ``key``."""
    return fact.groupBy(key).agg(*_subtotal_aggregates())


def _sales_aggregates() -> list[Column]:
    return [
        F.sum("revenue").alias("revenue"),
        count_distinct("invoice_no").alias("orders"),
        F.sum("quantity").alias("units"),
    ]


def _aggregate_orders(fact: DataFrame, group_key: Column | str) -> DataFrame:
    line_count = F.sum("lines") if "lines" in fact.columns else count("*")
    return fact.groupBy(group_key, "invoice_no").agg(
        F.sum("revenue").alias("revenue"),
        lit(1).alias("orders"),
        line_count.alias("lines"),
        F.sum("quantity").alias("units"),
        F.min(invoice_date()).alias("first_date"),
        F.max(invoice_date()).alias("last_date"),
    )


def _rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up :func:`_aggregate_orders` rows into the same metric columns."""
    return [
        *(F.sum(name).alias(name) for name in ("revenue", "orders", "lines", "units")),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]


def headline_totals(fact: DataFrame) -> DataFrame:
    """Return one row with the sums and counts for the core KPIs, computed in a single scan.

    An invoice can contain rows for several customers, so orders are rolled up separately by
    customer and by invoice.
    """
    rollup_df = (
        _aggregate_orders(fact, "customer_key")
        .groupingSets([["customer_key"], ["invoice_no"]], "customer_key", "invoice_no")
        .agg(*_rollup_aggregates(), (grouping("invoice_no") == 1).alias("is_customer"))
    )
    is_customer = col("is_customer")
    revenue = col("revenue")
    return rollup_df.agg(
        sum_or_zero(when(is_customer, col("lines"))).alias("fact_rows"),
        F.sum(when(is_customer, revenue)).alias("revenue"),
        F.sum(when(is_identified(), revenue)).alias("identified_revenue"),
        F.sum(when(~is_identified(), revenue)).alias("anonymous_revenue"),
        count_if(~is_customer).alias("total_orders"),
        F.sum(when(is_customer, col("units"))).alias("units_sold"),
        count_if(is_identified()).alias("customers"),
        count_if(is_identified() & (col("orders") >= MIN_REPEAT_ORDERS)).alias(
            "repeaters"
        ),
        F.min("first_date").alias("sales_date_min"),
        F.max("last_date").alias("sales_date_max"),
    )


def core_kpis(fact: DataFrame) -> DataFrame:
    """Return the core KPIs as a single row."""
    return core_kpis_from_totals(headline_totals(fact))


def core_kpis_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the core KPIs from the output of :func:`headline_totals`."""
    customer_count = col("customers")
    revenue = col("revenue")
    return totals.select(
        round_money(revenue).alias("total_revenue_gbp"),
        "total_orders",
        "units_sold",
        customer_count.alias("unique_identified_customers"),
        average_money(revenue, col("total_orders")).alias("average_order_value_gbp"),
        average_money(col("identified_revenue"), customer_count).alias(
            "revenue_per_identified_customer_gbp"
        ),
        rounded_ratio(col("repeaters"), customer_count).alias("repeat_customer_rate"),
        rounded_ratio(col("anonymous_revenue"), revenue).alias(
            "anonymous_revenue_share"
        ),
        "sales_date_min",
        "sales_date_max",
    )


def monthly_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Return monthly revenue, orders and units, with the change from the previous reported month."""
    monthly_df = (
        with_date(fact, dates)
        .groupBy(month_start("date").alias("month_start"))
        .agg(*_sales_aggregates())
        .withColumn("previous", lag("revenue").over(Window.orderBy("month_start")))
    )
    revenue = col("revenue")
    previous_revenue = col("previous")
    partial_month = dates.agg(incomplete_month(F.max("date"))).scalar()
    return monthly_df.select(
        "month_start",
        round_money(revenue).alias("revenue"),
        "orders",
        "units",
        round_money(previous_revenue).alias("previous_month_revenue"),
        round_money(revenue - previous_revenue).alias("mom_change"),
        rounded_growth(revenue, previous_revenue).alias("mom_growth_pct"),
        (~col("month_start").eqNullSafe(partial_month)).alias("complete_month"),
    ).orderBy("month_start")


def peak_month(monthly: DataFrame) -> DataFrame:
    """Return the highest-revenue complete month of :func:`monthly_revenue`, earliest on a tie."""
    complete_df = monthly.filter("complete_month").select(
        "month_start", "revenue", "orders"
    )
    return complete_df.orderBy(desc("revenue"), "month_start").limit(1)


def country_performance(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Return revenue, orders, units and revenue share by country."""
    countries_df = (
        with_country(fact, locations)
        .groupBy("country")
        .agg(*_sales_aggregates())
        .withColumn("total", F.sum("revenue").over(Window.partitionBy()))
    )
    return countries_df.select(
        "country",
        round_money("revenue").alias("revenue"),
        "orders",
        "units",
        rounded_ratio(col("revenue"), col("total")).alias("revenue_share"),
    ).orderBy(desc("revenue"), "country")


def country_share(countries: DataFrame, country: str) -> DataFrame:
    """Return one country's revenue and share from :func:`country_performance`, if present."""
    country_df = countries.filter(col("country") == country)
    return country_df.select("country", "revenue", "revenue_share")


def top_country(countries: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Return the top country of :func:`country_performance` with the ``home`` market's metrics."""
    metrics = ("revenue", "revenue_share")
    is_home = col("country") == home
    global_window = Window.partitionBy()
    home_metrics = [
        F.max(when(is_home, col(name))).over(global_window).alias(f"home_{name}")
        for name in metrics
    ]
    metrics_df = countries.select("country", *metrics, *home_metrics)
    return metrics_df.orderBy(desc("revenue"), "country").limit(1)


def _rank_members_by_revenue(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    label_cols: Sequence[str],
    ranks: int,
    subtotals: DataFrame | None = None,
) -> DataFrame:
    """Return the top dimension members by revenue, merging keys that have the same labels.

    Sums benefit from map-side aggregation, but distinct invoice counts do not. Members are
    therefore ranked first, and invoices are counted only for the top members.
    """
    members_df = dimension.select(key, *label_cols)
    subtotals = subtotals_by(fact, key) if subtotals is None else subtotals
    totals_df = (
        subtotals.join(members_df, key)
        .groupBy(*label_cols)
        .agg(*_subtotal_aggregates(), F.min(key).alias("member"))
    )
    top_members_df = materialize(
        filter_top_ranks(totals_df, "revenue", ranks, "revenue_rank").join(
            members_df, list(label_cols)
        )
    )
    order_counts_df = (
        lookup_join(
            fact.select(key, "invoice_no"),
            top_members_df.select(key, "member"),
            key,
            "inner",
        )
        .groupBy(col("member").alias(key))
        .agg(count_distinct("invoice_no").alias("orders"))
    )
    return (
        top_members_df.join(order_counts_df, key)
        .withColumns({"revenue": round_money("revenue"), "units": col("quantity")})
        .orderBy("revenue_rank", *label_cols)
    )


def product_performance(
    fact: DataFrame,
    products: DataFrame,
    ranks: int = 25,
    by_product: DataFrame | None = None,
) -> DataFrame:
    """Return the top products by revenue. Ties share a rank, so the row count can exceed ``ranks``.

    To save a scan, pass precomputed :func:`subtotals_by` output per product key as ``by_product``.
    """
    ranked_df = _rank_members_by_revenue(
        fact, products, "product_key", PRODUCT_LABELS, ranks, by_product
    )
    return ranked_df.select(
        *PRODUCT_LABELS, "revenue", "units", "orders", "revenue_rank"
    )


def customer_performance(
    fact: DataFrame, customers: DataFrame, ranks: int = 25
) -> DataFrame:
    """The largest identified customers. Equal revenues share a rank."""
    identified_df = fact.filter(is_identified())
    ranked_df = _rank_members_by_revenue(
        identified_df, customers, "customer_key", ["customer_id"], ranks
    )
    return ranked_df.select("customer_id", "revenue", "orders", "units", "revenue_rank")


def _aggregate_revenue_by_level(fact: DataFrame, *levels: str) -> DataFrame:
    """Sum ``revenue`` per member of each dimension, plus a grand total, labelled by ``level``."""
    keys = {name: f"{name}_key" for name in levels}
    level_labels = [when(grouping(key) == 0, name) for name, key in keys.items()]
    return fact.groupingSets(
        [*([key] for key in keys.values()), []], *keys.values()
    ).agg(
        coalesce(*level_labels, lit("total")).alias("level"),
        F.sum("revenue").alias("revenue"),
    )


def revenue_concentration(
    fact: DataFrame, top: int = 10, by_product: DataFrame | None = None
) -> DataFrame:
    """Return the revenue and revenue share of the ``top`` customers and products.

    Anonymous sales count towards the total but are excluded from the customer ranking. If
    ``by_product`` (:func:`subtotals_by` output per product key) is given, ``fact`` does not need
    that key.
    """
    if by_product is None:
        revenue_df = _aggregate_revenue_by_level(fact, "customer", "product")
    else:
        products_df = by_product.select(lit("product").alias("level"), "revenue")
        revenue_df = union_by_name(
            _aggregate_revenue_by_level(fact, "customer"), products_df
        )
    revenue_df = revenue_df.filter((col("level") != "customer") | is_identified())
    row_num = row_number().over(Window.partitionBy("level").orderBy(desc("revenue")))
    top_df = revenue_df.withColumn("place", row_num).filter(col("place") <= top)

    def sum_revenue(level: str) -> Column:
        return F.sum(when(col("level") == level, col("revenue")))

    metrics = []
    for level in ("customer", "product"):
        share = rounded_ratio(sum_revenue(level), sum_revenue("total"))
        metrics.append(
            round_money(sum_revenue(level)).alias(f"top_{top}_{level}_revenue")
        )
        metrics.append(share.alias(f"top_{top}_{level}_share"))
    return top_df.agg(*metrics)


def repeat_customers(fact: DataFrame, min_orders: int = MIN_REPEAT_ORDERS) -> DataFrame:
    """Return the count and rate of identified customers with at least ``min_orders`` invoices."""
    order_counts_df = (
        fact.filter(is_identified())
        .groupBy("customer_key")
        .agg(count_distinct("invoice_no").alias("orders"))
    )
    return order_counts_df.agg(
        *_repeat_customer_metrics(count_if(col("orders") >= min_orders), count("*"))
    )


def repeat_customers_from_totals(totals: DataFrame) -> DataFrame:
    """Compute :func:`repeat_customers` from :func:`headline_totals`, at the default threshold."""
    return totals.select(*_repeat_customer_metrics(col("repeaters"), col("customers")))


def _repeat_customer_metrics(
    repeat_count: Column, customer_count: Column
) -> list[Column]:
    return [
        repeat_count.alias("repeat_customers"),
        customer_count.alias("identified_customers"),
        rounded_ratio(repeat_count, customer_count).alias("repeat_customer_rate"),
    ]


def yearly_orders(fact: DataFrame) -> DataFrame:
    """Return one row per invoice and year. An invoice spanning two years counts as two orders."""
    return _aggregate_orders(fact, year(invoice_date()).alias("year"))


def yearly_order_behavior(fact: DataFrame) -> DataFrame:
    """Return totals, mean and exact median order value, growth and date coverage for each year.

    The median is derived from cumulative counts of the distinct order values, which avoids
    shuffling all of a year's orders into a single task.
    """
    histogram_df = (
        yearly_orders(fact)
        .groupBy("year", col("revenue").alias("value"))
        .agg(*_rollup_aggregates())
    )
    cumulative_df = add_running_totals(
        histogram_df, ["value"], {"orders": col("orders")}, by=["year"]
    )
    doubled_running_count = 2 * col("orders_so_far")
    total_orders = col("orders_total")
    median_low = F.min(when(doubled_running_count >= total_orders, col("value")))
    median_high = F.min(when(doubled_running_count > total_orders, col("value")))
    year_window = Window.orderBy("year")
    lag_lead_cols = {
        "previous": lag("revenue").over(year_window),
        "next": lead("year").over(year_window),
    }
    yearly_df = (
        cumulative_df.groupBy("year")
        .agg(*_rollup_aggregates(), (median_low + median_high).alias("middle_two"))
        .withColumns(lag_lead_cols)
    )
    revenue = col("revenue")
    orders = col("orders")
    return yearly_df.select(
        "year",
        round_money(revenue).alias("revenue"),
        "orders",
        "units",
        average_money(revenue, orders).alias("average_order_value"),
        average_money(col("middle_two"), lit(2)).alias("median_order_value"),
        rounded_ratio(col("units"), orders, places=2).alias("average_units_per_order"),
        rounded_growth(revenue, col("previous")).alias("yoy_revenue_growth"),
        _format_year_coverage(isnull("previous"), isnull("next")).alias("coverage"),
    ).orderBy("year")


def _format_year_coverage(is_first_year: Column, is_last_year: Column) -> Column:
    start = date_format("first_date", "MMMM d")
    end = date_format("last_date", "MMMM d")
    return (
        when(
            is_first_year & (start != "January 1"),
            concat_text("PARTIAL: starts ", start),
        )
        .when(is_last_year & (end != "December 31"), concat_text("PARTIAL: ends ", end))
        .otherwise("COMPLETE")
    )
