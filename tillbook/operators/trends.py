"""Time series measures: daily rolling windows and monthly year-over-year comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    date_add,
    dayofmonth,
    greatest,
    lag,
    lead,
    least,
    lit,
    when,
)

from tillbook.functions.dates import invoice_date, month_start, incomplete_month
from tillbook.functions.numbers import (
    EXACT_MONEY_TYPE,
    money_sum_or_zero,
    safe_divide,
    sum_or_zero,
)
from tillbook.operators.dashboard import invoice_bounds
from tillbook.operators.star import with_country
from tillbook.toolkit.ordering import cumulative_window
from tillbook.toolkit.reshape import explode_rows, build_date_spine, union_by_name

ROLLING_COUNTS = ("total_orders", "identified_customers", "repeat_customers")


def rolling_daily_measures(fact: DataFrame, days: int = 30) -> DataFrame:
    """Compute revenue and exact distinct counts over the trailing ``days`` days for each date.

    Rather than exploding rows into every window that contains them, each invoice and customer
    emits +1 on the day it enters the window and -1 on the day it leaves. A cumulative sum over
    the date spine gives the counts, so the cost does not depend on ``days``.
    """
    sales = fact.withColumn("day", invoice_date())
    daily = (
        union_by_name(
            build_date_spine(fact, invoice_date(), "day").withColumn(
                "reported", lit(True)
            ),
            sales.select("day", "revenue"),
            _compute_order_deltas(sales, days),
            _compute_customer_deltas(sales, days),
        )
        .groupBy("day")
        .agg(
            bool_or("reported").alias("reported"),
            sum_or_zero("revenue").alias("revenue"),
            *(
                sum_or_zero(when(col("measure") == name, col("change"))).alias(name)
                for name in ROLLING_COUNTS
            ),
        )
        .filter("reported")
    )
    day_window = Window.orderBy("day")
    rolling_revenue = F.sum("revenue").over(
        day_window.rowsBetween(1 - days, Window.currentRow)
    )
    return daily.select(
        col("day").alias("period_end"),
        rolling_revenue.cast(EXACT_MONEY_TYPE).alias("total_revenue"),
        *(
            F.sum(name).over(cumulative_window(day_window)).alias(name)
            for name in ROLLING_COUNTS
        ),
    )


def _compute_count_deltas(
    active_days: DataFrame, expiry_dates: dict[str, Column]
) -> DataFrame:
    """Emit +1 on each active day and -1 on ``next_day`` or the expiry date, whichever is first."""
    day, deltas = col("day"), []
    for measure, expiry_date in expiry_dates.items():
        end_date = greatest(day, least("next_day", expiry_date))
        deltas += [(measure, day, 1), (measure, end_date, -1)]
    return active_days.select(explode_rows(("measure", "day", "change"), deltas))


def _compute_order_deltas(sales: DataFrame, days: int) -> DataFrame:
    invoice_window = Window.partitionBy("invoice_no").orderBy("day")
    invoice_days = sales.select("invoice_no", "day").distinct()
    return _compute_count_deltas(
        invoice_days.withColumn("next_day", lead("day").over(invoice_window)),
        {"total_orders": date_add("day", days)},
    )


def _compute_customer_deltas(sales: DataFrame, days: int) -> DataFrame:
    """Compute customer count deltas. A repeat customer has 2+ distinct invoices in the window."""
    identified_sales, bound_aggs = invoice_bounds(sales, "day")
    customer_window = Window.partitionBy("customer_key").orderBy("day")
    other_invoice_date = when(col("least") != col("greatest"), col("day")).when(
        col("least") != lag("least").over(customer_window),
        lag("day").over(customer_window),
    )
    customer_days = (
        identified_sales.groupBy("customer_key", "day")
        .agg(*bound_aggs)
        .withColumns(
            {"next_day": lead("day").over(customer_window), "other": other_invoice_date}
        )
        .withColumn("other", F.max("other").over(cumulative_window(customer_window)))
    )
    expiry_dates = {
        "identified_customers": date_add("day", days),
        "repeat_customers": coalesce(date_add("other", days), "day"),
    }
    return _compute_count_deltas(customer_days, expiry_dates)


def aggregate_daily_country_revenue(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate revenue by ``country`` and ``day``, omitting days without sales."""
    return (
        with_country(fact, locations)
        .groupBy("country", invoice_date().alias("day"))
        .agg(F.sum("revenue").alias("revenue"))
    )


def country_year_over_year(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Compare each country's monthly revenue with the same month of the prior year.

    An incomplete final month is compared with the same month-to-date period of the prior year.
    """
    last_date = col("last_date")
    month = month_start("day")
    revenue = col("revenue")
    is_complete = ~col("month_start").eqNullSafe(incomplete_month(last_date))
    is_comparable = col("complete_month") | (dayofmonth("day") <= dayofmonth(last_date))
    current_and_prior_rows = explode_rows(
        ("month_start", "current", "prior"),
        [(month, revenue, None), (add_months(month, 12), None, revenue)],
    )
    monthly = (
        aggregate_daily_country_revenue(fact, locations)
        .withColumn("last_date", fact.agg(F.max(invoice_date())).scalar())
        .select("country", "day", "last_date", current_and_prior_rows)
        .filter(col("month_start") <= last_date)
        .withColumn("complete_month", is_complete)
        .groupBy("country", "month_start", "complete_month")
        .agg(
            money_sum_or_zero("current").alias("revenue"),
            money_sum_or_zero(when(is_comparable, col("prior"))).alias(
                "prior_year_revenue"
            ),
        )
    )
    return monthly.select(
        "country",
        "month_start",
        "revenue",
        "prior_year_revenue",
        (safe_divide(revenue, col("prior_year_revenue")) - 1).alias("yoy_growth"),
        "complete_month",
    )
