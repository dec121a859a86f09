"""Analytics for identified customers: RFM scores, cohorts, monthly churn and reorder intervals.

Per-customer windows run on daily or monthly aggregates rather than on sales lines, so partition
size is bounded by the date range, even for the largest customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    first,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    percentile,
    sequence,
    struct,
    when,
)

from tillbook.functions.dates import (
    invoice_date,
    invoice_month,
    calendar_months_between,
)
from tillbook.functions.numbers import EXACT_MONEY_TYPE, money_sum, safe_divide
from tillbook.operators.star import is_identified
from tillbook.toolkit.joins import lookup_join
from tillbook.toolkit.ordering import add_running_totals
from tillbook.toolkit.reshape import explode_rows, build_date_spine, union_by_name
from tillbook.toolkit.scratch import materialize

RFM_BUCKETS = 5


def customer_summary(fact: DataFrame) -> DataFrame:
    """Return each customer's days since last order, order count and revenue."""
    last_date = fact.agg(F.max(invoice_date())).scalar()
    customers = (
        fact.filter(is_identified())
        .groupBy("customer_key")
        .agg(
            F.max(invoice_date()).alias("last_order"),
            count_distinct("invoice_no").alias("orders"),
            money_sum("revenue").alias("revenue"),
        )
    )
    recency = datediff(last_date, "last_order").alias("recency_days")
    return customers.select("customer_key", recency, "orders", "revenue")


def customer_rfm(fact: DataFrame) -> DataFrame:
    """Score recency, frequency and revenue from 1 to 5 by the exact share of customers ranked lower."""
    customers = materialize(customer_summary(fact))
    rfm_metrics = {
        "recency_score": (-col("recency_days")).cast(EXACT_MONEY_TYPE),
        "frequency_score": col("orders").cast(EXACT_MONEY_TYPE),
        "monetary_score": col("revenue"),
    }
    histogram = (
        customers.select(explode_rows(("score", "merit"), rfm_metrics.items()))
        .groupBy("score", "merit")
        .agg(count("*").alias("customers"))
    )
    cumulative = add_running_totals(
        histogram, ["merit"], {"customers": col("customers")}, by=["score"]
    )
    quintile = expr(
        f"1 + {RFM_BUCKETS} * (customers_so_far - customers) div customers_total"
    )
    quintiles = materialize(
        cumulative.select("score", "merit", quintile.cast("int").alias("grade"))
    )

    scored_df = customers
    for score_name, metric in rfm_metrics.items():
        score_lookup = quintiles.filter(col("score") == score_name).select(
            "merit", col("grade").alias(score_name)
        )
        join_keys = customers.select(metric.alias("merit"))
        scored_df = lookup_join(
            scored_df.withColumn("merit", metric),
            score_lookup,
            "merit",
            keys_from=join_keys,
        )
    return scored_df.select(*customers.columns, *rfm_metrics)


def _aggregate_customer_months(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(is_identified())
        .groupBy("customer_key", invoice_month().alias("month_start"))
        .agg(F.sum("revenue").alias("revenue"))
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly retention by first-purchase cohort, including months with no activity."""
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_key"))
    cohort_activity = (
        _aggregate_customer_months(fact)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month_start")
        .agg(count("*").alias("active"), F.sum("revenue").alias("revenue"))
    )
    # Fill gaps by exploding each active month to cover the inactive months that follow it.
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_start")
    last_month = fact.agg(F.max(invoice_month())).scalar()
    gap_end = coalesce(add_months("next_month", -1), last_month)
    cohort_grid = cohort_activity.withColumns(
        {
            "cohort_size": first("active").over(cohort_window),
            "next_month": lead("month_start").over(cohort_window),
        }
    ).withColumn("quiet_months", calendar_months_between(col("month_start"), gap_end))
    cohort_grid = cohort_grid.withColumn(
        "step", explode(sequence(lit(0), "quiet_months"))
    )
    is_active_month = col("step") == 0
    active_customers = when(is_active_month, col("active")).otherwise(0)
    cohort_age = calendar_months_between(col("cohort_month"), col("month_start")) + col(
        "step"
    )
    return cohort_grid.select(
        "cohort_month",
        cohort_age.alias("months_since"),
        "cohort_size",
        active_customers.alias("active_customers"),
        safe_divide(active_customers, col("cohort_size")).alias("retention_rate"),
        when(is_active_month, col("revenue"))
        .otherwise(0)
        .cast(EXACT_MONEY_TYPE)
        .alias("revenue"),
    )


def monthly_customer_flow(fact: DataFrame) -> DataFrame:
    """Count active, new, retained, reactivated and lapsed customers in each month."""
    customer_window = Window.partitionBy("customer_key").orderBy("month_start")
    prev_active_month = lag("month_start").over(customer_window)
    customer_months = _aggregate_customer_months(fact).select(
        "customer_key",
        "month_start",
        calendar_months_between(prev_active_month, col("month_start")).alias("away"),
    )
    monthly_counts = (
        union_by_name(
            customer_months,
            build_date_spine(fact, invoice_month(), "month_start", "1 month"),
        )
        .groupBy("month_start")
        .agg(
            count("customer_key").alias("active_customers"),
            (count("customer_key") - count("away")).alias("new_customers"),
            count_if(col("away") == 1).alias("retained_customers"),
            count_if(col("away") > 1).alias("reactivated_customers"),
        )
    )
    prev_active_count = lag("active_customers", default=0).over(
        Window.orderBy("month_start")
    )
    return monthly_counts.withColumn(
        "lapsed_customers", prev_active_count - col("retained_customers")
    )


def reorder_intervals(fact: DataFrame) -> DataFrame:
    """Return the first, mean, median and maximum days between orders for each repeat customer."""
    customer_window = Window.partitionBy("customer_key").orderBy("day")
    daily_orders = (
        fact.filter(is_identified())
        .groupBy("customer_key", "invoice_no")
        .agg(F.min(invoice_date()).alias("day"))
        .groupBy("customer_key", "day")
        .count()
        .withColumn("wait", datediff("day", lag("day").over(customer_window)))
    )
    # A day's first order gets the gap since the previous order date; the rest get a gap of zero.
    weighted_gaps = explode_rows(
        ("step", "gap", "times"), [(1, col("wait"), 1), (2, 0, col("count") - 1)]
    )
    gaps = daily_orders.select("customer_key", "day", weighted_gaps).filter(
        isnotnull("gap") & (col("times") > 0)
    )
    return gaps.groupBy("customer_key").agg(
        (F.sum("times") + 1).alias("orders"),
        min_by("gap", struct("day", "step")).alias("days_to_second_order"),
        safe_divide(F.sum("gap"), F.sum("times")).alias("mean_gap_days"),
        percentile("gap", 0.5, col("times")).alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"),
    )
