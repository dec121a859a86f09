"""Forecast daily revenue four weeks ahead by classical decomposition of company-wide totals.

    forecast = trend * weekday factor * month factor * country share

Most countries have too few orders to estimate their own seasonality, so the model is fitted on the
total and allocated top-down. Only the first aggregation scans the sales table; every later step is
bounded by the number of days and countries.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    month,
    percentile,
    sequence,
    weekday,
    when,
)

from tillbook.functions.numbers import EXACT_MONEY_TYPE, safe_divide, sum_or_zero
from tillbook.operators.trends import aggregate_daily_country_revenue
from tillbook.sources.csv_tables import write_csv
from tillbook.toolkit.folders import new_version
from tillbook.toolkit.parallel import run_concurrently
from tillbook.toolkit.reshape import build_date_spine, create_literal_df, union_by_name
from tillbook.toolkit.scratch import materialize

HORIZON_DAYS = 28
# Exactly 52 weeks, so every weekday has equal weight.
YEAR_DAYS = 364
# Half-life of the exponential decay applied to sales when computing country shares.
SHARE_HALF_LIFE_DAYS = 182
# The trend may at most halve or double in a year.
GROWTH_LIMITS = (0.5, 2.0)
# Cap daily revenue at this quantile so one outlier order cannot distort the seasonality.
SPIKE_QUANTILE = 0.99
# Smooth each month factor towards 1 with a prior worth this many average days.
PRIOR_DAYS = 14


def _daily_totals(
    history_df: DataFrame, origin: datetime.date, horizon: int
) -> DataFrame:
    """Return total ``revenue`` for each past and future ``day``, with its ``age`` at ``origin``."""
    end_date = origin + datetime.timedelta(horizon)
    end_df = create_literal_df(history_df.sparkSession, {"day": "date"}, [[end_date]])
    return (
        union_by_name(
            history_df,
            build_date_spine(union_by_name(history_df, end_df), col("day"), "day"),
        )
        .groupBy("day")
        .agg(sum_or_zero("revenue").cast("double").alias("revenue"))
        .withColumn("age", datediff(lit(origin), "day"))
    )


def _yearly_mean(col_name: str, years_back: int) -> Column:
    is_in_year = floor(col("age") / YEAR_DAYS) == years_back
    return avg(when(is_in_year, col(col_name))).over(Window.partitionBy())


def _clipped_revenue() -> Column:
    """Clip historical revenue between zero and the spike quantile. Null for future days."""
    revenue = col("revenue")
    is_past = col("age") >= 0
    upper_bound = percentile(when(is_past & (revenue > 0), revenue), SPIKE_QUANTILE)
    capped = least(revenue, upper_bound.over(Window.partitionBy()))
    return when(is_past, greatest(capped, lit(0.0)))


def _yoy_growth() -> Column:
    """Return the clamped year-over-year growth factor, or 1 without two full years of history."""
    has_two_years = F.max("age").over(Window.partitionBy()) >= 2 * YEAR_DAYS - 1
    growth = when(
        has_two_years, safe_divide(_yearly_mean("sold", 0), _yearly_mean("sold", 1))
    )
    min_growth, max_growth = map(lit, GROWTH_LIMITS)
    return least(greatest(coalesce(growth, lit(1.0)), min_growth), max_growth)


def _nearest_full_year() -> Column:
    full_years = floor((F.max("age").over(Window.partitionBy()) + 1) / YEAR_DAYS)
    return greatest(least(floor(col("age") / YEAR_DAYS), full_years - 1), lit(0))


def _trend() -> Column:
    """Extrapolate the mean of the nearest full ``year`` to each day using ``growth``.

    Each year is detrended against its own level, so even old years inform the seasonal factors.
    """
    years_back = col("age") / YEAR_DAYS
    year = col("year")
    level = avg(when(floor(years_back) == year, col("sold"))).over(
        Window.partitionBy(year)
    )
    return level * F.pow("growth", year + 0.5 - years_back)


def _forecast_company_totals(totals_df: DataFrame) -> DataFrame:
    """Return the ``expected`` total and baseline for each future day in :func:`_daily_totals`."""
    detrended = col("relative")
    weekday_factor = col("weekday_factor")
    weekday_window = Window.partitionBy(weekday("day"))
    month_window = Window.partitionBy(month("day"))
    observed = F.sum(detrended).over(month_window)
    explained = F.sum(when(detrended.isNotNull(), weekday_factor)).over(month_window)
    month_factor = coalesce(
        (observed + PRIOR_DAYS) / (explained + PRIOR_DAYS), lit(1.0)
    )
    return (
        totals_df.withColumn("sold", _clipped_revenue())
        .withColumns({"growth": _yoy_growth(), "year": _nearest_full_year()})
        .withColumns({"trend": _trend(), "constant": _yearly_mean("revenue", 0)})
        .withColumn("relative", safe_divide(col("sold"), col("trend")))
        .withColumn(
            "weekday_factor", coalesce(avg(detrended).over(weekday_window), lit(1.0))
        )
        .withColumn("expected", col("trend") * weekday_factor * month_factor)
        .filter(col("age") < 0)
        .select("day", "expected", "constant")
    )


def forecast(
    daily_df: DataFrame, origin: datetime.date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each country's daily revenue after ``origin``, using history up to that date.

    ``constant_forecast`` is the baseline: the mean daily company total over the last year.
    """
    history_df = daily_df.filter(col("day") <= origin)
    decayed_revenue = col("revenue") * F.pow(
        0.5, datediff(lit(origin), "day") / SHARE_HALF_LIFE_DAYS
    )
    weight = col("weight")
    forecast_dates = sequence(date_add(lit(origin), 1), date_add(lit(origin), horizon))
    country_days_df = (
        history_df.groupBy("country")
        .agg(greatest(F.sum(decayed_revenue), lit(0)).alias("weight"))
        .withColumn(
            "share", safe_divide(weight, F.sum(weight).over(Window.partitionBy()))
        )
        .withColumn("day", explode(forecast_dates))
    )
    company_forecast_df = _forecast_company_totals(
        _daily_totals(history_df, origin, horizon)
    )
    return country_days_df.join(broadcast(company_forecast_df), "day").select(
        "country",
        col("day").alias("sale_date"),
        coalesce(col("expected") * col("share"), lit(0.0)).alias("forecast_revenue"),
        col("constant").alias("constant_forecast"),
    )


def backtest(
    daily_df: DataFrame, origin: datetime.date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Join the forecast made at ``origin`` to the ``actual_revenue`` for the same days."""
    actuals_df = daily_df.withColumnRenamed("day", "sale_date")
    joined_df = forecast(daily_df, origin, horizon).join(
        actuals_df, ["country", "sale_date"], "left"
    )
    actual = coalesce("revenue", lit(0)).cast(EXACT_MONEY_TYPE).alias("actual_revenue")
    return joined_df.select(
        "country", "sale_date", actual, "forecast_revenue", "constant_forecast"
    )


def absolute_errors(backtest_df: DataFrame) -> DataFrame:
    """Sum the absolute errors of the daily company totals, for the model and the baseline."""
    actual = F.sum("actual_revenue")
    daily_errors_df = backtest_df.groupBy("sale_date").agg(
        F.abs(F.sum("forecast_revenue") - actual).alias("model"),
        F.abs(F.max("constant_forecast") - actual).alias("constant"),
    )
    return daily_errors_df.agg(
        F.sum("model").alias("model_error"), F.sum("constant").alias("constant_error")
    )


def forecast_revenue(
    fact_df: DataFrame, locations_df: DataFrame, output: str
) -> DataFrame:
    """Write a four-week forecast and a backtest of the last four weeks; return the backtest."""
    spark = fact_df.sparkSession
    daily_df = materialize(aggregate_daily_country_revenue(fact_df, locations_df))
    # The fallback date is arbitrary: with no sales there are no countries to forecast.
    last_date = daily_df.agg(F.max("day")).first()[0] or datetime.date(2000, 1, 1)
    backtest_origin = last_date - datetime.timedelta(HORIZON_DAYS)
    with new_version(spark, output) as version:
        folder = version / "forecast"
        forecast_df = forecast(daily_df, last_date)
        backtest_df, _ = run_concurrently(
            spark,
            lambda: write_csv(backtest(daily_df, backtest_origin), folder / "backtest"),
            lambda: write_csv(forecast_df.drop("constant_forecast"), folder / "ahead"),
        )
        folder.write_json("errors.json", absolute_errors(backtest_df).first().asDict())
    return backtest_df.drop("constant_forecast")
