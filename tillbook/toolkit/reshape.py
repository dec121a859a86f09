"""Helpers for combining DataFrames and unpivoting wide summaries into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    first,
    inline,
    lit,
    sequence,
    struct,
)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression by its key."""
    return [column.alias(name) for name, column in columns.items()]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames with at most one row each into exactly one row.

    No join is needed, and an empty DataFrame contributes nulls.
    """
    unioned_df = union_by_name(*summaries)
    return unioned_df.agg(
        *(first(name, ignorenulls=True).alias(name) for name in unioned_df.columns)
    )


def explode_rows(names: Sequence[str], rows: Iterable[Sequence[Any]]) -> Column:
    """Return a generator that expands each input row into ``rows`` of literals and expressions."""
    records = (
        [lit(value).alias(name) for name, value in zip(names, row)] for row in rows
    )
    return inline(array(*map(struct, records)))


def create_literal_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike ``createDataFrame``, it needs no Python workers."""
    typed_rows = [
        [lit(value).cast(dtype) for value, dtype in zip(row, schema.values())]
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(
        explode_rows(list(schema), typed_rows)
    )


def build_date_spine(
    df: DataFrame, date_col: Column, output_col: str, step: str = "1 day"
) -> DataFrame:
    """Return dates from the minimum to the maximum ``date_col`` by ``step``; empty if ``df`` is."""
    bounds = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    dates = sequence("first", "last", expr(f"interval {step}"))
    return bounds.select(explode(dates).alias(output_col))
