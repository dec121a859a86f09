"""Row numbering and running totals that avoid sorting a whole table or group in a single task.

Rows are range-partitioned by the sort order into ranges of similar size. Each range is processed
independently, and per-range summary rows carry over the state from preceding ranges. A skewed group
with a third of all rows simply spans a third of the ranges. Only a range's first and last groups can
cross its boundaries, so the carry-over is at most two rows per range and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tillbook.toolkit.scratch import checkpoint, materialize

SortOrder = Sequence[Column | str]


def _assign_range_ids(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Add a ``_range`` partition ID. Spark samples the bounds, so checkpoint to keep them stable."""
    ranged_df = df.repartitionByRange(*by, *order)
    return checkpoint(ranged_df.withColumn("_range", spark_partition_id()))


def _repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    """Give each range its own partition; a window's hash partitioning would put several in one."""
    return ranged_df.repartitionById(max(ranged_df.rdd.getNumPartitions(), 2), "_range")


def _build_range_windows(
    by: Sequence[str], order: SortOrder
) -> tuple[WindowSpec, WindowSpec]:
    """Return two windows: over a group's rows within a range, and over its per-range summaries."""
    row_window = Window.partitionBy(*by, "_range").orderBy(*order)
    return row_window, Window.partitionBy(*by).orderBy("_range")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def add_running_totals(
    df: DataFrame,
    order: SortOrder,
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and group total ``<name>_total`` per amount.

    ``order`` must be unique within a group; grouping keys and amounts must not be null.
    """
    ranged_df, (row_window, summary_window) = _assign_range_ids(
        df, by, order
    ), _build_range_windows(by, order)
    sum_exprs, carry_exprs, total_exprs = [], [], []
    for name, amount in amounts.items():
        offset_col = f"_{name}_before"
        total_col = f"_{name}_overall"
        sum_exprs.append(F.sum(amount).alias(name))
        carry_exprs.append(
            F.sum(name).over(_preceding_window(summary_window)).alias(offset_col)
        )
        carry_exprs.append(
            F.sum(name).over(_unbounded_window(summary_window)).alias(total_col)
        )
        running_total = coalesce(offset_col, lit(0)) + F.sum(amount).over(
            cumulative_window(row_window)
        )
        group_total = coalesce(
            total_col, F.sum(amount).over(_unbounded_window(row_window))
        )
        total_exprs += [
            running_total.alias(f"{name}_so_far"),
            group_total.alias(f"{name}_total"),
        ]
    carry_df = (
        ranged_df.groupBy(*by, "_range")
        .agg(*sum_exprs)
        .select(
            *by,
            "_range",
            *carry_exprs,
            count("*").over(_unbounded_window(summary_window)).alias("_ranges"),
        )
        .filter(col("_ranges") > 1)
    )
    joined_df = _repartition_by_range_id(ranged_df).join(
        broadcast(carry_df), [*by, "_range"], "left"
    )
    return joined_df.select(*df.columns, *total_exprs)


def dense_keys(
    df: DataFrame, natural_key: str, surrogate_key: str, offset: Column | int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys from ``offset`` + 1, ordered by the unique natural key."""
    numbered_df = add_running_totals(df, [natural_key], {"members": lit(1)})
    return numbered_df.select(
        (col("members_so_far") + offset).alias(surrogate_key), *df.columns
    )


def forward_fill(
    df: DataFrame, by: Sequence[str], order: SortOrder, column: str
) -> DataFrame:
    """Fill nulls in ``column`` with the group's last non-null value, with no lookback limit."""
    ranged_df, (row_window, summary_window) = _assign_range_ids(
        df, by, order
    ), _build_range_windows(by, order)
    sort_key = when(col(column).isNotNull(), struct(*order))
    last_non_null = last(column, ignorenulls=True)
    carry_df = (
        ranged_df.groupBy(*by, "_range")
        .agg(max_by(column, sort_key).alias(column))
        .select(
            *by,
            "_range",
            last_non_null.over(_preceding_window(summary_window)).alias("_carried"),
        )
        .filter(isnotnull("_carried"))
    )
    return (
        _repartition_by_range_id(ranged_df)
        .join(broadcast(carry_df), [*by, "_range"], "left")
        .withColumn(
            column,
            coalesce(last_non_null.over(cumulative_window(row_window)), "_carried"),
        )
        .select(*df.columns)
    )


def assign_run_ids(
    df: DataFrame, by: Sequence[str], order: SortOrder, column: str, run_id_col: str
) -> DataFrame:
    """Add a run ID that starts at 1 per group and increments when non-null ``column`` changes."""
    ranged_df, (row_window, summary_window) = _assign_range_ids(
        df, by, order
    ), _build_range_windows(by, order)
    change_counts = materialize(
        _repartition_by_range_id(ranged_df)
        .withColumn("_changes", col(column) != lag(column).over(row_window))
        .withColumn(
            "_changes", count_if("_changes").over(cumulative_window(row_window))
        )
    )
    range_summaries = change_counts.groupBy(*by, "_range").agg(
        min_by(column, "_changes").alias("_first"),
        max_by(column, "_changes").alias("_last"),
        F.max("_changes").alias("_inner_changes"),
    )
    is_run_start = ~col("_first").eqNullSafe(lag("_last").over(summary_window))
    first_run_id = F.sum("_runs").over(cumulative_window(summary_window)) - col(
        "_inner_changes"
    )
    carry_df = (
        range_summaries.withColumn(
            "_runs", is_run_start.cast("bigint") + col("_inner_changes")
        )
        .select(*by, "_range", first_run_id.alias("_first_run"))
        .filter(col("_first_run") > 1)
    )
    run_id = coalesce("_first_run", lit(1)) + col("_changes")
    joined_df = change_counts.join(broadcast(carry_df), [*by, "_range"], "left")
    return joined_df.select(*df.columns, run_id.alias(run_id_col))


def filter_top_ranks(
    df: DataFrame, measure: str, max_rank: int, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Keep rows with the top ``max_rank`` distinct values of ``measure`` per group, including ties.

    Spark applies the limit within each partition first, so only the local top rows are shuffled.
    """
    rank = dense_rank().over(Window.partitionBy(*by).orderBy(desc(measure)))
    top_df = df.withColumn(rank_col, rank).filter(col(rank_col) <= max_rank)
    return top_df.withColumn(rank_col, col(rank_col).cast("bigint"))
