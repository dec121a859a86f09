"""Profiling stage: compute data quality metrics for the raw lines and write the results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, map_from_entries, sort_array, struct

from tillbook.operators import cleaning, profiling
from tillbook.schema import HEADER_TO_COLUMN
from tillbook.sources.csv_tables import TIMESTAMP_FORMAT_SECONDS, write_csv
from tillbook.sources.lines import spread, standardize_columns
from tillbook.toolkit.folders import Folder, new_version
from tillbook.toolkit.parallel import memoize, run_concurrently
from tillbook.toolkit.scratch import checkpoint
from tillbook.toolkit.sieve import DuplicateSplit

PROFILE_PATH = "profile/profile.json"


def lazy_sheet_stats(lines: DataFrame, *extra_aggs: Column) -> Callable[[], DataFrame]:
    """Return a memoized function that computes per-sheet statistics once for all stages."""
    return memoize(
        lambda: checkpoint(profiling.compute_sheet_metrics(spread(lines), *extra_aggs))
    )


def profile_lines(raw_df: DataFrame, output: str) -> DataFrame:
    """Write the profile files and return the thirty counts by section and metric.

    ``profile.json`` contains the totals and the date range. Sheet names and column types grow
    with the number of sheets, so they are written alongside it as JSON Lines.
    """
    lines = standardize_columns(raw_df)
    with new_version(raw_df.sparkSession, output) as version:
        get_sheet_stats = lazy_sheet_stats(lines)
        return write_profile(
            lines,
            get_sheet_stats,
            lambda: cleaning.split_duplicate_candidates(lines),
            version,
        )


def write_profile(
    lines: DataFrame,
    get_sheet_stats: Callable[[], DataFrame],
    get_duplicate_split: Callable[[], DuplicateSplit],
    version: Folder,
) -> DataFrame:
    """Write the output of :func:`profile_lines` to an uncommitted version.

    The sheet statistics and duplicate split are passed as callables so other stages can share them.
    """
    spark, folder = version.spark, version / "profile"
    sheet_stats, distinct_metrics = run_concurrently(
        spark,
        get_sheet_stats,
        lambda: checkpoint(
            profiling.compute_distinct_metrics(lines, get_duplicate_split())
        ),
    )
    sheet_summary = profiling.sheet_summary_from_metrics(sheet_stats)
    metrics, *_ = run_concurrently(
        spark,
        lambda: _write_totals(
            checkpoint(
                profiling.combine_profile_metrics(sheet_stats, distinct_metrics)
            ),
            version,
        ),
        lambda: _collect_column_types(sheet_stats).write.json(
            (folder / "column_kinds").path
        ),
        lambda: write_csv(
            sheet_summary, folder / "by_sheet", timestamps=TIMESTAMP_FORMAT_SECONDS
        ),
    )
    return metrics


def _collect_column_types(sheet_stats: DataFrame) -> DataFrame:
    type_map = map_from_entries(sort_array(collect_list(struct("column_name", "kind"))))
    column_types = profiling.column_types_from_metrics(sheet_stats)
    return column_types.groupBy("source_sheet").agg(type_map.alias("column_kinds"))


def _write_totals(totals: DataFrame, version: Folder) -> DataFrame:
    metrics = profiling.unpivot_profile_metrics(totals)
    metric_rows, date_range, _ = run_concurrently(
        version.spark,
        metrics.collect,
        totals.select("date_min", "date_max").first,
        lambda: write_csv(
            profiling.missing_cells_from_metrics(totals),
            version / "profile" / "missing",
        ),
    )
    profile = {
        "source": {"columns": list(HEADER_TO_COLUMN), "sheets": "profile/column_kinds"},
        "coverage": date_range.asDict(),
    }
    for section, metric, count in metric_rows:
        profile.setdefault(section, {})[metric] = count
    version.write_json(PROFILE_PATH, profile)
    return metrics
