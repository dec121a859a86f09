"""Readers for small, user-maintained config tables: expected metrics and saved filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import ddl
from tillbook.toolkit.reshape import create_literal_df

EXPECTED_METRIC_TYPES = {
    "figure_id": "bigint",
    "baseline": "string",
    "check_name": "string",
    "expected": "string",
    "tolerance": "decimal(18,6)",
}
SLICER_TYPES = {
    "slicer_id": "bigint",
    "date_from": "date",
    "date_to": "date",
    "countries": "array<string>",
}


def _read(spark: SparkSession, path: str, column_types: dict[str, str]) -> DataFrame:
    reader = spark.read.schema(ddl(column_types))
    if path.endswith(".json"):
        return reader.json(path, multiLine=True, mode="FAILFAST")
    return reader.parquet(path)


def read_expected_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read expected metrics from Parquet or a hand-written ``.json`` array of objects."""
    return _read(spark, path, EXPECTED_METRIC_TYPES)


def empty_expected_metrics(spark: SparkSession) -> DataFrame:
    """Return an empty expected metrics table, for an initial build with no baseline."""
    return create_literal_df(
        spark, EXPECTED_METRIC_TYPES, [[None] * len(EXPECTED_METRIC_TYPES)]
    ).dropna()


def read_slicers(spark: SparkSession, path: str) -> DataFrame:
    """Read saved dashboard filters from Parquet or a hand-written ``.json`` array of objects."""
    return _read(spark, path, SLICER_TYPES)


def unfiltered_slicer(spark: SparkSession) -> DataFrame:
    """Return a single slicer that applies no filters."""
    return create_literal_df(spark, SLICER_TYPES, [(0, None, None, None)])
