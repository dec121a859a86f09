"""Read raw invoice lines, validate their schema and standardize column names for the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, shiftright, when

from tillbook.errors import MissingInputError, SchemaMismatchError
from tillbook.schema import (
    BUSINESS_COLUMNS,
    LINEAGE_COLUMNS,
    LINEAGE_TYPES,
    RAW_TO_STANDARD_COLUMN,
    HEADER_TO_COLUMN,
    ddl,
)
from tillbook.toolkit.folders import Folder
from tillbook.toolkit.sizing import repartition_if_low_parallelism

RAW_DDL = ddl(LINEAGE_TYPES | dict.fromkeys(RAW_TO_STANDARD_COLUMN, "string"))
INGESTED_TYPES = LINEAGE_TYPES | dict.fromkeys(
    ("source_line_id", *BUSINESS_COLUMNS), "string"
)
INGESTED_LINES_PATH = "ingest/outcome=loaded"

COLUMN_NAME_VARIANTS = (
    tuple(RAW_TO_STANDARD_COLUMN),
    BUSINESS_COLUMNS,
    tuple(HEADER_TO_COLUMN),
)


def require_columns(actual: Sequence[str], required: Sequence[str]) -> None:
    """Raise on missing or extra columns, ignoring order. Duplicate columns count as extra."""
    missing = [name for name in required if name not in actual]
    extra = [
        name
        for i, name in enumerate(actual)
        if name not in required or name in actual[:i]
    ]
    if missing or extra:
        raise SchemaMismatchError(missing, extra)


def standardize_columns(raw_df: DataFrame) -> DataFrame:
    """Validate the columns, then cast the eight business columns to string under standard names.

    The input may use raw table names, sheet header names or the standard names.
    """
    source_columns = max(
        COLUMN_NAME_VARIANTS, key=lambda names: len(set(names) & set(raw_df.columns))
    )
    require_columns(raw_df.columns, [*LINEAGE_COLUMNS, *source_columns])
    dtypes = dict(raw_df.dtypes)
    string_columns = [_cast_to_string(name, dtypes[name]) for name in source_columns]
    return raw_df.select(*LINEAGE_COLUMNS, *string_columns).toDF(
        *LINEAGE_COLUMNS, *BUSINESS_COLUMNS
    )


def _cast_to_string(col_name: str, dtype: str) -> Column | str:
    """Cast a column to string, without rendering IDs stored as floats like ``1.2345678E7``."""
    if dtype == "string":
        return col_name
    value = col(col_name)
    if dtype not in ("float", "double"):
        return value.cast("string")
    int_value = value.try_cast("bigint")
    return when(value == int_value, int_value.cast("string")).when(
        ~isnan(value), value.cast("string")
    )


def spread(lines_df: DataFrame) -> DataFrame:
    """Repartition a small input to use all cores. Adjacent lines are similar and stay together."""
    return repartition_if_low_parallelism(
        lines_df, "source_sheet", shiftright("source_row_number", 8)
    )


def read_ingested(version: Folder) -> DataFrame:
    """Read the raw table that an ingest job wrote to ``version``."""
    folder = version / INGESTED_LINES_PATH
    if not folder.exists():
        raise MissingInputError(f"{version.path} holds no ingested lines")
    return version.spark.read.schema(ddl(INGESTED_TYPES)).parquet(folder.path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and standardize raw lines from a Parquet table or an ingest job's output folder."""
    version = Folder(spark, path).latest_version()
    raw_df = (
        read_ingested(version).drop("source_line_id")
        if version
        else spark.read.parquet(path)
    )
    return standardize_columns(raw_df)
