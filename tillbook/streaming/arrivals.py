"""Streaming source for raw lines that arrive as Parquet files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error, when
from pyspark.sql.types import StringType, StructType

from tillbook.functions.text import concat_text
from tillbook.schema import BUSINESS_COLUMNS, LINEAGE_COLUMNS, LINEAGE_TYPES, ddl
from tillbook.sources.lines import (
    INGESTED_LINES_PATH,
    COLUMN_NAME_VARIANTS,
    standardize_columns,
)
from tillbook.toolkit.folders import Folder
from tillbook.toolkit.reshape import alias_columns

# Default for a column missing from a file. Null would be indistinguishable from an empty cell.
_MISSING_COLUMN_SENTINEL = "tillbook: no such column"


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream standardized lines from a landing folder, a single file or an ingest job's output.

    Each file may use any column naming variant that batch jobs accept. A schema mismatch in files
    present at startup raises ``SchemaMismatchError``; a later file with a missing column fails the
    stream before its micro-batch is committed.

    By default a micro-batch takes all pending files. Every batch has to look up previously seen
    rows, so a backlog is cheapest to process as a single batch.
    """
    source = Folder(spark, path)
    if ingest_version := source.latest_version():
        source = ingest_version / INGESTED_LINES_PATH
    elif source.is_file() or source.has_match("[^._]*"):
        standardize_columns(spark.read.parquet(source.path).drop("source_line_id"))
    if source.is_file():
        # The file source accepts only folders and globs, so use a glob that matches just this file.
        source = source.parent / f"{{{source.name}}}"

    schema = StructType.fromDDL(ddl(LINEAGE_TYPES))
    for name in sorted(
        {name.lower() for variant in COLUMN_NAME_VARIANTS for name in variant}
    ):
        schema.add(
            name,
            StringType(),
            metadata={"EXISTS_DEFAULT": f"'{_MISSING_COLUMN_SENTINEL}'"},
        )
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    business_cols = {
        name: _resolve_column(name, aliases)
        for name, aliases in zip(BUSINESS_COLUMNS, zip(*COLUMN_NAME_VARIANTS))
    }
    lineage_cols = {
        name: coalesce(name, _missing_column_error(name)) for name in LINEAGE_COLUMNS
    }
    return reader.parquet(source.path).select(
        alias_columns(lineage_cols | business_cols)
    )


def _resolve_column(name: str, aliases: tuple[str, ...]) -> Column:
    resolved = _missing_column_error(name)
    for column in map(col, sorted({alias.lower() for alias in aliases})):
        resolved = when(~column.eqNullSafe(_MISSING_COLUMN_SENTINEL), column).otherwise(
            resolved
        )
    return resolved


def _missing_column_error(name: str) -> Column:
    return raise_error(
        concat_text(col("_metadata.file_path"), f" lacks the column {name}")
    )
