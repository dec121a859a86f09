"""Ingest CSV sheets and workbooks into one raw table, quarantining invalid input.

A run that publishes nothing leaves the previous raw table as the current version and writes its
results to the ``refused`` subfolder of the output instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.errors import MissingInputError
from tillbook.operators import sheets, worksheets
from tillbook.schema import FAIL, LINEAGE_COLUMNS, PASS
from tillbook.sources.deliveries import DELIVERY_COLUMNS, WORKBOOK_COLUMNS, SheetFiles
from tillbook.sources.lines import INGESTED_TYPES, require_columns
from tillbook.toolkit.folders import Folder, new_version
from tillbook.toolkit.parallel import run_concurrently
from tillbook.toolkit.reshape import union_by_name
from tillbook.toolkit.scratch import materialize

REJECTED_RUNS_DIR = "refused"
VALIDATION_RESULTS_DIR = "verdicts"
_REJECTION_DETAIL_COLUMNS = ("declared_sha256", "sha256", "wrong_sheets")


@dataclass(frozen=True)
class IngestResult:
    """Loaded lines, malformed lines from accepted files, and per-file validation results."""

    loaded: DataFrame
    quarantined: DataFrame
    verdicts: DataFrame

    @property
    def refused(self) -> DataFrame:
        return self.verdicts.filter(col("verdict") != sheets.ACCEPTED)


def ingest_sheets(sheet_files: SheetFiles | DataFrame, output: str) -> IngestResult:
    """Validate and read CSV files, and publish the lines of any accepted files."""
    sheet_files = _validate_sheet_columns(sheet_files)
    if sheet_files.files.isEmpty():
        raise MissingInputError("no sheet was delivered")
    rows = sheets.read_sheets(*sheet_files)
    should_publish = not sheets.filter_accepted_files(sheet_files.files).isEmpty()
    with new_version(
        rows.sparkSession, _resolve_output_path(output, should_publish)
    ) as version:
        written_rows = _write_partitioned_by_outcome(rows, version)
        return _finalize_ingest(
            written_rows,
            sheets.file_validation_results(written_rows),
            tuple(INGESTED_TYPES),
            version,
        )


def ingest_workbooks(files: DataFrame, output: str) -> IngestResult:
    """Validate and read workbooks, and publish the lines of any accepted workbooks."""
    require_columns(files.columns, WORKBOOK_COLUMNS)
    if files.isEmpty():
        raise MissingInputError("no workbook was delivered")
    file_results, lines = worksheets.parse_workbooks(files)
    should_publish = not file_results.filter(
        col("verdict") == sheets.ACCEPTED
    ).isEmpty()
    with new_version(
        files.sparkSession, _resolve_output_path(output, should_publish)
    ) as version:
        return _finalize_ingest(
            _write_partitioned_by_outcome(_mark_as_loaded(lines), version),
            file_results,
            lines.columns,
            version,
        )


def load_delivery(
    sheet_files: SheetFiles | DataFrame, workbooks: DataFrame, output: str
) -> IngestResult:
    """Load CSV files and workbooks atomically, so that a build never runs on partial input.

    Adds a ``load_status`` column to the validation results. If any file is rejected, the status is
    FAIL and no lines are published. Worksheets are numbered after the CSV sheets in the raw table.
    """
    spark, sheet_files = workbooks.sparkSession, _validate_sheet_columns(sheet_files)
    require_columns(workbooks.columns, WORKBOOK_COLUMNS)
    (max_sheet_no,) = sheet_files.files.agg(F.max("sheet_no")).first()
    if max_sheet_no is None and workbooks.isEmpty():
        raise MissingInputError("no file was delivered")
    rows, parsed_workbooks = run_concurrently(
        spark,
        lambda: materialize(sheets.read_sheets(*sheet_files)),
        lambda: worksheets.parse_workbooks(workbooks, sheets_before=max_sheet_no or 0),
    )
    file_results = materialize(
        union_by_name(sheets.file_validation_results(rows), parsed_workbooks.verdicts)
    )
    should_publish = file_results.filter(col("verdict") != sheets.ACCEPTED).isEmpty()
    file_results = file_results.withColumn(
        "load_status", lit(PASS if should_publish else FAIL)
    )
    rows = union_by_name(
        rows, _mark_as_loaded(parsed_workbooks.lines.select(*INGESTED_TYPES))
    ).filter(lit(should_publish))
    with new_version(spark, _resolve_output_path(output, should_publish)) as version:
        return _finalize_ingest(
            _write_partitioned_by_outcome(rows, version),
            file_results,
            tuple(INGESTED_TYPES),
            version,
        )


def drop_rejection_details(file_results: DataFrame) -> DataFrame:
    return file_results.drop(*_REJECTION_DETAIL_COLUMNS)


def _validate_sheet_columns(sheet_files: SheetFiles | DataFrame) -> SheetFiles:
    sheet_files = (
        sheet_files if isinstance(sheet_files, SheetFiles) else SheetFiles(sheet_files)
    )
    require_columns(sheet_files.files.drop("sha256").columns, DELIVERY_COLUMNS)
    return sheet_files


def _resolve_output_path(output: str, should_publish: bool) -> str:
    return output if should_publish else f"{output.rstrip('/')}/{REJECTED_RUNS_DIR}"


def _mark_as_loaded(lines: DataFrame) -> DataFrame:
    null_string = lit(None).cast("string")
    return lines.withColumns({"line_text": null_string, "outcome": lit(sheets.LOADED)})


def _write_partitioned_by_outcome(rows: DataFrame, version: Folder) -> DataFrame:
    """Write the rows in a single pass as Parquet partitioned by ``outcome``, and read them back."""
    folder = version / "ingest"
    rows.write.partitionBy("outcome").parquet(folder.path)
    (folder / f"outcome={sheets.LOADED}").make()
    return version.spark.read.schema(rows.schema).parquet(folder.path)


def _finalize_ingest(
    written_rows: DataFrame,
    file_results: DataFrame,
    columns: Sequence[str],
    version: Folder,
) -> IngestResult:
    path = (version / VALIDATION_RESULTS_DIR).path
    outcome = col("outcome")
    file_results.write.json(path, ignoreNullFields=False)
    return IngestResult(
        loaded=written_rows.filter(outcome == sheets.LOADED).select(*columns),
        quarantined=written_rows.filter(outcome == sheets.QUARANTINED).select(
            *LINEAGE_COLUMNS, "line_text"
        ),
        verdicts=version.spark.read.schema(file_results.schema).json(path),
    )
