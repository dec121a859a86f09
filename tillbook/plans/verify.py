"""Verify that a build's artifacts are consistent with each other and with the source data."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tillbook.errors import MissingInputError
from tillbook.operators import checks, profiling
from tillbook.plans import reports
from tillbook.plans.clean import CLEANING_SUMMARY_PATH
from tillbook.plans.export import EXPORT_MANIFEST_PATH, get_export_path
from tillbook.plans.profile import PROFILE_PATH
from tillbook.schema import FACT, FAIL, PASS, STAR_TABLES, WAREHOUSE_TABLES, Table
from tillbook.sources.csv_tables import read_csv
from tillbook.sources.lines import standardize_columns
from tillbook.sources.table_set import MANIFEST_PATH, TableSet
from tillbook.sources.warehouse import Warehouse
from tillbook.toolkit.folders import Folder, new_version
from tillbook.toolkit.parallel import map_concurrently, memoize
from tillbook.toolkit.reshape import create_literal_df
from tillbook.toolkit.sizing import short_scan_tasks

INTEGRITY_RESULT_TYPES = {
    "check_name": "string",
    "observed": "bigint",
    "status": "string",
}

# The observed value, and whether the check passed.
CheckResult = tuple[int, bool]
# Errors raised when a JSON document or table data file is missing or corrupt.
_READ_ERRORS = (
    MissingInputError,
    KeyError,
    ValueError,
    PySparkException,
    Py4JJavaError,
)


class _BuildVerifier:
    """Integrity checks for one build. Each raises if a required file is missing or corrupt."""

    def __init__(self, lines: DataFrame, version: Folder):
        self.lines, self.version = lines, version
        self._readable_rows = memoize(self._read_tables)

    def _document(self, path: str):
        document = self.version.read_json(path)
        if document is None:
            raise MissingInputError(path)
        return document

    def _warehouse(self) -> Warehouse:
        return Warehouse.of(
            TableSet(self.version, self._document(MANIFEST_PATH)["parts"])
        )

    def _read_tables(self) -> dict[Table, int]:
        """Return the row count of each table whose columns are all readable."""
        warehouse = self._warehouse()

        def try_count_rows(table: Table) -> int | None:
            try:
                count, _ = (
                    warehouse[table].agg(F.count("*"), F.max(xxhash64("*"))).first()
                )
            except _READ_ERRORS:
                return None
            return count

        counts = map_concurrently(self.version.spark, WAREHOUSE_TABLES, try_count_rows)
        return {table: count for table, count in counts.items() if count is not None}

    def source(self) -> CheckResult:
        expected_fingerprint = self._document(MANIFEST_PATH)["source"]
        actual_fingerprint = profiling.verify_fingerprint(self.lines, expected=None)
        return (
            actual_fingerprint["row_count"],
            actual_fingerprint == expected_fingerprint,
        )

    def raw_rows(self) -> CheckResult:
        summary = self._document(CLEANING_SUMMARY_PATH)
        total_rows = (
            summary["cleaned_staging_row_count"] + summary["duplicate_rows_removed"]
        )
        return (
            total_rows,
            total_rows == self._document(PROFILE_PATH)["source"]["original_row_count"],
        )

    def sales_rows(self) -> CheckResult:
        """Reconcile the fact row count, which may be readable even if a column is corrupt."""
        cleaned_count = self._document(CLEANING_SUMMARY_PATH)[
            "analytical_sales_row_count"
        ]
        manifest_count = self._document(MANIFEST_PATH)["row_counts"][FACT.name]
        actual_counts = self._readable_rows()
        fact_count = (
            actual_counts[FACT]
            if FACT in actual_counts
            else self._warehouse().fact.count()
        )
        return fact_count, fact_count == manifest_count == cleaned_count

    def validation(self) -> CheckResult:
        failed_count = self._document(reports.VALIDATION_SUMMARY_PATH)["checks_failed"]
        return failed_count, failed_count == 0

    def baseline(self) -> CheckResult:
        failed_count = sum(
            entry["checks_failed"]
            for entry in self._document(reports.BASELINE_SUMMARY_PATH)
        )
        return failed_count, failed_count == 0

    def analyses(self) -> CheckResult:
        manifest_entries = self._document(reports.ANALYSIS_MANIFEST_PATH)["reports"]
        return len(manifest_entries), manifest_entries.keys() == reports.ANALYSES.keys()

    def exports(self) -> CheckResult:
        """Recount the rows in the exported files, since the manifest cannot reveal missing files."""
        manifest_entries = self._document(EXPORT_MANIFEST_PATH)["tables"]
        expected_counts = self._document(MANIFEST_PATH)["row_counts"]
        export_dirs = {
            table: self.version / get_export_path(table) for table in STAR_TABLES
        }
        exported_tables = [
            table
            for table in STAR_TABLES
            if table.name in manifest_entries and export_dirs[table].exists()
        ]
        spark = self.version.spark
        actual_counts = map_concurrently(
            spark,
            exported_tables,
            lambda table: read_csv(export_dirs[table], table.ddl).count(),
        )
        return len(exported_tables), all(
            actual_counts.get(table) == expected_counts[table.name]
            for table in STAR_TABLES
        )

    def tables(self) -> CheckResult:
        """Check that every table is fully readable and matches its row count in the manifest."""
        expected_counts = self._document(MANIFEST_PATH)["row_counts"]
        actual_counts = self._readable_rows()
        valid_table_count = sum(
            count == expected_counts[table.name]
            for table, count in actual_counts.items()
        )
        return valid_table_count, valid_table_count == len(WAREHOUSE_TABLES)


INTEGRITY_CHECKS = {
    "source_workbook_hash_matches": _BuildVerifier.source,
    "raw_to_staging_rows_reconcile": _BuildVerifier.raw_rows,
    "staging_to_fact_rows_reconcile": _BuildVerifier.sales_rows,
    "all_database_checks_pass": _BuildVerifier.validation,
    "all_baseline_checks_pass": _BuildVerifier.baseline,
    "all_analysis_queries_executed": _BuildVerifier.analyses,
    "all_powerbi_tables_exported": _BuildVerifier.exports,
    "generated_database_exists": _BuildVerifier.tables,
}


def verify_build(raw_df: DataFrame, output: str) -> reports.Report:
    """Verify the current build in ``output`` against ``raw_df`` and write the integrity report.

    Nothing is rebuilt. A check whose files are missing or unreadable fails with a null observed
    value.
    """
    spark = raw_df.sparkSession
    root = Folder(raw_df.sparkSession, output)
    version = root.latest_version() or root
    verifier = _BuildVerifier(standardize_columns(raw_df), version)

    def run_check(name: str) -> tuple:
        try:
            observed, passed = INTEGRITY_CHECKS[name](verifier)
        except _READ_ERRORS:
            observed, passed = None, False
        return name, observed, PASS if passed else FAIL

    with short_scan_tasks(spark):
        results = map_concurrently(spark, INTEGRITY_CHECKS, run_check).values()
    results_df = create_literal_df(spark, INTEGRITY_RESULT_TYPES, results)
    summary = checks.summarize(results_df).first()
    with new_version(spark, (version / "integrity").path) as report_dir:
        details = [dict(zip(INTEGRITY_RESULT_TYPES, result)) for result in results]
        report_dir.write_json("report.json", {**summary.asDict(), "checks": details})
    return reports.Report(
        "integrity", results_df, summary.checks_executed, summary.failed_checks
    )
