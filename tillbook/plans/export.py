"""Export the five star schema tables as CSV for a dashboard tool and verify the round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import MissingInputError, TillbookError
from tillbook.operators import reconciliation
from tillbook.schema import STAR_TABLES, Table
from tillbook.sources.csv_tables import read_csv, write_csv
from tillbook.sources.warehouse import Warehouse
from tillbook.toolkit.folders import Folder, get_current_version, new_version
from tillbook.toolkit.parallel import map_concurrently
from tillbook.toolkit.reshape import create_literal_df

EXPORT_MANIFEST_PATH = "export/manifest.json"
EXPORT_COMPLETE = "CSV_EXPORT_COMPLETE"
EXPORT_RESULT_TYPES = {
    "table_name": "string",
    "table_rows": "bigint",
    "exported_rows": "bigint",
    "differing_rows": "bigint",
    "status": "string",
}


def get_export_path(table: Table) -> str:
    return f"export/{table.name}"


def export_star_schema(warehouse: Warehouse, output: str | Folder) -> DataFrame:
    """Write one CSV folder per table, then the manifest. Return one result row per table.

    Raises without committing if the data read back from CSV differs from the source table.
    """
    with new_version(warehouse.spark, output) as version:
        results = map_concurrently(
            warehouse.spark,
            STAR_TABLES,
            lambda t: _export_table(warehouse[t], t, version),
        )
        manifest_entries = {
            table.name: {
                "row_count": result["exported_rows"],
                "location": get_export_path(table),
            }
            for table, result in results.items()
        }
        version.write_json(
            EXPORT_MANIFEST_PATH,
            {"status": EXPORT_COMPLETE, "tables": manifest_entries},
        )
    return create_literal_df(
        warehouse.spark, EXPORT_RESULT_TYPES, [r.values() for r in results.values()]
    )


def _export_table(df: DataFrame, table: Table, version: Folder) -> dict:
    """Export and verify a table. The row-level diff (a full shuffle) runs only if digests differ."""
    exported_df = write_csv(df, version / get_export_path(table))
    table_rows, exported_rows, digests_match = reconciliation.compare_digests(
        df, exported_df
    ).first()
    differing_rows = (
        0
        if digests_match
        else reconciliation.count_differing_rows(df, exported_df).first()[0]
    )
    if differing_rows:
        raise TillbookError(
            f"{differing_rows} rows of {table.name} did not survive the export"
        )
    result = (table.name, table_rows, exported_rows, differing_rows, EXPORT_COMPLETE)
    return dict(zip(EXPORT_RESULT_TYPES, result))


def read_export(spark: SparkSession, path: str) -> Warehouse:
    """Read the star schema tables from the CSV export alone, using their declared schemas."""
    version = get_current_version(spark, path)
    if not (version / EXPORT_MANIFEST_PATH).exists():
        raise MissingInputError(f"{version.path} holds no finished export")
    return Warehouse(
        spark, {t: read_csv(version / get_export_path(t), t.ddl) for t in STAR_TABLES}
    )
