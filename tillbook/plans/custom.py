"""Run user-defined SQL analyses against a warehouse, in addition to the built-in ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.errors import MissingInputError
from tillbook.plans import reports
from tillbook.sources.warehouse import Warehouse
from tillbook.toolkit.folders import Folder
from tillbook.toolkit.reshape import create_literal_df


def run_sql_files(warehouse: Warehouse, sql_dir: str, output: str) -> DataFrame:
    """Write the result of every ``*.sql`` file in ``sql_dir`` and return one row per report.

    Each file contains one query, which references tables by their published names, such as
    ``fact_sales``. Each report is named after its file.
    """
    spark = warehouse.spark
    folder = Folder(warehouse.spark, sql_dir)
    sql_files = [name for name in folder.names() if name.endswith(".sql")]
    if not sql_files:
        raise MissingInputError(f"there is no .sql file in {sql_dir}")

    def make_analysis(file: str) -> reports.Analysis:
        return lambda _: spark.sql(folder.read_text(file))

    warehouse.create_views()
    custom_analyses = {
        file.removesuffix(".sql"): make_analysis(file) for file in sql_files
    }
    row_counts = [
        (report.name, report.row_count)
        for report in reports.run_analyses(warehouse, output, custom_analyses)
    ]
    return create_literal_df(
        spark, {"report": "string", "row_count": "bigint"}, row_counts
    )
