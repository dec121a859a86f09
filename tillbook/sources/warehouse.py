"""Access to the seven warehouse tables, independent of their storage layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook import schema
from tillbook.errors import MissingInputError
from tillbook.schema import Table
from tillbook.sources.table_set import TableSet
from tillbook.toolkit.folders import Folder


def _table_property(table: Table) -> property:
    return property(
        lambda warehouse: warehouse[table], doc=f"The rows of {table.name}."
    )


class Warehouse:
    """Warehouse tables, backed by DataFrames or by Parquet paths that are loaded lazily."""

    staging = _table_property(schema.STAGING)
    fact = _table_property(schema.FACT)
    dates = _table_property(schema.DATES)
    customers = _table_property(schema.CUSTOMERS)
    products = _table_property(schema.PRODUCTS)
    locations = _table_property(schema.LOCATIONS)
    audit = _table_property(schema.AUDIT)

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[Table, DataFrame | Sequence[str]],
        version: Folder | None = None,
    ):
        self.spark = spark
        self.version = version
        self._tables = dict(tables)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Warehouse:
        """Open the output of a build or refresh, or a folder of ``stored_*.parquet`` tables."""
        folder = Folder(spark, path)
        version = folder.latest_version()
        if version:
            return cls.of(TableSet.committed_in(version))
        paths = {
            t: [(folder / f"{t.stored_name}.parquet").path]
            for t in schema.WAREHOUSE_TABLES
        }
        return cls(spark, paths)

    @classmethod
    def of(cls, tables: TableSet) -> Warehouse:
        paths = {
            t: tables.paths(t.name) for t in schema.WAREHOUSE_TABLES if t.name in tables
        }
        return cls(tables.version.spark, paths, tables.version)

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._tables:
            raise MissingInputError(f"the warehouse has no table {table.name}")
        source = self._tables[table]
        if not isinstance(source, DataFrame):
            source = self._tables[table] = self.spark.read.schema(table.ddl).parquet(
                *source
            )
        return source

    def __contains__(self, table: Table) -> bool:
        source = self._tables.get(table)
        if source is None or isinstance(source, DataFrame):
            return source is not None
        return all(Folder(self.spark, path).exists() for path in source)

    def create_views(self) -> None:
        """Register each available table as a temporary view under its published name."""
        for table in schema.WAREHOUSE_TABLES:
            if table in self:
                self[table].createOrReplaceTempView(table.name)
