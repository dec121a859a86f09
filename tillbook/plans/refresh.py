"""Incrementally merge new lines into an existing warehouse without rebuilding it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.errors import (
    ConstraintViolationError,
    ConcurrentWriteError,
    TillbookError,
)
from tillbook.operators import checks, cleaning, merging, star
from tillbook.plans.clean import write_exceptions
from tillbook.plans.publish import in_time_order, count_table_rows
from tillbook.schema import (
    AUDIT,
    CUSTOMERS,
    DATES,
    FACT,
    LOCATIONS,
    MODEL_TABLES,
    PRODUCTS,
    STAGING,
    Table,
)
from tillbook.sources.lines import standardize_columns
from tillbook.sources.table_set import MANIFEST_PATH, TableSet
from tillbook.sources.warehouse import Warehouse
from tillbook.toolkit.folders import Folder, new_version
from tillbook.toolkit.parallel import map_concurrently, run_concurrently
from tillbook.toolkit.reshape import create_literal_df, union_by_name
from tillbook.toolkit.scratch import materialize

MONTHLY_TOTALS_TABLE = "monthly_totals"
CHANGE_SUMMARY_TYPES = {
    "table_name": "string",
    "rows_before": "bigint",
    "rows_inserted": "bigint",
    "rows_updated": "bigint",
    "rows_after": "bigint",
}


class IncrementalRefresh:
    """Warehouse changes from a batch of raw lines, each computed on first use and cached."""

    def __init__(self, warehouse: Warehouse, raw_df: DataFrame):
        self.warehouse = warehouse
        deduplicated = cleaning.deduplicate(
            cleaning.parse_lines(standardize_columns(raw_df))
        )
        cleaned = cleaning.to_staging(deduplicated, "duplicates_removed")
        self.judged = materialize(
            merging.assign_merge_actions(cleaned, warehouse.staging)
        )
        self.inserted = self.judged.filter(col("action") == merging.INSERTED)
        self.new_lines = self.inserted.select(*STAGING.columns)
        self.new_sales = cleaning.filter_sales(self.new_lines)

    @cached_property
    def new_customers(self) -> DataFrame:
        members = star.customer_members(self.new_sales)
        return materialize(
            merging.find_new_members(members, self.warehouse.customers, CUSTOMERS)
        )

    @cached_property
    def new_locations(self) -> DataFrame:
        members = star.location_members(self.new_sales)
        return materialize(
            merging.find_new_members(members, self.warehouse.locations, LOCATIONS)
        )

    @property
    def customers(self) -> DataFrame:
        """The full customer dimension after the refresh, with each row's merge ``action``."""
        return union_by_name(
            merging.with_action(self.warehouse.customers, merging.KEPT),
            merging.with_action(self.new_customers, merging.INSERTED),
        )

    @cached_property
    def products(self) -> DataFrame:
        """The full product dimension after the upsert, with each row's merge ``action``."""
        return materialize(
            merging.upsert_products(self.new_sales, self.warehouse.products)
        )

    @cached_property
    def appended_sales(self) -> DataFrame:
        sales = self.new_sales.select(*star.FACT_SOURCE_COLUMNS)
        return materialize(merging.filter_new_sales(sales, self.warehouse.fact))

    @cached_property
    def new_facts(self) -> DataFrame:
        """The fact rows to append. Duplicate natural keys resolve to the lowest surrogate key."""
        inputs = run_concurrently(
            self.warehouse.spark,
            lambda: self.appended_sales,
            lambda: self.customers,
            lambda: self.products,
            lambda: union_by_name(self.warehouse.locations, self.new_locations),
        )
        return star.fact_sales(*inputs, strict=False)

    @cached_property
    def stored_months(self) -> DataFrame | None:
        """The monthly totals table committed with the fact table, or None if there is none."""
        version = self.warehouse.version
        tables = TableSet.committed_in(version) if version else ()
        return (
            tables.read(MONTHLY_TOTALS_TABLE)
            if MONTHLY_TOTALS_TABLE in tables
            else None
        )

    @cached_property
    def months(self) -> DataFrame:
        """The refreshed monthly totals. If already stored, only affected months are recomputed."""
        fact = self.warehouse.fact
        stored_totals = self.stored_months
        recomputed_totals = materialize(
            merging.recompute_affected_months(self.appended_sales, fact)
        )
        previous_totals = (
            merging.monthly_totals(fact) if stored_totals is None else stored_totals
        )
        return materialize(
            merging.merge_monthly_totals(recomputed_totals, previous_totals)
        )

    def additions(self, table: Table) -> DataFrame:
        """Return the rows to insert into ``table``, which must be one of the six model tables."""
        return {
            STAGING: lambda: self.new_lines,
            FACT: lambda: self.new_facts,
            DATES: lambda: merging.missing_dates(self.new_sales, self.warehouse.dates),
            CUSTOMERS: lambda: self.new_customers,
            PRODUCTS: lambda: self.products.filter(col("action") == merging.INSERTED),
            LOCATIONS: lambda: self.new_locations,
        }[table]()

    def write(
        self, tables: Sequence[Table], output: str | Folder, monthly: bool = False
    ) -> Warehouse:
        """Write the refreshed ``tables``, checking new foreign keys if all model tables are included.

        An in-place refresh writes only the new rows. Any other output folder gets a full copy, so
        that it is independent of the input. Monthly totals are written if ``monthly`` is set, and
        always alongside a fact table that already had them, so the two are committed atomically.
        """
        spark = self.warehouse.spark
        has_all_tables = set(tables) >= set(MODEL_TABLES)
        with new_version(spark, output) as version:
            in_place = self._is_own_folder(version.parent)
            if in_place and not has_all_tables:
                raise TillbookError(
                    "a warehouse can only be refreshed in place as a whole"
                )
            target = TableSet.continued_in(
                version, self.warehouse.version if in_place else None
            )
            new_facts = self.new_facts if FACT in tables else None
            map_concurrently(
                spark, tables, lambda table: self._write_table(table, target)
            )
            if monthly or (FACT in tables and self.stored_months is not None):
                target.replace(MONTHLY_TOTALS_TABLE, self.months)
            refreshed = Warehouse.of(target)
            if has_all_tables:
                _require_valid_foreign_keys(new_facts, refreshed)
            target.write_manifest(row_counts=count_table_rows(refreshed))
        return refreshed

    def _is_own_folder(self, output: Folder) -> bool:
        source_version = self.warehouse.version
        if source_version is None or not (output / source_version.name).exists():
            return False
        if output.latest_version().name != source_version.name:
            raise ConcurrentWriteError(output.path)
        return True

    def _write_table(self, table: Table, target: TableSet) -> None:
        overwrite_builders = {
            PRODUCTS: lambda: self.products.drop("action"),
            AUDIT: lambda: merging.update_audit(self.inserted, self.warehouse.audit),
        }
        if table in overwrite_builders:
            target.replace(table.name, overwrite_builders[table]())
            return
        rows = self.additions(table)
        if table is FACT:
            rows = in_time_order(rows, rows.groupBy("date_key").count())
        if table.name not in target:
            rows = union_by_name(self.warehouse[table], rows)
        target.append(table.name, rows)


def _require_valid_foreign_keys(facts: DataFrame, warehouse: Warehouse) -> None:
    (orphan_count,) = checks.count_orphans(facts, warehouse).first()
    if orphan_count:
        raise ConstraintViolationError(
            [f"{orphan_count} new fact rows have a key that no dimension lists"]
        )


def refresh_warehouse(
    warehouse: Warehouse, raw_df: DataFrame, output: str, monthly: bool = False
) -> DataFrame:
    """Merge raw lines into all six model tables atomically and return a change summary per table.

    The audit table, if present, is also updated so that the model checks still pass. Setting
    ``monthly`` adds a monthly totals table, which later refreshes keep up to date. Nothing is
    committed unless each table's row count equals its previous count plus the inserted rows.
    """
    spark = warehouse.spark
    refresh = IncrementalRefresh(warehouse, raw_df)
    tables = [*MODEL_TABLES, AUDIT] if AUDIT in warehouse else MODEL_TABLES
    with new_version(spark, output) as version:
        counts_before, *_ = run_concurrently(
            spark,
            lambda: count_table_rows(warehouse),
            lambda: refresh.write(tables, version, monthly),
            lambda: write_exceptions(refresh.new_lines, version),
        )
        counts_after = version.read_json(MANIFEST_PATH)["row_counts"]
        insert_counts = map_concurrently(
            spark, MODEL_TABLES, lambda table: refresh.additions(table).count()
        )
        count_mismatches = [
            f"{table.name} has {counts_after[table.name]} rows, not {counts_before[table.name]} + {count}"
            for table, count in insert_counts.items()
            if counts_after[table.name] != counts_before[table.name] + count
        ]
        if count_mismatches:
            raise ConstraintViolationError(count_mismatches)
    update_counts = {
        PRODUCTS: refresh.products.filter(col("action") == merging.UPDATED).count()
    }
    changes = [
        (
            table.stored_name,
            counts_before[table.name],
            count,
            update_counts.get(table, 0),
            counts_after[table.name],
        )
        for table, count in insert_counts.items()
    ]
    return create_literal_df(spark, CHANGE_SUMMARY_TYPES, changes)
