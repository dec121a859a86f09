"""Validate the constraints declared in :mod:`tillbook.schema`, which files do not enforce."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from tillbook.errors import ConstraintViolationError
from tillbook.functions.numbers import sum_or_zero
from tillbook.schema import DIMENSIONS, MODEL_TABLES, Table
from tillbook.sources.warehouse import Warehouse
from tillbook.toolkit.reshape import explode_rows, union_by_name

RULE_COLUMNS = ("table_name", "column_name", "constraint_type")
PRIMARY_KEY = "PRIMARY_KEY"

# Maps each already scanned table to a single row of metrics that includes `violation_aggregates`.
TableScans = Mapping[Table, DataFrame]


def _key_rules(table: Table) -> Iterator[tuple[str, str, str]]:
    for column, constraint_type in (
        (table.primary_key, PRIMARY_KEY),
        (table.natural_key, "UNIQUE"),
    ):
        if column:
            yield table.stored_name, column, constraint_type


def find_duplicate_keys(warehouse: Warehouse) -> DataFrame:
    """Return one row per duplicated primary or natural key value in the dimensions.

    ``violations`` counts the rows beyond the first. All key columns share one shuffle.
    """
    key_values = [
        warehouse[table].select(
            explode_rows(
                (*RULE_COLUMNS, "value"),
                [(*r, col(r[1]).cast("string")) for r in _key_rules(table)],
            )
        )
        for table in DIMENSIONS
    ]
    return (
        union_by_name(*key_values)
        .groupBy(*RULE_COLUMNS, "value")
        .agg((count("value") - 1).alias("violations"))
        .filter(col("violations") > 0)
    )


def _violation_conditions(table: Table) -> dict[tuple[str, str], Column]:
    return {
        (column, "NOT_NULL"): isnull(column)
        for column in table.columns
        if column not in table.nullable
    } | {(column, "POSITIVE"): col(column) <= 0 for column in table.positive}


def violation_aggregates(table: Table) -> list[Column]:
    """Return aggregates that count a table's rows and row-level violations in a single scan."""
    counts = [
        count_if(condition).alias("_".join(rule))
        for rule, condition in _violation_conditions(table).items()
    ]
    return [count("*").alias("rows"), *counts]


def _unpivot_violations(counts: DataFrame, table: Table) -> DataFrame:
    """Unpivot a table's :func:`violation_aggregates` results into one row per constraint."""
    rule_counts = [
        (table.stored_name, *rule, col("_".join(rule)))
        for rule in _violation_conditions(table)
    ]
    key_placeholders = [(*rule, 0) for rule in _key_rules(table)]
    return counts.select(
        "rows",
        explode_rows((*RULE_COLUMNS, "violations"), rule_counts + key_placeholders),
    )


def _sum_violations_by_rule(violations: DataFrame, *extra_aggs: Column) -> DataFrame:
    return violations.groupBy(*RULE_COLUMNS).agg(
        sum_or_zero("violations").alias("violations"), *extra_aggs
    )


def _compute_all_violations(
    warehouse: Warehouse, table_scans: TableScans | None = None
) -> DataFrame:
    def get_violation_counts(table: Table) -> DataFrame:
        if table_scans and table in table_scans:
            return table_scans[table]
        return warehouse[table].agg(*violation_aggregates(table))

    table_violations = [
        _unpivot_violations(get_violation_counts(table), table)
        for table in MODEL_TABLES
    ]
    return union_by_name(*table_violations, find_duplicate_keys(warehouse))


def constraint_violations(warehouse: Warehouse) -> DataFrame:
    """Count violations of each not-null, primary key, unique and positive-value constraint."""
    return _sum_violations_by_rule(_compute_all_violations(warehouse))


def require_no_violations(violations: DataFrame) -> None:
    """Raise an error listing the violated constraints if any count in ``violations`` is nonzero."""
    _raise_on_violations(_sum_violations_by_rule(violations).collect())


def validate_and_count_rows(
    warehouse: Warehouse, table_scans: TableScans | None = None
) -> dict[str, int]:
    """Raise on any constraint violation; otherwise return table row counts from the same scans."""
    rules = _sum_violations_by_rule(
        _compute_all_violations(warehouse, table_scans), F.max("rows").alias("rows")
    ).collect()
    _raise_on_violations(rules)
    row_counts = {rule.table_name: rule.rows for rule in rules}
    return {table.name: row_counts[table.stored_name] for table in MODEL_TABLES}


def _raise_on_violations(rules: list[Row]) -> None:
    if messages := sorted(
        "{}.{} {}: {}".format(*rule) for rule in rules if rule.violations
    ):
        raise ConstraintViolationError(messages)
