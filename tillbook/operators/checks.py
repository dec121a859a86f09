"""The twenty data quality checks for a warehouse.

There are two layers. *Metrics* are single-row aggregates, computed with as few scans and shuffles
of each table as possible. *Checks* only compare metrics. Data is checked as is, and a failed check
is reported as a result row rather than raised as an error.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.dates import invoice_date
from tillbook.functions.numbers import round_money, sum_or_zero
from tillbook.functions.parsing import parse_count
from tillbook.functions.text import concat_text
from tillbook.operators.cleaning import is_sale
from tillbook.operators.constraints import (
    TableScans,
    violation_aggregates,
    find_duplicate_keys,
)
from tillbook.operators.star import is_identified
from tillbook.schema import (
    AUDIT_METRICS,
    BUSINESS_COLUMNS,
    DIMENSIONS,
    FACT,
    FAIL,
    PASS,
    STAGING,
    STATUS_BY_FLAG,
    STATUSES,
)
from tillbook.sources.warehouse import Warehouse
from tillbook.toolkit.joins import flag_orphan_keys, prefilter
from tillbook.toolkit.parallel import run_concurrently
from tillbook.toolkit.reshape import explode_rows, combine_single_rows, union_by_name
from tillbook.toolkit.scratch import checkpoint

CHECK_COLUMNS = ("check_name", "actual_value", "expected_value", "status")
# Absolute tolerances, in GBP, for line revenue and for the fact vs. staging revenue totals.
LINE_TOLERANCE = Decimal("0.0001")
TOTAL_TOLERANCE = Decimal("0.01")
AUDIT_CHECKS = (
    "raw_to_staging_row_reconciliation",
    "staging_row_count_matches_audit",
    "fact_row_count_matches_audit",
)

Check = tuple[str, Column, Column, Column]


def pass_or_fail(condition: Column) -> Column:
    """Return ``PASS`` if the condition is true, or ``FAIL`` if it is false or null."""
    return when(condition, PASS).otherwise(FAIL)


def audit_totals(audit: DataFrame) -> DataFrame:
    """Sum each audit metric across all sheets, ignoring values that are not valid counts."""
    metric = col("metric")
    metric_value = parse_count(col("metric_value"))
    return audit.agg(
        *(
            sum_or_zero(when(metric == name, metric_value)).alias(name)
            for name in AUDIT_METRICS
        )
    )


def _format_date_range(date_col: Column) -> Column:
    return concat_text(
        F.min(date_col).cast("string"), " to ", F.max(date_col).cast("string")
    )


def _compute_staging_metrics(staging: DataFrame, *extra_aggs: Column) -> DataFrame:
    return staging.agg(
        count("*").alias("staging_rows"),
        count_if(isnull("invoice_timestamp")).alias("undated_lines"),
        (count("*") - count_if(col("record_status").isin(*STATUSES))).alias(
            "odd_statuses"
        ),
        count_if(is_sale() & reduce(or_, map(col, STATUS_BY_FLAG))).alias(
            "flagged_sales"
        ),
        count_if(is_sale()).alias("staged_sales"),
        count_if(is_sale() & isnull("customer_id")).alias("anonymous_sales"),
        F.sum(when(is_sale(), col("line_revenue"))).alias("staged_revenue"),
        *extra_aggs,
    )


def _compute_duplicate_metrics(staging: DataFrame) -> DataFrame:
    """Count duplicate groups. They are rare, so only rows with a repeated hash are fully shuffled."""
    row_hash = xxhash64(*BUSINESS_COLUMNS)
    duplicate_hashes = (
        staging.groupBy(row_hash).count().filter(col("count") > 1).drop("count")
    )
    groups = (
        prefilter(staging, row_hash, duplicate_hashes)
        .groupBy(*BUSINESS_COLUMNS)
        .count()
    )
    return groups.agg(count_if(col("count") > 1).alias("duplicate_groups"))


def _compute_line_id_metrics(
    staging: DataFrame, fact: DataFrame | None = None
) -> DataFrame:
    """Count duplicate line IDs, and cancellations or returns that reached the fact table.

    Matches are counted by multiplying per-ID counts, so the joined rows are never produced.
    """
    ids = staging.select(
        col("source_line_id").alias("line_id"),
        lit(False).alias("in_fact"),
        (col("cancellation_flag") | col("return_flag")).alias("reverses"),
    )
    if fact is not None:
        ids = union_by_name(
            ids, fact.select("sales_line_id", lit(True)).toDF("line_id", "in_fact")
        )
    counts_by_id = ids.groupBy("line_id").agg(
        count_if(~col("in_fact")).alias("staged"),
        count_if("in_fact").alias("sold"),
        count_if("reverses").alias("reversed"),
    )

    def count_duplicates(count_col: str) -> Column:
        return sum_or_zero(count_col) - count_if(col(count_col) > 0)

    return counts_by_id.agg(
        count_duplicates("staged").alias("repeated_staging_ids"),
        count_duplicates("sold").alias("repeated_fact_ids"),
        sum_or_zero(col("sold") * col("reversed")).alias("leaked_reversals"),
    )


def _fact_aggregates() -> list[Column]:
    revenue_mismatch = (
        F.abs(col("quantity") * col("unit_price") - col("revenue")) > LINE_TOLERANCE
    )
    return [
        count("*").alias("fact_rows"),
        count_if(reduce(or_, map(isnull, FACT.columns))).alias("incomplete_facts"),
        count_if(least(*FACT.positive) <= 0).alias("non_positive_facts"),
        count_if(revenue_mismatch).alias("mispriced_facts"),
        count_if(~is_identified()).alias("anonymous_facts"),
        F.sum("revenue").alias("fact_revenue"),
        _format_date_range(invoice_date()).alias("fact_span"),
    ]


def count_orphans(
    fact: DataFrame, warehouse: Warehouse, *extra_aggs: Column
) -> DataFrame:
    """Count fact rows where any of the four foreign keys is null or missing from its dimension.

    The joins neither drop nor duplicate rows, so ``extra_aggs`` can share the same scan.
    """
    foreign_keys = fact.select(*(dimension.primary_key for dimension in DIMENSIONS))
    flagged_df = fact
    for table in DIMENSIONS:
        flagged_df = flag_orphan_keys(
            flagged_df, warehouse[table], table.primary_key, table.name, foreign_keys
        )
    is_orphan = reduce(or_, (col(table.name) for table in DIMENSIONS))
    return flagged_df.agg(count_if(is_orphan).alias("orphan_facts"), *extra_aggs)


def scan_tables(warehouse: Warehouse) -> TableScans:
    """Scan staging and fact once each for both schema constraints and row-level checks."""
    staging, fact = warehouse.staging, warehouse.fact
    staging_metrics, fact_metrics = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(
            _compute_staging_metrics(staging, *violation_aggregates(STAGING))
        ),
        lambda: checkpoint(
            count_orphans(
                fact, warehouse, *_fact_aggregates(), *violation_aggregates(FACT)
            )
        ),
    )
    return {STAGING: staging_metrics, FACT: fact_metrics}


def _compute_row_metrics(
    warehouse: Warehouse, table_scans: TableScans | None = None
) -> list[DataFrame]:
    if table_scans:
        return [table_scans[STAGING], table_scans[FACT]]
    return [
        _compute_staging_metrics(warehouse.staging),
        warehouse.fact.agg(*_fact_aggregates()),
        count_orphans(warehouse.fact, warehouse),
    ]


def _compute_dimension_metrics(warehouse: Warehouse) -> list[DataFrame]:
    date_metrics = warehouse.dates.agg(
        count("*").alias("listed_days"),
        (datediff(F.max("date"), F.min("date")) + 1).alias("spanned_days"),
        _format_date_range(col("date")).alias("calendar_span"),
    )
    key_metrics = find_duplicate_keys(warehouse).agg(
        sum_or_zero("violations").alias("repeated_keys")
    )
    return [date_metrics, key_metrics]


def _check_equal(name: str, actual: Column | str, expected: Column | str) -> Check:
    actual, expected = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (actual, expected)
    )
    return (
        name,
        actual.cast("string"),
        expected.cast("string"),
        pass_or_fail(actual == expected),
    )


def _check_zero(name: str, count_col: str) -> Check:
    return _check_equal(name, count_col, lit(0))


def _staging_rules() -> list[Check]:
    rows_before_dedup = col("staging_rows") + col("duplicate_rows_removed")
    return [
        _check_equal(
            "raw_to_staging_row_reconciliation", rows_before_dedup, "starting_row_count"
        ),
        _check_equal(
            "staging_row_count_matches_audit",
            "staging_rows",
            "cleaned_staging_row_count",
        ),
        _check_zero("staging_source_line_id_is_unique", "repeated_staging_ids"),
        _check_zero("staging_has_no_exact_business_duplicates", "duplicate_groups"),
        _check_zero("staging_dates_are_valid", "undated_lines"),
        _check_zero("staging_statuses_cover_every_row", "odd_statuses"),
        _check_zero("valid_sale_definition_is_enforced", "flagged_sales"),
    ]


def _fact_rules() -> list[Check]:
    fact_revenue = col("fact_revenue")
    staging_revenue = col("staged_revenue")
    return [
        _check_equal(
            "fact_row_count_matches_audit", "fact_rows", "analytical_sales_row_count"
        ),
        _check_equal("fact_rows_match_sale_status_rows", "fact_rows", "staged_sales"),
        _check_zero("fact_sales_line_id_is_unique", "repeated_fact_ids"),
        _check_zero(
            "cancellations_and_returns_are_excluded_from_fact", "leaked_reversals"
        ),
        _check_zero("fact_required_fields_are_not_null", "incomplete_facts"),
        _check_zero("fact_measures_are_positive", "non_positive_facts"),
        _check_zero("fact_revenue_formula_is_valid", "mispriced_facts"),
        (
            "fact_revenue_reconciles_to_staging_sales",
            round_money(fact_revenue).cast("string"),
            round_money(staging_revenue).cast("string"),
            pass_or_fail(F.abs(fact_revenue - staging_revenue) <= TOTAL_TOLERANCE),
        ),
    ]


def _dimension_rules() -> list[Check]:
    return [
        _check_zero("dimension_keys_and_natural_keys_are_unique", "repeated_keys"),
        _check_zero("fact_foreign_keys_resolve", "orphan_facts"),
        _check_equal("date_dimension_is_continuous", "listed_days", "spanned_days"),
        _check_equal(
            "fact_date_range_matches_date_dimension_bounds",
            "fact_span",
            "calendar_span",
        ),
        _check_equal(
            "anonymous_sales_map_to_unknown_customer",
            "anonymous_facts",
            "anonymous_sales",
        ),
    ]


def _evaluate_checks(checks: list[Check], *metrics: DataFrame) -> DataFrame:
    return (
        combine_single_rows(*metrics)
        .select(explode_rows(CHECK_COLUMNS, checks))
        .orderBy("check_name")
    )


def staging_checks(warehouse: Warehouse) -> DataFrame:
    """Run seven checks that staging is complete, deduplicated and consistently classified."""
    return _evaluate_checks(
        _staging_rules(),
        audit_totals(warehouse.audit),
        _compute_staging_metrics(warehouse.staging),
        _compute_duplicate_metrics(warehouse.staging),
        _compute_line_id_metrics(warehouse.staging),
    )


def fact_checks(warehouse: Warehouse) -> DataFrame:
    """Run eight checks that the fact table holds exactly the valid sales, with valid measures."""
    return _evaluate_checks(
        _fact_rules(),
        audit_totals(warehouse.audit),
        _compute_staging_metrics(warehouse.staging),
        _compute_line_id_metrics(warehouse.staging, warehouse.fact),
        warehouse.fact.agg(*_fact_aggregates()),
    )


def dimension_checks(warehouse: Warehouse) -> DataFrame:
    """Run five checks on dimension key uniqueness, date coverage and referential integrity."""
    return _evaluate_checks(
        _dimension_rules(),
        *_compute_row_metrics(warehouse),
        *_compute_dimension_metrics(warehouse),
    )


def _compute_model_metrics(
    warehouse: Warehouse, table_scans: TableScans | None = None
) -> list[DataFrame]:
    """Build the model metrics. Those that trigger small jobs during planning run concurrently."""
    duplicate_metrics, row_metrics = run_concurrently(
        warehouse.spark,
        lambda: _compute_duplicate_metrics(warehouse.staging),
        lambda: _compute_row_metrics(warehouse, table_scans),
    )
    return [
        *row_metrics,
        duplicate_metrics,
        _compute_line_id_metrics(warehouse.staging, warehouse.fact),
        *_compute_dimension_metrics(warehouse),
    ]


def model_checks(
    warehouse: Warehouse, table_scans: TableScans | None = None
) -> DataFrame:
    """Run all twenty checks with shared scans and return the results sorted by name.

    Reuses the output of :func:`scan_tables` if it is passed as ``table_scans``.
    """
    rules = _staging_rules() + _fact_rules() + _dimension_rules()
    return _evaluate_checks(
        rules,
        audit_totals(warehouse.audit),
        *_compute_model_metrics(warehouse, table_scans),
    )


def checks_without_audit(warehouse: Warehouse) -> DataFrame:
    """Run the seventeen checks that do not depend on the audit table."""
    rules = _staging_rules() + _fact_rules() + _dimension_rules()
    non_audit_rules = [rule for rule in rules if rule[0] not in AUDIT_CHECKS]
    return _evaluate_checks(non_audit_rules, *_compute_model_metrics(warehouse))


def status_aggregates() -> list[Column]:
    """Return aggregate expressions that summarize check results by their ``status`` column."""
    failed_count = count_if(col("status") != PASS)
    return [
        count("*").alias("checks_executed"),
        (count("*") - failed_count).alias("checks_passed"),
        failed_count.alias("checks_failed"),
        pass_or_fail(failed_count == 0).alias("status"),
    ]


def collect_failed_names(order_by: str) -> Column:
    """Return an aggregate that collects failed check names, sorted by the ``order_by`` column."""
    failures = when(
        col("status") != PASS, struct(col(order_by).alias("order"), "check_name")
    )
    return sort_array(collect_list(failures))["check_name"].alias("failed_checks")


def summarize(check_results: DataFrame) -> DataFrame:
    """Return one row with the check counts, overall status and names of the failed checks."""
    return check_results.agg(*status_aggregates(), collect_failed_names("check_name"))
