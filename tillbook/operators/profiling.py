"""Data profiling of the raw lines, before cleaning.

Profiling deliberately normalises less than cleaning: ids are only trimmed, ``7`` and ``7.0``
are distinct, and a blank cell counts as a value. It describes the source, not the warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    upper,
    when,
)

from tillbook.errors import SourceChangedError
from tillbook.functions.numbers import safe_divide, sum_or_zero
from tillbook.functions.parsing import parse_number, parse_timestamp
from tillbook.functions.text import trim_if_padded
from tillbook.operators.cleaning import (
    is_whole,
    add_pushdown_barrier,
    split_duplicate_candidates,
)
from tillbook.schema import (
    BUSINESS_COLUMNS,
    CANCELLATION_PREFIX,
    RAW_TO_STANDARD_COLUMN,
)
from tillbook.sources.lines import spread
from tillbook.toolkit.reshape import explode_rows, alias_columns, combine_single_rows
from tillbook.toolkit.sieve import DuplicateSplit

# Maps each distinct-count coverage metric to the `parse_profile_columns` column it counts.
DISTINCT_COUNTS = {
    "unique_invoices": "invoice",
    "unique_customers": "customer",
    "unique_products": "product",
    "unique_countries": "place",
}


def parse_profile_columns(lines: DataFrame) -> DataFrame:
    """Add the trimmed and parsed columns used for profiling to the raw lines."""
    return lines.withColumns(
        {
            "invoice": upper(trim_if_padded(col("invoice_no"))),
            "product": upper(trim_if_padded(col("stock_code"))),
            "customer": trim_if_padded(col("customer_id")),
            "place": trim_if_padded(col("country")),
            "quantity_value": parse_number(col("quantity")),
            "price_value": parse_number(col("unit_price")),
            "moment": parse_timestamp(col("invoice_timestamp")),
        }
    )


def _date_range() -> dict[str, Column]:
    return {"date_min": F.min("moment"), "date_max": F.max("moment")}


def _distinct_counts() -> dict[str, Column]:
    return {name: count_distinct(column) for name, column in DISTINCT_COUNTS.items()}


def _missing_counts() -> dict[str, Column]:
    return {name: count_if(isnull(name)) for name in BUSINESS_COLUMNS}


def _measure_counts() -> dict[str, Column]:
    counts = {}
    for measure in ("quantity", "price"):
        value = col(f"{measure}_value")
        counts[f"{measure}_missing_or_non_numeric"] = count_if(value.isNull())
        counts[f"{measure}_zero"] = count_if(value == 0)
        counts[f"{measure}_negative"] = count_if(value < 0)
    return {**counts, "invalid_dates": count_if(isnull("moment"))}


def _is_cancellation() -> Column:
    return col("invoice").startswith(CANCELLATION_PREFIX).eqNullSafe(True)


def _sign_conflict_counts() -> dict[str, Column]:
    quantity = col("quantity_value")
    is_cancellation = _is_cancellation()
    return {
        "negative_quantity_non_cancellation_rows": count_if(
            ~is_cancellation & (quantity < 0)
        ),
        "positive_quantity_cancellation_rows": count_if(
            is_cancellation & (quantity > 0)
        ),
    }


def coverage(lines: DataFrame) -> DataFrame:
    """Return the date range and exact distinct invoice, customer, product and country counts."""
    return parse_profile_columns(lines).agg(
        *alias_columns(_date_range() | _distinct_counts())
    )


def missing_cells(lines: DataFrame) -> DataFrame:
    """Return the null count and null rate of each source column."""
    return missing_cells_from_metrics(
        lines.agg(
            count("*").alias("original_row_count"), *alias_columns(_missing_counts())
        )
    )


def missing_cells_from_metrics(metrics: DataFrame) -> DataFrame:
    """Derive null counts and rates from the output of :func:`combine_profile_metrics`."""
    counts = metrics.unpivot(
        "original_row_count", list(BUSINESS_COLUMNS), "column_name", "missing_count"
    )
    null_rate = safe_divide(col("missing_count"), col("original_row_count"))
    return counts.select("column_name", "missing_count", null_rate.alias("missing_pct"))


def count_exact_duplicates(
    lines: DataFrame, duplicate_split: DuplicateSplit | None = None
) -> DataFrame:
    """Count exact duplicate rows, both including and excluding the first occurrences.

    Only duplicate candidates are shuffled. Pass ``duplicate_split`` to reuse an existing split.
    """
    _, candidates = duplicate_split or split_duplicate_candidates(lines)
    duplicates = candidates.groupBy(*BUSINESS_COLUMNS).count().filter(col("count") > 1)
    return duplicates.agg(
        sum_or_zero("count").alias("exact_duplicate_rows_including_first"),
        sum_or_zero(col("count") - 1).alias("exact_duplicate_extra_rows"),
    )


def _aggregate_by_invoice(lines: DataFrame) -> DataFrame:
    pairs = (
        parse_profile_columns(lines.filter(isnotnull("invoice_no")))
        .groupBy("invoice", "product")
        .count()
    )
    repeated_lines = when(isnotnull("product") & (col("count") > 1), col("count"))
    return pairs.groupBy("invoice").agg(
        F.sum("count").alias("lines"),
        count(repeated_lines).alias("repeated_products"),
        F.sum(repeated_lines).alias("repeated_lines"),
    )


def _grain_counts() -> dict[str, Column]:
    return {
        "invoices_with_multiple_lines": count_if(col("lines") > 1),
        "invoice_product_pairs_with_multiple_lines": sum_or_zero("repeated_products"),
        "rows_in_repeated_invoice_product_pairs": sum_or_zero("repeated_lines"),
    }


def grain(lines: DataFrame) -> DataFrame:
    """Return counts showing that neither invoice nor (invoice, product) is a unique key."""
    return _aggregate_by_invoice(lines).agg(*alias_columns(_grain_counts()))


def profile_measure_quality(lines: DataFrame) -> DataFrame:
    """Count unparseable, zero and negative quantities and prices, and unparseable dates."""
    return parse_profile_columns(lines).agg(*alias_columns(_measure_counts()))


def cancellations(lines: DataFrame) -> DataFrame:
    """Count cancellation lines and invoices, and quantity signs that contradict the prefix."""
    cancellation_invoice = when(_is_cancellation(), col("invoice"))
    return parse_profile_columns(lines).agg(
        count(cancellation_invoice).alias("cancellation_rows"),
        count_distinct(cancellation_invoice).alias("cancellation_invoices"),
        *alias_columns(_sign_conflict_counts()),
    )


def _additive_counts() -> dict[str, Column]:
    return {
        "original_row_count": count("*"),
        "cancellation_rows": count_if(_is_cancellation()),
        **_missing_counts(),
        **_measure_counts(),
        **_sign_conflict_counts(),
    }


def _parse_cell(name: str) -> dict[str, Column]:
    """Parse a column as a number and a timestamp, reusing :func:`parse_profile_columns` output."""
    # Pattern matching is slow, so skip alphabetic values, and skip date parsing for short values.
    cell = col(name)
    non_alphabetic = when(~cell.between("A", "~"), cell)
    date_candidate = when(octet_length(cell) >= len("yyyy-MM-dd"), non_alphabetic)
    parsed = {"quantity": col("quantity_value"), "unit_price": col("price_value")}
    timestamp = (
        col("moment")
        if name == "invoice_timestamp"
        else parse_timestamp(date_candidate)
    )
    return {
        f"{name}_number": parsed.get(name, parse_number(non_alphabetic)),
        f"{name}_moment": timestamp,
    }


def _with_parsed_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        dict(pair for name in columns for pair in _parse_cell(name).items())
    )


def compute_sheet_metrics(lines: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute all per-sheet metrics that need no distinct count, in a single scan.

    Any ``extra_aggregates`` over the raw columns are computed in the same pass.
    """
    raw = lines.select("source_sheet", *BUSINESS_COLUMNS)
    parsed = parse_profile_columns(raw).drop("product", "customer", "place")
    type_counts = {}
    # Parsing all columns in one step would generate a method too large for the JVM to compile.
    parsed = add_pushdown_barrier(_with_parsed_cells(parsed, BUSINESS_COLUMNS[:4]))
    parsed = _with_parsed_cells(parsed, BUSINESS_COLUMNS[4:])
    for name in BUSINESS_COLUMNS:
        type_counts[f"{name}_kinds"] = struct(
            count(name).alias("filled_cells"),
            count(f"{name}_number").alias("number_cells"),
            count_if(is_whole(col(f"{name}_number"))).alias("integer_cells"),
            count(f"{name}_moment").alias("timestamp_cells"),
        )
    metrics = alias_columns(_additive_counts() | _date_range() | type_counts)
    return parsed.groupBy("source_sheet").agg(*metrics, *extra_aggregates)


def summarize_sheets(lines: DataFrame) -> DataFrame:
    """Return the row count, column count and date range of each sheet."""
    metrics = {"original_row_count": count("*"), **_date_range()}
    return sheet_summary_from_metrics(
        parse_profile_columns(lines)
        .groupBy("source_sheet")
        .agg(*alias_columns(metrics))
    )


def sheet_summary_from_metrics(sheet_metrics: DataFrame) -> DataFrame:
    """Derive the sheet summary from the output of :func:`compute_sheet_metrics`."""
    return sheet_metrics.select(
        col("source_sheet").alias("sheet_name"),
        col("original_row_count").alias("row_count"),
        lit(len(BUSINESS_COLUMNS)).alias("column_count"),
        *_date_range(),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each column's type per sheet, to reveal schema drift between sheets."""
    return column_types_from_metrics(compute_sheet_metrics(spread(lines)))


def column_types_from_metrics(sheet_metrics: DataFrame) -> DataFrame:
    """Infer column types from the output of :func:`compute_sheet_metrics`."""
    columns = [
        (raw_name, col(f"{name}_kinds"))
        for raw_name, name in RAW_TO_STANDARD_COLUMN.items()
    ]
    counts = sheet_metrics.select(
        "source_sheet", explode_rows(("column_name", "counts"), columns)
    )
    non_null_count = col("counts.filled_cells")
    inferred_type = when(non_null_count == 0, "empty")
    for candidate in ("integer", "number", "timestamp"):
        inferred_type = inferred_type.when(
            col(f"counts.{candidate}_cells") == non_null_count, candidate
        )
    inferred_type = inferred_type.otherwise("text").alias("kind")
    return counts.select("source_sheet", "column_name", "counts.*", inferred_type)


def compute_distinct_metrics(
    lines: DataFrame, duplicate_split: DuplicateSplit | None = None
) -> DataFrame:
    """Compute the metrics that are not additive across sheets, as a single row.

    Values that are equal in the profile are also equal after normalisation, so the candidates in
    ``duplicate_split`` include all repeated lines and products. The other counts share one scan.
    """
    duplicate_split = duplicate_split or split_duplicate_candidates(lines)
    columns = DISTINCT_COUNTS.values()
    value_counts = (
        parse_profile_columns(lines)
        .groupingSets([[column] for column in columns], *columns)
        .count()
    )
    has_multiple_lines = isnotnull("invoice") & (col("count") > 1)
    return combine_single_rows(
        value_counts.agg(
            *(count(column).alias(name) for name, column in DISTINCT_COUNTS.items()),
            count_if(_is_cancellation()).alias("cancellation_invoices"),
            count_if(has_multiple_lines).alias("invoices_with_multiple_lines"),
        ),
        grain(duplicate_split.suspects).drop("invoices_with_multiple_lines"),
        count_exact_duplicates(lines, duplicate_split),
    )


def combine_profile_metrics(
    sheet_metrics: DataFrame, distinct_metrics: DataFrame
) -> DataFrame:
    """Combine :func:`compute_sheet_metrics` and :func:`compute_distinct_metrics` into one row."""
    totals = sheet_metrics.agg(
        *(sum_or_zero(name).alias(name) for name in _additive_counts()),
        lit(len(BUSINESS_COLUMNS)).cast("bigint").alias("column_count"),
        F.min("date_min").alias("date_min"),
        F.max("date_max").alias("date_max"),
    )
    return combine_single_rows(totals, distinct_metrics)


def unpivot_profile_metrics(metrics: DataFrame) -> DataFrame:
    """Unpivot the counts of :func:`combine_profile_metrics` to one row per section and metric."""
    metric = col("metric")
    section = (
        when(metric.isin("original_row_count", "column_count"), "source")
        .when(metric.isin(*DISTINCT_COUNTS), "coverage")
        .when(metric.isin(*BUSINESS_COLUMNS), "missing_values")
        .otherwise("quality")
    )
    counts = metrics.drop("date_min", "date_max").unpivot(
        [], None, "metric", "metric_value"
    )
    return counts.select(section.alias("section"), "metric", "metric_value")


def sum_row_hashes() -> Column:
    """Return an aggregate expression that sums the hashes of the raw lines.

    Each value is length-prefixed, so shifting text between columns changes the hash.
    """
    parts = []
    for name in BUSINESS_COLUMNS:
        null_marker = when(isnull(name), "-").otherwise(":")
        parts += [octet_length(name).cast("string"), null_marker, col(name)]
    digest = sha2(concat_ws("", *parts), 256)
    # The hash is never null. Making it non-nullable stops the decimal sum evaluating it twice.
    line_hash = coalesce(conv(substring(digest, 1, 15), 16, 10).cast("bigint"), lit(0))
    return sum_or_zero(line_hash.cast("decimal(38,0)")).alias("fingerprint")


def fingerprint(lines: DataFrame, sheet_metrics: DataFrame | None = None) -> DataFrame:
    """Return the row count and sum of line hashes, independent of row order and partitioning.

    To avoid rescanning the lines, pass ``sheet_metrics`` from :func:`compute_sheet_metrics` with
    :func:`sum_row_hashes` as an extra aggregate.
    """
    if sheet_metrics is None:
        return spread(lines).agg(count("*").alias("row_count"), sum_row_hashes())
    return sheet_metrics.agg(
        sum_or_zero("original_row_count").alias("row_count"),
        sum_or_zero("fingerprint").alias("fingerprint"),
    )


def verify_fingerprint(
    lines: DataFrame, expected: int | None, sheet_metrics: DataFrame | None = None
) -> dict:
    """Compute the fingerprint; raise ``SourceChangedError`` if ``expected`` is set and differs."""
    row_count, actual = fingerprint(lines, sheet_metrics).first()
    if expected is not None and actual != expected:
        raise SourceChangedError(expected, int(actual))
    return {"row_count": row_count, "fingerprint": str(actual)}
