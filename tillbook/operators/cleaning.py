"""Transform raw lines into the staging table: normalize, cast, deduplicate and classify.

The order matters. Deduplication runs after normalization, because duplicates are often formatted
differently, and before descriptions are imputed or quantities rounded, because both can make
distinct rows identical. Invalid rows are flagged, never dropped.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillbook.functions.dates import invoice_date
from tillbook.functions.numbers import money_sum_or_zero, sum_or_zero
from tillbook.functions.parsing import parse_number, parse_timestamp
from tillbook.functions.text import line_id, normalize_identifier, normalize_text
from tillbook.schema import (
    AUDIT_METRICS,
    BUSINESS_COLUMNS,
    CANCELLATION_PREFIX,
    LINEAGE_COLUMNS,
    NO_DESCRIPTION,
    SALE,
    STAGING,
    STATUS_BY_FLAG,
)
from tillbook.sources.lines import spread
from tillbook.toolkit.reshape import alias_columns, union_by_name
from tillbook.toolkit.sieve import DuplicateSplit, sift

COLUMN_PARSERS = {
    "invoice_no": normalize_identifier,
    "stock_code": normalize_identifier,
    "description": partial(normalize_text, uppercase=True),
    "quantity": parse_number,
    "invoice_timestamp": parse_timestamp,
    "unit_price": parse_number,
    "customer_id": partial(normalize_identifier, uppercase=False),
    "country": normalize_text,
}
TEXT_COLUMNS = ("invoice_no", "stock_code", "description", "customer_id", "country")
TYPED_COLUMNS = ("quantity", "unit_price", "invoice_timestamp")
REQUIRED_COLUMNS = ("invoice_no", "stock_code", "invoice_timestamp", "country")
STATUS_INPUT_COLUMNS = (*REQUIRED_COLUMNS, "quantity", "unit_price")
OPTIONAL_COLUMNS = ("description", "customer_id")

# Maps each cleaning summary counter to the flag column it counts.
FLAG_COUNTERS = {
    "description_values_imputed": "description_missing_flag",
    "customer_ids_left_missing": "customer_missing_flag",
    "cancellation_rows": "cancellation_flag",
    "return_rows": "return_flag",
    "invalid_quantity_rows": "invalid_quantity_flag",
    "invalid_price_rows": "invalid_price_flag",
    "missing_required_rows": "missing_required_flag",
}


def is_sale() -> Column:
    return col("record_status") == SALE


def _parse_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({name: COLUMN_PARSERS[name](col(name)) for name in columns})


def normalize(df: DataFrame) -> DataFrame:
    """Normalize the five text columns, preserving the case of customer IDs and countries."""
    return _parse_columns(df, TEXT_COLUMNS)


def coerce(df: DataFrame) -> DataFrame:
    """Parse quantity, price and timestamp from strings. Unparseable values become null."""
    return _parse_columns(df, TYPED_COLUMNS)


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a single-row generator to block predicate pushdown.

    Otherwise Spark rewrites downstream filters in terms of the raw strings, which repeats the
    parsing for every column reference.
    """
    return df.select(inline(array(struct("*"))))


def parse_lines(raw_df: DataFrame) -> DataFrame:
    """Normalize and cast all raw lines, parsing each value exactly once."""
    return add_pushdown_barrier(_parse_columns(spread(raw_df), BUSINESS_COLUMNS))


def deduplicate(parsed_df: DataFrame) -> DataFrame:
    """Keep each line's first occurrence in workbook order and add a ``duplicates_removed`` count.

    Uses an aggregation rather than a window to avoid skew: a line with billions of duplicates is
    combined map-side instead of being shuffled to one task. Spark uses a sort-based aggregate here,
    so grouping by timestamp first orders the output and lets date filters skip most of a file.
    """
    other_columns = [name for name in BUSINESS_COLUMNS if name != "invoice_timestamp"]
    groups = parsed_df.groupBy("invoice_timestamp", *other_columns).agg(
        F.min(struct(*LINEAGE_COLUMNS)).alias("first"),
        (count("*") - 1).alias("duplicates_removed"),
    )
    return groups.select("first.*", *BUSINESS_COLUMNS, "duplicates_removed")


def classify(parsed_df: DataFrame) -> DataFrame:
    """Add seven independent quality flags and the ``record_status`` derived from them."""
    informational_flags = {
        "customer_missing_flag": isnull("customer_id"),
        "description_missing_flag": isnull("description"),
    }
    return _with_status(parsed_df).withColumns(informational_flags)


def _with_status(parsed_df: DataFrame) -> DataFrame:
    """Add the five flags that exclude a line from sales, and its ``record_status``."""
    quantity = col("quantity")

    def is_true(condition: Column) -> Column:
        return condition.eqNullSafe(True)

    flags = {
        "cancellation_flag": is_true(col("invoice_no").startswith(CANCELLATION_PREFIX)),
        "return_flag": is_true(quantity < 0),
        "invalid_quantity_flag": ~is_true((quantity > 0) & is_whole(quantity)),
        "invalid_price_flag": ~is_true(col("unit_price") > 0),
        "missing_required_flag": reduce(or_, map(isnull, REQUIRED_COLUMNS)),
    }
    return parsed_df.withColumns(flags).withColumn("record_status", status_from_flags())


def status_from_flags() -> Column:
    status_cases = [when(col(flag), status) for flag, status in STATUS_BY_FLAG.items()]
    return coalesce(*status_cases, lit(SALE))


def classify_raw_lines(raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the status of every raw line, including duplicates, and the columns that determine it.

    ``passthrough_columns`` are included unchanged. This needs no shuffle and reads no other
    columns, so it suits queries whose results are unaffected by duplicates.
    """
    selected_df = spread(raw_df).select(*STATUS_INPUT_COLUMNS, *passthrough_columns)
    return _with_status(
        add_pushdown_barrier(_parse_columns(selected_df, STATUS_INPUT_COLUMNS))
    )


def get_sale_customer_ids(raw_df: DataFrame) -> DataFrame:
    """Return the ``customer_id`` of every valid sale in the raw lines, including duplicates."""
    sales_df = filter_sales(classify_raw_lines(raw_df, "customer_id"))
    return _parse_columns(sales_df, ["customer_id"]).select("customer_id")


def is_whole(number: Column) -> Column:
    return number == number.cast("bigint")


def line_revenue() -> Column:
    """Return quantity times price to 4 decimal places, or null on null input or overflow."""
    return (col("quantity") * col("unit_price")).try_cast(STAGING.types["line_revenue"])


def to_staging(parsed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Map parsed lines one-to-one to the staging schema, plus any ``passthrough_columns``."""
    derived_columns = {
        "source_line_id": line_id(),
        "description": coalesce("description", lit(NO_DESCRIPTION)),
        "line_revenue": line_revenue(),
        "quantity": bround("quantity").cast("bigint"),
    }
    return (
        classify(parsed_df)
        .withColumns(derived_columns)
        .select(*STAGING.columns, *passthrough_columns)
    )


def split_duplicate_candidates(raw_df: DataFrame) -> DuplicateSplit:
    """Split off the raw lines that may share a normalized invoice number and stock code.

    These candidates include every duplicate, regardless of its raw formatting.
    """
    keys = [COLUMN_PARSERS[name](col(name)) for name in ("invoice_no", "stock_code")]
    return sift(spread(raw_df), *keys)


def clean(
    raw_df: DataFrame, duplicate_split: DuplicateSplit | None = None
) -> DataFrame:
    """Build the staging table from raw lines, reusing ``duplicate_split`` if given.

    Only the candidates from :func:`split_duplicate_candidates` are shuffled and compared. The other
    rows keep their data locality, which also makes them cheaper to store and to sort later.
    """
    unique_df, candidates_df = duplicate_split or split_duplicate_candidates(raw_df)
    deduplicated_df = deduplicate(parse_lines(candidates_df))
    return union_by_name(
        to_staging(parse_lines(unique_df)), to_staging(deduplicated_df)
    )


def filter_sales(staging: DataFrame) -> DataFrame:
    """Return the valid sales, which belong in the fact table."""
    return staging.filter(is_sale())


def filter_exceptions(staging: DataFrame) -> DataFrame:
    """Return the lines that are excluded from sales and kept for inspection."""
    return staging.filter(~is_sale())


def clean_exceptions(raw_df: DataFrame) -> DataFrame:
    """Return the same rows as ``filter_exceptions(clean(raw_df))``.

    Duplicates share the same status, so sales can be filtered out before deduplication.
    """
    exceptions_df = filter_exceptions(
        classify_raw_lines(raw_df, *LINEAGE_COLUMNS, *OPTIONAL_COLUMNS)
    )
    return to_staging(deduplicate(_parse_columns(exceptions_df, OPTIONAL_COLUMNS)))


def status_counts(staging: DataFrame) -> DataFrame:
    return staging.groupBy("record_status").agg(count("*").alias("row_count"))


def count_rows_by_sheet(raw_df: DataFrame) -> DataFrame:
    return raw_df.groupBy("source_sheet").agg(count("*").alias("original_row_count"))


def compute_load_counts(raw_counts: DataFrame, staging: DataFrame) -> DataFrame:
    """Compute load reconciliation counts from one staging scan and :func:`count_rows_by_sheet`.

    Returns one row per sheet, status and day, plus one null-status row per sheet with its raw count.
    """
    staging_counts = staging.groupBy(
        "source_sheet", "record_status", invoice_date().alias("day")
    ).agg(
        count("*").alias("lines"),
        *(count_if(flag).alias(counter) for counter, flag in FLAG_COUNTERS.items()),
        F.min("invoice_timestamp").alias("earliest"),
        F.max("invoice_timestamp").alias("latest"),
        F.sum("line_revenue").alias("revenue"),
    )
    return union_by_name(
        staging_counts,
        raw_counts.select("source_sheet", col("original_row_count").alias("lines")),
    )


def _count_lines_if(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("lines")))


def _audit_counts() -> dict[str, Column]:
    raw_count = _count_lines_if(isnull("record_status"))
    staging_count = _count_lines_if(isnotnull("record_status"))
    return dict(
        zip(
            AUDIT_METRICS,
            (
                raw_count,
                raw_count - staging_count,
                staging_count,
                _count_lines_if(is_sale()),
            ),
        )
    )


def cleaning_summary(load_counts: DataFrame) -> DataFrame:
    """Return a single-row summary of raw, duplicate, staged, sale, flagged and imputed lines."""
    return load_counts.agg(
        *alias_columns(_audit_counts()),
        _count_lines_if(~is_sale()).alias("excluded_from_analytical_sales"),
        *(sum_or_zero(counter).alias(counter) for counter in FLAG_COUNTERS),
        F.min(when(is_sale(), col("earliest"))).alias("sales_date_min"),
        F.max(when(is_sale(), col("latest"))).alias("sales_date_max"),
        money_sum_or_zero(when(is_sale(), col("revenue"))).alias("sales_revenue"),
    )


def build_load_audit(load_counts: DataFrame) -> DataFrame:
    """Build the audit table of raw, duplicate, staging and sales row counts for each sheet."""
    return unpivot_audit_counts(
        load_counts.groupBy("source_sheet").agg(*alias_columns(_audit_counts()))
    )


def unpivot_audit_counts(sheet_counts: DataFrame) -> DataFrame:
    """Unpivot per-sheet counts into the audit table format of one row per sheet and metric."""
    unpivoted_df = sheet_counts.unpivot(
        "source_sheet", list(AUDIT_METRICS), "metric", "metric_value"
    )
    return unpivoted_df.withColumn("metric_value", col("metric_value").cast("string"))
