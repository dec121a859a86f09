"""Queries for the individual steps that clean the raw lines and build the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.text import line_id
from tillbook.operators import cleaning, star
from tillbook.plans.clean import clean_lines, quarantine_exceptions
from tillbook.queries.inputs import invoice_lines
from tillbook.schema import FLAG_COLUMNS
from tillbook.toolkit.parallel import run_concurrently
from tillbook.toolkit.scratch import materialize, create_scratch_dir

SOURCE_POSITION_COLUMNS = ("source_sheet", "source_row_number")


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized identifier and text columns of each raw line."""
    normalized_df = cleaning.normalize(invoice_lines(spark, data_dir))
    return normalized_df.select(*SOURCE_POSITION_COLUMNS, *cleaning.TEXT_COLUMNS)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the quantity, price and timestamp of each raw line; unparseable values become null."""
    typed_df = cleaning.coerce(invoice_lines(spark, data_dir))
    return typed_df.select(*SOURCE_POSITION_COLUMNS, *cleaning.TYPED_COLUMNS)


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each line, with the number of duplicates removed."""
    deduplicated_df = cleaning.deduplicate(
        cleaning.parse_lines(invoice_lines(spark, data_dir))
    )
    return deduplicated_df.select(
        line_id().alias("source_line_id"),
        *SOURCE_POSITION_COLUMNS,
        "duplicates_removed",
    )


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven data quality flags and the record status of each deduplicated line."""
    staging_df = cleaning.clean(invoice_lines(spark, data_dir))
    return staging_df.select("source_line_id", *FLAG_COLUMNS, "record_status")


def staging_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stage, write all its outputs and return the staging table."""
    return clean_lines(invoice_lines(spark, data_dir), create_scratch_dir(spark))


def exception_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that are not valid sales and return them read back from the output."""
    return quarantine_exceptions(
        invoice_lines(spark, data_dir), create_scratch_dir(spark)
    )


def _compute_cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = invoice_lines(spark, data_dir)
    return cleaning.compute_load_counts(
        cleaning.count_rows_by_sheet(lines_df), cleaning.clean(lines_df)
    )


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary that reconciles the cleaning counts to the raw line count."""
    return cleaning.cleaning_summary(_compute_cleaning_counts(spark, data_dir))


def record_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned lines by record status."""
    return cleaning.status_counts(cleaning.clean(invoice_lines(spark, data_dir)))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, duplicate, staged and sales line counts for each sheet."""
    return cleaning.build_load_audit(_compute_cleaning_counts(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per day from the first sale to the last."""
    classified_df = cleaning.classify_raw_lines(invoice_lines(spark, data_dir))
    return star.dim_date(cleaning.filter_sales(classified_df))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with dense keys and an unknown member for anonymous sales."""
    return star.dim_customer(
        cleaning.get_sale_customer_ids(invoice_lines(spark, data_dir))
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, with a dense surrogate key for each country."""
    classified_df = cleaning.classify_raw_lines(invoice_lines(spark, data_dir))
    return star.dim_location(cleaning.filter_sales(classified_df))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with dense keys, latest description and first/last sale dates."""
    return star.dim_product(
        cleaning.filter_sales(cleaning.clean(invoice_lines(spark, data_dir)))
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per valid, deduplicated line, with four dimension keys."""
    sales_df = materialize(
        cleaning.filter_sales(cleaning.clean(invoice_lines(spark, data_dir))).drop(
            *FLAG_COLUMNS
        )
    )
    dimensions = run_concurrently(
        spark,
        lambda: star.dim_customer(sales_df),
        lambda: star.dim_product(sales_df),
        lambda: star.dim_location(sales_df),
    )
    return star.fact_sales(sales_df, *dimensions)
