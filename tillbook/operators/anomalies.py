"""Reports on data anomalies that do not fail validation but should be fixed at the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from tillbook.functions.dates import invoice_date
from tillbook.functions.numbers import money_sum
from tillbook.functions.text import line_id
from tillbook.operators import cleaning
from tillbook.schema import BUSINESS_COLUMNS, LINEAGE_COLUMNS
from tillbook.toolkit.joins import lookup_join
from tillbook.toolkit.ordering import add_running_totals
from tillbook.toolkit.reshape import explode_rows


def find_unparseable_cells(raw_df: DataFrame) -> DataFrame:
    """Return each unparseable quantity, price or date value with its count and first line ID."""

    def value_if_unparseable(name: str) -> Column:
        return when(cleaning.COLUMN_PARSERS[name](col(name)).isNull(), col(name))

    cells = [(name, value_if_unparseable(name)) for name in cleaning.TYPED_COLUMNS]
    return (
        raw_df.select(*LINEAGE_COLUMNS, explode_rows(("column_name", "cell"), cells))
        .filter(isnotnull("cell"))
        .groupBy("column_name", "cell")
        .agg(
            count("*").alias("line_count"),
            F.min(struct(*LINEAGE_COLUMNS)).alias("first"),
        )
        .select("*", "first.*")
        .select("column_name", "cell", "line_count", line_id().alias("first_line_id"))
    )


def sheet_overlap(raw_df: DataFrame) -> DataFrame:
    """Count the duplicate rows in each sheet, grouped by the sheet of their first occurrence.

    Many cross-sheet duplicates indicate that exports overlap or that one was delivered twice.
    This takes one scan and materializes nothing. Duplicates are aggregated per sheet first, so
    even the most repeated line contributes only one row per sheet to a window partition.
    """
    first_sheet = F.min(struct("sheet_no", "source_sheet")).over(
        Window.partitionBy("cells")
    )
    retained_count = (col("source_sheet") == col("original_sheet")).cast("int")
    # Group by a hash, which is much narrower than the eight business columns.
    row_hash = unhex(sha2(to_json(struct(*BUSINESS_COLUMNS)), 256))
    return (
        cleaning.parse_lines(raw_df)
        .groupBy(row_hash.alias("cells"), "source_sheet")
        .agg(F.min("sheet_no").alias("sheet_no"), count("*").alias("lines"))
        .withColumn("original_sheet", first_sheet["source_sheet"])
        .filter(col("lines") > retained_count)
        .groupBy("source_sheet", "original_sheet")
        .agg(F.sum(col("lines") - retained_count).alias("copied_lines"))
    )


def find_invoice_conflicts(fact: DataFrame) -> DataFrame:
    """Return invoices whose lines have more than one customer, location or date.

    These explain why order counts by customer, country or month can sum to more than the total.
    """
    header_columns = {
        "several_customers": col("customer_key"),
        "several_locations": col("location_key"),
        "several_days": invoice_date(),
    }
    invoices = fact.groupBy("invoice_no").agg(
        *(
            (F.min(x) < F.max(x)).eqNullSafe(True).alias(name)
            for name, x in header_columns.items()
        ),
        count("*").alias("sales_lines"),
        money_sum("revenue").alias("revenue"),
    )
    return invoices.filter(greatest(*header_columns))


def find_price_outliers(fact: DataFrame, factor: int = 5) -> DataFrame:
    """Return sales priced at least ``factor`` times above or below the product's median price.

    The median is exact and uses the lower middle value for an even number of lines. It is robust
    to a few misplaced decimal points.
    """
    price = col("unit_price")
    median_price = col("usual_price")
    priced_sales = fact.filter(isnotnull("product_key") & (price > 0))
    histogram = priced_sales.groupBy("product_key", "unit_price").agg(
        count("*").alias("lines")
    )
    cumulative = add_running_totals(
        histogram, [price], {"lines": col("lines")}, by=["product_key"]
    )
    medians = (
        cumulative.filter(2 * col("lines_so_far") >= col("lines_total"))
        .groupBy("product_key")
        .agg(F.min(price).alias("usual_price"))
    )
    return (
        lookup_join(priced_sales, medians, "product_key")
        .filter((price >= median_price * factor) | (price * factor <= median_price))
        .select("sales_line_id", "product_key", "quantity", "unit_price", "usual_price")
    )
