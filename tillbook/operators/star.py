"""The star schema: four dimensions and the sales fact, built from the SALE rows of staging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    dayofmonth,
    isnull,
    lit,
    month,
    quarter,
    raise_error,
    struct,
    weekday,
    when,
    year,
)

from tillbook.functions.dates import date_key, invoice_date
from tillbook.functions.text import concat_text
from tillbook.schema import (
    CUSTOMERS,
    FACT,
    LOCATIONS,
    PRODUCTS,
    UNKNOWN_CUSTOMER_ID,
    UNKNOWN_CUSTOMER_KEY,
    Table,
)
from tillbook.toolkit.joins import lookup_join, lookup_join_all
from tillbook.toolkit.ordering import dense_keys
from tillbook.toolkit.reshape import build_date_spine, create_literal_df, union_by_name

SATURDAY = 5
# The staging columns needed to build a fact row.
FACT_SOURCE_COLUMNS = (
    "source_line_id",
    "invoice_no",
    "invoice_timestamp",
    "customer_id",
    "stock_code",
    "country",
    "quantity",
    "unit_price",
    "line_revenue",
)


def is_identified() -> Column:
    """Return whether a fact row belongs to a known customer rather than the unknown member."""
    return col("customer_key") != UNKNOWN_CUSTOMER_KEY


def derive_date_attributes(dates: DataFrame) -> DataFrame:
    """Derive the date dimension attributes for each ``date``."""
    return dates.select(
        date_key(col("date")).alias("date_key"),
        "date",
        dayofmonth("date").alias("day"),
        month("date").alias("month"),
        date_format("date", "MMMM").alias("month_name"),
        quarter("date").alias("quarter"),
        year("date").alias("year"),
        date_format("date", "EEEE").alias("weekday_name"),
        (weekday("date") >= SATURDAY).alias("is_weekend"),
    )


def dim_date(sales: DataFrame) -> DataFrame:
    """Build the date dimension from the first sale to the last, including days without sales."""
    return derive_date_attributes(build_date_spine(sales, invoice_date(), "date"))


def product_members(sales: DataFrame) -> DataFrame:
    """Return each stock code with its latest description and its first and last sale dates."""
    last_sale = F.max(
        struct("invoice_timestamp", "source_sheet", "source_row_number", "description")
    )
    return sales.groupBy("stock_code").agg(
        last_sale["description"].alias("product_description"),
        F.min(invoice_date()).alias("first_sale_date"),
        F.max(invoice_date()).alias("last_sale_date"),
    )


def customer_members(sales: DataFrame) -> DataFrame:
    """Return the distinct identified customers."""
    customer_ids = sales.select("customer_id").dropna().distinct()
    return customer_ids.withColumn("customer_type", lit("IDENTIFIED"))


def location_members(sales: DataFrame) -> DataFrame:
    return sales.select("country").distinct()


def assign_surrogate_keys(
    members: DataFrame, dimension: Table, after: Column | int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys to members in natural key order."""
    return dense_keys(members, dimension.natural_key, dimension.primary_key, after)


def dim_product(sales: DataFrame) -> DataFrame:
    return assign_surrogate_keys(product_members(sales), PRODUCTS)


def dim_location(sales: DataFrame) -> DataFrame:
    return assign_surrogate_keys(location_members(sales), LOCATIONS)


def dim_customer(sales: DataFrame) -> DataFrame:
    """Build the customer dimension, including the unknown member that anonymous sales reference.

    Fails if a real customer has the unknown member's id, as the two would be indistinguishable.
    """
    customer_id = col("customer_id")
    reserved_id_error = raise_error(
        f"a real customer has the reserved id {UNKNOWN_CUSTOMER_ID}"
    )
    members = customer_members(sales).withColumn(
        "customer_id",
        when(customer_id == UNKNOWN_CUSTOMER_ID, reserved_id_error).otherwise(
            customer_id
        ),
    )
    return union_by_name(
        unknown_customer(sales.sparkSession), assign_surrogate_keys(members, CUSTOMERS)
    )


def unknown_customer(spark: SparkSession) -> DataFrame:
    unknown_row = (UNKNOWN_CUSTOMER_KEY, UNKNOWN_CUSTOMER_ID, "ANONYMOUS")
    return create_literal_df(spark, CUSTOMERS.types, [unknown_row])


def build_key_lookup(members: DataFrame, dimension: Table, strict: bool) -> DataFrame:
    """Map each natural key to one surrogate key.

    A duplicate natural key is an error if ``strict``; otherwise the smallest surrogate key is used.
    """
    surrogate_key = F.min(dimension.primary_key)
    if strict:
        error_message = concat_text(
            f"{dimension.name} lists '", col(dimension.natural_key), "' twice"
        )
        surrogate_key = when(count("*") > 1, raise_error(error_message)).otherwise(
            surrogate_key
        )
    return members.groupBy(dimension.natural_key).agg(
        surrogate_key.alias(dimension.primary_key)
    )


def fact_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    locations: DataFrame,
    strict: bool = True,
) -> DataFrame:
    """Build one fact row per sale with its four foreign keys. Lookups never drop or fan out rows."""
    dimensions = {LOCATIONS: locations, CUSTOMERS: customers, PRODUCTS: products}
    key_lookups = {
        table.natural_key: build_key_lookup(members, table, strict)
        for table, members in dimensions.items()
    }
    derived_columns = {
        "sales_line_id": col("source_line_id"),
        "date_key": date_key(invoice_date()),
        "customer_key": when(isnull("customer_id"), UNKNOWN_CUSTOMER_KEY).otherwise(
            col("customer_key")
        ),
        "revenue": col("line_revenue"),
    }
    return (
        lookup_join_all(sales, key_lookups)
        .withColumns(derived_columns)
        .select(*FACT.columns)
    )


def with_date(df: DataFrame, dates: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``date`` by joining the date dimension on ``date_key``."""
    return lookup_join(df, dates.select("date_key", "date"), "date_key", how)


def with_country(df: DataFrame, locations: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``country`` by joining the location dimension on ``location_key``."""
    return lookup_join(
        df, locations.select("location_key", "country"), "location_key", how
    )
