"""Product analyses: ABC classification, description history and families of related stock codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from tillbook.functions.numbers import money_sum, money_sum_or_zero, safe_divide
from tillbook.operators.cleaning import is_sale
from tillbook.schema import NO_DESCRIPTION
from tillbook.toolkit.components import connected_components
from tillbook.toolkit.joins import lookup_join
from tillbook.toolkit.ordering import assign_run_ids, add_running_totals
from tillbook.toolkit.reshape import explode_rows, union_by_name
from tillbook.toolkit.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of the
# products ranked above it.
ABC_THRESHOLDS = {"A": 80, "B": 95, "C": 100}
SALE_SORT_COLUMNS = (
    "invoice_timestamp",
    "source_sheet",
    "source_row_number",
    "description",
)


def abc_classes(fact: DataFrame) -> DataFrame:
    """Return the rank, cumulative share and ABC class of each product with positive revenue."""
    revenue = col("revenue")
    products = (
        fact.filter(isnotnull("product_key"))
        .groupBy("product_key")
        .agg(money_sum(revenue).alias("revenue"))
        .filter(revenue > 0)
    )
    running_totals = add_running_totals(
        products,
        [revenue.desc(), "product_key"],
        {"products": lit(1), "revenue": revenue},
    )
    cumulative_revenue = col("revenue_so_far")
    total = col("revenue_total")
    classes = [
        when((cumulative_revenue - revenue) * 100 < total * percent, name)
        for name, percent in ABC_THRESHOLDS.items()
    ]
    return running_totals.select(
        "product_key",
        "revenue",
        col("products_so_far").alias("revenue_position"),
        safe_divide(revenue, total).alias("revenue_share"),
        safe_divide(cumulative_revenue, total).alias("cumulative_share"),
        coalesce(*classes).alias("abc_class"),
    )


def _has_description() -> Column:
    return col("description") != NO_DESCRIPTION


def description_history(staging: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per stock code and continuous run of a description."""
    described_sales = staging.filter(is_sale() & _has_description()).dropna(
        subset=["stock_code", "invoice_timestamp"]
    )
    runs = _collapse_description_runs(
        described_sales.select("stock_code", *SALE_SORT_COLUMNS)
    )
    versioned = assign_run_ids(
        runs, ["stock_code"], SALE_SORT_COLUMNS, "description", "version"
    )
    # Emit each row twice: for its own version, and as a candidate valid_to for the previous one.
    version = col("version")
    start = col("invoice_timestamp")
    version_bounds = explode_rows(
        ("version", "description", "valid_from", "valid_to", "lines"),
        [
            (version, col("description"), start, None, col("lines")),
            (version - 1, None, None, start, 0),
        ],
    )
    return (
        versioned.select("stock_code", version_bounds)
        .filter(version > 0)
        .groupBy("stock_code", "version")
        .agg(
            F.max("description").alias("description"),
            F.min("valid_from").alias("valid_from"),
            F.min("valid_to").alias("valid_to"),
            F.min("valid_to").isNull().alias("is_current"),
            F.sum("lines").alias("sales_lines"),
        )
    )


def _collapse_description_runs(sales: DataFrame) -> DataFrame:
    """Pre-aggregate sales into runs of one description to reduce the rows that need sorting.

    Most codes have one description, or two that do not overlap in time, and collapse to one row
    per description.
    """
    start = col("invoice_timestamp")
    line_count = count("*").alias("lines")
    spans = materialize(
        sales.groupBy("stock_code", "description").agg(
            F.min(start).alias("invoice_timestamp"),
            F.max(start).alias("end"),
            line_count,
        )
    )
    description_count = count("*")
    may_overlap = (description_count > 2) | (
        (description_count == 2) & (F.min("end") >= F.max(start))
    )
    overlap_candidates = (
        spans.groupBy("stock_code").agg(may_overlap.alias("tangled")).filter("tangled")
    )
    return union_by_name(
        lookup_join(sales, overlap_candidates, "stock_code", "inner")
        .groupBy("stock_code", *SALE_SORT_COLUMNS)
        .agg(line_count),
        lookup_join(spans, overlap_candidates, "stock_code")
        .filter(isnull("tangled"))
        .drop("end", "tangled"),
    )


def product_families(staging: DataFrame) -> DataFrame:
    """Group stock codes that share a description, directly or transitively.

    Each code is linked only to the smallest code for each of its descriptions. This gives the same
    connected components as linking every pair, with only one edge per code and description.
    """
    code_descriptions = materialize(
        staging.filter(is_sale() & isnotnull("stock_code"))
        .groupBy("stock_code", "description")
        .agg(F.sum("line_revenue").alias("revenue"))
    )
    shared_descriptions = (
        code_descriptions.filter(_has_description())
        .groupBy("description")
        .agg(F.min("stock_code").alias("first_code"), count("*").alias("codes"))
        .filter(col("codes") > 1)
    )
    edges = lookup_join(
        code_descriptions, shared_descriptions, "description", "inner"
    ).select("stock_code", "first_code")
    components = connected_components(edges.toDF("a", "b")).toDF("stock_code", "family")
    code_revenue = code_descriptions.groupBy("stock_code").agg(
        F.sum("revenue").alias("revenue")
    )
    codes = materialize(
        code_revenue.join(components, "stock_code", "left").withColumn(
            "family", coalesce("family", "stock_code")
        )
    )
    families = codes.groupBy("family").agg(
        F.min("stock_code").alias("family_code"),
        count("*").alias("family_size"),
        money_sum_or_zero("revenue").alias("family_revenue"),
    )
    return lookup_join(codes.select("stock_code", "family"), families, "family").drop(
        "family"
    )
