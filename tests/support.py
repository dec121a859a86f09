"""Test data builders and assertion helpers."""

import datetime
import json
import math
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import schema
from tillbook.queries.statements import build_statement
from tillbook.schema import FACT, FLAG_COLUMNS, RAW_TO_STANDARD_COLUMN, STAGING
from tillbook.sources.lines import RAW_DDL, standardize_columns
from tillbook.sources.settings import EXPECTED_METRIC_TYPES
from tillbook.toolkit.folders import get_current_version

day = datetime.date.fromisoformat
parse_datetime = datetime.datetime.fromisoformat


def create_arrow_table(ddl, records):
    """Build an Arrow table from dicts, or from tuples in column order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(spark, ddl, records):
    return spark.createDataFrame(
        create_arrow_table(ddl, records), StructType.fromDDL(ddl)
    )


def write_table(path, ddl, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(ddl, records), path)
    return str(path)


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def as_if_large(spark):
    """Force large-data code paths on small inputs: multiple partitions and no auto-broadcast joins."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with configured(spark, settings), patch("tillbook.toolkit.joins.BUSY_KEYS", 8):
        yield


def make_raw_line(**overrides):
    """Build a raw line from valid defaults and the given column overrides."""
    defaults = (
        "500",
        "MUG",
        "Blue mug",
        "2",
        "2024-03-01 09:30:00",
        "1.25",
        "71",
        "Norway",
    )
    return {
        "sheet_no": 1,
        "source_sheet": "s",
        **dict(zip(RAW_TO_STANDARD_COLUMN, defaults)),
        **overrides,
    }


def add_row_numbers(lines):
    return [
        {"source_row_number": row_number, **row}
        for row_number, row in enumerate(lines, start=2)
    ]


def create_raw_df(spark, lines):
    return create_df(spark, RAW_DDL, add_row_numbers(lines))


def create_standardized_df(spark, lines):
    return standardize_columns(create_raw_df(spark, lines))


def create_baseline_df(spark, *metrics):
    """Create a release baseline DataFrame from (metric, expected, tolerance) tuples."""
    records = [
        (index, "release", metric, expected, tolerance and Decimal(tolerance))
        for index, (metric, expected, tolerance) in enumerate(metrics)
    ]
    return create_df(spark, schema.ddl(EXPECTED_METRIC_TYPES), records)


def make_sale(
    invoice="1",
    at="2024-03-01",
    customer=1,
    product=1,
    location=1,
    revenue="1",
    **overrides,
):
    """Build a fact row for a single-unit sale."""
    return {
        "sales_line_id": "s:2",
        "invoice_no": str(invoice),
        "invoice_timestamp": parse_datetime(str(at)),
        "date_key": int(parse_datetime(str(at)).strftime("%Y%m%d")),
        "customer_key": customer,
        "product_key": product,
        "location_key": location,
        "quantity": 1,
        "unit_price": Decimal(revenue),
        "revenue": Decimal(revenue),
        **overrides,
    }


def create_fact_df(spark, sales):
    return create_df(spark, FACT.ddl, sales)


def make_staging_row(row=2, at="2024-03-01", **overrides):
    """Build a staging row for a valid sale, then apply the given column overrides."""
    return {
        **dict.fromkeys(FLAG_COLUMNS, False),
        "source_line_id": f"s:{row}",
        "source_sheet": "s",
        "source_row_number": row,
        "invoice_no": "1",
        "stock_code": "MUG",
        "description": "BLUE MUG",
        "quantity": 1,
        "invoice_timestamp": at and parse_datetime(at),
        "unit_price": Decimal(1),
        "customer_id": "71",
        "country": "Norway",
        "line_revenue": Decimal(1),
        "record_status": "SALE",
        **overrides,
    }


def create_staging_df(spark, lines):
    return create_df(spark, STAGING.ddl, lines)


def _sort_key(row):
    value_reprs = [
        repr(v.normalize() + 0 if isinstance(v, Decimal) else v) for v in row
    ]
    return [
        text for text, value in zip(value_reprs, row) if not isinstance(value, float)
    ], value_reprs


def rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def collect_as_dict(df, key_column, *value_columns):
    return {
        row[0]: row[1] if len(value_columns) == 1 else row[1:]
        for row in rows(df, key_column, *value_columns)
    }


def collect_single_row(df):
    (row,) = df.collect()
    return row


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats with a small tolerance."""
    actual, expected = (
        sorted(map(tuple, records), key=_sort_key) for records in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            (
                math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_expected_schema(df, query):
    """Assert that column names and types match the query's schema contract, if it has one."""
    schemas_text = (
        Path(__file__).with_name("result_columns.txt").read_text(encoding="utf-8")
    )
    expected_schemas = dict(line.split(": ") for line in schemas_text.splitlines())
    actual_schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    assert actual_schema == expected_schemas.get(query, actual_schema)


def assert_matches_sql(df, query, **tables):
    """Assert that ``df`` matches the query's SQL run on ``tables`` (DataFrames or Parquet paths)."""
    assert_expected_schema(df, query)
    with duckdb.connect() as conn:
        for name, table in tables.items():
            if isinstance(table, Path):
                conn.execute(f"CREATE VIEW {name} AS FROM '{table}'")
            else:
                conn.register(name, table.toArrow())
        expected = conn.execute(build_statement(query))
        assert df.columns == [column[0] for column in expected.description]
        assert_same_rows(df.collect(), expected.fetchall())


def current_version_path(spark, output) -> Path:
    """Return the directory of the output's current version."""
    return Path(get_current_version(spark, str(output)).path)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_output_json(spark, output, filename):
    return json.loads(
        (current_version_path(spark, output) / filename).read_text(encoding="utf-8")
    )
