"""Column names, constants and table definitions shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

# Maps each source sheet header to its standard column name.
HEADER_TO_COLUMN = {
    "Invoice": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_timestamp",
    "Price": "unit_price",
    "Customer ID": "customer_id",
    "Country": "country",
}
# Raw tables use the same headers, lowercased and with spaces replaced by underscores.
RAW_TO_STANDARD_COLUMN = {
    header.lower().replace(" ", "_"): name for header, name in HEADER_TO_COLUMN.items()
}
BUSINESS_COLUMNS = tuple(HEADER_TO_COLUMN.values())
# Lineage columns identify a line's source. Sorting by all three restores workbook order.
LINEAGE_TYPES = {
    "sheet_no": "bigint",
    "source_sheet": "string",
    "source_row_number": "bigint",
}
LINEAGE_COLUMNS = tuple(LINEAGE_TYPES)

SALE = "SALE"
CANCELLATION = "CANCELLATION"
RETURN = "RETURN"
# Maps each flag that excludes a line from sales to its status, in order of precedence.
STATUS_BY_FLAG = {
    "cancellation_flag": CANCELLATION,
    "return_flag": RETURN,
    "missing_required_flag": "MISSING_REQUIRED",
    "invalid_quantity_flag": "INVALID_QUANTITY",
    "invalid_price_flag": "INVALID_PRICE",
}
STATUSES = (SALE, *STATUS_BY_FLAG.values())

# Placeholders for missing values, and the invoice number prefix for cancellations.
NO_DESCRIPTION = "[NO DESCRIPTION]"
UNKNOWN_CUSTOMER_ID = "[UNKNOWN]"
UNKNOWN_CUSTOMER_KEY = 0
ALL = "[ALL]"
CANCELLATION_PREFIX = "C"
HOME_COUNTRY = "United Kingdom"

PASS = "PASS"
FAIL = "FAIL"

# Row counts recorded in the load audit for each sheet.
AUDIT_METRICS = (
    "starting_row_count",
    "duplicate_rows_removed",
    "cleaned_staging_row_count",
    "analytical_sales_row_count",
)


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition: its schema and the constraints that Parquet cannot enforce.

    ``name`` is the table name published by a build; ``stored_name`` is its name in an unversioned
    folder of Parquet tables migrated from another loader.
    """

    name: str
    stored_name: str
    types: dict[str, str]
    nullable: tuple[str, ...] = ()
    primary_key: str | None = None
    natural_key: str | None = None
    positive: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ddl(self.types)


def ddl(column_types: dict[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


STAGING = Table(
    "staging_clean",
    "stored_staging",
    {
        "source_line_id": "string",
        "source_sheet": "string",
        "source_row_number": "bigint",
        "invoice_no": "string",
        "stock_code": "string",
        "description": "string",
        "quantity": "bigint",
        "invoice_timestamp": "timestamp_ntz",
        "unit_price": "decimal(18,4)",
        "customer_id": "string",
        "country": "string",
        "line_revenue": "decimal(20,4)",
        "cancellation_flag": "boolean",
        "return_flag": "boolean",
        "invalid_quantity_flag": "boolean",
        "invalid_price_flag": "boolean",
        "missing_required_flag": "boolean",
        "customer_missing_flag": "boolean",
        "description_missing_flag": "boolean",
        "record_status": "string",
    },
    nullable=(*BUSINESS_COLUMNS, "line_revenue"),
)
FLAG_COLUMNS = tuple(name for name in STAGING.columns if name.endswith("_flag"))

FACT = Table(
    "fact_sales",
    "stored_fact",
    {
        "sales_line_id": "string",
        "invoice_no": "string",
        "invoice_timestamp": "timestamp_ntz",
        "date_key": "bigint",
        "customer_key": "bigint",
        "product_key": "bigint",
        "location_key": "bigint",
        "quantity": "bigint",
        "unit_price": "decimal(18,4)",
        "revenue": "decimal(20,4)",
    },
    positive=("quantity", "unit_price", "revenue"),
)
DATES = Table(
    "dim_date",
    "stored_dates",
    {
        "date_key": "bigint",
        "date": "date",
        "day": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "weekday_name": "string",
        "is_weekend": "boolean",
    },
    primary_key="date_key",
)
CUSTOMERS = Table(
    "dim_customer",
    "stored_customers",
    {"customer_key": "bigint", "customer_id": "string", "customer_type": "string"},
    primary_key="customer_key",
    natural_key="customer_id",
)
PRODUCTS = Table(
    "dim_product",
    "stored_products",
    {
        "product_key": "bigint",
        "stock_code": "string",
        "product_description": "string",
        "first_sale_date": "date",
        "last_sale_date": "date",
    },
    primary_key="product_key",
    natural_key="stock_code",
)
LOCATIONS = Table(
    "dim_location",
    "stored_locations",
    {"location_key": "bigint", "country": "string"},
    primary_key="location_key",
    natural_key="country",
)
AUDIT = Table(
    "load_audit",
    "stored_audit",
    {"source_sheet": "string", "metric": "string", "metric_value": "string"},
)

DIMENSIONS = (DATES, CUSTOMERS, PRODUCTS, LOCATIONS)
STAR_TABLES = (FACT, *DIMENSIONS)
MODEL_TABLES = (STAGING, *STAR_TABLES)
WAREHOUSE_TABLES = (*MODEL_TABLES, AUDIT)
