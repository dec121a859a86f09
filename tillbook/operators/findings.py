"""Summaries of the analyses: a KPI extract and five findings with metrics and caveats."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, format_number, when

from tillbook.functions.text import concat_text
from tillbook.operators import analyses
from tillbook.toolkit.reshape import explode_rows, combine_single_rows

FINDING_COLUMNS = (
    "finding_id",
    "subject",
    "metric",
    "metric_display",
    "what",
    "source_query",
    "business_relevance",
    "limitation",
)
INSUFFICIENT_DATA_MESSAGE = "The warehouse holds too few sales to work out this figure."


@dataclass(frozen=True)
class Finding:
    """A business finding. ``display`` is null if any metric it references is null."""

    finding_id: str
    source_query: str
    metric: Column
    display: Column
    what: Column
    business_relevance: str
    limitation: str
    subject: Column | None = None

    def cells(self) -> tuple:
        has_data = self.display.isNotNull()
        return (
            self.finding_id,
            when(has_data, self.subject).cast("string"),
            when(has_data, self.metric).cast("double"),
            self.display,
            when(has_data, self.what).otherwise(INSUFFICIENT_DATA_MESSAGE),
            self.source_query,
            self.business_relevance,
            self.limitation,
        )


def _format_percent(share_col: str) -> Column:
    return concat_text(
        F.round(col(share_col).cast("decimal(32,6)") * 100, 1).cast("string"), "%"
    )


def _format_gbp(amount_col: str) -> Column:
    return concat_text("£", format_number(amount_col, 2))


def _format_count(count_col: str) -> Column:
    return format_number(count_col, 0)


def _format_revenue_share(share_col: str, revenue_col: str) -> Column:
    return concat_text(
        _format_percent(share_col),
        " of valid revenue (",
        _format_gbp(revenue_col),
        ").",
    )


def _build_findings() -> list[Finding]:
    month = date_format("month_start", "MMMM yyyy")
    repeat_rate = _format_percent("repeat_customer_rate")
    repeat_counts = concat_text(
        _format_count("repeat_customers"), " of ", _format_count("identified_customers")
    )
    return [
        Finding(
            "geographic_concentration",
            source_query="top_country",
            subject=col("country"),
            metric=col("revenue_share"),
            display=_format_revenue_share("revenue_share", "revenue"),
            what=concat_text(
                "No country brings in more revenue than ", col("country"), "."
            ),
            business_relevance="The larger this share, the more one market decides the year.",
            limitation="Countries are taken as typed on the invoice, and revenue is not margin.",
        ),
        Finding(
            "customer_concentration",
            source_query="revenue_concentration",
            metric=col("top_10_customer_share"),
            display=_format_revenue_share(
                "top_10_customer_share", "top_10_customer_revenue"
            ),
            what=concat_text(
                "The ten largest accounts bring ",
                _format_percent("top_10_customer_share"),
                " of revenue.",
            ),
            business_relevance="This is the revenue at stake if a handful of accounts leave.",
            limitation="Anonymous sales count in the total, though nobody can be ranked on them.",
        ),
        Finding(
            "product_concentration",
            source_query="revenue_concentration",
            metric=col("top_10_product_share"),
            display=_format_revenue_share(
                "top_10_product_share", "top_10_product_revenue"
            ),
            what=concat_text(
                "The ten best sellers bring ",
                _format_percent("top_10_product_share"),
                " of revenue.",
            ),
            business_relevance="Running out of these few lines would cost the most sales.",
            limitation="Charges such as freight have stock codes too and are ranked like goods.",
        ),
        Finding(
            "repeat_customers",
            source_query="repeat_customers",
            metric=col("repeat_customer_rate"),
            display=concat_text(
                repeat_rate, ": ", repeat_counts, " identified customers."
            ),
            what=concat_text(
                "Of the known customers, ", repeat_rate, " have ordered more than once."
            ),
            business_relevance="It shows how well first orders turn into lasting accounts.",
            limitation="Recent customers have had little time to return, and anonymous ones "
            "cannot be followed.",
        ),
        Finding(
            "peak_month",
            source_query="peak_month",
            subject=month,
            metric=col("peak_revenue"),
            display=concat_text(
                _format_gbp("peak_revenue"),
                " across ",
                _format_count("orders"),
                " valid sales invoices.",
            ),
            what=concat_text("No finished month has sold more than ", month, "."),
            business_relevance="Stock and staffing have to cope with at least this much trade.",
            limitation="The invoices show when demand peaked but not why.",
        ),
    ]


def business_findings(
    monthly: DataFrame,
    countries: DataFrame,
    concentration: DataFrame,
    repeat_customers: DataFrame,
) -> DataFrame:
    """Build the five findings from the results of the corresponding analyses."""
    metrics = combine_single_rows(
        analyses.top_country(countries),
        analyses.peak_month(monthly).withColumnRenamed("revenue", "peak_revenue"),
        concentration,
        repeat_customers,
    )
    return metrics.select(
        explode_rows(
            FINDING_COLUMNS, [finding.cells() for finding in _build_findings()]
        )
    )


def kpi_extract(core_kpis: DataFrame) -> DataFrame:
    """Unpivot the eight numeric core KPIs into one row each."""
    numeric_kpis = core_kpis.drop("sales_date_min", "sales_date_max")
    decimal_kpis = numeric_kpis.select(
        *(col(name).cast("decimal(38,6)") for name in numeric_kpis.columns)
    )
    return decimal_kpis.unpivot([], None, "kpi", "value")
