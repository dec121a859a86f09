"""Tests that compare sketches with exact results and evaluate ML models on held-out data."""

import bisect
import datetime
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count_distinct,
    date_add,
    exp,
    lit,
    month,
    pmod,
    weekday,
    when,
    xxhash64,
)

from tests.awkward_tables import generate_edge_case_tables, write_data_folder
from tests.support import (
    assert_expected_schema,
    assert_same_rows,
    current_version_path,
    day,
    read_output_json,
    create_fact_df,
    create_df,
    collect_as_dict,
    rows,
    make_sale,
)
from tillbook.learning import categories, forecast, repeat_purchase, segments
from tillbook.operators import analyses, customers, profiling, sketches
from tillbook.queries import inputs
from tillbook.queries.catalog import QUERIES
from tillbook.queries.statements import has_statement
from tillbook.schema import LOCATIONS, PRODUCTS
from tillbook.sources.table_set import TableSet
from tillbook.toolkit.folders import get_current_version

EXACT_QUERIES = ("business_findings", "workbook_ingest", "delivery_load")
APPROXIMATE_QUERIES = [
    name for name in QUERIES if not has_statement(name) and name not in EXACT_QUERIES
]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return str(
        write_data_folder(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        )
    )


@pytest.fixture(params=["shared", "awkward"])
def data_dir(request, data_root, awkward):
    return awkward if request.param == "awkward" else str(data_root / "sf0.1")


@pytest.fixture
def stored(spark, data_root):
    return inputs.load_warehouse(spark, data_root / "sf0.1")


def read_stored_table(spark, output, name):
    return TableSet.committed_in(get_current_version(spark, output)).read(name)


def approx_counts(counts):
    return pytest.approx(counts, rel=0.05, abs=2)


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, data_dir
):
    lines_df = inputs.invoice_lines(spark, data_dir)
    metrics = profiling.DISTINCT_COUNTS
    exact = profiling.parse_profile_columns(lines_df).rollup("source_sheet")
    exact = exact.agg(
        *(count_distinct(column).alias(name) for name, column in metrics.items())
    )
    expected = collect_as_dict(exact.fillna("[ALL]"), "source_sheet", *metrics)
    estimated = collect_as_dict(
        sketches.approx_coverage(lines_df), "source_sheet", *metrics
    )
    assert estimated == {
        sheet: approx_counts(counts) for sheet, counts in expected.items()
    }
    duplicated_coverage_df = sketches.approx_coverage(
        lines_df.union(lines_df.repartition(3))
    )
    assert (
        collect_as_dict(duplicated_coverage_df, "source_sheet", *metrics) == estimated
    )


def test_approx_dashboard_cards_match_exact_cards_within_tolerance(spark, data_dir):
    columns = ("slicer_id", "total_revenue", "total_orders", "identified_customers")
    exact = rows(QUERIES["dashboard_cards"](spark, data_dir), *columns)
    estimated = rows(QUERIES["approx_dashboard_cards"](spark, data_dir))
    assert [(row[:2], row[2:]) for row in estimated] == [
        (r[:2], approx_counts(r[2:])) for r in exact
    ]


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    fact_df = inputs.load_warehouse(spark, data_dir).fact
    values_by_year = defaultdict(list)
    for year, value in rows(analyses.yearly_orders(fact_df), "year", "revenue"):
        values_by_year[year].append(value)
    quantiles = rows(sketches.approx_order_value_quantiles(fact_df))
    assert len(quantiles) == len(values_by_year) * len(sketches.PERCENTILES)
    for year, percentile, order_count, value in quantiles:
        assert order_count == len(values_by_year[year])
        assert (
            bisect.bisect_right(values_by_year[year], value)
            >= (percentile / 100 - 0.002) * order_count - 1
        )
        assert (
            bisect.bisect_left(values_by_year[year], value)
            <= (percentile / 100 + 0.002) * order_count + 1
        )


def test_segments_have_lower_inertia_than_revenue_scores_and_model_reloads(
    spark, stored, output
):
    segments_df = segments.learn_segments(stored.fact, output)
    segment_rows = np.array(rows(segments_df), dtype=float)
    log_features = np.log1p(segment_rows[:, 1:4].clip(min=0))
    labels = segment_rows[:, 4].astype(int)
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    revenue_scores = (
        np.array(rows(customers.customer_rfm(stored.fact)), dtype=int)[:, -1] - 1
    )

    def compute_squared_distances(assignments):
        centroids = np.array(
            [
                scaled_features[assignments == cluster].mean(axis=0)
                for cluster in range(5)
            ]
        )
        return ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_inertia(assignments):
        return compute_squared_distances(assignments)[
            np.arange(len(scaled_features)), assignments
        ].sum()

    assert set(labels) == set(range(5))
    assert (compute_squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.95
    assert compute_inertia(labels) <= 0.9 * compute_inertia(revenue_scores)
    reloaded_model = segments.SegmentModel.load(spark, output)
    assert rows(reloaded_model.assign(segments_df.drop("segment"))) == rows(segments_df)
    assert (
        read_stored_table(spark, output, segments.ASSIGNMENTS_TABLE).count()
        == len(segment_rows)
        > 100
    )


def test_forecast_learns_weekly_seasonality_without_holdout_leakage(spark, tmp_path):
    def run_backtest(name, holdout_multiplier):
        sales = []
        for days_ago in range(400):
            sale_date = day("2024-06-28") - datetime.timedelta(days_ago)
            amount = (
                100
                * (sale_date.weekday() + 1)
                * (holdout_multiplier if days_ago < 28 else 1)
            )
            sales += (
                [make_sale(at=sale_date, revenue=amount)]
                if sale_date.weekday() < 5
                else []
            )
        fact_df = create_fact_df(spark, sales)
        locations_df = create_df(spark, LOCATIONS.ddl, [(1, "Norway")])
        result_df = forecast.forecast_revenue(
            fact_df, locations_df, str(tmp_path / name)
        )
        return rows(result_df, "sale_date", "forecast_revenue")

    assert_same_rows(run_backtest("usual", 1), run_backtest("boom", 50))
    errors = read_output_json(spark, tmp_path / "usual", "forecast/errors.json")
    assert errors["model_error"] < 0.05 * errors["constant_error"]
    forecast_df = spark.read.csv(
        str(current_version_path(spark, tmp_path / "usual") / "forecast/ahead"),
        header=True,
    )
    assert rows(forecast_df, "sale_date")[::27] == [("2024-06-29",), ("2024-07-26",)]


def test_forecast_beats_constant_baseline_on_holdout(spark, stored, output):
    backtest_rows = forecast.forecast_revenue(
        stored.fact, stored.locations, output
    ).collect()
    assert set(Counter(row.country for row in backtest_rows).values()) == {28}
    assert all(0 <= row.forecast_revenue < float("inf") for row in backtest_rows)
    errors = read_output_json(spark, output, "forecast/errors.json")
    assert errors["model_error"] < errors["constant_error"]


def test_five_year_old_observation_affects_forecast_and_country_share(spark):
    def forecast_by_country(*extra_rows):
        origin = day("2024-06-30")
        history = [
            ("Norway", origin - datetime.timedelta(days_ago), 100 + days_ago % 5)
            for days_ago in range(2000)
        ]
        daily_df = create_df(
            spark, "country string, day date, revenue int", [*history, *extra_rows]
        )
        totals_df = (
            forecast.forecast(daily_df, origin)
            .groupBy("country")
            .sum("forecast_revenue")
        )
        return dict(rows(totals_df))

    base_totals = forecast_by_country()
    totals_with_old_row = forecast_by_country(("Chile", day("2019-07-02"), 3))
    assert totals_with_old_row["Chile"] > 0
    assert sum(totals_with_old_row.values()) > base_totals["Norway"] + 0.01


def test_forecast_beats_constant_baseline_by_five_percent_on_large_dataset(
    spark, output
):
    def hash_uniform(salt):
        return pmod(xxhash64("id", lit(salt)), lit(10**6)) / 10**6

    date = date_add(lit(day("2021-01-01")), (hash_uniform(1) * 1100).cast("int"))
    demand = (1 - weekday(date) / 10) * (0.8 + 0.2 * cos(month(date) / 2))
    fact_df = (
        spark.range(1_000_000)
        .filter(hash_uniform(2) < demand)
        .select(
            date.cast("timestamp_ntz").alias("invoice_timestamp"),
            (col("id") % 2).alias("location_key"),
            exp(6 * hash_uniform(3)).cast("decimal(20,4)").alias("revenue"),
        )
    )
    assert fact_df.filter("invoice_timestamp < '2023-12-01'").count() >= 500_000
    forecast.forecast_revenue(
        fact_df, create_df(spark, LOCATIONS.ddl, [(0, "Peru"), (1, "Mali")]), output
    )
    errors = read_output_json(spark, output, "forecast/errors.json")
    assert errors["model_error"] <= 0.95 * errors["constant_error"]


def test_snapshots_extend_to_first_order_unless_limited(spark):
    fact_df = create_fact_df(
        spark, [make_sale(1, at="2020-01-01"), make_sale(2, at="2024-01-01")]
    )
    assert rows(repeat_purchase.build_customer_snapshots(fact_df, 0), "snapshot") == [
        (n,) for n in range(16)
    ]
    assert rows(
        repeat_purchase.build_customer_snapshots(fact_df, -1, 1),
        "snapshot",
        "orders",
        "bought_again",
    ) == [
        (-1, 2, False),
        (0, 1, True),
        (1, 1, False),
    ]


def area_under_curve(scores, labels):
    positive_scores = scores[labels]
    negative_scores = scores[~labels]
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_repeat_purchase_model_beats_recency_baseline_without_label_leakage(
    spark, stored, tmp_path
):
    output = str(tmp_path / "all")
    predictions_df = repeat_purchase.learn_repeat_purchases(stored.fact, output)
    _, _, recency, labels, probabilities = map(np.array, zip(*rows(predictions_df)))
    scores = read_output_json(spark, output, repeat_purchase.SCORES_FILE)
    assert scores["model_auc"] == pytest.approx(area_under_curve(probabilities, labels))
    assert scores["recency_auc"] == pytest.approx(area_under_curve(-recency, labels))
    assert scores["model_auc"] > scores["recency_auc"]
    assert (
        repeat_purchase.RepeatPurchaseModel.load(spark, output).weights["recency_days"]
        < 0
    )
    assert (
        read_stored_table(spark, output, repeat_purchase.PREDICTIONS_TABLE).count()
        == len(probabilities)
        > 100
    )

    last_date = stored.fact.agg(F.max("invoice_timestamp")).first()[0].date()
    is_before_holdout = col("invoice_timestamp").cast(
        "date"
    ) <= last_date - datetime.timedelta(90)
    masked_customer_key = when(is_before_holdout, col("customer_key")).otherwise(0)
    masked_fact_df = stored.fact.withColumn("customer_key", masked_customer_key)
    masked_predictions_df = repeat_purchase.learn_repeat_purchases(
        masked_fact_df, str(tmp_path / "blind")
    )
    assert [row[-1] for row in rows(masked_predictions_df)] == pytest.approx(
        list(probabilities), abs=1e-5
    )


def test_categories_use_descriptions_and_baskets_resolve_missing_or_wrong_ones(spark):
    rng = random.Random(0)
    product_types = ["TEA MUG", "GARDEN RAKE", "WOOL RUG"]
    descriptions = [f"{product_types[key % 3]} {key}" for key in range(60)] + [
        "[NO DESCRIPTION]"
    ] * 4
    descriptions[0] = product_types[1]
    products = [
        (key, str(key), description, None, None)
        for key, description in enumerate(descriptions)
    ]
    baskets = [rng.sample(range(invoice_no % 3, 63, 3), 4) for invoice_no in range(300)]
    fact_df = create_fact_df(
        spark,
        [
            make_sale(invoice_no, product=k)
            for invoice_no, keys in enumerate(baskets)
            for k in keys
        ],
    )
    assignments_df = categories.assign_categories(
        fact_df, create_df(spark, PRODUCTS.ddl, products), 3
    )
    labels = collect_as_dict(assignments_df, "product_key", "category")
    assert labels.pop(63) == "[UNCATEGORISED]"
    for key, label in labels.items():
        assert set(label.split(" / ")) == set(product_types[key % 3].split())


def test_products_with_rare_terms_are_categorised(spark):
    products_df = create_df(
        spark, PRODUCTS.ddl, [(n, str(n), f"W{n // 2}") for n in range(12_000)]
    )
    assignments_df = categories.assign_categories(
        create_fact_df(spark, []), products_df
    )
    assert assignments_df.filter("category_id > 0").count() == 12_000


def test_category_totals_reconcile_to_product_count_and_revenue(spark, awkward):
    warehouse = inputs.load_warehouse(spark, awkward)
    report_df = QUERIES["product_categories"](spark, awkward)
    assert report_df.agg(F.sum("products"), F.sum("revenue")).first() == (
        warehouse.products.count(),
        warehouse.fact.agg(F.sum("revenue")).first()[0],
    )


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
@pytest.mark.parametrize("size", [0, 2])
def test_approximate_queries_handle_empty_and_tiny_inputs(spark, tmp_path, name, size):
    tables = {
        table: records[:size] for table, records in generate_edge_case_tables().items()
    }
    tables["stored_fact"] = [make_sale(at="2020-01-01"), make_sale(at="2024-01-01")][
        :size
    ]
    result_df = QUERIES[name](spark, str(write_data_folder(tmp_path, tables)))
    assert_expected_schema(result_df, name)
    assert all(
        None not in row for row in rows(result_df.drop("total_revenue", "best_seller"))
    )
