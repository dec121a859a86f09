"""Predict repeat purchases with logistic regression on point-in-time customer snapshots.

Snapshot 0 is the latest cutoff with a known label and is held out for testing. Snapshots 1, 2, ...
each go back one more horizon, so their labels were all known as of snapshot 0.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    sequence,
    when,
)

from tillbook.functions.dates import invoice_date
from tillbook.functions.numbers import safe_divide, sum_or_zero
from tillbook.operators.star import is_identified
from tillbook.sources.table_set import TableSet
from tillbook.toolkit.folders import get_current_version, new_version
from tillbook.toolkit.ordering import add_running_totals
from tillbook.toolkit.reshape import explode_rows, union_by_name
from tillbook.toolkit.scratch import materialize

HORIZON_DAYS = 90
FEATURES = (
    "recency_days",
    "tenure_days",
    "orders",
    "recent_orders",
    "orders_in_year",
    "revenue",
)
MODEL_FILE = "repeat_purchase/model.json"
SCORES_FILE = "repeat_purchase/scores.json"
PREDICTIONS_TABLE = "repeat_purchases"
L2_PENALTY = 0.01


def build_customer_snapshots(
    fact_df: DataFrame,
    first_snapshot: int,
    last_snapshot: int | None = None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Build point-in-time features and the ``bought_again`` label per customer and snapshot.

    Snapshot -1 is the end of the data and is used for inference. If ``last_snapshot`` is omitted,
    snapshots go back to each customer's first order.
    """
    sales_df = fact_df.filter(is_identified()).withColumn("day", invoice_date())
    order_dates_df = sales_df.groupBy("customer_key", "invoice_no").agg(
        F.min("day").alias("day")
    )
    activity_df = (
        union_by_name(sales_df.select("customer_key", "day", "revenue"), order_dates_df)
        .groupBy("customer_key", "day")
        .agg(count("invoice_no").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    last_date = fact_df.agg(F.max(invoice_date())).scalar()
    cutoff_date = date_sub(last_date, (col("snapshot") + 1) * horizon)
    # A day's activity cannot affect snapshots older than the one whose label window contains it.
    oldest_snapshot = least(
        floor(datediff(last_date, "day") / horizon), lit(last_snapshot)
    ).cast("int")
    age = col("age")

    def as_of_cutoff(value: Column, lookback_days: int | None = None) -> Column:
        return when(
            age.between(0, lookback_days - 1) if lookback_days else age >= 0, value
        )

    return (
        activity_df.withColumn("oldest", oldest_snapshot)
        .filter(col("oldest") >= first_snapshot)
        .withColumn("snapshot", explode(sequence(lit(first_snapshot), "oldest")))
        .withColumn("age", datediff(cutoff_date, "day"))
        .groupBy("customer_key", "snapshot")
        .agg(
            F.min(as_of_cutoff(age)).alias("recency_days"),
            F.max(age).alias("tenure_days"),
            F.sum(as_of_cutoff(col("orders"))).alias("orders"),
            sum_or_zero(as_of_cutoff(col("orders"), horizon)).alias("recent_orders"),
            sum_or_zero(as_of_cutoff(col("orders"), 365)).alias("orders_in_year"),
            F.sum(as_of_cutoff(col("revenue"))).alias("revenue"),
            bool_or(age < 0).alias("bought_again"),
        )
        .filter(isnotnull("recency_days"))
    )


def _log_feature(name: str) -> Column:
    return log1p(greatest(col(name).cast("double"), lit(0.0)))


@dataclass(frozen=True)
class RepeatPurchaseModel:
    """Logistic regression model of repeat purchases over log-transformed features."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> RepeatPurchaseModel:
        return cls(**get_current_version(spark, output).read_json(MODEL_FILE))

    def score(self, snapshots_df: DataFrame) -> DataFrame:
        """Add a ``probability`` column to the output of :func:`build_customer_snapshots`."""
        terms = (_log_feature(name) * weight for name, weight in self.weights.items())
        log_odds = sum(terms, lit(self.intercept))
        return snapshots_df.withColumn("probability", 1 / (1 + exp(-log_odds)))


def fit(snapshots_df: DataFrame) -> RepeatPurchaseModel:
    """Fit on customer snapshots. Return an intercept-only model if either class is too small."""
    label = col("bought_again")
    num_positives, num_negatives = snapshots_df.agg(
        count_if(label), count_if(~label)
    ).first()
    if min(num_positives, num_negatives) < len(FEATURES):
        return RepeatPurchaseModel(
            math.log((num_positives + 1) / (num_negatives + 1)), {}
        )
    train_df = snapshots_df.select(
        array_to_vector(array(*map(_log_feature, FEATURES))).alias("features"),
        label.cast("double").alias("label"),
    )
    glm_model = GeneralizedLinearRegression(family="binomial", regParam=L2_PENALTY).fit(
        train_df
    )
    # Round so the result does not depend on floating-point summation order across tasks.
    intercept, *weights = (
        round(float(x), 6) for x in (glm_model.intercept, *glm_model.coefficients)
    )
    return RepeatPurchaseModel(intercept, dict(zip(FEATURES, weights)))


def compute_auc_scores(
    labeled_df: DataFrame, score_exprs: dict[str, Column]
) -> dict[str, float | None]:
    """Compute the exact ROC AUC of each score expression. Ties count as half."""
    label = col("bought_again")
    positives = col("buyers")
    score_counts_df = (
        labeled_df.select(
            label, explode_rows(("ranking", "score"), score_exprs.items())
        )
        .groupBy("ranking", "score")
        .agg(count_if(label).alias("buyers"), count_if(~label).alias("others"))
    )
    cumulative_df = add_running_totals(
        score_counts_df, ["score"], {"others": col("others")}, by=["ranking"]
    )
    negative_share_below = safe_divide(
        col("others_so_far") - col("others") / 2, col("others_total")
    )
    auc_df = cumulative_df.groupBy("ranking").agg(
        safe_divide(F.sum(positives * negative_share_below), F.sum(positives))
    )
    return dict.fromkeys(score_exprs) | dict(auc_df.collect())


def learn_repeat_purchases(
    fact_df: DataFrame, output: str, training_snapshots: int | None = None
) -> DataFrame:
    """Write the model, its test AUC scores and its test predictions; return the predictions.

    Trains on the full history by default. Set ``training_snapshots`` to use only that many recent
    snapshots when customer behaviour has drifted.
    """
    snapshots_df = materialize(build_customer_snapshots(fact_df, 0, training_snapshots))
    model = fit(snapshots_df.filter(col("snapshot") > 0))
    scored_df = model.score(snapshots_df.filter(col("snapshot") == 0))
    score_exprs = {"model_auc": col("probability"), "recency_auc": -col("recency_days")}
    output_columns = (
        "customer_key",
        "orders",
        "recency_days",
        "bought_again",
        "probability",
    )
    with new_version(fact_df.sparkSession, output) as version:
        version.write_json(MODEL_FILE, asdict(model))
        version.write_json(SCORES_FILE, compute_auc_scores(scored_df, score_exprs))
        tables = TableSet(version)
        predictions_df = tables.replace(
            PREDICTIONS_TABLE, scored_df.select(*output_columns)
        )
        tables.write_manifest()
    return predictions_df
