"""Customer segmentation by k-means on log-transformed recency, frequency and revenue (RFM)."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from tillbook.operators.customers import customer_summary
from tillbook.sources.table_set import TableSet
from tillbook.toolkit.folders import get_current_version, new_version
from tillbook.toolkit.scratch import materialize

FEATURES = ("recency_days", "orders", "revenue")
ASSIGNMENTS_TABLE = "customer_segments"
MODEL_FILE = "segments/model.json"
SEED = 17


def _log_features() -> list[Column]:
    """Log-transform the features so outliers in revenue and orders do not dominate the clusters."""
    return [log1p(greatest(col(name).cast("double"), lit(0.0))) for name in FEATURES]


@dataclass(frozen=True)
class SegmentModel:
    """Fitted segmentation model: per-feature means and scales, and the cluster centroids."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> SegmentModel:
        return cls(**get_current_version(spark, output).read_json(MODEL_FILE))

    def point(self) -> list[Column]:
        features = zip(_log_features(), self.means, self.scales)
        return [(x - mean) * scale for x, mean, scale in features]

    def assign(self, customers_df: DataFrame) -> DataFrame:
        """Add a ``segment`` column holding the index of the nearest centroid."""
        scaled_features = self.point()
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
                for centroid in self.centres
            )
        )
        nearest_index = array_position(distances, array_min(distances)) - 1
        return customers_df.withColumn("segment", nearest_index.cast("int"))


def fit_segments(customers_df: DataFrame, num_segments: int = 5) -> SegmentModel:
    """Fit on :func:`customer_summary` output. Too few distinct customers yield fewer segments."""
    feature_stats = customers_df.agg(
        *(
            array(avg(x), when(F.min(x) < F.max(x), 1 / stddev_pop(x)))
            for x in _log_features()
        )
    ).first()
    means, scales = (
        [value or 0.0 for value in values] for values in zip(*feature_stats)
    )
    model = SegmentModel(means, scales, centres=[[0.0] * len(FEATURES)])
    if not any(scales):
        return model
    features_df = customers_df.select(
        array_to_vector(array(*model.point())).alias("features")
    )
    kmeans_model = KMeans(k=num_segments, seed=SEED, maxIter=100, tol=0.01).fit(
        features_df
    )
    return replace(
        model,
        centres=sorted(centroid.tolist() for centroid in kmeans_model.clusterCenters()),
    )


def learn_segments(fact_df: DataFrame, output: str, num_segments: int = 5) -> DataFrame:
    """Write the model and each identified customer's segment; return the assignments."""
    customers_df = materialize(customer_summary(fact_df))
    model = fit_segments(customers_df, num_segments)
    with new_version(fact_df.sparkSession, output) as version:
        version.write_json(MODEL_FILE, asdict(model))
        tables = TableSet(version)
        assignments_df = tables.replace(ASSIGNMENTS_TABLE, model.assign(customers_df))
        tables.write_manifest()
    return assignments_df
