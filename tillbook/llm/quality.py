"""A quality classifier: a factorisation machine over hashed words, structure and metadata."""

from __future__ import annotations

import pickle
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillbook.llm.arrays import iter_values, word_hashes
from tillbook.llm.columns import text_bytes
from tillbook.llm.factorisation import (
    FactorisationMachine,
    SparseRow,
    TrainingConfig,
    fit_factorisation_machine,
)

NUM_BUCKETS = 2**16
# Rare words would overfit their documents if trained at the same rate as the dense features.
_HASHED_LEARNING_RATE = 0.1
# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_BYTE_CLASS_TABLE = np.array(
    [[chr(byte) in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    float,
)


class Features(NamedTuple):
    buckets: np.ndarray
    values: np.ndarray
    structure: np.ndarray


_FEATURES_TYPE = pa.struct(
    {
        "buckets": pa.list_(pa.int32()),
        "values": pa.list_(pa.float32()),
        "structure": pa.list_(pa.float32()),
    }
)


def features_of(text: bytes, metadata: Sequence[int] = ()) -> Features:
    """Extract hashed word and metadata features, plus structural statistics, from the full text."""
    words = word_hashes(text.lower().split())
    n_words = max(len(words), 1)
    unique_words = np.unique_counts(words)
    lines = [line for line in text.splitlines() if line.strip()]
    byte_class_counts = _BYTE_CLASS_TABLE @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    ratios = [
        *byte_class_counts / max(len(text), 1),
        1 - len(unique_words.counts) / n_words,
        (unique_words.counts.max(initial=1) - 1) / n_words,
        np.count_nonzero(words[1:] == words[:-1]) / n_words,
        np.count_nonzero(words[2:] == words[:-2]) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        1 / n_words,
    ]
    length_stats = [len(words), len(text) / n_words, n_words / max(len(lines), 1)]
    hashes = np.concatenate(
        [unique_words.values, np.array(metadata, np.int64).view(np.uint64)]
    )
    values = np.concatenate(
        [np.sqrt(unique_words.counts / n_words), np.ones(len(metadata))]
    )
    buckets, bucket_indices = np.unique_inverse((hashes % NUM_BUCKETS).astype(np.int32))
    structure = np.concatenate(
        [np.sqrt(ratios), np.log1p(length_stats)], dtype=np.float32
    )
    return Features(
        buckets, np.bincount(bucket_indices, values).astype(np.float32), structure
    )


@dataclass(frozen=True)
class FeatureScaler:
    """Standardises structural features using their training mean and standard deviation."""

    centre: np.ndarray
    spread: np.ndarray

    def row(self, features: Features) -> SparseRow:
        """Build the sparse model input: hashed features, scaled statistics and a bias term."""
        scaled = np.clip((features.structure - self.centre) / self.spread, -4, 4)
        dense_indices = np.arange(
            NUM_BUCKETS, NUM_BUCKETS + len(scaled) + 1, dtype=np.int32
        )
        values = np.concatenate([features.values, scaled, [1]], dtype=np.float32)
        return np.concatenate([features.buckets, dense_indices]), values


@dataclass(frozen=True)
class QualityModel:
    """A fitted, picklable classifier. It takes a few megabytes regardless of training set size."""

    machine: FactorisationMachine
    scaling: FeatureScaler
    metadata: tuple[str, ...]


def fit_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = 10_000,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on the documents whose ``quality`` in ``labels_df`` is 0 or 1, joined on ``doc_id``.

    ``metadata`` lists column names or SQL expressions treated as categorical features, with null
    as its own category. At most ``max_rows`` labelled documents are sampled by id hash, so reruns
    produce the same model. Training runs in a single task on the extracted features.

    Ids with conflicting labels are dropped, and an id with several texts uses the first in byte
    order. With no labels, the model scores every document 0.5.
    """

    @arrow_udf(from_arrow_type(_FEATURES_TYPE))
    def extract_features(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        return pa.array(
            list(map(features_of, iter_values(texts), iter_values(metadata_hashes))),
            _FEATURES_TYPE,
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"parameters": [pickle.dumps(_fit_parameters(batches, config))]}
        )

    sampled_labels_df = broadcast(
        _sample_labelled_docs(docs_df, labels_df, max_rows, config.seed)
    )
    inputs = struct(
        text_bytes().alias("text"), _hash_metadata(metadata).alias("metadata")
    )
    param_rows = (
        docs_df.select("doc_id", inputs.alias("inputs"))
        .join(sampled_labels_df, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("inputs").alias("inputs"))
        .select(
            "doc_id",
            "label",
            extract_features("inputs.text", "inputs.metadata").alias("features"),
        )
        .repartition(1)
        .sortWithinPartitions("doc_id")
        .mapInArrow(fit_partition, "parameters binary")
        .collect()
    )
    model_params, scaler_params = (
        pickle.loads(param_rows[0].parameters)
        if param_rows
        else _fit_parameters([], config)
    )
    return QualityModel(
        FactorisationMachine(*model_params),
        FeatureScaler(*scaler_params),
        tuple(metadata),
    )


def _fit_parameters(
    batches: Iterable[pa.RecordBatch], config: TrainingConfig
) -> tuple[tuple, tuple]:
    """Fit the model and scaler on ``features`` and ``label``, and return their parameter arrays."""
    examples, labels = [], []
    for batch in batches:
        labels += batch["label"].to_pylist()
        for row in batch["features"]:
            examples.append(
                Features(*(row[name].values.to_numpy() for name in Features._fields))
            )
    dense_features = np.array(
        [example.structure for example in examples or [features_of(b"")]]
    )
    scaler = FeatureScaler(
        dense_features.mean(axis=0), np.maximum(dense_features.std(axis=0), 0.05)
    )
    learning_rates = np.repeat(
        np.float32([_HASHED_LEARNING_RATE, 1]),
        [NUM_BUCKETS, dense_features.shape[1] + 1],
    )
    model = fit_factorisation_machine(
        list(map(scaler.row, examples)), labels, learning_rates, config
    )
    return astuple(model), astuple(scaler)


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the predicted probability that the full text is labelled good.

    Null text is scored as an empty string. Rows are scored independently, so ids and duplicates
    have no effect and no shuffle is needed.

    Rows with the same text and metadata get the same score. Other columns pass through, and empty
    input produces empty output.
    """
    return docs_df.withColumn("score", _build_score_column(model))


def filter_by_quality(
    docs_df: DataFrame, model: QualityModel, min_score: float = 0.7
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with the schema unchanged."""
    return docs_df.where(_build_score_column(model) >= min_score)


def _build_score_column(model: QualityModel) -> Column:
    @arrow_udf("double")
    def predict_scores(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        rows = map(
            model.scaling.row,
            map(features_of, iter_values(texts), iter_values(metadata_hashes)),
        )
        return pa.array([model.machine.probability(*row) for row in rows], pa.float64())

    return predict_scores(text_bytes(), _hash_metadata(model.metadata))


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (xxhash64(lit(field), expr(field).cast("string")) for field in metadata)
    return array(*hashes).cast("array<bigint>")


def _sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    label = col("quality").try_cast("double")
    consistent_labels_df = (
        labels_df.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where(col("label") == col("highest"))
    )
    matched_df = consistent_labels_df.join(
        docs_df.select("doc_id").distinct(), "doc_id"
    ).select("doc_id", "label")
    return matched_df.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(max_rows)
