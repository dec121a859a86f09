"""Pipeline that builds a training data mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory with ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``.
Each stage reads the full, checkpointed output of the previous stage, so losing an executor
recomputes at most part of one stage. Nulls, empty and very long texts, duplicate rows and empty
tables are handled as documented by each operator. Extra document columns are passed through.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.mixing import cycled_weights, mix
from tillbook.llm.quality import filter_by_quality
from tillbook.llm.queries import (
    MIN_QUALITY,
    MIX_SHARE,
    SOURCE_WEIGHTS,
    train_quality_model,
    read_table,
)
from tillbook.llm.secret_examples import generate_synthetic_findings
from tillbook.llm.secret_scan import fit_secret_forest, scan_secrets
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.staging import checkpoint_and_free_shuffles
from tillbook.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    If no document has a positive label, all are dropped. Null text is scored as an empty string.
    """
    return filter_by_quality(
        docs,
        train_quality_model(docs, read_table(spark, sf_dir, "labels")),
        MIN_QUALITY,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. Rows without findings are unchanged."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    scan_input_df = docs.select("text", "source", struct("*").alias("row"))
    redacted_length = length("redacted").cast(docs.schema["n_chars"].dataType)
    masked_row = (
        col("row")
        .withField("text", col("redacted"))
        .withField("n_chars", redacted_length)
    )
    output_row = when(size("findings") > 0, masked_row).otherwise(col("row"))
    return scan_secrets(scan_input_df, forest, path="source").select(
        inline(array(output_row))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering each document's repeats in ``copy``."""
    return mix(docs, cycled_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, max_repeats=2)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir`` and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_free_shuffles(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
