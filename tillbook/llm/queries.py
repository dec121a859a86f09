"""Queries that run each operator on a data directory, each a function of ``(spark, data_dir)``.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables, each
stored as ``<name>.parquet``. Where an operator returns full text, its query returns hashes and
counts instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    get,
    lit,
    regexp_extract_all,
    sha2,
    size,
)

from tillbook.llm.columns import WORD_PATTERN
from tillbook.llm.decontamination import contamination_report
from tillbook.llm.licence_scan import scan_licences
from tillbook.llm.mixing import cycled_weights, plan_mix
from tillbook.llm.neighbours import build_index, search
from tillbook.llm.quality import QualityModel, fit_quality, score_quality
from tillbook.llm.secret_examples import generate_synthetic_findings
from tillbook.llm.secret_scan import fit_secret_forest, scan_secrets
from tillbook.llm.simhash import near_duplicate_groups
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.llm.suffix_dedup import remove_repeated_bytes
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.tokenizer_files import TokenizerFile
from tillbook.toolkit.scratch import create_scratch_dir

CONTEXT_TOKENS = 4096
MIN_QUALITY = 0.7
MIN_RECALL = 0.96
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for testing."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_quality_model(docs_df: DataFrame, labels_df: DataFrame) -> QualityModel:
    """Fit on the training split, using the log2 bucket of ``n_chars`` as metadata."""
    return fit_quality(
        docs_df, labels_df.filter(~is_held_out()), metadata=["floor(log2(n_chars))"]
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every twentieth embedding."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    queries_df = embeddings_df.filter(col("vec_id") % 20 == 0)
    return search(
        build_index(embeddings_df), queries_df, neighbours=20, min_recall=MIN_RECALL
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document using a forest trained on synthetic findings."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    return scan_secrets(
        read_table(spark, data_dir, "documents"), forest, path="source"
    ).select(
        "doc_id",
        "n_candidates",
        size("findings").alias("n_secrets"),
        "findings",
        sha2("redacted", 256).alias("redacted_sha256"),
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, along with the best match."""
    best_match = get("licences", 0)
    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        best_match["licence"].alias("licence"),
        best_match["dice"].alias("dice"),
        "licences",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over 4-word shingles and group within Hamming distance 4."""
    docs_df = read_table(spark, data_dir, "documents")
    groups_df = near_duplicate_groups(docs_df, shingle_words=4, max_distance=4)
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    return contamination_report(docs_df, benchmark_df)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window.

    Each call starts with an empty cache.
    """
    tokenizer = TokenizerFile.read("piece_bpe_32k.model")
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer, create_scratch_dir(spark)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words sampled per document, with source weights 3, 1, 2, ... and a 150% budget."""
    docs_df = read_table(spark, data_dir, "documents")
    plan_df = plan_mix(
        docs_df, cycled_weights(docs_df, SOURCE_WEIGHTS), MIX_SHARE, max_repeats=2
    )
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "copies")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all duplicated 200-byte substrings."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all previously seen 20-word sequences."""
    kept_words = array_join(regexp_extract_all("text", lit(WORD_PATTERN), 0), " ")
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=20
    ).select(
        "doc_id", "n_words", "n_removed", sha2(kept_words, 256).alias("kept_sha256")
    )
