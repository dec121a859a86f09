"""Count tokens, caching the results so that each text is encoded only once per tokenizer.

The cache is an append-only Parquet directory on any file system Spark supports. It is partitioned
by tokenizer digest and stores ``content_digest`` and ``n_tokens``. Duplicate entries from reruns or
concurrent runs are identical and harmless.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha2, unhex

from tillbook.llm.arrays import iter_values
from tillbook.llm.columns import text_or_empty
from tillbook.llm.staging import checkpoint_and_free_shuffles
from tillbook.llm.tokenizer_files import TokenizerFile, build_token_counter
from tillbook.toolkit.folders import Folder
from tillbook.toolkit.joins import lookup_join, prefilter

CACHE_SCHEMA = "content_digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``content_digest``, ``n_bytes`` and ``n_tokens`` for each input row.

    The digest and counts describe the normalised content: the text with null treated as empty,
    passed through ``normalise`` if given. Use it to match the preprocessing done in training, such
    as normalising line endings. Only distinct cache misses are encoded, without truncation, and
    their counts are cached before this function returns. Duplicate rows and rows with a null id
    are counted as usual.

    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    content = (
        coalesce(normalise(text_or_empty()), lit("")) if normalise else text_or_empty()
    )
    contents_df = docs.select(
        col("doc_id").cast("bigint"), content.cast("binary").alias("content")
    )
    contents_df = contents_df.withColumn("content_digest", unhex(sha2("content", 256)))
    n_bytes = octet_length("content").cast("bigint").alias("n_bytes")
    digests_df = checkpoint_and_free_shuffles(
        contents_df.select("doc_id", "content_digest", n_bytes)
    )

    cache = (
        Folder(docs.sparkSession, cache_dir) / f"tokenizer_digest={tokenizer.digest}"
    )
    cache.make()
    cache_keys_df = digests_df.select("content_digest").distinct()
    misses_df = checkpoint_and_free_shuffles(
        cache_keys_df.join(_read_cache_entries(cache), "content_digest", "left_anti")
    )
    if not misses_df.isEmpty():
        _tokenize_contents(
            _get_uncached_contents(misses_df, contents_df), tokenizer
        ).write.mode("append").parquet(cache.path)
    counts_df = lookup_join(
        digests_df,
        _read_cache_entries(cache).join(cache_keys_df, "content_digest"),
        "content_digest",
    )
    return counts_df.select(*digests_df.columns, "n_tokens")


def _read_cache_entries(cache: Folder) -> DataFrame:
    entries_df = cache.spark.read.schema(CACHE_SCHEMA).parquet(cache.path)
    return entries_df.groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))


def _get_uncached_contents(misses_df: DataFrame, contents_df: DataFrame) -> DataFrame:
    """Return one content row per cache miss, deduplicating map-side before the shuffle."""
    candidates_df = prefilter(
        contents_df.drop("doc_id"), col("content_digest"), misses_df
    )
    return candidates_df.dropDuplicates(["content_digest"]).join(
        misses_df, "content_digest", "left_semi"
    )


def _tokenize_contents(contents_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    library = tokenizer.library
    broadcast_vocab = contents_df.sparkSession.sparkContext.broadcast(tokenizer.content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counter = build_token_counter(library, broadcast_vocab.value)
        for batch in batches:
            counts = [
                token_counter(text.decode(errors="replace"))
                for text in iter_values(batch["content"])
            ]
            n_tokens = pa.array(counts, pa.int64())
            yield pa.record_batch(
                {"content_digest": batch["content_digest"], "n_tokens": n_tokens}
            )

    return contents_df.mapInArrow(encode, CACHE_SCHEMA)
