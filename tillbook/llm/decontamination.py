"""Detect benchmark items in training documents to prevent test set leakage.

Texts are compared as alphanumeric tokens, ignoring case, punctuation and whitespace. A window the
length of an item slides over the whole document one word at a time; a shorter document is a single
window. Windows whose SimHash is close to an item's are candidates, which are then verified by the
weighted Jaccard similarity of their shingles (:mod:`tillbook.llm.item_index`).

``benchmark_df`` has an integer ``item_id`` and a ``text``. On either side, a text that is null or
shorter than one shingle never matches. Null ids and duplicate rows get no special handling.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode_outer,
    isnotnull,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillbook.llm.arrays import iter_values
from tillbook.llm.columns import row_identity, text_bytes
from tillbook.llm.item_index import ItemIndex, MatchConfig, Shingles
from tillbook.llm.staging import checkpoint_and_free_shuffles
from tillbook.toolkit.joins import broadcast_if_small
from tillbook.toolkit.ordering import add_running_totals

BLOCK_BYTES = 16 * 1024**2
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "first_word": pa.int32(),
            "similarity": pa.float64(),
            "distance": pa.int32(),
        }
    )
)


def contamination_report(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` (sorted by item id) for each input row.

    Each match holds the ``item_id``, the ``first_word`` of the best window, the ``similarity`` and
    the fingerprint ``distance``. Documents are scanned once per ``block_bytes`` of benchmark text;
    this setting bounds the data sent to executors and does not affect the result.

    Ties go to the earliest window. Extra columns are ignored regardless of name, and an empty input
    returns no rows. With an empty benchmark, no document is flagged.
    """
    matches_df = _find_matches(docs_df, benchmark_df, config, block_bytes)
    doc_matches_df = matches_df.groupBy("identity").agg(
        sort_array(collect_set("match")).alias("matches")
    )
    doc_keys_df = docs_df.select(row_identity().alias("identity"))
    return doc_keys_df.join(
        broadcast_if_small(doc_matches_df), "identity", "left"
    ).select(
        "identity.doc_id",
        isnotnull("matches").alias("contaminated"),
        coalesce("matches", array()).alias("matches"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`contamination_report` flags, preserving all columns."""
    contaminated_df = (
        _find_matches(docs_df, benchmark_df, config, block_bytes)
        .select("identity")
        .distinct()
    )
    keyed_df = docs_df.select(
        row_identity().alias("identity"), struct("*").alias("row")
    )
    return keyed_df.join(
        broadcast_if_small(contaminated_df), "identity", "left_anti"
    ).select("row.*")


def _find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig, block_bytes: int
) -> DataFrame:
    match_dfs = [
        checkpoint_and_free_shuffles(_find_block_matches(docs_df, block_df, config))
        for block_df in _split_benchmark(benchmark_df, block_bytes)
    ]
    return reduce(DataFrame.union, match_dfs)


def _split_benchmark(benchmark_df: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Yield the deduplicated items in blocks that exceed ``block_bytes`` by at most one item."""
    items_df = benchmark_df.select(
        col("item_id").cast("bigint"), text_bytes().alias("text")
    ).distinct()
    item_bytes = octet_length("text") + 8
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items_df
        return
    cumulative_df = checkpoint_and_free_shuffles(
        add_running_totals(items_df, items_df.columns, {"bytes": item_bytes})
    )
    for offset in range(0, total_bytes, block_bytes):
        in_block = col("bytes_so_far").between(offset + 1, offset + block_bytes)
        yield cumulative_df.where(in_block).select(items_df.columns)


def _find_block_matches(
    docs_df: DataFrame, block_df: DataFrame, config: MatchConfig
) -> DataFrame:
    items = [
        (item_id, shingles)
        for item_id, text in block_df.collect()
        if len((shingles := Shingles.of(text, config.shingle_words)).hashes)
    ]
    index = ItemIndex(items, config) if items else None

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def match_items(texts: pa.Array) -> pa.Array:
        return pa.array(
            [index.matches(text) if index else [] for text in iter_values(texts)],
            _MATCHES_TYPE,
        )

    matches_df = docs_df.select(
        row_identity().alias("identity"), match_items(text_bytes()).alias("matches")
    )
    # With a plain explode, Spark would infer a filter on the matches and evaluate the UDF twice.
    return matches_df.select(
        "identity", explode_outer("matches").alias("match")
    ).dropna()
