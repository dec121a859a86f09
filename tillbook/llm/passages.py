"""Partition a corpus's duplicate candidates into shards small enough for one task to index.

Identical windows have the same anchor (see :mod:`tillbook.llm.anchors`), so partitioning the
pieces of all texts by anchor misses no duplicates. Hashes are only used for partitioning; equality
is checked on the symbols themselves.

1. Shuffle anchors and offsets, without the text, to find the anchors that occur more than once.
2. Extract the pieces for those anchors and deduplicate them, keeping an occurrence count.
3. Split any anchor that still has too many pieces by re-anchoring them on longer n-grams.
4. Run the operator's index on each shard and join the resulting spans back to the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.anchors import Windows
from tillbook.llm.arrays import iter_values, find_true_runs
from tillbook.llm.columns import text_bytes
from tillbook.llm.staging import checkpoint_and_free_shuffles
from tillbook.toolkit.joins import lookup_join

# Maximum bytes of text that one anchor may add to a shard, and the size at which a shard is flushed.
ANCHOR_BYTES = 1024**2
SHARD_BYTES = 256 * 1024
_ANCHOR_BATCH_SIZE = 2**18

# Takes a shard's pieces and their occurrence counts. Returns the symbol count of each piece and a
# per-symbol mask: whether to remove the window starting there from the piece's first occurrence.
ShardIndex = Callable[[list[bytes], np.ndarray], tuple[np.ndarray, np.ndarray]]

# The content hash distinguishes documents with null or duplicate ids.
_DOCUMENT_FIELDS = {"doc_id": pa.int64(), "content": pa.int64()}
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_LOCATION_COLUMNS = [*_DOCUMENT_FIELDS, *_SPAN_FIELDS]
_SPANS_SCHEMA = pa.schema(_DOCUMENT_FIELDS | _SPAN_FIELDS)
_ANCHORS_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS
    | _SPAN_FIELDS
    | {"anchor": pa.int64(), "salt": pa.int32(), "recurs": pa.bool_()}
)
_CHUNKS_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS
    | _SPAN_FIELDS
    | {"anchor": pa.int64(), "piece": pa.binary(), "copies": pa.int64()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_symbols": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct(_SPAN_FIELDS)),
        "kept": pa.binary(),
    }
)


def remove_repeats(
    docs_df: DataFrame,
    windows: Windows,
    index: ShardIndex,
    max_anchor_bytes: int = ANCHOR_BYTES,
) -> DataFrame:
    """Remove repeated spans from each document.

    Returns one row per input row: ``doc_id``, ``n_symbols``, ``n_removed``, ``spans`` and ``kept``.

    Within a shard, an anchor's pieces are ordered by first occurrence, and ``index`` decides what
    to remove from those first occurrences. Later occurrences of a piece are removed entirely.
    """
    texts_df = docs_df.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    texts_df = texts_df.withColumn("content", xxhash64("text"))
    # Salts depend on batch contents, so sort to keep the batches deterministic across task retries.
    sorted_df = texts_df.sortWithinPartitions(*_DOCUMENT_FIELDS)
    anchors_df = _map_in_arrow(
        sorted_df, partial(_extract_anchored_pieces, windows=windows), _ANCHORS_SCHEMA
    )
    anchor_count = count("*").over(Window.partitionBy("anchor", "salt"))
    recurring_df = anchors_df.withColumn("uses", anchor_count).where(
        col("recurs") | (col("uses") > 1)
    )
    candidates_df = _join_spans(
        texts_df, _group_spans_by_document(recurring_df, "anchor"), "inner"
    )
    pieces_df = checkpoint_and_free_shuffles(
        _map_in_arrow(
            candidates_df, partial(_slice_pieces, windows=windows), _CHUNKS_SCHEMA
        )
    )
    removals_df = checkpoint_and_free_shuffles(
        _group_spans_by_document(
            _find_repeated_spans(pieces_df, windows, index, max_anchor_bytes)
        )
    )
    return _map_in_arrow(
        _join_spans(texts_df, removals_df, "left"),
        partial(_remove_spans, windows=windows),
        _RESULT_SCHEMA,
    )


def _find_repeated_spans(
    pieces_df: DataFrame, windows: Windows, index: ShardIndex, max_anchor_bytes: int
) -> DataFrame:
    deduped_df = checkpoint_and_free_shuffles(
        pieces_df.groupBy("anchor", "piece")
        .agg(
            F.min(struct(*_LOCATION_COLUMNS)).alias("place"),
            F.sum("copies").alias("copies"),
        )
        .select("place.*", "anchor", "piece", "copies")
    )
    spans_df = pieces_df.select(_LOCATION_COLUMNS).subtract(
        deduped_df.select(_LOCATION_COLUMNS)
    )
    anchor_sizes_df = deduped_df.groupBy("anchor").agg(
        F.sum(octet_length("piece")).alias("load")
    )
    skewed_anchors_df = checkpoint_and_free_shuffles(
        anchor_sizes_df.where(col("load") > max_anchor_bytes)
    )
    # Once the n-gram spans the whole window, an anchor's pieces are identical and already deduplicated.
    if windows.gram < windows.width and not skewed_anchors_df.isEmpty():
        deduped_df = lookup_join(deduped_df, skewed_anchors_df, "anchor")
        finer_windows = windows.finer()
        subpieces_df = _map_in_arrow(
            deduped_df.where(isnotnull("load")),
            partial(_split_pieces, windows=finer_windows),
            _CHUNKS_SCHEMA,
        )
        spans_df = spans_df.union(
            _find_repeated_spans(
                checkpoint_and_free_shuffles(subpieces_df),
                finer_windows,
                index,
                max_anchor_bytes,
            )
        )
        deduped_df = deduped_df.where(isnull("load"))
    sorted_df = deduped_df.repartition("anchor").sortWithinPartitions(
        "anchor", *_LOCATION_COLUMNS
    )
    return spans_df.union(
        _map_in_arrow(
            sorted_df,
            partial(_search_shards, windows=windows, index=index),
            _SPANS_SCHEMA,
        )
    )


def _map_in_arrow(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    return df.mapInArrow(func, from_arrow_schema(schema))


def _group_spans_by_document(spans_df: DataFrame, *extra_columns: str) -> DataFrame:
    return spans_df.groupBy(*_DOCUMENT_FIELDS).agg(
        collect_set(struct(*_SPAN_FIELDS, *extra_columns)).alias("spans")
    )


def _join_spans(texts_df: DataFrame, spans_df: DataFrame, how: str) -> DataFrame:
    spans_df = spans_df.toDF("of_id", "of_content", "spans")
    join_condition = (col("content") == col("of_content")) & col("doc_id").eqNullSafe(
        col("of_id")
    )
    return texts_df.join(spans_df, join_condition, how).select(
        *_DOCUMENT_FIELDS, "text", "spans"
    )


def _iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(iter_values(batch[column]) for column in columns))


def _iter_rows_with_spans(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[tuple]:
    """Yield each row's ``columns`` followed by its ``spans``, each span as a list of its fields."""
    for batch in batches:
        span_fields = np.column_stack(
            [field.to_numpy() for field in batch["spans"].flatten().flatten()]
        )
        end_offsets = np.cumsum(batch["spans"].value_lengths().fill_null(0).to_numpy())
        for row, spans in zip(
            _iter_rows([batch], *columns), np.split(span_fields, end_offsets)
        ):
            yield *row, spans.tolist()


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema, batch_size: int
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, batch_size)):
        yield pa.record_batch([list(column) for column in zip(*batch_rows)], schema)


def _iter_piece_chunks(texts: pa.Array, windows: Windows) -> Iterator[list[np.ndarray]]:
    """Yield the row indices and fields of the pieces of ``texts`` in chunks of bounded size."""
    buffer, num_buffered = [], 0
    for row_index, text in enumerate(iter_values(texts)):
        for pieces in windows.pieces(windows.symbols(text)):
            buffer.append((np.full(len(pieces.starts), row_index), *pieces))
            num_buffered += len(pieces.starts)
            if num_buffered >= _ANCHOR_BATCH_SIZE:
                yield [np.concatenate(column) for column in zip(*buffer)]
                buffer, num_buffered = [], 0
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _extract_anchored_pieces(
    batches: Iterator[pa.RecordBatch], windows: Windows
) -> Iterator[pa.RecordBatch]:
    """Emit one row per piece, flagging pieces that share an anchor within the batch as recurring.

    Only the first of these needs to be co-located with the anchor's other pieces. The rest are
    salted to avoid skew, so a passage found in a third of all documents does not overload one task.
    """
    for batch in batches:
        for row_indices, anchors, starts, ends, is_periodic in _iter_piece_chunks(
            batch["text"], windows
        ):
            unique_anchors = np.unique_all(anchors)
            doc_ids = batch["doc_id"].take(row_indices)
            content_hashes = batch["content"].to_numpy()[row_indices]
            salts = (content_hashes + row_indices + starts).astype(np.int32) | 1
            salts[unique_anchors.indices] = 0
            is_recurring = (
                is_periodic
                | (unique_anchors.counts > 1)[unique_anchors.inverse_indices]
            )
            yield pa.record_batch(
                [doc_ids, content_hashes, starts, ends, anchors, salts, is_recurring],
                _ANCHORS_SCHEMA,
            )


def _slice_pieces(
    batches: Iterator[pa.RecordBatch], windows: Windows
) -> Iterator[pa.RecordBatch]:
    def iter_pieces() -> Iterator[tuple]:
        for *doc_key, text, spans in _iter_rows_with_spans(
            batches, *_DOCUMENT_FIELDS, "text"
        ):
            symbols = windows.symbols(text)
            # Adjacent pieces overlap, so they compress much better when stored in order.
            for start, end, anchor in sorted(spans):
                yield *doc_key, start, end, anchor, windows.spelled(
                    symbols[start:end]
                ), 1

    return _to_record_batches(iter_pieces(), _CHUNKS_SCHEMA, 2**13)


def _split_pieces(
    batches: Iterator[pa.RecordBatch], windows: Windows
) -> Iterator[pa.RecordBatch]:
    def iter_subpieces() -> Iterator[tuple]:
        for *doc_key, offset, piece, copies in _iter_rows(
            batches, *_DOCUMENT_FIELDS, "start", "piece", "copies"
        ):
            symbols = windows.symbols(piece)
            for subpieces in windows.pieces(symbols):
                for anchor, start, end, _ in zip(
                    *(field.tolist() for field in subpieces)
                ):
                    subpiece = windows.spelled(symbols[start:end])
                    yield *doc_key, offset + start, offset + end, anchor, subpiece, copies

    return _to_record_batches(iter_subpieces(), _CHUNKS_SCHEMA, 2**13)


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Group rows sorted by anchor into shards, never splitting an anchor across shards."""
    buffer, shard_bytes, current_anchor = [], 0, None
    for batch in batches:
        start = 0
        for row_index, (anchor, piece) in enumerate(
            _iter_rows([batch], "anchor", "piece")
        ):
            if shard_bytes >= SHARD_BYTES and anchor != current_anchor:
                yield pa.Table.from_batches([*buffer, batch[start:row_index]])
                buffer, shard_bytes, start = [], 0, row_index
            shard_bytes = shard_bytes + len(piece)
            current_anchor = anchor
        buffer.append(batch[start:])
    if shard_bytes:
        yield pa.Table.from_batches(buffer)


def _search_shards(
    batches: Iterator[pa.RecordBatch], windows: Windows, index: ShardIndex
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches):
        lengths, is_repeated = index(
            shard["piece"].to_pylist(), shard["copies"].to_numpy()
        )
        piece_ends = np.cumsum(lengths)
        # Insert a separator after each piece so runs of one-symbol windows cannot cross into the next.
        run_starts, run_ends = find_true_runs(np.insert(is_repeated, piece_ends, False))
        piece_starts = piece_ends - lengths + np.arange(len(lengths))
        piece_indices = np.searchsorted(piece_starts, run_starts, side="right") - 1
        offsets = shard["start"].to_numpy()[piece_indices] - piece_starts[piece_indices]
        doc_columns = shard.select(list(_DOCUMENT_FIELDS)).take(piece_indices).columns
        span_columns = [run_starts + offsets, run_ends + offsets + windows.width - 1]
        yield from pa.table([*doc_columns, *span_columns], _SPANS_SCHEMA).to_batches()


def _remove_spans(
    batches: Iterator[pa.RecordBatch], windows: Windows
) -> Iterator[pa.RecordBatch]:
    def iter_results(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text, spans in _iter_rows_with_spans([batch], "doc_id", "text"):
            n_symbols = len(windows.symbols(text))
            if not spans:
                yield doc_id, n_symbols, 0, [], text
                continue
            is_removed = np.zeros(n_symbols, bool)
            for start, end in spans:
                is_removed[start:end] = True
            merged_spans = list(
                zip(*(bounds.tolist() for bounds in find_true_runs(is_removed)))
            )
            yield doc_id, n_symbols, int(is_removed.sum()), merged_spans, windows.only(
                text, ~is_removed
            )

    for batch in batches:
        yield from _to_record_batches(iter_results(batch), _RESULT_SCHEMA, 2**10)
