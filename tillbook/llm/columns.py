"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8. ``bytes.split`` and :data:`WORD_PATTERN` tokenize it the same."""
    return text_or_empty().cast("binary")


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def row_identity() -> Column:
    """Build a key that distinguishes documents with null or equal ids. Sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_bytes()).alias("content"),
    )


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]
