"""Skew-aware joins that check a table's size before broadcasting it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    grouping,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillbook.toolkit.scratch import materialize
from tillbook.toolkit.sizing import fits_broadcast

# A key is hot if it accounts for more than 1 / BUSY_KEYS of the rows, so this is also an upper
# bound on the number of hot keys.
BUSY_KEYS = 10_000
# Tables within BUSY_KEYS rows and this size are broadcast regardless of Spark's own threshold.
SMALL_TABLE_MAX_BYTES = 16 * 1024**2


def _check_broadcastable(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the DataFrame, possibly materialized, and whether it is small enough to broadcast.

    Spark can greatly overestimate the size of a derived DataFrame, so one that appears too large
    is materialized to measure its actual size.
    """
    if fits_broadcast(df):
        return df, True
    df = materialize(df)
    return df, fits_broadcast(df) or _is_small_table(df)


def _is_small_table(df: DataFrame) -> bool:
    row_sizes = df.select(octet_length(struct("*").cast("string")).alias("width"))
    row_count, total_bytes = (
        row_sizes.limit(BUSY_KEYS + 1).agg(count("*"), F.sum("width")).first()
    )
    return row_count <= BUSY_KEYS and (total_bytes or 0) <= SMALL_TABLE_MAX_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise let Spark pick the join strategy."""
    df, is_small = _check_broadcastable(df)
    return broadcast(df) if is_small else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left- or inner-join ``df`` to ``lookup_df``, which must be unique on the join key.

    A small lookup table is broadcast to avoid shuffling ``df``. For a large one, only the entries
    for hot keys are broadcast, and the rest use a balanced shuffle join.

    ``keys_from`` is a cheaper DataFrame with the same keys, used to detect hot keys. It keeps
    chained lookups from recomputing their earlier joins.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup_df, is_small = _check_broadcastable(lookup_df)
    if is_small:
        return df.join(broadcast(lookup_df), keys, how)
    key_counts = materialize(
        (df if keys_from is None else keys_from).groupBy(*keys).count()
    )
    return _skew_aware_lookup_join(df, lookup_df, keys, how, key_counts)


def lookup_join_all(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Apply a left :func:`lookup_join` for each key and table, detecting all hot keys in one pass."""
    checked_lookups = {
        key: _check_broadcastable(lookup_df) for key, lookup_df in lookups.items()
    }
    shuffle_keys = [
        key for key, (_, is_small) in checked_lookups.items() if not is_small
    ]
    if shuffle_keys:
        grouping_key = coalesce(
            *(when(grouping(key) == 0, key) for key in shuffle_keys)
        )
        grouped = df.groupingSets([[key] for key in shuffle_keys], *shuffle_keys)
        all_key_counts = materialize(
            grouped.agg(count("*").alias("count"), grouping_key.alias("_by"))
        )
    for key, (lookup_df, is_small) in checked_lookups.items():
        if is_small:
            df = df.join(broadcast(lookup_df), key, "left")
        else:
            key_counts = all_key_counts.filter(col("_by") == key).select(key, "count")
            df = _skew_aware_lookup_join(df, lookup_df, [key], "left", key_counts)
    return df


def join_to_many(df: DataFrame, right_df: DataFrame, on: str) -> DataFrame:
    """Inner-join ``df`` to ``right_df``, which has few distinct keys and many rows per key.

    If ``right_df`` is too large to broadcast, ``df`` is salted to spread it evenly across tasks
    regardless of key, and ``right_df`` is replicated for every salt value.
    """
    right_df, is_small = _check_broadcastable(right_df)
    if is_small:
        return df.join(broadcast(right_df), on)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", pmod(F.hash(*df.columns), lit(num_salts)))
    replicated_df = right_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, [on, "_salt"]).drop("_salt")


def _skew_aware_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    key_counts: DataFrame,
) -> DataFrame:
    """Join hot keys separately from the rest. ``key_counts`` has each key's ``count`` in ``df``."""
    value_cols = [name for name in lookup_df.columns if name not in keys]
    entries = lookup_df.select(
        *keys, struct(lit(True).alias("_listed"), *value_cols).alias("_entry")
    )
    hot_keys = key_counts.filter(
        col("count") > key_counts.agg(F.sum("count") / BUSY_KEYS).scalar()
    )
    hot_entries = hot_keys.join(entries, keys, "left").select(
        *keys, lit(True).alias("_busy"), col("_entry").alias("_busy_entry")
    )
    # Hot keys are already resolved and null keys cannot match, so salt both to spread them evenly.
    is_hot_or_null = reduce(or_, (col(key).isNull() for key in keys), col("_busy"))
    salt = when(is_hot_or_null, spark_partition_id()).otherwise(F.hash(*keys))
    joined_df = (
        df.join(broadcast_if_small(hot_entries), keys, "left")
        .withColumn("_salt", salt)
        .join(entries.withColumn("_salt", F.hash(*keys)), [*keys, "_salt"], "left")
        .withColumn("_entry", coalesce("_busy_entry", "_entry"))
    )
    if how == "inner":
        joined_df = joined_df.filter(col("_entry").isNotNull())
    non_key_cols = [name for name in df.columns if name not in keys]
    return joined_df.select(
        *keys, *non_key_cols, *(col("_entry")[name].alias(name) for name in value_cols)
    )


def flag_orphan_keys(
    df: DataFrame,
    reference_df: DataFrame,
    key: str,
    flag_col: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_col``, which is true where ``key`` is null or missing from ``reference_df``.

    If the reference keys are too large to broadcast, ``df`` is joined to the orphan keys instead.
    Clean data has few of these, so ``df`` still needs no shuffle. See :func:`lookup_join` for
    ``keys_from``.
    """
    reference_keys = reference_df.select(key)
    marker = lit(True).alias("_found")
    if fits_broadcast(reference_keys):
        joined_df = df.join(
            broadcast(reference_keys.distinct().select(key, marker)), key, "left"
        )
        return joined_df.select(*df.columns, isnull("_found").alias(flag_col))
    source_keys = (df if keys_from is None else keys_from).select(key)
    orphan_keys = (
        source_keys.distinct()
        .join(reference_keys, key, "left_anti")
        .select(key, marker)
    )
    joined_df = lookup_join(df, orphan_keys, key, keys_from=source_keys)
    return joined_df.select(
        *df.columns, (isnull(key) | isnotnull("_found")).alias(flag_col)
    )


def flag_existing_rows(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    keys_from: DataFrame | None = None,
    coarse_key: Column | None = None,
) -> DataFrame:
    """Add ``flag_col``, which is true where ``history_df`` has the same keys (null-safe).

    Optimized for a batch that has little overlap with a very large history. If the batch's keys or
    their hashes can be broadcast, the history is only scanned. Otherwise the hashes are shuffled;
    ``coarse_key``, a low-cardinality expression of the keys such as their date, limits the shuffle
    to the part of the history that overlaps the batch. See :func:`lookup_join` for ``keys_from``.
    """
    stored_keys = [f"_stored_{key}" for key in keys]
    join_condition = [
        col(key).eqNullSafe(col(stored)) for key, stored in zip(keys, stored_keys)
    ]
    batch_keys = (df if keys_from is None else keys_from).select(*keys)
    history_keys = history_df.select(*keys)
    if fits_broadcast(batch_keys):
        history_keys = history_keys.join(
            broadcast(batch_keys.toDF(*stored_keys)), join_condition, "left_semi"
        )
        # The matches are a subset of the batch's keys, so they can be broadcast too.
        history_keys = broadcast(history_keys.distinct())
    else:
        history_keys = broadcast_if_small(
            _find_candidate_matches(history_keys, batch_keys, coarse_key).distinct()
        )
    flagged_keys = history_keys.toDF(*stored_keys).withColumn(flag_col, lit(True))
    return df.join(flagged_keys, join_condition, "left").select(
        *df.columns, isnotnull(flag_col).alias(flag_col)
    )


def _find_candidate_matches(
    history_keys: DataFrame, batch_keys: DataFrame, coarse_key: Column | None
) -> DataFrame:
    """Return the rows of ``history_keys`` found in ``batch_keys``, possibly with false positives."""

    def select_distinct(df: DataFrame, value: Column) -> DataFrame:
        return df.select(value.alias("value")).distinct()

    key_hash = xxhash64(*batch_keys.columns)
    hashes, is_small = _check_broadcastable(select_distinct(batch_keys, key_hash))
    if not is_small:
        if coarse_key is not None:
            coarse_hash = xxhash64(coarse_key)
            history_keys = prefilter(
                history_keys, coarse_hash, select_distinct(batch_keys, coarse_hash)
            )
        hashes = hashes.join(select_distinct(history_keys, key_hash), "value")
    return prefilter(history_keys, key_hash, hashes)


def prefilter(df: DataFrame, value: Column, allowed_df: DataFrame) -> DataFrame:
    """Keep rows whose ``value`` is in ``allowed_df``, or all rows if it is too large to broadcast.

    Use this as a cheap filter ahead of an exact comparison that requires a shuffle.
    """
    allowed_df, is_small = _check_broadcastable(allowed_df.toDF("_allowed"))
    if not is_small:
        return df
    return df.join(broadcast(allowed_df), value == col("_allowed"), "left_semi")
