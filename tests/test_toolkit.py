"""Test the distributed utilities against brute-force results and check their handling of skew."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise, product
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from tests.support import (
    as_if_large,
    configured,
    create_df,
    collect_as_dict,
    get_physical_plan,
    rows,
)
from tillbook.toolkit import joins, ordering, sizing
from tillbook.toolkit.components import connected_components
from tillbook.toolkit.parallel import run_concurrently
from tillbook.toolkit.reshape import combine_single_rows
from tillbook.toolkit.scratch import checkpoint, materialize, create_scratch_dir


def largest_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_standard_join(spark, at_any_size, how):
    keys = [None, None, *[3] * 20, *[77] * 5, *range(40)]
    left_df = create_df(
        spark, "key bigint, row int", [(key, row) for row, key in enumerate(keys)]
    )
    lookup_df = create_df(
        spark, "key bigint, value int", [(key, key % 3 or None) for key in range(30)]
    )
    assert rows(joins.lookup_join(left_df, lookup_df, "key", how)) == rows(
        left_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", [5, -1, None])
def test_lookup_join_on_large_table_avoids_hot_key_skew(spark, hot_key):
    skewed_key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id"))
    left_df = spark.range(8000, numPartitions=64).select(skewed_key.alias("key"))
    lookup_df = spark.range(8000).select(
        col("id").alias("key"), col("id").alias("value")
    )
    with as_if_large(spark), configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert largest_partition_share(left_df.join(lookup_df, "key", "left")) > 0.5
        assert (
            largest_partition_share(joins.lookup_join(left_df, lookup_df, "key")) < 0.2
        )


def test_large_table_is_not_broadcast(spark):
    with as_if_large(spark):
        left_df = spark.range(100)
        assert "Broadcast" in get_physical_plan(
            left_df.join(joins.broadcast_if_small(spark.range(5)), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            left_df.join(joins.broadcast_if_small(spark.range(50)), "id")
        )


def test_table_with_few_rows_is_broadcast_only_within_byte_limit(spark):
    def is_broadcast(text_length):
        df = spark.range(20).withColumn("text", repeat(lit("x"), text_length))
        return "Broadcast" in get_physical_plan(
            spark.range(5).join(joins.broadcast_if_small(df), "id")
        )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (is_broadcast(1000), is_broadcast(1_000_000)) == (True, False)


def test_null_and_unmatched_keys_are_flagged_as_orphans(spark, at_any_size):
    keys = [None, *range(30), 1, 29]
    fact_df = create_df(spark, "key bigint", [(key,) for key in keys])
    dimension_df = create_df(spark, "key bigint", [(1,), (1,), (2,), (None,)])
    flagged_df = joins.flag_orphan_keys(fact_df, dimension_df, "key", "unlisted")
    assert Counter(rows(flagged_df)) == Counter(
        (key, key not in (1, 2)) for key in keys
    )


@pytest.mark.parametrize("groups", [2, 100])
def test_flag_existing_rows_is_null_safe_and_does_not_duplicate_rows(
    spark, at_any_size, groups
):
    batch = list(product([None, *range(12)], [None, "x"]))
    history = [*batch[::3], *batch[::3], (99, "x")]
    batch_df, history_df = (
        create_df(spark, "a int, b string", records) for records in (batch, history)
    )
    flagged_df = joins.flag_existing_rows(
        batch_df, history_df, ["a", "b"], "seen", coarse_key=col("a") % groups
    )
    assert Counter(rows(flagged_df)) == Counter((*row, row in history) for row in batch)


@pytest.fixture(scope="module")
def timeline():
    """Return sorted (group, position, value) rows. The middle group spans every range partition."""
    rng = random.Random(0)
    groups = sorted(rng.choices("abbbbbbbbc", k=300))
    return [
        (group, position, rng.choice([1] * 30 + [2]))
        for position, group in enumerate(groups)
    ]


def create_shuffled_df(spark, timeline):
    records = random.Random(0).sample(timeline, len(timeline))
    return create_df(spark, "g string, position int, value int", records)


def values_by_group(timeline):
    return [[row[2] for row in group] for _, group in groupby(timeline, lambda r: r[0])]


def test_running_totals_continue_across_range_partitions(spark, at_any_size, timeline):
    amounts = {"v": col("value")}
    totals_df = ordering.add_running_totals(
        create_shuffled_df(spark, timeline), ["position"], amounts, by=["g"]
    )
    expected = [
        (s, sum(group))
        for group in values_by_group(timeline)
        for s in accumulate(group)
    ]
    assert [row[3:] for row in rows(totals_df)] == expected


def test_forward_fill_stops_at_group_boundary(spark, at_any_size, timeline):
    sparse_rows = [
        (group, position, position if position in (3, 60, 61, 290) else None)
        for group, position, _ in timeline
    ]
    filled_df = ordering.forward_fill(
        create_shuffled_df(spark, sparse_rows), ["g"], ["position"], "value"
    )
    expected_groups = (
        accumulate(group, lambda acc, x: x or acc)
        for group in values_by_group(sparse_rows)
    )
    assert [row[2] for row in rows(filled_df)] == [
        value for group in expected_groups for value in group
    ]


def test_run_ids_continue_across_range_partitions(spark, at_any_size, timeline):
    runs_df = ordering.assign_run_ids(
        create_shuffled_df(spark, timeline), ["g"], ["position"], "value", "run"
    )
    assert [row[3] for row in rows(runs_df)] == [
        run_id
        for group in values_by_group(timeline)
        for run_id, (_, run) in enumerate(groupby(group), start=1)
        for _ in run
    ]


def test_dense_keys_follow_code_point_order(spark, at_any_size):
    names = [*map(str, range(200)), "a", "B", "é", "😀", "ﬁ"]
    keyed_df = ordering.dense_keys(
        create_df(spark, "name string", zip(names)), "name", "key", 2**40
    )
    assert rows(keyed_df) == list(enumerate(sorted(names), start=2**40 + 1))


def test_filter_top_ranks_keeps_ties_and_limits_before_shuffle(spark):
    scores_df = create_df(spark, "score int", zip([5, 9, 9, 7, 7, 1]))
    top_df = ordering.filter_top_ranks(scores_df, "score", 2, "rank")
    assert "Partial" in get_physical_plan(top_df)
    assert rows(top_df) == [(7, 2), (7, 2), (9, 1), (9, 1)]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain, star = range(400), range(1000, 1300)
    edges = [*pairwise(chain), *((leaf, star[-1]) for leaf in star), (-1, -2), (-2, -1)]
    labels = collect_as_dict(
        connected_components(create_df(spark, "a int, b int", edges)),
        "node",
        "component",
    )
    members = {label: set() for label in labels.values()}
    for node, label in labels.items():
        members[label].add(node)
    assert sorted(members.values(), key=len) == [{-1, -2}, set(star), set(chain)]


def test_combine_single_rows_returns_nulls_for_empty_input(spark):
    assert rows(
        combine_single_rows(spark.range(1).toDF("a"), spark.range(0).toDF("b"))
    ) == [(0, None)]


def test_repartitions_only_when_parallelism_is_low(spark):
    def is_repartitioned(size_mb):
        df = spark.range(int(size_mb * 1024**2 / 8))
        return "Exchange" in get_physical_plan(
            sizing.repartition_if_low_parallelism(df, col("id") % 100)
        )

    assert [is_repartitioned(size_mb) for size_mb in (0.1, 4, 1_000_000)] == [
        False,
        True,
        False,
    ]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_materialize_and_checkpoint_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert create_scratch_dir(spark).startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
