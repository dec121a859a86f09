"""Tests for source mixing: targets match a reference allocation and rounding error is bounded."""

from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import edge_case_records, with_conflicting_columns, split_words
from tests.support import create_df, get_physical_plan, rows
from tillbook.llm import queries
from tillbook.llm.mixing import cycled_weights, mix, plan_mix


def create_source_documents_df(spark, records):
    df = create_df(spark, "doc_id bigint, text string, source string", list(records))
    return with_conflicting_columns(df)


def create_weights_df(spark, *weights):
    return create_df(spark, "source string, weight double", weights)


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_valid_plan(plan_df, records):
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    rows_by_id = {row.doc_id: row for row in plan_df.collect()}
    assert len(rows_by_id) == len(records)
    for doc_id, text, source in records:
        assert rows_by_id[doc_id].size == len(split_words(text))
        source_sizes[source] += len(split_words(text))
        rows_by_source[source].append(rows_by_id[doc_id])
    for source, target in reference_targets(source_sizes).items():
        for row in rows_by_source[source]:
            assert (row.source_size, row.target) == (
                source_sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.copies * row.size
            assert not row.size or abs(row.copies - target / source_sizes[source]) < 1
        rounding_error = abs(sum(row.taken for row in rows_by_source[source]) - target)
        assert rounding_error < max(1, *(row.size for row in rows_by_source[source]))


def test_meets_targets_within_one_document_regardless_of_partitioning(
    spark, at_any_size
):
    sources = ["hot"] * 12 + ["Z", "a", "a", "a", "é", "é", "😀", "￿", None, None, None]
    records = [(n, "w " * (n * 7 % 40), sources[n % len(sources)]) for n in range(1500)]
    records += [(n, text, "odd") for n, text in edge_case_records()] + [
        (None, None, "wordless")
    ]
    docs_df = create_source_documents_df(spark, records)
    weights_df = cycled_weights(docs_df, (3, 1, 2))
    plan_df = plan_mix(docs_df, weights_df, 1.5, fan_in=16)
    assert_valid_plan(plan_df, records)
    assert rows(plan_df) == rows(
        plan_mix(docs_df.repartition(5), weights_df, 1.5, fan_in=16)
    )
    assert "Python" not in get_physical_plan(plan_df)


def test_sampling_rate_is_independent_of_document_length(spark):
    lengths = (1, 3, 10, 40, 100)
    docs_df = create_source_documents_df(
        spark, [(n, "w " * lengths[n % 5], f"s{n // 5}") for n in range(10_000)]
    )
    plan_df = plan_mix(docs_df, cycled_weights(docs_df, [1]), total_share=0.3, fan_in=3)
    sampling_rates = rows(plan_df.groupBy("size").avg("copies"))
    assert sampling_rates == [
        (length, pytest.approx(0.3, abs=0.04)) for length in lengths
    ]


def test_mix_repeats_rows_as_planned(spark):
    records = [(1, "a b", None), (1, "a b", None), (4, "", None)]
    records += [(2, "c", "unlisted"), (3, "d", "zero")]
    docs_df = create_source_documents_df(spark, records)
    weights_df = create_weights_df(spark, (None, 0.5), ("zero", 0.0), ("x", 9.0))
    plan_df = plan_mix(docs_df, weights_df, total_share=5)
    assert rows(plan_df, "doc_id", "target", "copies") == [
        (1, 8.0, 2),
        (1, 8.0, 2),
        (2, 0.0, 0),
        (3, 0.0, 0),
        (4, 8.0, 0),
    ]
    mixed_df = mix(docs_df, weights_df, total_share=5)
    assert mixed_df.columns == docs_df.columns
    assert rows(mixed_df, "doc_id", "copy") == [(1, 1), (1, 1), (1, 2), (1, 2)]


def test_empty_input_returns_empty_plan(spark):
    docs_df = create_source_documents_df(spark, [])
    assert plan_mix(docs_df, cycled_weights(docs_df, [1])).count() == 0


def test_query_meets_targets_on_sample_data(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    records = rows(
        queries.read_table(spark, sf_dir, "documents"), "doc_id", "text", "source"
    )
    assert_valid_plan(queries.source_mix(spark, sf_dir), records)
