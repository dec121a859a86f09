"""Tests for benchmark decontamination, checked against a brute-force sliding-window search."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    sort_records,
    edge_case_records,
    generate_prose,
)
from tests.support import create_df, get_physical_plan, rows
from tillbook.llm import decontamination, queries
from tillbook.llm.decontamination import contamination_report, drop_contaminated
from tillbook.llm.item_index import ItemIndex, MatchConfig, Shingles

BENCHMARK_ITEMS = [
    generate_prose(f"item {n}", length)
    for n, length in enumerate([5, 14, 30, 30, 60, 120])
]


def create_benchmark_df(spark, records):
    return create_df(spark, "item_id bigint, text string", list(records))


def reference_simhash(bag):
    bit_sums = [
        sum(w if h >> bit & 1 else -w for h, w in bag.items()) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if bit_sums[bit] > 0)


def brute_force_matches(text, config):
    def to_bag(pairs):
        return sum((Counter({int(h): int(w)}) for h, w in pairs), Counter())

    doc_shingles = list(zip(*Shingles.of(text.encode(), config.shingle_words)))
    for item_id, item in enumerate(BENCHMARK_ITEMS):
        item_shingles = list(zip(*Shingles.of(item.encode(), config.shingle_words)))
        item_bag, matches = to_bag(item_shingles), []
        for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
            window_bag = to_bag(doc_shingles[start : start + len(item_shingles)])
            similarity = (window_bag & item_bag).total() / (
                window_bag | item_bag
            ).total()
            if similarity >= config.min_similarity:
                distance = (
                    reference_simhash(window_bag) ^ reference_simhash(item_bag)
                ).bit_count()
                matches += [(item_id, start, similarity, distance)] * (
                    distance <= config.radius
                )
        if matches:
            yield max(matches, key=lambda match: match[2])


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(2, 0.5, 11), MatchConfig(3, 0.6, 6)]
)
def test_index_matches_brute_force(matching):
    items = [
        (n, Shingles.of(t.encode(), matching.shingle_words))
        for n, t in enumerate(BENCHMARK_ITEMS)
    ]
    index = ItemIndex(items, matching)
    inexact_count = 0
    for n in range(48):
        text = f"{generate_prose(n, n % 9)} {replace_random_words(BENCHMARK_ITEMS[n % 6], n, n // 12)} {generate_prose(-n, n % 5)}"
        matches = sorted(index.matches(text.encode()))
        assert matches == list(brute_force_matches(text, matching))
        inexact_count += any(match.distance for match in matches)
    assert inexact_count


def test_default_radius_detects_edited_items_near_similarity_threshold():
    texts = [generate_prose(f"borderline {n}", 52) for n in range(600)]
    items = [(n, Shingles.of(text.encode(), 5)) for n, text in enumerate(texts)]
    index = ItemIndex(items, MatchConfig())
    detected = []
    for (n, item), text in zip(items, texts):
        edited_text = replace_random_words(text, n).encode()
        edited_bag = Shingles.of(edited_text, 5).bag(0, 48)
        item_bag = item.bag(0, 48)
        if (edited_bag & item_bag).total() / (edited_bag | item_bag).total() >= 0.8:
            detected.append(bool(index.matches(edited_text)))
    assert len(detected) > 200 and np.mean(detected) >= 0.995


def test_lookup_memory_is_bounded_when_all_items_share_a_prompt():
    prompt = generate_prose("prompt", 12)
    texts = [f"{prompt} {generate_prose(n, 20 + n % 3)}" for n in range(2000)]
    index = ItemIndex(
        [(n, Shingles.of(t.encode(), 5)) for n, t in enumerate(texts)], MatchConfig()
    )
    document = " ".join(
        [*(f"{prompt} {generate_prose(n, 20)}" for n in range(2000, 2500)), texts[7]]
    ).encode()
    tracemalloc.start()
    try:
        assert [match.item_id for match in index.matches(document)] == [7]
        assert tracemalloc.get_traced_memory()[1] < 16 * 1024**2
    finally:
        tracemalloc.stop()


def test_shingle_weight_equals_letter_count():
    assert np.array_equal(Shingles.of("a, bb ccc-dddd".encode(), 2).weights, [3, 5, 7])


@pytest.mark.parametrize("block_bytes", [900, 10**6])
def test_detects_leak_variants_and_keeps_clean_documents(
    spark, block_bytes, at_any_size
):
    leaked_records = [
        (1, f"{generate_prose(1, 50_000)} {BENCHMARK_ITEMS[1]}"),
        (2, BENCHMARK_ITEMS[2].upper().replace(" ", " |\n")),
        (
            3,
            f"{BENCHMARK_ITEMS[3]} {generate_prose(3, 9)} {replace_random_words(BENCHMARK_ITEMS[5], 3)}",
        ),
        (4, " ".join(BENCHMARK_ITEMS[5].split()[:-4])),
        (5, BENCHMARK_ITEMS[0]),
        (5, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[4]),
    ]
    clean_records = [
        (5, "other"),
        (None, "other"),
        (6, BENCHMARK_ITEMS[4][:150] + generate_prose(6, 90)),
        *edge_case_records(),
    ]
    benchmark_df = create_benchmark_df(
        spark,
        [
            *enumerate(BENCHMARK_ITEMS),
            (0, BENCHMARK_ITEMS[0]),
            (7, None),
            (8, ""),
            (9, "one"),
        ],
    )
    docs_df = create_documents_df(spark, leaked_records + clean_records)
    report_df = contamination_report(docs_df, benchmark_df, block_bytes=block_bytes)
    assert report_df.count() == len(leaked_records + clean_records)
    expected = [
        (None, [4]),
        (1, [1]),
        (2, [2]),
        (3, [3, 5]),
        (4, [5]),
        (5, [0]),
        (5, [0]),
    ]
    assert (
        rows(report_df.filter("contaminated"), "doc_id", "matches.item_id") == expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, block_bytes=block_bytes)
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id", "text") == sort_records(clean_records)


def test_plan_evaluates_match_udf_once(spark):
    docs_df = create_documents_df(spark, [(1, "a")])
    benchmark_df = create_benchmark_df(spark, [])
    plan = get_physical_plan(
        decontamination._find_block_matches(docs_df, benchmark_df, MatchConfig())
    )
    assert plan.count("ArrowEvalPython") == 1


def test_empty_tables(spark):
    benchmark_df = create_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))
    assert (
        contamination_report(create_documents_df(spark, []), benchmark_df).count() == 0
    )
    report_df = contamination_report(
        create_documents_df(spark, [(1, BENCHMARK_ITEMS[1])]),
        create_benchmark_df(spark, []),
    )
    assert rows(report_df) == [(1, False, [])]


def test_query_flags_only_sample_documents_containing_benchmark_items(spark, data_root):
    def load_normalised_texts(table_name, id_column):
        records = rows(queries.read_table(spark, sf_dir, table_name), id_column, "text")
        return [
            (n, " ".join(re.findall(r"\w+", text.casefold()))) for n, text in records
        ]

    sf_dir = str(data_root / "sf0.01")
    items = load_normalised_texts("benchmark", "item_id")
    texts = load_normalised_texts("documents", "doc_id")
    expected = [
        (doc_id, any(item in text for _, item in items)) for doc_id, text in texts
    ]
    assert (
        rows(queries.benchmark_leaks(spark, sf_dir), "doc_id", "contaminated")
        == expected
    )
    assert any(contaminated for _, contaminated in expected)
