"""Test SimHash clustering against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    sort_records,
    edge_case_records,
    generate_prose,
    split_words,
)
from tests.support import as_if_large, configured, create_df, get_physical_plan, rows
from tillbook.llm import queries
from tillbook.llm.covering import covering_masks, find_spanning_edges
from tillbook.llm.simhash import drop_near_duplicates, near_duplicate_groups


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def is_within_radius(a, b, radius=4):
    return ((a ^ b) % 2**64).bit_count() <= radius


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(records):
    hashed_docs = [(doc_id, reference_simhash(text)) for doc_id, text in records]
    fingerprints = {fingerprint for _, fingerprint in hashed_docs}
    components = reference_components(
        fingerprints,
        (pair for pair in combinations(fingerprints, 2) if is_within_radius(*pair)),
    )
    for doc_id, fingerprint in hashed_docs:
        member_ids = [
            other_id
            for other_id, other_fingerprint in hashed_docs
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def build_corpus():
    pages = [generate_prose(n, 900) for n in range(3)]
    texts = [replace_random_words(page, n, n % 4) for page in pages for n in range(15)]
    texts += ["Two WORDS", "two\twords", "É", "é"]
    null_id_records = [(None, pages[0]), (None, generate_prose("nameless", 50))]
    return [
        *enumerate(texts),
        (3, texts[3]),
        (4, generate_prose("same id", 50)),
        *null_id_records,
        *edge_case_records(),
    ]


@pytest.mark.parametrize(("radius", "seed"), [(0, 0), (1, 0), (3, 1), (4, 0), (4, 1)])
def test_masks_cover_all_bit_differences_within_radius(radius, seed):
    bit_combinations = combinations([1 << bit for bit in range(64)], radius)
    differences = np.array([sum(bits) for bits in bit_combinations], np.uint64)
    for mask in covering_masks(radius, seed):
        differences = differences[differences & np.uint64(mask % 2**64) != 0]
    assert len(differences) == 0


def test_masks_keep_enough_bits_to_limit_collisions():
    assert min((mask % 2**64).bit_count() for mask in covering_masks(4)) >= 32


@pytest.mark.parametrize("bucket_size", [32, 2048])
def test_spanning_edges_preserve_connected_components(spark, bucket_size):
    rng, fingerprints = random.Random(5), set()
    for centre in (rng.getrandbits(64), rng.getrandbits(64), 0):
        for _ in range(250):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(36, 64), rng.randint(2, 7))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = rows(find_spanning_edges(fingerprints_df, 4, bucket_size))
    close_pairs = [
        pair for pair in combinations(fingerprints, 2) if is_within_radius(*pair)
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, close_pairs
    )


def test_groups_match_brute_force(spark, at_any_size):
    result = near_duplicate_groups(create_documents_df(spark, build_corpus()))
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in result.collect()
    ]
    assert sort_records(actual) == sort_records(brute_force_clusters(build_corpus()))
    assert len({row[2] for row in actual}) < len({row[1] for row in actual})


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    page = generate_prose("page", 3000)
    other_page = generate_prose("other", 40)
    records = [
        (5, page),
        (5, page),
        (9, replace_random_words(page, 1)),
        (None, page),
        (5, other_page),
        (7, None),
    ]
    docs_df = create_documents_df(spark, [*records, (8, ""), (None, "alone")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == sort_records(
        [(None, "alone"), *records[4:], (5, page)]
    )


def test_drop_near_duplicates_shuffles_texts_once(spark):
    with as_if_large(spark):
        plan = get_physical_plan(
            drop_near_duplicates(create_documents_df(spark, [(1, "a"), (2, "b")]))
        )
    assert len(re.findall(r"hashpartitioning\([^,]*keeper", plan)) == len(
        ["texts", "keepers"]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    records = rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force_clusters(records)
    ]
    assert rows(queries.simhash_groups(spark, data_dir)) == expected
