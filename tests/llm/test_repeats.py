"""Test suffix-array and Lempel-Ziv deduplication against brute-force window enumeration."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    sort_records,
    edge_case_records,
    generate_prose,
    split_words,
)
from tests.support import rows
from tillbook.llm import queries
from tillbook.llm.anchors import Windows
from tillbook.llm.substring_dedup import (
    ReferenceBlock,
    remove_repeated_passages,
    windows_seen_before,
)
from tillbook.llm.suffix_dedup import remove_repeated_bytes
from tillbook.llm.suffix_sorting import sort_suffixes


def brute_force_remove_bytes(records, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in records]
    window_counts = Counter(
        t[i : i + width] for _, t in texts for i in range(len(t) - width + 1)
    )
    for doc_id, text in texts:
        keep_mask = np.ones(len(text), bool)
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                keep_mask[i : i + width] = False
        kept_bytes = np.frombuffer(text, np.uint8)[keep_mask].tobytes()
        span_count = int((~keep_mask & np.append(True, keep_mask[:-1])).sum())
        yield doc_id, len(text), len(text) - len(kept_bytes), span_count, kept_bytes


def brute_force_remove_words(records, width):
    seen = set()
    for doc_id, text in sort_records(records):
        words = split_words(text)
        keep_mask = np.ones(len(words), bool)
        for i in range(len(words) - width + 1):
            if (window := tuple(words[i : i + width])) in seen:
                keep_mask[i : i + width] = False
            seen.add(window)
        kept_words = [word for word, is_kept in zip(words, keep_mask) if is_kept]
        yield doc_id, len(words), len(words) - len(kept_words), kept_words


def assert_bytes_removed(spark, records, width, **options):
    result = remove_repeated_bytes(
        create_documents_df(spark, records), width, **options
    )
    actual = [(*row[:3], len(row.spans), bytes(row.kept)) for row in result.collect()]
    assert sort_records(actual) == sort_records(
        brute_force_remove_bytes(records, width)
    )


def assert_words_removed(spark, records, width, **options):
    result = remove_repeated_passages(
        create_documents_df(spark, records), width, **options
    )
    actual = [(*row[:3], split_words(row.text)) for row in result.collect()]
    assert sort_records(actual) == sort_records(
        brute_force_remove_words(records, width)
    )


def corpus_with_repeats():
    passage = generate_prose("passage", 60)
    page = generate_prose("page", 300)
    texts = [
        f"{generate_prose(n, 30)} {passage} {generate_prose(-n, n % 7)}"
        for n in range(1, 40)
    ]
    texts += [
        page,
        page,
        page.replace(" ", "\n"),
        *(replace_random_words(page, n, 4) for n in range(10)),
    ]
    texts += [
        f"{generate_prose('a', 50)} {generate_prose('b', 9)} {generate_prose('a', 50)}",
        generate_prose("alone", 400),
    ]
    texts += [
        f"{generate_prose(n, 5)} {f'ab{n} ' * n}{generate_prose(-n, 5)}"
        for n in (19, 20, 21, 40, 41, 42)
    ]
    random.Random(1).shuffle(texts)
    return [*enumerate(texts), (None, passage), *edge_case_records()]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 255, 2**20]), max_size=80), st.integers(1, 90))
def test_sort_suffixes_sorts_to_depth_and_buckets_equal_prefixes(symbols, depth):
    suffixes, buckets = sort_suffixes(np.array(symbols, np.int64), depth)
    prefixes = sorted(symbols[i : i + depth] for i in range(len(symbols)))
    assert [symbols[i : i + depth] for i in suffixes] == prefixes
    assert list(buckets) == [
        prefixes.index(symbols[i : i + depth]) for i in sorted(suffixes)
    ]


@settings(deadline=None, database=None)
@given(st.text("ab", max_size=120), st.integers(1, 12), st.integers(0, 8))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    text, gram_size, extra_width
):
    windows = Windows(gram_size + extra_width, gram_size, of_words=False)
    anchor_by_window = {}
    covered_starts = []
    for batch in windows.pieces(text.encode()):
        for anchor, start, end, is_periodic in zip(*batch):
            starts = range(start, end - windows.width + 1)
            segment_windows = [text[i : i + windows.width] for i in starts]
            assert all(
                anchor_by_window.setdefault(window, anchor) == anchor
                for window in segment_windows
            )
            assert is_periodic or len(set(segment_windows)) == len(segment_windows)
            covered_starts += starts
    assert covered_starts == list(range(len(text) - windows.width + 1))


def test_factorization_takes_longest_previous_match():
    block = ReferenceBlock(np.array([0, 1, 2, 3, 1, 2, 3, 0, 1, 4]), np.array([4, 6]))
    starts, ends = block.factors()
    assert [list(block.symbols[start:end]) for start, end in zip(starts, ends)] == [
        [1, 2, 3],
        [0, 1],
    ]


def test_factorization_handles_many_segments_with_same_suffix():
    segment_count = 100_000
    block = ReferenceBlock(np.tile([0, 1, 2], segment_count), np.full(segment_count, 3))
    starts, ends = block.factors()
    assert np.array_equal(starts, block.starts[1:]) and np.array_equal(
        ends, block.ends[1:]
    )


def test_detects_repeat_spanning_factor_boundary():
    _, seen = windows_seen_before(
        [b"x a b y", b"a b c d", b"x a b c d"], np.ones(3), width=4
    )
    assert list(np.flatnonzero(seen)) == [9]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=6, max_size=30), min_size=1, max_size=6),
    st.integers(1, 6),
)
def test_windows_seen_before_matches_brute_force(segments, width):
    _, seen = windows_seen_before(
        [" ".join(s).encode() for s in segments], np.ones(1), width
    )
    windows = [
        segment[i : i + width] for segment in segments for i in range(len(segment))
    ]
    assert list(seen) == [
        len(w) == width and w in windows[:n] for n, w in enumerate(windows)
    ]


def test_repeated_bytes_match_brute_force(spark, at_any_size):
    duplicate = (77, generate_prose("twice", 90))
    assert_bytes_removed(
        spark,
        [*corpus_with_repeats(), duplicate, duplicate, (77, generate_prose("id", 90))],
        200,
    )


def test_repeated_passages_match_brute_force(spark, at_any_size):
    assert_words_removed(spark, corpus_with_repeats(), 20)


def test_splitting_skewed_anchors_preserves_results(spark):
    assert_bytes_removed(spark, corpus_with_repeats(), 200, anchor_bytes=600)
    assert_words_removed(spark, corpus_with_repeats(), 20, anchor_bytes=400)


@pytest.mark.parametrize("width", [1, 9])
def test_two_letter_alphabet_matches_brute_force(spark, width):
    rng = random.Random(width)
    records = [(n, " ".join(rng.choices("ab", k=rng.randrange(30)))) for n in range(40)]
    assert_bytes_removed(spark, records, 2 * width - 1)
    assert_words_removed(spark, records, width)


def test_ignores_short_and_cross_document_repeats(spark):
    records = [
        (1, "1abcd2"),
        (2, "3abcd4"),
        (3, "5wxy6"),
        (4, "7wxy8"),
        (5, "cd"),
        (6, "23"),
    ]
    result = remove_repeated_bytes(create_documents_df(spark, records), min_bytes=4)
    assert rows(result, "doc_id", "text") == [(1, "12"), (2, "34"), *records[2:]]
    assert rows(result.filter("doc_id = 1"), "spans") == [([(1, 5)],)]


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    result = remove_repeated_bytes(
        create_documents_df(spark, [(1, "abcé"), (2, "abcè")]), min_bytes=4
    )
    assert rows(result, "text") == [("�",), ("�",)]


def test_keeps_first_occurrence_and_preserves_remaining_whitespace(spark):
    records = [(1, "a b c"), (1, "a b c"), (2, " Title\n\na  b\tc end\n")]
    result = remove_repeated_passages(create_documents_df(spark, records), min_words=3)
    assert rows(result, "doc_id", "text") == [*records[:2], (2, " Title\n\nend\n")]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).count() == 0
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0


def test_queries_match_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    records = rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    assert rows(queries.repeated_bytes(spark, data_dir)) == [
        (*row, hashlib.sha256(kept_bytes).hexdigest())
        for *row, kept_bytes in brute_force_remove_bytes(records, 200)
    ]
    assert rows(queries.repeated_passages(spark, data_dir)) == [
        (*row, hashlib.sha256(" ".join(kept_words).encode()).hexdigest())
        for *row, kept_words in brute_force_remove_words(records, 20)
    ]
