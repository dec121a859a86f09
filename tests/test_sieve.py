"""Tests that the duplicate pre-filter lets unique rows skip the shuffle and misses no duplicates."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.event_log import recorded
from tests.support import (
    as_if_large,
    create_df,
    make_raw_line,
    add_row_numbers,
    rows,
    write_table,
)
from tillbook.operators import cleaning, profiling
from tillbook.schema import BUSINESS_COLUMNS
from tillbook.sources.lines import RAW_DDL, read_lines
from tillbook.toolkit import sieve, sizing


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    """Return synthetic lines: mostly distinct, with a few edge-case duplicates and near-duplicates."""
    distinct_lines = [
        make_raw_line(
            invoice=str(n // 20), stockcode=f"P{n % 500}", description=f"Item {n**9:x}"
        )
        for n in range(6000)
    ]
    variants = [
        "500",
        "500",
        " 500.0",
        "500.00\t",
        "ß1",
        "SS1",
        None,
        None,
        "",
        " ",
        ".0",
    ]
    near_duplicates = [
        *(make_raw_line(invoice=variant) for variant in variants),
        *(make_raw_line(stockcode=variant) for variant in variants),
        make_raw_line(quantity="3"),
        distinct_lines[7] | {"sheet_no": 0, "source_sheet": "earlier"},
    ]
    path = tmp_path_factory.mktemp("sieve") / "lines.parquet"
    return read_lines(
        spark,
        write_table(path, RAW_DDL, add_row_numbers(distinct_lines + near_duplicates)),
    )


def measure_shuffle_bytes(spark, log_dir, query):
    log_dir.mkdir()
    with recorded(spark, log_dir) as run, as_if_large(spark):
        result = rows(query())
    return result, run.shuffled_bytes


@pytest.mark.parametrize(
    ("block_bits", "least_alone"), [(sieve.BLOCK_BITS, 1490), (1, 0)]
)
def test_no_false_negatives_even_when_filter_is_saturated(
    spark, block_bits, least_alone
):
    keys = [None, None, *[7] * 300, *range(500), *range(2000)]
    df = create_df(spark, "key bigint", [(key,) for key in keys])
    with as_if_large(spark), patch.object(sieve, "BLOCK_BITS", block_bits):
        unique_keys, candidate_keys = (
            [key for (key,) in split_df.collect()] for split_df in sieve.sift(df, "key")
        )
    counts = Counter(keys)
    assert Counter(unique_keys + candidate_keys) == counts
    assert all(counts[key] == 1 for key in unique_keys)
    assert len(unique_keys) >= least_alone


def test_cleaning_returns_same_rows_with_less_than_half_the_shuffle_bytes(
    spark, lines, tmp_path
):
    def clean_without_prefilter():
        return cleaning.to_staging(cleaning.deduplicate(cleaning.parse_lines(lines)))

    expected, baseline_bytes = measure_shuffle_bytes(
        spark, tmp_path / "all", clean_without_prefilter
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, tmp_path / "few", lambda: cleaning.clean(lines)
    )
    assert actual == expected
    assert 0 < shuffle_bytes < baseline_bytes / 2


def test_short_scan_tasks_preserves_session_config(spark):
    with pytest.raises(OSError), sizing.short_scan_tasks(spark):
        assert (
            int(spark.conf.get(sizing.MIN_SCAN_PARTITIONS_CONF))
            > spark.sparkContext.defaultParallelism
        )
        raise OSError
    assert spark.conf.get(sizing.MIN_SCAN_PARTITIONS_CONF, None) is None
    custom_session = spark.newSession()
    custom_session.conf.set(sizing.MIN_SCAN_PARTITIONS_CONF, "2")
    with sizing.short_scan_tasks(custom_session):
        assert custom_session.conf.get(sizing.MIN_SCAN_PARTITIONS_CONF) == "2"
    assert custom_session.conf.get(sizing.MIN_SCAN_PARTITIONS_CONF) == "2"


def test_profiling_returns_same_counts_with_less_than_half_the_shuffle_bytes(
    spark, lines, tmp_path
):
    count_without_prefilter = lines.groupBy(*BUSINESS_COLUMNS).count
    _, baseline_bytes = measure_shuffle_bytes(
        spark, tmp_path / "all", count_without_prefilter
    )
    expected = {
        "exact_duplicate_rows_including_first": 10,
        "exact_duplicate_extra_rows": 5,
    }
    expected |= profiling.grain(lines).first().asDict()
    expected |= (
        profiling.coverage(lines).select(*profiling.DISTINCT_COUNTS).first().asDict()
    )
    counts, shuffle_bytes = measure_shuffle_bytes(
        spark,
        tmp_path / "few",
        lambda: profiling.compute_distinct_metrics(lines).select(*expected),
    )
    assert counts == [tuple(expected.values())]
    assert 0 < shuffle_bytes < baseline_bytes / 2
