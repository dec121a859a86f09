"""Tests that streaming output is independent of arrival order, batch size and restarts."""

import itertools
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests import shop
from tests.awkward_tables import FILES_DDL, generate_edge_case_tables, write_data_folder
from tests.support import (
    as_if_large,
    assert_matches_sql,
    create_df,
    make_raw_line,
    add_row_numbers,
    rows,
    write_table,
)
from tillbook.errors import SchemaMismatchError
from tillbook.operators import cleaning
from tillbook.plans.ingest import ingest_sheets
from tillbook.schema import RAW_TO_STANDARD_COLUMN, HEADER_TO_COLUMN, STAGING
from tillbook.sources.lines import RAW_DDL, read_lines
from tillbook.sources.table_set import TableSet
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import batches, quality, staging, totals
from tillbook.streaming.arrivals import read_line_stream
from tillbook.toolkit.folders import COMMIT_MARKER, Folder

NUM_FILES = 4
VALUE_COLUMNS = [name for name in STAGING.columns if not name.startswith("source_")]


@pytest.fixture(scope="module")
def records():
    tables = generate_edge_case_tables()
    return tables | {"invoice_lines": tables["refresh_lines"]}


@pytest.fixture(scope="module")
def whole(records, tmp_path_factory):
    """Write each table to a single file and return the paths keyed by table name."""
    folder = write_data_folder(tmp_path_factory.mktemp("whole"), records)
    return {path.stem: path for path in folder.iterdir()}


def simulate_crash_on_commit(after_commit):
    original_write_text = Folder.write_text

    def failing_write_text(folder, name, text):
        if name != COMMIT_MARKER or after_commit:
            original_write_text(folder, name, text)
        if name == COMMIT_MARKER:
            raise OSError("stopped on purpose")

    return patch.object(Folder, "write_text", failing_write_text)


@pytest.fixture
def run_roughly(spark, records, tmp_path, output, monkeypatch):
    """Return a runner that feeds a job file by file, crashing before one commit and after another."""
    monkeypatch.setattr(batches, "PARTS_PER_MERGE", 2)
    input_dir = tmp_path / "inbox"
    file_counter = itertools.count()

    def write_next_file():
        file_index = next(file_counter)
        write_table(
            input_dir / f"{file_index}.parquet",
            RAW_DDL,
            records["refresh_lines"][file_index::NUM_FILES],
        )

    def run(start_query):
        def process_available_files():
            start_query(
                read_line_stream(spark, str(input_dir), files_per_batch=1), output
            ).awaitTermination()

        write_next_file()
        process_available_files()
        for after_commit in (False, True):
            write_next_file()
            with simulate_crash_on_commit(after_commit), pytest.raises(
                StreamingQueryException
            ):
                process_available_files()
        write_next_file()
        process_available_files()

    return run


def test_staging_deduplicates_across_batches(spark, run_roughly, whole, output):
    run_roughly(staging.start)
    expected_df = cleaning.clean(read_lines(spark, str(whole["refresh_lines"])))
    staging_df = staging.read(spark, output)
    assert rows(staging_df, *VALUE_COLUMNS) == rows(expected_df, *VALUE_COLUMNS)
    assert rows(staging.read_exceptions(spark, output)) == rows(
        cleaning.filter_exceptions(staging_df)
    )


def test_daily_revenue_counts_late_and_duplicate_lines_once(
    spark, run_roughly, whole, output
):
    run_roughly(totals.start_daily_revenue)
    assert_matches_sql(
        totals.read_daily_revenue(spark, output), "stream_daily_revenue", **whole
    )
    tables = batches.load_committed_tables(spark, output)
    assert (tables.version.number, {len(parts) for parts in tables.parts.values()}) == (
        5,
        {2},
    )


def test_invoice_spanning_batches_counts_as_one_order(
    spark, run_roughly, whole, output
):
    known_customers_df = Warehouse.open(
        spark, str(whole["stored_customers"].parent)
    ).customers
    run_roughly(
        lambda stream_df, output_dir: totals.start_customer_totals(
            stream_df, known_customers_df, output_dir
        )
    )
    result_df = totals.read_customer_totals(spark, output)
    assert_matches_sql(result_df, "stream_customer_totals", **whole)


def test_large_batches_return_same_rows_and_clean_up_scratch_files(
    spark, records, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    scratch_dir = Folder(spark, spark.conf.get("spark.checkpoint.dir"))
    for file_index in range(2):
        write_table(
            input_dir / f"{file_index}.parquet",
            RAW_DDL,
            records["refresh_lines"][file_index::2],
        )
    entries_before = scratch_dir.names()
    with as_if_large(spark):
        stream_df = read_line_stream(spark, str(input_dir), files_per_batch=1)
        staging.start(stream_df, output).awaitTermination()
    assert scratch_dir.names() == entries_before
    expected_df = cleaning.clean(read_lines(spark, str(input_dir)))
    assert rows(staging.read(spark, output), *VALUE_COLUMNS) == rows(
        expected_df, *VALUE_COLUMNS
    )


def test_running_stream_picks_up_new_files(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    write_table(
        input_dir / "first.parquet", RAW_DDL, add_row_numbers([make_raw_line()])
    )
    query = quality.start(
        read_line_stream(spark, str(input_dir)), output, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert rows(quality.read(spark, output), "row_count", "blocks_build") == [
            (1, False)
        ]
        # Spark ignores dot-prefixed files, so the stream never reads a partially written file.
        write_table(
            input_dir / ".second",
            RAW_DDL,
            add_row_numbers([make_raw_line(invoicedate="soon")]),
        )
        (input_dir / ".second").rename(input_dir / "second.parquet")
        query.processAllAvailable()
        assert rows(quality.read(spark, output), "row_count", "blocks_build") == [
            (2, True)
        ]
    finally:
        query.stop()


def test_sheet_quality_accumulates_across_batches(spark, run_roughly, whole, output):
    run_roughly(quality.start)
    assert_matches_sql(quality.read(spark, output), "stream_sheet_quality", **whole)


def test_streaming_ingest_output_matches_batch_cleaning(spark, tmp_path, output):
    csv_rows = [
        HEADER_TO_COLUMN,
        *([line[name] or "" for name in RAW_TO_STANDARD_COLUMN] for line in shop.LINES),
    ]
    raw_path = str(tmp_path / "raw")
    content = "\n".join(map(",".join, csv_rows))
    ingest_sheets(create_df(spark, FILES_DDL, [(1, "s", None, content)]), raw_path)
    staging.start(read_line_stream(spark, raw_path), output).awaitTermination()
    assert rows(staging.read(spark, output)) == rows(
        cleaning.clean(read_lines(spark, raw_path))
    )
    assert cleaning.filter_sales(staging.read(spark, output)).count() == 7


def test_schema_mismatch_is_rejected_at_startup_and_at_runtime(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = read_line_stream(spark, str(input_dir))
    write_table(
        input_dir / "odd.parquet",
        RAW_DDL.replace("price", "cost"),
        add_row_numbers([make_raw_line()]),
    )
    with pytest.raises(SchemaMismatchError, match="cost"):
        read_line_stream(spark, str(input_dir))
    with pytest.raises(
        StreamingQueryException, match="odd.parquet lacks the column unit_price"
    ):
        staging.start(stream_df, output).awaitTermination()
    assert Folder(spark, output).versions() == []


def test_small_late_batch_reads_only_affected_partitions(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    empty_customers_df = create_df(spark, "customer_id string", [])
    history = [
        make_raw_line(customer_id=str(n), invoicedate=f"2023-{n % 12 + 1:02}-05")
        for n in range(99)
    ]
    original_read_shelves = TableSet.read_shelves
    read_stats = {}

    def spy_read_shelves(tables, name, partitions):
        pruned_df = original_read_shelves(tables, name, partitions)
        read_stats[name] = (
            len(pruned_df.inputFiles()),
            len(tables.read(name).inputFiles()) >= 12,
        )
        return pruned_df

    for name, batch in (
        ("old", history),
        ("late", [history[2] | {"stockcode": "JUG"}]),
    ):
        write_table(input_dir / f"{name}.parquet", RAW_DDL, add_row_numbers(batch))
        with patch.object(TableSet, "read_shelves", spy_read_shelves):
            stream_df = read_line_stream(spark, str(input_dir))
            totals.start_customer_totals(
                stream_df, empty_customers_df, output
            ).awaitTermination()
    assert read_stats == dict.fromkeys(
        ("seen_lines", "seen_orders", totals.TOTALS_TABLE), (1, True)
    )
    customer_df = totals.read_customer_totals(spark, output).filter("customer_id = '2'")
    assert rows(customer_df, "orders", "revenue") == [(1, 5)]
