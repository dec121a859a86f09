"""Tests for versioned output folders, table sets and CSV I/O."""

import random
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import day, create_df, parse_datetime, rows
from tillbook.errors import ConcurrentWriteError, MissingInputError
from tillbook.operators import reconciliation
from tillbook.sources.csv_tables import read_csv, write_csv
from tillbook.sources.table_set import TableSet, list_obsolete_versions
from tillbook.toolkit.folders import Folder, get_current_version, new_version


def commit_note(spark, output, note):
    with new_version(spark, output) as version:
        version.write_json("note.json", note)
    return version


def read_note(spark, output):
    return get_current_version(spark, output).read_json("note.json")


def test_latest_committed_version_is_current(spark, output):
    with pytest.raises(MissingInputError):
        get_current_version(spark, output)
    commit_note(spark, output, "first")
    commit_note(spark, output, "second £")
    assert read_note(spark, output) == "second £"


def test_failed_run_removes_only_its_uncommitted_version(spark, output):
    first_version = commit_note(spark, output, "first")
    Path(output, "mine.txt").write_text("not the job's")
    with pytest.raises(ZeroDivisionError), new_version(spark, output) as version:
        version.write_json("note.json", "half done")
        raise ZeroDivisionError
    assert Folder(spark, output).names() == ["mine.txt", first_version.name]


def test_uncommitted_version_of_killed_run_is_never_read(spark, output):
    commit_note(spark, output, "first")
    with pytest.raises(KeyboardInterrupt), new_version(
        spark, output
    ) as uncommitted_version:
        uncommitted_version.write_json("note.json", "half done")
        raise KeyboardInterrupt
    assert read_note(spark, output) == "first"
    commit_note(spark, output, "second")
    assert read_note(spark, output) == "second"
    assert uncommitted_version.path in list_obsolete_versions(spark, output)


def test_commit_fails_if_concurrent_run_commits_first(spark, output):
    with pytest.raises(ConcurrentWriteError), new_version(
        spark, output
    ) as stale_version:
        stale_version.write_json("note.json", "slow")
        commit_note(spark, output, "fast")
    assert read_note(spark, output) == "fast"


def test_versions_referenced_by_current_tables_are_not_obsolete(spark, output):
    version_paths = []
    for index, write in enumerate(
        [TableSet.replace, TableSet.replace, TableSet.append]
    ):
        with new_version(spark, output) as version:
            tables = TableSet.continued_in(version, version.parent.latest_version())
            write(tables, "numbers", spark.range(index, index + 1))
            tables.write_manifest()
        version_paths.append(version.path)
    assert rows(tables.read("numbers")) == [(1,), (2,)]
    assert list_obsolete_versions(spark, output) == version_paths[:1]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_csv_round_trip_preserves_arbitrary_strings(spark, output, compression):
    # Build synthetic strings from tokens that a CSV reader might interpret as syntax.
    tokens = [*"\",\\\n\r\t #'aé😀\x00\x85", "\r\n", "\N{BOM}", "null", "NaN"]
    rng = random.Random(0)
    strings = [None, *tokens]
    strings += ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(3000)]
    records = [
        *zip(strings, reversed(strings)),
        (None, None),
        ("", ""),
        ("long" * 50_000, None),
    ]
    df = create_df(spark, "first string, last string", records)
    assert rows(write_csv(df, Folder(spark, output), compression)) == rows(df)


def test_csv_round_trip_preserves_typed_values(spark, output):
    records = [
        (
            2**62,
            Decimal("-9999999999999999.0001"),
            parse_datetime("2024-09-29 02:30:00.000001"),
            None,
        ),
        (None, Decimal(0), parse_datetime("1500-03-01"), day("0001-01-01")),
        (-1, None, None, day("9999-12-31")),
    ]
    df = create_df(spark, "a bigint, b decimal(20,4), c timestamp_ntz, d date", records)
    assert rows(write_csv(df, Folder(spark, output))) == rows(df)


def test_read_csv_rejects_mismatched_header(spark, output):
    write_csv(spark.range(1), Folder(spark, output))
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(Folder(spark, output), "other bigint").collect()


def test_digests_detect_shifted_null_and_missing_duplicate(spark):
    def reconcile(*records):
        source_df, target_df = (
            create_df(spark, "a int, b int", r) for r in ([(1, None)] * 2, records)
        )
        digests_agree = (
            reconciliation.compare_digests(source_df, target_df).first().digests_agree
        )
        return (
            digests_agree,
            reconciliation.count_differing_rows(source_df, target_df).first()[0],
        )

    assert reconcile((1, None), (1, None)) == (True, 0)
    assert reconcile((1, None), (None, 1)) == (False, 2)
    assert reconcile((1, None)) == (False, 1)
