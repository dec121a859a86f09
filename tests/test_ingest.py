"""Tests for sheet ingestion. All files are synthetic, and some are deliberately malformed."""

import hashlib

import pytest

from tests.awkward_tables import FILES_DDL
from tests.support import (
    configured,
    create_df,
    collect_as_dict,
    get_physical_plan,
    rows,
)
from tillbook.errors import MissingInputError, SchemaMismatchError
from tillbook.operators import sheets
from tillbook.plans.ingest import ingest_sheets
from tillbook.schema import BUSINESS_COLUMNS, HEADER_TO_COLUMN
from tillbook.sources.deliveries import read_sheets
from tillbook.sources.lines import read_lines

HEADER = ",".join(HEADER_TO_COLUMN)
CELLS = ("500", "MUG", "Blue mug", "2", "2024-03-01 09:30:00", "1.25", "71", "Norway")
LINE = ",".join(CELLS)


def create_sheet_files_df(spark, *contents):
    files = [
        (sheet_no, f"f{sheet_no}", None, content)
        for sheet_no, content in enumerate(contents)
    ]
    return create_df(spark, FILES_DDL, files)


def test_header_validation_reports_missing_and_extra_columns(spark):
    invalid_header = HEADER.replace("Price", "price") + ",Country"
    quoted_bom_header = "\N{BOM}" + HEADER.replace("Price", '"Price"') + "\r\n"
    validation_df = sheets.validate_headers(
        create_sheet_files_df(spark, quoted_bom_header, invalid_header, None)
    )
    assert collect_as_dict(
        validation_df, "sheet_no", "missing_columns", "extra_columns", "accepted"
    ) == {
        0: ([], [], True),
        1: (["Price"], ["price", "Country"], False),
        2: (list(HEADER_TO_COLUMN), [], False),
    }


def test_malformed_and_blank_lines_preserve_row_numbers_and_subsequent_rows(
    spark, output
):
    unclosed_quote_line = LINE.replace("Blue", '"Blue')
    quoted_line = ',"", a ,"9"", tall",,,,'
    content = "\r\n".join(
        [HEADER, unclosed_quote_line, "", quoted_line, LINE + ",", LINE]
    )
    result = ingest_sheets(create_sheet_files_df(spark, content), output)
    assert collect_as_dict(result.loaded, "source_line_id", *BUSINESS_COLUMNS) == {
        "f0:4": (None, None, " a ", '9", tall', None, None, None, None),
        "f0:6": CELLS,
    }
    assert rows(result.quarantined) == [
        (0, "f0", 2, unclosed_quote_line),
        (0, "f0", 5, LINE + ","),
    ]


def test_split_reads_match_whole_file_rows_and_validation_results(spark, tmp_path):
    lines = [
        HEADER,
        *(LINE.replace("500", str(n)) if n % 7 else "" for n in range(200)),
        "c\rut\r",
    ]
    contents = {"lf": "\n".join(lines), "crlf": "\N{BOM}" + "\r\n".join([*lines, ""])}
    contents |= {
        "changed": contents["lf"],
        "wrong": "wrong\n" * 500,
        "small": f"{HEADER}\n{LINE}",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    for name in ("crlf", "changed"):
        digest = hashlib.sha256(contents["crlf"].encode()).hexdigest()
        (tmp_path / f"{name}.csv.sha256").write_text(digest)

    whole_file_df = sheets.read_sheets(*read_sheets(spark, str(tmp_path)))
    assert get_physical_plan(whole_file_df).count("content:binary") == 1
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        split_input = read_sheets(spark, str(tmp_path), large_file_bytes=1000)
    assert len(split_input.more_lines.inputFiles()) > 3 * len(contents)
    split_df = sheets.read_sheets(*split_input)
    assert rows(split_df.drop("gates")) == rows(whole_file_df.drop("gates"))
    assert collect_as_dict(
        sheets.file_validation_results(split_df), "file_name", "verdict", "line_count"
    ) == {
        "changed.csv": ("CHECKSUM_MISMATCH", None),
        "crlf.csv": ("ACCEPTED", 171),
        "lf.csv": ("ACCEPTED", 171),
        "small.csv": ("ACCEPTED", 1),
        "wrong.csv": ("WRONG_COLUMNS", None),
    }


def test_directory_ingest_maps_columns_by_name_and_is_idempotent(spark, tmp_path):
    input_dir = tmp_path
    output = str(tmp_path / "loaded")
    (input_dir / "old").mkdir()
    reordered_csv = "\n".join(
        ",".join(reversed(row)) for row in (HEADER_TO_COLUMN, CELLS)
    )
    files = {
        "w [1]+%.csv": reordered_csv,
        "cut.csv": HEADER,
        "empty.csv": "",
        "old/a.csv": HEADER,
    }
    digest = hashlib.sha256(reordered_csv.encode()).hexdigest()
    files |= {
        f"{name}.sha256": f"{digest.upper()}  x\n"
        for name in ("w [1]+%.csv", "cut.csv")
    }
    for name, content in files.items():
        (input_dir / name).write_text(content)

    for _ in range(2):
        result = ingest_sheets(read_sheets(spark, str(input_dir)), output)
    assert rows(read_lines(spark, output)) == [(3, "w [1]+%.csv", 2, *CELLS)]
    assert collect_as_dict(result.refused, "file_name", "verdict", "wrong_sheets") == {
        "cut.csv": ("CHECKSUM_MISMATCH", None),
        "empty.csv": ("WRONG_COLUMNS", [("empty.csv", list(HEADER_TO_COLUMN), [])]),
    }


def test_ingest_raises_on_missing_input_or_schema_mismatch(spark, tmp_path, output):
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(MissingInputError):
            ingest_sheets(read_sheets(spark, str(path)), output)
    with pytest.raises(SchemaMismatchError):
        ingest_sheets(
            create_sheet_files_df(spark, HEADER).drop("declared_sha256"), output
        )
