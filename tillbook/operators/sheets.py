"""Validate incoming CSV sheets and parse their lines.

Spark's CSV reader is not used because it cannot provide line numbers, and because an unclosed
quote makes it consume the following lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tillbook.functions.text import empty_to_null, line_id
from tillbook.schema import HEADER_TO_COLUMN
from tillbook.toolkit.joins import lookup_join
from tillbook.toolkit.reshape import alias_columns, union_by_name

LOADED = "loaded"
QUARANTINED = "quarantined"
HEADER = "header"
MISMATCH = "MISMATCH"
ACCEPTED = "ACCEPTED"

_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = (
    rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN}){{{len(HEADER_TO_COLUMN) - 1}}}\z"
)
# Captures a cell's text without its outer quotes. Expects a valid line with a comma appended.
_CELL_VALUE_PATTERN = r'"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^",]*+)"?,'
_FILE_KEY_COLUMNS = ("sheet_no", "source_sheet")


def _content_or_empty() -> Column:
    return coalesce("content", lit(""))


def _strip_quotes(text: Column) -> Column:
    is_quoted = text.startswith('"') & text.endswith('"') & (length(text) > 1)
    return when(is_quoted, substring(text, 2, length(text) - 2)).otherwise(text)


def _with_header(files: DataFrame) -> DataFrame:
    """Parse the header into ``names`` and add its missing and extra columns."""
    first_line = substring_index(_content_or_empty(), "\n", 1)
    strip_pattern = when(
        _content_or_empty().contains("\n"), r"\A\x{FEFF}|\r\z"
    ).otherwise(r"\A\x{FEFF}")
    raw_names = split(
        empty_to_null(regexp_replace(first_line, strip_pattern, lit(""))), ","
    )
    names = coalesce(transform(raw_names, _strip_quotes), array())
    return with_header_errors(files.withColumn("names", names))


def with_header_errors(sheets: DataFrame) -> DataFrame:
    """Add the missing and extra (unexpected or duplicate) columns of the header ``names``."""
    names = col("names")
    required = lit(list(HEADER_TO_COLUMN))

    def is_extra(name: Column, index: Column) -> Column:
        return ~array_contains(required, name) | (array_position(names, name) <= index)

    missing = array_except(required, names)
    extra = F.filter(names, is_extra)
    return sheets.withColumns({"missing_columns": missing, "extra_columns": extra})


def _has_expected_columns() -> Column:
    return F.size("missing_columns") + F.size("extra_columns") == 0


def format_header_error(sheet_name: Column) -> Column:
    """Return a struct of the sheet name and its missing and extra columns, or null if valid."""
    error = struct(sheet_name.alias("sheet"), "missing_columns", "extra_columns")
    return when(~_has_expected_columns(), error)


def with_digest(files: DataFrame) -> DataFrame:
    """Add the ``sha256`` of each file's content, reusing a precomputed digest if present."""
    precomputed = [col("sha256")] if "sha256" in files.columns else []
    digest = coalesce(*precomputed, sha2("content", 256), sha2(lit(""), 256))
    return files.withColumn("sha256", digest)


def checksum_status() -> Column:
    return (
        when(isnull("declared_sha256"), "UNDECLARED")
        .when(lower("declared_sha256") == col("sha256"), "MATCH")
        .otherwise(MISMATCH)
    )


def _is_valid_file() -> Column:
    return _has_expected_columns() & (checksum_status() != MISMATCH)


def validate_headers(files: DataFrame) -> DataFrame:
    """Return each file's missing and extra columns, and whether its header is accepted."""
    accepted = _has_expected_columns().alias("accepted")
    return _with_header(files).select(
        *_FILE_KEY_COLUMNS, "missing_columns", "extra_columns", accepted
    )


def validate_checksums(files: DataFrame) -> DataFrame:
    """Return each file's size and whether its checksum matches the declared one."""
    size = octet_length(_content_or_empty()).cast("bigint").alias("size_bytes")
    return with_digest(files).select(
        *_FILE_KEY_COLUMNS, size, checksum_status().alias("status")
    )


def filter_accepted_files(files: DataFrame) -> DataFrame:
    """Return files that pass the header and checksum checks, with column positions (``places``)."""
    return (
        _with_header(with_digest(files))
        .filter(_is_valid_file())
        .select(*_FILE_KEY_COLUMNS, _column_positions())
    )


def read_sheets(
    files: DataFrame, large_file_lines: DataFrame | None = None
) -> DataFrame:
    """Validate and parse the files in a single pass, tagging each row with its ``outcome``.

    Each file yields a *header* row with its validation results. Each non-empty data line of an
    accepted file yields one row: *loaded*, with its cells, or *quarantined*, with its raw text.
    ``large_file_lines`` holds the numbered lines of files too large to read as a single value.
    """
    lines = _explode_numbered_lines(files)
    if large_file_lines is not None:
        large_files = filter_accepted_files(files.filter(isnotnull("sha256")))
        lines = union_by_name(
            lines,
            lookup_join(
                large_file_lines.filter("line != ''"), large_files, "sheet_no", "inner"
            ),
        )
    line = col("line")
    # Only lines containing quotes need the regex; the rest are split on commas.
    regex_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_VALUE_PATTERN))
    cells = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), regex_cells
    )
    is_valid = F.size("cells").eqNullSafe(len(HEADER_TO_COLUMN))
    outcome = (
        when(isnotnull("gates"), HEADER).when(is_valid, LOADED).otherwise(QUARANTINED)
    )

    def get_cell_value(header: str) -> Column:
        cell = element_at("cells", col("places")[header])
        return when(is_valid, empty_to_null(replace(cell, lit('""'), lit('"'))))

    return lines.withColumn("cells", cells).select(
        *_FILE_KEY_COLUMNS,
        "source_row_number",
        line_id().alias("source_line_id"),
        *alias_columns(
            {name: get_cell_value(header) for header, name in HEADER_TO_COLUMN.items()}
        ),
        when(~is_valid, line).alias("line_text"),
        "gates",
        outcome.alias("outcome"),
    )


def verdicts(files: DataFrame, file_format: str) -> DataFrame:
    """Return each file's first failed check with its details, or ACCEPTED with its line count."""
    verdict = (
        when(checksum_status() == MISMATCH, "CHECKSUM_MISMATCH")
        .when(~col("readable").eqNullSafe(True), "UNREADABLE")
        .when(F.size("wrong_sheets") > 0, "WRONG_COLUMNS")
        .otherwise(ACCEPTED)
    )
    return files.select(
        lit(file_format).alias("kind"),
        "file_no",
        "file_name",
        verdict.alias("verdict"),
        when(verdict == ACCEPTED, col("line_count")).alias("line_count"),
        "declared_sha256",
        "sha256",
        when(verdict == "WRONG_COLUMNS", col("wrong_sheets")).alias("wrong_sheets"),
    )


def file_validation_results(parsed_rows: DataFrame) -> DataFrame:
    """Compute per-file :func:`verdicts` from the output of :func:`read_sheets`."""
    line_counts = (
        parsed_rows.filter(col("outcome") == LOADED).groupBy("sheet_no").count()
    )
    files = parsed_rows.filter(col("outcome") == HEADER).join(
        line_counts, "sheet_no", "left"
    )
    file_metadata = files.select(
        col("sheet_no").alias("file_no"),
        col("source_sheet").alias("file_name"),
        "gates.*",
        lit(True).alias("readable"),
        coalesce("count", lit(0)).alias("line_count"),
    )
    return verdicts(file_metadata, "CSV")


def find_malformed_lines(files: DataFrame) -> DataFrame:
    """Return the lines of accepted files that do not parse into eight well-formed cells."""
    quarantined = read_sheets(files).filter(col("outcome") == QUARANTINED)
    return quarantined.select(*_FILE_KEY_COLUMNS, "source_row_number", "line_text")


def _column_positions() -> Column:
    positions = {
        header: array_position("names", header).cast("int")
        for header in HEADER_TO_COLUMN
    }
    return struct(*alias_columns(positions)).alias("places")


def _explode_numbered_lines(files: DataFrame) -> DataFrame:
    """Explode files into numbered data lines with their column positions (``places``).

    Each file also yields a header row with its validation results (``gates``).
    """
    header_errors = array_compact(array(format_header_error(col("source_sheet"))))
    normalized_content = replace("content", lit("\r\n"), lit("\n"))
    split_files = _with_header(with_digest(files)).select(
        *_FILE_KEY_COLUMNS,
        _column_positions(),
        struct("declared_sha256", "sha256", header_errors.alias("wrong_sheets")).alias(
            "gates"
        ),
        split(when(_is_valid_file(), normalized_content).otherwise(""), "\n").alias(
            "lines"
        ),
    )
    is_header = col("index") == 0
    return (
        split_files.select(
            *_FILE_KEY_COLUMNS,
            "places",
            "gates",
            posexplode_outer("lines").alias("index", "line"),
        )
        .filter(is_header | (col("line") != ""))
        .select(
            *_FILE_KEY_COLUMNS,
            "places",
            when(is_header, col("gates")).alias("gates"),
            when(~is_header, col("line")).alias("line"),
            (col("index").cast("bigint") + 1).alias("source_row_number"),
        )
    )
