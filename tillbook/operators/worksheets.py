"""Validate incoming ``.xlsx`` workbooks and parse their worksheets into lines.

A workbook is a zip archive of XML parts that reference each other: tabs reference worksheets, text
cells the shared strings table, and numeric cells the style that marks them as dates. Each part
type is parsed with Spark's ``from_xml``, and references are resolved with joins. Worksheet rows are
repartitioned across the cluster before parsing. The format limits a worksheet to about a million
rows, which bounds the size of each window partition.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    flatten,
    from_xml,
    get,
    greatest,
    initcap,
    inline,
    inline_outer,
    isnotnull,
    lag,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from tillbook.functions import spreadsheet
from tillbook.functions.text import empty_to_null, line_id, concat_text
from tillbook.operators import sheets
from tillbook.schema import LINEAGE_COLUMNS, HEADER_TO_COLUMN
from tillbook.sources.archives import extract_xml_parts
from tillbook.toolkit.joins import lookup_join, broadcast_if_small
from tillbook.toolkit.ordering import dense_keys, cumulative_window
from tillbook.toolkit.parallel import run_concurrently
from tillbook.toolkit.reshape import alias_columns, union_by_name
from tillbook.toolkit.scratch import materialize

_WORKBOOK_KEY = "workbook_no"
_WORKSHEET_KEYS = [_WORKBOOK_KEY, "worksheet_no"]
_MAX_ROWS = 2**20

# Spark schemas for the required subset of the format. XML attributes start with an underscore.
_WORKBOOK_SCHEMA = (
    "workbookPr struct<_date1904 string>, "
    "sheets struct<sheet array<struct<_name string, _id string>>>"
)
_RELATIONSHIPS_SCHEMA = (
    "Relationship array<struct<_Id string, _Type string, _Target string>>"
)
_STYLES_SCHEMA = (
    "numFmts struct<numFmt array<struct<_numFmtId int, _formatCode string>>>, "
    "cellXfs struct<xf array<struct<_numFmtId int>>>"
)
_RICH_TEXT_SCHEMA = "struct<t string, r array<struct<t string>>>"
_ROW_SCHEMA = f"_r bigint, c array<struct<_r string, _t string, _s int, v string, is {_RICH_TEXT_SCHEMA}>>"


class ParsedWorkbooks(NamedTuple):
    """The validation result for each file, and the lines of the accepted files."""

    verdicts: DataFrame
    lines: DataFrame


def parse_workbooks(
    files: DataFrame, sheets_before: Column | int = 0
) -> ParsedWorkbooks:
    """Validate and parse workbooks. A file is rejected if any worksheet, even hidden, is invalid.

    Each worksheet yields one line per row, from row 2 to its last non-empty row. ``sheet_no``
    numbers the worksheets in workbook and tab order, offset by ``sheets_before``.
    """
    is_checksum_ok = sheets.checksum_status() != sheets.MISMATCH
    parts = materialize(
        extract_xml_parts(
            sheets.with_digest(files).filter(is_checksum_ok), _WORKBOOK_KEY
        )
    )
    worksheets, shared_strings = run_concurrently(
        files.sparkSession,
        lambda: materialize(_list_worksheets(parts)),
        # Not materialized here: the lookup join already does that to measure their size.
        lambda: _parse_shared_strings(parts),
    )
    rows = materialize(
        _assemble_non_empty_rows(_parse_cells(parts, worksheets, shared_strings))
    )
    worksheets = materialize(_with_header(worksheets, rows))
    verdicts = materialize(_validate_files(files, worksheets))
    accepted_files = verdicts.filter(col("verdict") == sheets.ACCEPTED).select(
        "file_no", "file_name"
    )
    worksheets = worksheets.join(
        accepted_files.toDF(_WORKBOOK_KEY, "file_name"), _WORKBOOK_KEY
    ).withColumn("tab", struct(*_WORKSHEET_KEYS))
    return ParsedWorkbooks(
        verdicts,
        _build_raw_lines(
            rows, dense_keys(worksheets, "tab", "sheet_no", sheets_before)
        ),
    )


def _parse_xml(xml: Column | str, schema: str) -> Column:
    return from_xml(
        xml, schema, {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"}
    )


def _parse_part(part_name: str, schema: str) -> Column:
    return when(col("part") == part_name, _parse_xml("xml", schema))


def _extract_elements(parts: DataFrame, tag: str) -> DataFrame:
    """Extract each ``tag`` element as raw XML with its position (``place``), and repartition."""
    tag_pattern = rf"(?:\w+:)?{tag}"
    matches = regexp_extract_all(
        "xml", lit(rf"(?s)<{tag_pattern}\b(?:[^>]*/>|.*?</{tag_pattern}\s*>)"), 0
    )
    elements = parts.select(
        _WORKBOOK_KEY, "part", posexplode(matches).alias("place", "xml")
    )
    return elements.repartition(_WORKBOOK_KEY, "part", shiftright("place", 10))


def _collect_workbook_metadata(parts: DataFrame) -> DataFrame:
    """Return one row per workbook with its parsed metadata and the names of its readable parts."""
    parsed = parts.select(
        _WORKBOOK_KEY,
        "part",
        isnotnull("xml").alias("sound"),
        _parse_part("xl/workbook.xml", _WORKBOOK_SCHEMA).alias("listing"),
        _parse_part("xl/_rels/workbook.xml.rels", _RELATIONSHIPS_SCHEMA).alias("links"),
        _parse_part("xl/styles.xml", _STYLES_SCHEMA).alias("styles"),
    )
    is_readable, part = col("sound"), col("part")
    return parsed.groupBy(_WORKBOOK_KEY).agg(
        collect_list("listing").alias("listings"),
        flatten(collect_list("links.Relationship")).alias("links"),
        collect_list("styles").alias("styles"),
        collect_set(when(is_readable, part)).alias("sound_parts"),
        bool_or(~is_readable & part.rlike("sharedStrings|styles")).alias("damaged"),
    )


def _list_worksheets(parts: DataFrame) -> DataFrame:
    """List each worksheet's name and ``part``, with its workbook's date system and date styles."""
    sheet_links = F.filter("links", lambda link: link["_Id"] == col("sheet._id"))
    target = col("link._Target")
    part_path = when(target.startswith("/"), substr(target, lit(2)))

    def is_date_style(style: Column) -> Column:
        custom_formats = F.filter(
            "numFmts.numFmt", lambda entry: entry["_numFmtId"] == style["_numFmtId"]
        )
        return spreadsheet.is_date_format(
            style["_numFmtId"], get(custom_formats, 0)["_formatCode"]
        )

    is_readable = array_contains("sound_parts", col("part")) & ~col("damaged")
    return (
        _collect_workbook_metadata(parts)
        .select("*", inline("listings"))
        .select("*", inline_outer("styles"))
        .withColumn("date_styles", transform("cellXfs.xf", is_date_style))
        .select("*", posexplode("sheets.sheet").alias("position", "sheet"))
        .withColumn("link", explode_outer(sheet_links))
        .filter(~col("link._Type").endswith("/chartsheet").eqNullSafe(True))
        .withColumn("part", part_path.otherwise(concat_text("xl/", target)))
        .select(
            _WORKBOOK_KEY,
            (col("position") + 1).alias("worksheet_no"),
            col("sheet._name").alias("sheet"),
            "part",
            col("workbookPr._date1904").isin("1", "true").alias("from_1904"),
            "date_styles",
            is_readable.eqNullSafe(True).alias("readable"),
        )
    )


def _extract_text(item: Column) -> Column:
    """Return the text of a plain or rich text item, concatenating any styled runs."""
    return concat_ws("", item["t"], item["r"]["t"])


def _parse_shared_strings(parts: DataFrame) -> DataFrame:
    items = _extract_elements(parts.filter(col("part") == "xl/sharedStrings.xml"), "si")
    parsed = items.withColumns(
        {"item": _parse_xml("xml", _RICH_TEXT_SCHEMA), "string_no": col("place")}
    )
    return parsed.select(
        _WORKBOOK_KEY, "string_no", _extract_text(col("item")).alias("string")
    )


def _extract_inline_text(cell: Column) -> Column:
    """Return a cell's value as text, or null if it is empty or references a shared string."""
    cell_type = coalesce(cell["_t"], lit("n"))
    raw_value = cell["v"]
    serial_date = when(
        get("date_styles", coalesce(cell["_s"], lit(0))), raw_value.try_cast("double")
    )
    timestamp_text = spreadsheet.serial_to_text(serial_date, col("from_1904"))
    return empty_to_null(
        when(
            cell_type == "n",
            coalesce(timestamp_text, spreadsheet.shortest_decimal(raw_value)),
        )
        .when(cell_type == "inlineStr", _extract_text(cell["is"]))
        .when(cell_type == "b", initcap(raw_value.try_cast("boolean").cast("string")))
        .when(
            cell_type == "d",
            left(raw_value.try_cast("timestamp_ntz").cast("string"), lit(19)),
        )
        .when(cell_type == "str", raw_value)
    )


def _parse_cells(
    parts: DataFrame, worksheets: DataFrame, shared_strings: DataFrame
) -> DataFrame:
    """Parse each row into ``texts`` by column: one record of inline values, one per shared string.

    Only shared string references are exploded, so the rest of the row bypasses the lookup join.
    """
    # A cell without an address is in the column after the previous cell.
    column_offsets = transform(
        "row.c", lambda cell, index: spreadsheet.column_number(cell["_r"]) - index - 1
    )

    def parse_cell(cell: Column, position: Column) -> Column:
        offset = coalesce(
            get("skipped", position), array_max(F.slice("skipped", 1, position))
        )
        return struct(
            (position + 1 + coalesce(offset, lit(0))).alias("column"),
            _extract_inline_text(cell).alias("text"),
            when(cell["_t"] == "s", cell["v"]).try_cast("int").alias("string_no"),
        )

    def select_cells_with(field: str) -> Column:
        non_null_cells = F.filter("cells", lambda cell: cell[field].isNotNull())
        return transform(
            non_null_cells,
            lambda cell: struct(
                cell["column"].alias("column"), cell[field].alias(field)
            ),
        )

    row_keys = [*_WORKSHEET_KEYS, "place", "address"]
    rows = materialize(
        _extract_elements(parts, "row")
        .withColumn("row", explode(array(_parse_xml("xml", _ROW_SCHEMA))))
        .withColumns({"address": col("row._r"), "skipped": column_offsets})
        .join(broadcast_if_small(worksheets), [_WORKBOOK_KEY, "part"])
        .withColumn("cells", transform("row.c", parse_cell))
        .select(
            *row_keys,
            select_cells_with("text").alias("texts"),
            select_cells_with("string_no").alias("shared"),
        )
    )
    resolved = lookup_join(
        rows.select(*row_keys, inline("shared")),
        shared_strings,
        [_WORKBOOK_KEY, "string_no"],
        "inner",
    )
    texts = array(struct("column", col("string").alias("text"))).alias("texts")
    return union_by_name(
        rows.drop("shared"), resolved.filter("string != ''").select(*row_keys, texts)
    )


def _assemble_non_empty_rows(cells: DataFrame) -> DataFrame:
    """Return non-empty rows with their ``number``, ``texts`` and the ``previous`` row's number."""
    worksheet_window = Window.partitionBy(*_WORKSHEET_KEYS).orderBy("place")
    # A row without an address directly follows the previous row.
    row_offset = F.max(col("address") - col("place")).over(
        cumulative_window(worksheet_window)
    )
    return (
        cells.groupBy(*_WORKSHEET_KEYS, "place", "address")
        .agg(sort_array(flatten(collect_list("texts"))).alias("texts"))
        .withColumn("number", col("place") + greatest(row_offset, lit(1)))
        .filter(size("texts") > 0)
        .select(
            *_WORKSHEET_KEYS,
            "number",
            "texts",
            lag("number").over(worksheet_window).alias("previous"),
        )
    )


def _get_cell_text(column: Column) -> Column:
    position = array_position(col("texts.column"), column)
    return get(col("texts.text"), position.cast("int") - 1)


def _with_header(worksheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each worksheet's header ``names``, header errors and last non-empty row number."""
    column_count = len(HEADER_TO_COLUMN)
    headers = transform(sequence(lit(1), lit(column_count)), _get_cell_text)
    overflow_texts = F.filter("texts", lambda cell: cell["column"] > column_count)[
        "text"
    ]
    overflow_row = when(
        size(overflow_texts) > 0, struct("number", overflow_texts.alias("texts"))
    )
    worksheet_summaries = rows.groupBy(*_WORKSHEET_KEYS).agg(
        F.max(when(col("number") == 1, headers)).alias("titles"),
        F.min(overflow_row).alias("beside"),
        F.max("number").alias("last_row"),
    )
    worksheets_with_headers = worksheets.join(
        worksheet_summaries, _WORKSHEET_KEYS, "left"
    ).withColumn("names", coalesce(array_compact("titles"), array()))
    extra_columns = concat("extra_columns", coalesce("beside.texts", array()))
    return sheets.with_header_errors(worksheets_with_headers).withColumn(
        "extra_columns", extra_columns
    )


def _validate_files(files: DataFrame, worksheets: DataFrame) -> DataFrame:
    header_error = struct(
        "worksheet_no", sheets.format_header_error(col("sheet")).alias("fault")
    )
    is_within_row_limit = coalesce("last_row", lit(0)) <= _MAX_ROWS
    workbook_summaries = worksheets.groupBy(_WORKBOOK_KEY).agg(
        bool_and(col("readable") & is_within_row_limit).alias("readable"),
        array_compact(sort_array(collect_list(header_error))["fault"]).alias(
            "wrong_sheets"
        ),
        F.sum(col("last_row") - 1).alias("line_count"),
    )
    file_metadata = (
        sheets.with_digest(files)
        .drop("content")
        .join(workbook_summaries, _WORKBOOK_KEY, "left")
    )
    return sheets.verdicts(
        file_metadata.withColumnRenamed(_WORKBOOK_KEY, "file_no"), "XLSX"
    )


def _build_raw_lines(rows: DataFrame, worksheets: DataFrame) -> DataFrame:
    source_sheet = concat_text(col("file_name"), "/", col("sheet")).alias(
        "source_sheet"
    )
    worksheet_metadata = worksheets.select(
        *_WORKSHEET_KEYS, "sheet_no", source_sheet, "names"
    )
    is_non_empty = col("source_row_number") == col("number")
    cells = {
        name: when(
            is_non_empty, _get_cell_text(array_position("names", header).cast("int"))
        )
        for header, name in HEADER_TO_COLUMN.items()
    }
    return (
        lookup_join(
            rows.filter(col("number") > 1), worksheet_metadata, _WORKSHEET_KEYS, "inner"
        )
        .withColumn(
            "source_row_number", explode(sequence(col("previous") + 1, "number"))
        )
        .withColumn("source_line_id", line_id())
        .select(
            *_WORKSHEET_KEYS, *LINEAGE_COLUMNS, "source_line_id", *alias_columns(cells)
        )
    )
