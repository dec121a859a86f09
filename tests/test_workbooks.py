"""Tests for workbook ingestion, using synthetic files, some of them deliberately malformed."""

import datetime
import hashlib
import io
import random
import re
import zipfile
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.event_log import recorded
from tests.support import (
    as_if_large,
    assert_expected_schema,
    configured,
    current_version_path,
    create_df,
    collect_as_dict,
    rows,
)
from tillbook.errors import MissingInputError
from tillbook.functions.spreadsheet import shortest_decimal
from tillbook.operators import worksheets as reader
from tillbook.plans.ingest import (
    REJECTED_RUNS_DIR,
    VALIDATION_RESULTS_DIR,
    ingest_workbooks,
    load_delivery,
)
from tillbook.queries.catalog import QUERIES
from tillbook.schema import HEADER_TO_COLUMN
from tillbook.sources.deliveries import read_sheets, read_workbooks
from tillbook.sources.lines import read_lines

HEADER = (
    "<row>" + "".join(f'<c t="s"><v>{index}</v></c>' for index in range(8)) + "</row>"
)
SPARSE_ROW = (
    '<row r="3" ac:descent="1"><c r="A3"><f>5*100</f><v>5E2</v></c><c t="inlineStr">'
    '<is><t xml:space="preserve"> M&amp;&#71; </t></is></c><c r="C3" t="s"><v>8</v></c>'
    '<c r="E3" s="1"><v>45352.395833333336</v></c><c s="2"><v>0.55000000000000004</v></c>'
    '<c t="b"><v>1</v></c><c t="e"><v>#REF!</v></c><c r="AB3" s="1"/></row><row r="9"/>'
)
CELLS = ("500", " M&G ", 'Mug,\n 9"', None, "2024-03-01 09:30:00", "0.55", "True", None)


def write_workbook(path, worksheets, properties=""):
    """Write a minimal XLSX file. Shared string 8 is a two-line, rich-text product name."""
    namespaces = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:ac="extension"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    shared_strings = [f"<t>{header}</t>" for header in HEADER_TO_COLUMN]
    shared_strings.append(
        '<r><t>Mug,\n</t></r><r><t xml:space="preserve"> </t></r><r><t>9"</t></r>'
    )
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="0.0 &quot;days&quot;;[Red]0"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/></cellXfs>'
    )
    sheets_xml = rels_xml = ""
    with zipfile.ZipFile(path, "w") as archive:
        for index, (name, body) in enumerate(worksheets.items()):
            sheets_xml += f'<sheet name="{name}" sheetId="{index}" r:id="r{index}"/>'
            rels_xml += (
                f'<Relationship Id="r{index}" Target="worksheets/{9 - index}.xml"/>'
            )
            worksheet_xml = (
                f"<worksheet {namespaces}><sheetData>{body}</sheetData></worksheet>"
            )
            archive.writestr(f"xl/worksheets/{9 - index}.xml", worksheet_xml)
        workbook_xml = f"{properties}<sheets>{sheets_xml}</sheets>"
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {namespaces} xmlns:r="{rels_namespace}">{workbook_xml}</workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/styles.xml", f"<styleSheet {namespaces}>{styles}</styleSheet>"
        )
        strings_xml = "".join(f"<si>{text}</si>" for text in shared_strings)
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {namespaces}>{strings_xml}</sst>"
        )


def reference_shortest_decimal(raw_value):
    return format(Decimal(repr(float(raw_value) + 0)).normalize(), "f")


def test_shortest_decimal_matches_reference(spark):
    rng = random.Random(0)
    raw_values = [
        "-0",
        "7.0",
        "100",
        "1E+22",
        "2E+23",
        "1.5E-7",
        "12345678901234567890",
        "-0.10",
    ]
    raw_values += [
        f"{round(rng.uniform(-1, 1), n % 18) * 10 ** (n % 9):.17g}" for n in range(500)
    ]
    df = create_df(spark, "stored string", [(text,) for text in raw_values])
    actual = dict(rows(df, "stored", shortest_decimal(col("stored"))))
    assert actual == {text: reference_shortest_decimal(text) for text in raw_values}


def test_loads_valid_workbooks_in_order_and_rejects_invalid_ones_entirely(
    spark, tmp_path, output
):
    valid_sheet = HEADER + SPARSE_ROW
    note_row = '<row r="10"><c r="J10" t="str"><v>note</v></c></row>'
    write_workbook(
        tmp_path / "a.xlsx",
        {"Spring": valid_sheet, "Bare": HEADER, "Autumn": valid_sheet},
    )
    write_workbook(
        tmp_path / "b.xlsx", {"Mac": valid_sheet}, '<workbookPr date1904="1"/>'
    )
    write_workbook(tmp_path / "changed.xlsx", {"Data": valid_sheet})
    (tmp_path / "changed.xlsx.sha256").write_text("0" * 64)
    write_workbook(
        tmp_path / "cut.xlsx", {"Data": valid_sheet, "More": valid_sheet + "<row><c>"}
    )
    write_workbook(
        tmp_path / "noted.xlsx",
        {"Data": valid_sheet, "Noted": valid_sheet + note_row, "Blank": ""},
    )
    write_workbook(tmp_path / "tabless.xlsx", {})
    (tmp_path / "text.xlsx").write_text("no archive")

    result = ingest_workbooks(read_workbooks(spark, str(tmp_path)), output)
    cells_1904 = (*CELLS[:4], "2028-03-02 09:30:00", *CELLS[5:])
    expected_sheets = [
        (1, "a.xlsx/Spring", CELLS),
        (3, "a.xlsx/Autumn", CELLS),
        (4, "b.xlsx/Mac", cells_1904),
    ]
    assert rows(read_lines(spark, output)) == [
        (sheet_no, name, *row)
        for sheet_no, name, cells in expected_sheets
        for row in ((2, *[None] * 8), (3, *cells))
    ]
    assert collect_as_dict(result.refused, "file_name", "verdict", "wrong_sheets") == {
        "changed.xlsx": ("CHECKSUM_MISMATCH", None),
        "cut.xlsx": ("UNREADABLE", None),
        "noted.xlsx": (
            "WRONG_COLUMNS",
            [("Noted", [], ["note"]), ("Blank", [*HEADER_TO_COLUMN], [])],
        ),
        "tabless.xlsx": ("UNREADABLE", None),
        "text.xlsx": ("UNREADABLE", None),
    }

    assert ingest_workbooks(
        read_workbooks(spark, f"{tmp_path}/t*.xlsx"), output
    ).loaded.isEmpty()
    assert read_lines(spark, output).count() == 6
    assert (
        spark.read.json(
            str(
                current_version_path(spark, f"{output}/{REJECTED_RUNS_DIR}")
                / VALIDATION_RESULTS_DIR
            )
        ).count()
        == 2
    )
    with pytest.raises(MissingInputError):
        ingest_workbooks(read_workbooks(spark, f"{tmp_path}/absent.xlsx"), output)


def test_loads_valid_csv_and_xlsx_delivery_into_one_raw_table(spark, tmp_path, output):
    write_workbook(tmp_path / "a.xlsx", {"Data": HEADER + SPARSE_ROW})
    (tmp_path / "z.csv").write_text(
        ",".join(HEADER_TO_COLUMN) + "\n1,2,3,4,5,6,7,8\ncut"
    )
    input_dir = str(tmp_path)
    result = load_delivery(
        read_sheets(spark, input_dir), read_workbooks(spark, input_dir), output
    )
    validation_results = rows(result.verdicts, "kind", "line_count", "load_status")
    assert validation_results == [("CSV", 1, "PASS"), ("XLSX", 2, "PASS")]
    lineage = [row[:3] for row in rows(read_lines(spark, output))]
    assert lineage == [(1, "z.csv", 2), (2, "a.xlsx/Data", 2), (2, "a.xlsx/Data", 3)]
    assert rows(result.quarantined) == [(1, "z.csv", 3, "cut")]


def create_workbook_files_df(spark, *numbered_paths):
    files = [
        (workbook_no, "book", None, path and path.read_bytes())
        for workbook_no, path in numbered_paths
    ]
    schema = (
        "workbook_no bigint, file_name string, declared_sha256 string, content binary"
    )
    return create_df(spark, schema, files)


def test_worksheet_scan_scales_with_row_count_not_cell_count(spark, tmp_path):
    body = ('<row><c t="s"><v>8</v></c>' + "<c><v>1</v></c>" * 7 + "</row>") * 500
    write_workbook(tmp_path / "a.xlsx", {"Data": HEADER + body})
    files_df = create_workbook_files_df(spark, (1, tmp_path / "a.xlsx"))
    untruncated_paths = configured(
        spark, {"spark.sql.maxMetadataStringLength": "10000"}
    )
    with untruncated_paths, as_if_large(spark), recorded(spark, tmp_path) as run:
        assert rows(reader.parse_workbooks(files_df).verdicts, "line_count") == [(500,)]
    assert 1 <= run.rows_scanned("/rows") / 500 <= 5


def test_handles_malformed_cells_and_duplicate_or_null_workbook_numbers(
    spark, tmp_path, at_any_size
):
    malformed_rows = (
        '<row r="4"/><row><c/><c t="s"><v>99</v></c><c t="s"><v>x</v></c><c t="s"><v>0</v></c>'
        '</row><row><c t="str"><v></v></c><c><v>7</v></c></row><row><c t="s"><v>99</v></c></row>'
    )
    write_workbook(tmp_path / "odd.xlsx", {"Data": HEADER + malformed_rows})
    write_workbook(tmp_path / "bare.xlsx", {"Data": HEADER})
    duplicate_files = [(2, tmp_path / "bare.xlsx")] * 2
    other_files = [(1, tmp_path / "odd.xlsx"), (None, tmp_path / "odd.xlsx"), (3, None)]
    validation_df, lines_df = reader.parse_workbooks(
        create_workbook_files_df(spark, *duplicate_files, *other_files)
    )
    assert rows(validation_df, "file_no", "verdict", "line_count") == [
        (None, "UNREADABLE", None),
        (1, "ACCEPTED", 5),
        *[(2, "ACCEPTED", 0)] * 2,
        (3, "UNREADABLE", None),
    ]
    assert rows(
        lines_df, "source_row_number", "stock_code", "description", "quantity"
    ) == [
        *[(row_no, None, None, None) for row_no in (2, 3, 4)],
        (5, None, None, "Invoice"),
        (6, "7", None, None),
    ]


def parse_with_element_tree(content):
    """Yield each worksheet's name and cell values keyed by (row, column). Supports columns A-Z."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        xml = archive.read(part) if part in archive.namelist() else "<absent/>"
        return ElementTree.fromstring(xml).findall(f".//{{*}}{tag}")

    def extract_text(element):
        return "".join(node.text or "" for node in element.iterfind(".//{*}t"))

    shared_strings = [
        extract_text(item) for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    date_format_ids = {
        f.get("numFmtId")
        for f in find_elements("xl/styles.xml", "numFmt")
        if "yy" in str(f.attrib)
    }
    format_ids = [
        style.get("numFmtId")
        for style in find_elements("xl/styles.xml", "cellXfs/{*}xf")
    ]
    is_1904_system = any(
        p.get("date1904") for p in find_elements("xl/workbook.xml", "workbookPr")
    )
    epoch = (
        datetime.datetime(1904, 1, 1)
        if is_1904_system
        else datetime.datetime(1899, 12, 30)
    )
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets_by_id = {rel.get("Id"): rel.get("Target") for rel in relationships}

    def parse_cell(cell):
        raw_value = cell.findtext("{*}v")
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr" or not raw_value:
            return extract_text(cell)
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        if cell_type != "n":
            return {"b": str(raw_value == "1"), "str": raw_value}.get(cell_type)
        if format_ids[int(cell.get("s", 0))] in {"14", "22", *date_format_ids}:
            return str(
                epoch + datetime.timedelta(seconds=round(float(raw_value) * 86_400))
            )
        return reference_shortest_decimal(raw_value)

    for sheet in find_elements("xl/workbook.xml", "sheet"):
        (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
        cell_values, row_no = {}, 0
        for row in find_elements(
            "xl/" + targets_by_id[rel_id].removeprefix("/xl/"), "row"
        ):
            row_no, column = int(row.get("r", row_no + 1)), 0
            for cell in row:
                column = ord(re.sub(r"\d", "", cell.get("r", chr(65 + column)))) - 64
                cell_values[row_no, column] = parse_cell(cell)
        yield sheet.get("name"), {
            position: text for position, text in cell_values.items() if text
        }


def reference_ingest(workbook_no, file_name, declared_sha256, content):
    if (
        declared_sha256 is not None
        and declared_sha256.lower() != hashlib.sha256(content or b"").hexdigest()
    ):
        return "CHECKSUM_MISMATCH", None
    try:
        worksheets = list(parse_with_element_tree(content or b""))
    except (zipfile.BadZipFile, ElementTree.ParseError):
        worksheets = []
    lines = []
    for sheet_no, (sheet_name, cell_values) in enumerate(worksheets, start=1):
        header = [cell_values.get((1, column)) for column in range(1, 9)]
        if (
            set(header) != set(HEADER_TO_COLUMN)
            or max(column for _, column in cell_values) > 8
        ):
            return "WRONG_COLUMNS", None
        for row in range(2, max(cell_values)[0] + 1):
            cells = [
                cell_values.get((row, header.index(name) + 1))
                for name in HEADER_TO_COLUMN
            ]
            lines.append(
                (
                    workbook_no,
                    sheet_no,
                    f"{file_name}/{sheet_name}",
                    row,
                    f"{file_name}/{sheet_name}:{row}",
                    *cells,
                )
            )
    return ("ACCEPTED", lines) if worksheets else ("UNREADABLE", None)


def test_sample_workbooks_match_element_tree_reference(spark, data_root):
    data_dir = data_root / "sf0.1"
    files = pq.read_table(data_dir / "workbook_files.parquet").to_pylist()
    expected = {file["workbook_no"]: reference_ingest(*file.values()) for file in files}
    expected_lines = [
        line
        for _, (_, file_lines) in sorted(expected.items())
        for line in file_lines or []
    ]
    loaded_df = QUERIES["workbook_ingest"](spark, str(data_dir))
    assert_expected_schema(loaded_df, "workbook_ingest")
    assert rows(loaded_df) == expected_lines

    validation_df = QUERIES["delivery_load"](spark, str(data_dir))
    assert_expected_schema(validation_df, "delivery_load")
    assert collect_as_dict(
        validation_df.filter("kind = 'XLSX'"), "file_no", "verdict", "line_count"
    ) == {
        workbook_no: (status, None if file_lines is None else len(file_lines))
        for workbook_no, (status, file_lines) in expected.items()
    }
    counts_df = (
        QUERIES["sheet_ingest"](spark, str(data_dir)).groupBy("sheet_no").count()
    )
    non_empty_csv_df = validation_df.filter("kind = 'CSV' AND line_count > 0")
    assert rows(non_empty_csv_df, "file_no", "line_count") == rows(counts_df)
    assert rows(validation_df.select("load_status").distinct()) == [("FAIL",)]
