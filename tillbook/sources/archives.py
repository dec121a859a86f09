"""Extract XML parts from zip archives. Spark cannot unzip, so this step runs in Python workers."""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame

_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    RuntimeError,
    ValueError,
    expat.ExpatError,
)


def extract_xml_parts(files_df: DataFrame, key_col: str) -> DataFrame:
    """Unzip each file's binary ``content`` and return one row per XML part.

    The output columns are ``key_col``, the ``part`` name and its ``xml``, which is null if the part
    is corrupt or malformed. Content that is not a valid archive produces no rows.
    """

    def read_xml_or_none(archive: zipfile.ZipFile, part: str) -> str | None:
        try:
            xml = archive.read(part)
            expat.ParserCreate().Parse(xml, True)
            return xml.decode("utf-8-sig")
        except _CORRUPT_ARCHIVE_ERRORS:
            return None

    def unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_id, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content.as_py() or b""))
            except _CORRUPT_ARCHIVE_ERRORS:
                continue
            parts = [
                part for part in archive.namelist() if part.endswith((".xml", ".rels"))
            ]
            xml_by_part = {part: read_xml_or_none(archive, part) for part in parts}
            columns = (
                pa.array(list(column), pa.string())
                for column in (xml_by_part, xml_by_part.values())
            )
            yield pa.record_batch(
                [pa.repeat(file_id, len(xml_by_part)), *columns],
                [key_col, "part", "xml"],
            )

    return files_df.select(key_col, "content").mapInArrow(
        unzip_batches, f"{key_col} bigint, part string, xml string"
    )
