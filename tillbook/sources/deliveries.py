"""Read delivered source files as DataFrames, without collecting file listings into Python.

Files in a folder are numbered in name order. A sidecar file ``x.sha256``, in ``sha256sum``
format, declares the checksum of ``x``. Subfolders are ignored, and names that start with a dot or
an underscore are treated as hidden, following Spark's convention.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    url_decode,
    when,
)

from tillbook.errors import MissingInputError
from tillbook.toolkit.folders import Folder
from tillbook.toolkit.joins import lookup_join, broadcast_if_small
from tillbook.toolkit.ordering import dense_keys, cumulative_window
from tillbook.toolkit.reshape import union_by_name
from tillbook.toolkit.scratch import materialize

DELIVERY_COLUMNS = ("sheet_no", "source_sheet", "declared_sha256", "content")
WORKBOOK_COLUMNS = ("workbook_no", "file_name", "declared_sha256", "content")
CSV_FILES = "*.[cC][sS][vV]"
WORKBOOK_FILES = "*.[xX][lL][sS][xX]"
# CSV files above this size are read in parallel, using Spark's usual text file splits.
LARGE_FILE_BYTES = 16 * 1024**2


class SheetFiles(NamedTuple):
    """CSV source files, with one row per file in ``files``.

    For a large file, ``content`` holds only the header and the remaining lines are rows of
    ``more_lines``. An extra ``sha256`` column holds its computed checksum, or an empty string if
    the checksum was not needed.
    """

    files: DataFrame
    more_lines: DataFrame | None = None


def read_sheets(
    spark: SparkSession, path: str, large_file_bytes: int = LARGE_FILE_BYTES
) -> SheetFiles:
    """Read CSV sheets from a ``.parquet`` table of files or a folder of ``*.csv`` files.

    Content is read once, except when a large file declares a checksum. Computing it requires a
    second read in a single task, and the file must be smaller than 2 GB.
    """
    folder = Folder(spark, path)
    if folder.name.endswith(".parquet"):
        return SheetFiles(spark.read.parquet(path))
    listing_df = _list_files(folder, CSV_FILES)
    binary_df = _scan_with_file_metadata(folder, CSV_FILES, "binaryFile")
    is_large = col("size") > large_file_bytes
    small_files_df = binary_df.filter(~is_large).select(
        "name", col("content").cast("string")
    )
    if listing_df.filter(is_large).isEmpty():
        return SheetFiles(
            _join_contents(listing_df, small_files_df).toDF(*DELIVERY_COLUMNS)
        )

    lines_df = _add_line_numbers(
        _scan_with_file_metadata(folder, CSV_FILES, "text").filter(is_large)
    )
    line_number = col("source_row_number")
    headers_df = lines_df.filter(line_number == 1).select(
        "name", col("line").alias("content")
    )
    to_verify_df = listing_df.filter(is_large & isnotnull("declared_sha256"))
    (max_size_to_verify,) = to_verify_df.agg(F.max("size")).first()
    checksums_df = binary_df.filter(
        is_large & (col("size") <= (max_size_to_verify or 0))
    ).select("name", sha2("content", 256).alias("sha256"))
    large_files_df = materialize(
        headers_df.join(checksums_df, "name", "left").fillna({"sha256": ""})
    )
    files_df = _join_contents(listing_df, union_by_name(small_files_df, large_files_df))
    data_lines_df = lookup_join(
        lines_df.filter(line_number > 1), listing_df.select("name", "number"), "name"
    )
    return SheetFiles(
        files_df.toDF(*DELIVERY_COLUMNS, "sha256"),
        data_lines_df.select(col("number").alias("sheet_no"), line_number, "line"),
    )


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read workbooks from a ``.parquet`` table of files, a folder, or an ``.xlsx`` path or glob."""
    folder = Folder(spark, path)
    pattern = WORKBOOK_FILES
    if folder.name.endswith(".parquet"):
        return spark.read.parquet(path)
    if folder.name.lower().endswith(".xlsx"):
        folder, pattern = folder.parent, folder.name
    contents_df = _scan_with_file_metadata(folder, pattern, "binaryFile").select(
        "name", "content"
    )
    return _join_contents(_list_files(folder, pattern), contents_df).toDF(
        *WORKBOOK_COLUMNS
    )


def _load_file_source(folder: Folder, pattern: str, file_format: str) -> DataFrame:
    """Load the files in ``folder`` that match ``pattern``.

    Uses ``pathGlobFilter`` because Spark lists a folder in one call, whereas a glob path would
    need a separate call for each match.
    """
    if not folder.exists():
        raise MissingInputError(f"there is no folder {folder.path}")
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True, "lineSep": "\n"}
    return folder.spark.read.load(folder.path, file_format, **options)


def _extract_file_name(folder: Folder, url: Column) -> Column:
    """Return the file name from ``url``, or null if the file is in a subfolder."""
    segments = split(regexp_replace(url, r"\A[^/]*(//[^/]*)?/", ""), "/")
    name = url_decode(replace(element_at(segments, -1), lit("+"), lit("%2B")))
    return when(size(segments) == folder.depth() + 1, name).alias("name")


def _scan_with_file_metadata(
    folder: Folder, pattern: str, file_format: str
) -> DataFrame:
    """Scan a file source, adding the file ``name``, ``size`` and ``split`` offset to each row."""
    df = _load_file_source(folder, pattern, file_format).select(
        "*",
        _extract_file_name(folder, col("_metadata.file_path")),
        col("_metadata.file_size").alias("size"),
        col("_metadata.file_block_start").alias("split"),
    )
    return df.filter(isnotnull("name"))


def _list_files(folder: Folder, pattern: str) -> DataFrame:
    """List each file's ``number``, ``name``, ``declared_sha256`` and ``size`` (null if empty).

    Zero-byte files produce no rows in any scan but must still be rejected, so the names come from
    Spark's file index and are passed directly between JVM objects.
    """
    spark = folder.spark
    urls = _load_file_source(folder, pattern, "text")._jdf.inputFiles()
    file_index = spark._jsparkSession.createDataset(
        spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(urls),
        spark._jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    names_df = (
        DataFrame(file_index.toDF(), spark)
        .select(_extract_file_name(folder, col("value")))
        .dropna()
    )
    declared_checksums_df = _scan_with_file_metadata(
        folder, f"{pattern}.sha256", "binaryFile"
    ).select(
        regexp_replace("name", r"\.sha256\z", "").alias("name"),
        regexp_extract(col("content").cast("string"), r"\S+", 0).alias(
            "declared_sha256"
        ),
    )
    return materialize(
        dense_keys(names_df, "name", "number")
        .join(declared_checksums_df, "name", "left")
        .join(
            _scan_with_file_metadata(folder, pattern, "binaryFile").select(
                "name", "size"
            ),
            "name",
            "left",
        )
    )


def _join_contents(listing_df: DataFrame, contents_df: DataFrame) -> DataFrame:
    files_df = union_by_name(
        contents_df.join(broadcast_if_small(listing_df), "name"),
        listing_df.filter(isnull("size")),
    )
    return files_df.select(
        "number", "name", "declared_sha256", *contents_df.drop("name").columns
    )


def _add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Strip line endings and number each ``line`` by its position in its split plus an offset."""
    # IDs are consecutive within a task. Materialize them so they no longer depend on the scan.
    lines_df = materialize(text_df.withColumn("id", monotonically_increasing_id()))
    file_window = Window.partitionBy("name")
    preceding_lines = F.sum("lines").over(
        cumulative_window(file_window.orderBy("split"))
    ) - col("lines")
    # The reader drops a 3-byte BOM and does not report whether the last line ended with a newline.
    lacks_final_newline = (F.sum("bytes").over(file_window) - col("size")) % 3 != 0
    splits_df = (
        lines_df.groupBy("name", "size", "split")
        .agg(
            count("*").alias("lines"),
            F.min("id").alias("first_id"),
            F.sum(octet_length("value") + 1).alias("bytes"),
        )
        .select(
            "name",
            "split",
            (preceding_lines + 1 - col("first_id")).alias("offset"),
            when(lacks_final_newline, F.sum("lines").over(file_window)).alias(
                "open_line"
            ),
        )
    )
    line_number = col("id") + col("offset")
    value = col("value")
    ends_in_crlf = value.endswith("\r") & ~line_number.eqNullSafe(col("open_line"))
    line = when(ends_in_crlf, left(value, length(value) - 1)).otherwise(value)
    return lookup_join(lines_df, splits_df, ["name", "split"]).select(
        "name", line_number.alias("source_row_number"), line.alias("line")
    )
