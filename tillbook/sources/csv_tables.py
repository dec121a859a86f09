"""Read and write CSV that is compatible with other tools and round-trips losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillbook.toolkit.folders import Folder

TIMESTAMP_FORMAT_SECONDS = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_FORMAT_MICROSECONDS = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Multiline CSV is not splittable (one task per file), so cap the number of rows per file.
ROWS_PER_FILE = 2_000_000

# Compared with the default level, files are 25% larger but are written in 70% of the time.
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # With the default value, the reader drops NUL characters from strings that contain quotes.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    folder: Folder,
    compression: str = "none",
    timestamps: str = TIMESTAMP_FORMAT_MICROSECONDS,
) -> DataFrame:
    """Write ``df`` as CSV to a new folder and return the data read back from it.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    df.write.options(**_CSV_OPTIONS, **_FAST_GZIP_OPTIONS).options(
        compression=compression,
        timestampNTZFormat=timestamps,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(folder.path)
    return read_csv(folder, df.schema)


def read_csv(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on a header mismatch or a malformed value."""
    # By default `""` is also read as null. A random nullValue keeps empty strings distinct.
    return (
        folder.spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(folder.path, nullValue=uuid.uuid4().hex)
    )
