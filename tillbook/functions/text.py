"""Normalization of manually entered identifiers and free text.

Most values are already clean, so each expensive transformation is guarded by a cheap check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    substring,
    substring_index,
    trim,
    upper,
    when,
)

# Characters with the Unicode White_Space property, as a string and as a regex character class.
UNICODE_SPACES = " \t\n\x0b\x0c\r" + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
SPACE = r"\p{IsWhite_Space}"

_PLAIN_IDENTIFIER = r"\A[0-9A-Z]+(?:\.0)?\z"
# The only whitespace character in these two ranges is the ASCII space.
_PLAIN_TEXT = r"\A[ -~\x{A1}-\x{167F}]*\z"


def trim_space(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(UNICODE_SPACES))


def trim_if_padded(text: Column) -> Column:
    """Trim like :func:`trim_space`, but faster when few values are padded."""
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(trim_space(text))


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def normalize_identifier(text: Column, uppercase: bool = True) -> Column:
    """Trim an ID and drop the ``.0`` that spreadsheets add to numbers. Blanks become null."""
    fast_path = when(text.rlike(_PLAIN_IDENTIFIER), substring_index(text, ".", 1))
    normalized = regexp_replace(trim_space(text), r"\.0+\z", "")
    return empty_to_null(
        fast_path.otherwise(upper(normalized) if uppercase else normalized)
    )


def normalize_text(text: Column, uppercase: bool = False) -> Column:
    """Trim text and collapse consecutive whitespace to a single space. Blanks become null."""
    fast_path = when(~text.contains("  ") & text.rlike(_PLAIN_TEXT), text)
    normalized = trim(fast_path.otherwise(regexp_replace(text, f"{SPACE}+", " ")))
    return empty_to_null(upper(normalized) if uppercase else normalized)


def line_id() -> Column:
    """Build the source line ID in ``sheet:row`` format."""
    return concat_ws(":", "source_sheet", col("source_row_number").cast("string"))


def sheet_of(source_line_id: Column) -> Column:
    """Extract the sheet name from a line ID. Sheet names may contain colons."""
    return regexp_replace(source_line_id, r":[^:]*+\z", "")


def concat_text(*parts: str | Column) -> Column:
    """Concatenate string literals and columns. The result is null if any column is null."""
    return concat(*(lit(part) for part in parts))
