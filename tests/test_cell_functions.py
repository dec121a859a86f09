"""Test column expressions against plain Python, using hand-picked and generated cell values.

All values are synthetic, and most are deliberately malformed.
"""

import math
import random
import re
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.support import create_df, parse_datetime
from tillbook.functions import numbers, parsing, text

# Exclude the four separator control characters that Python treats as whitespace but Unicode does not.
SPACES = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def evaluate_on_cells(spark, column_fn, cells):
    df = create_df(spark, "cell string", [(cell,) for cell in cells])
    return dict(df.select("cell", column_fn(col("cell"))).collect())


def random_strings(fragments, count=4000, longest=6):
    rng = random.Random(0)
    return {
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    }


def round_half_up(value, places):
    scaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(scaled if value > 0 else -scaled, 10**places)


def test_parse_number_rounds_to_four_places_or_returns_null(spark):
    expected = {
        "3": 3,
        ".5": Decimal("0.5"),
        "2.": 2,
        "\xa0+1.2E+01\t": 12,
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "0.00004" + "9" * 60: 0,
        "0" * 60 + "7": 7,
        "99999999999999.99994": Decimal("99999999999999.9999"),
        "1e-99999999999": 0,
        "0e99999999999": 0,
        "1e000000000002": 100,
    }
    invalid_cells = [
        "99999999999999.99995",
        "1e2147483647",
        "NaN",
        "inf",
        "1,200",
        "6d",
        "1 2",
        "",
    ]
    expected |= dict.fromkeys([*invalid_cells, ".", "1.2.3", "٣", "\x001", None])
    assert evaluate_on_cells(spark, parsing.parse_number, expected) == expected


def test_parse_number_matches_exact_arithmetic(spark):
    def reference_parse_number(cell):
        cell = cell.strip(SPACES)
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell):
            return None
        value = round_half_up(Fraction(Decimal(cell)), 4)
        return value if abs(value) < 10**14 else None

    cells = random_strings([*"00145599..eE+- \xa0"])
    assert evaluate_on_cells(spark, parsing.parse_number, cells) == {
        cell: reference_parse_number(cell) for cell in cells
    }


def test_parse_timestamp_accepts_only_valid_values_in_supported_formats(spark):
    # The first timestamp falls in a daylight saving gap in the test session's time zone.
    valid_cells = [
        "2024-09-29 02:30",
        "2024-02-29",
        "1678-01-01T00:00",
        "2261-12-31 23:59:59",
    ]
    invalid_cells = [
        *(
            "2023-02-29",
            "2024-13-01",
            "1677-12-31",
            "2262-01-01",
            "2024-1-1",
            "2024",
            "",
            None,
        ),
        *(
            f"2024-01-01 {time}"
            for time in ("24:00:00", "23:59:60", "10", " 10:00", "10:00:00Z")
        ),
        *("2024-01-01 10:00:00.5", "2024-01-01t10:00", "01/02/2024"),
    ]
    expected = {
        f"{pad}{cell}{pad}": parse_datetime(cell)
        for cell in valid_cells
        for pad in ("", "\xa0\n")
    }
    expected |= dict.fromkeys(invalid_cells)
    assert evaluate_on_cells(spark, parsing.parse_timestamp, expected) == expected


@pytest.mark.parametrize("uppercase", [True, False])
def test_normalize_identifier_strips_whitespace_and_one_zero_decimal_suffix(
    spark, uppercase
):
    def reference_normalize_identifier(cell):
        stripped = re.sub(r"\.0+\Z", "", cell.strip(SPACES))
        return (stripped.upper() if uppercase else stripped) or None

    cells = random_strings([".0", ".0", *"07.aZß~ \n\xa0"])
    actual = evaluate_on_cells(
        spark, lambda cell: text.normalize_identifier(cell, uppercase), cells
    )
    assert actual == {cell: reference_normalize_identifier(cell) for cell in cells}


def test_normalize_text_collapses_whitespace_and_uppercases_unicode(spark):
    def reference_normalize_text(cell):
        return re.sub(f"[{SPACES}]+", " ", cell).strip(" ").upper() or None

    cells = random_strings([*"aßéﬁ😀   \t\xa0"]) | {
        f"a{space}b{space}" for space in SPACES + "\x1c\x00"
    }
    actual = evaluate_on_cells(
        spark, lambda cell: text.normalize_text(cell, uppercase=True), cells
    )
    assert actual == {cell: reference_normalize_text(cell) for cell in cells}


@pytest.mark.parametrize("trim", [text.trim_space, text.trim_if_padded])
def test_trim_removes_only_unicode_whitespace(spark, trim):
    cells = random_strings([*SPACES, *"a~é\x00\x1f" * 6], longest=4)
    assert evaluate_on_cells(spark, trim, cells) == {
        cell: cell.strip(SPACES) for cell in cells
    }


def test_sheet_name_ends_at_last_colon(spark):
    expected = {"a:2": "a", "a:b:2": "a:b", "a": "a", ":": "", "a:\n": "a"}
    assert evaluate_on_cells(spark, text.sheet_of, expected) == expected


@pytest.mark.parametrize("places", [2, 6])
def test_rounded_quotient_rounds_once_half_away_from_zero(spark, places):
    rng = random.Random(0)
    pairs = [
        ("2.01", "2"),
        ("-2.01", "2"),
        ("1", "2000000"),
        ("9999999999", "20000000000000000"),
    ]
    pairs += [[rng.randint(-(10**k), 10**k) or 1 for k in (20, 12)] for _ in range(300)]
    df = create_df(
        spark,
        "a decimal(30,4), b decimal(30,4)",
        [map(Decimal, pair) for pair in pairs],
    )
    quotient = numbers.rounded_quotient(col("a"), col("b"), places)
    for a, b, actual in df.select("a", "b", quotient).collect():
        assert actual == round_half_up(Fraction(a) / Fraction(b), places)


def test_division_by_zero_returns_null(spark):
    one, zero = lit(1), col("id")
    quotients_df = spark.range(1).select(
        numbers.safe_divide(one, zero), numbers.average_money(one, zero)
    )
    assert quotients_df.first() == (None, None)
