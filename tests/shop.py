"""Synthetic retail dataset of twelve raw lines, small enough to compute expected results by hand.

The seven valid sales lines:

    invoice  day         customer  country         product  units  revenue
    1        2023-12-30  71        United Kingdom  MUG      4      10
    1        2023-12-30  71        United Kingdom  JUG      1      20
    2        2024-01-05  9         Norway          MUG      2       5
    3        2024-01-20  none      United Kingdom  TRAY     5      40
    4        2024-01-20  71        United Kingdom  MUG      2       5
    5        2024-03-02  10        Norway          JUG      5     100
    5        2024-03-02  10        Norway          MUG      8      20
"""

from tests.support import make_raw_line
from tillbook.schema import RAW_TO_STANDARD_COLUMN

UK = "United Kingdom"
_RAW_ROWS = [
    ("1", "mug", "Blue mug", "4", "2023-12-30 09:00", "2.5", "71.0", UK),
    ("1.0", "MUG ", "BLUE  MUG", "4.0", "2023-12-30T09:00:00", "2.50", "71", f" {UK}"),
    ("1", "JUG", "Jug", "1", "2023-12-30 09:00", "20", "71.0", UK),
    ("2", "MUG", "Blue mug", "2", "2024-01-05", "2.5", "9", "Norway"),
    ("2", "MUG", "Blue mug", "2", "2024-01-05", "2.5", "9", "Norway"),
    ("c6", "MUG", "Blue mug", "-1", "2024-01-09", "2.5", "9", "Norway"),
    ("3", "TRAY", None, "5", "2024-01-20", "8", None, UK),
    ("4", "MUG", "Blue mug", "2", "2024-01-20", "2.5", "71.0", UK),
    ("5", "JUG", "Jug", "5", "2024-03-02", "20", "10", "Norway"),
    ("5", "MUG", "Sky mug", "8", "2024-03-02", "2.5", "10", "Norway"),
    ("7", "JUG", "Broken", "-2", "2024-04-01", "20", "10", "Norway"),
    ("8", "VASE", "Sample", "1", "2023-11-01", "0", "55", "Chile"),
]
LINES = [
    make_raw_line(**dict(zip(RAW_TO_STANDARD_COLUMN, values))) for values in _RAW_ROWS
]
