"""Generators for a small synthetic dataset dominated by edge cases.

Amounts are sampled from a short list, so totals tie and cancel out. Keys are skewed: a third of
the rows share a customer, an invoice, a product or all their values. Dates cluster around New Year
and a leap day. The malformed values and files are deliberately corrupted for these tests.
"""

import datetime
import hashlib
import random
from decimal import Decimal

from tests.support import day, make_raw_line, make_sale, make_staging_row, write_table
from tillbook import schema
from tillbook.sources.lines import RAW_DDL
from tillbook.sources.settings import EXPECTED_METRIC_TYPES, SLICER_TYPES

FILES_DDL = (
    "sheet_no bigint, source_sheet string, declared_sha256 string, content string"
)
DDL = {
    "invoice_lines": RAW_DDL,
    "refresh_lines": RAW_DDL,
    "sheet_files": FILES_DDL,
    "baseline_figures": schema.ddl(EXPECTED_METRIC_TYPES),
    "dashboard_slicers": schema.ddl(SLICER_TYPES),
} | {table.stored_name: table.ddl for table in schema.WAREHOUSE_TABLES}

SAMPLE_DATES = (
    "2019-12-30 2019-12-31 2020-01-01 2020-01-29 2020-01-30 2020-01-31 2020-02-10 2020-02-28 "
    "2020-02-29 2020-03-01 2020-09-27 2020-12-31 2021-01-01 2021-02-10"
).split()
AMOUNTS = ("1", "1", "2", "2.005", "0.0001", "10", "-1", "0")
COUNTRIES = {
    1: "United Kingdom",
    2: "Norway",
    3: "norway",
    4: "[ALL]",
    5: "*",
    2**40: "Norway",
}
DIRTY_CELLS = {
    "invoice": [None, "", "c7", " C7.0", "7.00", "\xa07", ".0", "7.0.0", "7.50"],
    "stockcode": [None, " ", "p1", "P1.0\t", "10", "9", "straße", "É"],
    "description": [
        None,
        "",
        "[no description]",
        " name\n 1",
        'a "b", c',
        "crêpe\xa0pan",
    ],
    "quantity": [
        None,
        "-1",
        "0",
        "1.5",
        "2.5",
        "2.",
        "+2",
        "0.2E+01",
        "NaN",
        "1,200",
        "1e14",
    ],
    "invoicedate": [
        None,
        "",
        "2020-02-30",
        "2020-01-01T00:00",
        " 2020-01-01 ",
        "1677-12-31",
    ],
    "price": [None, "-1", "0", "0.00004", "0.00005", ".5", "1.250000001", "inf", "£2"],
    "customer_id": [None, None, " ", "3.0", "ab", "AB", "10", "9"],
    "country": [None, "\t", "norway", " United \nKingdom", "Åland"],
}


def _skewed_choice(rng, choices):
    """Return the first element with probability 1/3, otherwise sample uniformly."""
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _generate_raw_lines(rng, sheets, num_rows):
    lines = []
    for row_number in range(2, num_rows + 2):
        fields = {
            "invoice": str(_skewed_choice(rng, range(40))),
            "stockcode": f"P{_skewed_choice(rng, range(45))}",
            "description": f"NAME {rng.randrange(60)}",
            "quantity": "1",
            "invoicedate": rng.choice([*SAMPLE_DATES, "2021-04-02"]),
            "price": "1",
            "customer_id": str(_skewed_choice(rng, range(45))),
        }
        fields |= {
            name: rng.choice(values)
            for name, values in DIRTY_CELLS.items()
            if rng.random() < 0.15
        }
        if rng.random() < 1 / 3:
            fields = {
                "invoicedate": SAMPLE_DATES[2],
                "quantity": rng.choice(["2", "2.0", " 2"]),
            }
        sheet_no, sheet_name = _skewed_choice(rng, sheets)
        lines.append(
            make_raw_line(
                **fields,
                sheet_no=sheet_no,
                source_sheet=sheet_name,
                source_row_number=row_number,
            )
        )
    rng.shuffle(lines)
    return lines


def _generate_staging_rows(rng):
    statuses = ["SALE"] * 9 + [*schema.STATUSES, "CANCELLATION", "RETURN", "sale"]
    records = []
    for row_number in range(2, 500):
        product = _skewed_choice(rng, range(40))
        descriptions = [
            f"NAME {product}",
            f"NAME {product + product % 7 // 2 % 2}",
            "[NO DESCRIPTION]",
        ]
        amount = Decimal(rng.choice(AMOUNTS))
        record = make_staging_row(
            row_number,
            at=rng.choice(SAMPLE_DATES),
            invoice_no=str(_skewed_choice(rng, range(70))),
            stock_code=f"P{product}",
            description=_skewed_choice(rng, descriptions),
            quantity=rng.choice([1, 1, 1, 3, -2]),
            unit_price=amount,
            customer_id=str(_skewed_choice(rng, range(40))),
            line_revenue=amount,
            record_status=rng.choice(statuses),
        )
        record |= {
            name: None for name in schema.STAGING.nullable if rng.random() < 0.03
        }
        record |= {flag: True for flag in schema.FLAG_COLUMNS if rng.random() < 0.02}
        records.append(record)
    return records + rng.choices(records, k=30)


def _generate_fact_rows(rng):
    sales = [
        make_sale(
            invoice=_skewed_choice(rng, range(90)),
            at=rng.choice(SAMPLE_DATES)
            + rng.choice([" 00:00:00", " 02:30:00", " 23:59:59.999999"]),
            customer=_skewed_choice(rng, [7, 0, 0, -1, 2**40, *range(40)]),
            product=_skewed_choice(rng, [1, None, *range(6), *range(6), *range(40)]),
            location=_skewed_choice(rng, [*COUNTRIES, None, 99]),
            revenue=rng.choice(AMOUNTS),
            sales_line_id=rng.choice(
                [f"s:{row_number}"] * 20 + ["no colon", "a:b:3", ":"]
            ),
        )
        for row_number in range(2, 600)
    ]
    return sales + rng.choices(sales, k=40)


def _generate_date_rows():
    dates = (day(SAMPLE_DATES[0]) + datetime.timedelta(offset) for offset in range(409))
    return [
        (
            int(f"{d:%Y%m%d}"),
            d,
            d.day,
            d.month,
            f"{d:%B}",
            (d.month + 2) // 3,
            d.year,
            "",
            False,
        )
        for d in dates
        if d != day("2020-01-30")
    ]


def _generate_sheet_files(rng):
    columns = list(schema.HEADER_TO_COLUMN)
    headers = [columns, columns[::-1], [f'"{column}"' for column in columns]] * 3
    headers += [columns[1:], [*columns, "Price", "", '"'], [";".join(columns)], [""]]
    values = ["", '""', " a ", '"a,b"', '"say ""hi"""', '""""', "é\r", '","'] * 6 + [
        '"open',
        'a"b',
    ]
    contents = [None, "", "\n", ",".join(columns), ",".join(columns) + "\r"]
    for header in headers * 2:
        data_rows = [
            rng.choices(values, k=rng.choice([8, 8, 8, 8, 7, 9, 0])) for _ in range(12)
        ]
        csv_text = rng.choice(["\n", "\r\n"]).join(map(",".join, [header, *data_rows]))
        contents.append(rng.choice(["", "\N{BOM}"]) + csv_text + rng.choice(["", "\n"]))
    files = []
    for sheet_no, content in enumerate(contents):
        digest = hashlib.sha256((content or "").encode()).hexdigest()
        declared_sha256 = rng.choice(
            [digest, digest, digest.upper(), None, f"{digest} "]
        )
        files.append((sheet_no, f"{99 - sheet_no}.csv", declared_sha256, content))
    return files


def _generate_baseline_figures():
    expected_metrics = [
        ("release", "date_min", SAMPLE_DATES[0], None),
        ("release", "date_min", SAMPLE_DATES[0], Decimal(1)),
        ("release", "products", "42", Decimal(2)),
        ("release", "products", "42.000001", Decimal(2)),
        ("plan", "products", "40.0", Decimal(0)),
        ("plan", "products", "40", Decimal(-1)),
        ("plan", "Products", "40", None),
        ("plan", "orders", None, Decimal(999)),
        ("plan", "orders", "", None),
        ("", "orders", ' about\n"90"', Decimal(999)),
    ]
    return [(99 - i, *metric) for i, metric in enumerate(expected_metrics)]


def _generate_slicer_settings():
    date_ranges = [
        (None, None),
        (day(SAMPLE_DATES[1]), day(SAMPLE_DATES[8])),
        (None, day(SAMPLE_DATES[2])),
    ]
    date_ranges += [
        (day(SAMPLE_DATES[8]), None),
        (day(SAMPLE_DATES[8]), day(SAMPLE_DATES[1])),
    ]
    country_filters = [
        None,
        [],
        [None],
        ["Norway", "Norway", None, "Nowhere"],
        ["*"],
        ["norway", "[ALL]"],
    ]
    settings = [
        (*dates, countries) for dates in date_ranges for countries in country_filters
    ]
    return [(i, *setting) for i, setting in enumerate(settings)]


def generate_edge_case_tables(seed=1):
    """Return the generated records for every table, keyed by table name."""
    rng = random.Random(seed)
    staging_rows = _generate_staging_rows(rng)
    redelivered_lines = [
        make_raw_line(source_sheet="again", source_row_number=row_number)
        | {
            raw: record[name] and str(record[name]) or None
            for raw, name in schema.RAW_TO_STANDARD_COLUMN.items()
        }
        for row_number, record in enumerate(staging_rows[:40])
    ]
    sale_date_ranges = [
        (day(SAMPLE_DATES[key % 7]), day(SAMPLE_DATES[7 + key % 7]))
        for key in range(40)
    ]
    return {
        "invoice_lines": _generate_raw_lines(
            rng, [(2, "b"), (1, "z"), (2, "a:1"), (-3, "É")], 600
        ),
        "refresh_lines": _generate_raw_lines(rng, [(5, "new"), (1, "s")], 300)
        + redelivered_lines,
        "sheet_files": _generate_sheet_files(rng),
        "baseline_figures": _generate_baseline_figures(),
        "dashboard_slicers": _generate_slicer_settings(),
        "stored_staging": staging_rows,
        "stored_fact": _generate_fact_rows(rng),
        "stored_dates": _generate_date_rows(),
        "stored_customers": [(0, "[UNKNOWN]", "ANONYMOUS"), (2**40, "7", "IDENTIFIED")]
        + [(key, str(key % 35), "IDENTIFIED") for key in range(2, 40)],
        "stored_products": [
            (key + 1, f"P{key % 36}", f"NAME {key % 12}", *dates)
            for key, dates in enumerate(sale_date_ranges)
        ],
        "stored_locations": list(COUNTRIES.items()),
        "stored_audit": [
            (sheet, metric, rng.choice(["0", "528", "007", "n/a", "-1", "", "1" * 16]))
            for sheet in ("s", "a:b", "gone")
            for metric in schema.AUDIT_METRICS
        ],
    }


def write_data_folder(data_dir, tables):
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are empty."""
    for name, ddl in DDL.items():
        write_table(data_dir / f"{name}.parquet", ddl, tables.get(name, []))
    return data_dir
