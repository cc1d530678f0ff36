"""Synthetic edge-case tables with nulls, duplicates, boundary values, special characters and skewed keys."""

import random
from datetime import timedelta

from tests.support.builders import CSV_HEADERS, PAST_TIMESTAMP, archive, csv_text, line
from tillhouse.schemas import (
    DIMENSION_KEYS,
    FACTS,
    FIELDS,
    GEO,
    PROCESSED_FILES,
    RAW_FILES,
    RAW_LINES,
    STAGING,
)

NAMES = [
    None,
    "",
    "Ada Birch",
    " ada\N{NO-BREAK SPACE}BIRCH",
    "Zoë",
    "Zoe\N{COMBINING DIAERESIS}",
    'say "hi", twice',
    "two\nlines",
    "back\\slash\\",
    "\N{HALFWIDTH KATAKANA LETTER A}",
    "\N{SEEDLING}",
]
DAYS = [
    "2019-12-31",
    "2020-01-01",
    "2020-01-31",
    "2020-02-29",
    "2020-12-15",
    "2021-01-01",
    "2021-01-20",
    "2021-02-28",
]

TYPED_FIELD_VALUES = {
    "order_id": ["O-0"] * 8 + ["", "o-1", *(f"O-{n}" for n in range(1, 15))],
    "order_date": DAYS,
    "ship_date": [None, *DAYS],
    "ship_mode": [None, "", "Post", "Post", "post", "Drone"],
    "customer_id": [None, ""] + ["C-1"] * 15 + [f"C-{n}" for n in range(2, 30)],
    "customer_name": NAMES,
    "segment": [None, "Home", "Home", "Trade"],
    "country": [None] + ["Norland"] * 8,
    "city": [None, "", "Ashford", "Ashford", "ASHFORD", "Ashfrod"],
    "state": [None] + ["Eastmark"] * 6,
    "postal_code": [None, "", "01234", "1234"],
    "region": [None, "East", "East", "West"],
    "product_id": [None, ""] + ["P-1"] * 15 + [f"P-{n}" for n in range(2, 30)],
    "category": [None, "Garden", "Garden", "garden"],
    "sub_category": [None, "", "Tools", "Seeds"],
    "product_name": NAMES,
    "sales": [None, "0", "0.07", "10", "10", "11", "-10", "97.13", "9999999999.99"],
    "quantity": [None, 0, 1, 1, 1, 2, -1, -2, 2**31 - 1, -(2**31)],
    "discount": [None, "0", "0", "-0.1", "0.1", "0.1001", "0.2", "0.3", "1", "99.9999"],
    "profit": [None, "0", "0.01", "2", "-3.33", "-9999999999.99"],
}

_MISSING = [None, "", " ", "nan", "None"]
_RAW_DATES = ["3/5/2024", "03/05/2024", " 12/31/2023\t", "2/29/2024"] * 6 + [
    *_MISSING,
    *("2/29/2023", "13/1/2024", "2024-03-05", "3/5/24", "3/5/2024 10:00", "1/1/0000"),
]
_RAW_AMOUNTS = ["10", "1.005", "-0.125", ".5", "+2.", "1e1", "\N{EM SPACE}0.2"] * 5 + [
    *_MISSING,
    *(
        "1,234.567",
        "$5",
        "inf",
        "1d",
        "1 0",
        "9999999999.994",
        "9999999999.995",
        "99.99995",
    ),
]
RAW_FIELD_VALUES = {
    **{
        field: [*values, *values, *_MISSING]
        for field, values in TYPED_FIELD_VALUES.items()
    },
    "row_id": [*_MISSING, "Total", "7.5", "1,000", "-3", str(2**63 - 1), str(2**63)] * 3
    + ["7", "007", "7.0", " 7e0 "] * 30
    + [str(n) for n in range(250)],
    "order_date": _RAW_DATES,
    "ship_date": _RAW_DATES,
    "sales": _RAW_AMOUNTS,
    "quantity": ["1", "3.0", "-2", "1e1"] * 6
    + [*_MISSING, "2.5", "1,000", "many", str(2**31), str(2**63)],
    "discount": _RAW_AMOUNTS,
    "profit": _RAW_AMOUNTS,
}

# Each entry generates one processed file, with the overrides applied to its second record.
PROCESSED_OVERRIDES = [
    {
        "row_id": " +5 ",
        "order_date": " 2024-03-05 ",
        "sales": "1.005",
        "profit": "-1.25e-1",
        "quantity": " -2",
    },
    {
        "row_id": 5,
        "customer_name": "nan",
        "city": " padded ",
        "product_name": 'a, "b"\r\nc',
    },
    {"ship_date": None, "sales": None, "quantity": None, "profit": None},
    {"row_id": None},
    {"row_id": "3.0"},
    {"row_id": 2**63},
    {"order_id": None, "sales": "junk"},
    {"order_date": "NaT"},
    {"order_date": "2024-3-5"},
    {"ship_date": "2023-02-29"},
    {"quantity": "3.0"},
    {"quantity": 2**31},
    {"sales": "nan"},
    {"sales": "1,000"},
    {"sales": "9999999999.995"},
    {"discount": "100"},
    {"profit": " "},
]


def generate_edge_case_tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    choice = random.Random(seed).choice

    def generate_row(field_values, **overrides):
        timestamp = PAST_TIMESTAMP + timedelta(
            days=choice([0, 214, 243, 244, 600]), hours=choice([0, 11, 12])
        )
        audit_timestamps = dict.fromkeys(
            ("loaded_at", "created_at", "received_at"), timestamp
        )
        return {
            **{field: choice(options) for field, options in field_values.items()},
            **audit_timestamps,
            **overrides,
        }

    fact_values = {
        **TYPED_FIELD_VALUES,
        **dict.fromkeys(DIMENSION_KEYS, [None, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 9, 99]),
        "row_id": [7] * 100 + list(range(-20, 200)),
        "order_id": [None, *TYPED_FIELD_VALUES["order_id"]],
        "order_date": [None, *DAYS],
    }
    ship_modes = enumerate(["Post", "", "Rail"], 1)
    return {
        RAW_LINES: [
            generate_row(
                RAW_FIELD_VALUES, line_no=(n * 37) % 401, source_file=choice("aaabcd")
            )
            for n in range(400)
        ],
        RAW_FILES: archive(
            _raw_files(lambda: [generate_row(RAW_FIELD_VALUES) for _ in range(40)])
        ),
        PROCESSED_FILES: archive(_processed_files()),
        STAGING: [
            generate_row(
                TYPED_FIELD_VALUES, row_id=n, source_file=choice([None, "", "a"])
            )
            for n in range(0, 400, 2)
        ],
        FACTS: [
            generate_row(fact_values, sales_key=(n * 37) % 401) for n in range(400)
        ],
        "dim_customer": [
            generate_row(TYPED_FIELD_VALUES, customer_key=n, customer_id=f"C-{n}")
            for n in range(1, 9)
        ],
        "dim_product": [
            generate_row(TYPED_FIELD_VALUES, product_key=n, product_id=f"P-{n}")
            for n in range(1, 9)
        ],
        GEO.table: [generate_row(TYPED_FIELD_VALUES, geo_key=n) for n in range(1, 60)],
        "dim_ship_mode": [
            generate_row({}, ship_mode_key=n, ship_mode=mode) for n, mode in ship_modes
        ],
    }


def _raw_files(generate_records):
    return {
        "plain.csv": csv_text(generate_records()),
        "windows.csv": "\N{BYTE ORDER MARK}"
        + csv_text(generate_records(), newline="\r\n")
        + "\r\nTotal,,12\r\n",
        "late header.csv": "\n\n" + csv_text(generate_records()).rstrip("\n"),
        "Reordered.csv": csv_text(
            generate_records(),
            ["Note, free", *CSV_HEADERS[::-1], "Größe"],
            ["city", *FIELDS[::-1], "city"],
        ),
        "short.csv": csv_text(generate_records(), fields=FIELDS[:18]),
        "overlong.csv": csv_text(generate_records(), fields=[*FIELDS, "segment"]),
        "no profit.csv": csv_text(generate_records(), CSV_HEADERS[:-1], FIELDS[:-1]),
        "city twice.csv": csv_text(
            generate_records(),
            [*CSV_HEADERS, " CITY ", "--"],
            [*FIELDS, "city", "city"],
        ),
        "header only.csv": csv_text([]),
        "empty.csv": "",
        "blank.csv": "\n\r\n",
    }


def _processed_files():
    override_files = {
        f"{n:02}.csv": csv_text([line(100 + n), {**line(200 + n), **overrides}], FIELDS)
        for n, overrides in enumerate(PROCESSED_OVERRIDES)
    }
    return {
        **override_files,
        "windows.csv": csv_text([line(301), line(100, sales="77")], newline="\r\n")
        + "\r\n\r\n",
        "repeats.csv": csv_text([line(302), line("0302")]),
        "short.csv": csv_text([line(303)], fields=FIELDS[:-1]),
        "overlong.csv": csv_text([line(304)], fields=[*FIELDS, "nothing"]),
        "header only.csv": csv_text([]),
        "empty.csv": "",
    }
