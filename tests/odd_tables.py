"""Small edge-case tables with nulls, duplicates, ties, threshold values and data type extremes.

All data is synthetic, including the deliberately malformed files.
"""

import random

from tests.support import day, make_feed_file_row
from tieout.schemas import (
    BUDGET,
    FEED_FILES,
    INPUT_TABLES,
    INTERNAL,
    SECURITIES_MASTER,
    GL_ENTRIES,
    TRANSACTIONS,
    VARIANCE_LIMITS,
    VENDOR,
)

SECURITIES = ["A", "A", "A", "B", "C", "a", "B ", "", "É", None]
ACCOUNTS = ["X", "X", "X", "Y", "Z", "W", "x", "", None]
DAYS = [-1, 0, 1, 3, 3, 3, 4, 5, 7, 10, 14, 15, 17, 18, 21, 45, None]
PRICES = [
    100,
    100,
    100,
    101,
    105,
    110,
    "110.0001",
    99,
    95,
    90,
    50,
    200,
    1000,
    "1010.0004",
    10,
]
PRICES += [0, -100, -111, "0.0001", "99999999.9999", "-99999999.9999", None]
AMOUNTS = [
    5,
    5,
    5,
    -5,
    -5,
    10,
    15,
    0,
    "0.01",
    "-0.01",
    10000,
    "10000.01",
    100,
    105,
    110,
    115,
]
AMOUNTS += ["115.01", "999999999999.99", "-999999999999.99", None]
TIMES = [
    "2025-03-03 18:00:00",
    "2025-03-03 18:00:00.5",
    "2025-03-09 02:30:00",
    "2025-03-01",
    None,
]
TYPES = [
    "BUY",
    "BUY",
    "SELL",
    "SELL",
    "DIVIDEND",
    "COUPON",
    "FEE",
    "buy",
    "SELL ",
    "",
    None,
]
MONTHS = [
    "Jan-25",
    "Feb-25",
    "Apr-25",
    "Dec-24",
    "Jan-24",
    "Jan-22",
    "Jan-99",
    "Jan-00",
]
MONTHS += ["JAN-25", " Feb-25", "Jan-25\n", "Sept-24", "Foo-25", "2024-12", "", None]
TEXTS = [
    "plain",
    "plain",
    "Plain",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "cr\r\nlf",
]
TEXTS += ["back\\", '\\"', "#hash", '"', '""', ",", "null", "調整 😀", "～", "", None]
MALFORMED_VALUES = [
    "$5.00",
    "(1,234.50)",
    "(-5)",
    "• 7",
    "€ 1.23456",
    "N/A",
    "1e3",
    "+5",
    ".5",
    "5.",
    " 5",
]
MALFORMED_VALUES += [
    "007",
    "-0",
    "12.0",
    "9" * 13,
    "9" * 19,
    "٣",
    "2025-02-30",
    "2025-3-4",
    "0000-01-01",
]
MALFORMED_VALUES += [
    "2025-03-04 24:00:00",
    "2025-03-04 23:59:60",
    "2025-03-04T10:00:00",
    "()",
    "5\r",
]

VALUE_POOLS = {
    SECURITIES_MASTER.name: [
        ["A", "B", "N", "N", None],
        ["plain", "Plain", None],
        ["Bond"],
        [None],
        [None],
    ],
    VENDOR.name: [DAYS, SECURITIES, PRICES, ["feed", "Feed", "", None]],
    INTERNAL.name: [DAYS, SECURITIES, PRICES, TIMES],
    TRANSACTIONS.name: [
        range(-5, 400),
        DAYS,
        SECURITIES,
        TYPES,
        [0, 1, 1, 2, 2**63 - 1, None],
        PRICES,
        AMOUNTS,
        ACCOUNTS,
    ],
    GL_ENTRIES.name: [
        [*range(-5, 400), *[2**bits - 1 for bits in range(20, 64)], -(2**63)],
        DAYS,
        ACCOUNTS,
        SECURITIES,
        AMOUNTS,
        [0] * 12 + [5, -5, "999999999999.99", None],
        TEXTS,
    ],
    BUDGET.name: [
        MONTHS,
        TEXTS,
        AMOUNTS,
        AMOUNTS,
        ["Rent", "Rent", "Travel", "rent", "", None],
    ],
}


def _random_row(rng, table):
    return tuple(rng.choice(pool) for pool in VALUE_POOLS[table.name])


def _random_csv_line(rng, table):
    fields = []
    for column, value in zip(table.columns, _random_row(rng, table)):
        if rng.random() < 0.05:
            value = rng.choice(MALFORMED_VALUES)
        elif column == table.date_column and value is not None:
            value = day(value)
        text = "" if value is None else str(value)
        should_quote = any(char in text for char in ',"') or rng.random() < 0.1
        fields.append('"' + text.replace('"', '""') + '"' if should_quote else text)
    line = ",".join(fields)
    return rng.choice(
        [line] * 12 + [line + "\r", line + ",", line[:-3], '"' + line, "", " "]
    )


def _random_feed_files(rng):
    timestamps = ["2025-03-24 09:00:00", "2025-03-25 09:00:00", "2025-03-26 09:00:00"]
    files = []
    for table in INPUT_TABLES:
        header = ",".join(table.columns)
        for _ in range(12):
            lines = [_random_csv_line(rng, table) for _ in range(rng.randrange(25))]
            files.append(
                make_feed_file_row(
                    0, table, *lines, received_at=rng.choice(timestamps)
                )[1:]
            )
        name, received_at, content = files[-1]
        header_variants = [
            header,
            "\ufeff" + header,
            header + "\r",
            '"' + header.replace(",", '",', 1),
        ]
        header_variants += [
            "",
            header.upper(),
            header + ",note",
            header + '"',
            "\n" + header,
        ]
        header_variants += [
            ",".join(table.columns[1:]),
            ",".join(reversed(table.columns)),
        ]
        files += [
            (name, received_at, content.replace(header, variant, 1))
            for variant in header_variants
        ]
        files += [(name.upper(), received_at, content), (name, received_at, "")]
    rng.shuffle(files)
    return [(file_id, *file) for file_id, file in enumerate(files)]


def generate_edge_case_rows(seed=0):
    """Return full rows for every table, keyed by table name. Deterministic for a given seed."""
    rng = random.Random(seed)
    rows_by_table = {}
    for table in INPUT_TABLES[1:]:
        rows = [_random_row(rng, table) for _ in range(500)]
        rows_by_table[table.name] = rows + rows[:40] + rows[:3] * 10
    # Add long price histories for the checks that need at least 20 closing prices.
    rows_by_table[VENDOR.name] += [
        (
            day_number,
            security,
            rng.choice([100, 101, 102, "100.5", 99] * 6 + [109, 300]),
            "feed",
        )
        for security in "ABC"
        for day_number in range(50, 120)
    ]
    asset_classes = {"A": "Bond", "B": None, "b": "bond", "é": "", "": "Bond"}
    return rows_by_table | {
        SECURITIES_MASTER.name: [
            (key, rng.choice(TEXTS), asset_classes[key], None, "")
            for key in asset_classes
        ],
        VARIANCE_LIMITS.name: [
            ("Rent", 10, 5),
            ("Travel", None, 0),
            ("", "0.01", None),
        ],
        FEED_FILES.name: _random_feed_files(rng),
    }
