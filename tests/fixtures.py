"""Small purchase tables built by the tests.

The rows are made up for the tests: a few buyers whose lines cover a year
boundary, a month boundary, Sunday to Monday, a skipped month, a tie between
categories and one repeated line.
"""

from __future__ import annotations

from datetime import datetime

from basketry.schema import PURCHASE_SCHEMA

REPORT_ROWS = [
    (1, 101, "books", 10.0, 2, datetime(2024, 1, 31, 23, 30)),
    (1, 102, "games", 40.0, 1, datetime(2024, 2, 1, 0, 15)),
    (1, 101, "books", 10.0, 1, datetime(2024, 4, 10, 12, 0)),
    (2, 103, "home", 25.0, 4, datetime(2024, 1, 7, 10, 0)),
    (2, 104, "toys", 5.0, 2, datetime(2024, 1, 8, 10, 0)),
    (3, 102, "games", 40.0, 2, datetime(2024, 1, 31, 8, 0)),
    (4, 105, "garden", 15.0, 2, datetime(2023, 12, 31, 18, 0)),
    (4, 101, "books", 10.0, 1, datetime(2024, 1, 1, 9, 0)),
    (5, 104, "toys", 5.0, 3, datetime(2024, 2, 29, 14, 0)),
    (5, 104, "toys", 5.0, 3, datetime(2024, 2, 29, 14, 0)),
]


def report_lines(spark):
    return spark.createDataFrame(REPORT_ROWS, PURCHASE_SCHEMA)


def lines_with(spark, prices_and_quantities, partitions: int = 1):
    """Purchase lines with the given (price, quantity) pairs and fixed other fields."""
    rows = [
        (i, 1000 + i, "misc", float(p), int(q), datetime(2024, 1, 1 + (i % 28), 12, 0))
        for i, (p, q) in enumerate(prices_and_quantities)
    ]
    return spark.createDataFrame(rows, PURCHASE_SCHEMA).coalesce(partitions)
