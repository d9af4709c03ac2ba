"""Column expressions shared by the operators. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from basketry.functions.periods import GRAINS, period_offset, period_start
from basketry.functions.text import (
    is_missing,
    parse_decimal,
    parse_integer,
    parse_timestamp,
)

__all__ = [
    "GRAINS",
    "period_offset",
    "period_start",
    "is_missing",
    "parse_decimal",
    "parse_integer",
    "parse_timestamp",
]
