"""Strict parsing of landed field text.

Each parser is a regular-expression gate followed by a ``try_cast``: the gate
fixes the accepted syntax exactly, and the cast checks ranges (bigint
overflow, real calendar dates and times). Text that fails either gives null,
so a bad field never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.schema import MISSING_TOKENS

#: Optional sign and decimal digits; leading zeros allowed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

#: Decimal number with optional fraction and exponent ("12", "12.5", ".5", "1e3").
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

#: YYYY-MM-DD, optionally followed by a space or T and HH:MM:SS with up to six
#: fraction digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the field is null or exactly one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def parse_integer(c: Column | str) -> Column:
    """Bigint from sign-and-digits text, or null (also on overflow)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_decimal(c: Column | str) -> Column:
    """Double from decimal-number text, or null. "12,50" and "$12.50" give null,
    and so does a number too large for a double."""
    c = _col(c)
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_timestamp(c: Column | str) -> Column:
    """Zone-less timestamp from ISO date or date-time text, or null.

    A date alone means midnight. The value must be a real calendar time:
    30 February or hour 25 give null.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


#: A quoted part at the start of a CSV field. A quote anywhere else is plain text.
QUOTED = r'"((?:[^"]++|"")*+)"'

#: One CSV record: fields up to a line end that no quoted part holds.
RECORD_PATTERN = f"(?:{QUOTED})?+(?:[^,\\r\\n]++|\\r(?!\\n))*+(?:,(?:{QUOTED})?+(?:[^,\\r\\n]++|\\r(?!\\n))*+)*+"

#: A comma and the field after it.
FIELD_PATTERN = f",((?:{QUOTED})?+[^,]*+)"


def csv_records(text: Column | str) -> Column:
    """The records of a whole CSV file as an array of text. They end at a line feed
    or carriage return and line feed outside quotes; blank lines are none."""
    found = F.regexp_extract_all(_col(text), F.lit(RECORD_PATTERN), F.lit(0))
    return F.array_remove(found, "")


def csv_fields(record: Column | str) -> Column:
    """The fields of one CSV record, without the quotes around them; nothing else changes.

    As in ``5" pipe``, a quote inside a plain field is part of its text. What follows a
    quoted part up to the next comma is added to it.
    """
    record = _col(record)
    # The added comma lets every field, also an empty first one, start with a comma.
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), F.lit(1))
    quoted = F.transform(fields, lambda f: F.when(f.rlike("^" + QUOTED), _unquoted(f)).otherwise(f))
    return F.when(record.contains('"'), quoted).otherwise(F.split(record, ","))


def _unquoted(field: Column) -> Column:
    inside = F.regexp_extract(field, "^" + QUOTED, 1)
    return F.concat(F.replace(inside, F.lit('""'), F.lit('"')), F.substring(field, F.length(inside) + 3, F.length(field)))
