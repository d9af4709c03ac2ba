"""Column names, declared schemas and fixed vocabularies of purchase data."""

from __future__ import annotations

from pyspark.sql import types as T

USER = "user_id"
ITEM = "item_id"
CATEGORY = "item_category"
PRICE = "item_price"
QUANTITY = "quantity"
TS = "transaction_date"
AMOUNT = "total_amount"

#: The six columns of a purchase line, in file order.
PURCHASE_COLUMNS = (USER, ITEM, CATEGORY, PRICE, QUANTITY, TS)

#: Columns of the stored purchases table: a purchase line plus its amount.
STORED_COLUMNS = PURCHASE_COLUMNS + (AMOUNT,)

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField(USER, T.LongType()),
        T.StructField(ITEM, T.LongType()),
        T.StructField(CATEGORY, T.StringType()),
        T.StructField(PRICE, T.DoubleType()),
        T.StructField(QUANTITY, T.LongType()),
        T.StructField(TS, T.TimestampNTZType()),
    ]
)

STORED_SCHEMA = T.StructType(PURCHASE_SCHEMA.fields + [T.StructField(AMOUNT, T.DoubleType())])

#: Identity of a landed line: the file (relative to the landing root) and its
#: 1-based data line number.
DROP_FILE = "drop_file"
LINE_NO = "line_no"

#: Raw landed lines: every data field still text.
RAW_LINE_SCHEMA = T.StructType(
    [T.StructField(DROP_FILE, T.StringType()), T.StructField(LINE_NO, T.LongType())]
    + [T.StructField(c, T.StringType()) for c in PURCHASE_COLUMNS]
)

#: Typed landed lines: identity plus the six typed fields.
TYPED_LINE_SCHEMA = T.StructType(RAW_LINE_SCHEMA.fields[:2] + PURCHASE_SCHEMA.fields)

#: Field texts that count as a missing value: the default markers of the pandas
#: CSV reader. Matching is exact (case-sensitive, untrimmed).
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

#: Spend segment labels, lowest first.
SEGMENT_LABELS = ("low_spenders", "medium_spenders", "high_spenders")

#: Quantiles that separate the three spend segments.
SEGMENT_QUANTILES = (0.33, 0.66)

#: Rejection reasons of landed lines, in the order they are tested.
REASON_MISSING = "missing_field"
REASON_NUMBER = "bad_number"
REASON_DATE = "bad_date"
