"""Partner shops' CSV files, compared with Python's own CSV reader."""

from __future__ import annotations

import csv
import io
import os

import pytest

from basketry.plans import shop_exports
from basketry.schema import MISSING_TOKENS, PURCHASE_COLUMNS
from basketry.sources import shop_files

HEADER = ",".join(PURCHASE_COLUMNS)


def parsed(text: str | None) -> list[list[str]]:
    return [row for row in csv.reader(io.StringIO(text or "", newline="")) if row]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_records_and_headers_match_a_csv_reader(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    files = {r.export_id: parsed(r.content) for r in spark.read.parquet(f"{data_dir}/shop_exports.parquet").collect()}
    checks = {r.export_id: r for r in shop_exports.check_export_headers(spark, data_dir).collect()}
    assert checks.keys() == files.keys()
    want = {}
    for key, rows in files.items():
        header = rows[0] if rows else []
        assert checks[key].missing_columns == [c for c in PURCHASE_COLUMNS if c not in header]
        assert checks[key].extra_columns == [c for c in header if c not in PURCHASE_COLUMNS]
        assert checks[key].records == max(len(rows) - 1, 0)
        if checks[key].accepted:
            for number, row in enumerate(rows[1:], 1):
                value = dict(zip(header, row, strict=False))
                texts = [value.get(c) for c in ("user_id", "item_category", "channel", "delivery_note")]
                want[key, number] = [None if t in MISSING_TOKENS else t for t in texts]
    found = shop_exports.extract_shop_exports(spark, data_dir).collect()
    assert {(r.export_id, r.record_no): [r.user_id, r.item_category, r.channel, r.delivery_note] for r in found} == want


def test_dates_follow_the_format_of_their_file(spark):
    # Made-up purchases: the last two dates are wrong for their file.
    lines = ["a,1,x,2.5,1,{}", "b,1,x,2.5,1,{}"]
    rows = [
        (1, "dmy", "\r\n".join([HEADER, lines[0].format("05/02/2024 10:30"), lines[1].format("2024-02-05 10:30:00")])),
        (2, "iso", "\n".join([HEADER, lines[0].format("2024-02-05 10:30:00"), lines[1].format("05/02/2024 10:30")]) + "\n"),
        (3, "dmy", "\n".join([HEADER, lines[0].format("30/02/2024 10:30")])),
        (4, "iso", None),
    ]
    files = spark.createDataFrame(rows, "export_id long, date_format string, content string")
    found = shop_files.read_records(files).orderBy("export_id", "record_no").collect()
    assert [str(r.transaction_date) for r in found] == ["2024-02-05 10:30:00", "None", "2024-02-05 10:30:00", "None", "None"]


def test_load_sets_refused_files_and_incomplete_records_aside(spark, data_root, workdir):
    files = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_exports.parquet"))
    stored = shop_exports.load_exports(files, workdir)
    refused = spark.read.parquet(f"{workdir}/refused_files").count()
    assert refused == shop_files.check_headers(files).where("not accepted").count()
    aside = spark.read.parquet(f"{workdir}/incomplete_records").count()
    assert 0 < stored.count() <= shop_files.read_records(files).count() - aside
    spend = spark.read.parquet(f"{workdir}/reports/spend_per_user").agg({"total_spent": "sum"}).first()[0]
    assert spend == pytest.approx(stored.agg({"total_amount": "sum"}).first()[0])


def write(root: str, text: str) -> None:
    os.makedirs(os.path.join(root, "landing", "2024-01"))
    with open(os.path.join(root, "landing", "2024-01", "a.csv"), "w", newline="") as out:
        out.write(text)
