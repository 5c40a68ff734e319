"""Large amounts, long fields, damaged files and clock changes. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tillwise.functions.text import format_time
from tillwise.operators import imports, insights
from tillwise.sources.tables import SCHEMAS
from tillwise.sources.uploads import decode_csv, upload_headers

NOON = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_revenue_beyond_64_bits_of_cents(spark):
    lines = _frame(spark, "bill_lines", [(1, 1, 7, 1000, D("900000000000000.00")), (2, 1, 7, 1, D("0.01"))])
    assert insights.per_product(lines).first().revenue == D("900000000000000000.01")


def test_long_csv_field():
    assert decode_csv(b'name\n"' + b"x" * 200_000 + b'"\n')[1][1] == ["x" * 200_000]


def test_damaged_workbook_is_rejected_beside_a_good_file(spark):
    files = spark.createDataFrame([("a/bad.xlsx", bytearray(b"PK no workbook")),
                                   ("a/good.csv", bytearray(b"name,category\nCable,x\n"))], "path string, content binary")
    found = {r["path"]: r["columns"] for r in upload_headers(files).collect()}
    assert found["a/bad.xlsx"] == [] and found["a/good.csv"] == ["name", "category"]
    assert [r["path"] for r in imports.rejected_files(imports.file_check(upload_headers(files))).collect()].count("a/bad.xlsx") == 1


def test_times_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # This instant falls into the hour that New York's clocks repeat.
        row = spark.sql("select timestamp'2024-11-03T06:30:00Z' as ts").select(format_time("ts", "dd MMM, hh:mm a").alias("t"))
        assert row.first().t == "03 Nov, 06:30 AM"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
