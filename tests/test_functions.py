"""Column functions on edge cases, and the percent-encoding against Python's quoting."""

from __future__ import annotations

import datetime as dt
import urllib.parse
from decimal import Decimal

from pyspark.sql import functions as F

from tillwise.functions import text


def _one(spark, expr, value, kind):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first().r


def test_money_format(spark):
    assert _one(spark, lambda c: text.format_money(c, "₹"), Decimal("1234567.50"), "decimal(18,2)") == "₹1,234,567.50"
    assert _one(spark, lambda c: text.format_money(c, "₹"), Decimal("-1234.50"), "decimal(18,2)") == "₹-1,234.50"
    assert _one(spark, lambda c: text.format_money(c, "Rs. "), Decimal("0.00"), "decimal(18,2)") == "Rs. 0.00"


def test_phone_normalization(spark):
    cases = {"9000000001": "919000000001", " \t9000000001\n ": "919000000001", "9100000002": "9100000002",
             "+919000000001": "+919000000001", "12345": "12345", "90000-0001": "9190000-0001", "  ": ""}
    for raw, want in cases.items():
        assert _one(spark, text.normalize_phone, raw, "string") == want, raw


def test_percent_encoding_matches_python_quote(spark):
    samples = ["a b/c~d*e+f!,", "Hello! Your invoice from Café & Co for Rs. 1,234.50 has been generated.",
               "नमस्ते 'quoted' (x) [y] {z} #?=%", "tab\tnew\nline"]
    for s in samples:
        assert _one(spark, text.percent_encode, s, "string") == urllib.parse.quote(s), s


def test_labels_round_trip(spark):
    df = spark.createDataFrame([("Switch", 5), ("Odd (Stock: x)", 2)], "name string, stock bigint")
    got = df.select(text.product_label("name", "stock").alias("l")).select("l", text.parse_label("l").alias("p")).collect()
    assert (got[0].l, got[0].p) == ("Switch (Stock: 5)", "Switch")
    assert got[1].p == "Odd"


def test_time_formats_and_dates(spark):
    ts = dt.datetime(2024, 3, 5, 0, 7, tzinfo=dt.timezone.utc)
    assert _one(spark, lambda c: text.format_time(c, "dd MMM, hh:mm a"), ts, "timestamp") == "05 Mar, 12:07 AM"
    assert _one(spark, lambda c: text.format_time(c, "dd-MM-yyyy"), ts, "timestamp") == "05-03-2024"
    late = dt.datetime(2024, 3, 4, 23, 59, 59, tzinfo=dt.timezone.utc)
    assert _one(spark, text.utc_date, late, "timestamp") == dt.date(2024, 3, 4)
    assert _one(spark, text.utc_month, late, "timestamp") == dt.date(2024, 3, 1)


def test_session_zone_does_not_move_dates(spark):
    ts = dt.datetime(2024, 3, 4, 23, 30, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert _one(spark, text.utc_date, ts, "timestamp") == dt.date(2024, 3, 4)
        assert _one(spark, lambda c: text.format_time(c, "dd-MM-yyyy"), ts, "timestamp") == "04-03-2024"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_name_key(spark):
    assert _one(spark, text.collapse_space_lower, "  LED\t Bulb  É ", "string") == "led bulb é"
