"""Views over recorded sale headers: newest-first lists, the sales log and phone search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import format_money, format_time
from tillwise.operators.ranking import with_position

BILL_COLUMNS = ["id", "created_at", "customer_phone", "total_amount", "payment_mode"]
def _newest_first():
    return [F.col("created_at").desc(), F.col("id").asc()]


def recent_sales(bills: DataFrame) -> DataFrame:
    """All bills ranked newest first, ties by id."""
    return with_position(bills.select(*BILL_COLUMNS), _newest_first()).select("position", *BILL_COLUMNS)


def search_sales_by_phone(bills: DataFrame, term: str | None = "^91", literal: bool = False) -> DataFrame:
    """Bills whose phone contains a match of the case-sensitive regular expression ``term``.

    With ``literal=True`` the term is plain text (so '+91' works). Null phones never
    match; an empty term keeps every bill.
    """
    rows = bills.select(*BILL_COLUMNS)
    if term:
        rows = rows.filter(F.col("customer_phone").contains(term) if literal
                           else F.col("customer_phone").rlike(term))
    return rows


def sales_log(bills: DataFrame, term: str | None = None, currency: str = "₹", tz: str = "UTC") -> DataFrame:
    """The sales log: time, customer, formatted amount and method, newest first."""
    kept = search_sales_by_phone(bills, term)
    ranked = with_position(kept.select("id", "created_at", "customer_phone", "total_amount", "payment_mode"),
                           _newest_first())
    return ranked.select(
        "position", "id",
        format_time("created_at", "dd MMM, hh:mm a", tz).alias("date_time"),
        F.col("customer_phone").alias("customer"),
        format_money("total_amount", currency).alias("amount"),
        F.col("payment_mode").alias("method"))
