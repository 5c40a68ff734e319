"""The stock ledger and live stock against the event-by-event rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests import brute
from tests.compare import norm, rows_of_spark
from tests.conftest import data_root
from tillwise.plans import reports

FOLDERS = ["sf0.001", "odd"]


def _sorted(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ledger_matches_rule(spark, folder):
    root = data_root(folder)
    expected = brute.ledger(brute.table(root, "stock_moves"), brute.table(root, "products"))
    assert rows_of_spark(reports.stock_ledger(spark, root)) == _sorted(expected)


def _moves(spark, rows):
    base = dt.datetime(2024, 5, 1, 9, 0)
    return spark.createDataFrame(
        [(p, base + dt.timedelta(hours=h), seq, kind, q, base + dt.timedelta(hours=h, minutes=1))
         for p, h, seq, kind, q in rows],
        "product_id bigint, ts timestamp, seq bigint, kind string, quantity bigint, recorded_at timestamp")


def _products(spark, stock_by_id):
    return spark.createDataFrame(
        [(pid, "P", "c", Decimal("1.00"), Decimal("2.00"), s, 5) for pid, s in stock_by_id.items()],
        "id bigint, name string, category string, cost_price decimal(18,2), selling_price decimal(18,2), "
        "current_stock bigint, min_stock_level bigint")
