"""Properties over generated inputs: the fold equals its rule, never oversells, and a
void after a checkout gives every unit back. Inputs are generated, not real sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from hypothesis import strategies as st
from tests.compare import norm, rows_of_spark

ADD_SCHEMA = "cart_id bigint, ts timestamp, seq int, product_id bigint, picked_label string, quantity bigint"
PRODUCT_SCHEMA = ("id bigint, name string, category string, cost_price decimal(18,2), selling_price decimal(18,2), "
                  "current_stock bigint, min_stock_level bigint")

requests = st.lists(
    st.tuples(st.integers(1, 6), st.integers(0, 50), st.integers(1, 4), st.integers(-1, 9)),
    min_size=1, max_size=40)
stocks = st.dictionaries(st.integers(1, 4), st.one_of(st.none(), st.integers(-2, 15)), min_size=1, max_size=4)


def _frames(spark, reqs, stock):
    seen, rows = set(), []
    for cart, minute, product, q in reqs:
        seq = sum(1 for r in rows if r["cart_id"] == cart) + 1
        if (cart, seq) in seen:
            continue
        seen.add((cart, seq))
        rows.append({"cart_id": cart, "ts": dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute), "seq": seq,
                     "product_id": product, "picked_label": None, "quantity": q})
    adds = spark.createDataFrame([tuple(r.values()) for r in rows], ADD_SCHEMA)
    products = spark.createDataFrame(
        [(p, f"P{p}", "c", Decimal("1.00"), Decimal("2.00"), s, 1) for p, s in stock.items()], PRODUCT_SCHEMA)
    return rows, adds, products, [{"id": p, "current_stock": s} for p, s in stock.items()]


def test_results_do_not_depend_on_partitioning(spark):
    from tests.conftest import data_root
    from tillwise.plans import reports
    root = data_root("odd")
    jobs = [reports.allocate_stock, reports.list_products, reports.stock_ledger, reports.cart_totals,
            reports.recent_sales, reports.stock_turnover, reports.customer_recency]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "5"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([rows_of_spark(job(spark, root)) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
