"""Streaming jobs end equal to their batch statements, also when stopped and restarted.

Each feed is cut into several files in arrival order; the stream reads one file per
micro-batch. The restart case runs the job on the first files, adds the rest, and
runs it again on the same work folder.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.compare import assert_same, norm, rows_of_spark
from tests.conftest import data_root
from tillwise import streaming
from tillwise.plans import reports
from tillwise.sources.tables import SCHEMAS, stream_table
from tillwise.streaming import checkouts

STATIC = ["products", "bills", "bill_lines", "cart_adds", "cart_changes", "checkouts", "void_requests",
          "stock_moves", "upload_files", "shop_profile"]


def _feed_folder(src: str, feed: str, parts: int, upto: int | None = None, dst: str | None = None,
                 fed: tuple = (), arrival: str | None = None) -> str:
    dst = dst or tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    for name in STATIC:
        if name != feed and name not in fed and not os.path.exists(f"{dst}/{name}.parquet"):
            shutil.copyfile(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    rows = pq.read_table(f"{src}/{feed}.parquet")
    if arrival:
        rows = rows.sort_by([(arrival, "ascending")])
    step = -(-rows.num_rows // parts)
    for i in range(parts if upto is None else upto):
        pq.write_table(rows.slice(i * step, step), f"{dst}/{feed}-{i:03d}.parquet")
    return dst


def _sorted(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def _expected_stock(root):
    products = brute.table(root, "products")
    last = {}
    for p, _, _, _, _, balance in brute.ledger(brute.table(root, "stock_moves"), products):
        last[p] = balance
    level = {x["id"]: x["min_stock_level"] for x in products}
    return _sorted((p, s, 0 < s <= 3, level.get(p) is not None and s <= level[p]) for p, s in last.items())


def _expected_days(root):
    bills = {b["id"]: brute.utc_day(b["created_at"]) for b in brute.table(root, "bills")}
    voided = {v["sale_id"] for v in brute.table(root, "void_requests")}
    cost = {p["id"]: p["cost_price"] for p in brute.table(root, "products")}
    acc = defaultdict(lambda: [Decimal("0.00"), Decimal("0.00"), 0, 0])
    for line in brute.table(root, "bill_lines"):
        if line["sale_id"] not in bills or line["sale_id"] in voided:
            continue
        a = acc[bills[line["sale_id"]]]
        revenue = line["quantity"] * line["price_at_sale"]
        a[0] += revenue
        c = cost[line["product_id"]] if line["product_id"] in cost else Decimal("0")
        if c is not None:
            a[1] += revenue - line["quantity"] * c
            a[3] += 1
        a[2] += 1
    return _sorted((d, r, p if n else None, k) for d, (r, p, k, n) in acc.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stock_stream_restart(spark, folder):
    src = data_root(folder)
    work = tempfile.mkdtemp(prefix="run-work-", dir="/tmp")
    feed = _feed_folder(src, "stock_moves", 4, upto=2)
    streaming.stock_stream(spark, feed, work, moves=stream_table(spark, feed, "stock_moves", 1))
    _feed_folder(src, "stock_moves", 4, dst=feed)
    got = streaming.stock_stream(spark, feed, work, moves=stream_table(spark, feed, "stock_moves", 1))
    assert rows_of_spark(got) == _expected_stock(src)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_revenue_stream_restart(spark, folder):
    src = data_root(folder)
    work = tempfile.mkdtemp(prefix="run-work-", dir="/tmp")
    feed = _feed_folder(src, "bill_lines", 3, upto=1, fed=("void_requests",))
    _feed_folder(src, "void_requests", 2, dst=feed, fed=("bill_lines",))

    def run():
        return streaming.daily_revenue_stream(spark, feed, work,
                                              lines=stream_table(spark, feed, "bill_lines", 1),
                                              voids=stream_table(spark, feed, "void_requests", 1))
    run()
    _feed_folder(src, "bill_lines", 3, dst=feed)
    assert rows_of_spark(run()) == _expected_days(src)


def test_checkout_stream_restart(spark):
    src = data_root("sf0.001")
    work = tempfile.mkdtemp(prefix="run-work-", dir="/tmp")
    feed = _feed_folder(src, "checkouts", 3, upto=1)
    streaming.checkout_stream(spark, feed, work, checkouts=stream_table(spark, feed, "checkouts", 1))
    _feed_folder(src, "checkouts", 3, dst=feed)
    got = streaming.checkout_stream(spark, feed, work, checkouts=stream_table(spark, feed, "checkouts", 1))
    assert rows_of_spark(got) == _sorted(brute.checkout(src))


def test_top_products_stream_restart(spark):
    src = data_root("sf0.001")
    work = tempfile.mkdtemp(prefix="run-work-", dir="/tmp")
    feed = _feed_folder(src, "bill_lines", 3, upto=2)
    streaming.top_products_stream(spark, feed, work, lines=stream_table(spark, feed, "bill_lines", 1))
    _feed_folder(src, "bill_lines", 3, dst=feed)
    got = streaming.top_products_stream(spark, feed, work, lines=stream_table(spark, feed, "bill_lines", 1))
    assert_same(rows_of_spark(got), rows_of_spark(reports.top_products(spark, src)), "top_products_stream")


def _part_folders(src: str, feed: str, parts: int, upto: int, dst: str | None = None) -> str:
    """All tables as files, but ``feed`` as a folder of part files."""
    dst = dst or tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    for name in STATIC:
        if name != feed and not os.path.exists(f"{dst}/{name}.parquet"):
            shutil.copyfile(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    os.makedirs(f"{dst}/{feed}.parquet", exist_ok=True)
    rows = pq.read_table(f"{src}/{feed}.parquet")
    step = -(-rows.num_rows // parts)
    for i in range(upto):
        if not os.path.exists(f"{dst}/{feed}.parquet/part-{i:05d}.parquet"):
            pq.write_table(rows.slice(i * step, step), f"{dst}/{feed}.parquet/part-{i:05d}.parquet")
    return dst


@pytest.mark.parametrize("job, feed, batch", [
    (streaming.stock_stream, "stock_moves", None),
    (streaming.daily_revenue_stream, "bill_lines", None),
    (streaming.top_products_stream, "bill_lines", reports.top_products)
    ])
def test_streams_read_folders_of_part_files(spark, job, feed, batch):
    src = data_root("sf0.001")
    work = tempfile.mkdtemp(prefix="run-work-", dir="/tmp")
    root = _part_folders(src, feed, 2, 1)
    job(spark, root, work)
    _part_folders(src, feed, 2, 2, root)
    got = rows_of_spark(job(spark, root, work))
    if batch is None:
        expected = _expected_stock(src) if feed == "stock_moves" else _expected_days(src)
    else:
        expected = rows_of_spark(batch(spark, src))
    assert_same(got, expected, job.__name__)


def test_added_rows_are_not_part_of_a_feed(spark, scratch):
    for name in ("bill_lines", "bill_lines_added"):
        shutil.copyfile(f"{data_root('sf0.001')}/bill_lines.parquet", f"{scratch}/{name}.parquet")
    query = (stream_table(spark, scratch, "bill_lines").writeStream.format("memory").queryName("feed_rows")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("feed_rows").count() == len(brute.table(data_root("sf0.001"), "bill_lines"))


def test_voids_withdraw_what_was_counted_in_any_order(spark):
    """Sales 1 to 4 of one day, made up for the test: voided before, with, between and after their lines."""
    feed, work = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp"), tempfile.mkdtemp(prefix="run-work-", dir="/tmp")
    day = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(i, day, None, None, None) for i in range(6)], SCHEMAS["bills"]).write.parquet(f"{feed}/bills.parquet")
    spark.createDataFrame([(1, "Bulb", None, Decimal(2), Decimal(9), 1, 1)], SCHEMAS["products"]).write.parquet(f"{feed}/products.parquet")
    line = lambda sale: (sale, 1, 1, 3, Decimal(10))

    def arrive(name, rows, part):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{feed}/{name}-{part}.parquet")

    arrivals = [([], [1]), ([1, 2, 3, 4, 5, 99], [2, 2]), ([3, 4], [3]), ([3, 5], [4, 4, 1])]
    for part, (lines, voids) in enumerate(arrivals):
        arrive("bill_lines", [line(s) for s in lines], part)
        arrive("void_requests", [(s, day) for s in voids], part)
        got = [(r.lines, r.revenue, r.profit) for r in streaming.daily_revenue_stream(spark, feed, work).collect()]
        counted = _still_counted(arrivals[:part + 1])
        assert got == ([(counted, 30 * counted, 24 * counted)] if counted else [])


def _still_counted(arrived):
    voided = {s for _, voids in arrived for s in voids}
    return sum(s not in voided and s < 6 for lines, _ in arrived for s in lines)


def test_late_and_repeated_stock_events_change_their_own_day(spark):
    """One product's events, made up for the test, arrive out of order and more than once."""
    feed, work = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp"), tempfile.mkdtemp(prefix="run-work-", dir="/tmp")
    spark.createDataFrame([(1, "Bulb", None, None, None, 50, 40)], SCHEMAS["products"]).write.parquet(f"{feed}/products.parquet")
    at = lambda day, hour: dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)
    event = lambda seq, day, hour, kind, n, late=0: (1, at(day, hour), seq, kind, n, at(day + late, 23))
    batches = [
        ([event(7, 7, 9, "sale", 5)], 45),
        ([event(3, 3, 9, "set", 20), event(7, 7, 9, "sale", 5, 1)], 15),  # a late count, and a copy
        ([event(4, 3, 12, "sale", 2, 9), event(2, 3, 8, "sale", 9, 9)], 13),  # after and before that count
        ([event(5, 3, 11, "set", 30, 20), event(4, 3, 12, "sale", 2, 20)], 23),  # a later count of an old day
        ([event(5, 3, 11, "set", 30, 21), event(8, 8, 9, "void", 1)], 24)]
    for part, (rows, stock) in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["stock_moves"]).write.parquet(f"{feed}/stock_moves-{part}.parquet")
        assert [tuple(r) for r in streaming.stock_stream(spark, feed, work).collect()] == [(1, stock, False, stock <= 40)]
    assert spark.read.parquet(f"{work}/days").where("batch_id = 4").count() == 2
