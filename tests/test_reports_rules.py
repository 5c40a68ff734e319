"""Reports without a plain SQL statement, checked against row-by-row Python rules."""

from __future__ import annotations

import math
import re
import urllib.parse
from collections import defaultdict
from decimal import Decimal

import pytest

from tests import brute
from tests.compare import norm, rows_of_spark
from tests.conftest import data_root
from tillwise.plans import reports

FOLDERS = ["sf0.001", "odd"]
_WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def _sorted(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_product_names(spark, folder):
    root = data_root(folder)
    groups = defaultdict(list)
    for p in brute.table(root, "products"):
        if p["name"] is not None:
            key = re.sub(_WS + "+", " ", p["name"].strip()).lower()
            groups[key].append(p)
    expected = []
    for key, ps in groups.items():
        if len(ps) < 2:
            continue
        names = [p["name"] for p in ps]
        expected.append((key, sorted(p["id"] for p in ps), sorted(set(names)), len(ps),
                         any(names.count(n) > 1 for n in names)))
    assert rows_of_spark(reports.duplicate_product_names(spark, root)) == _sorted(expected)


def _money(x: Decimal) -> str:
    return f"{x:,.2f}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_receipt_links(spark, folder):
    root = data_root(folder)
    live = [p for p in brute.table(root, "shop_profile") if p["id"] == 1]
    shop = live[0]["shop_name"] if live and live[0]["shop_name"] else "My Shop"
    expected = []
    for b in brute.table(root, "bills"):
        raw = b["customer_phone"]
        if raw is None or raw == "":
            continue
        phone = raw.strip()
        if len(phone) == 10 and not phone.startswith("91"):
            phone = "91" + phone
        message = f"Hello! Your invoice from {shop} for Rs. {_money(b['total_amount'])} has been generated. Thank you!"
        expected.append((b["id"], phone, f"https://wa.me/{phone}?text={urllib.parse.quote(message)}"))
    assert rows_of_spark(reports.receipt_link_run(spark, root)) == _sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_invoice_documents_agree_with_lines_and_headers(spark, folder):
    root = data_root(folder)
    docs = {r.sale_id: r for r in reports.invoice_documents(spark, root).collect()}
    lines = defaultdict(list)
    for r in reports.invoice_lines(spark, root).collect():
        lines[r.sale_id].append((r.n, r.item_name, r.quantity, r.unit_price, r.page))
    heads = {r.sale_id: r for r in reports.invoice_headers(spark, root).collect()}
    assert set(docs) == set(heads)
    for sid, doc in docs.items():
        assert [tuple(i) for i in doc["items"]] == sorted(lines.get(sid, []))
        assert doc.pages == heads[sid].pages
        assert heads[sid].total_text in doc.text and heads[sid].shop_name in doc.text
        assert "TOTAL AMOUNT: Rs. " in doc.text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_reports_within_bounds(spark, folder):
    root = data_root(folder)
    bills = brute.table(root, "bills")
    phones = defaultdict(set)
    counts = defaultdict(int)
    for b in bills:
        raw = b["customer_phone"]
        if raw is None or raw == "":
            continue
        p = raw.strip()
        p = "91" + p if len(p) == 10 and not p.startswith("91") else p
        if p == "":
            continue
        day = brute.utc_day(b["created_at"])
        phones[day].add(p)
        counts[day] += 1
    got = {r.sale_date: r for r in reports.approx_daily_customers(spark, root).collect()}
    assert set(got) == set(phones)
    for day, s in phones.items():
        assert got[day].bills == counts[day]
        assert abs(got[day].customers - len(s)) <= max(0.05 * len(s), 0) + 0.5 and got[day].customers >= 1
    months = defaultdict(list)
    for b in bills:
        months[brute.utc_day(b["created_at"]).replace(day=1)].append(b["total_amount"])
    q = {r.month: r for r in reports.approx_bill_value_quantiles(spark, root).collect()}
    for month, totals in months.items():
        totals.sort()
        n = len(totals)
        assert q[month].bills == n
        for value, quantile in ((q[month].p50, 0.5), (q[month].p90, 0.9)):
            exact = math.ceil(quantile * n)
            ranks = [i + 1 for i, t in enumerate(totals) if t == value]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1


def test_demand_forecast_matches_formula(spark):
    import datetime as dt
    root = data_root("sf0.001")
    got = {r.product_id: r for r in reports.demand_forecast(spark, root).collect()}
    bills = {b["id"]: brute.utc_day(b["created_at"]) for b in brute.table(root, "bills")}
    as_of = max(bills.values())
    daily = defaultdict(lambda: defaultdict(int))
    for line in brute.table(root, "bill_lines"):
        day = bills.get(line["sale_id"])
        if day is not None and as_of - dt.timedelta(days=365) < day <= as_of:
            daily[line["product_id"]][day] += line["quantity"]
    n = min(365, (as_of - min(bills.values())).days + 1)
    products = brute.table(root, "products")
    assert set(got) == {p["id"] for p in products}
    for p in products:
        series = [daily[p["id"]].get(as_of - dt.timedelta(days=a), 0) for a in range(n)]
        mean = sum(series) / n
        std = math.sqrt(max(sum(x * x for x in series) / n - mean * mean, 0.0))
        rate = sum(x * 0.99 ** a for a, x in enumerate(series)) / ((1 - 0.99 ** n) / 0.01)
        r = got[p["id"]]
        assert r.mean_daily_units == pytest.approx(mean) and r.std_daily_units == pytest.approx(std, abs=1e-9)
        assert r.forecast_daily_units == pytest.approx(rate)
        assert r.suggested_min_stock == math.ceil(rate * 7 + 1.65 * std * math.sqrt(7) - 1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_receipt_links(spark, folder):
    root = data_root(folder)
    typed = {}
    for c in brute.table(root, "checkouts"):
        if c["customer_phone"] is not None:
            typed[c["cart_id"]] = max(typed.get(c["cart_id"], (c["ts"], "")), (c["ts"], c["customer_phone"]))
    stored = {b["id"]: b for b in brute.table(root, "bills")}
    expected = {i: phone.strip() for i, (_, phone) in typed.items() if i in stored and phone != ""}
    expected = {i: "91" + p if len(p) == 10 and not p.startswith("91") else p for i, p in expected.items()}
    got = reports.typed_receipt_links(spark, root).collect()
    assert expected and {r.sale_id: r.phone for r in got} == expected and len(got) == len(expected)
    plain = {r.sale_id: r for r in reports.receipt_link_run(spark, root).collect()}
    same = [r for r in got if r.sale_id in plain and plain[r.sale_id].phone == r.phone]
    assert all(plain[r.sale_id] == r for r in same)
