"""Plain-Python statements of the ordered rules, applied row by row to small tables.

They follow the rules literally (one request at a time, one event at a time) and
serve as the expected results for the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def stock_of(products: list[dict]) -> dict:
    return {p["id"]: p["current_stock"] for p in products}


def _decide(left, quantity):
    if left is not None and quantity >= 1 and quantity <= left:
        return True, left - quantity
    return False, left


def admit_to_cart(adds, products):
    stock = stock_of(products)
    left = {}
    out = []
    for a in sorted(adds, key=lambda a: (a["cart_id"], a["product_id"], a["seq"])):
        key = (a["cart_id"], a["product_id"])
        if key not in left:
            s = stock.get(a["product_id"])
            left[key] = s if s is not None and s > 0 else None
        ok, left[key] = _decide(left[key], a["quantity"])
        out.append((a["cart_id"], a["seq"], a["product_id"], a["quantity"], ok))
    return out


def allocate(adds, products):
    stock = stock_of(products)
    left = {}
    out = []
    for a in sorted(adds, key=lambda a: (a["product_id"], a["ts"], a["cart_id"], a["seq"])):
        p = a["product_id"]
        if p not in left:
            left[p] = stock.get(p)
        s = left[p]
        usable = s is not None and s > 0
        ok = usable and 1 <= a["quantity"] <= s
        if ok:
            left[p] = s - a["quantity"]
        out.append((a["cart_id"], a["seq"], p, a["quantity"], ok, left[p]))
    return out


def merge(decisions, products):
    """decisions: (cart_id, seq, product_id, quantity, accepted) -> priced lines."""
    by_id = {p["id"]: p for p in products}
    merged = {}
    for cart, seq, pid, q, ok in decisions:
        if not ok:
            continue
        m = merged.setdefault((cart, pid), [0, seq])
        m[0] += q
        m[1] = min(m[1], seq)
    per_cart = defaultdict(list)
    for (cart, pid), (q, first) in merged.items():
        per_cart[cart].append((first, pid, q))
    lines = []
    for cart, items in per_cart.items():
        for n, (first, pid, q) in enumerate(sorted(items), start=1):
            p = by_id[pid]
            lines.append({"cart_id": cart, "line_no": n, "product_id": pid, "first_seq": first, "quantity": q,
                          "name": p["name"], "price": p["selling_price"], "cost_price": p["cost_price"]})
    return lines


def edit(lines, changes):
    first = {}
    for c in changes:
        first.setdefault((c["cart_id"], c["line_no"]), c)
    out = []
    for line in lines:
        c = first.get((line["cart_id"], line["line_no"]))
        q, price = float(line["quantity"]), line["price"]
        if c is not None:
            if c["deleted"]:
                continue
            if c["quantity"] is not None:
                q = c["quantity"]
            if c["price"] is not None:
                price = c["price"]
        out.append({"cart_id": line["cart_id"], "line_no": line["line_no"], "product_id": line["product_id"],
                    "quantity": q, "price": price})
    return out


def totals(carts, edited):
    acc = {c: [0, 0, decimal.Decimal("0.00")] for c in carts}
    for e in edited:
        q = int(math.trunc(e["quantity"]))
        a = acc[e["cart_id"]]
        a[0] += 1
        a[1] += q
        if e["price"] is not None:
            a[2] += q * e["price"]
    return [(c, n, u, t.quantize(decimal.Decimal("0.01"))) for c, (n, u, t) in acc.items()]


def checkout(root):
    checkouts, adds, changes = table(root, "checkouts"), table(root, "cart_adds"), table(root, "cart_changes")
    products, bills = table(root, "products"), table(root, "bills")
    recorded = {b["id"] for b in bills}
    heads = {}
    for c in checkouts:
        if c["cart_id"] in recorded:
            continue
        key = (c["ts"], c["payment_mode"] is not None, c["payment_mode"] or "",
               c["customer_phone"] is not None, c["customer_phone"] or "")
        if c["cart_id"] not in heads or key < heads[c["cart_id"]][0]:
            heads[c["cart_id"]] = (key, c)
    new_adds = [a for a in adds if a["cart_id"] in heads]
    decisions = [(c, s, p, q, ok) for c, s, p, q, ok, _ in allocate(new_adds, products)]
    lines = merge(decisions, products)
    edited = edit(lines, changes)
    carts = {line["cart_id"] for line in lines}
    out = []
    for cart, n, _, total in totals(carts, edited):
        h = heads[cart][1]
        out.append((cart, h["ts"], h["customer_phone"], h["payment_mode"], n, total))
    return out


def ledger(moves, products):
    stock = stock_of(products)
    events = {}
    for m in moves:
        key = (m["product_id"], m["seq"])
        if key not in events or m["recorded_at"] < events[key]["recorded_at"]:
            events[key] = m
    balance = {}
    out = []
    for m in sorted(events.values(), key=lambda m: (m["product_id"], m["ts"], m["seq"])):
        p = m["product_id"]
        if p not in balance:
            balance[p] = stock.get(p) or 0
        if m["kind"] == "sale":
            balance[p] -= m["quantity"]
        elif m["kind"] == "void":
            balance[p] += m["quantity"]
        else:
            balance[p] = m["quantity"]
        out.append((p, m["seq"], m["ts"], m["kind"], m["quantity"], balance[p]))
    return out


def utc_day(ts: dt.datetime) -> dt.date:
    return ts.astimezone(dt.timezone.utc).date()
