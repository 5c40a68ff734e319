"""A hand-sized shop, made up for the tests, with every awkward case in a few rows.

It holds a duplicate name, zero and negative stock, a null threshold, a sale without
lines, a loss-making line, a line without a product (99) and a line without a sale (9).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tillwise.sources.tables import SCHEMAS

UTC = dt.timezone.utc

PRODUCTS = [
    (1, "LED Bulb", "Lighting", D("60.00"), D("100.00"), 10, 5),
    (2, "Ceiling Fan", "Fans", D("1200.00"), D("1500.00"), 3, 3),
    (3, "Wire 1.5mm", "Wiring", D("20.00"), D("32.50"), 0, 10),
    (4, "Switch", "Fittings", D("15.00"), D("25.00"), 5, None),
    (5, "LED Bulb", "Lighting", D("70.00"), D("120.00"), -1, 2),
    (6, "Wire 1x5mm", "Wiring", D("30.00"), D("45.00"), 40, 10),
]
BILLS = [
    (1, dt.datetime(2024, 3, 4, 23, 59, 59, tzinfo=UTC), "9000000001", D("1700.00"), "Cash"),
    (2, dt.datetime(2024, 3, 5, 0, 7, tzinfo=UTC), "", D("685.00"), "UPI"),
    (3, dt.datetime(2024, 3, 5, 12, 30, tzinfo=UTC), "9100000002", D("1200.00"), "Card"),
    (4, dt.datetime(2024, 3, 1, 9, 0, tzinfo=UTC), None, D("0.00"), "Cash"),
]
LINES = [
    (1, 1, 1, 2, D("100.00")), (1, 2, 2, 1, D("1500.00")),
    (2, 1, 3, 10, D("32.50")), (2, 2, 5, 3, D("120.00")),
    (3, 1, 2, 1, D("1100.00")), (3, 2, 99, 4, D("25.00")),
    (9, 1, 4, 1, D("25.00")),
]


def frames(spark):
    return (spark.createDataFrame(PRODUCTS, SCHEMAS["products"]),
            spark.createDataFrame(BILLS, SCHEMAS["bills"]),
            spark.createDataFrame(LINES, SCHEMAS["bill_lines"]))
