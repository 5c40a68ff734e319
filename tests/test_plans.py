"""Plan shape: Python runs only where a rule needs it, and scans read only what they use."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from tests.conftest import data_root
from tillwise.plans import reports

# Physical operators that evaluate Python on executors.
PYTHON_NODES = re.compile(
    r"\b(BatchEvalPython\w*|ArrowEvalPython\w*|MapInPandas|MapInArrow|PythonMapInArrow|FlatMapGroupsInPandas\w*"
    r"|FlatMapCoGroupsInPandas|AggregateInPandas|WindowInPandas|\w*PythonUDTF\w*)\b")

# Stock allocation across carts (a fold over requests in time order) and upload decoding (CSV
# text and workbooks inside file rows) are the only reports allowed to run Python.
PYTHON_REPORTS = {
    "allocate_stock",
    "import_csv_rows", "import_file_check", "import_preview", "import_rejects", "import_xlsx_rows",
}

REPORTS = sorted(name for name, f in inspect.getmembers(reports, inspect.isfunction)
                 if f.__module__ == reports.__name__ and not name.startswith("_"))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_best_sellers_read_two_line_columns(spark):
    plan = _plan(reports.top_products(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<product_id:bigint,quantity:bigint>" in plan


def test_day_revenue_pushes_the_day_into_the_scan(spark):
    plan = _plan(reports.revenue_today(spark, data_root("sf0.001"), "2025-06-30"))
    pushed = [line for line in plan.splitlines() if "bills" in line and "PushedFilters" in line]
    assert pushed and all("created_at" in line for line in pushed), plan
