"""Tasks that sort or group sale lines hold few of them, however many there are."""

from __future__ import annotations

import re

import pytest

from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_root
from tillwise.operators import lines
from tillwise.plans import reports, upkeep


@pytest.fixture()
def large(spark, monkeypatch):
    """Treats the small tables as large ones: few rows a task, and no table fits a broadcast."""
    monkeypatch.setattr(lines, "ROWS_PER_TASK", 150)
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield data_root("sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


@pytest.mark.parametrize("job, statement, key, least", [
    (lambda s, root: upkeep.stock_repair_run(s, root, write=False), upkeep.STOCK_REPAIR_RUN_SQL, "sale_id", 39),
    (reports.category_monthly_sales, reports.CATEGORY_MONTHLY_SALES_SQL, "sale_id", 39),
    (reports.invoice_lines, reports.INVOICE_LINES_SQL, "sale_id", 11),
    (lambda s, root: upkeep.reorder_threshold_run(s, root, write=False), upkeep.REORDER_THRESHOLD_RUN_SQL, "product_id", 25),
    (reports.bought_together, reports.BOUGHT_TOGETHER_SQL, "sale_id", 39),
    (reports.top_products_monthly, reports.TOP_PRODUCTS_MONTHLY_SQL, "sale_id", 39),
])
def test_tasks_grow_in_number(spark, large, job, statement, key, least):
    found = job(spark, large)
    plan = found._jdf.queryExecution().executedPlan().toString()
    tasks = {int(n) for n in re.findall(rf"hashpartitioning\({key}#\d+L?, (\d+)\)", plan)}
    assert max(tasks) >= least
    assert_same(rows_of_spark(found), rows_of_duck(duck(large), statement))


@pytest.mark.parametrize("most, tasks", [(5_000, 200), (20, 250)])
def test_rows_are_dealt_without_holding_them(spark, monkeypatch, most, tasks):
    """Spark deals rows to up to 200 tasks as they come; only tables too large for so few tasks get more."""
    monkeypatch.setattr(lines, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(lines, "MOST_ROWS_PER_TASK", most)
    [dealt] = lines.spread(spark.range(5_000), "id")
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(id#\d+L?, (\d+)\)", plan) == [str(tasks)]
    assert sorted(r.id for r in dealt.collect()) == list(range(5_000))
