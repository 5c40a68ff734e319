"""Jobs that complete and correct the catalog and its stock."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_root
from tillwise.operators import categories, postings, thresholds
from tillwise.plans import upkeep
from tillwise.sources.tables import SCHEMAS, read_table, write_table

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture()
def shop(scratch):
    for name in os.listdir(data_root("sf0.001")):
        if name.endswith(".parquet"):
            shutil.copyfile(f"{data_root('sf0.001')}/{name}", f"{scratch}/{name}")
    return scratch


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job, statement", [(upkeep.stock_repair_run, upkeep.STOCK_REPAIR_RUN_SQL),
                                            (upkeep.reorder_threshold_run, upkeep.REORDER_THRESHOLD_RUN_SQL)])
def test_same_as_sql(spark, folder, job, statement, scratch):
    root = data_root(folder)
    assert_same(rows_of_spark(job(spark, root, scratch)), rows_of_duck(duck(root), statement))


def test_second_repair_finds_nothing(spark, shop):
    before = {r.id: r.current_stock for r in read_table(spark, shop, "products").collect()}
    gains = {r.product_id: r.n for r in upkeep.stock_repair_run(spark, shop, keep=True).groupBy("product_id")
             .agg(F.sum("correction").alias("n")).collect()}
    after = {r.id: r.current_stock for r in read_table(spark, shop, "products").collect()}
    assert gains and after == {i: n if n is None else n + gains.get(i, 0) for i, n in before.items()}
    assert upkeep.stock_repair_run(spark, shop, write=False).isEmpty()


def test_threshold_covers_the_share_of_days(spark):
    """Made-up sales: 4 units on some of 100 days, 1 on the others."""
    products = spark.createDataFrame([(i, None, None, None, None, None, 3) for i in (1, 2, 3)], SCHEMAS["products"])
    terms = spark.createDataFrame([(i, None, None, 1) for i in (1, 2)], SCHEMAS["supply_terms"])
    daily = spark.range(100).selectExpr("explode(array(1L, 2L)) as product_id", "date_add(date'2024-01-01', int(id)) as sale_date",
                                        "case when id * 7 % 100 < 7 - product_id then 4L else 1L end as units")
    got = {r.product_id: (r.lead_days, r.new_level) for r in thresholds.reorder_levels(daily, products, terms).collect()}
    assert got == {1: (1, 4), 2: (1, 1), 3: (7, 0)}
    # A period shorter than the lead time is one case.
    week = daily.where("sale_date < date'2024-01-04' and product_id = 1")
    got = thresholds.reorder_levels(week, products, terms.where("false")).where("product_id = 1").first()
    assert got.new_level == week.agg(F.sum("units")).first()[0]
    assert thresholds.reorder_levels(daily.where("false"), products, terms).where("new_level <> 0").isEmpty()


EDITS = [(1, 1, "2024-01-01", '{"selling_price": 12}'), (1, 2, "2024-01-02", '{"selling_price": 12.0, "current_stock": 4}'),
         (1, 3, "2024-01-03", '{"selling_price": 10, "name": "x"}'), (1, 4, "2024-01-04", '{"selling_price": '),
         (2, 1, "2024-01-05", '{"min_stock_level": null}'), (2, 2, "2024-01-06", '{"min_stock_level": null}'),
         (9, 1, "2024-01-07", '{"selling_price": 1}')]


def test_history_has_one_version_per_change(spark, scratch):
    root = f"{scratch}/shop"
    write_table(spark.createDataFrame([(1, "a", None, None, 10, 1, 5), (2, "b", None, None, None, 1, 5)],
                                      "id long, name string, category string, cost_price int, selling_price int, "
                                      "current_stock long, min_stock_level long")
                .selectExpr("* except (cost_price, selling_price)", "cast(cost_price as decimal(18,2)) cost_price",
                            "cast(selling_price as decimal(18,2)) selling_price"), root, "products")
    edits = spark.createDataFrame(EDITS, "product_id long, seq int, edited_at string, changes string").withColumn(
        "edited_at", F.col("edited_at").cast("timestamp"))
    day = lambda t: t and t.day
    rows = lambda found: [(r.product_id, r.version, r.selling_price and int(r.selling_price), r.min_stock_level, day(r.valid_from),
                           day(r.valid_to)) for r in found.orderBy("product_id", "version").collect()]
    whole = [(1, 1, 10, 5, None, 1), (1, 2, 12, 5, 1, 3), (1, 3, 10, 5, 3, None), (2, 1, None, 5, None, 5), (2, 2, None, None, 5, None)]
    write_table(edits.where("seq = 1"), root, "product_edits")
    first = upkeep.catalog_history_load(spark, root, f"{scratch}/first")
    assert rows(first) == [(1, 1, 10, 5, None, 1), (1, 2, 12, 5, 1, None), *whole[3:]]
    write_table(edits, root, "product_edits")
    assert rows(upkeep.catalog_history_load(spark, root, f"{scratch}/next", earlier=f"{scratch}/first")) == whole
    assert rows(upkeep.catalog_history_load(spark, root, f"{scratch}/last", earlier=f"{scratch}/next")) == whole
    assert rows(upkeep.catalog_history_load(spark, root, write=False)) == whole


def test_blanked_categories_come_back(spark):
    products = read_table(spark, data_root("sf0.1"), "products")
    blank = F.pmod(F.xxhash64("id"), F.lit(10)) == 0
    found = categories.fitting_categories(products.withColumn("category", F.when(~blank, F.col("category"))))
    known = products.where(blank & (F.trim("category") != "")).select(
        F.col("id").alias("product_id"), F.lower(F.trim("category")).alias("own"))
    right, n = found.join(known, "product_id").agg(F.sum((F.lower("category") == F.col("own")).cast("int")), F.count("*")).first()
    assert n > 200 and right >= 0.95 * n
    assert found.groupBy("name").agg(F.count_distinct("category").alias("n")).where("n <> 1").isEmpty()


def test_categories_of_awkward_names(spark):
    """Made-up catalog with padded, missing and unusual names."""
    rows = [(1, "Desk Fan", "Fans"), (2, "Wall Fan", " Fans "), (3, "Fan", "fans"), (4, "Red Wire", "Wiring"), (5, "blue wire", " "),
            (6, "FAN!", None), (7, "???", None), (8, None, None), (9, "  ", None), (10, "Zither", "")]
    products = spark.createDataFrame([(i, name, kind, None, None, None, None) for i, name, kind in rows], SCHEMAS["products"])
    got = {r.product_id: r.category for r in categories.fitting_categories(products).collect()}
    assert got == {5: "Wiring", 6: "Fans", 7: "Fans", 10: "Fans"}
    none = categories.fitting_categories(products.withColumn("category", F.lit(None).cast("string")))
    assert none.count() == 8 and none.where("category is not null").isEmpty()


def test_categories_are_filled_and_kept(spark, scratch):
    root = data_root("odd")
    filled = {r.product_id: r.category for r in upkeep.category_fill_run(spark, root, scratch).collect()}
    before = {r.id: r for r in read_table(spark, root, "products").collect()}
    after = {r.id: r for r in spark.read.parquet(f"{scratch}/products.parquet").collect()}
    assert after.keys() == before.keys()
    for i, row in after.items():
        assert row.category == filled.get(i, before[i].category) and row.name == before[i].name
