"""Jobs that complete and correct the catalog and its stock from what the shop has recorded.

Like the other runs, each writes into ``out`` (by default a fresh folder under the session's
``spark.checkpoint.dir``) and returns its result read back from there; ``write=False`` only returns it.
With ``keep=True`` the written tables become part of the shop's tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import catalog_edits, categories, postings, thresholds
from tillwise.plans.runs import _finish, _target
from tillwise.sources.tables import keep_changes, read_handled, read_table, table_path, write_table


def _write_products(spark: SparkSession, root: str, out: str, found: DataFrame, values: dict[str, str]) -> None:
    """Write ``products`` with columns replaced by expressions over ``found``, which has ``product_id`` and ``_`` columns."""
    products = read_table(spark, root, "products")
    joined = products.join(found, F.col("id") == F.col("product_id"), "left")
    write_table(joined.select(*[F.expr(values.get(c, c)).alias(c) for c in products.columns]), out, "products")


def stock_repair_run(spark: SparkSession, root: str, out: str | None = None, write: bool = True,
                     keep: bool = False) -> DataFrame:
    """Trace every sale line to the stock changes it posted and correct stock where they disagree.

    Writes the new products and one correcting posting per correction, so that a second run on the written
    tables finds nothing. Stock that is null stays null. Requested cancellations count as done, so let
    ``void_run`` handle them first: it would give their stock back once more, until the next repair.
    """
    out = _target(spark, out, write, "stock-repair", root if keep else None)
    t = lambda name: read_table(spark, root, name)
    found = postings.stock_corrections(t("stock_postings"), t("bill_lines"), t("bills"), t("void_requests"))
    found = _finish(spark, found, out, "stock_corrections")
    if out is not None:
        write_table(postings.correcting_postings(found, F.current_timestamp()), out, "stock_postings_added")
        gains = found.groupBy("product_id").agg(F.sum("correction").alias("_gain"))
        _write_products(spark, root, out, gains, {"current_stock": "current_stock + coalesce(_gain, 0)"})
    if keep:
        keep_changes(spark, root, [out])
    return found


STOCK_REPAIR_RUN_SQL = """
WITH sold AS (
  SELECT sale_id, line_no, product_id, sum(quantity) AS sold FROM (SELECT DISTINCT * FROM bill_lines)
  WHERE sale_id IN (SELECT id FROM bills) AND sale_id NOT IN (SELECT sale_id FROM void_requests) GROUP BY ALL),
posted AS (
  SELECT sale_id, line_no, product_id,
    sum(CASE kind WHEN 'sale' THEN quantity WHEN 'void' THEN -quantity ELSE 0 END) AS posted
  FROM stock_postings GROUP BY ALL)
SELECT sale_id, line_no, product_id, coalesce(sold, 0) AS sold, coalesce(posted, 0) AS posted,
  coalesce(posted, 0) - coalesce(sold, 0) AS correction
FROM sold FULL JOIN posted USING (sale_id, line_no, product_id)
WHERE coalesce(posted, 0) <> coalesce(sold, 0)
"""


def reorder_threshold_run(spark: SparkSession, root: str, out: str | None = None, write: bool = True,
                          service_percent: int = 95, default_lead_days: int = 7, keep: bool = False) -> DataFrame:
    """Set reorder thresholds so that stock at the threshold lasts until the supplier delivers; write the products."""
    out = _target(spark, out, write, "reorder-threshold", root if keep else None)
    t = lambda name: read_table(spark, root, name)
    sold = postings.standing_lines(t("bill_lines"), t("bills"), t("void_requests"))
    daily = _finish(spark, sold.groupBy("product_id", "sale_date").agg(F.sum("quantity").alias("units")), out, "daily_units")
    levels = _finish(spark, thresholds.reorder_levels(daily, t("products"), t("supply_terms"), service_percent,
                                                      default_lead_days), out, "reorder_levels")
    if out is not None:
        _write_products(spark, root, out, levels.select("product_id", "new_level"), {"min_stock_level": "new_level"})
    if keep:
        keep_changes(spark, root, [out])
    return levels


REORDER_THRESHOLD_RUN_SQL = """
WITH sold AS (
  SELECT DISTINCT l.*, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM bill_lines l JOIN bills ON id = sale_id
  WHERE sale_id NOT IN (SELECT sale_id FROM void_requests)),
daily AS (SELECT product_id, day, sum(quantity) AS units FROM sold GROUP BY ALL),
period AS (SELECT min(day) AS first_day, max(day) AS last_day FROM sold),
terms AS (
  SELECT id, min_stock_level, CASE WHEN lead_days >= 1 THEN lead_days ELSE 7 END AS lead_days
  FROM products LEFT JOIN supply_terms ON product_id = id),
stretches AS (
  SELECT id, lead_days, first_day + CAST(unnest(range(greatest(last_day - first_day + 2 - lead_days, 1))) AS INT) AS start
  FROM terms, period),
totals AS (
  SELECT s.id, start, coalesce(sum(units), 0) AS units
  FROM stretches s LEFT JOIN daily ON product_id = s.id AND day >= start AND day < start + lead_days GROUP BY ALL),
levels AS (SELECT id, list_sort(list(units))[(count(*) * 95 + 99) // 100] AS level FROM totals GROUP BY id)
SELECT id AS product_id, lead_days, min_stock_level AS old_level, CAST(greatest(coalesce(level, 0), 0) AS BIGINT) AS new_level
FROM terms LEFT JOIN levels USING (id)
"""


def catalog_history_load(spark: SparkSession, root: str, out: str | None = None, write: bool = True,
                         earlier: str | None = None) -> DataFrame:
    """Load the dated history of every product's selling price and reorder threshold from saved edits.

    ``earlier`` is the ``out`` folder of the load before. Its versions stay as they are; edits that it has
    not seen add versions and close the last one. Each load writes to a folder of its own, the history
    together with ``edits_seen``, the last edit of each product that is part of it.
    """
    out = _target(spark, out, write, "catalog-history")
    edits = read_table(spark, root, "product_edits")
    current = catalog_edits.first_versions(read_table(spark, root, "products"))
    # The stored values of the catalog already hold the edits that kept runs have applied.
    seen = read_handled(spark, root, "product_edits").select("product_id", "seq")
    closed = None
    if earlier is not None:
        history = spark.read.parquet(table_path(earlier, "catalog_history"))
        closed = history.where("valid_to is not null")
        last = history.where("valid_to is null").select(*current.columns)
        current = last.union(current.join(last, "product_id", "left_anti"))
        before = spark.read.parquet(table_path(earlier, "edits_seen"))
        seen = before.join(last, "product_id", "left_semi").union(seen.join(last, "product_id", "left_anti"))
    seen = seen.groupBy("product_id").agg(F.max("seq").alias("_seen"))
    fresh = edits.join(seen, "product_id", "left").where("_seen is null or seq > _seen").select(*edits.columns)
    history = catalog_edits.catalog_history(current, fresh)
    if closed is not None:
        history = closed.union(history)
    if out is not None:
        last_edits = edits.groupBy("product_id").agg(F.max("seq").alias("seq"))
        write_table(last_edits, out, "edits_seen")
    return _finish(spark, history, out, "catalog_history")


def category_fill_run(spark: SparkSession, root: str, out: str | None = None, write: bool = True,
                      keep: bool = False) -> DataFrame:
    """Give products without a category the one that fits their name; write the products."""
    out = _target(spark, out, write, "category-fill", root if keep else None)
    filled = _finish(spark, categories.fitting_categories(read_table(spark, root, "products")), out, "filled_categories")
    if out is not None:
        _write_products(spark, root, out, filled.select("product_id", F.col("category").alias("_fitting")),
                        {"category": "coalesce(_fitting, category)"})
    if keep:
        keep_changes(spark, root, [out])
    return filled
