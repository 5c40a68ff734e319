"""Sales recorded continuously as carts are checked out.

Stock goes to requests in their own time order across all carts, so a checkout that arrives late
can take stock from requests in sales recorded before it. Each micro-batch therefore decides again,
but only what it can change: requests for the products in its new carts, from the first new request
on. The stock left at that point follows from the decisions kept so far. Only carts with a changed
decision or header are then priced and written anew.

What a batch writes is kept as its version of four tables in the ``work`` folder, next to the feed:
``decisions`` (one row per request), ``sales``, ``lines`` and ``sold`` (units per product, to be added
up). A later version of a request or a sale replaces the earlier one. A sale that lost all its lines
is written with a null ``line_count``. A replayed batch reads earlier versions only, so it writes the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.admission import admit_in_time_order, with_opening_stock
from tillwise.operators.carts import merge_accepted
from tillwise.operators.checkout import checkout_headers, record_sales
from tillwise.operators.stock import deduct_stock
from tillwise.sources.tables import SCHEMAS
from tillwise.streaming.versions import latest, read_all, write_version

REQUEST = ["cart_id", "seq", "ts", "product_id", "quantity"]
TIME_ORDER = ["ts", "cart_id", "seq"]
DECISIONS = "cart_id bigint, seq int, ts timestamp, product_id bigint, quantity bigint, accepted boolean"
SALES = ("sale_id bigint, created_at timestamp, customer_phone string, payment_mode string, "
         "line_count bigint, total_amount decimal(18,2)")
SOLD = "product_id bigint, quantity bigint"


def _not_in(few: DataFrame, many: DataFrame) -> DataFrame:
    """Carts of ``few`` that ``many`` doesn't hold; ``many`` is scanned but not shuffled."""
    return few.join(many.join(few, "cart_id", "left_semi"), "cart_id", "left_anti")


def changed_decisions(asked: DataFrame, decided: DataFrame, products: DataFrame) -> DataFrame:
    """Decisions on the new requests ``asked``, and those that now differ from the log ``decided``."""
    first = asked.groupBy("product_id").agg(F.min(F.struct(*TIME_ORDER)).alias("_from"))
    known = latest(decided.join(first, "product_id", "left_semi"), "cart_id", "seq").join(first, "product_id")
    later = F.struct(*TIME_ORDER) >= F.col("_from")
    used = known.where(~later & F.col("accepted")).select("product_id", "quantity")
    requests = (asked.select(*REQUEST, F.lit(None).cast("boolean").alias("_before"))
                .union(known.where(later).select(*REQUEST, "accepted")))
    again = admit_in_time_order(with_opening_stock(requests, deduct_stock(products, used)), TIME_ORDER)
    return again.where(~F.col("accepted").eqNullSafe(F.col("_before"))).select(*REQUEST, "accepted")


def record_checkouts(batch: DataFrame, batch_id: int, table: Callable[[str], DataFrame], work: str) -> None:
    """Record one micro-batch of checkout events; ``table`` gives the shop's tables by name."""
    spark, products = batch.sparkSession, table("products")

    def log(name: str, schema: str, upto: int = batch_id - 1) -> DataFrame:
        return read_all(spark, f"{work}/{name}", schema).where(F.col("batch_id") <= upto)

    write_version(batch.select("cart_id", "ts", "customer_phone", "payment_mode"), f"{work}/feed", batch_id)
    feed = log("feed", SCHEMAS["checkouts"], batch_id)
    arrived = feed.where(F.col("batch_id") == batch_id).select("cart_id").distinct()
    bills = table("bills").select(F.col("id").alias("cart_id"))
    open_ = _not_in(arrived, bills)
    fresh = _not_in(open_, feed.where(F.col("batch_id") < batch_id).select("cart_id"))

    asked = table("cart_adds").join(fresh, "cart_id", "left_semi")
    write_version(changed_decisions(asked, log("decisions", DECISIONS), products), f"{work}/decisions", batch_id)

    decisions = log("decisions", DECISIONS, batch_id)
    touched = decisions.where(F.col("batch_id") == batch_id).select("cart_id").union(open_).distinct()
    of_touched = lambda rows: rows.join(touched, "cart_id", "left_semi")
    lines = merge_accepted(latest(of_touched(decisions), "cart_id", "seq"), products)
    headers = checkout_headers(of_touched(feed), table("bills").limit(0))  # recorded carts are out already
    done = record_sales(headers, lines, of_touched(table("cart_changes")), products)
    write_version(done.new_lines, f"{work}/lines", batch_id)

    written = log("lines", SCHEMAS["bill_lines"], batch_id).where(F.col("batch_id") == batch_id)
    replaced = _lines_in_force(log("sales", SALES).join(touched.toDF("sale_id"), "sale_id", "left_semi"),
                               log("lines", SCHEMAS["bill_lines"]))
    sold = (written.select("product_id", "quantity").union(replaced.select("product_id", -F.col("quantity")))
            .groupBy("product_id").agg(F.sum("quantity").alias("quantity")).where("quantity <> 0"))
    write_version(sold, f"{work}/sold", batch_id)
    write_version(touched.toDF("sale_id").join(done.sales, "sale_id", "left"), f"{work}/sales", batch_id)


def _lines_in_force(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the newest version of every sale."""
    return lines.join(sales.groupBy("sale_id").agg(F.max("batch_id").alias("batch_id")), ["sale_id", "batch_id"])


def recorded_sales(spark: SparkSession, work: str) -> DataFrame:
    """One header per sale recorded so far."""
    return latest(read_all(spark, f"{work}/sales", SALES), "sale_id").where("line_count is not null")


def recorded_lines(spark: SparkSession, work: str) -> DataFrame:
    """The lines of the sales recorded so far, as in ``bill_lines``."""
    lines = read_all(spark, f"{work}/lines", SCHEMAS["bill_lines"])
    return _lines_in_force(read_all(spark, f"{work}/sales", SALES), lines).drop("batch_id")


def stock_after_sales(spark: SparkSession, work: str, products: DataFrame) -> DataFrame:
    """``products`` with the units of all recorded sales deducted."""
    return deduct_stock(products, read_all(spark, f"{work}/sold", SOLD))
