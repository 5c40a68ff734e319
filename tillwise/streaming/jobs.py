"""The streaming jobs. Each takes (spark, root) plus optional sources and a ``work`` folder.

``root`` names the folder of the static tables and, unless a stream is passed in, of
the feed files too (every ``<table>*.parquet`` file there is read as the feed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators import imports
from tillwise.operators.insights import names_from_ids, rank_top
from tillwise.session import scratch_dir
from tillwise.sources.tables import read_table, stream_table
from tillwise.sources.uploads import decoded_headers, decoded_rows, decoded_uploads
from tillwise.functions.text import utc_date
from tillwise.streaming.checkouts import record_checkouts, recorded_sales
from tillwise.streaming.versions import before, latest, newest, read_all, read_versions, write_version


IMPORTED_ROWS = ("source_path string, source_row int, name string, category string, "
                 "cost_price decimal(18,2), selling_price decimal(18,2), current_stock bigint, "
                 "min_stock_level bigint")


def _drain(stream: DataFrame, process, work: str, mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(process)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- best sellers

def top_products_stream(spark: SparkSession, root: str, work: str | None = None, k: int = 8,
                        lines: DataFrame | None = None) -> DataFrame:
    """Live best-seller ranking as sale lines arrive.

    Streaming state holds units per product id (bounded by the catalog); each
    micro-batch ranks names from those totals and publishes the ranking.
    """
    work = scratch_dir(spark, "top-products", work)
    lines = lines if lines is not None else stream_table(spark, root, "bill_lines")
    products = read_table(spark, root, "products")
    totals = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(rank_top(names_from_ids(batch, products), k), f"{work}/ranking", batch_id)

    _drain(totals, publish, work, "complete")
    return newest(read_versions(spark, f"{work}/ranking"))


# ---------------------------------------------------------------- daily revenue

DAY_FIGURES = ["revenue", "profit", "profit_lines", "lines"]
_DAY_SUMS = "sale_date date, revenue decimal(38,2), profit decimal(38,2), profit_lines bigint, lines bigint"


def _changes_by_day(sales: DataFrame, bills: DataFrame) -> DataFrame:
    """What a micro-batch changes in the figures of each day.

    ``sales`` has rows of two kinds: for each sale that the batch touched its sums over the whole
    stream, and the batch's own rows (``_new``). Their difference is what the sale stood at before.
    """
    total = lambda c: F.sum(F.when(~F.col("_new"), F.col(c)).otherwise(0))
    new = lambda c: F.sum(F.when(F.col("_new"), F.coalesce(c, F.lit(0))).otherwise(0))
    sums = sales.groupBy("sale_id").agg(
        *[F.coalesce(total(c), F.lit(0)).alias(c) for c in (*DAY_FIGURES, "voids")],
        *[new(c).alias(f"_{c}") for c in (*DAY_FIGURES, "voids")])
    counted = lambda voids, value: F.when(voids > 0, 0).otherwise(value)
    changes = sums.select("sale_id", *[
        (counted(F.col("voids"), F.col(c))
         - counted(F.col("voids") - F.col("_voids"), F.col(c) - F.col(f"_{c}"))).alias(c) for c in DAY_FIGURES])
    return (bills.select(F.col("id").alias("sale_id"), utc_date("created_at").alias("sale_date"))
            .join(changes, "sale_id").groupBy("sale_date")
            .agg(*[F.sum(c).cast("decimal(38,2)" if c in DAY_FIGURES[:2] else "bigint").alias(c) for c in DAY_FIGURES]))


def daily_revenue_stream(spark: SparkSession, root: str, work: str | None = None,
                         lines: DataFrame | None = None, voids: DataFrame | None = None) -> DataFrame:
    """Live revenue, profit and line count per sale day; voids withdraw their sale's lines.

    Lines and voids run through one streaming query, so a void withdraws exactly what was counted,
    whichever files arrive while the query runs. State holds the sums of each sale and the number of
    its voids; a void of any age counts. Each micro-batch writes by how much it changes each day,
    and the live figures are the sums of these changes.
    """
    work = scratch_dir(spark, "daily-revenue", work)
    lines = lines if lines is not None else stream_table(spark, root, "bill_lines")
    voids = voids if voids is not None else stream_table(spark, root, "void_requests")
    bills = read_table(spark, root, "bills")
    products = read_table(spark, root, "products").select(F.col("id").alias("_pk"), "cost_price")
    revenue = (F.col("quantity") * F.col("price_at_sale")).cast("decimal(38,2)")
    cost = F.when(F.col("_pk").isNull(), F.lit(0)).otherwise(F.col("cost_price"))
    profit = (revenue - (F.col("quantity") * cost).cast("decimal(38,2)")).cast("decimal(38,2)")
    one, none, money = F.lit(1).cast("bigint"), F.lit(0).cast("bigint"), F.lit(0).cast("decimal(38,2)")
    rows = (lines.join(products, F.col("product_id") == F.col("_pk"), "left")
            .select("sale_id", revenue.alias("revenue"), profit.alias("profit"),
                    F.when(profit.isNotNull(), one).otherwise(none).alias("profit_lines"), one.alias("lines"), none.alias("voids"))
            .union(voids.select("sale_id", money, money, none, none, one)))
    sums = rows.groupBy("sale_id").agg(*[F.sum(c).alias(c) for c in (*DAY_FIGURES, "voids")])
    both = sums.withColumn("_new", F.lit(False)).union(rows.withColumn("_new", F.lit(True)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(_changes_by_day(batch, bills), f"{work}/changes", batch_id)

    _drain(both, publish, work, "update")
    days = (read_all(spark, f"{work}/changes", _DAY_SUMS).groupBy("sale_date")
            .agg(*[F.sum(c).alias(c) for c in DAY_FIGURES]).where("lines > 0"))
    return days.select("sale_date", F.col("revenue").cast("decimal(38,2)").alias("revenue"),
                       F.when(F.col("profit_lines") > 0, F.col("profit")).cast("decimal(38,2)").alias("profit"),
                       F.col("lines").cast("bigint").alias("lines"))


# ---------------------------------------------------------------- live stock

def _day_sums(days: DataFrame) -> DataFrame:
    """Per product and day the last count (null without one) and the units added or taken after it."""
    start = F.struct(F.lit(None).cast("bigint").alias("counted"), F.lit(0).cast("bigint").alias("change"))
    step = lambda day, event: F.struct(
        F.coalesce(event["counted"], day["counted"]).alias("counted"),
        F.when(event["counted"].isNotNull(), 0).otherwise(day["change"] + event["change"]).alias("change"))
    return days.select("product_id", "day", F.aggregate(F.array_sort("events"), start, step).alias("_sums")).select(
        "product_id", "day", "_sums.*")


def stock_stream(spark: SparkSession, root: str, work: str | None = None,
                 moves: DataFrame | None = None, threshold: int = 3) -> DataFrame:
    """Live stock per product from sales, voids and counts, with low-stock and reorder flags.

    State is kept per product and day. An event of any age reads and changes the state of its own day
    only, where copies of it are recognised. Each micro-batch writes the touched days as sums: the
    last count and the change after it. A product's stock is its last count plus the changes of the
    days since, so it is read from one short row per day.
    """
    work = scratch_dir(spark, "stock", work)
    moves = moves if moves is not None else stream_table(spark, root, "stock_moves")
    products = read_table(spark, root, "products")
    quantity, kind = F.col("quantity"), F.col("kind")
    event = F.struct("ts", "seq", F.when(kind == "set", quantity).alias("counted"),
                     F.when(kind == "sale", -quantity).when(kind == "void", quantity).otherwise(0).alias("change"))
    days = moves.groupBy("product_id", utc_date("ts").alias("day")).agg(F.collect_set(event).alias("events"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(_day_sums(batch), f"{work}/days", batch_id)

    _drain(days, publish, work, "update")
    sums = latest(read_all(spark, f"{work}/days", "product_id bigint, day date, counted bigint, change bigint"),
                  "product_id", "day")
    last_count = F.max(F.when(F.col("counted").isNotNull(), F.col("day"))).over(Window.partitionBy("product_id"))
    stock = (sums.withColumn("_last", last_count).where("_last is null or day >= _last").groupBy("product_id")
             .agg(F.max("counted").alias("_counted"), F.sum("change").alias("_change")))
    known = products.select(F.col("id").alias("product_id"), "current_stock", "min_stock_level")
    return (stock.join(known, "product_id", "left")
            .withColumn("stock", F.coalesce("_counted", "current_stock", F.lit(0)) + F.col("_change"))
            .select("product_id", "stock",
                    ((F.col("stock") > 0) & (F.col("stock") <= threshold)).alias("last_units"),
                    F.coalesce(F.col("stock") <= F.col("min_stock_level"), F.lit(False)).alias("reorder")))


# ---------------------------------------------------------------- checkouts

def checkout_stream(spark: SparkSession, root: str, work: str | None = None,
                    checkouts: DataFrame | None = None) -> DataFrame:
    """Record sales continuously as checkout events arrive; the result equals one run over all of them.

    A micro-batch decides and writes only what its checkouts change (see ``record_checkouts``).
    ``recorded_lines`` and ``stock_after_sales`` read the lines and the stock from the same ``work`` folder.
    """
    work = scratch_dir(spark, "checkout", work)
    checkouts = checkouts if checkouts is not None else stream_table(spark, root, "checkouts")
    _drain(checkouts, lambda batch, batch_id: record_checkouts(
        batch, batch_id, lambda name: read_table(spark, root, name), work), work)
    return recorded_sales(spark, work)


# ---------------------------------------------------------------- catalog uploads

def catalog_import_stream(spark: SparkSession, root: str, work: str | None = None,
                          uploads: DataFrame | None = None) -> DataFrame:
    """Import catalog files as they land; each path once, even across restarts.

    Every micro-batch skips paths already processed (recorded per batch), decodes the
    new files, and writes their accepted rows, new product rows, rejected files and
    rejected rows as that batch's version; the processed paths are recorded last.
    """
    work = scratch_dir(spark, "catalog-import", work)
    uploads = uploads if uploads is not None else stream_table(spark, root, "upload_files")
    products = read_table(spark, root, "products")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        seen = before(read_versions(spark, f"{work}/processed", "path string"), batch_id)
        fresh = batch.dropDuplicates(["path"])
        if seen is not None:
            fresh = fresh.join(seen.select("path"), "path", "left_anti")
        write_version(decoded_uploads(fresh), f"{work}/decoded", batch_id)
        decoded = read_versions(spark, f"{work}/decoded").filter(F.col("batch_id") == batch_id)
        rows, checks = decoded_rows(decoded), imports.file_check(decoded_headers(decoded))
        accepted = imports.import_rows(rows, checks)
        write_version(accepted, f"{work}/rows", batch_id)
        written = read_versions(spark, f"{work}/rows").filter(F.col("batch_id") == batch_id).drop("batch_id")
        # New ids continue after the rows of earlier batches: their counts are kept as
        # one-row versions, so the offset never rescans the imported rows.
        write_version(written.agg(F.count(F.lit(1)).alias("n")), f"{work}/row_counts", batch_id)
        earlier = before(read_versions(spark, f"{work}/row_counts", "n bigint"), batch_id)
        offset = 0 if earlier is None else (earlier.agg(F.sum("n")).first()[0] or 0)
        write_version(imports.as_products(imports.with_new_ids(written, products, offset)),
                      f"{work}/products", batch_id)
        write_version(imports.rejected_files(checks), f"{work}/rejected_files", batch_id)
        write_version(imports.rejects(rows, checks), f"{work}/rejected_rows", batch_id)
        write_version(fresh.select("path"), f"{work}/processed", batch_id)

    _drain(uploads, ingest, work)
    rows = read_versions(spark, f"{work}/rows")
    if rows is None:
        return spark.createDataFrame([], IMPORTED_ROWS)
    return rows.drop("batch_id")
