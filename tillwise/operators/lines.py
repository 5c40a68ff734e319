"""Sale lines with their parents: nested, flattened, inner-joined, checked.

Bills and products are the parents of bill_lines. Both joins are many-to-one on a
unique key, so they never multiply lines. Spark picks broadcast or sort-merge from
the measured sizes; adaptive skew-join splitting covers a hot product id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import normalize_phone, strip_outer_space, utc_date

LINE_COLUMNS = ["sale_id", "line_no", "product_id", "quantity", "price_at_sale"]
REVENUE_TYPE = "decimal(38,2)"
#: Rows that one task sorts or groups at a time. Narrow rows pack so well that a task of Spark's usual
#: size in bytes would hold millions of them.
ROWS_PER_TASK = 500_000
#: The same for tables so large that tasks of the size above would be too many to deal rows out to directly.
MOST_ROWS_PER_TASK = 5_000_000


def spread(df: DataFrame, key: str, *others: DataFrame) -> list[DataFrame]:
    """The frames dealt out alike by ``key``, over so many tasks that the memory of each does not grow with ``df``.

    Joins, groups and windows on ``key`` keep these tasks. Few rows stay as they are, as Spark deals them well.
    """
    rows = df.count()
    if rows <= ROWS_PER_TASK * df.sparkSession.sparkContext.defaultParallelism:
        return [df, *others]
    conf = df.sparkSession.conf
    least = int(conf.get("spark.sql.shuffle.partitions"))  # with fewer, Spark would deal again
    # To more tasks than this, Spark deals by sorting, and a task that reads millions of rows holds all of them.
    direct = int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    tasks = max(min(-(-rows // ROWS_PER_TASK), direct), -(-rows // MOST_ROWS_PER_TASK), least)
    return [x.repartition(tasks, key) for x in (df, *others)]


def join_sales(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Lines with the columns of their sale, by ``sale_id``; lines without a sale are left out."""
    lines, sales = spread(lines, "sale_id", sales)
    return lines.join(sales, "sale_id")


def embed_parents(lines: DataFrame, bills: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with ``sale{created_at}`` and ``product{name, cost_price}``, null when missing."""
    sale = bills.select(F.col("id").alias("_sale_key"), F.struct("created_at").alias("sale"))
    product = products.select(F.col("id").alias("_product_key"),
                              F.struct("name", "cost_price").alias("product"))
    return (lines.select(*LINE_COLUMNS)
            .join(sale, F.col("sale_id") == F.col("_sale_key"), "left")
            .join(product, F.col("product_id") == F.col("_product_key"), "left")
            .select(*LINE_COLUMNS, "sale", "product"))


def enrich_lines(lines: DataFrame, bills: DataFrame, products: DataFrame) -> DataFrame:
    """Flatten: product name and cost ('Unknown' and 0 for a missing product), sale time and date."""
    product = products.select(F.col("id").alias("_product_key"), "name", "cost_price")
    sale = bills.select(F.col("id").alias("_sale_key"), "created_at")
    joined = (lines.select(*LINE_COLUMNS)
              .join(product, F.col("product_id") == F.col("_product_key"), "left")
              .join(sale, F.col("sale_id") == F.col("_sale_key"), "left"))
    missing = F.col("_product_key").isNull()
    return joined.select(
        *LINE_COLUMNS,
        F.when(missing, F.lit("Unknown")).otherwise(F.col("name")).alias("product_name"),
        F.when(missing, F.lit(0).cast("decimal(18,2)")).otherwise(F.col("cost_price")).alias("cost_price"),
        "created_at",
        utc_date("created_at").alias("sale_date"),
    )


def sales_fact(lines: DataFrame, bills: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose sale and product both exist, with sale time, cost and product name."""
    return (lines.select("sale_id", "product_id", "quantity", "price_at_sale")
            .join(bills.select(F.col("id").alias("sale_id"), "created_at"), "sale_id")
            .join(products.select(F.col("id").alias("product_id"), "cost_price",
                                  F.col("name").alias("product_name")), "product_id")
            .select("created_at", "quantity", "price_at_sale", "cost_price", "product_name"))


def line_profit(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost and profit of every line at the product's current cost (0 if it is gone)."""
    product = products.select(F.col("id").alias("_product_key"), F.col("cost_price").alias("_cost"))
    joined = lines.select(*LINE_COLUMNS).join(
        product, F.col("product_id") == F.col("_product_key"), "left")
    cost = F.when(F.col("_product_key").isNull(), F.lit(0).cast("decimal(18,2)")).otherwise(F.col("_cost"))
    revenue = (F.col("price_at_sale") * F.col("quantity")).cast(REVENUE_TYPE)
    total_cost = (cost * F.col("quantity")).cast(REVENUE_TYPE)
    return joined.select(
        "sale_id", "line_no", "product_id", "quantity",
        revenue.alias("total_revenue"), total_cost.alias("total_cost"),
        (revenue - total_cost).cast(REVENUE_TYPE).alias("profit"))


def orphan_lines(lines: DataFrame, bills: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose sale or product does not exist, flagging which parent is absent."""
    sale_keys = bills.select(F.col("id").alias("_sale_key"))
    product_keys = products.select(F.col("id").alias("_product_key"))
    joined = (lines.select(*LINE_COLUMNS)
              .join(sale_keys, F.col("sale_id") == F.col("_sale_key"), "left")
              .join(product_keys, F.col("product_id") == F.col("_product_key"), "left"))
    flagged = joined.select(*LINE_COLUMNS,
                            F.col("_sale_key").isNull().alias("missing_sale"),
                            F.col("_product_key").isNull().alias("missing_product"))
    return flagged.filter(F.col("missing_sale") | F.col("missing_product"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Row values stored two or more times, with the number of copies."""
    return (lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def price_overrides(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines sold at a unit price other than the current catalog price, with the discount given."""
    product = products.select(F.col("id").alias("product_id"), "selling_price")
    return (lines.select(*LINE_COLUMNS).join(product, "product_id")
            .filter(F.col("price_at_sale") != F.col("selling_price"))
            .select(*LINE_COLUMNS, "selling_price",
                    ((F.col("selling_price") - F.col("price_at_sale")) * F.col("quantity"))
                    .cast(REVENUE_TYPE).alias("discount")))


PAYMENT_MODES = ["Cash", "UPI", "Card"]


def sales_history(lines: DataFrame, bills: DataFrame, products: DataFrame, voids: DataFrame) -> DataFrame:
    """Every distinct line of the recorded sales that were not cancelled, with sale and product.

    Phones get their dialing code and payment modes their usual spelling. Profit is null when
    the product's cost is unknown; a product that is gone costs 0 and is named 'Unknown'.
    """
    mode = F.lower(strip_outer_space("payment_mode"))
    usual = F.coalesce(*[F.when(mode == m.lower(), F.lit(m)) for m in PAYMENT_MODES], "payment_mode")
    sales = bills.join(voids.select(F.col("sale_id").alias("id")), "id", "left_anti").select(
        F.col("id").alias("sale_id"), utc_date("created_at").alias("sale_date"),
        F.nullif(normalize_phone("customer_phone"), F.lit("")).alias("phone"), usual.alias("payment_mode"))
    product = products.select(F.col("id").alias("_pk"), "name", "category", "cost_price")
    joined = (join_sales(lines.select(*LINE_COLUMNS), sales).distinct()
              .join(product, F.col("product_id") == F.col("_pk"), "left"))
    missing = F.col("_pk").isNull()
    revenue = (F.col("price_at_sale") * F.col("quantity")).cast(REVENUE_TYPE)
    cost = F.when(missing, F.lit(0).cast("decimal(18,2)")).otherwise(F.col("cost_price"))
    return joined.select(
        "sale_id", "line_no", "sale_date", "phone", "payment_mode", "product_id",
        F.when(missing, F.lit("Unknown")).otherwise(F.col("name")).alias("product_name"), "category",
        "quantity", "price_at_sale", revenue.alias("revenue"),
        (revenue - (cost * F.col("quantity")).cast(REVENUE_TYPE)).cast(REVENUE_TYPE).alias("profit"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products on the same sale, and how much more often than by chance (``lift``).

    Pairs are made within a sale, so a product that sells everywhere is spread over its sales.
    """
    [sold] = spread(lines.select("sale_id", "product_id"), "sale_id")
    on_sale = sold.distinct()
    pairs = (on_sale.withColumnRenamed("product_id", "product_a")
             .join(on_sale.withColumnRenamed("product_id", "product_b"), "sale_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sales_both")))
    sales = on_sale.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = lines.select(F.countDistinct("sale_id")).scalar()
    lift = (F.col("sales_both").cast("double") * total) / (F.col("sales_a").cast("double") * F.col("sales_b"))
    return (pairs.join(sales.toDF("product_a", "sales_a"), "product_a").join(sales.toDF("product_b", "sales_b"), "product_b")
            .select("product_a", "product_b", "sales_both", "sales_a", "sales_b", lift.alias("lift")))
