"""Dashboard and analysis figures over recorded sales.

Lines are aggregated before they meet a dimension: per product id (or per sale id)
first, with map-side partial aggregation absorbing a hot product, and only the
aggregates are joined to products or bills. Since a product's cost is one value,
sum(quantity * cost) = cost * sum(quantity) exactly in decimals, so per-product
pre-aggregation gives the same cost and profit as line-by-line arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.text import normalize_phone, strip_outer_space, utc_date, utc_month, wall_clock
from tillwise.operators.lines import join_sales

AMOUNT = "decimal(38,2)"
def _zero() -> Column:
    return F.lit(0).cast(AMOUNT)


def _revenue() -> Column:
    """A line's revenue."""
    return (F.col("quantity") * F.col("price_at_sale")).cast(AMOUNT)


def per_product(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per product id."""
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(_revenue()).cast(AMOUNT).alias("revenue"))


def _with_product(per_id: DataFrame, products: DataFrame) -> DataFrame:
    """Attach name and cost; 'Unknown' and cost 0 where the product is gone."""
    product = products.select(F.col("id").alias("_pk"), "name", "cost_price")
    joined = per_id.join(product, F.col("product_id") == F.col("_pk"), "left")
    missing = F.col("_pk").isNull()
    return joined.select(
        *per_id.columns,
        F.when(missing, F.lit("Unknown")).otherwise(F.col("name")).alias("product_name"),
        F.when(missing, F.lit(0).cast("decimal(18,2)")).otherwise(F.col("cost_price")).alias("unit_cost"))


def product_profitability(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, cost, profit and margin per product id at current catalog cost."""
    base = _with_product(per_product(lines), products)
    cost = (F.col("unit_cost") * F.col("units")).cast(AMOUNT)
    profit = (F.col("revenue") - cost).cast(AMOUNT)
    margin = F.when((F.col("revenue") != 0) & profit.isNotNull(),
                    profit.cast("double") / F.col("revenue").cast("double"))
    return base.select("product_id", "product_name", "lines", "units", "revenue",
                       cost.alias("cost"), profit.alias("profit"), margin.alias("margin"))


def lifetime_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lifetime revenue and profit over every line; 0 when there are none. One row."""
    base = _with_product(per_product(lines), products)
    profit = F.col("revenue") - (F.col("unit_cost") * F.col("units")).cast(AMOUNT)
    return base.agg(
        F.coalesce(F.sum("revenue"), _zero()).cast(AMOUNT).alias("lifetime_revenue"),
        F.coalesce(F.sum(profit), _zero()).cast(AMOUNT).alias("lifetime_profit"))


def names_from_ids(per_id_units: DataFrame, products: DataFrame) -> DataFrame:
    """Units per product name from units per product id ('Unknown' for missing products)."""
    base = _with_product(per_id_units, products)
    return (base.filter(F.col("product_name").isNotNull())
            .groupBy("product_name").agg(F.sum("units").alias("units")))


def units_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units per product name; equal names merge across ids, missing products are 'Unknown'."""
    return names_from_ids(lines.groupBy("product_id").agg(F.sum("quantity").alias("units")), products)


def rank_top(per_name: DataFrame, k: int = 8) -> DataFrame:
    """The k names with the most units, ties by name; ranked from 1.

    ``limit`` after ``orderBy`` plans as a per-partition top-k, so only k rows per
    partition travel; the rank is numbered over those k rows only.
    """
    top = per_name.orderBy(F.desc("units"), F.asc("product_name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("units"), F.asc("product_name")))
    return top.select(rank.cast("int").alias("rank"), "product_name", "units")


def top_products(lines: DataFrame, products: DataFrame, k: int = 8) -> DataFrame:
    """The best-sellers chart: the k product names with the most units."""
    return rank_top(units_by_product(lines, products), k)


def latest_sale_date(bills: DataFrame) -> Column:
    """The latest UTC sale date, as a scalar subquery (no round trip to the driver)."""
    return bills.select(F.max(utc_date("created_at"))).scalar()


def _as_of_column(bills: DataFrame, as_of) -> Column:
    if as_of is None:
        return latest_sale_date(bills)
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def revenue_today(lines: DataFrame, bills: DataFrame, as_of=None) -> DataFrame:
    """Revenue on ``as_of`` and the day before, and the change. One row.

    Only the bills of those two days take part. With an explicit date the bound is a
    plain timestamp range on ``created_at``, which the Parquet scan can skip by.
    """
    day = _as_of_column(bills, as_of)
    sale_day = utc_date("created_at").alias("sale_date")
    two_days = bills
    if as_of is not None:
        d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
        # A coarse instant range around the day (wide enough for any zone) the scan can use.
        lo = dt.datetime.combine(d - dt.timedelta(days=2), dt.time(), dt.timezone.utc)
        hi = dt.datetime.combine(d + dt.timedelta(days=2), dt.time(), dt.timezone.utc)
        two_days = bills.filter((F.col("created_at") >= F.lit(lo)) & (F.col("created_at") < F.lit(hi)))
    two_days = (two_days.select(F.col("id").alias("sale_id"), sale_day)
                .filter(F.col("sale_date").between(F.date_sub(day, 1), day)))
    revenue = _revenue()
    joined = lines.select("sale_id", "quantity", "price_at_sale").join(two_days, "sale_id")
    sums = joined.agg(
        F.coalesce(F.sum(F.when(F.col("sale_date") == day, revenue)).cast(AMOUNT), _zero()).alias("today"),
        F.coalesce(F.sum(F.when(F.col("sale_date") == F.date_sub(day, 1), revenue)).cast(AMOUNT), _zero())
        .alias("yesterday"))
    return sums.select(day.alias("as_of"), "today", "yesterday",
                       (F.col("today") - F.col("yesterday")).cast(AMOUNT).alias("delta"))


def revenue_per_day(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Revenue per UTC sale day; lines are summed per sale before meeting the bills."""
    per_sale = lines.groupBy("sale_id").agg(F.sum(_revenue()).cast(AMOUNT).alias("revenue"))
    sale_day = bills.select(F.col("id").alias("sale_id"), utc_date("created_at").alias("sale_date"))
    return (per_sale.join(sale_day, "sale_id").groupBy("sale_date")
            .agg(F.sum("revenue").cast(AMOUNT).alias("revenue")))


def daily_revenue(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last sale day, with the previous day's revenue.

    The calendar is one row per day (bounded by the date range, not the data), and the
    previous day comes from a join on ``date + 1`` rather than an unpartitioned window.
    """
    days = revenue_per_day(lines, bills)
    bounds = days.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("sale_date"))
    full = calendar.join(days, "sale_date", "left").select(
        "sale_date", F.coalesce("revenue", _zero()).cast(AMOUNT).alias("revenue"))
    prev = full.select(F.date_add("sale_date", 1).alias("sale_date"),
                       F.col("revenue").alias("previous_revenue"))
    return (full.join(prev, "sale_date", "left")
            .select("sale_date", "revenue",
                    F.coalesce("previous_revenue", _zero()).cast(AMOUNT).alias("previous_revenue"))
            .withColumn("delta", (F.col("revenue") - F.col("previous_revenue")).cast(AMOUNT)))


def reorder_count(products: DataFrame) -> DataFrame:
    """Number of products at or below their own reorder threshold. One row."""
    return products.agg(
        F.count(F.when(F.col("current_stock") <= F.col("min_stock_level"), F.lit(1)))
        .cast("bigint").alias("reorder_count"))


def dashboard_kpis(lines: DataFrame, bills: DataFrame, products: DataFrame, as_of=None) -> DataFrame:
    """Today's and yesterday's revenue with the change, lifetime totals and reorder count."""
    today = revenue_today(lines, bills, as_of)
    life = lifetime_totals(lines, products)
    reorder = reorder_count(products)
    # Three one-row frames side by side.
    return (today.crossJoin(life).crossJoin(reorder)
            .select("as_of", F.col("today").alias("revenue_today"),
                    F.col("yesterday").alias("revenue_yesterday"),
                    F.col("delta").alias("revenue_delta"),
                    "lifetime_revenue", "lifetime_profit", "reorder_count"))


def _lines_with_month(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Lines that have a bill, with the bill's UTC month."""
    month = bills.select(F.col("id").alias("sale_id"), utc_month("created_at").alias("month"))
    return join_sales(lines.select("sale_id", "product_id", "quantity", "price_at_sale"), month)


def category_monthly_sales(lines: DataFrame, bills: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, profit and distinct bills per product category and month.

    Lines are summed per (category, month, bill) first, which also makes the bill count
    a plain count in the second step; both steps aggregate map-side before shuffling.
    """
    product = products.select(F.col("id").alias("_pk"), "category", "cost_price")
    joined = _lines_with_month(lines, bills).join(product, F.col("product_id") == F.col("_pk"), "left")
    missing = F.col("_pk").isNull()
    category = F.when(missing, F.lit("Unknown")).otherwise(F.col("category"))
    cost = (F.col("quantity") * F.when(missing, F.lit(0)).otherwise(F.col("cost_price"))).cast(AMOUNT)
    revenue = _revenue()
    per_bill = (joined.select(category.alias("category"), "month", "sale_id", "quantity",
                              revenue.alias("_rev"), (revenue - cost).alias("_profit"))
                .groupBy("category", "month", "sale_id")
                .agg(F.sum("quantity").alias("units"), F.sum("_rev").alias("_rev"), F.sum("_profit").alias("_profit")))
    return per_bill.groupBy("category", "month").agg(
        F.sum("units").alias("units"), F.sum("_rev").cast(AMOUNT).alias("revenue"),
        F.sum("_profit").cast(AMOUNT).alias("profit"), F.count(F.lit(1)).alias("bills"))


def top_products_monthly(lines: DataFrame, bills: DataFrame, products: DataFrame, k: int = 8) -> DataFrame:
    """The k best-selling names per month, ranked from 1 (ties by name)."""
    per_month_product = (_lines_with_month(lines, bills)
                         .groupBy("month", "product_id").agg(F.sum("quantity").alias("units")))
    named = _with_product(per_month_product, products).filter(F.col("product_name").isNotNull())
    per_name = named.groupBy("month", "product_name").agg(F.sum("units").alias("units"))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("units"), F.asc("product_name")))
    return (per_name.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
            .select("month", "rank", "product_name", "units"))


def _mode() -> Column:
    m = F.lower(strip_outer_space("payment_mode"))
    return (F.when(m == "cash", F.lit("Cash")).when(m == "upi", F.lit("UPI"))
            .when(m == "card", F.lit("Card")).otherwise(F.lit("Other")))


def payment_mode_daily(bills: DataFrame) -> DataFrame:
    """Bills and their value per UTC day and cleaned payment method."""
    return (bills.select(utc_date("created_at").alias("sale_date"), _mode().alias("mode"), "total_amount")
            .groupBy("sale_date", "mode")
            .agg(F.count(F.lit(1)).alias("bills"), F.sum("total_amount").cast(AMOUNT).alias("amount")))


def _phone_bills(bills: DataFrame) -> DataFrame:
    phone = normalize_phone("customer_phone")
    return (bills.filter(F.col("customer_phone").isNotNull() & (F.col("customer_phone") != ""))
            .withColumn("phone", phone).filter(F.col("phone") != ""))


def customer_summary(bills: DataFrame) -> DataFrame:
    """Visits, spend, first and last purchase and distinct days per normalized phone."""
    return (_phone_bills(bills)
            .groupBy("phone")
            .agg(F.count(F.lit(1)).alias("bills"), F.sum("total_amount").cast(AMOUNT).alias("spent"),
                 F.min("created_at").alias("first_purchase"), F.max("created_at").alias("last_purchase"),
                 F.countDistinct(utc_date("created_at")).alias("days")))


def approx_daily_customers(bills: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Bills and approximate distinct phones per UTC day (HyperLogLog++, ~1% error)."""
    return (_phone_bills(bills)
            .groupBy(utc_date("created_at").alias("sale_date"))
            .agg(F.count(F.lit(1)).alias("bills"),
                 F.approx_count_distinct("phone", rsd).cast("bigint").alias("customers")))


def approx_bill_value_quantiles(bills: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Bills and approximate median and 90th percentile of totals per month."""
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return (bills.groupBy(utc_month("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("bills"), q.alias("_q"))
            .select("month", "bills", F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p90")))


def bill_reconciliation(bills: DataFrame, lines: DataFrame) -> DataFrame:
    """Bills whose stored total differs from the sum of their lines."""
    per_sale = lines.groupBy("sale_id").agg(F.sum(_revenue()).cast(AMOUNT).alias("_sum"),
                                            F.count(F.lit(1)).alias("_n"))
    joined = bills.select("id", "total_amount").join(
        per_sale, F.col("id") == F.col("sale_id"), "left")
    line_total = F.coalesce("_sum", _zero()).cast(AMOUNT)
    return (joined.select("id", "total_amount", line_total.alias("line_total"),
                          F.coalesce("_n", F.lit(0)).cast("bigint").alias("line_count"))
            .filter(F.col("total_amount") != F.col("line_total"))
            .select("id", "total_amount", "line_total",
                    (F.col("total_amount") - F.col("line_total")).cast(AMOUNT).alias("difference"),
                    "line_count"))


def dead_stock(lines: DataFrame, bills: DataFrame, products: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Products with stock on hand and no units sold in the ``days`` days up to ``as_of``.

    ``as_of`` defaults to the latest sale date. Shows the stock tied up at cost and the
    last sale date ever (null when never sold), most money tied up first.
    """
    day = _as_of_column(bills, as_of)
    sale_day = bills.select(F.col("id").alias("sale_id"), utc_date("created_at").alias("sale_date"))
    per_product = (lines.select("sale_id", "product_id", "quantity").join(sale_day, "sale_id")
                   .groupBy("product_id")
                   .agg(F.max("sale_date").alias("last_sale_date"),
                        F.sum(F.when(F.col("sale_date") > F.date_sub(day, days), F.col("quantity")))
                        .alias("_recent")))
    stocked = products.filter(F.col("current_stock") > 0).select(
        F.col("id").alias("product_id"), "name", "category", "current_stock", "cost_price")
    joined = stocked.join(per_product, "product_id", "left")
    return (joined.filter(F.coalesce(F.col("_recent"), F.lit(0)) <= 0)
            .select("product_id", "name", "category", "current_stock",
                    (F.col("current_stock") * F.col("cost_price")).cast(AMOUNT).alias("stock_at_cost"),
                    "last_sale_date"))


def hourly_sales_profile(bills: DataFrame, tz: str = "UTC") -> DataFrame:
    """Bills and value per weekday and hour of day (in ``tz``), for staffing the till.

    weekday is 1 (Monday) to 7 (Sunday).
    """
    local = wall_clock("created_at", tz)
    weekday = ((F.dayofweek(local) + 5) % 7 + 1).alias("weekday")
    return (bills.select(weekday, F.hour(local).alias("hour"), "total_amount")
            .groupBy("weekday", "hour")
            .agg(F.count(F.lit(1)).alias("bills"), F.sum("total_amount").cast(AMOUNT).alias("amount")))


def till_cash_summary(bills: DataFrame, voids: DataFrame) -> DataFrame:
    """The till closing report: per UTC sale day and payment method, bills recorded, bills
    voided since, and what remains.

    A sale voided several times counts once; void requests for unknown sales count
    nowhere, as in the void run. The distinct void ids are hash-partitioned by sale id,
    which is also the join key, so the voids shuffle once.
    """
    voided = voids.select(F.col("sale_id").alias("id")).distinct().withColumn("_void", F.lit(True))
    flagged = (bills.select("id", utc_date("created_at").alias("sale_date"), _mode().alias("mode"), "total_amount")
               .join(voided, "id", "left"))
    is_void = F.col("_void").isNotNull()
    totals = flagged.groupBy("sale_date", "mode").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("total_amount").cast(AMOUNT).alias("amount"),
        F.count(F.when(is_void, F.lit(1))).alias("voided_bills"),
        F.coalesce(F.sum(F.when(is_void, F.col("total_amount"))), _zero()).cast(AMOUNT).alias("voided_amount"))
    return totals.select(
        "sale_date", "mode", "bills", "amount", "voided_bills", "voided_amount",
        (F.col("bills") - F.col("voided_bills")).alias("net_bills"),
        (F.col("amount") - F.col("voided_amount")).cast(AMOUNT).alias("net_amount"))


def customer_recency(bills: DataFrame, as_of=None) -> DataFrame:
    """Follow-up list per normalized phone: bills and spend, first and last purchase day,
    days since the last purchase (up to ``as_of``, by default the latest sale day) and the
    mean gap in days between distinct purchase days (null for a single day).

    Bills are first summed per (phone, day), which spreads even a very busy phone over
    its days, and only those rows are grouped per phone.
    """
    day = _as_of_column(bills, as_of)
    per_day = (_phone_bills(bills)
               .groupBy("phone", utc_date("created_at").alias("_day"))
               .agg(F.count(F.lit(1)).alias("_bills"), F.sum("total_amount").alias("_spent")))
    per_phone = per_day.groupBy("phone").agg(
        F.sum("_bills").alias("bills"), F.sum("_spent").cast(AMOUNT).alias("spent"),
        F.min("_day").alias("first_purchase_date"), F.max("_day").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("active_days"))
    span = F.datediff("last_purchase_date", "first_purchase_date").cast("double")
    return per_phone.select(
        "phone", "bills", "spent", "first_purchase_date", "last_purchase_date", "active_days",
        F.datediff(day, F.col("last_purchase_date")).alias("days_since_last"),
        F.when(F.col("active_days") > 1, span / (F.col("active_days") - 1)).alias("mean_gap_days"))


def basket_stats(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Per UTC month: bills, their value, and the mean value, lines and units per bill.

    Lines are summed per sale id before meeting the bills (a bill without lines counts
    with zero lines), so only one row per bill reaches the monthly grouping.
    """
    per_sale = lines.groupBy("sale_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"))
    joined = (bills.select(F.col("id").alias("sale_id"), utc_month("created_at").alias("month"), "total_amount")
              .join(per_sale, "sale_id", "left"))
    monthly = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("bills"), F.sum("total_amount").cast(AMOUNT).alias("amount"),
        F.sum(F.coalesce("_lines", F.lit(0))).alias("_lines"), F.sum(F.coalesce("_units", F.lit(0))).alias("_units"))
    return monthly.select(
        "month", "bills", "amount",
        (F.col("amount").cast("double") / F.col("bills")).alias("mean_bill_value"),
        (F.col("_lines").cast("double") / F.col("bills")).alias("mean_lines"),
        (F.col("_units").cast("double") / F.col("bills")).alias("mean_units"))


def void_rate_by_product(lines: DataFrame, voids: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id: units on recorded sale lines, units on lines of voided sales, and
    the share voided, to spot products that are often taken back.

    A sale voided several times counts once. Lines are summed per product before the
    catalog join; missing products show as Unknown.
    """
    voided = voids.select("sale_id").distinct().withColumn("_void", F.lit(True))
    flagged = lines.select("sale_id", "product_id", "quantity").join(voided, "sale_id", "left")
    per_id = flagged.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.coalesce(F.sum(F.when(F.col("_void").isNotNull(), F.col("quantity"))), F.lit(0)).alias("voided_units"))
    named = _with_product(per_id, products)
    return named.select(
        "product_id", "product_name", "units", "voided_units",
        F.when(F.col("units") > 0, F.col("voided_units").cast("double") / F.col("units")).alias("void_rate"))
