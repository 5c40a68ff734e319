"""Demand forecast per product from sales history, to set reorder thresholds from data.

For each product the daily units over the last ``history_days`` days up to ``as_of``
(days without sales count as 0, days before the shop's first bill don't count) give:

* an exponentially weighted daily rate (recent days weigh more, smoothing ``alpha``),
* the mean and population standard deviation of daily units,
* ``forecast_units`` = rate x ``horizon_days``,
* ``suggested_min_stock`` = ceil(rate x ``lead_days`` + z x std x sqrt(``lead_days``)),
  the usual lead-time demand plus safety stock,
* ``days_of_cover`` = current stock / rate.

Most products sell rarely, so the smoothing is slow: over lead times of 3 to 30 days its error
stays near that of the plain mean when demand is steady, and well below it when demand moves.

Everything is a weighted sum, so the work is one partial aggregation per product and
day and one per product; the zero days enter through closed-form weight totals.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import utc_date
from tillwise.operators.insights import latest_sale_date


def demand_forecast(lines: DataFrame, bills: DataFrame, products: DataFrame, as_of=None,
                    history_days: int = 365, horizon_days: int = 7, lead_days: int = 7,
                    alpha: float = 0.01, z: float = 1.65) -> DataFrame:
    day = latest_sale_date(bills) if as_of is None else F.lit(
        as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    window_bills = (bills.select(F.col("id").alias("sale_id"), utc_date("created_at").alias("sale_date"))
                    .filter((F.col("sale_date") > F.date_sub(day, history_days)) & (F.col("sale_date") <= day)))
    daily = (lines.select("sale_id", "product_id", "quantity").join(window_bills, "sale_id")
             .groupBy("product_id", "sale_date").agg(F.sum("quantity").alias("units")))
    age = F.datediff(day, F.col("sale_date"))
    weight = F.pow(F.lit(1.0 - alpha), age)
    per_product = daily.groupBy("product_id").agg(
        F.sum("units").alias("_total"),
        F.sum(F.col("units").cast("double") ** 2).alias("_sumsq"),
        F.sum(F.col("units") * weight).alias("_weighted"))
    first_day = bills.select(F.min(utc_date("created_at"))).scalar()
    days = F.greatest(F.least(F.datediff(day, first_day) + 1, F.lit(history_days)), F.lit(1))
    weight_total = (1.0 - F.pow(F.lit(1.0 - alpha), days)) / alpha
    mean = F.coalesce(F.col("_total"), F.lit(0)).cast("double") / days
    var = F.coalesce(F.col("_sumsq"), F.lit(0.0)) / days - mean * mean
    std = F.sqrt(F.greatest(var, F.lit(0.0)))
    rate = F.coalesce(F.col("_weighted"), F.lit(0.0)) / weight_total
    joined = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                             "current_stock", "min_stock_level").join(per_product, "product_id", "left")
    return joined.select(
        "product_id", "product_name", "current_stock", "min_stock_level",
        F.coalesce(F.col("_total"), F.lit(0)).cast("bigint").alias("units_in_history"),
        mean.alias("mean_daily_units"), std.alias("std_daily_units"), rate.alias("forecast_daily_units"),
        (rate * horizon_days).alias("forecast_units"),
        F.ceil(rate * lead_days + F.lit(z) * std * math.sqrt(lead_days)).cast("bigint").alias("suggested_min_stock"),
        F.when(rate > 0, F.col("current_stock") / rate).alias("days_of_cover"))


def reorder_quantities(forecast: DataFrame, terms: DataFrame, default_lead_days: int = 7) -> DataFrame:
    """Units to order per product: expected sales over its lead time less stock, in whole packs.

    ``forecast`` is the result of ``demand_forecast``. A missing or unusable pack size counts
    as 1 and a missing or unusable lead time as ``default_lead_days``.
    """
    usable = lambda name, default: F.when(F.col(name) >= 1, F.col(name)).otherwise(F.lit(default))
    joined = (forecast.join(terms, "product_id", "left")
              .withColumn("lead_days", usable("lead_days", default_lead_days).cast("int"))
              .withColumn("pack_size", usable("pack_size", 1).cast("bigint"))
              .withColumn("forecast_units", F.greatest("forecast_daily_units", F.lit(0.0)) * F.col("lead_days")))
    short = F.col("forecast_units") - F.coalesce("current_stock", F.lit(0))
    order = F.when(short > 0, F.ceil(short / F.col("pack_size")) * F.col("pack_size")).otherwise(0)
    return joined.select("product_id", "product_name", "supplier", "lead_days", "pack_size", "current_stock",
                         "forecast_units", order.cast("bigint").alias("order_units"))
