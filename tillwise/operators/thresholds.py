"""Reorder thresholds from past sales: enough stock for the time until the supplier delivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.lines import spread


def reorder_levels(daily: DataFrame, products: DataFrame, terms: DataFrame, service_percent: int = 95,
                   default_lead_days: int = 7) -> DataFrame:
    """The smallest stock that covers ``service_percent`` percent of all past stretches of ``lead_days`` days.

    ``daily`` has the units of each ``product_id`` and ``sale_date``, one row per pair; other days count 0.
    All stretches from the first to the last day of ``daily`` count, overlapping ones too, or the whole
    period where it is shorter. Units of a stretch change only where a sale day enters or leaves it, so the
    work grows with a product's sale days and not with the days of the calendar times the lead time.
    """
    lead = F.when(F.col("lead_days") >= 1, F.col("lead_days")).otherwise(F.lit(default_lead_days)).cast("int")
    wanted = (products.select(F.col("id").alias("product_id"), F.col("min_stock_level").alias("old_level"))
              .join(terms.select("product_id", "lead_days"), "product_id", "left").withColumn("lead_days", lead))
    period = daily.agg(F.min("sale_date").alias("_from"), F.max("sale_date").alias("_to"))  # one row
    cases = F.greatest(F.datediff("_to", "_from") + 2 - F.col("lead_days"), F.lit(1))
    # Stretches are numbered from 0. A sale day enters with one of them and has left in a later one.
    day = F.datediff("sale_date", "_from")
    first = F.greatest(day - F.col("lead_days") + 1, F.lit(0))
    sold, leads = spread(daily, "product_id", wanted.select("product_id", "lead_days"))
    steps = (sold.join(leads, "product_id").join(F.broadcast(period))
             .withColumn("cases", cases)
             .select("product_id", "cases", F.inline(F.array(
                 F.struct(F.lit(0).alias("at"), F.lit(0).cast("bigint").alias("change")),
                 F.struct(first.alias("at"), F.col("units").alias("change")),
                 F.struct((day + 1).alias("at"), (-F.col("units")).alias("change")))))
             .where("at < cases").groupBy("product_id", "cases", "at").agg(F.sum("change").alias("change")))
    in_order = Window.partitionBy("product_id").orderBy("at")
    levels = steps.select("product_id", "cases",
                          F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("level"),
                          (F.lead("at").over(in_order)).alias("_next"), "at")
    by_level = Window.partitionBy("product_id").orderBy("level").rangeBetween(Window.unboundedPreceding, 0)
    covered = F.sum(F.coalesce("_next", "cases") - F.col("at")).over(by_level)
    enough = (levels.withColumn("covered", covered).where(F.col("covered") * 100 >= F.col("cases") * service_percent)
              .groupBy("product_id").agg(F.min("level").alias("level")))
    return (wanted.join(enough, "product_id", "left")
            .select("product_id", "lead_days", "old_level",
                    F.greatest(F.coalesce("level", F.lit(0)), F.lit(0)).cast("bigint").alias("new_level")))
