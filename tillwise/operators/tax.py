"""Sales tax contained in the shop's takings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import utc_month
from tillwise.operators.settings import live_profile, tax_ok


def monthly_tax_return(bills: DataFrame, voids: DataFrame, profile: DataFrame, changes: DataFrame) -> DataFrame:
    """Takings per UTC month and tax rate, split into the taxable amount and the tax in it.

    A bill's rate is that of the last accepted settings form before it, at first that of the
    shop profile. Forms are saved by hand, so all of them fit in one row beside the bills.
    Tax is rounded once per row, halves away from zero, in whole numbers of paise.
    """
    forms = changes.where(tax_ok(F.col("tax_percent"))).agg(
        F.array_sort(F.collect_list(F.struct("changed_at", "change_id", "tax_percent"))).alias("_forms"))
    first = live_profile(profile).where(tax_ok(F.col("tax_percent"))).agg(F.max("tax_percent").alias("_first"))
    rates = forms.crossJoin(first)  # one row each
    earlier = F.filter("_forms", lambda form: form["changed_at"] <= F.col("created_at"))
    rate = F.coalesce(F.try_element_at(earlier, F.lit(-1))["tax_percent"], "_first", F.lit(0).cast("decimal(5,2)"))
    months = (bills.join(voids.select(F.col("sale_id").alias("id")), "id", "left_anti").crossJoin(F.broadcast(rates))
              .groupBy(utc_month("created_at").alias("month"), rate.cast("decimal(5,2)").alias("tax_percent"))
              .agg(F.count(F.lit(1)).alias("bills"), F.sum("total_amount").cast("decimal(38,2)").alias("total")))
    whole = lambda c: c.cast("decimal(38,0)")
    share = (F.col("tax_percent") * 100).cast("decimal(5,0)")
    divisor = whole((share + 10000) * 2)
    doubled = whole(whole(F.abs("total") * 100) * share * 2 + share + 10000)
    paise = whole((doubled - doubled % divisor) / divisor)
    tax = (F.when(F.col("total") < 0, -paise).otherwise(paise) / 100).cast("decimal(38,2)")
    return months.select("month", "tax_percent", "bills", "total",
                         (F.col("total") - tax).cast("decimal(38,2)").alias("taxable"), tax.alias("tax"))
