"""Stock changes that sale lines posted, checked against the sales that stand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import utc_date
from tillwise.operators.lines import LINE_COLUMNS, join_sales

LINE_KEY = ["sale_id", "line_no", "product_id"]


def standing_lines(lines: DataFrame, bills: DataFrame, voids: DataFrame) -> DataFrame:
    """Every distinct line of the recorded sales that were not cancelled, with its ``sale_date``."""
    sales = (bills.select(F.col("id").alias("sale_id"), utc_date("created_at").alias("sale_date"))
             .join(voids.select("sale_id"), "sale_id", "left_anti"))
    return join_sales(lines.select(*LINE_COLUMNS), sales).distinct()


def stock_corrections(postings: DataFrame, lines: DataFrame, bills: DataFrame, voids: DataFrame) -> DataFrame:
    """What each line's product must gain (above 0) or lose so that stock agrees with the sales that stand.

    ``sold`` is the quantity that should have left stock and ``posted`` what did leave it. A line without
    postings and postings without a line both count as 0 on the side that is missing.
    """
    change = (F.when(F.col("kind") == "sale", F.col("quantity")).when(F.col("kind") == "void", -F.col("quantity"))
              .otherwise(F.lit(0)))
    posted = postings.select(*LINE_KEY, F.lit(0).cast("bigint").alias("sold"), change.alias("posted"))
    sold = standing_lines(lines, bills, voids).select(*LINE_KEY, F.col("quantity").alias("sold"),
                                                      F.lit(0).cast("bigint").alias("posted"))
    return (posted.union(sold).groupBy(*LINE_KEY).agg(F.sum("sold").alias("sold"), F.sum("posted").alias("posted"))
            .withColumn("correction", F.col("posted") - F.col("sold")).where("correction <> 0"))


def correcting_postings(corrections: DataFrame, posted_at) -> DataFrame:
    """One posting per correction: ``void`` gives stock back, ``sale`` takes it."""
    return corrections.select(
        *LINE_KEY, F.when(F.col("correction") > 0, "void").otherwise("sale").alias("kind"),
        F.abs("correction").alias("quantity"), F.date_trunc("second", posted_at).alias("posted_at"))
