"""Merging catalog entries of the same product, which repeated imports leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import collapse_space_lower


def merged_ids(products: DataFrame) -> DataFrame:
    """``id`` and ``survivor`` of every product whose name also belongs to a lower id.

    Names are equal apart from case and white space; products without a name stay alone.
    """
    named = products.select("id", F.nullif(collapse_space_lower("name"), F.lit("")).alias("_name")).where("_name is not null")
    survivors = named.groupBy("_name").agg(F.min("id").alias("survivor"))
    return named.join(survivors, "_name").where("id <> survivor").select("id", "survivor")


def merge_products(products: DataFrame, lines: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per surviving product: its own fields, the group's stock, who joined it and their sale lines."""
    moved = lines.groupBy(F.col("product_id").alias("id")).agg(F.count(F.lit(1)).alias("_lines"))
    joined = (merged.join(products.select("id", F.col("current_stock").alias("_stock")), "id").join(moved, "id", "left")
              .groupBy(F.col("survivor").alias("id"))
              .agg(F.sum("_stock").alias("_stock"), F.array_sort(F.collect_list("id")).alias("merged_ids"),
                   F.sum("_lines").alias("lines_moved")))
    stock = F.coalesce(F.col("current_stock") + F.col("_stock"), "current_stock", "_stock")
    return (products.join(merged, "id", "left_anti").join(joined, "id", "left")
            .withColumn("current_stock", stock)
            .select(*products.columns, F.coalesce("merged_ids", F.array().cast("array<bigint>")).alias("merged_ids"),
                    F.coalesce("lines_moved", F.lit(0)).cast("bigint").alias("lines_moved")))


def move_lines(lines: DataFrame, merged: DataFrame) -> DataFrame:
    """Sale lines with merged product ids replaced by the surviving id."""
    return (lines.join(merged.select(F.col("id").alias("product_id"), "survivor"), "product_id", "left")
            .withColumn("product_id", F.coalesce("survivor", "product_id")).select(*lines.columns))
