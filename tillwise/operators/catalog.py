"""Catalog views, searches and checks over the products table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import collapse_space_lower, parse_label, product_label
from tillwise.operators.ranking import with_position

PRODUCT_COLUMNS = ["id", "name", "category", "current_stock", "selling_price", "min_stock_level", "cost_price"]
GRID_COLUMNS = ["id", "name", "category", "current_stock", "selling_price", "min_stock_level"]


def in_stock(products: DataFrame) -> DataFrame:
    """Products that can be sold now (stock above zero)."""
    return products.filter(F.col("current_stock") > 0).select(*PRODUCT_COLUMNS)


def last_units(products: DataFrame, threshold: int = 3) -> DataFrame:
    """The till's low-stock warning: 0 < stock <= threshold, whatever the reorder level."""
    return (products.filter((F.col("current_stock") > 0) & (F.col("current_stock") <= threshold))
            .select("id", "name", "current_stock"))


def needs_reorder(products: DataFrame) -> DataFrame:
    """Products at or below their own threshold; a null threshold never alerts."""
    return products.filter(F.col("current_stock") <= F.col("min_stock_level"))


def reorder_alerts(products: DataFrame) -> DataFrame:
    """Reorder alerts ranked by stock ascending, ties by id."""
    alerts = needs_reorder(products).select("id", "name", "current_stock", "min_stock_level")
    ranked = with_position(alerts, [F.col("current_stock").asc(), F.col("id").asc()])
    return ranked.select("position", "id", "name", "current_stock", "min_stock_level")


def search_products(products: DataFrame, term: str | None = "led bulb", literal: bool = False) -> DataFrame:
    """Grid rows whose name contains a match of ``term``, ignoring case for all Unicode letters.

    The term is a regular expression, or plain text with ``literal=True``; an empty
    term keeps every product.
    """
    rows = products
    if term:
        pattern = "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E" if literal else term
        rows = rows.filter(F.col("name").rlike("(?iu)" + pattern))
    return rows.select(*GRID_COLUMNS)


def inventory_view(products: DataFrame) -> DataFrame:
    """The inventory grid: every product without its cost."""
    return products.select(*GRID_COLUMNS)


def list_products(products: DataFrame) -> DataFrame:
    """The whole catalog with its position by name (binary order, nulls last), ties by id."""
    ranked = with_position(products.select(*PRODUCT_COLUMNS),
                           [F.col("name").asc_nulls_last(), F.col("id").asc()])
    return ranked.select(*PRODUCT_COLUMNS, "position")


def product_labels(products: DataFrame) -> DataFrame:
    """Pick-list labels of sellable products and the name parsed back from each."""
    label = product_label("name", "current_stock")
    parsed = parse_label(label)
    return (products.filter(F.col("current_stock") > 0)
            .select("id", label.alias("label"), parsed.alias("parsed_name"),
                    (parsed == F.col("name")).alias("round_trip")))


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Names held by two or more ids after trimming, space squeezing and lower-casing."""
    keyed = (products.filter(F.col("name").isNotNull())
             .select("id", "name", collapse_space_lower("name").alias("name_key")))
    per_name = keyed.groupBy("name_key", "name").agg(
        F.collect_list("id").alias("_ids"), F.count(F.lit(1)).alias("_n"))
    return (per_name.groupBy("name_key")
            .agg(F.array_sort(F.flatten(F.collect_list("_ids"))).alias("ids"),
                 F.array_sort(F.collect_list("name")).alias("names"),
                 F.sum("_n").cast("bigint").alias("id_count"),
                 F.max(F.col("_n") >= 2).alias("exact_duplicate"))
            .filter(F.col("id_count") >= 2))


def stock_lookup(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Current stock of every product id the requests refer to."""
    ids = requests.select("product_id").distinct()
    product = products.select(F.col("id").alias("_pk"), "current_stock")
    return (ids.join(product, F.col("product_id") == F.col("_pk"), "left")
            .select("product_id", F.col("_pk").isNotNull().alias("found"), "current_stock"))


def stock_valuation(products: DataFrame) -> DataFrame:
    """Stock on hand per category valued at cost and at selling price."""
    stocked = products.filter(F.col("current_stock") > 0)
    return stocked.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("current_stock").alias("units"),
        F.sum(F.col("current_stock") * F.col("cost_price")).cast("decimal(38,2)").alias("at_cost"),
        F.sum(F.col("current_stock") * F.col("selling_price")).cast("decimal(38,2)").alias("at_price"),
        F.count(F.when(F.col("cost_price").isNull(), F.lit(1))).cast("bigint").alias("missing_cost"))
