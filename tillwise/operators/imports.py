"""Catalog import: header checks, previews, value parsing, rejects and new product rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ranking import with_position

REQUIRED = ["name", "cost_price", "selling_price", "current_stock"]
OPTIONAL = ["category", "min_stock_level"]
MONEY_COLUMNS = ["cost_price", "selling_price"]
COUNT_COLUMNS = ["current_stock", "min_stock_level"]
VALUE_COLUMNS = MONEY_COLUMNS + COUNT_COLUMNS
# A plain decimal number, outer spaces allowed: no currency text, no digit grouping.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def file_check(headers: DataFrame) -> DataFrame:
    """Per upload: required columns missing (in fixed order), columns not allowed, verdict."""
    required = F.array(*[F.lit(c) for c in REQUIRED])
    allowed = F.array(*[F.lit(c) for c in REQUIRED + OPTIONAL])
    missing = F.filter(required, lambda c: ~F.array_contains(F.col("columns"), c))
    unknown = F.filter("columns", lambda c: ~F.array_contains(allowed, c))
    return headers.select(
        "path", "format", "encoding", "columns", missing.alias("missing"), unknown.alias("unknown"),
        "data_rows", ((F.size(missing) == 0) & (F.size(unknown) == 0)).alias("accepted"))


def preview(rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` data rows of every upload."""
    return rows.filter(F.col("source_row") <= n).select("path", "source_row", "cells")


def _money(text):
    parsed = F.trim(text).try_cast("decimal(38,10)")
    return F.when(text.rlike(PLAIN_NUMBER), parsed.try_cast("decimal(18,2)"))


def _count(text):
    parsed = F.trim(text).try_cast("decimal(38,10)")
    return F.when(text.rlike(PLAIN_NUMBER), parsed.try_cast("bigint"))


def typed_rows(rows: DataFrame) -> DataFrame:
    """Rows with typed catalog values and ``bad_columns``: non-empty cells that do not parse."""
    cell = {c: F.col("cells")[c] for c in ["name", "category"] + VALUE_COLUMNS}
    values = {c: _money(cell[c]) for c in MONEY_COLUMNS} | {c: _count(cell[c]) for c in COUNT_COLUMNS}
    bad = F.filter(F.array(*[F.when(cell[c].isNotNull() & values[c].isNull(), F.lit(c)) for c in VALUE_COLUMNS]),
                   lambda x: x.isNotNull())
    return rows.select(
        F.col("path").alias("source_path"), "source_row",
        cell["name"].alias("name"), cell["category"].alias("category"),
        *[values[c].alias(c) for c in VALUE_COLUMNS], bad.alias("bad_columns"))


def accepted_rows(rows: DataFrame, checks: DataFrame) -> DataFrame:
    """Data rows of uploads whose header passed the check."""
    ok = checks.filter("accepted").select("path")
    return rows.join(ok, "path", "left_semi")


def rejects(rows: DataFrame, checks: DataFrame) -> DataFrame:
    """Rows of acceptable uploads holding at least one value that cannot be read."""
    typed = typed_rows(accepted_rows(rows, checks))
    reason = F.concat(F.lit("not a plain number: "), F.array_join("bad_columns", ", "))
    return (typed.filter(F.size("bad_columns") > 0)
            .select(F.col("source_path").alias("path"), "source_row", "bad_columns", reason.alias("reason")))


def import_rows(rows: DataFrame, checks: DataFrame) -> DataFrame:
    """Catalog rows ready to append: acceptable uploads, every value readable."""
    typed = typed_rows(accepted_rows(rows, checks))
    return (typed.filter(F.size("bad_columns") == 0)
            .select("source_path", "source_row", "name", "category", *VALUE_COLUMNS))


def rejected_files(checks: DataFrame) -> DataFrame:
    """Uploads refused whole, with their missing required and unknown columns."""
    return checks.filter(~F.col("accepted")).select("path", "missing", "unknown")


def with_new_ids(imported: DataFrame, products: DataFrame, offset=None) -> DataFrame:
    """Give imported rows new product ids after the highest existing id, in (path, row) order."""
    top = products.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    start = top if offset is None else top + offset
    ranked = with_position(imported, [F.col("source_path").asc(), F.col("source_row").asc()], "_pos")
    return ranked.withColumn("id", (start + F.col("_pos")).cast("bigint")).drop("_pos")


def as_products(with_ids: DataFrame) -> DataFrame:
    return with_ids.select("id", "name", "category", "cost_price", "selling_price", "current_stock",
                           "min_stock_level")
