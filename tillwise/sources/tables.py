"""The shop's stored tables: names, declared schemas and readers.

Tables are Parquet datasets named ``<name>.parquet`` under one root folder, either a
single file or a folder of part files (which is what the write jobs produce), so a
job's output folder can be read back as the next job's input.

Jobs that change tables write change folders: added rows, ids of removed sales, or whole
tables. A list in ``<root>/changes.parquet`` names the folders that belong to the shop, in order,
and ``read_table`` applies them. A folder enters the list in one step, after all its tables are
written, so a run that broke off leaves no trace in the tables. One run at a time may add to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Declared column types of every table the jobs read.
SCHEMAS: dict[str, str] = {
    "products": "id bigint, name string, category string, cost_price decimal(18,2), "
                "selling_price decimal(18,2), current_stock bigint, min_stock_level bigint",
    "supply_terms": "product_id bigint, supplier string, pack_size bigint, lead_days int",
    "bills": "id bigint, created_at timestamp, customer_phone string, "
             "total_amount decimal(18,2), payment_mode string",
    "bill_lines": "sale_id bigint, line_no int, product_id bigint, quantity bigint, "
                  "price_at_sale decimal(18,2)",
    "cart_adds": "cart_id bigint, ts timestamp, seq int, product_id bigint, "
                 "picked_label string, quantity bigint",
    "cart_changes": "cart_id bigint, line_no int, quantity double, price decimal(18,2), "
                    "deleted boolean",
    "checkouts": "cart_id bigint, ts timestamp, customer_phone string, payment_mode string",
    "void_requests": "sale_id bigint, requested_at timestamp",
    "product_edits": "product_id bigint, seq int, edited_at timestamp, changes string",
    "stock_moves": "product_id bigint, ts timestamp, seq bigint, kind string, quantity bigint, "
                   "recorded_at timestamp",
    "stock_postings": "sale_id bigint, line_no int, product_id bigint, kind string, quantity bigint, "
                      "posted_at timestamp",
    "upload_files": "path string, modified_at timestamp, length bigint, content binary",
    "shop_profile": "id int, shop_name string, shop_address string, shop_contact string, "
                    "upi_id string, tax_percent decimal(5,2)",
    "profile_changes": "change_id bigint, changed_at timestamp, shop_name string, "
                       "shop_address string, shop_contact string, upi_id string, "
                       "tax_percent decimal(5,2)",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, changes: Sequence[str] = ()) -> DataFrame:
    """One table with its declared schema, as of the shop's kept changes and then ``changes``."""
    return read_with_changes(spark, root, name, [*kept_changes(spark, root), *changes])


# Sales tables and the column that holds the sale id, for removals written by void runs.
SALE_KEYS = {"bills": "id", "bill_lines": "sale_id"}


def _read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


_KEPT = "number bigint, folders array<string>"


def kept_changes(spark: SparkSession, root: str) -> list[str]:
    """Change folders that belong to the shop's tables, in order; a few names per run."""
    runs = _read_if_present(spark, table_path(root, "changes"), _KEPT)
    return [] if runs is None else [folder for run in sorted(runs.collect()) for folder in run.folders]


def keep_changes(spark: SparkSession, root: str, folders: Sequence[str]) -> None:
    """Make change folders part of the shop's tables: every later job over ``root`` reads them."""
    runs = _read_if_present(spark, table_path(root, "changes"), _KEPT)
    number = 1 if runs is None else runs.count() + 1
    spark.createDataFrame([(number, list(folders))], _KEPT).write.mode("append").parquet(table_path(root, "changes"))


def read_with_changes(spark: SparkSession, root: str, name: str, changes: Sequence[str]) -> DataFrame:
    """A table as of ``root`` plus change folders, in this order.

    The last folder that holds the whole table replaces what was before. Of the folders behind it, the
    added rows (``<name>_added``) are appended and, for the sales tables, the sales listed in
    ``voided_sales`` are removed.
    """
    whole, start = None, len(changes)
    while whole is None and start:
        whole = _read_if_present(spark, table_path(changes[start - 1], name), SCHEMAS[name])
        start -= whole is None
    df = whole if whole is not None else spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    for change in changes[start:]:
        added = _read_if_present(spark, table_path(change, f"{name}_added"), SCHEMAS[name])
        if added is not None:
            df = df.unionByName(added)
        if name not in SALE_KEYS:
            continue
        removed = _read_if_present(spark, table_path(change, "voided_sales"), "sale_id bigint")
        if removed is not None:
            df = df.join(removed.select(F.col("sale_id").alias(SALE_KEYS[name])), SALE_KEYS[name], "left_anti")
    return df


def read_handled(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows of a request table that kept runs have handled (``<name>_handled`` in their folders)."""
    found = spark.createDataFrame([], SCHEMAS[name])
    for change in kept_changes(spark, root):
        rows = _read_if_present(spark, table_path(change, f"{name}_handled"), SCHEMAS[name])
        found = found if rows is None else found.union(rows)
    return found


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream: ``<name>.parquet`` and ``<name>-*.parquet`` under ``root``.

    Each may be a file or a folder of part files. Files that appear there later are picked up
    as new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}[.-]*parquet")


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite", by: str | None = None) -> str:
    """Write a table under ``root``, in one folder per value of ``by`` if given, and return its path."""
    path = table_path(root, name)
    if by is None:
        df.write.mode(mode).parquet(path)
    else:  # rows of one value come together, large values in several files
        df.hint("rebalance", by).write.mode(mode).partitionBy(by).parquet(path)
    return path
