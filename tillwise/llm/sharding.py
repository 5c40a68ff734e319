"""Contiguous shards of equal byte size.

Rows are put in one global order. Each range partition adds up its sizes, the few
partition totals are prefix-summed, and every row then knows how many bytes stand before
it. Cutting that running total at equal targets gives contiguous, balanced shards without
moving all rows through one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def utf8_bytes(text: str = "text") -> Column:
    """Stored size of a text: its UTF-8 bytes and one separator; a null text has the separator only."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(1)


def running_totals(rows: DataFrame, order: list[str], size: str = "size") -> DataFrame:
    """Add ``bytes_before``, ``rows_before`` and ``all_bytes`` under a global order.

    ``rows`` should be narrow: keys and sizes, not texts. Nulls sort first. Rows that tie in
    ``order`` are ordered among themselves at random, once: the order is written to the
    session's checkpoint folder, and a key held by very many rows is spread over partitions.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in order] + [F.col("_tie")]
    placed = (rows.withColumn("_tie", F.rand(11)).repartitionByRange(parts, *keys)
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    totals = placed.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_rows"))
    # One row per partition, so this window and the broadcast below stay small at any input size.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select("_part", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes0"),
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows0"),
                            F.sum("_bytes").over(every).alias("all_bytes"))
    inside = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (placed.withColumn("_sum", F.sum(size).over(inside)).withColumn("_row", F.row_number().over(inside))
            .join(F.broadcast(offsets), "_part")
            .withColumn("bytes_before", F.col("_bytes0") + F.col("_sum") - F.col(size))
            .withColumn("rows_before", F.col("_rows0") + F.col("_row") - F.lit(1))
            .drop("_part", "_tie", "_bytes0", "_rows0", "_sum", "_row"))


def byte_shards(rows: DataFrame, order: list[str], shards: int = 8, size: str = "size") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2, ... inside the shard).

    A row belongs to the shard in which its middle byte falls, so shard sizes differ from the
    equal target by at most one row. With fewer rows than shards some shards stay empty; an
    empty table gives an empty result.
    """
    middle = F.col("bytes_before") * 2 + F.col(size)
    placed = running_totals(rows, order, size).withColumn(
        "shard", F.least(F.floor(middle * shards / (F.col("all_bytes") * 2)), F.lit(shards - 1)).cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("rows_before").alias("_first"))  # one row per shard
    return (placed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("rows_before") - F.col("_first"))
            .drop("_first", "bytes_before", "rows_before", "all_bytes"))


def shard_documents(docs: DataFrame, key: str = "doc_id", shards: int = 8, name: str = "shard") -> DataFrame:
    """``docs`` with their shard, contiguous in ``key``; texts are not moved.

    The shards are planned on keys and sizes alone. Only the first key of each shard returns to
    the session, and every row finds its shard by comparison with these ``shards`` keys. Null keys
    stand first. Rows with equal keys and equal texts are told apart by a random number, so that
    a shard's end can fall among them: drawn anew, it still sends the same share to either side.
    """
    order = {"_key": F.col(key), "_hash": F.xxhash64("text"), "_copy": F.rand(7)}
    plan = byte_shards(docs.select(*[c.alias(n) for n, c in order.items()], utf8_bytes().alias("size")), list(order), shards)
    cuts = plan.where("shard > 0").groupBy("shard").agg(F.min(F.struct(*order)).alias("first")).collect()
    first = lambda c: F.struct(*[F.lit(c.first[n]).cast(plan.schema[n].dataType).alias(n) for n in order])
    placed = docs.withColumn("_at", F.struct(*[c.alias(n) for n, c in order.items()]))
    after = [F.when(F.col("_at") >= first(c), c.shard).otherwise(0) for c in cuts]
    return placed.withColumn(name, reduce(F.greatest, after, F.lit(0)).cast("int")).drop("_at")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal bytes, with their slot in the shard."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", utf8_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return byte_shards(docs, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
