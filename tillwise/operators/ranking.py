"""Global positions (1, 2, 3, ...) over a total order without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. Here the rows are
range-partitioned and sorted in parallel, each row gets its in-partition index from
``monotonically_increasing_id`` (partition number in the upper bits), the per-partition
row counts (one row per partition) are prefix-summed, and the offsets are broadcast
back. The sorted rows are checkpointed first so that both passes see the very same
partitions; the checkpoint goes to the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based rank of each row under ``order``, which must be a total order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    ordered = (ordered.withColumn("_part", F.shiftrightunsigned("_mid", 33))
               .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a size bounded by the partition count, not by the data.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_off") + F.col("_idx") + F.lit(1))
            .drop("_mid", "_part", "_idx", "_off"))
