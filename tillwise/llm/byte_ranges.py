"""Reading large binary files in parts, on executors.

Spark lists the files. Their parts are then read where they are needed, through the file system
that the path names, so a file of any size is spread over tasks and none is held whole.
"""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_parts(spark: SparkSession, folder: str, size: int) -> DataFrame:
    """``path``, ``length``, ``begin`` and ``end`` of consecutive parts of ``size`` bytes; empty files have none."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", "length").where("length > 0"))
    return (files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1,
                                                                F.lit(size).cast("long"))).alias("begin"))
            .withColumn("end", F.least(F.col("begin") + size, F.col("length"))).repartition(parts, "path", "begin"))


def open_file(path: str):
    """Open a file for random access on the file system named in ``path``."""
    system, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return system.open_input_file(name)
