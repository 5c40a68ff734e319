"""Micro-batch outputs kept as versions: one folder per batch id under a base folder.

A stream's ``foreachBatch`` writes batch ``N`` to ``<base>/batch_id=N`` with overwrite,
so a batch replayed after a failure rewrites the same folder instead of adding to it.
Readers take the newest version, the newest row of every key, or all versions up to a batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_version(df: DataFrame, base: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")


def read_versions(spark: SparkSession, base: str, schema: str | None = None) -> DataFrame | None:
    """All versions with their ``batch_id`` column, or None before the first one exists."""
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema + ", batch_id bigint")
        return reader.parquet(base)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_all(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """All versions with their ``batch_id`` column; an empty frame before the first one exists."""
    versions = read_versions(spark, base, schema)
    return spark.createDataFrame([], f"{schema}, batch_id bigint") if versions is None else versions


def latest(versions: DataFrame, *key: str) -> DataFrame:
    """The newest version of the row of every ``key``."""
    fields = [c for c in versions.columns if c not in (*key, "batch_id")]
    return (versions.groupBy(*key).agg(F.max_by(F.struct(*fields), "batch_id").alias("_row"))
            .select(*key, "_row.*"))


def before(versions: DataFrame | None, batch_id: int) -> DataFrame | None:
    return None if versions is None else versions.filter(F.col("batch_id") < batch_id)


def newest(versions: DataFrame) -> DataFrame:
    """Rows of the highest batch id present."""
    top = versions.select(F.max("batch_id")).scalar()
    return versions.filter(F.col("batch_id") == top).drop("batch_id")
