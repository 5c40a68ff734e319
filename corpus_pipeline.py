"""From raw documents to balanced training shards.

The stages drop toxic documents, keep one of each group of near duplicates, drop documents with
benchmark passages, take documents so that sources reach their target shares, and cut the result
into shards of equal size. Each stage works on all rows that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from tillwise.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents below a toxicity of one half, learnt from the ``labels`` table."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the ``benchmark`` table."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mixture takes them; a repeated document has several equal rows."""
    return mixing.mix_documents(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the number of their ``shard``."""
    return sharding.shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the ``documents`` table; each result is written and read back by the next."""
    out = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
