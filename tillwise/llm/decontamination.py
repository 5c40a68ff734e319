"""Benchmark passages in documents, found by spaced seeds.

A seed hashes the words at fixed positions of a ten-word window and ignores the others, so a
replaced word at an ignored position does not hide a passage. Seeds of all document windows
meet the seeds of the benchmark. A hit tells how an item lies along a document; all words of the
item are then compared there, also those that no seed covers.

Only the benchmark is sent to the executors, in blocks of a bounded number of seeds, and each
block is held against all documents. Texts are not sampled; they meet their hits in one join.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Masks of ten positions, six of them hashed. Together they hit every passage of 12 to 19 words
#: within the limits below, wherever its replaced words stand, and nearly all longer ones.
MASKS = ("1101010011", "1011001101", "1110000111", "1101001110")
SPAN = 10
#: An overlap has at least so many equal words, and they are at least this share of its words. An item
#: that is shorter must agree in all its words.
EQUAL_WORDS = 12
AGREEMENT = 0.8
#: Equal words of a ten-word window that counts when an item is found in several parts.
PART_WORDS = 7
#: Hits are compared in groups of those within so many words of a document.
STRETCH_WORDS = 10_000
#: Seeds broadcast at once.
BLOCK_SEEDS = 500_000


def words(text: str) -> Column:
    """Lower-case runs of letters and digits; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _windows(rows: DataFrame, sequence: str, at: str) -> DataFrame:
    """One row per ten-word window and mask: ``key``, the window's place ``at`` and its ``seed``.

    Ten shifted copies of the sequence are zipped and unfolded, so a row carries its window only.
    """
    count = F.size(sequence) - (SPAN - 1)
    names = [f"w{k}" for k in range(SPAN)]
    shifted = F.arrays_zip(F.sequence(F.lit(0), count - 1), *[F.slice(sequence, k + 1, count) for k in range(SPAN)])
    seeds = F.array(*[F.xxhash64(F.lit(n), *[w for w, used in zip(names, mask) if used == "1"])
                      for n, mask in enumerate(MASKS)])
    return (rows.where(F.size(sequence) >= SPAN).select("key", F.inline(shifted).alias(at, *names))
            .select("key", at, F.explode(seeds).alias("seed")))


def _least_equal() -> Column:
    return F.least(F.lit(EQUAL_WORDS), F.size("item"))


def _enough(equal: Column, size: Column) -> Column:
    return (equal >= _least_equal()) & (F.try_divide(equal, size) >= AGREEMENT)


def _compared(aligned: DataFrame) -> DataFrame:
    """``aligned`` (``words``, ``item``, ``shift``) with the largest overlap as ``best``, if there is one.

    Word k of the item is held against word k + ``shift`` of the document; ``words`` holds the document's
    words from ``shift`` on, or from 0 if the item begins before the document. An overlap is a stretch
    of the item, up to all of it, or all its windows that mostly agree, taken together.
    """
    size = F.size("item")
    differs = lambda k: ~F.coalesce(F.get("words", F.least(F.col("shift"), F.lit(0)) + k) == F.get("item", k), F.lit(False))
    # A stretch lies between two breaks: different words or the ends of the item. Each break has
    # the number of equal words before it; of breaks with the same number the first is the largest.
    breaks = F.transform(F.concat(F.array(F.lit(-1)), F.col("different"), F.array(size)),
                         lambda place, n: F.struct((place - n + 1).alias("equal"), (-place).alias("back")))

    def overlap(equal: Column, words: Column, start: Column) -> Column:
        return F.struct(equal.alias("equal_words"), F.try_divide(equal, words).alias("agreement"),
                        (start + F.col("shift")).alias("start"))

    def stretch(a: Column) -> Column:
        length = lambda b: a["back"] - b["back"] - 1
        ends = F.filter("breaks", lambda b: _enough(b["equal"] - a["equal"], length(b)))
        return F.transform(F.array_compact(F.array(F.array_max(ends))),
                           lambda b: overlap(b["equal"] - a["equal"], length(b), 1 - a["back"]))

    # Parts begin and end with an equal word, so that what lies between them is not counted.
    agreeing = F.filter(F.sequence(F.lit(0), size - SPAN), lambda k: ~F.arrays_overlap("different", F.array(k, k + (SPAN - 1))) & (
        F.size(F.filter("different", lambda d: (d > k) & (d < k + SPAN))) <= SPAN - PART_WORDS))
    covered = F.array_distinct(F.flatten(F.transform(agreeing, lambda k: F.sequence(k, k + (SPAN - 1)))))
    parts = overlap(F.size(F.array_except("covered", "different")), F.size("covered"), F.array_min("covered"))
    overlaps = F.concat(F.flatten(F.transform("breaks", stretch)),
                        F.filter(F.array(parts), lambda x: _enough(x["equal_words"], F.size("covered"))))
    return (aligned.withColumn("different", F.filter(F.sequence(F.lit(0), size - 1), differs))
            .where(size - F.size("different") >= _least_equal())
            .withColumns({"breaks": breaks, "covered": covered}).withColumn("best", F.array_max(overlaps)))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Benchmark items found in documents: ``key``, ``item_id``, ``start``, ``equal_words``, ``agreement``.

    ``start`` is the word (from 0) at which the overlap begins, ``equal_words`` the number of words
    in it that agree and ``agreement`` their share; the largest overlap of an item is told.
    Items and documents of fewer than ten words are too short to tell a leak from chance and match
    nothing. An empty table on either side gives no rows. Rows with equal keys count as one.
    """
    items = (benchmark.select("item_id", words("text").alias("item")).where(F.size("item") >= SPAN).distinct()
             .withColumn("key", F.xxhash64("item_id", "item")).checkpoint(eager=True))
    seeds = _windows(items, "item", "at").withColumnRenamed("key", "passage").checkpoint(eager=True)
    blocks = max(1, math.ceil(seeds.count() / BLOCK_SEEDS))
    # Hashed with the text, so that rows without a key stay apart.
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("doc"))
    windows = _windows(texts.select(F.col("doc").alias("key"), words("text").alias("words")), "words", "position")

    def hits(block: int) -> DataFrame:
        own = lambda passage: F.pmod(F.col(passage), F.lit(blocks)) == block
        return (windows.join(F.broadcast(seeds.where(own("passage"))), "seed")
                .select(F.col("key").alias("doc"), "passage", (F.col("position") - F.col("at")).alias("shift")).distinct()
                .join(F.broadcast(items.where(own("key")).withColumnRenamed("key", "passage")), "passage"))

    # Gathered by stretch of a document, so that a text is cut into words once for many hits.
    found = (reduce(DataFrame.union, [hits(block) for block in range(blocks)])
             .groupBy("doc", F.floor(F.col("shift") / STRETCH_WORDS).alias("stretch"))
             .agg(F.collect_list(F.struct("item_id", "item", "shift")).alias("hits")))
    beside = lambda hit: F.struct(hit["item_id"].alias("item_id"), hit["item"].alias("item"), hit["shift"].alias("shift"),
                                  F.slice("words", F.greatest(hit["shift"], F.lit(0)) + 1, F.size(hit["item"])).alias("words"))
    aligned = (texts.join(found, "doc").select("key", words("text").alias("words"), "hits")
               .select("key", F.inline(F.transform("hits", beside))))
    return (_compared(aligned).where("best is not null").groupBy("key", "item_id").agg(F.max("best").alias("best"))
            .select(F.col("key").alias(key), "item_id", "best.start", "best.equal_words", "best.agreement"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; equal texts share their fate."""
    packed = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    leaks = benchmark_overlaps(docs.select(F.xxhash64("text").alias("text_hash"), "text"), benchmark, "text_hash")
    return packed.join(leaks.select("text_hash").distinct(), "text_hash", "left_anti").select("row.*")


def document_benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_overlaps(spark.read.parquet(f"{root}/documents.parquet"),
                              spark.read.parquet(f"{root}/benchmark.parquet"))
