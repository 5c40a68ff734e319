"""Draw documents that resemble a target text collection, by hashed importance weights.

Words and pairs and triples of consecutive words are counted in hash buckets, once over all documents
and once over the target. A bucket that is fuller in the target than among the documents has a gain
above zero. A document weighs the sum of its gains; with Gumbel noise added, the highest scores are
a random draw without replacement in which a document's chance grows with its weight.

The tokenizers library cuts the words and gives their places in the text's bytes. Each document's
buckets are written once, then counted, then weighed, so texts are cut into words only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.texts import text_blocks
from tillwise.operators.ranking import with_position
from tillwise.session import scratch_dir

BUCKETS = 10_000
RUN_WORDS = 3
#: ASCII characters other than digits and letters stand between words; all others belong to words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_FEATURES = "key long, n_words long, buckets array<int>"


def feature_buckets(starts: np.ndarray, ends: np.ndarray, joined: bytes) -> list[int]:
    """Buckets of all runs of 1 to ``RUN_WORDS`` words, whose places in ``joined`` are given."""
    first, last, found = starts.tolist(), ends.tolist(), []
    for k in range(RUN_WORDS):
        found += [crc32(joined[a:b]) % BUCKETS for a, b in zip(first, last[k:])]
    return found


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from tokenizers import PreTokenizedString, Regex, pre_tokenizers

    cutter = pre_tokenizers.Split(Regex(BETWEEN_WORDS), "removed")
    for batch, texts in text_blocks(batches):
        words, buckets = [], []
        for text in texts:  # bytes.lower() changes A-Z only
            cut = PreTokenizedString(text.encode().lower().decode())
            cutter.pre_tokenize(cut)
            pieces = [(word, place) for word, place, _ in cut.get_splits("original", "byte") if word]
            sizes = np.array([b - a for _, (a, b) in pieces], dtype=np.int64)
            ends = np.cumsum(sizes + 1) - 1  # one space between words
            words.append(len(pieces))
            buckets.append(feature_buckets(ends - sizes, ends, " ".join([word for word, _ in pieces]).encode()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(words, pa.int64()), pa.array(buckets, pa.list_(pa.int32()))],
            ["key", "n_words", "buckets"])


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All bucket numbers of a batch and where each row's begin."""
    sizes = np.array(column.value_lengths().fill_null(0), dtype=np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        total += np.bincount(_flat(batch.column(0))[0], minlength=BUCKETS)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])


def bucket_counts(features: DataFrame) -> np.ndarray:
    """Features of all rows in each bucket. Tasks add up their own rows; ``BUCKETS`` sums come back."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in (features.select("buckets").mapInArrow(_counts, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down."""
    of_documents, of_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * of_documents / ((s + 1.0) * of_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], dtype=np.int64)


def gumbel_noise(key: str, seed: int) -> Column:
    """Thousandths of a Gumbel draw that depends on the key and the seed only; null for a null key."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / F.lit(float(2**32))))).cast("long")


def importance_draw(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn, those with
    the highest scores; they are ranked 1, 2, 3, ... and the others have a null rank. Ties go to the
    smaller key. Null and empty texts have no features and weigh 0. Rows with a null key get a weight
    but no score and are never drawn. An empty target is one without features. Repeated rows count
    as often as they stand.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "features")
    (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(_features, _FEATURES)
     .write.parquet(folder))
    features = spark.read.parquet(folder)
    wanted = target.select(F.lit(0).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(_features, _FEATURES)
    gains = bucket_gains(bucket_counts(features), bucket_counts(wanted))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, at = _flat(batch.column(2))
            sums = np.concatenate([[0], np.cumsum(gains[buckets])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(at)), pa.array(sums[at[1:]] - sums[at[:-1]])],
                ["doc_id", "n_words", "n_features", "weight"])

    scored = (features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
              .withColumn("_out", (F.col("n_words") < min_words) | F.col("score").isNull()))
    order = [F.col("_out"), F.col("score").desc(), F.col("doc_id"), F.col("n_features"), F.col("weight")]
    placed = with_position(scored, order)
    drawn = placed.where("not _out").count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(~F.col("_out") & (F.col("position") <= drawn), F.col("position")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw the twentieth of all documents that resembles the benchmark texts most."""
    return importance_draw(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
