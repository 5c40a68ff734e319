"""Mixing sources to target weights by balanced sampling.

Each source gets a target size. A document is taken whole as often as its source's ratio of
target to size says; the fraction that remains is an inclusion probability. The cube method
then turns the probabilities into zeros and ones: it moves them along directions that change
neither the expected number of documents nor their expected size, until each but a few has
arrived at 0 or 1, so that the totals of the sample stay at their targets.

The moves are made in blocks of a few thousand documents in parallel. What each block leaves
open (two documents at most) is gathered into new blocks, until one small block per source
remains. There the last two documents are settled, and taken documents exchanged for untaken
ones, so that the size comes closest to the target.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK_ROWS = 1000
#: Share of its target by which a source may miss it without further trials, and large units tried otherwise.
CLOSE, LARGE_UNITS = 0.001, 8
_UNITS = "source string, unit long, size long, share double, blocks int"
_UNIT_COLUMNS = ["source", "unit", "size", "share", "blocks"]


def word_count(text: str = "text") -> Column:
    """Number of words (runs without ASCII white space); 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Targets of sources by weight, none above ``most`` times its size.

    ``sizes`` has one row per source (``source``, ``source_size``). The weights repeat over the
    sources in code-point order, null last. All targets sum to the total size. What a source
    can't take is reshared by weight: with sources ordered by ``most * size / weight``, those at
    the front stop at their limit and one common level serves the rest.
    """
    ranked = (sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.col("_rank") - 1) % len(weights) + 1))
              .withColumn("_limit", F.col("source_size") * F.lit(float(most))))
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), "_rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(rest)
    # The level of the first source that it doesn't lift above its limit holds from there on.
    fits = F.when(level * F.col("_weight") <= F.col("_limit"), level)
    return (ranked.withColumn("_fits", fits)
            .withColumn("_level", F.first("_fits", ignorenulls=True).over(
                order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("target", F.coalesce(F.least(F.col("_level") * F.col("_weight"), F.col("_limit")),
                                             F.col("_limit")))
            .select("source", "source_size", "target"))


def _exchange(shares: np.ndarray, sizes: np.ndarray, missing: float) -> None:
    """Exchange taken units for untaken ones, pair by pair, while that brings the size closer to its target.

    ``missing`` is the target less the size taken. The number of units taken stays as long as that
    is enough; what is missing then is made up by single units that are added or left out.
    """
    for spare in (0, len(sizes)):  # exchanged for a spare unit without size, a unit is added or left out
        held = np.concatenate([shares, np.ones(spare), np.zeros(spare)])
        size = np.concatenate([sizes, np.zeros(2 * spare)])
        while len(taken := np.flatnonzero(held == 1)) and len(left := np.flatnonzero(held == 0)):
            left = left[np.argsort(size[left], kind="stable")]
            wanted = size[taken] + missing
            after = np.searchsorted(size[left], wanted)
            near = np.stack([np.maximum(after - 1, 0), np.minimum(after, len(left) - 1)])
            off = abs(wanted - size[left[near]])
            side, i = np.unravel_index(off.argmin(), off.shape)
            if off[side, i] >= abs(missing) - 1e-6:
                break
            out, into = taken[i], left[near[side, i]]
            held[out], held[into] = 0.0, 1.0
            missing += size[out] - size[into]
        shares[:] = held[:len(sizes)]


def _flight(pdf: pd.DataFrame) -> pd.DataFrame:
    """Cube method over one block of a source, keeping the sums of shares and of shares times size.

    Each move follows the open unit of the largest size, projected on the directions that keep
    both sums, so that large units are settled while many small ones can make up for them. Two
    units at most stay open; the last block of a source settles them too and evens out what they miss.
    """
    pdf = pdf.sort_values(["size", "unit"], ascending=False, ignore_index=True)
    shares, sizes = pdf["share"].to_numpy().copy(), pdf["size"].to_numpy().astype(float)
    draws = iter(np.random.default_rng(abs(int(pdf["unit"].iloc[0]))).random(len(pdf)))
    rows = np.flatnonzero((shares > 0) & (shares < 1))
    target = shares @ sizes
    while len(rows) > 2:
        x, off = shares[rows], sizes[rows] - sizes[rows].mean()
        spread = off @ off or 1.0
        free = 1 - 1 / len(rows) - off * off / spread  # how far each unit can move by itself
        lead = int(np.argmax(free > 1e-6))
        direction = -1 / len(rows) - off[lead] * off / spread
        direction[lead] += 1
        with np.errstate(divide="ignore", invalid="ignore"):
            to_one, to_zero = (1 - x) / direction, -x / direction
        to_one[direction == 0], to_zero[direction == 0] = np.inf, -np.inf
        up, down = np.maximum(to_one, to_zero).min(), -np.minimum(to_one, to_zero).max()
        x = x + direction * (up if next(draws) * (up + down) < down else -down)
        shares[rows] = np.where(x < 1e-9, 0.0, np.where(x > 1 - 1e-9, 1.0, x))
        rows = rows[(shares[rows] > 0) & (shares[rows] < 1)]
    if pdf["blocks"].iloc[0] == 1:
        if len(rows):
            ends = np.array(list(itertools.product((0.0, 1.0), repeat=len(rows))))
            shares[rows] = ends[np.argmin(abs((ends - shares[rows]) @ sizes[rows]))]
        # Where exchanges end far from the target, they start again with a large unit decided the other way.
        landed = [shares]
        for large in (None, *np.argsort(-sizes, kind="stable")[:LARGE_UNITS]):
            trial = shares.copy()
            if large is not None:
                trial[large] = 1 - trial[large]
            _exchange(trial, sizes, target - trial @ sizes)
            landed.append(trial)
            if abs(target - trial @ sizes) <= CLOSE * target:
                break
        shares = min(landed, key=lambda x: abs(target - x @ sizes))
    return pdf.assign(share=shares)


def balanced_sample(units: DataFrame, block: int = BLOCK_ROWS) -> DataFrame:
    """Turn the ``share`` of each unit into 0 or 1, keeping the totals of each source.

    ``units`` has ``source``, ``unit`` (a hash that tells units apart), ``size`` and ``share``.
    """
    counts = units.groupBy("source").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    most = counts.agg(F.max("blocks")).first()[0] or 1
    counts = counts.withColumnRenamed("source", "_source")
    units = units.join(counts, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    done = None
    while True:
        moved = (units.withColumn("_block", F.pmod(F.xxhash64("unit", "blocks"), "blocks"))
                 .groupBy("source", "_block")
                 .applyInPandas(lambda pdf: _flight(pdf[_UNIT_COLUMNS]), _UNITS).checkpoint(eager=True))
        settled = moved.where("share = 0 or share = 1").select("source", "unit", "share")
        done = settled if done is None else done.unionByName(settled)
        if most == 1:
            return done
        units = moved.where("share > 0 and share < 1").withColumn(
            "blocks", F.ceil(F.col("blocks") * 2 / block).cast("int"))
        most = math.ceil(most * 2 / block)


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``copies`` (how often each document is taken, 0 to ``most``) and its source's figures.

    ``docs`` is narrow: ``unit`` (a hash that tells documents apart), ``source`` and ``size``,
    and keys to return. Rows with equal ``unit`` and source are taken alike. Documents of size 0
    are taken once. A null source is a source of its own. The number of sources is that of the
    recipe, not of the rows: only their sums meet in one task.
    """
    docs = docs.checkpoint(eager=True)
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    targets = targets.withColumnRenamed("source", "_source").checkpoint(eager=True)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    units = (docs.where("size > 0").groupBy("source", "unit").agg(F.sum("size").alias("size"))
             .join(targets, F.col("source").eqNullSafe(F.col("_source")))
             .select("source", "unit", "size", (ratio - F.floor(ratio)).alias("share")))
    chosen = balanced_sample(units).select(F.col("source").alias("_s"), F.col("unit").alias("_u"), "share")
    return (docs.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .join(chosen, F.col("source").eqNullSafe(F.col("_s")) & (F.col("unit") == F.col("_u")), "left")
            .withColumn("copies", F.when(F.col("size") == 0, 1)
                        .otherwise(F.floor(ratio) + F.coalesce("share", F.lit(0.0))).cast("int"))
            .drop("_source", "_s", "_u", "share"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as the plan takes it."""
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "source", "text").alias("unit"))
    narrow = docs.select(F.xxhash64("doc_id", "source", "text").alias("unit"), "source", word_count().alias("size"))
    plan = (mix_plan(narrow, weights, most).groupBy("unit").agg(F.max("copies").alias("copies"))
            .where("copies > 0"))
    return (keyed.join(plan, "unit").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the words that the mixture takes of each."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", F.xxhash64("doc_id").alias("unit"), "source", word_count().alias("size"))
    return mix_plan(docs).select("doc_id", "size", "source_size", "target",
                                 (F.col("size") * F.col("copies")).alias("taken"))
