"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Spherical k-means is fitted on a bounded sample; every vector then lives in the cell of its nearest
centre. Two close vectors may live on either side of a border, so a vector also visits the cells whose
border is near, and is compared there with those that live in them.

How near: let ``g`` be the distance of two centres. Vectors of cosine 0.95 are at most 0.32 apart, so
of two such vectors one is within 0.16 ``g`` of the border between their cells, measured in similarity
to the centres. Between centres that are close to each other, which may lie in one dense region, all
borders within that distance are visited, so that no pair is missed. Centres far apart stand for
unrelated regions, and in many dimensions a step between two close vectors hardly ever points straight
from one to the other. There a border is visited within four standard deviations of a step in a random
direction, which saves most of the visits and misses fewer than one in 10,000 of the pairs across
such borders. With ``reach`` 1 all borders are treated like the first kind, and no pair can be missed.

A cell is compared in blocks of rows, each pair of blocks in a task of its own, so a cell of any size is
spread out. Links are counted in the blocks. Of each block pair only the connected groups are
returned, one row per vector, never the pairs. Equal vectors are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.components import components

COSINE = 0.95
#: k-means is fitted on so many numbers at most (65,536 vectors of 64), with eight vectors or more a cell.
FIT_NUMBERS, FIT_VECTORS, FIT_TURNS = 4_194_304, 8, 8
MOST_CELLS = 8_192
#: Centres less than this apart (a cosine above 0.28) may lie in one dense region.
SAME_REGION = 1.2
#: Rows of a block, about; the product of two blocks takes 32 MB.
BLOCK_ROWS = 2_048
TINY = 1e-9


def unit_vectors(column: pa.ListArray, dimensions: int) -> np.ndarray:
    """Rows of length 1 in double precision; short vectors are filled up with zeros."""
    sizes = np.array(column.value_lengths(), dtype=np.int64)
    out = np.zeros((len(sizes), dimensions))
    out[np.arange(dimensions) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def spherical_centres(vectors: np.ndarray, cells: int) -> np.ndarray:
    """Centres of length 1 after some turns of k-means by cosine, from evenly spread first rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)]
    for _ in range(FIT_TURNS):
        sums = np.zeros_like(centres)
        np.add.at(sums, (vectors @ centres.T).argmax(1), vectors)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > TINY, sums / np.maximum(sizes, TINY), centres)  # empty cells stay
    return centres


def group_roots(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Connected groups of a link matrix: for its rows and columns the number of their group."""
    rows, columns = np.full(links.shape[0], -1), np.full(links.shape[1], -1)
    for first in np.flatnonzero(links.any(1)):
        if rows[first] < 0:
            rows[first], fresh = first, np.array([first])
            while len(fresh):
                reached = np.flatnonzero(links[fresh].any(0) & (columns < 0))
                columns[reached] = first
                fresh = np.flatnonzero(links[:, reached].any(1) & (rows < 0))
                rows[fresh] = first
    return rows, columns


def _distinct(rows: DataFrame) -> DataFrame:
    """The different vectors that can be compared, with their smallest ``vec_id`` as ``id`` and their ``copies``."""
    return (rows.where("same is not null").groupBy("same")
            .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))


def _centres(distinct: DataFrame, rows: int, dimensions: int) -> np.ndarray:
    """Centres of about sqrt(``rows``) cells, fitted on the vectors with the smallest hashes."""
    sample = distinct.orderBy("same").select("vector").limit(max(1, FIT_NUMBERS // dimensions)).toArrow()
    vectors = unit_vectors(sample.column(0).combine_chunks(), dimensions)
    return spherical_centres(vectors, min(MOST_CELLS, math.ceil(math.sqrt(rows)), math.ceil(len(vectors) / FIT_VECTORS)))


def _in_cells(distinct: DataFrame, centres: np.ndarray, cosine: float, reach: float) -> DataFrame:
    """Add the cell in which each vector lives, and its ``visits`` to cells whose border is near."""
    gaps = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    gaps *= math.sqrt(2 - 2 * cosine) / 2 * np.where(gaps < SAME_REGION, 1, reach)
    gaps += TINY

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                alike = unit_vectors(batch.column(2), centres.shape[1]) @ centres.T
                home = alike.argmax(1)
                near = alike.max(1)[:, None] - alike <= gaps[home]
                near[np.arange(len(home)), home] = False
                ends = np.concatenate([[0], np.cumsum(near.sum(1))]).astype(np.int32)
                visits = pa.ListArray.from_arrays(ends, pa.array(np.nonzero(near)[1], pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32()), visits],
                                                 [*batch.schema.names, "home", "visits"])

    kind = distinct.schema["vector"].dataType.simpleString()
    return (distinct.select("id", "copies", "vector")
            .mapInArrow(place, f"id long, copies long, vector {kind}, home int, visits array<int>"))


def _block_pairs(placed: DataFrame) -> DataFrame:
    """Rows for every pair of blocks (``one``, ``two``) of a ``cell`` that is to be compared.

    Blocks of vectors that live in a cell are numbered first, those of its visitors follow. A block
    of the former meets itself, the later ones and all visitors. ``side`` tells where a row belongs.
    """
    members = placed.select("*", F.explode(F.concat(F.array("home"), "visits")).alias("cell"))
    lives = F.col("cell") == F.col("home")
    blocks = members.groupBy("cell").agg(  # one row per cell
        F.ceil(F.count(F.when(lives, 1)) / BLOCK_ROWS).alias("own"), F.ceil(F.count(F.when(~lives, 1)) / BLOCK_ROWS).alias("others"))
    pair = lambda one, two, side: F.struct(one.cast("long").alias("one"), two.cast("long").alias("two"), F.lit(side).alias("side"))
    upto = lambda first, last: F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    block, own, others = F.col("block"), F.col("own"), F.col("others")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    as_first = F.transform(upto(block, own + others - one), lambda x: pair(block, x, 1))
    as_second = F.transform(upto(zero, F.least(block, own) - one), lambda x: pair(x, block, 2))
    return (members.join(F.broadcast(blocks), "cell").where("own > 0")
            .withColumn("block", F.when(lives, F.pmod(F.xxhash64("id"), own)).otherwise(own + F.pmod(F.xxhash64("id"), others)))
            .withColumn("to", F.explode(F.when(lives, F.concat(as_first, as_second)).otherwise(as_second)))
            .select("id", "copies", "vector", "home", "visits", "cell", "to.*"))


def _links(pairs: DataFrame, cosine: float, dimensions: int) -> DataFrame:
    """For each vector of a block pair the number of its ``links`` there and one vector of its group as ``root``.

    A vector counts as linked with itself and its copies, once, where its block meets itself.
    """
    def compare(rows: pa.Table) -> pa.Table:
        first, second = (rows.filter(pc.equal(rows["side"], k)).combine_chunks() for k in (1, 2))
        cell, one, two = (rows[name][0].as_py() for name in ("cell", "one", "two"))
        if one == two:
            second = first
        read = lambda table: (np.array(table["id"]), np.array(table["copies"]), unit_vectors(
            pa.concat_arrays(table["vector"].chunks), dimensions)) if table.num_rows else (np.empty(0, np.int64),) * 2 + (np.empty((0, dimensions)),)
        (a, a_copies, x), (b, b_copies, y) = read(first), read(second)
        links = x @ y.T >= cosine
        homes = np.array(second["home"], dtype=np.int64)
        if links.any() and (homes != cell).any():
            # Vectors that visit each other's cells are counted in the cell with the smaller number.
            visits = pa.concat_arrays(first["visits"].chunks)
            mutual = np.zeros((len(a), MOST_CELLS), dtype=bool)
            mutual[np.repeat(np.arange(len(a)), np.array(visits.value_lengths())), np.array(visits.flatten())] = True
            links &= ~mutual[:, homes] | (cell < homes)
        groups, counts = group_roots(links), [links @ b_copies]
        ids, groups = (a, groups[0]) if one == two else (np.concatenate([a, b]), np.concatenate(groups))
        counts = counts[0] if one == two else np.concatenate([counts[0], a_copies @ links])
        some = groups >= 0
        return pa.table({"id": ids[some], "links": counts[some].astype(np.int64), "root": a[groups[some]]})

    return pairs.groupBy("cell", "one", "two").applyInArrow(compare, "id long, links long, root long")


def near_vectors(vectors: DataFrame, cosine: float = COSINE, reach: float | None = None, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Two vectors are linked when their cosine, in double precision, is at least ``cosine``. ``n_links``
    counts the other rows linked with a row, ``component_id`` is the smallest key reachable over links
    and ``kept`` is true for that row. Null and zero vectors, and those with a null or non-finite
    component, are linked with nothing. Shorter vectors count as filled up with zeros. Rows with a
    null key are linked with nothing and kept. Different vectors under one key count as one in the
    links. ``reach`` (above 0 to 1) sets how near a border between far cells must be for a visit to the other side.
    """
    comparable = F.forall("vector", lambda x: F.abs(x) < float("inf")) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector")).withColumn(
        "same", F.when(comparable & F.col("vec_id").isNotNull(), F.struct(
            F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))))
    distinct = _distinct(rows).checkpoint(eager=True)
    count, dimensions = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    reach = min(1.0, 4 / math.sqrt(dimensions)) if reach is None else reach
    placed = _in_cells(distinct, _centres(distinct, count, dimensions), cosine, reach)
    links = _links(_block_pairs(placed.checkpoint(eager=True)), cosine, dimensions).checkpoint(eager=True)
    groups = components(links.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (distinct.select("same", "id").join(links.groupBy("id").agg(F.sum("links").alias("links")), "id")
             .join(groups, F.col("id") == F.col("node"), "left")
             .select("same", "links", F.coalesce("component", "id").alias("component")))
    # Copies of one vector may be a large share of all rows; adaptive execution splits such a key.
    return (rows.select("vec_id", "same").join(found, "same", "left")
            .select("vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all embeddings, whatever their labels."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
