"""Near-duplicate documents by MinHash bands and odd sketches.

Documents are sets of word shingles. Those with equal sets form a class at once and only
one of each class goes on. MinHash values are cut into bands; documents that agree in a
band are candidates. More MinHash values, the least of each bin of shingles, are folded into
an odd sketch, a bitmap in which each value flips one bit: the number of bits in which two
sketches differ estimates high similarities closely, and almost exactly for short texts, so
most false candidates go before their full sets are compared.

In each band bucket one document leads and the others look at it; each is then compared in full
with the leader of most of its buckets. Confirmed links join components. This goes on with other
leaders until few new links turn up, and then the pairs of a bucket that are still in different
components are compared. A bitmap marks which shingles each of them has; shingles that only one side
marks can't be shared, which rules out nearly all unlinked pairs of a large group of near copies. So such
a group costs a few comparisons per document instead of one per pair, and no link is left out.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.components import components, contract
from tillwise.llm.texts import code_points, lower_ascii, mix, span_hashes, text_blocks, word_spans

WORDS = 5
SIMILARITY = 0.75
#: 40 bands of 5 values miss a pair at similarity 0.75 with a chance of 2 in 100,000.
BANDS, BAND_VALUES = 40, 5
#: Sketches hold one MinHash value for each of 512 bins of shingles, folded into 1,024 bits.
SKETCH_BINS, SKETCH_WORDS = 512, 16
SKETCH_BITS = 64 * SKETCH_WORDS
#: Bitmaps of shingles have 64 times so many bits.
MARK_WORDS = 32
#: Characters that are hashed at once, and parts into which the copies of one text are dealt.
BLOCK_CHARS, COPY_PARTS = 250_000, 32
#: Most document ids, and most shingles of compared sets, that are broadcast; 8 bytes each.
BROADCAST_IDS = BROADCAST_SHINGLES = 4_000_000


def shingle_sets(texts: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, end to end, and where each text's begin.

    Words are runs without ASCII white space, A-Z in lower case. A text with fewer words than
    a shingle has its whole word sequence as its only shingle; one without words has none.
    """
    flat, offsets = code_points(texts)
    starts, ends = word_spans(flat)
    hashes = span_hashes(lower_ascii(flat), starts, ends)
    first = np.searchsorted(starts, offsets)  # number of the first word of each text
    padded = np.concatenate([hashes, np.zeros(words, dtype=np.uint64)])
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    rolled = sum((padded[k:k + len(hashes)] * factors[k] for k in range(words)), np.zeros(len(hashes), np.uint64))
    rolled = mix(rolled)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            sets.append(np.unique(rolled[a:b - words + 1]))
        elif b > a:
            sets.append(mix(np.atleast_1d(np.sum(hashes[a:b] * factors[:b - a]) + np.uint64(b - a))))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def odd_sketches(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of ``SKETCH_WORDS`` words for every set of ``shingle_sets``."""
    n = len(at) - 1
    hashes = mix(values + np.uint64(2))
    none = np.uint64(2**64 - 1)
    least = np.full(n * SKETCH_BINS, none)
    bins = (hashes % np.uint64(SKETCH_BINS)).astype(np.int64)
    np.minimum.at(least, np.repeat(np.arange(n) * SKETCH_BINS, np.diff(at)) + bins, hashes)
    filled = np.flatnonzero(least != none)
    bit = mix(least[filled]) % np.uint64(SKETCH_BITS)
    sketch = np.zeros(n * SKETCH_WORDS, dtype=np.uint64)
    np.bitwise_xor.at(sketch, filled // SKETCH_BINS * SKETCH_WORDS + (bit >> np.uint64(6)).astype(np.int64),
                      np.uint64(1) << (bit & np.uint64(63)))
    return sketch.reshape(n, SKETCH_WORDS)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count = BANDS * BAND_VALUES
    keys = mix(np.arange(1, 2 * count + 1, dtype=np.uint64)).astype(np.uint32)
    flips, factors = keys[:count], keys[count:] | np.uint32(1)
    for batch, texts in text_blocks(batches, chars=BLOCK_CHARS):
        values, at = shingle_sets(texts)
        n = np.diff(at)
        some = np.flatnonzero(n)
        begin = at[some]
        set_hash = np.zeros((2, len(texts)), dtype=np.uint64)
        bands = np.zeros((len(texts), BANDS), dtype=np.uint64)
        if len(some):
            set_hash[0, some] = np.add.reduceat(mix(values), begin)
            set_hash[1, some] = np.bitwise_xor.reduceat(mix(values + np.uint64(1)), begin)
            short = (values >> np.uint64(32)).astype(np.uint32)
            for k in range(count):
                least = np.minimum.reduceat((short ^ flips[k]) * factors[k], begin).astype(np.uint64)
                bands[some, k // BAND_VALUES] = mix(bands[some, k // BAND_VALUES] + least + np.uint64(k + 1))
        lists = lambda x: pa.ListArray.from_arrays(
            np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n), pa.array(set_hash[0].view(np.int64)),
             pa.array(set_hash[1].view(np.int64)), lists(bands), lists(odd_sketches(values, at))],
            ["doc_id", "n_shingles", "set_hash", "set_hash2", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_blocks(batches, chars=BLOCK_CHARS):
        values, at = shingle_sets(texts)
        marks = np.zeros((len(texts), MARK_WORDS), dtype=np.uint64)
        bit = mix(values + np.uint64(3)) % np.uint64(64 * MARK_WORDS)
        np.bitwise_or.at(marks, (np.repeat(np.arange(len(texts)), np.diff(at)), (bit >> np.uint64(6)).astype(np.int64)),
                         np.uint64(1) << (bit & np.uint64(63)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(at.astype(np.int32), pa.array(values.view(np.int64))),
             pa.ListArray.from_arrays(np.arange(0, marks.size + 1, MARK_WORDS, dtype=np.int32), pa.array(marks.ravel().view(np.int64)))],
            ["doc_id", "shingles", "marks"])


def _differing(a: str, b: str) -> Column:
    """Number of bits in which two odd sketches differ."""
    return reduce(add, (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_WORDS)))


def most_differing(shingles: Column) -> Column:
    """Most bits in which the sketches of two sets with so many ``shingles`` in all may differ.

    That is the number expected at the least similarity of a link, plus five standard errors.
    Sets of fewer shingles than bins are sampled almost whole, which makes their error small.
    """
    union = shingles / (1 + SIMILARITY)
    filled = SKETCH_BINS * (1 - F.exp(-union / SKETCH_BINS))
    # Chance that, in a bin whose least value only one set has, the other set has a value too.
    either, own = shingles / 2, union - shingles / 2
    both = 1 - (union * F.exp(-either / SKETCH_BINS) * (1 - F.exp(-own / SKETCH_BINS))
                / (own * filled / SKETCH_BINS))
    unlike = filled * (1 - SIMILARITY)
    flips = unlike * (1 + both)
    kept = F.exp(-2 * flips / SKETCH_BITS)  # share of flips that still show
    bits = SKETCH_BITS / 2 * (1 - kept)
    sampling = unlike * SIMILARITY * (1 - filled / union) * (1 + both) ** 2 + unlike * both * (1 - both)
    folding = SKETCH_BITS / 4 * (1 - kept ** 2) - flips * kept ** 2
    return bits + 5 * F.sqrt(sampling * kept ** 2 + folding + 1)


def _alike() -> Column:
    """Whether documents with sketches ``p`` and ``q`` may be linked; ``m`` and ``n`` are their ``most`` bits.

    The larger document's bound holds for the pair, as it grows with the number of shingles.
    """
    return _differing("p", "q") <= F.greatest("m", "n")


def _words(name: str, count: int) -> list[Column]:
    """The words of a bitmap as columns of their own.

    Conditions over them compile to small methods. Over arrays they become one method too large for the JVM to
    optimize, which makes each comparison several times slower.
    """
    return [F.coalesce(F.col(name)[i], F.lit(0)).alias(f"{name}{i}") for i in range(count)]


def _marked(sets: DataFrame) -> DataFrame:
    """For each document its number of shingles ``size``, its ``marks``, and how many shingles share a bit, ``hidden``.

    Several texts under one id count as an empty set with every bit marked, so that their pairs are always compared.
    """
    bits = reduce(add, (F.bit_count(F.col("marks")[i]) for i in range(MARK_WORDS)))
    one = F.col("_texts") == 1
    return (sets.groupBy("doc_id").agg(F.min(F.size("shingles")).alias("size"), F.count("*").alias("_texts"), F.first("marks").alias("marks"))
            .select("doc_id", F.when(one, F.col("size")).otherwise(0).alias("size"),
                    F.when(one, F.col("marks")).otherwise(F.array_repeat(F.lit(-1).cast("long"), MARK_WORDS)).alias("marks"),
                    F.when(one, F.col("size") - bits).otherwise(2**30).alias("hidden")))


def _may_link() -> Column:
    """Whether two sets (``size_a``, ``hidden_a``, the words of ``marks`` and the same of b) may share enough shingles.

    A shared shingle is marked on both sides, or hidden behind another one's bit on both.
    """
    both = reduce(add, (F.bit_count(F.col(f"marks{i}_a").bitwiseAND(F.col(f"marks{i}_b"))) for i in range(MARK_WORDS)))
    most = both + F.least("hidden_a", "hidden_b")
    return most.cast("long") * 100 >= (F.col("size_a") + F.col("size_b") - most) * round(100 * SIMILARITY)


def _undecided(members: DataFrame, found: DataFrame) -> DataFrame:
    """``members`` of buckets that hold several components, with their component."""
    labelled = (members.join(found, F.col("doc_id") == F.col("node"), "left")
                .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    mixed = (labelled.groupBy("bucket").agg(F.min("component").alias("_a"), F.max("component").alias("_b"))
             .where("_a <> _b").select("bucket"))
    return labelled.join(mixed, "bucket")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) whose full sets reach the similarity.

    Sets of few shingles in all are sent to the executors, so that pairs of a dense group don't
    copy them; otherwise both sides are joined by shuffling.
    """
    if (sets.agg(F.sum(F.size("shingles"))).first()[0] or 0) <= BROADCAST_SHINGLES:
        sets = F.broadcast(sets)
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(right, "b").join(left, "a")
            .where(common * 100 >= (F.size("x") + F.size("y") - common) * round(100 * SIMILARITY))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Two documents are linked when the intersection of their shingle sets is at least 0.75 of
    the union; ``component_id`` is the smallest ``doc_id`` reachable over links and ``kept`` is
    true for that document. Documents without words are linked with nothing. Rows that share a
    key count as one document in the links. Rows with a null key get a null component and stay.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_hash long, set_hash2 long, "
                                           "bands array<long>, sketch array<long>").checkpoint(eager=True)
    # One document stands for all with the same set.
    classes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_hash", "set_hash2")
               .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("_last")).where("first <> _last")
               .drop("_last"))
    # One text may have very many copies, so they are dealt out and their class goes to every part.
    classes = classes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))))
    placed = (signed.select("doc_id", "n_shingles", "set_hash", "set_hash2",
                            F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).cast("int").alias("part"))
              .join(classes, ["set_hash", "set_hash2", "part"], "left")
              .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("first", "doc_id"))
                      .otherwise(F.col("doc_id")).alias("first")).checkpoint(eager=True))
    copies = placed.where("first <> doc_id").select("doc_id")
    single = signed.where("n_shingles > 0 and doc_id is not null").join(copies, "doc_id", "left_anti")

    buckets = single.select("doc_id", F.posexplode("bands").alias("_band", "_value")).select(
        "doc_id", F.xxhash64("_band", "_value").alias("bucket"))
    shared = (buckets.groupBy("bucket").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
              .where("_first <> _last").select("bucket"))
    members = buckets.join(shared, "bucket").select("bucket", "doc_id").checkpoint(eager=True)
    sketches = (single.select("doc_id", most_differing(2 * F.col("n_shingles")).alias("most"), "sketch")
                .join(members.select("doc_id").distinct(), "doc_id", "left_semi")
                .dropDuplicates(["doc_id"]).checkpoint(eager=True))
    a = sketches.select(F.col("doc_id").alias("a"), F.col("most").alias("m"), F.col("sketch").alias("p"))
    b = sketches.select(F.col("doc_id").alias("b"), F.col("most").alias("n"), F.col("sketch").alias("q"))

    links = tried = members.sparkSession.createDataFrame([], "a long, b long")
    labelled = members.withColumn("component", F.col("doc_id"))
    for turn in itertools.count():
        # In every bucket one document, another each time, meets those of other components. Of the leaders
        # it meets so, each document is compared with the one that it shares most buckets with.
        leaders = labelled.groupBy("bucket").agg(F.min(F.struct(
            F.xxhash64("doc_id", F.lit(turn)), "doc_id", "component")).alias("leader"))
        met = (labelled.join(leaders, "bucket").where("component <> leader.component")
               .groupBy("doc_id", F.least("doc_id", "leader.doc_id").alias("a"), F.greatest("doc_id", "leader.doc_id").alias("b"))
               .agg(F.count("*").alias("shared")).join(tried, ["a", "b"], "left_anti")
               .groupBy("doc_id").agg(F.max(F.struct("shared", "a", "b")).alias("best"))
               .select("best.a", "best.b").distinct().checkpoint(eager=True))
        pairs = met.join(b, "b").join(a, "a").where(_alike()).select("a", "b").checkpoint(eager=True)
        paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
        confirmed = _confirmed(pairs, _full_sets(texts, paired)).checkpoint(eager=True)
        links, tried = contract(links.union(confirmed)), tried.union(met)
        last = confirmed.count() * 10 <= pairs.count()
        # Labels of one round may still split a component, which costs comparisons but no links.
        found = components(links).checkpoint(eager=True) if last else (
            links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")))
        labelled = _undecided(members, found).checkpoint(eager=True)
        if last:
            break

    # The candidates that are still in different components, so that none is left out. Each pair
    # comes from the first bucket that it shares.
    sets = _full_sets(texts, labelled)
    open_ = (labelled.join(labelled.groupBy("doc_id").agg(F.collect_set("bucket").alias("buckets")), "doc_id")
             .join(_marked(sets), "doc_id").join(sketches, "doc_id")
             .select("doc_id", "bucket", "component", "size", "hidden", "buckets", "most",
                     *_words("marks", MARK_WORDS), *_words("sketch", SKETCH_WORDS)))
    left, right = (open_.toDF(*[f"{c}_{side}" for c in open_.columns]) for side in "ab")
    differing = reduce(add, (F.bit_count(F.col(f"sketch{i}_a").bitwiseXOR(F.col(f"sketch{i}_b"))) for i in range(SKETCH_WORDS)))
    rest = (left.join(right, (F.col("bucket_a") == F.col("bucket_b")) & (F.col("component_a") < F.col("component_b"))
                      & (differing <= F.greatest("most_a", "most_b")) & _may_link()
                      & (F.array_min(F.array_intersect("buckets_a", "buckets_b")) == F.col("bucket_a")))
            .select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b"))
            .join(tried, ["a", "b"], "left_anti").checkpoint(eager=True))
    bridges = _confirmed(rest, sets).checkpoint(eager=True)

    final = found if bridges.isEmpty() else components(links.union(bridges))
    return (placed.join(final, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _full_sets(texts: DataFrame, documents: DataFrame) -> DataFrame:
    """Shingle sets of the ``documents``, computed anew from their texts."""
    ids = documents.select("doc_id").distinct().checkpoint(eager=True)
    if ids.count() <= BROADCAST_IDS:  # 8 bytes each; beyond that the texts are joined by shuffling
        ids = F.broadcast(ids)
    return (texts.join(ids, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles array<long>, marks array<long>")
            .checkpoint(eager=True))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest key stays."""
    extra = near_duplicates(docs, key, text).where("not kept").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(extra, key, "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
