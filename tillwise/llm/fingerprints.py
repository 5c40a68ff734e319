"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed like a compressor does: each phrase is the shortest piece not seen before in the
text. Texts that would compress well together share many phrases, so the overlap of their phrase
sets measures likeness much like a compression distance, without compressing pairs. The set is
kept as the smallest values of 128 hash functions, one byte each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.texts import BLOCK_CHARS, code_points, mix, span_hashes

VALUES = 128


def extend_phrases(text: str, seen: set[str], cuts: list[int]) -> None:
    """Parse ``text`` on from ``cuts[-1]``; add new phrases to ``seen`` and their ends to ``cuts``.

    A rest that repeats an earlier phrase adds nothing to the set and stays without a cut.
    """
    start, add, cut = cuts[-1], seen.add, cuts.append
    for end in range(start + 1, len(text) + 1):
        phrase = text[start:end]
        if phrase not in seen:
            add(phrase)
            cut(end)
            start = end


def _least(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Smallest values of all hash functions over the phrases of each text; all ones without any."""
    out = np.full((texts, VALUES), 0xFFFFFFFF, dtype=np.uint32)
    if len(starts):
        keys = mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64)).astype(np.uint32)
        hashes = (span_hashes(flat, starts, ends) >> np.uint64(32)).astype(np.uint32)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        for k in range(VALUES):
            out[owner[first], k] = np.minimum.reduceat((hashes ^ keys[k]) * (keys[VALUES + k] | np.uint32(1)), first)
    return out


def _bytes(least: np.ndarray) -> np.ndarray:
    return (mix(least.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray, a_empty: np.ndarray, b_empty: np.ndarray) -> np.ndarray:
    """Estimated overlap of phrase sets, 0 to 1, row by row; chance matches of bytes are taken out."""
    same = ((a == b).mean(1) - 1 / 256) * 256 / 255
    return np.where(a_empty | b_empty, (a_empty & b_empty).astype(float), np.clip(same, 0, 1))


def fingerprint_pairs(texts: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``texts`` and of ``others``, one row of bytes each.

    ``others[i]`` should begin like ``texts[i]``: phrases of the common beginning are parsed once.
    """
    parts: list[list[tuple[int, int, int]]] = [[], [], []]  # common beginning, rest of text, rest of other
    flat, offsets = code_points(texts + others)
    for i, (text, other) in enumerate(zip(texts, others)):
        seen: set[str] = set()
        cuts = [0]
        extend_phrases(text, seen, cuts)
        common = _common_length(text, other)
        keep = int(np.searchsorted(cuts, common, "right"))  # cuts up to here hold for both
        for a, b in zip(cuts[keep - 1:-1], cuts[keep:]):
            seen.discard(text[a:b])
        rest = [cuts[keep - 1]]
        extend_phrases(other, seen, rest)
        for part, ends, at in ((0, cuts[:keep], offsets[i]), (1, cuts[keep - 1:], offsets[i]),
                               (2, rest, offsets[len(texts) + i])):
            if len(ends) > 1:
                parts[part].append((i, at, np.asarray(ends, dtype=np.int64)))
    least = []
    for part in parts:
        starts = np.concatenate([at + ends[:-1] for _, at, ends in part] or [np.empty(0, np.int64)])
        stops = np.concatenate([at + ends[1:] for _, at, ends in part] or [np.empty(0, np.int64)])
        owner = np.repeat([i for i, _, _ in part], [len(ends) - 1 for _, _, ends in part]).astype(np.int64)
        least.append(_least(flat, starts, stops, owner, len(texts)))
    return _bytes(np.minimum(least[0], least[1])), _bytes(np.minimum(least[0], least[2]))


def _common_length(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def with_next(docs: DataFrame) -> DataFrame:
    """Rows (``doc_id``, ``text``) in runs: each run is sorted and ends with a copy of the next run's first row.

    Runs are ranges of ``doc_id`` with about equal row counts, the last one ends with the first row
    of all. So every document stands before its successor, and texts are shuffled once. ``run`` and
    ``ahead`` (true for the copies) lead the order. Null ids come first.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Runs are cut at rounded ids, which keeps their order; within and between runs exact ids count.
    ids = docs.withColumn("place", F.coalesce("doc_id", F.lit(-2**63))).withColumn("rounded", F.col("place").cast("double"))
    cuts = ids.agg(F.percentile_approx("rounded", [k / (4 * parts) for k in range(1, 4 * parts)], 40 * parts)).first()[0]
    split = Bucketizer(splits=[-np.inf, *sorted(set(cuts or [0.0])), np.inf], inputCol="rounded", outputCol="run")
    ids = split.transform(ids)
    order = Window.orderBy("run")  # one row per run
    firsts = (ids.groupBy("run").agg(F.min("place").alias("place"))
              .select("place", F.coalesce(F.lag("run").over(order), F.max("run").over(Window.partitionBy())).alias("before")))
    return (ids.join(F.broadcast(firsts), "place", "left")
            .select("doc_id", "text", "place", F.explode(F.filter(F.array(
                F.struct(F.col("run"), F.lit(False).alias("ahead")), F.struct(F.col("before").alias("run"), F.lit(True).alias("ahead"))),
                lambda x: x["run"].isNotNull())).alias("to"))
            .select("doc_id", "text", "place", "to.*").repartition(parts, "run")
            .sortWithinPartitions("run", "ahead", "place", F.xxhash64("text")).select("doc_id", "text", "run", "ahead"))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def finish(rows: list[tuple]) -> pa.RecordBatch:
        """Fingerprint all rows but the last; each is followed by its successor."""
        texts = [r[1] for r in rows]
        edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, texts[1:])] + [texts[-1]]
        own, other = fingerprint_pairs(texts, edited)
        empty, bare = np.array([not t for t in texts]), np.array([not t for t in edited])
        n = [i for i in range(len(rows) - 1) if rows[i][2] == rows[i + 1][2] and not rows[i][3]]
        near, following = likeness(own, other, empty, bare), likeness(own[:-1], own[1:], empty[:-1], empty[1:])
        return pa.RecordBatch.from_arrays([
            pa.array([rows[i][0] for i in n], pa.int64()), pa.array([len(texts[i]) for i in n], pa.int64()),
            pa.array([hashlib.sha256(edited[i].encode("utf-8", "surrogatepass")).hexdigest() for i in n], pa.string()),
            pa.array([own[i].tobytes().hex() for i in n], pa.string()),
            pa.array([other[i].tobytes().hex() for i in n], pa.string()), pa.array(near[n]), pa.array(following[n])],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    rows: list[tuple] = []
    chars = 0
    for batch in batches:
        columns = [batch.column(k) for k in range(4)]
        for i in range(batch.num_rows):
            key, text, run, ahead = (c[i].as_py() for c in columns)
            rows.append((key, text or "", run, ahead))
            chars += len(text or "")
            if chars > BLOCK_CHARS and len(rows) > 1:
                yield finish(rows)
                rows, chars = rows[-1:], len(rows[-1][1])
    if len(rows) > 1:
        yield finish(rows)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and of a version whose second half comes from the next document.

    Null texts count as empty. An empty fingerprint resembles only another empty one. Equal texts
    have equal fingerprints; documents with equal ids follow each other in order of their text's hash.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_next(docs).mapInArrow(_fingerprints, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                                     "edited_fingerprint string, near_edited double, near_next double")
