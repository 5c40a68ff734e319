"""Character language models with interpolated Kneser-Ney smoothing.

Characters fall into 64 classes: none-letters (0), a to z, and 37 classes that other letters
share by their code point, so that neighbours in an alphabet differ. A model of order 4 has at
most 64**4 sequences however large the corpus is; they are counted over all texts by Spark, and
the finished model is small enough to be sent to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.texts import code_points, text_blocks

ORDER = 4
CLASSES = 64
DISCOUNT = 0.75


def letter_classes() -> np.ndarray:
    """Class of every code point of the basic plane; upper and lower case are alike."""
    table = np.zeros(0x10000, dtype=np.uint8)
    letters = [i for i in range(0x10000) if chr(i).isalpha()]
    low = np.array([ord(chr(i).lower()[0]) for i in letters])
    table[letters] = np.where((low >= 97) & (low <= 122), low - 96, 27 + low % 37)
    return table


def letter_runs(texts: list[str], pad: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all texts with runs of non-letters as one 0, and where each text starts.

    Each text is followed by ``pad`` zeros, so that the next one's first letters have no context.
    """
    flat, offsets = code_points(texts)
    kinds = table[np.minimum(flat, 0xFFFF)]
    keep = np.concatenate([[True], (kinds[1:] > 0) | (kinds[:-1] > 0)])
    keep[offsets[1:] - 1] = True
    places = np.concatenate([[0], np.cumsum(keep)])[offsets]
    repeats = np.ones(int(places[-1]), dtype=np.int64)
    repeats[places[1:] - 1] = pad
    return np.repeat(kinds[keep], repeats), places + np.arange(len(places)) * (pad - 1)


def grams(classes: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The ``order`` classes that end at each place, packed with the last one lowest."""
    packed = classes.astype(np.uint32)
    for k in range(1, order):
        packed[k:] |= classes[:-k].astype(np.uint32) << np.uint32(6 * k)
    return packed


def gram_counts(texts: DataFrame) -> DataFrame:
    """``label``, ``gram`` and its count ``n`` over all rows of ``texts`` (``label``, ``text``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letter_classes()
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch, block in text_blocks(batches):
            labels = batch.column(0).to_pylist()
            for label in set(labels):
                classes, _ = letter_runs([t for t, own in zip(block, labels) if own == label], ORDER - 1, table)
                found, n = np.unique(grams(classes), return_counts=True)
                if label in seen:
                    old, m = seen[label]
                    found, at = np.unique(np.concatenate([old, found]), return_inverse=True)
                    n = np.bincount(at, np.concatenate([m, n])).astype(np.int64)
                seen[label] = found, n
        for label, (found, n) in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(found), pa.string()),
                                              pa.array(found.astype(np.int64)), pa.array(n)], ["label", "gram", "n"])
    return (texts.select("label", "text").mapInArrow(count, "label string, gram long, n long")
            .groupBy("label", "gram").agg(F.sum("n").alias("n")))


class CharModel:
    """Log probabilities of a letter after three others, for several labels at once.

    Sequences seen with any label stand in one sorted array with a row of values each, found by
    binary search. For all others the context's backoff weight and the model of order 3 apply.
    """

    def __init__(self, counts) -> None:
        """``counts`` is a data frame of ``label``, ``gram`` and ``n``, as ``gram_counts`` gives it."""
        self.table = letter_classes()
        self.labels = sorted(counts["label"].unique())
        self.keys = np.unique(counts["gram"].to_numpy()).astype(np.uint32)
        columns, self.lower, self.backoff = [], [], []
        for label in self.labels:
            own = counts[counts["label"] == label]
            key, n = own["gram"].to_numpy(), own["n"].to_numpy().astype(float)
            below = np.full(1, 1 / CLASSES)
            # Below the top order a sequence counts once for each letter seen before it.
            for order in range(1, ORDER):
                distinct = np.unique(key & (CLASSES ** (order + 1) - 1)) & (CLASSES ** order - 1)
                below, _ = self._level(np.bincount(distinct, minlength=CLASSES ** order).astype(float), below)
            total = np.bincount(key >> 6, n, CLASSES ** (ORDER - 1))
            kinds = np.bincount(key >> 6, minlength=CLASSES ** (ORDER - 1))
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            seen = np.zeros(len(self.keys))
            seen[np.searchsorted(self.keys, key)] = np.maximum(n - DISCOUNT, 0)
            context = self.keys >> 6
            columns.append(np.log(seen / np.maximum(total, 1)[context]
                                  + weight[context] * below[self.keys & (CLASSES ** (ORDER - 1) - 1)]))
            self.lower.append(np.log(below))
            self.backoff.append(np.log(weight))
        self.values = np.array(columns, dtype=np.float32).T
        self.lower = np.array(self.lower, dtype=np.float32).T
        self.backoff = np.array(self.backoff, dtype=np.float32).T

    @staticmethod
    def _level(n: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        table = n.reshape(-1, CLASSES)
        total = table.sum(1, keepdims=True)
        weight = np.where(total > 0, DISCOUNT * (table > 0).sum(1, keepdims=True) / np.maximum(total, 1), 1.0)
        lower = np.tile(below.reshape(-1, CLASSES), (len(table) * CLASSES // max(below.size, CLASSES), 1)) \
            if below.size > 1 else below
        return (np.maximum(table - DISCOUNT, 0) / np.maximum(total, 1) + weight * lower).ravel(), weight

    def log_probability(self, packed: np.ndarray) -> np.ndarray:
        """One row per packed sequence, one column per label."""
        at = np.minimum(np.searchsorted(self.keys, packed), len(self.keys) - 1)
        out = self.values[at]
        unseen = np.flatnonzero(self.keys[at] != packed)
        rare = packed[unseen]
        out[unseen] = self.backoff[rare >> np.uint32(6)] + self.lower[rare & np.uint32(CLASSES ** (ORDER - 1) - 1)]
        return out

    def text_scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Summed log probability of each text (rows) per label, and its number of letters scored."""
        classes, places = letter_runs(texts, ORDER - 1, self.table)
        each = self.log_probability(grams(classes))
        each[places[1:, None] - np.arange(1, ORDER - 1)] = 0  # padding behind the closing 0
        return np.add.reduceat(each, places[:-1], axis=0, dtype=np.float64), np.diff(places) - (ORDER - 2)
