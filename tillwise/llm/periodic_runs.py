"""Stretches of text that repeat with a period, like a sentence written over and over.

A run is a stretch of words in which every word equals the one a period before it, and which no
neighbouring word continues. All runs of a text are found in one pass over its words:

- A suffix automaton holds all word sequences of the text. Its suffix links form a tree in which the
  path from a position to the root stands for all sequences that end there.
- For each appended word that path is coloured with the word's position. The colours it had before,
  in a few segments, tell where the sequences of each segment ended last. If they ended ``d`` words
  earlier and are at least ``d`` words long, the text has just repeated ``d`` words: a square.
- A segment holds the longest such sequence, so the square's repetition is known back to its first
  word, and the last position that reports it is its end.

The tree doesn't change while it is coloured. Link-cut access therefore works on fixed heavy paths,
each with a stack of coloured segments, and needs about log(n) steps per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 6, 4
#: In a run of at least LEAST_WORDS and LEAST_PERIODS, each sequence of so many words occurs twice.
SEQUENCE = 5
BATCH_CHARS = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]


class SuffixTree:
    """Suffix links of all word sequences: ``ends[i]`` is the node of the whole text up to word ``i``."""

    def __init__(self, words: list[int]):
        self.length, self.link, following = [0], [-1], [{}]
        self.ends = []
        length, link, last = self.length, self.link, 0
        for word in words:
            node = len(length)
            length.append(length[last] + 1)
            link.append(0)
            following.append({})
            at = last
            while at >= 0 and word not in following[at]:
                following[at][word] = node
                at = link[at]
            if at >= 0:
                other = following[at][word]
                if length[other] > length[at] + 1:  # only its shorter sequences end here too
                    part = len(length)
                    length.append(length[at] + 1)
                    link.append(link[other])
                    following.append(following[other].copy())
                    link[other] = part
                    while at >= 0 and following[at].get(word) == other:
                        following[at][word] = part
                        at = link[at]
                    other = part
                link[node] = other
            self.ends.append(node)
            last = node

    def heads(self) -> list[int]:
        """Of every node, the first node of its heavy path."""
        link, count = self.link, len(self.link)
        order = np.argsort(self.length, kind="stable").tolist()
        size, heavy = [1] * count, [-1] * count
        for node in reversed(order[1:]):
            up = link[node]
            size[up] += size[node]
            if heavy[up] < 0 or size[node] > size[heavy[up]]:
                heavy[up] = node
        head = list(range(count))
        for node in order[1:]:
            if heavy[link[node]] == node:
                head[node] = head[link[node]]
        return head


def repetitions(words: list[int]) -> Iterator[Run]:
    """Start, length and smallest period of every stretch that repeats at least twice and can't be extended."""
    tree = SuffixTree(words)
    length, link, head = tree.length, tree.link, tree.heads()
    coloured: list[list[tuple[int, int]]] = [[] for _ in head]  # (longest sequence, last end), nearest the root last
    last_end: dict[tuple[int, int], int] = {}
    for now, node in enumerate(tree.ends):
        below = -1  # colour next to this path, which may continue here
        while node > 0:
            top = head[node]
            path, reach = coloured[top], length[node]
            nearest = path[-1][1] if path else -1
            while path:
                longest, before = path[-1]
                if longest > reach:
                    longest = reach
                else:
                    path.pop()
                period = now - before
                if period <= longest and before != below:
                    last_end[now - longest - period + 1, period] = now
                if longest == reach:
                    break
            path.append((reach, now))
            below, node = nearest, link[top]
    for (start, period), end in last_end.items():
        yield start, end - start + 1, period


def _stretches(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges outside which no run can lie: there some sequence of ``SEQUENCE`` words occurs only once."""
    ranges = [(0, len(words))]
    for _ in range(3):  # a sequence must come again inside its own range
        inner = []
        for begin, end in ranges:
            if end - begin < LEAST_WORDS:
                continue
            count = end - begin - SEQUENCE + 1
            hashes = np.zeros(count, dtype=np.uint64)
            for k in range(SEQUENCE):
                hashes = (hashes ^ words[begin + k:begin + k + count]) * _MIX
                hashes ^= hashes >> np.uint64(29)
            _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], times[which] > 1, [0]])))
            inner += [(begin + int(a), begin + int(b) + SEQUENCE - 1) for a, b in zip(edges[::2], edges[1::2])]
        if inner == ranges:
            break
        ranges = inner
    return (r for r in ranges if r[1] - r[0] >= LEAST_WORDS)


def periodic_runs(words: list) -> list[Run]:
    """Runs of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods, by start and period."""
    if len(words) < LEAST_WORDS:
        return []
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    return sorted((begin + start, length, period) for begin, end in _stretches(hashes)
                  for start, length, period in repetitions(words[begin:end])
                  if length >= max(LEAST_WORDS, LEAST_PERIODS * period))


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words without what only repeats the first period of a run."""
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = list(compress(words, keep.tolist()))
    return b" ".join(words)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def finish(keys: list, counts: list, found: list, texts: list) -> pa.RecordBatch:
        lists = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found]
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(counts, pa.int64()),
                                           pa.array(lists, pa.list_(run)), pa.array(texts, pa.string())],
                                          ["doc_id", "n_words", "runs", "collapsed"])

    for batch in batches:
        rows: tuple[list, list, list, list] = ([], [], [], [])
        size = 0
        for key, text in zip(batch.column(0), batch.column(1)):
            words = (text.as_py() or "").encode().split()  # bytes are split at ASCII white space only
            runs = periodic_runs(words)
            short = _collapsed(words, runs)
            for column, value in zip(rows, (key.as_py(), len(words), runs, short.decode())):
                column.append(value)
            size += len(short)
            if size > BATCH_CHARS:
                yield finish(*rows)
                rows, size = ([], [], [], []), 0
        yield finish(*rows)


def collapse_repetitions(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` text of every row of ``docs``.

    Words are parted by ASCII white space and numbered from 0. ``runs`` holds start, length and smallest
    period of every run, by start and period. ``collapsed`` keeps the first period of each run, and
    all words outside runs, joined by one space. Null and empty texts have no words, no runs and an
    empty collapsed text. Each row stands for itself, also with a null or repeated key. A task needs
    some 500 bytes for each word of the repeating part of one text.
    """
    return (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(_search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                                 "collapsed string"))
