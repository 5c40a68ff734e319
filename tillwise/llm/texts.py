"""Vectorised text arrays for functions that run on executors.

Texts are handled as flat numpy arrays of code points with one offset per text, a few
million characters at a time, so the memory of a task doesn't depend on its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_CHARS = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
                chars: int = BLOCK_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into slices of about ``chars`` characters; null texts read as empty.

    A text is never cut: one longer than ``chars`` makes a slice of its own.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        start = total = 0
        texts: list[str] = []
        for i in range(batch.num_rows):
            value = column[i].as_py() or ""
            if texts and total + len(value) > chars:
                yield batch.slice(start, len(texts)), texts
                start, total, texts = i, 0, []
            texts.append(value)
            total += len(value)
        if texts:
            yield batch.slice(start, len(texts)), texts


def code_points(texts: list[str], end: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of code points, each followed by ``end``, and where each starts."""
    flat = np.frombuffer((end.join(texts) + end).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + len(end)
    return flat, np.concatenate([[0], np.cumsum(sizes)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def span_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``flat[start:end]``; equal spans have equal hashes.

    Prefix sums of a polynomial hash give every span in constant time.
    """
    sums = np.zeros(len(flat) + 1, dtype=np.uint64)
    np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(flat)), out=sums[1:])
    spans = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(flat) + 1)[starts]
    return mix(spans + (ends - starts).astype(np.uint64))


def word_spans(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without ASCII white space; ``flat`` must end in white space."""
    solid = ~((flat == 32) | ((flat >= 9) & (flat <= 13)))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], solid]).astype(np.int8)))
    return edges[0::2], edges[1::2]


def lower_ascii(flat: np.ndarray) -> np.ndarray:
    """Code points with A-Z in lower case."""
    return np.where((flat >= 65) & (flat <= 90), flat + 32, flat)
