"""Odd sketches must let every pair of linked sets pass, and few others."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm.near_duplicates import most_differing, odd_sketches

PAIRS = 400


def _differing_bits(rng, common: int, own: int) -> np.ndarray:
    """Differing sketch bits of random pairs with ``common`` shared and ``own`` other shingles each."""
    sets = []
    for _ in range(PAIRS):
        values = rng.integers(0, 2**64, common + 2 * own, dtype=np.uint64)
        sets += [values[:common + own], np.concatenate([values[:common], values[common + own:]])]
    sketches = odd_sketches(np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets]))
    return np.bitwise_count(sketches[0::2] ^ sketches[1::2]).sum(axis=1)


@pytest.mark.parametrize("common", [6, 30, 90, 300, 1200, 6000])
def test_sketches_tell_links_from_others(spark, common):
    rng = np.random.default_rng(common)
    limit = lambda own: spark.range(1).select(most_differing(F.lit(2 * (common + own)))).first()[0]
    linked = common // 6  # similarity 0.75
    assert _differing_bits(rng, common, linked).max() <= limit(linked)
    if common >= 90:
        apart = common // 2  # similarity 0.5
        assert np.mean(_differing_bits(rng, common, apart) <= limit(apart)) < 0.05
