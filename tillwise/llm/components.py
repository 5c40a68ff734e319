"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _two_rows(names: tuple[str, str], first: tuple, second: tuple) -> Column:
    """Turn every row into two with columns ``names``; unlike a union, this reads the rows once."""
    return F.inline(F.array(*(F.struct(*(F.expr(x).alias(n) for n, x in zip(names, row))) for row in (first, second))))


def contract(links: DataFrame) -> DataFrame:
    """One round towards stars: links ``a``, ``b`` with a > b that join the same nodes as ``links``.

    In a large-star step every node hands its larger neighbours to the smallest node next to it,
    in a small-star step its smaller ones. The result is checkpointed in the session's shared
    folder. A node with very many links is only joined and aggregated, never gathered into one row.
    """
    both = links.where("a <> b").select(_two_rows(("u", "v"), ("a", "b"), ("b", "a")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    return (large.join(least, "u").select(_two_rows(("a", "b"), ("u", "m"), ("v", "m")))
            .where("a <> b").distinct().checkpoint(eager=True))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in ``links``.

    ``links`` has two columns of ids, ``a`` and ``b``. The number of links doesn't grow from round
    to round, and each component ends as a star around its smallest node after about log(n) rounds.
    """
    while True:
        links = contract(links)
        ends = links.select(_two_rows(("u", "up"), ("a", "1"), ("b", "0")))
        # In a star every node has either one link up, or only links from below.
        unsettled = (ends.groupBy("u").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
                     .where("up > 1 or up = 1 and least = 0"))
        if unsettled.isEmpty():
            return links.select(_two_rows(("node", "component"), ("a", "b"), ("b", "b"))).distinct()
