"""Runs of repeated words against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import random

from tillwise.llm import periodic_runs

DOCS = "doc_id long, text string, runs string, n_words int"


def _plain(words):
    """All runs, by comparing the words with themselves at every distance."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        i = 0
        while i < n - period:
            j = i
            while j < n - period and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            part = words[i:i + length]
            if j > i and length >= max(6, 4 * period) and not any(part[q:] == part[:-q] for q in range(1, period)):
                found.append((i, length, period))
            i = max(j, i + 1)
    return sorted(found)


def test_runs_equal_a_plain_search():
    pick = random.Random(4)
    for _ in range(3000):
        letters = range(pick.choice([1, 2, 2, 3, 5]))
        words = pick.choices(letters, k=pick.randint(0, 40))
        for _ in range(pick.randint(0, 2)):  # passages written several times over
            at = pick.randint(0, len(words))
            words[at:at] = pick.choices(letters, k=pick.randint(1, 7)) * pick.randint(3, 7)
        assert periodic_runs.periodic_runs(words) == _plain(words), words


def test_collapsed_texts(spark):
    texts = [None, "", " \n", "a b", "no no no no no", "no " * 6, "x a b a b\ta b\n a b a\u00a0b y", "hi " * 50_000,
             "\u00a0 " * 6, "a b c " * 3, "so " + "a b c " * 4 + "a"]
    rows = [(None if i == 4 else i // 2, t, "r", 3) for i, t in enumerate(texts)]
    got = {(r.doc_id, r.n_words): (r.collapsed, [tuple(x) for x in r.runs])
           for r in periodic_runs.collapse_repetitions(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[0, 0] == got[1, 0] == ("", [])
    assert got[1, 2] == ("a b", []) and got[None, 5] == ("no no no no no", [])
    assert got[2, 6] == ("no", [(0, 6, 1)])
    assert got[3, 11] == ("x a b a\u00a0b y", [(1, 8, 2)])  # a no-break space belongs to its word
    assert got[3, 50_000] == ("hi", [(0, 50_000, 1)])
    assert got[4, 6] == ("\u00a0", [(0, 6, 1)]) and got[4, 9] == ("a b c a b c a b c", [])
    assert got[5, 14] == ("so a b c", [(1, 13, 3)])


def test_empty_table(spark):
    assert periodic_runs.collapse_repetitions(spark.createDataFrame([], DOCS)).collect() == []
