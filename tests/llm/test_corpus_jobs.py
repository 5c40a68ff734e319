"""Corpus jobs against plain versions of what they compute.

All documents, labels, tool calls and archives here are made up for the tests.
"""

from __future__ import annotations

import glob
import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import (components, decontamination, fingerprints, language, mixing, near_duplicates, sharding,
                          token_files, tool_calls, toxicity, warc)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n", "a", "one two", "ß" * 3, "x " * 30_000, "1 2 3 !!", "same words in this text here"] + [
    "same words in this text here"] * 2


def _prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, null and repeated ids, and columns named like those the jobs use inside."""
    rows = [(None if i == 3 else i // 2 if i > 8 else i, t, None if i % 3 else "xx", None if i % 4 == 0 else "s", i)
            for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOCS).withColumn("unit", F.lit(1)).withColumn("row", F.lit("r")).withColumn("size", F.lit(2))


def _sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _variants(count: int) -> list[str]:
    """Near copies of a few texts: each has some words replaced."""
    pick, texts = random.Random(5), []
    for i in range(count):
        words = _prose(i % 6, 120).split()
        for k in range(pick.choice([0, 0, 1, 2, 3, 4, 6])):
            words[pick.randrange(len(words))] = f"new{i}x{k}"
        texts.append(" ".join(words))
    return texts


def test_near_duplicates_equal_all_pairs(spark):
    texts = _variants(160) + ODD_TEXTS
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    sets, root = [_sets(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.one_of_each(docs).count() == len(set(root))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_benchmark_overlaps_allow_replaced_words(spark):
    item = _prose(1, 30)
    words = item.split()
    changed = " ".join("other" if k in (9, 20) else w for k, w in enumerate(words))
    texts = [f"{_prose(2, 50)} {item.upper()}! {_prose(3, 9)}", f"{_prose(4, 50)} {changed}", _prose(5, 200), " ".join(words[:8]), None]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.equal_words for r in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(0, 1): 30, (1, 1): 28}
    assert {r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()} == {2, 3, 4}


def test_short_benchmark_passages_are_found_wherever_words_are_replaced(spark):
    item = _prose(1, 15).split()
    places = [(5, 10)] + list(itertools.combinations(range(15), 3))
    texts = [" ".join([_prose(2, 20), *["other" if k in gone else w for k, w in enumerate(item)], _prose(3, 20)]) for gone in places]
    # Half of a longer item, and one whose middle is left out of the count.
    longer = _prose(4, 40).split()
    texts += [" ".join(longer[:7] + ["other"] + longer[8:15]), " ".join(longer[:11] + ["other"] * 18 + longer[29:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item) + "."), (2, " ".join(longer))], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.start, r.equal_words) for r in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    assert found.pop(0) == (1, 20, 13)
    assert found.pop(len(places)) == (2, 0, 14) and found.pop(len(places) + 1) == (2, 0, 22)
    assert set(found) == set(range(1, len(places))) and {f[::2] for f in found.values()} == {(1, 12)}


def test_mixture_meets_targets(spark):
    pick = random.Random(3)
    rows = [(i, f"s{i % 4}" if i % 9 else None, pick.choice([0, 5, 50, 500])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "unit long, source string, size long")
    plan = mixing.mix_plan(docs).collect()
    total = sum(r.size for r in plan)
    targets = {r.source: r.target for r in plan}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in plan if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - target) < 500 and max(r.copies for r in own) <= 3
        assert target <= 3 * own[0].source_size + 1e-6
    again = mixing.mix_plan(docs.orderBy(F.desc("unit"))).collect()
    assert {r.unit: r.copies for r in plan} == {r.unit: r.copies for r in again}


def test_capped_source_reshares_its_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 890)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30, "b": 300, None: 670})


def test_shards_are_contiguous_and_balanced(spark):
    rows = [(i, 1 + i * 37 % 91) for i in range(500)]
    got = sorted(sharding.byte_shards(spark.createDataFrame(rows, "k long, size long"), ["k"]).collect(), key=lambda r: r.k)
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    sums = Counter()
    for r in got:
        sums[r.shard] += r.size
    assert max(sums.values()) - min(sums.values()) <= 2 * 91 and len(sums) == 8
    for shard in range(8):
        assert [r.slot for r in got if r.shard == shard] == list(range(sum(r.shard == shard for r in got)))


def test_document_shards_are_balanced_with_null_and_repeated_keys(spark):
    rows = [(None, f"text {i:04}") for i in range(1000)] + [(5, "same text")] * 1000 + [(i, f"text {i:04}") for i in range(10, 1010)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.shard_documents(docs).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == 3000 and len(sizes) == 8 and max(sizes.values()) < 1.3 * 3000 / 8


def test_fingerprint_likeness_follows_phrase_overlap():
    def phrases(text):
        seen, start = set(), 0
        for end in range(1, len(text) + 1):
            if text[start:end] not in seen:
                seen.add(text[start:end])
                start = end
        return seen
    texts = [_prose(k, 300) for k in range(8)]
    others = [t[:len(t) * k // 8] + _prose(k + 50, 100) for k, t in enumerate(texts)]
    a, b = fingerprints.fingerprint_pairs(texts, others)
    near = fingerprints.likeness(a, b, np.zeros(8, bool), np.zeros(8, bool))
    exact = [len(phrases(x) & phrases(y)) / len(phrases(x) | phrases(y)) for x, y in zip(texts, others)]
    assert np.abs(near - exact).max() < 0.2
    assert (fingerprints.fingerprint_pairs(others, others)[0] == b).all()


def test_every_document_meets_its_successor(spark):
    docs = spark.createDataFrame([(i * 7 % 101, f"t{i * 7 % 101}") for i in range(101)], "doc_id long, text string")
    out = docs.transform(fingerprints.with_next).mapInArrow(
        fingerprints._fingerprints, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                    "edited_fingerprint string, near_edited double, near_next double").collect()
    assert len(out) == 101
    for r in out:
        text, after = f"t{r.doc_id}", f"t{(r.doc_id + 1) % 101}"
        half = len(text) // 2
        assert r.edited_sha256 == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()


def test_languages_of_unseen_texts(spark):
    rows = [(i, _prose(i, 30, "abcdefg" if i % 2 else "éèrstuv"), "ab" if i % 2 else "rs", None, None) for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, "ab", None, None), (901, "12 !", None, None, None)], DOCS)
    fitted = language.fit_languages(docs.where("doc_id < 100"))
    got = {r.doc_id: r for r in language.identify(docs, fitted).collect()}
    assert all(got[i].lang_pred == ("ab" if i % 2 else "rs") for i in range(200))
    assert {(got[i].lang_pred, got[i].score) for i in (900, 901)} == {("und", 0.0)}
    strange = spark.createDataFrame([(1, _prose(1, 50, "wxyzjkq"), None, None, None)], DOCS)
    assert language.identify(strange, fitted).first().rejected


def test_few_units_are_exchanged_until_the_size_is_met():
    sizes = np.array([900.0, 400.0, 350.0, 20.0, 10.0])
    shares = np.array([1.0, 0.0, 0.0, 1.0, 0.0])
    mixing._exchange(shares, sizes, 360.0 - shares @ sizes)
    assert shares.sum() == 2 and shares @ sizes == 360
    alone = np.array([1.0])
    mixing._exchange(alone, np.array([5.0]), 2.0)
    assert alone == [1]


def test_mixture_of_small_sources_with_long_documents(spark):
    sizes = [2000, 700, *range(3, 50)]
    docs = spark.createDataFrame([(f"s{k}", 100 * k + i, size + k) for k in range(6) for i, size in enumerate(sizes)],
                                 "source string, unit long, size long")
    plan = mixing.mix_plan(docs).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 0.01 * r.target for r in plan.collect())


def test_labels_are_told_apart_with_the_fewest_errors():
    x, y = np.array([0.0, 0.0, 1.0, 2.0, 6.0, 7.0, 7.0]), np.array([0, 1, 0, 0, 1, 1, 0])
    cut = toxicity._best_cut(x, y)
    errors = lambda c: int(((x >= c) != y).sum())
    assert cut == 4 and errors(cut) == min(map(errors, np.arange(-1, 9, 0.5)))


def test_disguised_toxic_words_are_restored_and_scored(spark):
    # "moron" and "idiot" stand for toxic words.
    rows = [(i, _prose(i, 40) + (" moron idiot " if i % 5 == 0 else " friend ") + _prose(i + 1, 5)) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(texts, texts.join(labels, "doc_id"))
    assert model.restorer.text("m0r0n, i d i o t; mooooron") == "moron, idiot; moron"
    assert model.restorer.texts(["i d 1 o t", "m.0.r.0.n", "m o r o n i d i o t", "1 2 3 4"]) == ["idiot", "moron", "moron idiot", "1 2 3 4"]
    scores = model.score([_prose(999, 40) + " m0r0n 1diot", _prose(998, 40), ""])
    assert scores[0] > 0.5 > scores[1] and scores[2] < 0.5
    kept = {r.doc_id for r in toxicity.without_toxic(texts, labels).collect()}
    assert kept == {i for i in range(400) if i % 5}


def test_tool_calls_are_linked_checked_and_ordered(spark):
    calls = spark.createDataFrame([
        (1, 1, "a", "add", '{"y": 2, "x": 1}', None), (1, 3, "b", "add", '{"x": "1", "z": {"b":1,"a":2}}', "a"),
        (1, 5, "c", "add", '{"x": 1, "y": 1} more', "b"), (1, 7, "d", "none", "{}", "e"), (1, 9, "e", "add", None, "d"),
        (2, 1, "a", "add", '{"x": 1.5, "y": 1}', "a"), (None, 1, "a", "add", "{}", None)],
        "conv_id long, turn int, call_id string, tool string, arguments string, needs string")
    results = spark.createDataFrame([(1, 2, "a", "3"), (1, 4, "b", "error"), (3, 1, "q", "lost"), (1, 8, "a", "again")],
                                    "conv_id long, turn int, call_id string, content string")
    tools = spark.sql("select 'add' tool, array(named_struct('name','x','type','number','required',true), "
                      "named_struct('name','y','type','integer','required',true)) parameters")
    found = tool_calls.link_tool_calls(calls, results, tools).orderBy("result_turn").collect()
    again = found.pop()
    got = {(r.conv_id, r.call_id): r for r in found}
    assert got[1, "a"].message == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert (got[1, "a"].problems, got[1, "a"].level) == ([], 0)
    assert (again.call_id, again.result_turn, again.problems) == ("a", 8, ["repeated result"]) and '"again"' in again.message
    assert got[1, "b"].problems == ["x is no number", "missing y", "unknown z"] and got[1, "b"].level == 1
    assert '"z":{"a":2,"b":1}' in got[1, "b"].message
    assert got[1, "c"].level == 2 and "arguments are no JSON object" in got[1, "c"].problems
    assert got[1, "d"].level is None and got[1, "e"].level is None and got[2, "a"].level is None
    assert got[3, "q"].problems == ["result without call"] and len(got) == 7


def test_token_files_in_blocks(spark, scratch):
    pick = random.Random(1)
    lengths = [pick.choice([0, 1, 5, 300]) for _ in range(200)]
    tokens = np.concatenate([np.append(np.arange(n) % 50, 99) for n in lengths] + [np.arange(4)]).astype("<u2")
    with open(os.path.join(scratch, "tokens.bin"), "wb") as file:
        file.write(tokens.tobytes())
    for block in (64, 1 << 20):
        rows = sorted(token_files.document_tokens(spark, scratch, 99, block_bytes=block).collect(), key=lambda r: r.document)
        assert [r.tokens for r in rows] == lengths + [4] and [r.document for r in rows] == list(range(201))
        assert [r.start for r in rows] == list(np.cumsum([0] + [n + 1 for n in lengths])) and not rows[-1].closed


def test_archives_survive_damage(spark, scratch):
    html = [None, "", "tiny", "tiny", "é" * 60, "é" * 60] + [_prose(k, 200) for k in range(60)]
    pages = spark.createDataFrame([(i, f"http://x.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{scratch}/good")
    rows = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/good").collect()}
    assert len(rows) == len(html) and not any(r.problem for r in rows.values())
    for i, h in enumerate(html):
        r, payload = rows[f"<urn:page:{i}>"], (h or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:4>") if i == 5 else ("response", None))
    with open(next(p for p in glob.glob(f"{scratch}/good/part*")), "rb") as file:
        data = bytearray(file.read())
    data[len(data) // 2] ^= 255
    os.mkdir(f"{scratch}/bad")
    with open(f"{scratch}/bad/a.warc.gz", "wb") as file:
        file.write(data[:-9])
    for part in (3000, 1 << 20):
        found = warc.read_archives(spark, f"{scratch}/bad", part_bytes=part).collect()
        assert sum(r.problem is None for r in found) == len(html) - 2 and sum(r.end - r.begin for r in found) == len(data) - 9


def test_odd_and_empty_tables(spark, odd_docs):
    benchmark = spark.createDataFrame([(1, _prose(1, 20))], "item_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, None), (8, 0)], "doc_id long, toxic int")
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        assert near_duplicates.near_duplicates(docs).count() == n
        assert decontamination.without_benchmark(docs, benchmark).columns == docs.columns
        assert toxicity.without_toxic(docs, labels).columns == docs.columns
        assert mixing.mix_documents(docs).columns == docs.columns
        assert sharding.shard_documents(docs).count() == n
        assert language.identify(docs, language.fit_languages(docs)).count() == n
        assert fingerprints.with_next(docs.select("doc_id", "text")).where("not ahead").count() == n


def test_short_benchmark_items_must_agree_in_all_words(spark):
    items = [_prose(60 + n, n) for n in (9, 10, 11, 12)]
    texts = [f"{_prose(k, 30)} {item} {_prose(k + 9, 30)}" for k, item in enumerate(items)]
    texts += [t.replace(item.split()[4], "other") for t, item in zip(texts, items)] + [items[1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.equal_words) for r in found) == [
        (1, 1, 30, 10), (2, 2, 30, 11), (3, 3, 30, 12), (8, 1, 0, 10)]


def test_a_passage_repeated_ten_thousand_times(spark):
    item = _prose(1, 15)
    docs = spark.createDataFrame([(1, f"{_prose(2, 5)} " + f"{item} " * 10_000)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert [(r.item_id, r.equal_words, r.agreement) for r in found] == [(1, 15, 1.0)]


def test_edited_texts_take_the_next_document_by_exact_id(spark, scratch):
    """Ids beyond 2**53 differ by less than a double tells apart."""
    texts = [None, "", "ß" * 7, "long " * 60_000] + [_prose(k, 20) for k in range(60)]
    ids = [2**60 + i * 17 % 64 for i in range(64)]
    spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, scratch).collect()}
    ordered = sorted(zip(ids, (t or "" for t in texts)))
    assert len(got) == 64
    for (key, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert (got[key].n_chars, got[key].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_reused_call_identifiers_keep_every_call_and_result(spark):
    """A chat, made up for the test, that numbers its calls from 0 again in every turn."""
    pick = random.Random(8)
    calls, results, expected, last = [], [], [], {}
    for turn in range(0, 400, 4):
        for n in range(pick.randint(1, 3)):
            needs = f"call_{n - 1}" if n else None
            calls.append((1, turn + n, f"call_{n}", "t", '{"v":%d}' % (turn + n), needs))
            last[n] = last.get(n, 0) + 1
            answered = pick.random() < 0.8
            if answered:
                results.append((1, turn + 3, f"call_{n}", f"r{turn + n}"))
            text = '{"arguments":{"v":%d},"id":"call_%d","name":"t"' % (turn + n, n)
            expected.append((f"call_{n}", last[n], n, text + (',"result":"r%d"}' % (turn + n) if answered else "}")))
    pick.shuffle(calls)
    tools = spark.sql("select 't' tool, array(named_struct('name','v','type','integer','required',true)) parameters")
    args = (spark.createDataFrame(calls, "conv_id long, turn int, call_id string, tool string, arguments string, needs string"),
            spark.createDataFrame(results, "conv_id long, turn int, call_id string, content string"))
    got = tool_calls.link_tool_calls(*args, tools).collect()
    assert sorted((r.call_id, r.use, r.level, r.message) for r in got) == sorted(expected)
    assert tool_calls.link_tool_calls(*(a.limit(0) for a in args), tools).collect() == []
