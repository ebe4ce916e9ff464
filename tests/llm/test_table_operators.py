"""Operators that compare rows with each other, against brute force on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapline.llm import similar_sets
from lapline.llm.nearest import top_matches
from lapline.llm.revisits import resolve_revisits
from lapline.llm.sharding import shard_documents
from lapline.llm.similar_sets import similar, similar_components, text_set


@pytest.mark.parametrize("members", [similar_sets.MEMBERS, 3])
def test_similar_components_match_brute_force(spark, monkeypatch, members):
    monkeypatch.setattr(similar_sets, "MEMBERS", members)
    rng = random.Random(3)
    texts: list[str | None] = [None, "", "one", "One", "a b c", "A  b\tc", "a b c d e", "a b c d e f"]
    common = [f"c{i}" for i in range(40)]
    for family in range(25):
        base = [f"w{family}-{i}" for i in range(rng.randint(3, 160))] + (common if family % 3 == 0 else [])
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"x{rng.random()}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(10 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [text_set(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a) and len(sets[j]) and similar(a, sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    rows = {r["doc_id"]: r for r in similar_components(docs.repartition(4)).collect()}
    assert [rows[10 * i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[10 * i]["component_id"] for i in range(len(texts))] == [10 * x for x in label]


def test_large_groups_are_compared_in_rows_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "MEMBERS", 50)
    # Set i has label i below 120; all others are one component.
    apart = spark.range(1000).selectExpr("1L as group", "id as set", "least(id, 120) as label")
    sets = spark.range(1000).selectExpr("id as set", "10L as n_shingles", "cast('12345678' as binary) as sketch")
    blocks = [r["members"] for r in similar_sets._blocks(apart, sets).collect()]
    assert max(map(len, blocks)) < 200
    pairs = {(a["set"], b["set"]) for block in blocks for a in block if a["sought"] for b in block if b["with"]}
    assert pairs == {(a, b) for a in range(120) for b in range(1000)}


def test_unlinked_near_copies_name_fewer_pairs_than_sets(spark):
    # All sets of a block look similar, and each is a component of its own.
    apart = spark.range(300).selectExpr("1L as group", "id as set", "id as label")
    sets = spark.range(300).selectExpr("id as set", "10L as n_shingles", "cast('12345678' as binary) as sketch")
    pairs = similar_sets._blocks(apart, sets).mapInArrow(similar_sets._neighbours, "a long, b long").collect()
    assert len(pairs) == 299
    assert {n for pair in pairs for n in pair} == set(range(300))


def test_near_copies_at_the_limit_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "TEXTS", 20)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(120):  # made-up copies, many of them just too different from all others
        copy = list(base)
        for i in rng.sample(range(150), rng.randint(1, 6)):
            copy[i] = f"x{rng.random()}"
        texts.append(" ".join(copy))
    sets = [text_set(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if similar(a, sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert 10 < len(set(label)) < 110
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in similar_components(docs).collect()}
    assert [found[i] for i in range(len(texts))] == label


def test_similar_components_of_an_empty_table(spark):
    assert similar_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_top_matches_are_exact(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(700, 8)).round(1))]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (None, [9.0] * 8)]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>")
    whole = np.floor(np.array([v for _, v in vectors]) * 256).astype(int)
    got = sorted(tuple(r) for r in top_matches(table, F.col("vec_id") % 50 == 0).collect())
    expected = []
    for q in range(0, 700, 50):
        order = sorted((-int(whole[q] @ whole[i]), i) for i in range(700) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)]
    assert got == expected
    assert top_matches(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_equal_texts_share_a_shard_wherever_one_has_room(spark):
    # Made-up texts: groups of 60, 200 and 5000 equal rows among 9000 different ones; a shard holds about 900 rows.
    texts = ["copied line"] * 60 + ["another copied line"] * 200 + ["very common line"] * 5000 + [f"text number {i} of its own" for i in range(9000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = {r["doc_id"]: r["shard"] for r in shard_documents(docs).collect()}
    shards_of = defaultdict(set)
    for i, text in enumerate(texts):
        shards_of[text].add(placed[i])
    assert {len(found) for text, found in shards_of.items() if text != "very common line"} == {1}
    assert len(shards_of["very common line"]) > 5
    rows = Counter(placed.values())
    assert max(rows.values()) < 1.1 * min(rows.values())


def test_a_callers_token_counts_are_evened_out(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "IF(id % 10 = 0, 1000, 1) AS n")
    placed = shard_documents(docs, 8, tokens=F.col("n")).join(docs, "doc_id").groupBy("shard").agg(F.sum("n").alias("n")).collect()
    assert max(r["n"] for r in placed) < 1.05 * min(r["n"] for r in placed)


def test_shards_are_even_with_a_third_of_all_rows_alike(spark):
    rows = [(i, "the same text again" if i % 3 == 0 else f"text {i} " + "x" * (i % 97), i) for i in range(30_000)]
    docs = spark.createDataFrame([*rows, (30_000, None, 0), (30_001, "", 0)], "doc_id long, text string, size long")
    shards = shard_documents(docs).groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    sizes = [r["size"] for r in shards]
    assert len(shards) == 16 and max(sizes) < 1.02 * min(sizes)
    assert all(r["n"] == r["slots"] == r["last"] + 1 for r in shards)
    assert shard_documents(docs.limit(0)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    # A made-up crawl history.
    at = lambda day, hour=0: datetime(2024, 1, day, hour)
    page, other = "http://www.Example.com:80/a/?utm_source=x&b=2&a=1#top", "https://example.com/a?a=1&b=2"
    rows = [
        ("r1", page, at(1), "response", 200, {"ETag": '"1"', "Content-Type": "text/html"}),
        ("r2", other, at(3), "response", 200, {"etag": 'W/"2"', "Vary": "old"}),
        ("gone", page, at(4), "response", 404, {}),
        ("v1", other, at(2), "revisit", 304, {"ETag": '"1"', "Date": "now", "Content-Type": "other"}),
        ("v2", page, at(9), "revisit", 304, {"ETag": '"2"', "Vary": "new"}),
        ("v3", page, at(9), "revisit", 304, {"ETag": '"1"'}),
        ("v4", page, at(9, 5), "revisit", 304, None),
        ("v5", page, at(1), "revisit", 304, {"ETag": '"1"'}),
        ("v6", None, at(9), "revisit", 304, {}),
    ]
    records = spark.createDataFrame(rows, "record_id string, url string, captured_at timestamp, kind string, status int, headers map<string,string>")
    found = {r["record_id"]: r for r in resolve_revisits(records).collect()}
    assert {k: (r["outcome"], r["response_id"]) for k, r in found.items()} == {
        "v1": ("resolved", "r1"), "v2": ("resolved", "r2"), "v3": ("changed", None),
        "v4": ("unchecked", None), "v5": ("no response", None), "v6": ("no response", None),
    }
    assert found["v1"]["headers"] == {"etag": '"1"', "date": "now", "content-type": "text/html"}
    assert found["v2"]["headers"] == {"etag": '"2"', "vary": "new"}
    assert resolve_revisits(records.limit(0)).count() == 0


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(8)
    sizes = [1, 40, 130, 500, 520, 5000]
    sets = [np.unique(rng.integers(0, 2**63, n).astype(np.uint64)) for n in sizes]
    near = [np.unique(np.append(s[len(s) // 9 :], rng.integers(0, 2**63, 3).astype(np.uint64))) for s in sets]
    pairs = [(a, b) for a in [*sets, *near] for b in [*sets, *near]]
    least = similar_sets.least_different([similar_sets.sketch(a) for a, _ in pairs], [similar_sets.sketch(b) for _, b in pairs])
    assert all(n <= len(np.setxor1d(a, b)) for n, (a, b) in zip(least, pairs))
    # Unrelated sets of equal size are ruled out at any size.
    other = [np.unique(rng.integers(0, 2**63, n).astype(np.uint64)) for n in sizes[1:]]
    apart = similar_sets.least_different([similar_sets.sketch(s) for s in sets[1:]], [similar_sets.sketch(s) for s in other])
    assert all(7 * n > len(a) + len(b) for n, a, b in zip(apart, sets[1:], other))
