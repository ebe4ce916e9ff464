"""The trie over conversations against plain Python, cut into chunks of several sizes."""

from __future__ import annotations

import random

import pytest

from lapline.llm import conversation_trie as trie
from plain_trie import trie_rows

TURNS = "conv_id long, turn int, role string, text string"


def rows_of(result) -> list[tuple]:
    return sorted((tuple(r) for r in result.collect()), key=repr)


@pytest.mark.parametrize("chunk_bytes", [trie.CHUNK_BYTES, 90])
def test_openings_match_plain_python(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(trie, "CHUNK_BYTES", chunk_bytes)
    # All turns are made up for this test. Many conversations share openings, some are equal, one is long.
    rng = random.Random(7)
    talks = {i: [("user", f"first {rng.randrange(3)}")] * (i % 9 > 0) for i in range(160)}
    for i, talk in talks.items():
        talk += [(rng.choice(["user", "assistant", ""]), f"say  {rng.randrange(3)}\tnow" * rng.randrange(3)) for _ in range(rng.randrange(4))]
    talks |= {i: [("user", "hello there")] for i in range(200, 290)} | {300: [("user", "on and on")] * 90, 301: [("user", "on and on")] * 40}
    talks |= {400 + i: [("user", f"one of many {i}")] for i in range(300)}
    table = [(c, t, role or None, text or None) for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    rng.shuffle(table)
    turns = spark.createDataFrame([*table, (None, 1, "user", "no conversation")], TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert rows_of(trie.conversation_trie(turns, ids)) == trie_rows(talks)


def test_turns_without_number_come_first_and_repeated_rows_count(spark):
    # Made-up turns.
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 1, "user", "b"), (1, 1, "user", "b"), (2, 5, "user", "a")]
    expected = trie_rows({1: [("user", t) for t in "abbc"], 2: [("user", "a")]})
    turns = spark.createDataFrame([(*r, "kept out") for r in rows], TURNS + ", n_convs string")
    assert rows_of(trie.conversation_trie(turns)) == expected


def test_an_empty_table_has_no_openings(spark):
    assert trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_tree_nodes_grow_through_all_layouts():
    root = trie.Node(b"")
    keys = [bytes([b, 7, b]) for b in random.Random(1).sample(range(256), 256)]
    for count, key in enumerate(keys, 1):
        root.insert(key, count)
        assert all(root.child(k[0]).entry == n for n, k in enumerate(keys[:count], 1))
        assert all(root.child(k[0]) is None for k in keys[count:])
