"""Dataset proofs against a tree built in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapline.llm import manifest
from plain_manifest import manifest_rows

COLUMNS = ["doc_id", "lang", "text"]


def proved(docs, **options) -> list[tuple]:
    rows = manifest.prove(docs.withColumn("digest", manifest.row_digest(*COLUMNS)), **options)
    folded = manifest.folded_root(F.col("digest"), F.col("proof"))
    found = rows.select("doc_id", "digest", "subroot", "root", manifest.proof_digests(F.col("proof")), folded.alias("folded"), "root").collect()
    assert all(r[5] == r[6] for r in found)
    return sorted(tuple(r[:5]) for r in found)


@pytest.mark.parametrize("levels", [manifest.LEVELS, 1])
def test_proofs_match_plain_python(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rng = random.Random(5)
    langs = ["en"] * 6 + ["de", None, "", "ä", "Z"] + [f"l{i}" for i in range(9)]
    rows = [(i * 3, rng.choice(langs), rng.choice([None, "", "é", f"text {i}"])) for i in range(900)]
    rows += [(5000, "alone", "x"), (5001, "twice", "same"), (5001, "twice", "same")]
    docs = spark.createDataFrame([(*r, "kept out") for r in rng.sample(rows, len(rows))], "doc_id long, lang string, text string, root string")
    assert proved(docs.repartition(4)) == manifest_rows(rows)


def test_chosen_rows_are_proved_with_the_fewest_nodes(spark):
    rows = [(i, "en", f"text {i}") for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert proved(docs, wanted=F.col("row.doc_id").isin(3, 4, 500)) == [r for r in manifest_rows(rows) if r[0] in (3, 4, 500)]
    assert manifest.missing_nodes(np.arange(700), 700) == []
    # Leaves 0 to 7 give node 0 of the next level, so only its seven neighbours and those above are needed.
    assert manifest.missing_nodes(np.arange(8), 100) == [(1, i) for i in range(1, 8)] + [(2, 1)]


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    changed = manifest.prove(docs).withColumn("digest", F.when(F.col("doc_id") % 5 == 0, F.sha2(F.lit("other"), 256)).otherwise(F.col("digest")))
    ids = changed.where(manifest.folded_root(F.col("digest"), F.col("proof")) != F.col("root")).select("doc_id").collect()
    assert sorted(r[0] for r in ids) == list(range(0, 50, 5))
    assert manifest.prove(docs.limit(0)).count() == 0
