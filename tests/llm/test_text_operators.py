"""Operators that work on each text alone, against the tokenizer library and plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapline.llm import bpe, quality, token_store
from lapline.llm.contamination import SIMILARITY, ItemIndex, benchmark_passages
from lapline.llm.personal_data import find_personal_data, redact, with_spans
from lapline.llm.text import shingle_hashes, word_hashes
from lapline.llm.token_counts import token_count

#: Texts with odd forms, made up for these tests.
TEXTS = [
    None, "", " ", "\n", "One day, the ship sailed.", "  two  spaces \n\n and lines\n", "été ΣΑΣ ΟΔΟΣ İstanbul ﬁ ẞ",
    "don't we'LL 12345 ½ 日本語 😀", "a\tb\x1cc\x85d e", "before <|endoftext|>x<|startoftext|> after", "ha" * 3000, "aaa aaaa aaaaa " * 50,
]


def vocabulary(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept out") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, spans string").repartition(3)


def test_encoding_matches_the_library_and_decodes(docs):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = docs.select("text", bpe.encode(F.col("text"), path).alias("ids"), token_count(F.col("text"), path).alias("n"))
    for row in rows.withColumn("decoded", bpe.decode(F.col("ids"), path)).collect():
        expected = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == expected
        assert row["n"] == len(expected)
        assert row["decoded"] == library.decode(expected, skip_special_tokens=False)


def test_token_store_gives_back_every_document(spark, docs, tmp_path):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    token_store.write_tokens(docs, str(tmp_path / "store"), path, end_id=2, shards=3)
    store = spark.read.parquet(str(tmp_path / "store"))
    rows = sorted(token_store.read_documents(store).collect(), key=lambda r: r["start"])
    start, sought = 0, 0
    for row in rows:
        ids = np.array([*library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
        sought += int((ids == 2).sum())
    assert [r["doc_id"] for r in rows] == sorted([*range(len(TEXTS)), 4])
    assert token_store.find_token(store, 2).count() == sought


def test_wavelet_matrix_answers_as_a_plain_list_does():
    ids = np.random.default_rng(0).integers(0, 40, 3000)
    matrix = token_store.WaveletMatrix.build(ids, 6)
    assert (matrix.unpack() == ids).all()
    assert all(matrix.access(i) == ids[i] for i in range(0, 3000, 41))
    assert matrix.count(7, 1234) == (ids[:1234] == 7).sum()
    assert (matrix.locate(7) == np.flatnonzero(ids == 7)).all()
    assert matrix.count(63) == matrix.count(64) == len(matrix.locate(50)) == 0


#: The plain forms of personal data, searched for by Python.
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_form(text: str) -> list[tuple[int, int, str]]:
    found = []
    for place, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            holds = {"email": True, "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}
            if holds.get(kind, kind == "ip" and all(int(p) < 256 for p in m[0].split("."))):
                found.append((m.start(), place, m.end(), kind))
    return [(a, b, k) for a, _, b, k in sorted(found)]


def test_personal_data_by_form_and_by_context(spark):
    # All persons, numbers and addresses are made up for this test.
    texts = [f"word{i} é please call me on +1 (555) 010-{1000 + i} today" for i in range(12)]
    texts += ["filler then call me on 0555/0101234. Bye", "a@b.c_d@e.f x@y@z.com 1.2.3.4.5.6.7.8 999.1.1.1 4111 1111 1111 1111", "\x01 4111-1111-1111-1111 +12"]
    texts += [None, "", "9" * 5000, "a" * 5000, "1.1." * 2000 + "1", "x@" * 3000, "+1" + " " * 3000, "5 " * 3000]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    rows = with_spans(docs).withColumn("clean", redact(F.col("text"), F.col("spans"))).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert [(s["start"], s["end"], s["kind"]) for s in row["spans"] if s["by_form"]] == by_form(row["text"] or "")
    clean = {r["doc_id"]: r["clean"] for r in rows}
    assert clean[12] == "filler then call me on <phone>. Bye"
    assert clean[0] == "word0 é please call me on <phone> today"
    assert clean[15] is None
    assert find_personal_data(docs.limit(0)).count() == 0


def redacted(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = with_spans(docs).select("doc_id", redact(F.col("text"), F.col("spans")).alias("clean")).collect()
    return [r["clean"] for r in sorted(rows)]


def test_phone_numbers_with_spaces_are_replaced_whole(spark):
    # All numbers are made up for this test.
    known = [f"please call me on +1 (555) 010-{1000 + i} today" for i in range(40)]
    numbers = ["0555 010 1234", "(0555) 010 1234", "0555 010-1234", "0555.010.1234", "(0555)-010 12 34", "tel:0555 010 1234", "0555/0101234"]
    texts = [f"call me on {n}{end}" for n, end in zip(numbers, [". 5 of us", ", bye", " 5pm", " or", "", "!", " x"])]
    assert redacted(spark, known + texts)[40:] == [
        f"call me on <phone>{end}" for end in [". 5 of us", ", bye", " 5pm", " or", "", "!", " x"]
    ]


def test_found_numbers_lend_trust_to_further_patterns(spark):
    # All numbers are made up for this test.
    texts = [f"please call me on +1 (555) 010-{1000 + i} today" for i in range(60)]
    texts += [f"{words} 0555/010{1000 + i} today" for i in range(9) for words in ("call me on", "or simply dial")]
    assert redacted(spark, [*texts, "or simply dial 0555/0109999 today"])[-1] == "or simply dial <phone> today"


def test_only_valid_numbers_are_seeds(spark):
    # All numbers are made up for this test; the order numbers fail the card checksum.
    texts = [f"please ring me at +44 7911 1{23000 + i} today" for i in range(30)]
    texts += [f"please ring me at +1 (555) 010-{1000 + i} today" for i in range(30)]
    orders = [n for n in range(4000_0000_0000, 4000_0000_0060) if not luhn(str(n))]
    texts += [f"about order number {n} today" for n in orders]
    clean = redacted(spark, [*texts, "please ring me at 0555/0101234 today", "about order number 77-12 today"])
    assert clean[-2:] == ["please ring me at <phone> today", "about order number 77-12 today"]
    assert clean[60:-2] == texts[60:]


def test_quality_model_separates_held_out_texts(spark):
    prose = "The old harbour was quiet, and boats lay under the hill until morning. "
    good = [(i, prose[i % 30 :] + prose * (1 + i % 5)) for i in range(300)]
    bad = [(300 + i, "buy$$$ now*** | win### " * (3 + i % 9)) for i in range(60)]
    docs = spark.createDataFrame([*good, *bad, (999, None), (998, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 360, 2)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("s")).collect()}
    assert min(scores[i] for i in range(300)) > 0.3 > max(scores[i] for i in range(300, 360))
    assert 0 <= scores[999] == scores[998] <= 1
    assert quality.train(docs, labels.limit(0)) is quality.UNDECIDED


def test_benchmark_passages_are_found_where_they_stand(spark):
    words = lambda seed, n: [hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[:6] for i in range(n)]
    items = [(1, " ".join(words("a", 40))), (2, " ".join(words("b", 4))), (3, None), (4, "")]
    inside = [*words("x", 57), *words("A", 0), *words("a", 40), *words("y", 90)]
    edited = [*words("a", 38), "other", "end"]
    docs = [(1, " ".join(inside)), (2, " ".join(inside).upper()), (3, " ".join(edited)), (4, " ".join([*words("z", 3), *words("b", 4)])), (5, " ".join(words("q", 900))), (6, None), (7, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r["doc_id"]: r["p"] for r in frame.select("doc_id", benchmark_passages(F.col("text"), table).alias("p")).collect()}
    assert [[p["item_id"] for p in found[i]] for i in range(1, 8)] == [[1], [1], [1], [2], [], [], []]
    assert found[1][0]["first_word"] == 57 and found[1][0]["similarity"] == 1
    assert frame.select(F.size(benchmark_passages(F.col("text"), table.limit(0))).alias("n")).agg(F.sum("n")).first()[0] == 0


def most_similar(text: str, item: str) -> tuple[float, int]:
    """Similarity and start of the best among all passages of the text."""
    words, wanted = word_hashes(text), Counter(shingle_hashes(word_hashes(item)).tolist())
    best = (0.0, 0)
    for start in range(len(words)):
        for end in range(start + 1, min(start + 2 * wanted.total() + 4, len(words)) + 1):
            have = Counter(shingle_hashes(words[start:end]).tolist())
            shared = (have & wanted).total()
            best = max(best, (shared / (have.total() + wanted.total() - shared), -start))
    return best[0], -best[1]


def test_edited_benchmark_passages_are_found_as_by_brute_force():
    # Items and texts are random words made up for this test; the last item repeats a few words.
    random = np.random.default_rng(5)
    words = lambda n, of=10**6: [f"w{i}" for i in random.integers(0, of, n)]
    items = [words(n) for n in (16, 24, 40, 48, 51, 55, 59, 100)] + [words(40, 2)]
    texts = []
    for item in items:
        middle = len(item) // 2
        edits = [
            [*item[:middle], "new", *item[middle + 1 :]],
            [*item[:middle], "new", *item[middle:]],
            [*item[:middle], "new", "words", *item[middle:]],
            [*item[:middle], *item[middle + 1 :]],
            [*item[:middle], *item[middle + 5 :]],
            [*item[: middle // 2], "new", *item[middle // 2 + 1 : middle], "new", *item[middle + 1 :]],
        ]
        texts += [" ".join([*words(7), *edit, *words(9)]) for edit in edits]
    found = ItemIndex([(i, " ".join(item)) for i, item in enumerate(items)]).search(texts)
    similar = 0
    for number, (text, passages) in enumerate(zip(texts, found)):
        similarity, start = most_similar(text, " ".join(items[number // 6]))
        expected = [{"item_id": number // 6, "similarity": similarity, "first_word": start}] if similarity >= SIMILARITY else []
        assert passages == expected
        similar += len(expected)
    assert similar > 25
