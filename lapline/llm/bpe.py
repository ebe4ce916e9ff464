"""Encode and decode text with a word-level BPE vocabulary, in linear time.

Encoding never runs the merge loop. An Aho-Corasick automaton finds every
vocabulary entry inside a word in one pass. The encoder then takes the longest
entry at each place, provided that it may stand beside the one before it, and
steps back to a shorter one at a dead end. Two tokens may stand side by side
if the merge rules, run over both, would never join across their border; these
answers are kept in a pair table. A sequence whose neighbours all agree is
exactly what the merge loop gives, so each place in a word is reached once.

Decoding looks each id up in a table of all token texts, which is part of the
query's plan, so that it needs no Python.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from lapline.llm.text import pieces, read_vocabulary

#: Text pieces and token pairs remembered by one Python worker; about 150 and 25 MB at most.
CACHE_PIECES, CACHE_PAIRS = 800_000, 200_000
#: Longer pieces are rare and not remembered, so the memory has a bound in bytes, too.
CACHED_LENGTH = 40
#: Stands for the end of a word inside the encoder; not in the byte alphabet.
_END = "\n"


def byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def lower(text: str) -> str:
    """Composed lower-case text. Letters are lowered one by one: a sigma at a word's end stays the common one."""
    return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class PairTable(dict):
    """Whether the merge rules leave two neighbouring tokens apart, worked out when first asked for."""

    def __init__(self, rank: dict[tuple[int, int], int], parts: dict[int, tuple[int, int, int]]):
        super().__init__()
        self.rank, self.parts = rank, parts

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= CACHE_PAIRS:
            self.clear()
        answer = self[pair] = self._stay_apart(self._border(pair[0], 1), self._border(pair[1], 0))
        return answer

    def _border(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols at one edge of a token from smallest to whole, each with the rank of the merge that ends it."""
        chain: list[tuple[int, float]] = [(token, math.inf)]
        while token in self.parts:
            *halves, rank = self.parts[token]
            token = halves[side]
            chain.append((token, rank))
        return chain[::-1]

    def _stay_apart(self, lefts: list[tuple[int, float]], rights: list[tuple[int, float]]) -> bool:
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            joined = self.rank.get((a, b), math.inf)
            if joined < a_ends and joined <= b_ends and joined < math.inf:
                return False
            if a_ends == b_ends == math.inf:
                return True
            if a_ends <= b_ends:  # of equal merges the left one runs first
                i += 1
            else:
                j += 1


class WordBpe:
    """The encoder of one ``tokenizers`` JSON file."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix:
            raise ValueError("only BPE vocabularies with word ends are supported")
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        splits = [p for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.word_pattern = regex.compile(splits[0]["pattern"]["Regex"])
        self.to_alphabet = dict(enumerate(byte_alphabet()))

        marked = lambda entry: entry.removesuffix(suffix) + _END if entry.endswith(suffix) else entry
        ids = {marked(entry): i for entry, i in model["vocab"].items() if entry not in self.special}
        self.length = {i: len(entry) for entry, i in ids.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ranks: dict[tuple[int, int], int] = {}
        made_of: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = ids[marked(left)], ids[marked(right)]
            ranks.setdefault(pair, rank)
            made_of.setdefault(ids[marked(left + right)], (*pair, rank))
        self.automaton = ahocorasick.Automaton()
        for entry, i in ids.items():
            if i in made_of or len(entry.removesuffix(_END)) == 1:
                self.automaton.add_word(entry, (i, len(entry) - 1))
        self.automaton.make_automaton()
        #: The next shorter entry that a token begins with, or None.
        self.shorter: dict[int, int | None] = {}
        for entry, i in ids.items():
            begins = (entry[:n] for n in range(len(entry) - 1, 0, -1))
            self.shorter[i] = next((ids[b] for b in begins if b in self.automaton), None)
        self.agree = PairTable(ranks, made_of)

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word in the byte alphabet."""
        word += _END
        longest: list[int | None] = [None] * len(word)
        for end, (token, reach) in self.automaton.iter(word):
            longest[end - reach] = token  # of the matches from one place, the longest ends last
        agree, length, shorter = self.agree, self.length, self.shorter
        at, size, path = 0, len(word), []
        while at < size:
            token = longest[at]
            while token is None or path and not agree[path[-1], token]:
                if token is None:  # nothing fits here, so the token before must be shorter
                    if not path:
                        raise ValueError(f"the vocabulary cannot write {word!r}")
                    token = path.pop()
                    at -= length[token]
                token = shorter[token]
            path.append(token)
            at += length[token]
        return path

    def encode(self, piece: str) -> list[int]:
        """Token ids of a text; special strings in it become their own ids."""
        parts = self.special_pattern.split(piece) if self.special_pattern else [piece]
        ids: list[int] = []
        for part in parts:
            if part in self.special:
                ids.append(self.special[part])
                continue
            ids += self.encode_lowered(lower(part))
        return ids

    def encode_lowered(self, text: str) -> list[int]:
        """Token ids of a text without special strings that :func:`lower` has been through."""
        return [i for word in self.word_pattern.findall(text) for i in self.encode_plain(word)]

    def encode_plain(self, word: str) -> list[int]:
        """Token ids of one word in lower case."""
        return self.encode_word(word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.to_alphabet))


class PieceIds(dict):
    """Ids of each lower-case text piece as 32-bit integers in one byte string, worked out when first asked for."""

    #: Letters of Latin-1 and punctuation, which are always words of their own.
    plain = re.compile(r"([a-z\u00df-\u00f6\u00f8-\u00ff]+)([.,;:!?]*)")

    def __init__(self, spec: str):
        super().__init__()
        self.bpe = WordBpe(spec)
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        parts = self.plain.fullmatch(piece)
        if parts and parts[2]:
            return self[parts[1]] + self[parts[2]]
        ids = self.older.pop(piece, None)
        if ids is None:
            ids = array("i", self.bpe.encode_plain(piece) if parts else self.bpe.encode_lowered(piece)).tobytes()
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHE_PIECES // 2:  # what is not asked for again before the next time goes
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """Ids of a whole text. One with special strings is encoded without remembering its pieces."""
        if any(special in text for special in self.bpe.special):
            return array("i", self.bpe.encode(text)).tobytes()
        return b"".join(map(self.__getitem__, pieces(lower(text))))


@lru_cache(maxsize=1)
def _worker_ids(spec: str) -> PieceIds:
    return PieceIds(spec)


def encode(text: Column, vocabulary_path: str) -> Column:
    """Token ids of each text as an array; NULL and empty texts give an empty array.

    ``vocabulary_path`` names a ``tokenizers`` JSON file of a lower-casing BPE
    vocabulary with word ends that drops white space. No tokens are added.
    """
    spec = read_vocabulary(vocabulary_path)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = _worker_ids(spec)
        for batch in batches:
            rows = [ids.of_text(t.as_py()) for t in batch]
            ends = np.concatenate([[0], np.cumsum([len(r) // 4 for r in rows])]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(rows), np.int32))

    return encoded(F.coalesce(text, F.lit("")))


def decode(ids: Column, vocabulary_path: str) -> Column:
    """The text that token ids stand for: vocabulary entries joined by one space, special ones included.

    NULL and empty arrays give an empty text.
    """
    data = json.loads(read_vocabulary(vocabulary_path))
    texts = {i: entry for entry, i in data["model"]["vocab"].items()} | {t["id"]: t["content"] for t in data["added_tokens"]}
    # One constant of a few hundred KB, which Spark cuts into the table once.
    table = F.split(F.lit("\0".join(texts.get(i, "") for i in range(max(texts) + 1))), "\0")
    return F.coalesce(F.array_join(F.transform(ids, lambda i: F.get(table, i)), " "), F.lit(""))
