"""Count tokens of a word-level BPE vocabulary without merging most words.

In a vocabulary with word ends, many whole words are single tokens. Which ones
is settled once, before any text is read: every vocabulary entry that ends a
word is run through the merges, and those that come out as one token form the
shortcut table. A word found there counts as one token; only the rest go
through the merge rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapline.llm.text import pieces, read_vocabulary

#: Pieces remembered by one Python worker; about 150 MB at most.
CACHE_PIECES = 1_000_000


def whole_tokens(spec: str) -> frozenset[str]:
    """The words that the vocabulary encodes alone as one token, in its byte alphabet."""
    tokenizer = Tokenizer.from_str(spec)
    suffix = tokenizer.model.end_of_word_suffix
    if not suffix:
        raise ValueError("the vocabulary has no word ends, so no word is known to be one token")
    words = (entry.removesuffix(suffix) for entry in tokenizer.get_vocab(with_added_tokens=False) if entry.endswith(suffix))
    return frozenset(word for word in words if word and len(tokenizer.model.tokenize(word)) == 1)


class PieceCounts(dict):
    """Tokens of each text piece without white space, worked out when first asked for."""

    def __init__(self, spec: str, whole: frozenset[str]):
        super().__init__({"": 0})
        self.tokenizer = Tokenizer.from_str(spec)
        self.whole = whole
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHE_PIECES:
            self.clear()
            self[""] = 0
        tokenizer = self.tokenizer
        if any(s in piece for s in self.special):
            count = len(tokenizer.encode(piece, add_special_tokens=False).ids)
        else:
            if piece.isascii() and piece.isalpha():
                words = [piece.lower()]
            else:
                words = [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(piece))]
            count = sum(1 if w in self.whole else len(tokenizer.model.tokenize(w)) for w in words)
        self[piece] = count
        return count


@lru_cache(maxsize=2)
def _worker_counts(spec: str, whole: frozenset[str]) -> PieceCounts:
    return PieceCounts(spec, whole)


def token_count(text: Column, vocabulary_path: str) -> Column:
    """Number of tokens of each text; NULL and empty texts have none.

    ``vocabulary_path`` names a ``tokenizers`` JSON file of a lower-casing BPE
    vocabulary with word ends that drops white space. The file is read here,
    once, so the executors need not have it. Special strings inside a text
    count as the library counts them; none are added.
    """
    spec = read_vocabulary(vocabulary_path)
    whole = whole_tokens(spec)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = _worker_counts(spec, whole)
        for batch in batches:
            yield pa.array([sum(map(counts.__getitem__, pieces(t))) for t in batch.to_pylist()], pa.int64())

    return count(F.coalesce(text, F.lit("")))
