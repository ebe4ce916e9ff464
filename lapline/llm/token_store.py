"""Token ids of a corpus in files that answer questions without being unpacked.

A store is a folder of Parquet files, one for each shard of the document ids'
range. A shard is a run of blocks, and each block holds a wavelet matrix: the
ids' bits, highest first, in planes that are reordered after every bit so that
zeros come before ones. With a count of ones kept for every few words of a
plane, one id can be read, counted or located by touching one place per plane.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapline.llm.bpe import byte_alphabet
from lapline.llm.text import read_vocabulary

#: A block is closed once it holds this many ids; a document is never split.
BLOCK_TOKENS = 1_000_000
#: Bits between two stored counts of ones.
STEP = 512
#: Text pieces remembered by one Python worker.
CACHE_PIECES = 1_500_000
_BLOCK = "shard int, block int, n long, bits int, planes binary, ones binary, doc_ids array<long>, lengths array<long>"


class WaveletMatrix:
    """Bit planes over a sequence of ids below ``2 ** bits``."""

    def __init__(self, n: int, planes: np.ndarray, ones: np.ndarray):
        self.n, self.planes, self.ones = n, planes, ones
        self.zeros = [n - int(counts[-1]) for counts in ones]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        steps = -(-len(ids) // STEP)
        planes = np.zeros((bits, steps * STEP // 8), np.uint8)
        ones = np.zeros((bits, steps + 1), np.uint32)
        for level in range(bits):
            bit = (ids & ids.dtype.type(1 << (bits - 1 - level))).astype(bool)
            packed = np.packbits(bit)
            planes[level, : len(packed)] = packed
            np.cumsum(np.bitwise_count(planes[level].reshape(steps, STEP // 8)).sum(axis=1), out=ones[level, 1:])
            ids = np.concatenate([ids.take(np.flatnonzero(~bit)), ids.take(np.flatnonzero(bit))])
        return cls(len(ids), planes, ones)

    def rank(self, level: int, at: int) -> int:
        """Ones before a place of a plane."""
        step, rest = divmod(at, STEP)
        start = step * STEP // 8
        return int(self.ones[level, step]) + int(np.unpackbits(self.planes[level, start : start + -(-rest // 8)], count=rest).sum())

    def access(self, at: int) -> int:
        """The id at a place."""
        value = 0
        for level in range(len(self.planes)):
            before = self.rank(level, at)
            bit = self.planes[level, at // 8] >> (7 - at % 8) & 1
            value = value << 1 | int(bit)
            at = self.zeros[level] + before if bit else at - before
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before ``end`` lie after the last plane."""
        begin = 0
        for level in range(len(self.planes)):
            first, last = self.rank(level, begin), self.rank(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                begin, end = self.zeros[level] + first, self.zeros[level] + last
            else:
                begin, end = begin - first, end - last
        return begin, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of an id before ``end``."""
        if value < 0 or value >> len(self.planes):
            return 0
        begin, end = self._range(value, self.n if end is None else end)
        return end - begin

    def locate(self, value: int) -> np.ndarray:
        """All places of an id, ascending: followed back through the planes."""
        if not self.count(value):
            return np.zeros(0, np.int64)
        at = np.arange(*self._range(value, self.n))
        for level in reversed(range(len(self.planes))):
            bit = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            one = value >> (len(self.planes) - 1 - level) & 1
            at = np.flatnonzero(bit)[at - self.zeros[level]] if one else np.flatnonzero(~bit)[at]
        return at

    def unpack(self) -> np.ndarray:
        """All ids in order."""
        bits = len(self.planes)
        ids = np.zeros(self.n, np.uint16 if bits <= 16 else np.uint32)
        for level in reversed(range(bits)):
            bit = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~bit)] = ids[: self.zeros[level]]
            above[np.flatnonzero(bit)] = ids[self.zeros[level] :] | ids.dtype.type(1 << (bits - 1 - level))
            ids = above
        return ids


class PieceIds(dict):
    """Ids of each text piece that follows a space, as bytes, worked out by the library when first asked for.

    In a byte-level vocabulary that glues a space to the word after it, no
    token reaches over a border between a word and a space, so a text's pieces
    can be encoded one by one. Pieces that begin or end with white space have
    no such border and are None.
    """

    #: Letters of Latin-1 and punctuation: two words for the merges, whatever stands beside them.
    plain = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,;:!?]*)")

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.merge = self.tokenizer.model.tokenize
        self.to_alphabet = str.maketrans(dict(enumerate(byte_alphabet())))

    def __missing__(self, piece: str) -> bytes | None:
        if len(self) >= CACHE_PIECES:
            self.clear()
        if not piece or piece[0].isspace() or piece[-1].isspace():
            packed = None
        elif not (parts := self.plain.fullmatch(piece)):
            packed = self._whole(" " + piece)
        elif parts[2]:
            packed = self[parts[1]] + self._merged(parts[2])
        else:
            packed = self._merged(" " + piece)
        self[piece] = packed
        return packed

    def _merged(self, word: str) -> bytes:
        word = word.encode().decode("latin-1").translate(self.to_alphabet)
        return array("I", [t.id for t in self.merge(word)]).tobytes()

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers."""
        first, *rest = text.split(" ")
        parts = list(map(self.__getitem__, rest))
        if None in parts or first[-1:].isspace():
            return self._whole(text)
        return self._whole(first) + b"".join(parts)


@lru_cache(maxsize=2)
def _worker_ids(spec: str) -> PieceIds:
    return PieceIds(spec)


def _block(shard: int, number: int, bits: int, ids: list[bytes], doc_ids: list[int | None]) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), np.uint32), bits)
    row = [shard, number, matrix.n, bits, matrix.planes.tobytes(), matrix.ones.tobytes(), doc_ids, [len(i) // 4 for i in ids]]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    names = [field.split(" ")[0] for field in _BLOCK.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)


def write_tokens(docs: DataFrame, path: str, vocabulary_path: str, end_id: int, shards: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, end each document with ``end_id`` and write the store, in ascending id order.

    ``vocabulary_path`` names a ``tokenizers`` JSON file of a byte-level
    vocabulary. A NULL text counts as empty, NULL ids come first, repeated rows
    are kept, and an empty table gives a store without blocks.
    """
    spec = read_vocabulary(vocabulary_path)
    tokenizer = Tokenizer.from_str(spec)
    bits = max(1, max(end_id, tokenizer.get_vocab_size() - 1).bit_length())
    end = np.array([end_id], np.uint32).tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_ids = _worker_ids(spec)
        shard, number, size = TaskContext.get().partitionId(), 0, 0
        ids: list[bytes] = []
        doc_ids: list[int | None] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(pieces_ids.encode(text) + end)
                doc_ids.append(doc_id)
                size += len(ids[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield _block(shard, number, bits, ids, doc_ids)
                    number, size, ids, doc_ids = number + 1, 0, [], []
        if ids:
            yield _block(shard, number, bits, ids, doc_ids)

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange(shards, "id")
        .sortWithinPartitions("id", "text")
    )
    ordered.mapInArrow(blocks, _BLOCK).write.option("compression", "zstd").parquet(path)


def _matrix(row: dict) -> WaveletMatrix:
    planes = np.frombuffer(row["planes"], np.uint8).reshape(row["bits"], -1)
    return WaveletMatrix(row["n"], planes, np.frombuffer(row["ones"], np.uint32).reshape(row["bits"], -1))


def read_documents(store: DataFrame) -> DataFrame:
    """Each stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is taken over the ids as little-endian 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = memoryview(_matrix(row).unpack().astype("<u4"))
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                places = [pa.array([row[k]] * len(sums), pa.int32()) for k in ("shard", "block")]
                columns = [*places, pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "block", "doc_id", "at", "n_tokens", "ids_crc32"])

    found = store.mapInArrow(documents, "shard int, block int, doc_id long, at long, n_tokens long, ids_crc32 long")
    # Sums of shards, then of blocks within each: no task sees more than one row per shard or per block of one.
    sizes = store.select("shard", "block", "n")
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("total"))
    before_shard = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    before_block = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    bases = sizes.withColumn("in_shard", before_block).join(shards.select("shard", before_shard.alias("before")), "shard")
    return found.join(bases.select("shard", "block", (F.col("before") + F.col("in_shard")).alias("base")), ["shard", "block"]).select(
        "doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def find_token(store: DataFrame, token: int) -> DataFrame:
    """Every occurrence of one id: ``doc_id`` and its ``position`` in that document."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = _matrix(row).locate(token)
                ends = np.cumsum(row["lengths"])
                doc = np.searchsorted(ends, at, side="right")
                ids = pa.array(row["doc_ids"], pa.int64()).take(pa.array(doc))
                yield pa.RecordBatch.from_arrays([ids, pa.array(at - (ends - row["lengths"])[doc])], ["doc_id", "position"])

    return store.mapInArrow(places, "doc_id long, position long")
