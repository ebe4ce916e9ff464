"""A trie over all conversations: which openings they share, and how many words that saves.

A turn's role and text become an id of fixed width, and a conversation the
string of its ids. Equal conversations are counted once, the strings are sorted
over the cluster, and each chunk of them goes into an adaptive radix tree: one
byte leads to a child, nodes take the layout that suits their number of
children, and runs of bytes without a fork are one node. Only places where a
whole turn ends are nodes of the result.

A node that lies inside one chunk is complete there. Those on the border of two
chunks are few, and their sums are added up afterwards, so an opening that a
large share of all conversations begin with is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from bisect import bisect
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapline.session import work_dir

#: Bytes of a turn's id.
WIDTH = 16
#: About how many bytes of ids are in one tree.
CHUNK_BYTES = 4_000_000

_NODE = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,
    ends_sha256 string, node binary, parent_node binary"""


class Node:
    """The bytes that lead here, the entry that ends here, if any, and the children by their first byte.

    Up to 16 children are found in a short sorted string, up to 48 through an
    index of all bytes; with more, every byte has a slot of its own.
    """

    __slots__ = ("path", "entry", "index", "slots")

    def __init__(self, path: bytes, entry: int | None = None):
        self.path, self.entry = path, entry
        self.index: bytearray | None = bytearray()
        self.slots: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.index is None:
            return self.slots[byte]
        at = self.index.find(byte) if len(self.index) <= 16 else self.index[byte] - 1
        return self.slots[at] if at >= 0 else None

    def add(self, byte: int, child: Node) -> None:
        if self.index is not None and len(self.slots) == 16 == len(self.index):
            wider = bytearray(256)
            for slot, b in enumerate(self.index, 1):
                wider[b] = slot
            self.index = wider
        elif self.index is not None and len(self.slots) == 48:
            self.slots, self.index = [self.child(b) for b in range(256)], None
        if self.index is None:
            self.slots[byte] = child
        elif len(self.index) <= 16:
            at = bisect(self.index, byte)
            self.index.insert(at, byte)
            self.slots.insert(at, child)
        else:
            self.slots.append(child)
            self.index[byte] = len(self.slots)

    def split(self, length: int) -> None:
        """Keep the first ``length`` bytes of the path; a new child takes the rest and all that hung here."""
        rest = Node(self.path[length:], self.entry)
        rest.index, rest.slots = self.index, self.slots
        self.path, self.entry, self.index, self.slots = self.path[:length], None, bytearray(), []
        self.add(rest.path[0], rest)

    def insert(self, key: bytes, entry: int) -> None:
        """File an entry under a key; this node is the root."""
        node, at = self, 0
        while True:
            if not key.startswith(node.path, at):
                node.split(len(commonprefix([node.path, key[at : at + len(node.path)]])))
            at += len(node.path)
            if at == len(key):
                node.entry = entry
                return
            following = node.child(key[at])
            if following is None:
                node.add(key[at], Node(key[at:], entry))
                return
            node = following


def shared_turns(a: bytes, b: bytes) -> int:
    """How many whole turns two keys have in common."""
    return len(commonprefix([a, b])) // WIDTH


def _prefix_names(key: bytes, turns: int) -> list[bytes]:
    """A name for each opening of a key, from none of its turns up to ``turns``."""
    running = hashlib.md5()
    names = [running.digest()]
    for at in range(0, turns * WIDTH, WIDTH):
        running.update(key[at : at + WIDTH])
        names.append(running.digest())
    return names


class _Sums:
    """What is known of a tree node's subtree while the nodes below it are added up."""

    __slots__ = ("first", "last", "n_convs", "conv_id", "children", "leaves", "saved", "below")

    def __init__(self) -> None:
        self.first, self.last, self.conv_id = 1 << 62, -1, 1 << 63
        self.n_convs = self.children = self.leaves = self.saved = 0
        self.below: list[list] = []  # result rows that still lack their parent

    def add(self, other: _Sums) -> None:
        self.first, self.last = min(self.first, other.first), max(self.last, other.last)
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.below += other.below


def chunk_nodes(keys: list[bytes], n_convs: list[int], conv_ids: list[int], ends: list[str], words: list[list[int]],
                before: bytes | None, after: bytes | None) -> list[list]:
    """Result rows of one chunk of sorted, distinct keys; ``before`` and ``after`` are the keys next to it.

    Openings shared with a neighbour are named, and their sums cover this chunk only.
    """
    root = Node(b"")
    for entry, key in enumerate(keys):
        root.insert(key, entry)
    names_before = [] if before is None else _prefix_names(keys[0], shared_turns(before, keys[0]))
    names_after = [] if after is None else _prefix_names(keys[-1], shared_turns(keys[-1], after))

    visited: list[tuple[Node, int, int]] = [(root, 0, -1)]  # node, where its path begins, place of its parent
    for place, (node, begin, _) in enumerate(visited):  # grows while it is read
        visited += [(child, begin + len(node.path), place) for child in node.slots if child]
    sums = [_Sums() for _ in visited]
    rows = []
    for (node, begin, parent), total in zip(reversed(visited), reversed(sums)):
        end = begin + len(node.path)
        if node.entry is not None:
            own = _Sums()
            own.first = own.last = node.entry
            own.n_convs, own.conv_id = n_convs[node.entry], conv_ids[node.entry]
            total.add(own)
        for depth in range(end // WIDTH, begin // WIDTH if parent >= 0 else -1, -1):
            known = total.first == 0 and depth < len(names_before)
            follows = total.last == len(keys) - 1 and depth < len(names_after)
            name = names_before[depth] if known else names_after[depth] if follows else None
            if not total.below and not follows:
                total.leaves = 1
            if depth:
                total.saved += (total.n_convs - (not known)) * words[total.first][depth - 1]
            ends_here = ends[node.entry] if node.entry is not None and depth * WIDTH == end else None
            row = [total.conv_id, depth, None, total.n_convs, total.children, total.leaves, total.saved, ends_here, name, None]
            for child in total.below:
                child[2], child[9] = (total.conv_id, None) if name is None else (None, name)
            rows.append(row)
            total.below, total.children = [row], int(not known)
        if parent >= 0:
            sums[parent].add(total)
    return rows


def _hashed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per name of the ids in its run of rows, read one after another."""
    name, running = None, hashlib.sha256()
    for batch in batches:
        done = []
        for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == name:
                running.update(b",%d" % conv_id)
            else:
                if name is not None:
                    done.append((name, running.hexdigest()))
                name, running = key, hashlib.sha256(b"%d" % conv_id)
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["name", "ends"])
    if name is not None:
        yield pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([running.hexdigest()], pa.string())], ["name", "ends"])


_CHUNK = "part int, number int, first binary, last binary, keys array<binary>, n array<long>, conv_ids array<long>, ends array<string>, words array<array<int>>"


def _packed(part: int, number: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
    columns = pa.Table.from_batches(held).combine_chunks().columns
    ends = [pa.array([columns[0][i].as_py()], pa.binary()) for i in (0, -1)]
    lists = [pa.array([c.to_pylist()], pa.list_(c.type)) for c in columns]
    names = [field.split(" ")[0] for field in _CHUNK.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([number], pa.int32()), *ends, *lists], names)


def _chunks(most: int):
    """Sorted rows packed into chunks of about ``most`` bytes, one row each."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, size, held = TaskContext.get().partitionId(), 0, 0, []
        for batch in batches:
            begin = 0
            for at, key in enumerate(batch.column(0)):
                size += len(key.as_py()) + WIDTH
                if size >= most:
                    yield _packed(part, number, [*held, batch.slice(begin, at + 1 - begin)])
                    begin, number, size, held = at + 1, number + 1, 0, []
            if begin < len(batch):
                held.append(batch.slice(begin))
        if held:
            yield _packed(part, number, held)

    return chunks


def _chunk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _NODE.split(",")]
    types = [*[pa.int64()] * 7, pa.string(), pa.binary(), pa.binary()]
    for batch in batches:
        for place in range(len(batch)):
            rows = chunk_nodes(*(column[place].as_py() for column in batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _turn_id(role: Column, text: Column) -> Column:
    return F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    An opening is the first ``depth`` turns of some conversation; the one of
    depth 0 has no turns. Its members are the conversations that begin with it.

    * ``conv_id``: its smallest member; ``parent_conv_id``: that of the opening one turn shorter
    * ``n_convs``: members; ``n_children``: openings one turn longer
    * ``n_leaves``: openings from here on that nothing continues, itself included
    * ``saved_tokens``: words not stored again if each opening from here on is kept once
    * ``ends_sha256``: digest of the ids, ascending and joined by commas, of the members that end here

    Turns are ordered by number, NULL first, and equal numbers by role and text
    digest. A NULL role or text counts as empty, and repeated rows are turns of
    their own. Rows without ``conv_id`` are left out. ``conversations`` may name
    further ``conv_id`` values that have no turns; they are members of the first
    opening only. An empty table gives no rows. A task holds the turn ids of one
    conversation, not its texts, and the ids of members are hashed as they are read.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", _turn_id(role, text).alias("id"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    folder = work_dir(spark, "conversation-trie")
    grouped.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.words").alias("words")).write.parquet(f"{folder}/keys")
    keyed = spark.read.parquet(f"{folder}/keys").withColumn("name", F.unhex(F.md5("key")))

    distinct = keyed.groupBy("name").agg(F.first("key").alias("key"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("words").alias("words"))
    runs = keyed.select("name", "conv_id").repartition("name").sortWithinPartitions("name", "conv_id")
    ends = runs.mapInArrow(_hashed_runs, "name binary, ends string")
    ordered = distinct.join(ends, "name").select("key", "n", "conv_id", "ends", "words").repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(_chunks(CHUNK_BYTES), _CHUNK).write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")

    # The keys beside each chunk: of the same part, or else of the parts next to it, of which there are few.
    inside, across = Window.partitionBy("part").orderBy("number"), Window.orderBy("part")
    parts = chunks.groupBy("part").agg(F.min_by("first", "number").alias("first"), F.max_by("last", "number").alias("last"))
    beside = parts.select("part", F.lag("last").over(across).alias("part_before"), F.lead("first").over(across).alias("part_after"))
    heads = chunks.select("part", "number", F.lag("last").over(inside).alias("before"), F.lead("first").over(inside).alias("after")).join(beside, "part")
    heads = heads.select("part", "number", F.coalesce("before", "part_before").alias("before"), F.coalesce("after", "part_after").alias("after"))
    linked = chunks.join(heads, ["part", "number"]).select("keys", "n", "conv_ids", "ends", "words", "before", "after")
    linked.mapInArrow(_chunk_trees, _NODE).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    cut = nodes.where("node is not null").groupBy("node", "depth", "parent_node").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    whole = nodes.where("node is null")
    parents = cut.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id"))
    orphans = whole.where("parent_node is not null").drop("node", "parent_conv_id").unionByName(cut.drop("node"))
    adopted = orphans.join(parents, "parent_node", "left").drop("parent_node")
    return whole.where("parent_node is null").drop("node", "parent_node").unionByName(adopted).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
