"""Link texts whose word shingles have a Jaccard similarity of 0.75 or more.

Two similar sets differ in few shingles: at most a seventh of their sizes' sum.
If every shingle belongs, by its hash, to one of more segments than that, the
sets are equal in at least one segment. Each set therefore files one key per
segment, made from the shingles that it has there. Sets are compared within
bands of similar size, for which the segments are chosen. Some segments also
file their one-deletion neighbourhood: keys with any one shingle left out,
which find sets that differ there by one. How many do is a matter of cost.

Empty segments file nothing. A set whose other segments are too few for the
guarantee files again under another division of the hashes, where it meets the
other sets with this problem, as no pair is lost unless both have it.

Texts that share a key are then verified: first each with one set that looks
closest. Sets that still lie apart from others that look similar are gathered
into neighbourhoods, in which every pair of components is compared by its texts.
Widely shared keys, such as those of a common passage, are skipped by sets
that have enough others for the guarantee.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lapline.llm.text import mix, shingle_hashes, word_hashes
from lapline.session import work_dir

#: Sizes in a band differ by less than this factor.
BAND = 1.5
#: Keys beyond those needed, as a share, so that widely shared ones can be skipped.
SPARE = 0.15
#: Divisions of the hashes to try; under the last one every shingle is a key.
DIVISIONS = 12
#: A key shared by more sets than this is widely shared.
WIDE = 64
#: Least bits of the sketch that rules out most pairs before their texts are compared.
SKETCH_BITS = 128
#: Most texts compared with one other text, or about as many with each other, in one task.
TEXTS = 1000
#: Texts whose keys are dealt to buckets at a time.
FILED = 2000
#: About how many sets of one group are compared with as many others in one task.
MEMBERS = 4096
#: Most document ids that are sent to every executor; beyond it documents are shuffled to them.
BROADCAST_IDS = 2_000_000


def most_different(a: int, b: int) -> int:
    """How many shingles two similar sets of these sizes can differ in."""
    return (a + b) // 7


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of distinct hashes are similar."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= 75 * (len(a) + len(b) - shared)


def band_start(band: int) -> int:
    """The smallest size in a band."""
    return -int(-(BAND**band) // 1)


@lru_cache(maxsize=None)
def allocate(band: int) -> tuple[int, int]:
    """Segments of a band, and how many of them also file keys with one shingle left out.

    A plain segment files one key and bears one difference less than two; a
    neighbourhood files a key per shingle more and bears two. Keys of a single
    shingle are the least telling ones and count double.
    """
    size = max(band_start(band + 1) - 1, 1)
    need = (most_different(size, size * 4 // 3) + 1) * (1 + SPARE)
    best = (float("inf"), 1, 0)
    for segments in range(1, 3 * size + 3):
        empty = (1 - 1 / segments) ** size
        single = size / segments * (1 - 1 / segments) ** (size - 1)
        for wide in range(min(segments, 3) + 1):
            bears = (segments - wide) * (1 - empty) + wide * (2 * (1 - empty) - single) - 0.5 * (segments - 1) ** 0.5
            cost = segments * (1 - empty + single) + wide * (size / segments - single)
            if bears >= need or segments == 3 * size + 2:
                best = min(best, (cost, segments, wide))
        if best[0] < float("inf") and segments > 2 * best[1]:
            break
    return best[1], best[2]


def bands(size: int) -> list[int]:
    """The bands in which a set of this size meets others: its own and those of smaller similar sets."""
    own = 0
    while band_start(own + 1) <= size:
        own += 1
    lowest = own
    while lowest > 0 and 4 * (band_start(lowest) - 1) >= 3 * size:
        lowest -= 1
    return list(range(lowest, own + 1))


def segment_keys(shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    """A set's keys in a band, and how many of them it could do without; -1 if it needs every one."""
    size, top = len(shingles), band_start(band + 1) - 1
    need = (most_different(size, top) if size > top else most_different(size, size * 4 // 3)) + 1
    segments, wide = allocate(band)
    keys = []
    for division in range(DIVISIONS):
        salt = np.uint64((band * DIVISIONS + division + 1) * 0x632BE59BD9B4E019 % 2**64)
        if division == DIVISIONS - 1:
            return np.concatenate([*keys, mix(shingles + salt)]), -1
        values = mix(shingles + salt)
        segment = (values % np.uint64(segments)).astype(np.int64)
        values >>= np.uint64(24)  # 40 bits: their sums are exact in floating point
        count = np.bincount(segment, minlength=segments)
        total = np.bincount(segment, weights=values, minlength=segments).astype(np.uint64)
        mark = np.arange(segments, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95) + salt
        keys.append(mix(mix(total) + mark)[count > 0])
        if wide:
            left_out = np.flatnonzero((segment < wide) & (count[segment] > 1))
            keys.append(mix(mix(total[segment[left_out]] - values[left_out]) + mark[segment[left_out]]))
        spare = np.count_nonzero(count) + np.count_nonzero(count[:wide] > 1) - need
        if spare >= 0:
            return np.concatenate(keys), -1 if division else int(spare) // (2 if wide else 1)
    raise AssertionError("the last division always returns")


def text_set(text: str | None) -> np.ndarray:
    """The distinct shingle hashes of a text, in order."""
    return np.unique(shingle_hashes(word_hashes(text)))


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit name that equal sets share."""
    return xxh3_64_intdigest(shingles.tobytes()) - 2**63


def sketch(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each bit: two sketches never differ in more bits than the sets in shingles.

    There are about as many bits as shingles, a power of two of them. With far
    fewer, the sketches of any two large sets would differ in half their bits.
    """
    bits = max(SKETCH_BITS, 1 << max(len(shingles) - 1, 0).bit_length())
    return np.packbits(np.bincount((mix(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def folded(sketch: bytes, length: int) -> bytes:
    """The sketch that the same set has with fewer bits; ``length`` counts bytes."""
    while len(sketch) > length:
        half = len(sketch) // 2
        sketch = np.bitwise_xor(*np.frombuffer(sketch, np.uint8).reshape(2, half)).tobytes()
    return sketch


def _bits(sketches: list[bytes], length: int) -> np.ndarray:
    return np.frombuffer(b"".join(folded(s, length) for s in sketches), np.uint64).reshape(len(sketches), length // 8)


def least_different(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """In how many shingles the sets of each pair differ at least, by their sketches."""
    lengths = np.fromiter((min(len(x), len(y)) for x, y in zip(a, b)), np.int64, len(a))
    differ = np.zeros(len(a), np.int64)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        sides = (_bits([side[i] for i in at], length) for side in (a, b))
        differ[at] = np.bitwise_count(np.bitwise_xor(*sides)).sum(axis=1, dtype=np.int64)
    return differ


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [text_set(t) for t in batch.column(1).to_pylist()]
        columns = [
            batch.column(0),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
            pa.array([sketch(s) for s in sets], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set", "sketch"])


def _filed_keys(buckets: int):
    """Keys of all texts, dealt to buckets and packed: one row per bucket and ``FILED`` texts."""

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, FILED) for b in batches for start in range(0, b.num_rows, FILED)):
            keys, entries, seen = [], [], set()
            for text in batch.column(0).to_pylist():
                shingles = text_set(text)
                name = set_id(shingles)
                if len(shingles) and name not in seen:
                    seen.add(name)
                    for band in bands(len(shingles)):
                        found, spare = segment_keys(shingles, band)
                        keys.append(found)
                        entries.append((name, min(spare, 32_767)))
            if not keys:
                continue
            entry = np.repeat(np.arange(len(keys), dtype=np.uint32), [len(k) for k in keys])
            every = np.concatenate(keys)
            bucket = (every >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            names, spares = np.array([e[0] for e in entries], np.int64), np.array([e[1] for e in entries], np.int16)
            rows = []
            for b in np.flatnonzero(np.diff(cuts)):
                at = order[cuts[b] : cuts[b + 1]]
                used, index = np.unique(entry[at], return_inverse=True)
                index = index.astype(np.uint16 if len(used) <= 1 << 16 else np.uint32)
                rows.append((int(b), every[at].astype(np.uint32).tobytes(), index.tobytes(), names[used].tobytes(), spares[used].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 4])], ["bucket", "keys", "entries", "sets", "spares"]
            )

    return filed


def _shared_keys(table: pa.Table) -> pa.Table:
    """Groups of sets that share a key, from one bucket; equal groups are one row with their number."""
    keys, names, spares = [], [], []
    for row in table.to_pylist():
        key = np.frombuffer(row["keys"], np.uint32)
        entry = np.frombuffer(row["entries"], np.uint16 if len(row["entries"]) == 2 * len(key) else np.uint32)
        keys.append(key)
        names.append(np.frombuffer(row["sets"], np.int64)[entry])
        spares.append(np.frombuffer(row["spares"], np.int16)[entry])
    key, name, spare = map(np.concatenate, (keys, names, spares))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    order = order[np.append(same, False) | np.append(False, same)]
    order = order[np.lexsort((name[order], key[order]))]
    key, name, spare = key[order], name[order], spare[order]
    fresh = np.append(True, (key[1:] != key[:-1]) | (name[1:] != name[:-1])) if len(key) else np.zeros(0, bool)
    key, name, spare = key[fresh], name[fresh], spare[fresh]
    cuts = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key)) if len(key) else np.zeros(1, int)
    groups: dict[bytes, list] = {}
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b - a > 1:
            group = groups.setdefault(name[a:b].tobytes(), [0, spare[a:b]])
            group[0] += 1
            group[1] = np.minimum(group[1], spare[a:b])
    members = [np.frombuffer(g, np.int64) for g in groups]
    return pa.table(
        {
            "keys": pa.array([n for n, _ in groups.values()], pa.int64()),
            "sets": pa.array(members, pa.list_(pa.int64())),
            "spares": pa.array([s for _, s in groups.values()], pa.list_(pa.int16())),
        }
    )


def connected(links: DataFrame) -> DataFrame:
    """The smallest ``node`` reachable from each node of ``links`` (a, b), as ``label``.

    Every round hangs a node's neighbours on the smallest of them, first the
    larger ones, then the smaller ones, until nothing changes. Rounds are
    written to the shared folder, so lost executors cost no more than one.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    edges.write.parquet(f"{folder}/0")
    before, step = None, 0
    while True:
        edges = spark.read.parquet(f"{folder}/{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).union(edges.select("v", "v")).distinct()
        before, step = state, step + 1
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest.select("u", "m"))
        small.where("u != v").distinct().write.parquet(f"{folder}/{step}")


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that may be similar by their sizes and sketches, with the least number of shingles in which they differ."""
    for batch in batches:
        sizes = np.asarray(batch["size_a"]), np.asarray(batch["size_b"])
        differ = least_different(batch["sketch_a"].to_pylist(), batch["sketch_b"].to_pylist())
        near = (np.minimum(*sizes) * 4 >= np.maximum(*sizes) * 3) & (differ * 7 <= sum(sizes))
        names = ["a", "b", "doc_a", "doc_b"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(differ)], [*names, "differ"]).filter(pa.array(near))


def _with_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``wanted`` with the ``text`` of their document ``doc``."""
    folder = work_dir(docs.sparkSession, "wanted")
    wanted.write.parquet(folder)
    wanted = docs.sparkSession.read.parquet(folder)
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return docs.join(wanted, F.col("doc_id") == F.col("doc")).drop("doc_id", "doc")


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets, with documents ``doc_a`` and ``doc_b`` that have them, whose texts are similar."""
    counts = pairs.groupBy("a").agg(F.ceil(F.count("*") / TEXTS).alias("parts"))
    dealt = pairs.join(counts, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("parts")))
    first = dealt.select(F.col("doc_a").alias("doc"), "a", "part", F.lit(None).cast("long").alias("b")).distinct()
    wanted = first.unionByName(dealt.select(F.col("doc_b").alias("doc"), "a", "part", "b"))

    def compare(table: pa.Table) -> pa.Table:
        rows = list(zip(table["a"].to_pylist(), table["b"].to_pylist(), table["text"]))
        one = next(text_set(t.as_py()) for _, b, t in rows if b is None)
        links = [(a, b) for a, b, t in rows if b is not None and similar(one, text_set(t.as_py()))]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return _with_texts(docs, wanted).groupBy("a", "part").applyInArrow(compare, "a long, b long")


def _cells(apart: DataFrame, sets: DataFrame, most: int) -> DataFrame:
    """The sets of each group with more than one component, dealt to cells of about ``most`` by ``most``.

    One side of every open pair lies outside the group's largest component.
    Those sets are ``sought`` among all that they are compared ``with``. Both
    sides are dealt to blocks, and each cell has one block of either side, so
    its size does not grow with the group.
    """
    counts = apart.groupBy("group", "label").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("group").agg(F.sum("n").alias("all"), F.max("n").alias("most"), F.max_by("label", F.struct("n", "label")).alias("main"))
    parts = lambda n: F.ceil(n / most).cast("int")
    groups = sizes.where("all > most").select("group", "main", parts(F.col("all") - F.col("most")).alias("rows"), parts(F.col("all")).alias("columns"))
    own = lambda n: F.pmod(F.xxhash64("set"), F.col(n)).cast("int")
    cell = lambda row, column: F.struct(row.alias("row"), column.alias("column"))
    sought = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: cell(own("rows"), c))
    compared = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: cell(r, own("columns")))
    outside = F.col("label") != F.col("main")
    placed = apart.join(groups, "group").join(sets, "set")
    dealt = placed.withColumn("cell", F.explode(F.when(outside, F.array_union(sought, compared)).otherwise(compared)))
    sides = (outside & (F.col("cell.row") == own("rows"))).alias("sought"), (F.col("cell.column") == own("columns")).alias("with")
    return dealt.select("group", "cell", "set", "label", *(c for c in sets.columns if c != "set"), *sides)


def _blocks(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``members`` of each group with more than one component, a large group in several rows."""
    member = F.struct("set", "label", "n_shingles", "sketch", "sought", "with")
    return _cells(apart, sets, MEMBERS).groupBy("group", "cell").agg(F.collect_set(member).alias("members")).select("members")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that connect all sets of a block that may be similar and lie in different components.

    They are fewer than the block's sets, however many of its pairs may be similar.
    """
    for batch in batches:
        found: set[tuple[int, int]] = set()
        for row in batch.column(0):  # one at a time, as a batch may hold thousands of groups
            columns = dict(zip((f.name for f in row.type.value_type), row.values.flatten()))
            names, labels, sizes = (columns[k].to_numpy() for k in ("set", "label", "n_shingles"))
            # Sets of similar size have sketches of the same length, or one of twice that length.
            sketches = columns["sketch"].to_pylist()
            lengths = np.array([len(s) for s in sketches])
            bits = {n: _bits([s if len(s) in (n, 2 * n) else bytes(n) for s in sketches], n) for n in np.unique(lengths).tolist()}
            sought, compared = (columns[k].to_numpy(zero_copy_only=False) for k in ("sought", "with"))
            place = np.arange(len(names))  # sets that are connected so far have the same place
            for i in np.flatnonzero(sought):
                near = np.flatnonzero(compared & (labels != labels[i]) & (place != place[i]) & (np.minimum(sizes, sizes[i]) * 4 >= np.maximum(sizes, sizes[i]) * 3))
                differ = np.zeros(len(near), np.int64)
                shorter = np.minimum(lengths[near], lengths[i])
                for n in np.unique(shorter).tolist():
                    at = shorter == n
                    differ[at] = np.bitwise_count(bits[n][near[at]] ^ bits[n][i]).sum(axis=1, dtype=np.int64)
                near = near[differ * 7 <= sizes[near] + sizes[i]]
                places, first = np.unique(place[near], return_index=True)
                found.update((int(min(names[i], n)), int(max(names[i], n))) for n in names[near[first]])
                place[np.isin(place, places)] = place[i]
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _joining_links(table: pa.Table) -> pa.Table:
    """Links that join the components of one cell, found by comparing the sets of its texts."""
    rows = {}
    for name, label, sought, compared, text in zip(*(table[c].to_pylist() for c in ("set", "label", "sought", "with")), table["text"]):
        shingles = text_set(text.as_py())
        if name == set_id(shingles):  # another text may have the same document id
            rows[name] = label, sought, compared, shingles
    links = []
    if rows:
        names, (labels, sought, compared, sets) = list(rows), zip(*rows.values())
        labels, compared, sizes = np.array(labels), np.array(compared), np.array([len(s) for s in sets])
        different, shingle = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        held = np.zeros(len(different), np.int32)
        for i in np.flatnonzero(sought):
            own = shingle[ends[i] - sizes[i] : ends[i]]
            held[own] = 1
            shared = np.add.reduceat(held[shingle], ends - sizes)
            held[own] = 0
            linked = np.flatnonzero(compared & (labels != labels[i]) & (100 * shared >= 75 * (sizes + sizes[i] - shared)))
            joined, first = np.unique(labels[linked], return_index=True)
            links += [(names[i], names[j]) for j in linked[first]]
            labels[np.isin(labels, joined)] = labels[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are runs without ASCII white space, with A-Z in lower case. A text's
    set is that of its five-word shingles, or its whole sequence of words if
    that is shorter. The component is named by the smallest document id that
    can be reached over links. Texts without words, NULL ones included, have
    no links and stand alone. Repeated rows are all returned.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    folder = work_dir(spark, "similar-sets")
    docs.mapInArrow(_sets, "doc_id long, n_shingles long, set long, sketch binary").write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    named = documents.where("set is not null and doc_id is not null").groupBy("set")
    named.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    filed = docs.where("doc_id is not null").select("text").mapInArrow(_filed_keys(buckets), "bucket int, keys binary, entries binary, sets binary, spares binary")
    filed.groupBy("bucket").applyInArrow(_shared_keys, "keys long, sets array<long>, spares array<short>").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    def close(pairs: DataFrame) -> DataFrame:
        side = lambda x: sets.select(F.col("set").alias(x), *(F.col(c).alias(f"{d}_{x}") for c, d in (("doc_id", "doc"), ("n_shingles", "size"), ("sketch", "sketch"))))
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        return both.mapInArrow(_close_pairs, "a long, b long, doc_a long, doc_b long, differ long")

    # First each set with the closest of those that come first in a group of its own.
    groups.select(F.col("sets")[0].alias("a"), F.explode("sets").alias("b")).where("a != b").distinct().write.parquet(f"{folder}/firsts")
    closest = close(spark.read.parquet(f"{folder}/firsts")).groupBy("b").agg(F.min_by(F.struct("a", "doc_a", "doc_b"), F.struct("differ", "a")).alias("pair"))
    _verified(docs, closest.select("b", "pair.*")).write.parquet(f"{folder}/links")
    labels = connected(spark.read.parquet(f"{folder}/links"))

    # Then what still lies apart. Sets with enough other keys leave the widely shared ones.
    # One that could not do without its keys in widely shared groups stays in them.
    filed_in = groups.select("keys", (F.size("sets") > WIDE).alias("wide"), F.inline(F.arrays_zip("sets", "spares")))
    wide_keys = F.sum(F.when(F.col("wide"), F.col("keys")).otherwise(0))
    bound = filed_in.groupBy("sets").agg(wide_keys.alias("keys"), F.min("spares").alias("spares")).where("keys > spares")
    bound = bound.select(F.col("sets").alias("set"), F.lit(True).alias("bound"))
    # Near copies share many keys, often in different buckets: one group is enough.
    different = groups.select(F.xxhash64("sets").alias("group"), "sets").dropDuplicates(["group"])
    members = different.select("group", (F.size("sets") > WIDE).alias("wide"), F.explode("sets").alias("set"))
    members.join(bound, "set", "left").where("not wide or bound").select("group", "set").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    with_labels = lambda grouped: grouped.join(labels, F.col("set") == F.col("node"), "left").select("group", "set", F.coalesce("label", "set").alias("label"))
    # Near copies meet in many groups. Their neighbourhood is one, so their texts are compared once.
    near = connected(_blocks(with_labels(members), sets).mapInArrow(_neighbours, "a long, b long"))
    near = with_labels(near.select(F.col("label").alias("group"), F.col("node").alias("set")))
    cells = _cells(near, sets.select("set", F.col("doc_id").alias("doc")), TEXTS // 2)
    _with_texts(docs, cells).groupBy("group", "cell").applyInArrow(_joining_links, "a long, b long").write.parquet(f"{folder}/joining-links")
    labels = connected(spark.read.parquet(f"{folder}/joining-links").union(labels))

    labelled = sets.join(labels, F.col("set") == F.col("node"), "left").select("set", F.coalesce("label", "set").alias("label"), "doc_id")
    smallest = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named_sets = labelled.join(smallest, "label").select("set", "component_id")
    return documents.join(named_sets, "set", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
