"""Prove that rows belong to a dataset: a Merkle tree over digests of all rows.

Every row is a leaf. Leaves of one group, such as a language, form a tree in
which eight neighbours have one parent, and the groups' roots form another one
above. Whoever has the topmost digest can check any row with the digests that
stand beside its path.

Proofs are made for many rows at once. A block of leaves first works out which
nodes it can't derive from its own: the least set that serves all its rows. It
gets each of these once, derives the nodes that its rows share, and from them
puts together the proof of every row.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapline.session import work_dir

#: Children of a node.
CHILDREN = 8
#: Levels that one task adds at once.
LEVELS = 3

_NODE = "tree string, level int, index long, digest string, width long"
_STEP = "array<struct<before: string, after: string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two different rows are written alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def joined_digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def missing_nodes(indexes: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Level and index of the nodes that complete the paths of these leaves of a tree with ``size`` leaves.

    A node that can be derived from the leaves and from other missing nodes is not among them.
    """
    missing, level, known = [], 0, np.unique(indexes)
    while size > 1:
        runs = np.unique(known // CHILDREN)
        family = (runs[:, None] * CHILDREN + np.arange(CHILDREN)).ravel()
        missing += [(level, int(i)) for i in np.setdiff1d(family[family < size], known)]
        known, size, level = runs, -(-size // CHILDREN), level + 1
    return missing


def _placed(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` (tree, order, digest, row) with their ``index`` in the tree and its ``size``."""
    order = ["tree", "order", "digest"]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_rows.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/leaves")
    # The upper bits of a place number the task, the others its rows. A task holds few trees, or part of one.
    leaves = rows.sparkSession.read.parquet(f"{folder}/leaves").withColumn("part", F.shiftright("place", 33))
    runs = leaves.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    shift = F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")
    starts = runs.select("tree", "part", shift.alias("shift"), F.sum("n").over(tree).alias("size"))
    return leaves.join(starts, ["tree", "part"]).select("tree", "digest", "row", (F.col("place") + F.col("shift")).alias("index"), "size")


def _ancestors(levels: int):
    """The nodes up to ``levels`` above one block."""

    def ancestors(table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        tree, level, index, width = (table[c][0].as_py() for c in ("tree", "level", "index", "width"))
        digests, rows = table["digest"].to_pylist(), []
        for _ in range(levels):
            if width == 1:
                break
            level, index, width = level + 1, index // CHILDREN, -(-width // CHILDREN)
            digests = [joined_digest(digests[i : i + CHILDREN]) for i in range(0, len(digests), CHILDREN)]
            rows += [(tree, level, index + i, digest, width) for i, digest in enumerate(digests)]
        types = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.int64()]
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["tree", "level", "index", "digest", "width"])

    return ancestors


def _nodes(leaves: DataFrame, folder: str) -> DataFrame:
    """All nodes of all trees, leaves included; ``width`` counts those of the same tree and level."""
    spark = leaves.sparkSession
    nodes = lowest = leaves.select("tree", F.lit(0).alias("level"), "index", "digest", F.col("size").alias("width"))
    block = CHILDREN**LEVELS
    widest, level = lowest.agg(F.max("width")).first()[0] or 0, 0
    while widest > 1:
        above = lowest.groupBy("tree", F.floor(F.col("index") / block)).applyInArrow(_ancestors(LEVELS), _NODE)
        above.write.parquet(f"{folder}/nodes-{level}")
        above = spark.read.parquet(f"{folder}/nodes-{level}")
        nodes, level, widest = nodes.unionByName(above), level + LEVELS, -(-widest // block)
        lowest = above.where((F.col("level") == level) & (F.col("width") > 1))
    return nodes


def _requests(table: pa.Table) -> pa.Table:
    tree, size, block = (table[c][0].as_py() for c in ("tree", "size", "block"))
    missing = missing_nodes(table["index"].to_numpy(), size)
    columns = [[tree] * len(missing), [block] * len(missing), [m[0] for m in missing], [m[1] for m in missing]]
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.int32(), pa.int64()])], ["tree", "block", "level", "index"])


def _expanded(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The rows of one block with their tree's root and their own proofs."""
    indexes, width = leaves["index"].to_numpy(), leaves["size"][0].as_py() if len(leaves) else 0
    known: dict[tuple[int, int], str] = dict(zip(zip(fetched["level"].to_pylist(), fetched["index"].to_pylist()), fetched["digest"].to_pylist()))
    known |= {(0, i): digest for i, digest in zip(indexes.tolist(), leaves["digest"].to_pylist())}
    own, level, sides = np.unique(indexes), 0, []
    while width > 1:
        beside = {}
        for run in np.unique(own // CHILDREN).tolist():
            children = range(run * CHILDREN, min((run + 1) * CHILDREN, width))
            digests = [known[level, i] for i in children]
            known[level + 1, run] = joined_digest(digests)
            beside |= {i: ("".join(digests[:at]), "".join(digests[at + 1 :])) for at, i in enumerate(children)}
        sides.append(beside)
        own, width, level = np.unique(own // CHILDREN), -(-width // CHILDREN), level + 1
    steps = [side[i // CHILDREN**at] for i in indexes.tolist() for at, side in enumerate(sides)]
    pairs = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], ["before", "after"])
    proofs = pa.ListArray.from_arrays(pa.array(np.arange(len(indexes) + 1) * len(sides), pa.int32()), pairs)
    root = pa.array([known.get((level, 0))] * len(indexes), pa.string())
    return pa.table([leaves["tree"], leaves["row"], root, proofs], ["tree", "row", "root", "proof"])


def _proofs(rows: DataFrame, folder: str, wanted: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Tree, row, root and proof of the wanted ``rows`` (tree, order, digest, row), and the roots of all trees."""
    leaves = _placed(rows, folder)
    nodes = _nodes(leaves, folder)
    asked = (leaves if wanted is None else leaves.where(wanted)).withColumn("block", F.floor(F.col("index") / CHILDREN**LEVELS))
    requests = asked.select("tree", "size", "index", "block").groupBy("tree", "block").applyInArrow(_requests, "tree string, block long, level int, index long")
    fetched = requests.join(nodes, ["tree", "level", "index"]).select("tree", "block", "level", "index", "digest")
    schema = StructType([*asked.select("tree", "row").schema.fields, *StructType.fromDDL(f"root string, proof {_STEP}").fields])
    expanded = asked.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(_expanded, schema)
    return expanded, nodes.where("width = 1").select("tree", "digest")


def prove(rows: DataFrame, digest_col: str = "digest", group_col: str = "lang", order_col: str = "doc_id", wanted: Column | None = None) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of the dataset and their ``proof``.

    A proof has a step per level: the digests ``before`` and ``after`` the
    row's own path among the children of one node. ``wanted``, a condition on
    the struct column ``row``, limits the rows that are returned, not the tree.

    Leaves are in ascending order of ``order_col``, equal ones in that of their
    digests; repeated rows are leaves of their own. The group NULL comes first,
    the others by their text in UTF-8. A group's only leaf is its subroot. An
    empty table gives no rows. Columns named like those added are replaced.
    """
    folder = work_dir(rows.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order_col).alias("order"), F.col(digest_col).alias("digest"), F.struct("*").alias("row"))
    proofs, roots = _proofs(leaves, f"{folder}/groups", wanted)
    groups = roots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest", F.struct("tree").alias("row"))
    above, _ = _proofs(groups, f"{folder}/top")
    above = above.select("row.tree", F.col("root").alias("top"), F.col("proof").alias("rest"))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    return proofs.join(above, "tree").select(*kept, F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "rest").alias("proof"))


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof; any other than the dataset's shows a changed row."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def proof_digests(proof: Column) -> Column:
    """All digests of a proof as one text, from the row's own neighbours up."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")
