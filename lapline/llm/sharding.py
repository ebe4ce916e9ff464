"""Spread documents over shards that are even in bytes, tokens and rows at once.

Documents with the same text form a group and stay together. Light groups fall
into bundles by a hash of the text. A heavy group is numbered in several parts,
so that no task reads all of it, but placed as one bundle.
Bundles are packed from heaviest to lightest: of the shards with room for it,
each goes to the one where the dot product of its three weights with the room
left there is highest. Only a group that no shard has room for is cut, by
document id, so that no run of copies overfills a shard.

The number of bundles depends on the number of shards alone. Only their sums
reach the driver; documents stay where they are.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

#: Bundles for each shard. More bundles give evener shards.
BUNDLES = 256
#: A group that holds more than this share of a shard is placed by itself, in parts of about this size.
GROUP_SHARE = 1 / 64
WEIGHTS = ["size", "tokens", "rows"]


def place(weights: np.ndarray, shards: int, totals: np.ndarray | None = None, overfill: bool = True) -> np.ndarray:
    """The shard of each bundle, given its weights as one row of ``weights``.

    ``totals`` are the weights of everything to be placed, by default of these
    bundles. A bundle without room anywhere goes where the product is highest,
    or gets -1 and takes no room if shards must not ``overfill``.
    """
    items = weights / np.maximum(weights.sum(axis=0) if totals is None else totals, 1)
    room = np.full((shards, weights.shape[1]), 1 / shards)
    shard = np.full(len(weights), -1)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        fits = (room >= items[i] - 1e-12).all(axis=1)
        if not fits.any():
            if not overfill:
                continue
            fits[:] = True
        shard[i] = np.argmax(np.where(fits, room @ items[i], -np.inf))
        room[shard[i]] -= items[i]
    return shard


def _sums() -> list[Column]:
    return [F.sum(w).alias(w) for w in WEIGHTS]


def _matrix(rows: list[Row]) -> np.ndarray:
    return np.array([[r[w] for w in WEIGHTS] for r in rows], float).reshape(-1, len(WEIGHTS))


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                    tokens: Column | None = None) -> DataFrame:
    """One row per document: its id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one; a NULL text counts as empty.
    ``tokens`` gives a document's number of tokens; without it, words between
    spaces are counted. ``slot`` numbers a shard's
    documents from 0 without gaps. Repeated rows each get a slot of their own,
    an empty table gives no rows, and other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    if tokens is None:
        tokens = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
        F.lit(1).cast("long").alias("rows"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    spark = docs.sparkSession
    totals = rows.agg(*_sums()).first()
    bundles = shards * BUNDLES

    # At most 3 * shards / GROUP_SHARE groups can be this heavy, so they fit on the driver.
    share = F.greatest(*(F.col(w) / F.lit(float(totals[w] or 1)) for w in WEIGHTS)) * shards / GROUP_SHARE
    heavy = rows.groupBy("group").agg(*_sums()).withColumn("parts", F.ceil(share)).where("parts > 1").orderBy("group").collect()
    whole = place(_matrix(heavy), shards, np.array([totals[w] or 1 for w in WEIGHTS], float), overfill=False) >= 0
    first, parts, together = bundles, [], {}
    for row, stays in zip(heavy, whole):
        parts.append((row["group"], first, row["parts"]))
        if stays:
            together.update(dict.fromkeys(range(first, first + row["parts"]), first))
        first += row["parts"]
    cut = F.broadcast(spark.createDataFrame(parts, "group long, first long, parts long"))
    bundle = F.coalesce(F.col("first") + F.pmod(F.xxhash64("id", "group"), F.col("parts")), F.pmod("group", F.lit(bundles)))
    rows = rows.join(cut, "group", "left").withColumn("bundle", bundle)

    sums = rows.groupBy("bundle").agg(*_sums()).orderBy("bundle").collect()
    _, unit = np.unique([together.get(r["bundle"], r["bundle"]) for r in sums], return_inverse=True)
    weights = np.zeros((len(set(unit.tolist())), len(WEIGHTS)))
    np.add.at(weights, unit, _matrix(sums))
    shard = place(weights, shards)[unit]
    filled: dict[int, int] = defaultdict(int)
    places = []
    for row, s in zip(sums, shard.tolist()):
        places.append((row["bundle"], s, filled[s]))
        filled[s] += row["rows"]
    placed = F.broadcast(spark.createDataFrame(places, "bundle long, shard int, before long"))
    in_bundle = F.row_number().over(Window.partitionBy("bundle").orderBy("id", "group")) - 1
    return rows.join(placed, "bundle").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("before") + in_bundle).cast("long").alias("slot")
    )
