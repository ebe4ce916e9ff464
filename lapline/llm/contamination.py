"""Find benchmark items inside training texts.

Items and texts are compared by their shingles. A passage that is similar to an
item lacks at most a quarter of the item's shingles, so it holds at least one of
any selection that weighs more than that. Each item files such a selection,
made of the shingles that the fewest items have. Wherever a text has a filed
shingle, all passages around it are compared with the whole item: no similar
one is missed, whatever words were changed, added or removed in it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapline.llm.text import SHINGLE_WORDS, shingle_hashes, word_hashes

#: Least weighted Jaccard similarity of a passage and an item.
SIMILARITY = 0.75
#: Characters of texts searched at once, and characters of items in one index.
CHUNK_CHARACTERS, INDEX_CHARACTERS = 1 << 19, 8_000_000
#: Passages compared with an item at once.
PASSAGES = 1 << 20
#: Leading bits of a shingle's hash that rule out most shingles before they are looked up.
FILTER_BITS = 22


class Item:
    """A benchmark item's distinct shingles, in order, and how often it has each."""

    def __init__(self, words: np.ndarray):
        self.shingles, self.counts = np.unique(shingle_hashes(words), return_counts=True)
        self.size = int(self.counts.sum())
        #: Shingles that a similar passage shares at least and has at most.
        self.least, self.most = int(np.ceil(self.size * SIMILARITY)), int(self.size / SIMILARITY)

    def selection(self, holders: Counter) -> np.ndarray:
        """Places of the rarest shingles that no similar passage can lack altogether."""
        order = np.argsort([holders[s] for s in self.shingles.tolist()], kind="stable")
        return order[: 1 + int(np.searchsorted(np.cumsum(self.counts[order]), self.size - self.least, side="right"))]

    def best_passage(self, shingles: np.ndarray) -> tuple[float, int]:
        """Similarity and start of the most similar passage, the first one of equals; 0 if none is similar."""
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        # The most similar passage begins and ends with a shingle of the item.
        places = np.flatnonzero(self.shingles[at] == shingles)
        at = at[places]
        # A shingle does not count where the passage already has it as often as the item.
        order = np.argsort(at, kind="stable")
        earlier = np.arange(len(at)) - self.counts[at[order]]
        full = (earlier >= 0) & (at[order][earlier] == at[order])
        used_up = np.empty(len(at), np.int64)
        used_up[order] = np.where(full, places[order][earlier], -1)

        reach = np.searchsorted(places, places + self.most) - np.arange(len(places))
        starts = np.flatnonzero(reach >= self.least)
        best = (0.0, 0)
        width = int(reach.max(initial=1))
        rows = max(PASSAGES // width, 1)
        for first in range(0, len(starts), rows):
            start = starts[first : first + rows, None]
            end = start + np.arange(width)
            inside = end < start + reach[start]
            end = np.minimum(end, len(places) - 1)
            shared = np.cumsum(inside & (used_up[end] < places[start]), axis=1)
            similarity = np.where(inside, shared / (places[end] - places[start] + 1 + self.size - shared), 0)
            top = int(similarity.argmax())
            if similarity.flat[top] > best[0]:
                best = (float(similarity.flat[top]), int(places[start[top // width, 0]]))
        return best if best[0] >= SIMILARITY else (0.0, 0)


class ItemIndex:
    """Benchmark items ready to be looked for."""

    def __init__(self, items: list[tuple[int, str]]):
        words = [(i, w) for i, w in ((i, word_hashes(text)) for i, text in items) if len(w)]
        self.ids = [i for i, _ in words]
        self.items = [Item(w) for _, w in words]
        holders = Counter(s for item in self.items for s in item.shingles.tolist())
        #: By words in a shingle, as an item of fewer words than usual is one shingle: filed shingles, their items and a filter.
        self.filed: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for size in {min(len(w), SHINGLE_WORDS) for _, w in words}:
            numbers = [n for n, (_, w) in enumerate(words) if min(len(w), SHINGLE_WORDS) == size]
            chosen = [self.items[n].shingles[self.items[n].selection(holders)] for n in numbers]
            keys, owners = np.concatenate(chosen), np.repeat(numbers, [len(c) for c in chosen])
            order = np.argsort(keys, kind="stable")
            present = np.zeros(1 << FILTER_BITS, bool)
            present[keys >> np.uint64(64 - FILTER_BITS)] = True
            self.filed[size] = keys[order], owners[order], present

    def _hits(self, shingles: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the filed shingles stand, and the items that filed them."""
        keys, owners, present = self.filed[size]
        at = np.flatnonzero(present[shingles >> np.uint64(64 - FILTER_BITS)])
        first = np.searchsorted(keys, shingles[at])
        count = np.searchsorted(keys, shingles[at], side="right") - first
        before = np.cumsum(count) - count
        return np.repeat(at, count), owners[np.repeat(first - before, count) + np.arange(count.sum())]

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text the items that it holds, each at its most similar place."""
        found: list[dict[int, tuple[float, int]]] = [{} for _ in texts]
        hashes = [word_hashes(t) for t in texts]
        ends = np.cumsum([len(h) for h in hashes])
        words = np.concatenate([np.zeros(0, np.uint64), *hashes])
        for size in self.filed:
            if len(words) < size:
                continue
            shingles = shingle_hashes(words, size)
            places, items = self._hits(shingles, size)
            rows = np.searchsorted(ends, places, side="right")
            order = np.lexsort((places, items, rows))
            places, items, rows = places[order], items[order], rows[order]
            most = np.array([item.most for item in self.items])[items]
            # Hits too far apart for their passages to meet are searched one by one.
            apart = (np.diff(rows) != 0) | (np.diff(items) != 0) | (np.diff(places) >= 2 * most[1:])
            cuts = np.flatnonzero(np.concatenate([[True], apart, [True]])) if len(places) else np.zeros(1, int)
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                row, item, reach = int(rows[a]), int(items[a]), int(most[a])
                begin = int(ends[row]) - len(hashes[row])
                first = max(int(places[a]) - reach + 1, begin)
                # Shingles that run on into the next text are not the text's own.
                last = min(int(places[b - 1]) + reach, int(ends[row]) - size + 1)
                similarity, at = self.items[item].best_passage(shingles[first:last]) if last > first else (0.0, 0)
                if similarity > found[row].get(item, (0.0, 0))[0]:
                    found[row][item] = similarity, first - begin + at
        return [
            [{"item_id": self.ids[i], "similarity": s, "first_word": at} for i, (s, at) in sorted(places.items(), key=lambda p: self.ids[p[0]])]
            for places in found
        ]


def _passages(text: Column, index: ItemIndex) -> Column:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())]))

    @F.arrow_udf("array<struct<item_id: long, similarity: double, first_word: long>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            rows: list[list[dict]] = []
            while len(rows) < len(texts):
                taken, size = len(rows), 0
                while taken < len(texts) and size < CHUNK_CHARACTERS:
                    size += len(texts[taken] or "") + 1
                    taken += 1
                rows += index.search(texts[len(rows) : taken])
            yield pa.array(rows, kind)

    return search(text)


def benchmark_passages(text: Column, items: DataFrame) -> Column:
    """The benchmark items that each text holds: an array of ``item_id``, ``similarity`` and ``first_word``.

    ``items`` has ``item_id`` and ``text``. A passage counts if its 5-word
    shingles, weighted by how often they occur, have a Jaccard similarity of at
    least ``SIMILARITY`` with the item's; letter case and white space do not
    matter. Items without words or id are left out, NULL texts hold nothing,
    and repeated items are all reported. A benchmark too large for one index
    is searched in several parts.
    """
    items = items.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + characters // INDEX_CHARACTERS
    part = lambda n: items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == n)
    return F.concat(*(_passages(text, ItemIndex([tuple(r) for r in part(n).collect()])) for n in range(parts)))
