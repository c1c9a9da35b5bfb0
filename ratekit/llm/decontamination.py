"""Finds benchmark items inside documents, also when they were slightly edited.

Documents are compared with each item in windows as long as the item. Every
window that shares at least one word shingle with an item of its length gets a
SimHash fingerprint; windows without a shared shingle have similarity zero. A
multi-index over the bytes of the items' fingerprints finds all windows within
the radius, and the exact weighted Jaccard similarity of the shingles, repeats
counted, decides. An item with fewer words than a shingle is found where a
document holds exactly these words.

How much an item may be edited depends on its length. A word changed in its
middle costs five shingles of five words, so at similarity 0.8 the item is still
found if it has 49 words or more; shorter ones only with changes near their ends.
``find_items`` takes shorter shingles and a lower similarity where more is wanted.

Words are runs of letters and digits, lower-cased.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.texts import blocks, runs, span_hashes, utf8, words
from ratekit.workspace import Workspace

SHINGLE = 5
SIMILARITY = 0.8
#: Most bits in which fingerprints may differ. Similarity 0.8 means about 10 bits, with a deviation of 3.
RADIUS = 23
#: UTF-8 bytes of items that are searched for in one pass over the documents.
BLOCK_BYTES = 1 << 22

IS_WORD = np.zeros(256, bool)
IS_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and for each text the index of its first word (n + 1 values)."""
    starts, ends, first = words(data, bounds, IS_WORD)
    return span_hashes(data, starts, ends), first


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """The shingle hashes of each text; a text with fewer words has none."""
    whole = runs(hashes, size)
    return [whole[a:max(a, b - size + 1)] for a, b in zip(first.tolist(), first[1:].tolist())]


def votes(hashes: np.ndarray) -> np.ndarray:
    """Running count of set bits, one more row than hashes; differences of rows are a window's votes."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))


class ItemIndex:
    """Benchmark items by shingle, and by the bytes of their fingerprints."""

    def __init__(self, ids: list, texts: pa.Array, size: int, radius: int):
        hashes, first = word_hashes(*utf8(texts))
        hashed = shingles(hashes, first, size)
        #: Items too short for a shingle, by their number of words and the hash of all these.
        self.short: dict[int, dict[int, list]] = {}
        for i, a, b in zip(ids, first.tolist(), first[1:].tolist()):
            if 0 < b - a < size:
                self.short.setdefault(b - a, {}).setdefault(int(runs(hashes[a:b], b - a)[0]), []).append(i)
        self.ids, self.shingles = zip(*[(i, h) for i, h in zip(ids, hashed) if len(h)]) if any(map(len, hashed)) else ((), ())
        self.radius, self.counts = radius, [Counter(h.tolist()) for h in self.shingles]
        sizes: dict[int, set[int]] = {}
        for h in self.shingles:
            for one in h.tolist():
                sizes.setdefault(one, set()).add(len(h))
        self.sizes = sizes
        self.known = np.array(sorted(sizes), np.uint64)
        self.prints = np.array([np.packbits(votes(h)[-1] * 2 > len(h)) for h in self.shingles], np.uint8).reshape(-1, 8)
        # Within the radius, at least one of eight bytes differs in radius // 8 bits or fewer.
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= radius // 8
        self.by_byte = [[np.flatnonzero(near[value][self.prints[:, k]]) for value in range(256)] for k in range(8)]

    def short_matches(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple]:
        """Number of the text and id of each short item found in texts of these words."""
        for n, items in self.short.items():
            windows = runs(hashes, n)
            at = np.flatnonzero(np.isin(windows, np.array(list(items), np.uint64)))
            text = np.searchsorted(first, at, "right") - 1
            inside = at + n <= first[text + 1]
            for k, found in set(zip(text[inside].tolist(), windows[at[inside]].tolist())):
                yield from ((k, i) for i in items[found])

    def matches(self, text: np.ndarray, least: float) -> dict[int, float]:
        """Items found in a text of these shingles, and their highest similarity."""
        if not self.ids:
            return {}
        at = np.minimum(np.searchsorted(self.known, text), len(self.known) - 1)
        hits = np.flatnonzero(self.known[at] == text)
        found: dict[int, float] = {}
        if not len(hits):
            return found
        starts: dict[int, set[int]] = {}
        for p in hits.tolist():
            for n in self.sizes[int(text[p])]:
                starts.setdefault(n, set()).update(range(max(0, p - n + 1), max(0, min(p, len(text) - n)) + 1))
        total = votes(text)
        for n, places in starts.items():
            begin = np.array(sorted(places))
            end = np.minimum(begin + n, len(text))
            prints = np.packbits((total[end] - total[begin]) * 2 > (end - begin)[:, None], axis=1)
            for a, b, fingerprint in zip(begin.tolist(), end.tolist(), prints):
                items = np.unique(np.concatenate([self.by_byte[k][v] for k, v in enumerate(fingerprint.tolist())]))
                items = items[np.bitwise_count(self.prints[items] ^ fingerprint).sum(axis=1) <= self.radius]
                if len(items):
                    window = Counter(text[a:b].tolist())
                    for i in items.tolist():
                        shared = (window & self.counts[i]).total()
                        similarity = shared / (b - a + len(self.shingles[i]) - shared)
                        if similarity >= least and similarity > found.get(i, 0):
                            found[i] = similarity
        return found


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[pa.Table]:
    """The items in blocks of bounded size, so that any number of them can be searched for."""
    rows = items.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // BLOCK_BYTES)
    for part in range(parts):
        yield rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow()


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", shingle: int = SHINGLE, similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """One row (document id, item id, similarity) for each item found in each document.

    Texts without words match nothing. Repeated rows are reported once each.
    """
    spark = docs.sparkSession
    kinds = docs.select(F.col(id_col)).schema[0].dataType.simpleString(), items.select(F.col(item_col)).schema[0].dataType.simpleString()
    schema = f"id {kinds[0]}, item {kinds[1]}, similarity double"
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    out = spark.createDataFrame([], schema)
    for table in item_blocks(items, item_col, item_text_col):
        index = spark.sparkContext.broadcast(ItemIndex(table.column("id").to_pylist(), table.column("text"), shingle, radius))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in blocks(whole, "text"):
                    if not (index.value.ids or index.value.short):
                        return
                    hashes, first = word_hashes(*utf8(batch.column("text")))
                    rows = [(k, index.value.ids[i], s) for k, h in enumerate(shingles(hashes, first, shingle)) if len(h)
                            for i, s in index.value.matches(h, similarity).items()]
                    rows += [(k, i, 1.0) for k, i in index.value.short_matches(hashes, first)]
                    row, item, score = zip(*rows) if rows else ((), (), ())
                    yield pa.RecordBatch.from_pydict({"id": batch.column("id").take(pa.array(row, pa.int64())), "item": item, "similarity": score},
                                                     pa.schema([("id", batch.column("id").type), ("item", table.column("id").type), ("similarity", pa.float64())]))

        out = out.unionByName(texts.mapInArrow(run, schema))
    return out.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_matches(docs: DataFrame, items: DataFrame, ws: Workspace, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents in which no item was found, with all their columns. Documents without an id stay."""
    found = ws.write(find_items(docs, items, id_col, text_col).select(F.col(id_col).alias("__found")).distinct(), "found")
    return docs.join(found, docs[id_col] == found["__found"], "left_anti")
