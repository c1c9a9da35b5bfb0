"""Removal of long passages that an earlier document holds already.

A window is a run of ``length`` consecutive words. Every word covered by a
window that also starts in a document with a smaller id is removed.

Each window is represented by its anchor, the smallest hash among the shorter
word runs inside it. Equal windows have equal anchors, and neighbouring windows
mostly share one, so a pass over the anchors finds which windows can repeat at
all. A bit table of bounded size carries that to a second pass, which compares
only those windows, by a 128-bit digest of their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.texts import blocks, runs, span_hashes, utf8, words
from ratekit.workspace import Workspace

#: Size of the table that tells which anchors repeat: 16 MB. Anchors that share a bit only cause needless comparisons.
TABLE_BITS = 27
#: Windows digested at once, which bounds the memory of a task.
DIGESTS = 1 << 16


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    low, reach = values, 1
    while reach * 2 <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    rest = width - reach
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def digests(texts: pa.Array, sizes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A 128-bit digest, as two numbers, of the words of each window, joined by one space.

    ``sizes`` holds the bytes of every word of the texts, ``at`` each window's first word.
    """
    data, bounds = utf8(texts)
    raw = data.tobytes()
    joined = b" ".join(filter(None, (b" ".join(raw[a:b].split()) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))))
    begins = np.concatenate(([0], np.cumsum(sizes + 1)))
    found = [np.zeros(0, np.int64)]
    for part in np.array_split(at, 1 + len(at) // DIGESTS):
        spans = zip(begins[part].tolist(), (begins[part + length] - 1).tolist())
        found.append(np.frombuffer(b"".join([blake2b(joined[a:b], digest_size=16).digest() for a, b in spans]), np.int64))
    return np.concatenate(found).reshape(-1, 2)


def windows(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """For every window of the batch its text's row, its first word and its anchor; then all words' sizes in bytes and each text's first word."""
    data, bounds = utf8(batch.column("text"))
    starts, ends, first = words(data, bounds)
    hashes = span_hashes(data, starts, ends)
    row = np.repeat(np.arange(batch.num_rows), np.diff(first))
    if len(hashes) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), ends - starts, first)
    run = (length + 1) // 2
    anchors = sliding_minimum(runs(hashes, run), length - run + 1)
    inside = np.flatnonzero(row[:len(anchors)] == row[length - 1:])
    return row[inside], inside, anchors[inside], ends - starts, first


def _over_texts(docs: DataFrame, make: Callable[[pa.RecordBatch], dict], columns: str, id_col: str, text_col: str) -> DataFrame:
    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in blocks(whole, "text"):
                yield pa.RecordBatch.from_pydict(make(batch))

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, {columns}")


def repeated_anchors(docs: DataFrame, length: int, id_col: str, text_col: str) -> np.ndarray:
    """The bit table of anchors found in more than one document, as 64-bit words."""
    def anchors(batch: pa.RecordBatch) -> dict:
        row, _, anchor, _, _ = windows(batch, length)
        change = np.ones(len(anchor), bool)
        change[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
        return {"id": batch.column("id").take(pa.array(row[change])), "anchor": anchor[change].view(np.int64)}

    shared = (_over_texts(docs, anchors, "anchor long", id_col, text_col).groupBy("anchor")
              .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"))
    place = F.shiftrightunsigned("anchor", 64 - TABLE_BITS)
    found = (shared.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(F.expr(
        f"bit_or(shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - TABLE_BITS}) & 63 as int)))").alias("mask")).toArrow())
    table = np.zeros(1 << TABLE_BITS - 6, np.int64)
    table[found.column("word").to_numpy()] = found.column("mask").to_numpy()
    return table.view(np.uint64)


def repeated_windows(docs: DataFrame, ws: Workspace, length: int, id_col: str, text_col: str) -> DataFrame:
    """For each document with something to remove: id and the first words' places of the windows to remove."""
    table = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, length, id_col, text_col))

    def candidates(batch: pa.RecordBatch) -> dict:
        row, at, anchor, sizes, first = windows(batch, length)
        place = anchor >> np.uint64(64 - TABLE_BITS)
        kept = np.flatnonzero(table.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))
        row, at = row[kept], at[kept]
        digest = digests(batch.column("text"), sizes, at, length)
        return {"id": batch.column("id").take(pa.array(row)), "at": (at - first[row]).astype(np.int32), "high": digest[:, 0], "low": digest[:, 1]}

    # Digests don't compress, so working them out twice is cheaper than a written table of them.
    found, window = _over_texts(docs, candidates, "at int, high long, low long", id_col, text_col), ["high", "low"]
    firsts = ws.write(found.groupBy(window).agg(F.min("id").alias("first"), F.max("id").alias("last"))
                      .where("first < last").select(*window, "first"), "first-windows")
    return ws.write(found.join(firsts, window).where("id > first").groupBy("id").agg(F.collect_list("at").alias("cuts")), "cuts")


def remove_repeats(docs: DataFrame, ws: Workspace, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_removed and kept_text, the words that stay joined by one space.

    Null texts have no words. Documents without an id neither lose words nor
    cause others to. An id stands for one document: rows that repeat it lose
    words at the same places.
    """
    cuts = repeated_windows(docs, ws, length, id_col, text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(cuts, "id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in blocks(whole, "text"):
                data, bounds = utf8(batch.column("text"))
                raw, total, removed, texts = data.tobytes(), [], [], []
                for a, b, cut in zip(bounds[:-1].tolist(), bounds[1:].tolist(), batch.column("cuts")):
                    kept = raw[a:b].split()
                    total.append(len(kept))
                    if cut.is_valid:
                        at = np.minimum(cut.values.to_numpy(), len(kept))
                        change = np.bincount(at, minlength=len(kept) + 1) - np.bincount(np.minimum(at + length, len(kept)), minlength=len(kept) + 1)
                        kept = [w for w, covered in zip(kept, np.cumsum(change).tolist()) if not covered]
                    removed.append(total[-1] - len(kept))
                    texts.append(b" ".join(kept))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                                  pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept_text"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
