"""Near duplicates by SimHash: texts whose fingerprints differ in few bits.

A fingerprint takes a majority vote, bit by bit, over the hashes of all word
shingles of a text. Two fingerprints within the radius agree on at least
``blocks - radius`` of their blocks, whichever these are, so fingerprints meet
under one key for each choice of that many blocks and no link is lost.

Under each key, fingerprints are compared bit-sliced: bit k of 64 neighbours
lies in one machine word, differences are added to 64 distances at once with
carry-save counters, and a word is given up as soon as all of its distances
exceed the radius. Only links that join two groups are kept, so a group of n
fingerprints gives fewer than n links per key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.components import components
from ratekit.llm.texts import blocks, utf8
from ratekit.workspace import Workspace

BITS = 64
SEED = 42
#: Fingerprints that share a key on average, at most; more rows get longer keys.
ROWS_PER_KEY = 256
#: Rows of one key that are compared in one cell; larger keys are split into cells that cover all pairs.
CELL_ROWS = 4096
#: Rows handled by one task.
TASK_ROWS = 60_000


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased: a bit is 1 if set in over half of the hashes.

    A text with fewer words is one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[:last].tolist(), ends[-last:].tolist())])
    return majority(np.frombuffer(hashes, np.uint8).reshape(-1, 8))


def majority(hashes: np.ndarray) -> int:
    """The bits set in over half of the rows of a matrix of eight bytes a row, high byte first."""
    n = len(hashes)
    # Eight one-bit counters share a 64-bit word; 255 rows cannot overflow them.
    lanes = np.unpackbits(hashes, axis=1).view(np.uint64)
    counts = np.add.reduceat(lanes, np.arange(0, n, 255), axis=0).view(np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, fingerprint) per document; the fingerprint is a signed 64-bit integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in blocks(whole, "text"):
                data, bounds = utf8(batch.column("text"))
                raw = data.tobytes()
                prints = [fingerprint(raw[a:b], shingle) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "fingerprint"])

    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, fingerprint long")


def block_masks(blocks_: int, radius: int) -> list[int]:
    """A mask for each choice of blocks that two fingerprints within the radius may agree on."""
    edges = [BITS * i // blocks_ for i in range(blocks_ + 1)]
    single = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(single, blocks_ - radius)]


def masks_for(rows: int, radius: int) -> list[int]:
    """The masks with the fewest keys a fingerprint that still spread so many rows over small groups."""
    n = radius + 1
    while n < min(BITS, 2 * radius + 4) and rows >> ((n - radius) * BITS // n) > ROWS_PER_KEY:
        n += 1
    return block_masks(n, radius)


def _planes(values: np.ndarray, order: list[int]) -> np.ndarray:
    """Bit planes in the given order: 64 neighbours a word, padded by one word."""
    n = -(-len(values) // 64) * 64 + 64
    wide = np.zeros((n, 8), np.uint8)
    wide[:len(values)] = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    bits = np.unpackbits(wide, axis=1, bitorder="little")[:, order]
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def _beyond(planes: np.ndarray, shift: int, at: np.ndarray) -> np.ndarray:
    """The planes' words ``at``, moved down by ``shift`` lanes."""
    skip, rest = at + shift // 64, shift % 64
    last = planes.shape[1] - 1
    low = planes[:, np.minimum(skip, last)]
    if not rest:
        return low
    return (low >> np.uint64(rest)) | (planes[:, np.minimum(skip + 1, last)] << np.uint64(64 - rest))


def near_pairs(planes: np.ndarray, shift: int, active: np.ndarray, radius: int) -> np.ndarray:
    """Lanes i of ``active`` (a mask in words) whose distance to lane i + shift is within the radius."""
    at = np.flatnonzero(active)
    alive = active[at]
    counters = [np.zeros(len(at), np.uint64) for _ in range(radius.bit_length())]
    for start in range(0, BITS, 8):
        group = planes[start:start + 8]
        for carry in group[:, at] ^ _beyond(group, shift, at):
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            alive = alive & ~carry  # the counter overflowed: the distance exceeds the radius for good
        above, equal = np.zeros(len(at), np.uint64), ~np.zeros(len(at), np.uint64)
        for k in reversed(range(len(counters))):
            if radius >> k & 1:
                equal = equal & counters[k]
            else:
                above, equal = above | (equal & counters[k]), equal & ~counters[k]
        alive = alive & ~above
        if not (some := alive != 0).all():
            at, alive, counters = at[some], alive[some], [c[some] for c in counters]
        if not len(at):
            return np.zeros(0, np.int64)
    word, lane = np.nonzero(np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return at[word] * 64 + lane


def joining_links(values: np.ndarray, group_ends: np.ndarray, radius: int, last: int = 0) -> list[tuple[int, int]]:
    """Links within the radius that join two groups, for rows sorted by key.

    ``group_ends`` holds for each row the end of its key's rows; ``last`` marks
    bits that mostly agree and are compared last.
    """
    order = sorted(range(BITS), key=lambda k: last >> k & 1)
    planes, n = _planes(values, order), len(values)
    group, lanes, found = np.arange(n), np.arange(n), []
    for shift in range(1, int((group_ends - lanes).max(initial=0))):
        lanes = lanes[lanes + shift < group_ends[lanes]]
        lanes_now = lanes[group[lanes] != group[lanes + shift]]
        mask = np.zeros(planes.shape[1] * 64, np.uint8)
        mask[lanes_now] = 1
        for i in near_pairs(planes, shift, np.packbits(mask, bitorder="little").view(np.uint64), radius).tolist():
            a, b = group[i], group[i + shift]
            if a != b:
                low, end = min(a, b), group_ends[i]
                part = group[low:end]
                part[part == max(a, b)] = low
                found.append((i, i + shift))
    return found


def near_links(prints: DataFrame, radius: int, ws: Workspace) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within the radius of each other."""
    rows = prints.count()
    masks = masks_for(rows, radius)
    keyed = prints.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("key"))
        for i, m in enumerate(masks)))).alias("k")).select("fingerprint", "k.*")
    large = ws.write(keyed.groupBy("choice", "key").count().where(F.col("count") > CELL_ROWS)
                     .withColumn("parts", F.ceil(F.col("count") / CELL_ROWS).cast("int")).drop("count"), "large-keys")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = (keyed.join(large, ["choice", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("fingerprint", "choice", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    tasks = max(1, rows * len(masks) // TASK_ROWS)
    cells = cells.withColumn("task", F.pmod(F.xxhash64("choice", "key", "i", "j"), F.lit(tasks)))

    def compare(table: pa.Table) -> pa.Table:
        columns = [table.column(c).to_numpy() for c in ("choice", "key", "i", "j")]
        order = np.lexsort(columns[::-1])
        values = table.column("fingerprint").to_numpy()[order].view(np.uint64)
        change = np.zeros(max(0, len(values) - 1), bool)
        for column in columns:
            change |= np.diff(column[order]) != 0
        ends = np.append(np.flatnonzero(change) + 1, len(values))
        group_ends = np.repeat(ends, np.diff(ends, prepend=0))
        links = np.array(joining_links(values, group_ends, radius), np.int64).reshape(-1, 2)
        signed = values.view(np.int64)
        return pa.table({"a": signed[links[:, 0]], "b": signed[links[:, 1]]})

    return cells.groupBy("task").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, ws: Workspace, shingle: int = 4, radius: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest id that can be reached over fingerprints at
    most ``radius`` bits apart. Null and blank texts have fingerprint zero and
    link like any other. An empty table gives no rows.
    """
    prints = ws.write(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    firsts = ws.write(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct")
    links = ws.write(near_links(firsts.select("fingerprint"), radius, ws), "links")
    roots = components(links, ws).withColumnRenamed("node", "fingerprint")
    rooted = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = ws.write(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "smallest")
    named = ws.write(rooted.join(smallest, "root").select("fingerprint", "component_id"), "components")
    return (prints.join(named, "fingerprint")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_first(docs: DataFrame, ws: Workspace, shingle: int = 4, radius: int = 4,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the smallest id of their group, with all their columns; documents without an id stay."""
    found = near_duplicates(docs, ws, shingle, radius, id_col, text_col)
    later = ws.write(found.where(F.col(id_col) > F.col("component_id")).select(F.col(id_col).alias("__later")).distinct(), "later")
    return docs.join(later, docs[id_col] == later["__later"], "left_anti")
