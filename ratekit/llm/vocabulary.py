"""Texts as codes of a chunk's own word list, so that a value per distinct word reaches every text.

Joining each word of a corpus to a large table of words would shuffle the whole
corpus word by word. Here a chunk of neighbouring documents lists each of its
words once. Only the lists are shuffled. They travel in groups: all words of a
chunk that hash to the same bucket are one row, which takes a fraction of the
space and time of a row for each word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.llm.texts import SLICE_BYTES, blocks, utf8
from ratekit.workspace import Workspace

#: A chunk ends once it has so many distinct words or words in all.
CHUNK_WORDS, CHUNK_LENGTH = 1 << 20, 1 << 25
#: Codes are stored as three bytes, each in a column of its own, which packs well. A block of texts adds at most 4M codes to a chunk.
PLANES = ["low", "middle", "high"]
#: Codes turned into values at once, which bounds the memory of a task.
USED_CODES = 1 << 20
#: Buckets of words for each shuffle partition, so that partitions get about the same number of words.
BUCKETS = 8


def buckets(spark: SparkSession) -> int:
    return BUCKETS * int(spark.conf.get("spark.sql.shuffle.partitions"))


def squeeze(numbers: np.ndarray) -> bytes:
    """Compress 32-bit numbers; their first bytes come first, then their second ones, and so on."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T))


def expand(data: list[bytes]) -> np.ndarray:
    """The numbers of several squeezed arrays, one after the other."""
    parts = (np.frombuffer(zstandard.decompress(d), np.uint8).reshape(4, -1).T for d in data)
    return np.concatenate([np.zeros(0, "<i4"), *(np.ascontiguousarray(part).view("<i4").ravel() for part in parts)])


def group_ends(sorted_keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the end of the last."""
    return np.concatenate(([0], np.flatnonzero(np.diff(sorted_keys)) + 1, [len(sorted_keys)])).astype(np.int32)


def squeeze_values(values: pa.Array, cuts: list[int]) -> dict[str, pa.Array]:
    """Large binary values in groups that begin at ``cuts``: their sizes and contents, both in 32-bit numbers."""
    flat, bounds = flat_values(values, "<i4")
    spans = list(zip(cuts, cuts[1:]))
    return {"sizes": pa.array([squeeze(np.diff(bounds[a:b + 1])) for a, b in spans], pa.binary()),
            "packed": pa.array([squeeze(flat[bounds[a]:bounds[b]]) for a, b in spans], pa.binary())}


def expand_values(table: pa.Table) -> pa.Array:
    """The values of all groups of a table, one after the other."""
    sizes, packed = (expand(table.column(c).to_pylist()) for c in ("sizes", "packed"))
    bounds = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64) * 4))
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(packed)])


class _Codes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def encode(docs: DataFrame, split: Callable[[bytes], list[bytes]], ws: Workspace, counted: str = "true",
           id_col: str = "doc_id", text_col: str = "text", spell: Callable[[bytes], bytes] = bytes) -> tuple[DataFrame, DataFrame]:
    """Documents as (chunk, id, counted, and the codes' bytes) and word lists as (chunk, bucket, codes, words, n).

    ``split`` cuts a text into words, and ``spell`` gives the form in which each
    distinct one is listed. ``words`` has one word a line. ``n`` counts each in
    those of the chunk's documents for which the SQL condition ``counted`` holds.
    """
    number = buckets(docs.sparkSession)
    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    schema = f"kind string, chunk long, id {kind}, counted boolean, low binary, middle binary, high binary, bucket long, codes binary, words string, n array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 24
        codes, counts, length, id_type = _Codes(), np.zeros(0, np.int64), 0, pa.int64()

        def rows(**columns) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            whole = {"kind": pa.string(), "chunk": pa.int64(), "id": id_type, "counted": pa.bool_(), **dict.fromkeys(PLANES, pa.binary()),
                     "bucket": pa.int64(), "codes": pa.binary(), "words": pa.string(), "n": pa.list_(pa.int32())}
            columns |= {"kind": pa.array(["text" if "id" in columns else "word"] * n), "chunk": pa.array(np.full(n, chunk))}
            return pa.RecordBatch.from_arrays([columns[c].cast(t) if c in columns else pa.nulls(n, t) for c, t in whole.items()], list(whole))

        def listed() -> pa.RecordBatch:
            names = [spell(word) for word in codes]
            bucket = np.fromiter(map(crc32, names), np.int64, len(names)) % number
            order = np.argsort(bucket, kind="stable").astype("<i4")
            cuts = group_ends(bucket[order])
            parts = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
            return rows(bucket=pa.array(bucket[order[cuts[:-1]]]), codes=pa.array([squeeze(np.diff(part, prepend=0)) for part in parts], pa.binary()),
                        words=pa.array([b"\n".join([names[i] for i in part.tolist()]) for part in parts], pa.binary()),
                        n=pa.ListArray.from_arrays(pa.array(cuts), pa.array(counts[order].astype(np.int32))))

        for whole in batches:
            id_type = whole.column("id").type
            for batch in blocks(whole, "text", SLICE_BYTES):
                data, bounds = utf8(batch.column("text"))
                raw = data.tobytes()
                found = [np.fromiter(map(codes.__getitem__, w), np.uint32, len(w)) for w in
                         (split(raw[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))]
                learned = [c for c, yes in zip(found, batch.column("counted").to_pylist()) if yes]
                more = np.bincount(np.concatenate(learned), minlength=len(codes)) if learned else np.zeros(len(codes), np.int64)
                more[:len(counts)] += counts
                counts, length = more, length + sum(map(len, found))
                yield rows(id=batch.column("id"), counted=batch.column("counted"), **{plane: pa.array([(c >> 8 * k).astype(np.uint8).tobytes() for c in found], pa.binary()) for k, plane in enumerate(PLANES)})
                if len(codes) > CHUNK_WORDS or length > CHUNK_LENGTH:
                    yield listed()
                    codes, counts, length, chunk = _Codes(), np.zeros(0, np.int64), 0, chunk + 1
        if codes:
            yield listed()

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.expr(counted), F.lit(False)).alias("counted"))
    texts.mapInArrow(run, schema).write.partitionBy("kind").option("compression", "zstd").parquet(ws.path("encoded"))
    encoded = docs.sparkSession.read.schema(schema).parquet(ws.path("encoded"))  # an empty table leaves no file to take it from
    return (encoded.where("kind = 'text'").select("chunk", "id", "counted", *PLANES),
            encoded.where("kind = 'word'").select("chunk", "bucket", "codes", "words", "n"))


def count_words(lists: DataFrame, *tasks: int) -> DataFrame:
    """The distinct words of all lists with the sums of their counts: (bucket, word, n), dealt out by bucket to so many tasks."""
    one = F.explode(F.arrays_zip(F.split("words", "\n").alias("word"), F.col("n").alias("n")))
    # A word is always in the same bucket, so no shuffle follows the one by bucket.
    return (lists.select("bucket", "words", "n").repartition(*tasks, "bucket").select("bucket", one.alias("one"))
            .groupBy("bucket", F.col("one.word").alias("word")).agg(F.sum("one.n").alias("n")))


def unpack(texts: pa.Table) -> list[np.ndarray]:
    """The codes of each text."""
    planes = zip(*(texts.column(plane).to_pylist() for plane in PLANES))
    return [sum(np.frombuffer(plane, np.uint8).astype(np.uint32) << 8 * k for k, plane in enumerate(three)) for three in planes]


def apply_values(texts: DataFrame, lists: DataFrame, values: DataFrame, use: Callable[[pa.Table, pa.Array], pa.Table], schema: str, ws: Workspace) -> DataFrame:
    """Bring ``values`` to the texts: ``use`` gets texts of one chunk and the values of the chunk's words in order of code.

    ``values`` has a row (word, value) for each word. A value is binary and made up of whole 32-bit numbers.
    """
    bucket = (F.crc32(F.col("word").cast("binary")) % buckets(texts.sparkSession)).alias("bucket")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("bucket").to_numpy()
            order = np.argsort(keys, kind="stable")
            cuts = group_ends(keys[order]).tolist() if len(keys) else [0]
            words = batch.column("word").take(pa.array(order)).to_pylist()
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(keys[order[cuts[:-1]]], pa.int64()), "words": pa.array(["\n".join(words[a:b]) for a, b in zip(cuts, cuts[1:])], pa.string()),
                **squeeze_values(batch.column("value").cast(pa.large_binary()).take(pa.array(order)), cuts)})

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        listed, known = (pc.split_pattern(side.column("words").combine_chunks(), "\n") for side in (left, right))
        found = expand_values(right).take(pc.index_in(listed.flatten(), known.flatten()))
        cuts = np.cumsum([0, *listed.value_lengths().to_pylist()]).tolist()
        return pa.table({"chunk": left.column("chunk"), "codes": left.column("codes"), **squeeze_values(found, cuts)})

    folder = ws.path("values")
    packed = values.select(bucket, "word", "value").mapInArrow(pack, "bucket long, words string, sizes binary, packed binary")
    (lists.select("bucket", "chunk", "codes", "words").groupBy("bucket").cogroup(packed.groupBy("bucket"))
     .applyInArrow(find, "chunk long, codes binary, sizes binary, packed binary")
     .repartition("chunk").write.partitionBy("chunk").option("compression", "zstd").parquet(folder))

    def read(chunk: int) -> pa.Array:
        system, name = fs.FileSystem.from_uri(f"{folder}/chunk={chunk}")
        if system.get_file_info(name).type == fs.FileType.NotFound:  # texts without words
            return pa.array([], pa.large_binary())
        table = pq.read_table(name, filesystem=system, partitioning=None)
        codes = np.concatenate([np.cumsum(expand([part])) for part in table.column("codes").to_pylist()])
        return expand_values(table).take(pa.array(np.argsort(codes)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = right = None
        for batch in batches:
            chunks = batch.column("chunk").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(chunks)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a and chunks[a] != held:
                    held, right = chunks[a], read(chunks[a])
                for part in blocks(batch.slice(a, b - a), "low", USED_CODES):
                    yield from use(pa.Table.from_batches([part]), right).to_batches()

    return texts.mapInArrow(run, schema)


def flat_values(values: pa.Array, kind: np.dtype | str) -> tuple[np.ndarray, np.ndarray]:
    """Binary values as one array of ``kind``, and the n + 1 offsets at which they begin in it."""
    kind = np.dtype(kind)
    if not len(values):
        return np.zeros(0, kind), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[:len(values) + 1] // kind.itemsize
    return np.frombuffer(data, kind, int(bounds[-1])), bounds
