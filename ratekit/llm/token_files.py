"""Token ids in seekable zstandard files.

A file holds one independent frame per document (its ids as little-endian
unsigned 32-bit integers), a skippable frame with the documents' own ids, and
the seek table of the zstandard seekable format: compressed size, raw size and
checksum of every frame. A reader fetches the table from the end of the file
and decompresses only the documents it wants.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratekit.llm.texts import blocks, utf8
from ratekit.workspace import Workspace

#: Magic numbers of the seekable format: skippable frames for document ids and for the seek table, and the footer.
IDS_FRAME, SEEK_FRAME, SEEK_FOOTER = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("raw", "<u4"), ("checksum", "<u4")])

#: Distinct words whose ids a Python worker remembers from task to task; a full memory starts anew.
MEMORY = 600_000
SPECIAL = b"<|"


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    The ids of each distinct word are worked out once and then looked up.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = Tokenizer.from_file(path), {}

    def _learn(self, words: list[bytes]) -> None:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(words, found))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > MEMORY:
            self.known.clear()
        # The tokenizer lower-cases by itself; special tokens must be left as they are written.
        split = [(t if SPECIAL in t else t.lower()).split() for t in texts]
        known = self.known
        new = {w for words in split for w in words if w not in known}
        # A mark after a letter is a token of its own, so such a word needs only the ids of its letters.
        ended = {w for w in new if w[-1:] in b",." and w[-2:-1].isalpha() and SPECIAL not in w}
        self._learn(list({*(new - ended), *(w[:-1] for w in ended if w[:-1] not in known), b",", b"."}))
        known.update((w, known[w[:-1]] + known[w[-1:]]) for w in ended)
        return [b"".join(map(known.__getitem__, words)) for words in split]


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's own encoder, kept for its later tasks."""
    return WordEncoder(path)


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def write_file(path: str, documents: Iterator[tuple[pa.Array, list[bytes]]]) -> int:
    """Write batches of (document ids, contents) as one file and return the number of documents."""
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(os.path.dirname(name), recursive=True)
    packer, table, ids = zstandard.ZstdCompressor(level=1), [], []
    with system.open_output_stream(name, compression=None) as out:
        for keys, contents in documents:
            ids.append(keys)
            for content in contents:
                out.write(frame := packer.compress(content))
                table.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        sink = pa.BufferOutputStream()
        column = pa.chunked_array(ids) if ids else pa.chunked_array([[]], pa.int64())
        with pa.ipc.new_stream(sink, pa.schema([("id", column.type)])) as stream:
            stream.write_table(pa.table({"id": column}))
        content = packer.compress(sink.getvalue().to_pybytes())
        out.write(_skippable(IDS_FRAME, content))
        table.append((len(content) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        entries = np.array(table, ENTRY).tobytes()
        out.write(_skippable(SEEK_FRAME, entries + struct.pack("<IBI", len(table), HAS_CHECKSUMS, SEEK_FOOTER)))
    return len(table) - 1


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        end = self.file.size()
        count, flags, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEK_FOOTER or not flags & HAS_CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        table = np.frombuffer(self.file.read_at(count * ENTRY.itemsize, end - 9 - count * ENTRY.itemsize), ENTRY)
        starts = np.concatenate(([0], np.cumsum(table["packed"], dtype=np.int64)))
        self.entries, self.starts, self.unpacker = table[:-1], starts, zstandard.ZstdDecompressor()
        ids = self.file.read_at(int(table["packed"][-1]) - 8, int(starts[-2]) + 8)
        self.ids = pa.ipc.open_stream(self.unpacker.decompress(ids)).read_all().column("id").combine_chunks()

    def __len__(self) -> int:
        return len(self.entries)

    def __getitem__(self, i: int) -> np.ndarray:
        """The token ids of the i-th document. Damaged content raises an error."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        packed, raw, checksum = self.entries[i].tolist()
        content = self.unpacker.decompress(self.file.read_at(packed, int(self.starts[i])), max_output_size=raw)
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {i} is damaged")
        return np.frombuffer(content, "<u4")


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, ws: Workspace, end_id: int | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts and write them in ascending order of id; returns the files as (part, path, documents).

    Null texts count as empty. ``end_id`` is appended to every document. Each
    attempt of a task writes a file of its own, and only the files of finished
    tasks are listed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, encoder = f"{folder}/{uuid.uuid4().hex}.tokens.zst", word_encoder(tokenizer)
        end = b"" if end_id is None else struct.pack("<I", end_id)

        def encoded() -> Iterator[tuple[pa.Array, list[bytes]]]:
            for whole in batches:
                for batch in blocks(whole, "text"):
                    data, bounds = utf8(batch.column("text"))
                    raw = data.tobytes()
                    texts = [raw[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                    yield batch.column("id"), [ids + end for ids in encoder.encode(texts)]

        written = write_file(path, encoded())
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [path], "documents": [written]})

    ordered = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id"))
    return ws.write(ordered.mapInArrow(run, "part long, path string, documents long").where("documents > 0"), "files")


def read_tokens(files: DataFrame, id_type: str, ws: Workspace) -> DataFrame:
    """One row per stored document: id, start (ids of all documents before it), n_tokens and ids_crc32."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, path in zip(batch.column("part").to_pylist(), batch.column("path").to_pylist()):
                file = TokenFile(path)
                crcs = [zlib.crc32(file[i].tobytes()) for i in range(len(file))]
                n = file.entries["raw"].astype(np.int64) // 4
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(n), pa.int64()), file.ids, pa.array(np.cumsum(n) - n), pa.array(n),
                                                  pa.array(crcs, pa.int64())], ["part", "id", "start", "n_tokens", "ids_crc32"])

    number = max(1, files.count())
    rows = ws.write(files.select("part", "path").repartition(number, "part")
                    .mapInArrow(run, f"part long, id {id_type}, start long, n_tokens long, ids_crc32 long"), "stored")
    # One row per file, of which there are as many as tasks that wrote.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").select("id", (F.col("offset") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
