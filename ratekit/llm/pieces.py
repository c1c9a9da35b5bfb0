"""SentencePiece encoding and decoding as relational steps.

The distinct words of the corpus are cut into all substrings of bounded length,
which an equi-join matches with the vocabulary. The matches of a word form its
lattice, and a fold joins its symbols in the order of the vocabulary's ranks, as
byte-pair models are defined; the ids equal those of the SentencePiece library.
Texts are cut only between characters that no piece joins. All white space is
kept: spaces belong to the word after them, and other characters without a piece
become their bytes.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.llm import vocabulary
from ratekit.workspace import Workspace

MARK = "▁"
#: Longer words are cut wherever no piece joins two characters. What is longer still gets its lattice from a dictionary, not from the join.
PART_BYTES = 120
#: Listed words, repeats between lists included, that one task cuts into pieces.
TASK_WORDS = 80_000


def joined_pairs(path: str) -> set[tuple[str, str]]:
    """All pairs of neighbouring characters in the pieces of the vocabulary."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {pair for i in range(model.get_piece_size()) if not model.is_byte(i) for pair in pairwise(model.id_to_piece(i))}


def splitter(pairs: set[tuple[str, str]]) -> Callable[[bytes], list[bytes]]:
    """A function that cuts a text, after the space that opens it, into words that no piece spans.

    ``pairs`` are the characters that pieces join. A word begins with the spaces
    before it. Closing punctuation that no piece joins to a letter is a word of
    its own, so that the list of distinct words stays short.
    """
    if any(b == MARK != a for a, b in pairs):
        raise ValueError("the vocabulary has pieces with a space after another character")
    used = {char for pair in pairs for char in pair}
    alone = "".join(c for c in "\t\n\v\f\r" if c not in used).encode()
    after_letters = {b for a, b in pairs if a.isalpha() or a in "×÷"}
    marks = re.escape("".join(m for m in string.punctuation if m not in after_letters)).encode()
    closing = rb"(?![" + marks + rb"]++(?![^ \t-\r]))" if marks else b""
    letters = rb"(?:[A-Za-z]++|\xc3[\x80-\xbf])++"  # also those from À to ÿ
    other = rb"[^ A-Za-z\xc3" + alone + rb"]"
    word = rb"(?=[^" + alone + rb"]) *+" + other + rb"*+(?:" + letters + rb"(?:" + closing + other + rb"++)?+)*+"
    find = re.compile(word + (rb"|[" + alone + rb"]++" if alone else b"")).findall

    def cut(word: bytes) -> Iterator[bytes]:
        text, start = word.decode(), 0
        for i, pair in enumerate(pairwise(text.replace(" ", MARK)), 1):
            if pair not in pairs:
                yield text[start:i].encode()
                start = i
        yield text[start:].encode()

    def split(text: bytes) -> list[bytes]:
        found = find(b" " + text) if text else []
        return found if max(map(len, found), default=0) <= PART_BYTES else [part for word in found for part in (cut(word) if len(word) > PART_BYTES else [word])]

    return split


def spell(word: bytes) -> bytes:
    """A word as it is listed: without line breaks, which separate the words of a list."""
    return word.replace(b"\x1b", b"\x1be").replace(b"\n", b"\x1bn")


def piece_table(spark: SparkSession, path: str) -> DataFrame:
    """The vocabulary as (piece, piece_id, rank); the piece of rank 0 is joined first."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    rows = [(model.id_to_piece(i), i, -model.get_score(i)) for i in usual]
    return spark.createDataFrame(rows, "piece string, piece_id int, rank double")


def byte_ids(path: str) -> list[int]:
    """The ids of the 256 pieces that stand for single bytes."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]


class Spans:
    """The pieces in a long word, looked up when asked for; a span is 1024 times its start plus its length."""

    def __init__(self, text: str, numbers: dict[str, int]):
        self.text, self.numbers = text, numbers

    def get(self, span: int, default: int = -1) -> int:
        return self.numbers.get(self.text[span >> 10:(span >> 10) + (span & 1023)], default)


def join_symbols(length: int, lattice: dict[int, int] | Spans, ranks: list[int]) -> list[int]:
    """Join neighbouring symbols of a word, the best rank and then the leftmost first, and return the cuts that are left.

    ``lattice`` holds the number of each piece in the word by 1024 times its start plus its length, ``ranks`` the rank of each number.
    """
    ends, before = list(range(1, length + 1)), list(range(-1, length))
    queue = [(ranks[k], a, a + 2) for a in range(length - 1) if (k := lattice.get(a << 10 | 2, -1)) >= 0]
    heapify(queue)
    while queue:
        _, a, c = heappop(queue)
        b = ends[a]
        if not 0 < b < length or ends[b] != c:  # one of the two symbols was joined to another
            continue
        ends[a], ends[b], before[c] = c, 0, a
        if c < length and (k := lattice.get(a << 10 | ends[c] - a, -1)) >= 0:
            heappush(queue, (ranks[k], a, ends[c]))
        if a and (k := lattice.get(before[a] << 10 | c - before[a], -1)) >= 0:
            heappush(queue, (ranks[k], before[a], c))
    return [0, *(end for end in ends if end)]


def segment(lists: DataFrame, path: str) -> DataFrame:
    """The piece ids of each distinct word of the lists: (word, value), the ids as little-endian 32-bit integers."""
    spark = lists.sparkSession
    # The pieces are numbered in the order in which they are joined. Those of equal rank are joined from the left.
    table = piece_table(spark, path).toArrow().sort_by([("rank", "ascending"), ("piece_id", "ascending")])
    names, by_number, raw = table.column("piece").to_pylist(), table.column("piece_id").to_pylist(), byte_ids(path)
    ranks = np.unique(table.column("rank").to_numpy(), return_inverse=True)[1].tolist()
    longest, numbers = max(map(len, names)), {name: k for k, name in enumerate(names)}
    pieces = spark.createDataFrame(list(numbers.items()), "piece string, number long")
    # A word grows to dozens of substrings, which stay in the task of their word's bucket from here on.
    tasks = (lists.agg(F.sum(F.size("n"))).first()[0] or 0) // TASK_WORDS + 1
    plain = F.replace(F.replace("word", F.lit("\x1bn"), F.lit("\n")), F.lit("\x1be"), F.lit("\x1b"))
    marked = vocabulary.count_words(lists, tasks).select("bucket", "word", F.translate(plain, " ", MARK).alias("text"))
    last = F.when(F.length("text") > PART_BYTES, 0).otherwise(F.length("text") - 1)  # the fold looks up the pieces of long words
    starts = marked.select("bucket", "word", "text", F.explode(F.sequence(F.lit(0), last)).alias("start"))
    spans = starts.select("bucket", "word", "text", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("text") - F.col("start")))).alias("n"))
    matched = (spans.select("bucket", "word", "start", "n", F.substring("text", F.col("start") + 1, F.col("n")).alias("piece"))
               .join(F.broadcast(pieces), "piece", "left").where("number is not null or n = 1"))
    # An edge is one number: the piece, then the start and the length. Characters without a piece have number -1.
    edge = F.coalesce("number", F.lit(-1)) * (1 << 20) + F.col("start") * 1024 + F.col("n")
    lattice = matched.groupBy("bucket", "word").agg(F.collect_list(edge).alias("edges")).drop("bucket")

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges, out, a = batch.column("edges"), [], 0
            flat = edges.flatten().to_numpy()
            span, number = (flat & (1 << 20) - 1).tolist(), (flat >> 20).tolist()
            for word, b in zip(batch.column("word").to_pylist(), np.cumsum(edges.value_lengths().to_numpy()).tolist()):
                text = word.replace("\x1bn", "\n").replace("\x1be", "\x1b")
                found = dict(zip(span[a:b], number[a:b])) if len(text) <= PART_BYTES else Spans(text.replace(" ", MARK), numbers)
                ids = []
                for x, y in pairwise(join_symbols(len(text), found, ranks)):
                    if (k := found.get(x << 10 | y - x, -1)) >= 0:
                        ids.append(by_number[k])
                    else:  # a character outside the vocabulary becomes its bytes
                        ids += [raw[k] for k in text[x:y].encode()]
                out.append(np.array(ids, "<i4").tobytes())
                a = b
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(out, pa.binary())], ["word", "value"])

    return lattice.mapInArrow(fold, "word string, value binary")


def encode(docs: DataFrame, path: str, ws: Workspace, id_col: str = "doc_id", text_col: str = "text", decoded: str | None = None) -> DataFrame:
    """The piece ids of every document: (id, ids). Null and empty texts have none.

    ``decoded`` names a column for the text that the ids decode to, worked out in the same pass.
    """
    texts, lists = vocabulary.encode(docs, splitter(joined_pairs(path)), ws, "false", id_col, text_col, spell)
    segmented = ws.write(segment(lists, path), "segmented")
    decode_all = decoder(path) if decoded else None

    def use(left: pa.Table, right: pa.Array) -> pa.Table:
        flat, bounds = vocabulary.flat_values(right, "<i4")
        out = []
        for codes in vocabulary.unpack(left):
            size = bounds[codes + 1] - bounds[codes]
            shift = np.repeat(bounds[codes] - np.cumsum(size) + size, size)
            out.append(flat[shift + np.arange(len(shift))])
        offsets = np.cumsum([0, *map(len, out)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*out, flat[:0]]), pa.int32()))
        columns = {"id": left.column("id"), "ids": ids}
        return pa.table(columns | {"decoded": decode_all(ids)} if decode_all else columns)

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, ids array<int>" + (", decoded string" if decoded else "")
    found = vocabulary.apply_values(texts, lists, segmented, use, schema, ws).withColumnRenamed("id", id_col)
    return found.withColumnRenamed("decoded", decoded) if decoded else found


def decoder(path: str) -> Callable[[pa.Array], pa.Array]:
    """A function that gives the text of each list of piece ids; null has none."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = {i: bytes([b]) for b, i in enumerate(byte_ids(path))}
    table = [special.get(i, model.id_to_piece(i).replace(MARK, " ").encode()) for i in range(model.get_piece_size())]

    def spelled(pieces: pa.Array, ids: pa.Array) -> bytes:
        if not len(ids):
            return b""
        _, ends, data = pieces.take(ids).buffers()  # the pieces taken lie side by side
        return data[1:int(np.frombuffer(ends, np.int64)[len(ids)])].to_pybytes()  # no text begins with the space of its first word

    def texts(column: pa.Array) -> pa.Array:
        pieces = pa.array(table, pa.large_binary())
        return pa.array([spelled(pieces, ids.values) if ids.is_valid else None for ids in column], pa.binary()).cast(pa.string())

    return texts


def decode(encoded: DataFrame, path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text that the piece ids stand for."""
    return encoded.withColumn(text_col, F.arrow_udf(decoder(path), "string")(ids_col))
