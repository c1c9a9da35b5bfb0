"""Log probability of texts under a unigram model of subword pieces.

A word can be cut into pieces in many ways, and its probability is the sum over
all of them, found with a forward recursion in log space. The pieces and their
first probabilities come from an existing vocabulary; expectation maximisation
over the counts of all learned words then fits the probabilities to the corpus.
All texts together have probability one, so scores can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm import vocabulary
from ratekit.workspace import Workspace

MARK = "▁"
ROUNDS = 4
#: Count that every piece has before any is seen.
PRIOR = 0.01
#: Words cut by one task.
TASK_WORDS = 100_000
#: What is known of a word: how often it was learned, and its log10 probability.
VALUE = np.dtype([("c", "<i8"), ("log10", "<f8")])


class Cutter:
    """Finds every piece of a vocabulary inside a word. Characters without a piece are cut into their bytes."""

    def __init__(self, pieces: list[str]):
        """``pieces`` starts with one piece for each of the 256 byte values."""
        self.index = {p: i for i, p in enumerate(pieces) if i >= 256}
        self.prefixes = {p[:k] for p in self.index for k in range(1, len(p))}

    def cut(self, word: str) -> tuple[list[int], list[int]]:
        """The bytes at which pieces start, in ascending order, and the pieces' numbers."""
        starts, numbers, at, word = [], [], 0, MARK + word
        for i, char in enumerate(word):
            raw, j, part = char.encode(), i + 1, char
            whole = char in self.index
            while True:
                if (k := self.index.get(part)) is not None:
                    starts.append(at)
                    numbers.append(k)
                if j == len(word) or part not in self.prefixes:
                    break
                j += 1
                part = word[i:j]
            if not whole:
                starts.extend(range(at, at + len(raw)))
                numbers.extend(raw)
            at += len(raw)
        return starts, numbers


class Lattices:
    """All ways to cut each of many words into pieces.

    The recursions move through all words at once, byte by byte, so a step is a
    few array operations whatever the number of words.
    """

    def __init__(self, starts: pa.ListArray, numbers: pa.ListArray, sizes: np.ndarray):
        """``sizes`` holds the pieces' lengths in bytes; each word has at least one piece."""
        self.piece, start = numbers.flatten().to_numpy(), starts.flatten().to_numpy()
        counts = starts.value_lengths().to_numpy()
        end = start + sizes[self.piece]
        length = np.maximum.reduceat(end, np.cumsum(counts) - counts) if len(counts) else np.zeros(0, np.int64)
        self.last = np.cumsum(length + 1) - 1
        self.first = self.last - length
        self.word = np.repeat(np.arange(len(counts)), counts)
        self.source, self.target = self.first[self.word] + start, self.first[self.word] + end
        self.start, self.end = start, end

    def _totals(self, known: np.ndarray, source: np.ndarray, target: np.ndarray, step: np.ndarray, costs: np.ndarray) -> np.ndarray:
        """For each place the log of the summed probabilities of all ways from ``known`` to it."""
        total = np.full(self.last[-1] + 1, -np.inf)
        total[known] = 0
        order = np.argsort(step.astype(np.uint16) if step.max() < 1 << 16 else step, kind="stable")
        source, target, costs = source[order], target[order], costs[order]
        edges = [0, *(np.flatnonzero(np.diff(step[order])) + 1).tolist(), len(order)]
        for a, b in zip(edges, edges[1:]):
            values, into = total[source[a:b]] + costs[a:b], target[a:b]
            group = np.flatnonzero(np.diff(into, prepend=-1))
            highest = np.maximum.reduceat(values, group)
            shares = np.exp(values - np.repeat(highest, np.diff(group, append=b - a)))
            total[into[group]] = highest + np.log(np.add.reduceat(shares, group))
        return total

    def forward(self, logs: np.ndarray) -> np.ndarray:
        return self._totals(self.first, self.source, self.target, self.end, logs[self.piece])

    def log_probabilities(self, logs: np.ndarray) -> np.ndarray:
        """The words' log probabilities, given those of the pieces."""
        return self.forward(logs)[self.last] if len(self.last) else np.zeros(0)

    def expected(self, logs: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """How often each piece is expected in so many copies of each word."""
        if not len(self.last):
            return np.zeros(len(logs))
        before = self.forward(logs)
        # Backwards, the pieces that start last come first; those of a word with the same start end up at one place.
        after = self._totals(self.last, self.target, self.source, self.start.max() - self.start, logs[self.piece])
        shares = np.exp(before[self.source] + logs[self.piece] + after[self.target] - before[self.last][self.word])
        return np.bincount(self.piece, shares * copies[self.word], len(logs))


def vocabulary_pieces(path: str) -> tuple[list[str], np.ndarray]:
    """Pieces of a SentencePiece model after the 256 bytes, and log weights: scores are ranks, whose frequencies fall as their inverse."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    usual = [i for i in usual if model.get_score(i) > -1e8 or model.id_to_piece(i) == MARK]
    logs = -np.log(2 + np.minimum(len(usual), np.abs([0.0] * 256 + [model.get_score(i) for i in usual])))
    logs[:256] = logs[256:].min(initial=-1.0)
    return [f"<{b}>" for b in range(256)] + [model.id_to_piece(i) for i in usual], logs


def piece_sizes(pieces: list[str]) -> np.ndarray:
    return np.array([1] * 256 + [len(p.encode()) for p in pieces[256:]])


def cut_words(words: DataFrame, pieces: list[str]) -> DataFrame:
    """``words`` (word, c) with the pieces inside each word: where they start, and their numbers."""
    cutter = words.sparkSession.sparkContext.broadcast(Cutter(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, numbers = zip(*map(cutter.value.cut, batch.column("word").to_pylist())) if batch.num_rows else ((), ())
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("c"), pa.array(starts, kind), pa.array(numbers, kind)],
                                             ["word", "c", "starts", "numbers"])

    return words.select("word", "c").mapInArrow(run, "word string, c long, starts array<int>, numbers array<int>")


def fit(cut: DataFrame, pieces: list[str], logs: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Fit the pieces' log probabilities to words and their counts, as ``cut_words`` returns them."""
    context, sizes = cut.sparkSession.sparkContext, piece_sizes(pieces)
    logs = logs - np.log(np.exp(logs).sum())
    for _ in range(rounds):
        shared = context.broadcast((logs, sizes))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            logs, sizes = shared.value
            counts = np.zeros(len(logs))
            for batch in batches:
                counts += Lattices(batch.column("starts"), batch.column("numbers"), sizes).expected(logs, batch.column("c").to_numpy())
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["piece", "n"])

        expected = (cut.where("c > 0").select("c", "starts", "numbers").mapInArrow(run, "piece long, n double")
                    .groupBy("piece").agg(F.sum("n").alias("n")).toArrow())
        counts = np.full(len(pieces), PRIOR)
        counts[expected.column("piece").to_numpy()] += expected.column("n").to_numpy()
        logs = np.log(counts / counts.sum())
    return logs


def score(docs: DataFrame, model_path: str, ws: Workspace, learn: str = "true", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document after learning from those for which the SQL condition ``learn`` holds.

    Returns id, learned, n_tokens (words and the end), n_known (of them seen in
    learning), train_tokens, base_score (log10 under smoothed word counts) and
    score (log10 probability under the piece model). A null text counts as empty.
    """
    texts, lists = vocabulary.encode(docs, lambda text: text.lower().split(), ws, learn, id_col, text_col)
    words = ws.write(vocabulary.count_words(lists).withColumnRenamed("n", "c"), "words")
    learned, distinct, listed = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0), F.count("word")).first()
    ends = texts.where("counted").count()
    total, distinct = learned + ends, distinct + (ends > 0)
    end = (ends + 1) / (total + 2)
    pieces, logs = vocabulary_pieces(model_path)
    # Cutting takes most of the time, so words are dealt out by their number, and cut once for all rounds.
    cut = ws.write(cut_words(words.repartition(1 + listed // TASK_WORDS, "word"), pieces), "cut-words")
    shared = docs.sparkSession.sparkContext.broadcast((fit(cut, pieces, logs), piece_sizes(pieces)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs, sizes = shared.value
            found = (log(1 - end) + Lattices(batch.column("starts"), batch.column("numbers"), sizes).log_probabilities(logs)) / log(10)
            values = np.empty(len(found), VALUE)
            values["c"], values["log10"] = batch.column("c").to_numpy(), found
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array([v.tobytes() for v in values], pa.binary())], ["word", "value"])

    weighed = ws.write(cut.mapInArrow(weigh, "word string, value binary"), "weighed")
    whole = total + 0.5 * (distinct + 1)

    def use(left: pa.Table, right: pa.Array) -> pa.Table:
        values, _ = vocabulary.flat_values(right, VALUE)
        seen, logs = values["c"], values["log10"]
        base = np.log10((seen + 0.5) / whole)
        found = vocabulary.unpack(left)
        return pa.table({
            "id": left.column("id"), "learned": left.column("counted"), "n_tokens": pa.array([len(c) + 1 for c in found], pa.int64()),
            "n_known": pa.array([int((seen[c] > 0).sum()) + (ends > 0) for c in found], pa.int64()), "train_tokens": pa.array([total] * len(found), pa.int64()),
            "base_score": pa.array([float(base[c].sum() + np.log10((ends + 0.5) / whole)) for c in found], pa.float64()),
            "score": pa.array([float(logs[c].sum() + np.log10(end)) for c in found], pa.float64())})

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return vocabulary.apply_values(texts, lists, weighed, use, schema, ws).withColumnRenamed("id", id_col)
