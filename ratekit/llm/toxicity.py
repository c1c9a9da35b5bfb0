"""Toxicity scores that see through disguised spelling.

Disguised words (look-alike digits and symbols, letters set apart, letters
repeated) are restored with a noisy-channel decoder: each character opens a few
alternatives, a separator between single letters stays or goes, and Viterbi picks
the likeliest path under a character trigram model. The restored text is then scored by a logistic regression on its words
and word beginnings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.linear import Ftrl, Sparse, examples, labelled_texts, score_texts, sigmoid
from ratekit.llm.texts import LOWER, blocks, mix, span_hashes, utf8, words

FEATURE_BITS = 20
PREFIXES = (4, 5, 6)
#: Labelled documents that the model is fitted on, at most.
TRAIN_ROWS = 8000
#: Distinct disguised words whose restored form a task remembers.
MEMORY = 1 << 16

#: Letters that each look-alike may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Log cost of reading a look-alike as a letter, of dropping it, and of dropping repeats of a letter seen twice or more often.
READ, DROP, UNDOUBLE, SQUEEZE = -0.5, -6.0, -5.0, -1.0
#: Log cost of taking exclamation marks at the end of a word as such.
EXCLAIM = -1.0
#: Characters that set letters apart.
SEPARATORS = " .*_-"

_SIGNS = re.escape("".join(LOOKALIKES))
_GLYPH = rf"[A-Za-z{_SIGNS}]"
#: Words with a look-alike. Without any letter, "@" or "$$" it is a number or punctuation.
_DISGUISED = re.compile(rf"(?<!{_GLYPH})(?={_GLYPH}*(?:[A-Za-z@]|\$\$))[A-Za-z]*+[{_SIGNS}]{_GLYPH}*+".encode())
_REPEATED = re.compile(rb"[a-z]*([a-z])\1\1[a-z]*", re.I)
_SPACED = re.compile(rf"(?<!{_GLYPH}){_GLYPH}(?:[{re.escape(SEPARATORS)}]{_GLYPH}){{2,}}(?!{_GLYPH})".encode())

_PLAIN = re.compile(r"\b[a-z]{1,20}\b")

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True
_LATIN = IS_LETTER & (np.arange(256) < 128)
_IS_SIGN = np.zeros(256, bool)
_IS_SIGN[[*"".join(LOOKALIKES).encode()]] = True


class Speller:
    """Character trigram model of words, and the decoder that uses it."""

    def __init__(self, three: dict[str, int]):
        """``three``: how often each character trigram was seen in words padded as ``^^word^``."""
        two: Counter = Counter()
        for gram, n in three.items():
            two[gram[:2]] += n
        self.known = {gram: log((n + 0.1) / (two[gram[:2]] + 3)) for gram, n in three.items()}
        self.unseen = {gram: log(0.1 / (n + 3)) for gram, n in two.items()}
        self.restore = lru_cache(MEMORY)(self._restore)

    def __getstate__(self) -> tuple:
        return self.known, self.unseen  # each task remembers words of its own

    def __setstate__(self, state: tuple) -> None:
        self.known, self.unseen = state
        self.restore = lru_cache(MEMORY)(self._restore)

    def cost(self, before: str, letter: str) -> float:
        return self.known.get(before + letter) or self.unseen.get(before, log(0.1 / 3))

    def _restore(self, seen: str) -> str:
        """The likeliest words behind ``seen``, in lower case."""
        paths = {"^^": (0.0, None)}
        steps = []
        runs = [(char, sum(1 for _ in run)) for char, run in groupby(seen.lower())]
        for i, (char, n) in enumerate(runs):
            if char in SEPARATORS:
                options = [("", 0.0), (char, 0.0)]
            elif char in LOOKALIKES:
                drop = EXCLAIM if char == "!" and (i + 1 == len(runs) or runs[i + 1][0] in SEPARATORS) else DROP
                options = [(letter * k, READ * n) for letter in LOOKALIKES[char] for k in {1, min(n, 2)}] + [("", drop)]
            else:
                options = [(char * k, 0.0 if k == n else UNDOUBLE if n == 2 else SQUEEZE) for k in {1, min(n, 2)}]
            best: dict[str, tuple] = {}
            for before, (total, _) in paths.items():
                for letters, cost in options:
                    state, now = before, total + cost
                    for letter in letters:
                        kept = letter in SEPARATORS  # ends a word
                        now += self.cost(state, "^" if kept else letter)
                        state = "^^" if kept else state[1] + letter
                    if state not in best or now > best[state][0]:
                        best[state] = (now, (before, letters))
            steps.append(best)
            paths = best
        state = max(paths, key=lambda s: (paths[s][0] + self.cost(s, "^"), s))
        out = []
        for best in reversed(steps):
            state, letters = best[state][1]
            out.append(letters)
        return "".join(reversed(out))


def _suspects(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which texts may hold a disguised word."""
    if len(data) < 3:
        return np.zeros(len(bounds) - 1, bool)
    letter, low = _LATIN[data], LOWER[data]
    glyph = letter | _IS_SIGN[data]
    found = np.zeros(len(data), bool)
    sign = _IS_SIGN[data]
    found[:-1] = sign[:-1] & letter[1:] | letter[:-1] & sign[1:] | (data[:-1] == ord("$")) & (data[1:] == ord("$"))
    found |= data == ord("@")
    found[:-2] |= letter[:-2] & (low[:-2] == low[1:-1]) & (low[1:-1] == low[2:])
    found[:-2] |= glyph[:-2] & ~glyph[1:-1] & glyph[2:] & ~np.append(glyph[3:], False) & ~np.concatenate(([False], glyph[:-3]))
    at = np.concatenate(([0], np.cumsum(found)))
    return at[bounds[1:]] > at[bounds[:-1]]


def restored(batch: pa.RecordBatch, speller: Speller) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of the batch's texts with disguised words spelled out."""
    data, bounds = utf8(batch.column("text"))
    suspects = _suspects(data, bounds)
    if not suspects.any():
        return data, bounds

    def plain(m: re.Match) -> bytes:
        return speller.restore(m[0].decode()).encode()

    raw, texts = data.tobytes(), []
    for suspect, a, b in zip(suspects.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        text = raw[a:b]
        texts.append(_REPEATED.sub(plain, _DISGUISED.sub(plain, _SPACED.sub(plain, text))) if suspect else text)
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _indexes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature indexes of words and their beginnings, a row for each word, and each text's first row (n + 1)."""
    starts, ends, first = words(data, bounds, IS_LETTER)
    low = LOWER[data]
    columns = [span_hashes(low, starts, ends)] + [mix(span_hashes(low, starts, np.minimum(ends, starts + k)) + np.uint64(k)) for k in PREFIXES]
    return np.stack(columns, axis=1) >> np.uint64(64 - FEATURE_BITS), first


def spelling_model(docs: DataFrame, text_col: str = "text") -> Speller:
    """Learn the character model from the letters-only words of all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in blocks(whole, "text"):
                counts: Counter = Counter()
                for text in batch.column("text").to_pylist():
                    counts.update(_PLAIN.findall(_SPACED.sub(b" ", (text or "").encode()).decode().lower()))
                grams: Counter = Counter()
                for word, n in counts.items():
                    padded = f"^^{word}^"
                    for i in range(len(word) + 1):
                        grams[padded[i:i + 3]] += n
                yield pa.RecordBatch.from_pydict({"gram": pa.array(list(grams), pa.string()), "n": pa.array(list(grams.values()), pa.int64())})

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    return Speller(dict(sorted(zip(counted.column("gram").to_pylist(), counted.column("n").to_pylist()))))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAIN_ROWS,
        id_col: str = "doc_id", text_col: str = "text") -> tuple[Speller, np.ndarray, float]:
    """Learn spelling from all documents, and fit the regression on at most ``rows`` of the given labels. Null labels and ids are left out."""
    sample = labelled_texts(docs, labels, label, rows, id_col, text_col)
    speller = spelling_model(docs, text_col)

    def features(batch: pa.RecordBatch) -> list[Sparse]:
        index, first = _indexes(*restored(batch, speller))
        found = [np.unique(index[a:b], return_counts=True) for a, b in zip(first, first[1:])]
        return [(i.astype(np.int64), np.log2(1.0 + n)) for i, n in found]

    return speller, *Ftrl(1 << FEATURE_BITS, alpha=2.0, l1=12.0).fit(examples(sample, features), epochs=5)


def score(docs: DataFrame, model: tuple[Speller, np.ndarray, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, score from 0 to 1) per document; a text without words gets the score of the bias alone."""
    speller, weights, bias = model

    def run(batch: pa.RecordBatch) -> np.ndarray:
        index, first = _indexes(*restored(batch, speller))
        row, column = np.nonzero(weights[index])
        text = np.searchsorted(first, row, "right") - 1
        seen, times = np.unique(text << FEATURE_BITS | index[row, column].astype(np.int64), return_counts=True)
        evidence = weights[seen & (1 << FEATURE_BITS) - 1] * np.log2(1.0 + times)
        return sigmoid(bias + np.bincount(seen >> FEATURE_BITS, evidence, batch.num_rows))

    return score_texts(docs, run, id_col, text_col)
