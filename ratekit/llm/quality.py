"""Quality classifier: logistic regression on hashed word n-grams.

Features are single words and word pairs, each as written and as its shape
(upper case, lower case, digit or the symbol itself, repeats joined), so that
mangled words never seen before still look mangled. A feature's value is its
share of the text's words, so a score does not depend on length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.linear import Ftrl, Sparse, examples, labelled_texts, score_texts, sigmoid
from ratekit.llm.texts import LOWER, blocks, mix, span_hashes, utf8, words

FEATURE_BITS = 18
#: Scales the shares, so that FTRL's learning rate and penalty suit them.
SCALE = 8.0
#: Labelled documents that the classifier is fitted on, at most.
TRAIN_ROWS = 8000

SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[ord("A"):ord("Z") + 1] = ord("A")
SHAPE[ord("a"):ord("z") + 1] = ord("a")
SHAPE[ord("0"):ord("9") + 1] = ord("0")
SHAPE[128:] = ord("a")


def ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Feature indexes, a column for each kind and a row for each word, and each text's first row (n + 1)."""
    data, bounds = utf8(batch.column("text"))
    starts, ends, first = words(data, bounds)
    written = span_hashes(LOWER[data], starts, ends)
    shape = SHAPE[data]
    change = np.ones(len(data), bool)
    change[1:] = shape[1:] != shape[:-1]
    change[starts] = True
    at = np.concatenate(([0], np.cumsum(change)))
    shapes = span_hashes(shape[change], at[starts], at[ends])
    opens = first[:-1][first[:-1] < first[1:]]
    columns = []
    for k, h in enumerate((written, shapes)):
        before = np.roll(h, 1)
        before[opens] = 0
        pair = np.where(h == before, np.uint64(1), mix(h + before * np.uint64(3)))  # a repeated word is one feature
        columns += [mix(h + np.uint64(2 * k)), mix(pair + np.uint64(2 * k + 1))]
    return np.stack(columns, axis=1) >> np.uint64(64 - FEATURE_BITS), first


def features(batch: pa.RecordBatch) -> list[Sparse]:
    index, first = ngrams(batch)
    out = []
    for a, b in zip(first, first[1:]):
        unique, counts = np.unique(index[a:b], return_counts=True)
        out.append((unique.astype(np.int64), counts * (SCALE / max(1, b - a))))
    return out


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAIN_ROWS,
        id_col: str = "doc_id", text_col: str = "text") -> tuple[np.ndarray, float]:
    """Fit on at most ``rows`` of the given labels. Null labels and ids are left out."""
    return Ftrl(1 << FEATURE_BITS, l1=0.02).fit(examples(labelled_texts(docs, labels, label, rows, id_col, text_col), features))


def _scorer(model: tuple[np.ndarray, float]) -> Callable[[pa.RecordBatch], np.ndarray]:
    weights, bias = model

    def run(batch: pa.RecordBatch) -> np.ndarray:
        index, first = ngrams(batch)
        sums = np.concatenate(([0.0], np.cumsum(weights[index].sum(axis=1, dtype=float))))
        return sigmoid(bias + SCALE * (sums[first[1:]] - sums[first[:-1]]) / np.maximum(1, np.diff(first)))

    return run


def score(docs: DataFrame, model: tuple[np.ndarray, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, score from 0 to 1) per document; a text without words gets the score of the bias alone."""
    return score_texts(docs, _scorer(model), id_col, text_col)


def keep_above(docs: DataFrame, model: tuple[np.ndarray, float], threshold: float, text_col: str = "text") -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns."""
    scorer = _scorer(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in blocks(whole, text_col):
                found = scorer(pa.RecordBatch.from_arrays([batch.column(text_col)], ["text"]))
                yield batch.filter(pa.array(found >= threshold))

    return docs.mapInArrow(run, docs.schema)
