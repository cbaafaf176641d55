"""Quality classifier: learned vectors of hashed words and character n-grams, averaged per document, with a softmax on top.

Neighbouring words are features too, hashed by how their hashes differ, so that all doubled words are one
feature.  Each text also ends in one common feature of fixed count, which steadies the average of short texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearth.llm.labelled import CUT, best_cut, to_score
from hearth.llm.text_arrays import NOT_SPACE, PIECE_BYTES, hashed_words, slices, utf8_bytes

#: Buckets of words and of each n-gram length, the lengths in bytes, and the size of a vector.
BUCKETS, GRAMS, SIZE = 1 << 16, (3, 4), 8

#: The classifier learns from at most this many documents of either label.
PER_CLASS = 1000

#: How often the common feature counts.
END_COUNT = 20


def _grams(data: np.ndarray, offsets: np.ndarray, n: int, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that begin from ``lo`` to ``hi``, and which of them lie inside one text."""
    part = np.zeros(hi - lo + n - 1, np.uint32)
    part[:min(hi + n - 1, len(data)) - lo] = data[lo:hi + n - 1]
    value = part[:hi - lo].copy()
    for i in range(1, n):
        value |= part[i:hi - lo + i] << np.uint32(8 * i)
    whole = np.ones(hi - lo, bool)
    for i in range(1, n):
        last = offsets[1:] - i - lo
        whole[last[(last >= 0) & (last < hi - lo)]] = False
    return (value * np.uint32(2654435761)) >> np.uint32(16), whole


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[np.clip(offsets, 0, len(values))])


class QualityModel:
    """A trained classifier; without documents of both labels every score is the same."""

    def __init__(self, sample: pa.Table, epochs: int = 3, rate: float = 8.0, seed: int = 5):
        labels = sample["label"].to_numpy()
        self.cut, self.weights = 0.0, np.zeros((2 + len(GRAMS)) * BUCKETS + 1, np.float32)
        if len(set(labels.tolist())) < 2:
            return
        features = [self._features(text) for text in sample["text"]]
        learn, check = np.flatnonzero(np.arange(len(labels)) % 5 > 0), np.arange(0, len(labels), 5)
        rng = np.random.default_rng(seed)
        vectors = rng.normal(0, 0.1, (len(self.weights), SIZE)).astype(np.float32)
        out = np.zeros((SIZE, 2), np.float32)
        weight = len(learn) / 2 / np.maximum(1, np.bincount(labels[learn], minlength=2))
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for i in rng.permutation(learn):
                at, share = features[i]
                mean = share @ vectors[at]
                p = np.exp(mean @ out - (mean @ out).max())
                p /= p.sum()
                p[labels[i]] -= 1
                p *= weight[labels[i]]
                back = out @ p
                out -= step / 10 * np.outer(mean, p)
                vectors[at] -= step * share[:, None] * back[None, :]
        self.weights = (vectors @ (out[:, 1] - out[:, 0])).astype(np.float32)
        held = check if len(set(labels[check].tolist())) == 2 else np.arange(len(labels))
        self.cut = best_cut(np.array([features[i][1] @ self.weights[features[i][0]] for i in held]), labels[held])

    @staticmethod
    def _features(text: pa.StringScalar) -> tuple[np.ndarray, np.ndarray]:
        """The distinct buckets of a text and their shares of all its features."""
        array = pa.array([text.as_py()])
        data, offsets = utf8_bytes(array)
        words = hashed_words(array, NOT_SPACE)[0]
        found = [_bucket(words), _bucket(words[1:] ^ words[:-1]) + (1 + len(GRAMS)) * BUCKETS, np.full(END_COUNT, (2 + len(GRAMS)) * BUCKETS)]
        for k, n in enumerate(GRAMS, 1):
            at, whole = _grams(data, offsets, n, 0, len(data))
            found.append(at[whole].astype(np.int64) + k * BUCKETS)
        at, count = np.unique(np.concatenate(found), return_counts=True)
        return at, (count / count.sum()).astype(np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score of every whole text."""
        return np.concatenate([np.zeros(0), *map(self._scores, slices(texts))])

    def _scores(self, texts: pa.Array) -> np.ndarray:
        data, offsets = utf8_bytes(texts)
        words, first, _ = hashed_words(texts, NOT_SPACE)
        pairs = self.weights[(1 + len(GRAMS)) * BUCKETS:][_bucket(words[1:] ^ words[:-1])]
        inner = first[(first > 0) & (first < len(words))] - 1
        pairs[inner] = 0
        total = _sums(self.weights[_bucket(words)], first) + _sums(pairs, first) + END_COUNT * float(self.weights[-1])
        count = END_COUNT + np.diff(first) + np.maximum(0, np.diff(first) - 1.0)
        for lo in range(0, len(data), PIECE_BYTES):
            hi = min(lo + PIECE_BYTES, len(data))
            for k, n in enumerate(GRAMS, 1):
                at, whole = _grams(data, offsets, n, lo, hi)
                total += _sums(self.weights[k * BUCKETS:(k + 1) * BUCKETS][at] * whole, offsets - lo)
        for n in GRAMS:
            count += np.maximum(0, np.diff(offsets) - n + 1)
        return to_score(total / count, self.cut)


def keep_good_documents(docs: DataFrame, model: QualityModel, text_col: str = "text", least: float = CUT) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores ``least`` or more."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(place)) >= least))

    return docs.mapInArrow(run, docs.schema)
