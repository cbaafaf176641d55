"""Toxicity: a convolutional text classifier over hashed words, trained in numpy.

Each word has a learned vector of its own and one of its first letters.  Filters over one,
two and three words run along the text, the best match of each counts, and a logistic layer weighs them.
Where a text counts as toxic is set for each language by itself, on all labelled texts the filters have not learned from.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.labelled import CUT, best_cut, to_score
from hearth.llm.text_arrays import hashed_words, slices

#: Buckets of words and of word beginnings, their length in bytes, the size of a vector, filter widths, filters of each width.
BUCKETS, PREFIX, SIZE, WIDTHS, FILTERS = 1 << 16, 5, 8, (1, 2, 3), 8

#: The classifier learns from at most this many documents of either label.
PER_CLASS = 1500

#: Words and beginnings in fewer texts than this are not told apart.
LEAST_SEEN, LEAST_ODDS = 4, 2.7

#: The common threshold counts as much as so many labelled texts of either label in a language.
COMMON_TEXTS = 10

#: Scores are counted in steps of this much of their log odds.
ODDS_STEP = 0.02

_WORDS = 1 << 16


class ToxicityModel:
    """A trained classifier; without documents of both labels every score is the same."""

    def __init__(self, sample: pa.Table, steps: int = 4000, rate: float = 0.05, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.vectors = np.zeros((2 * BUCKETS, SIZE), np.float32)
        self.filters = [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out, self.bias, self.cut = np.zeros(FILTERS * len(WIDTHS), np.float32), 0.0, 0.0
        self.thresholds: dict[str, float] = {}  # see ``language_thresholds``
        self.learned: list[int] = []  # ``turn`` of the texts that the filters learn from
        labels = sample["label"].to_numpy()
        if len(set(labels.tolist())) < 2:
            return
        words, first = self._buckets(sample["text"].combine_chunks())
        learn, check = np.flatnonzero(np.arange(len(labels)) % 4 > 0), np.arange(0, len(labels), 4)
        self.learned = sample["turn"].take(pa.array(learn)).to_pylist() if "turn" in sample.column_names else []
        texts = {i: words[:, first[i]:first[i + 1]] for i in learn if first[i + 1] > first[i]}
        seen = np.zeros((2, 2 * BUCKETS))
        for i, text in texts.items():
            seen[labels[i], np.unique(text)] += 1
        row = np.where(seen.sum(axis=0) >= LEAST_SEEN, np.arange(2 * BUCKETS), 0)  # all rare words share a vector
        texts = {i: row[text] for i, text in texts.items()}
        total = np.maximum(1, np.bincount(labels[learn], minlength=2))
        odds = np.log((seen[1] + 0.5) / (seen[0] + 0.5) * total[0] / total[1])
        sure = np.abs(odds) > LEAST_ODDS * np.sqrt(1 / (seen[1] + 0.5) + 1 / (seen[0] + 0.5))
        self.vectors = rng.normal(0, 0.02, self.vectors.shape).astype(np.float32)
        self.vectors[:, 0] = np.where(sure, odds / 4, 0)  # a head start for words that tell the labels apart
        self.out = rng.uniform(0.1, 0.5, len(self.out)).astype(np.float32) * np.where(np.arange(len(self.out)) % 4 < 3, 1, -1)
        for f in self.filters:
            f[:, 0, :] += np.where(np.arange(FILTERS) % 4 < 3, 1, -1)
        order = np.concatenate([rng.permutation(list(texts)) for _ in range(-(-steps // max(1, len(texts))))]) if texts else []
        for step, i in enumerate(order[:steps]):
            self._learn(texts[i], labels[i], rate * (1 - step / steps))
        self.vectors = self.vectors[row]
        if len(set(labels[check].tolist())) < 2:
            check = np.arange(len(labels))
        logits = self._logits(words, first)
        self.cut = best_cut(logits[check], labels[check])

    @staticmethod
    def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rows of vectors for every word and its beginning, and each text's first word."""
        words, first, begun = hashed_words(pc.utf8_lower(texts), prefix=PREFIX)
        return np.stack([words % np.uint64(BUCKETS), begun % np.uint64(BUCKETS) + np.uint64(BUCKETS)]).astype(np.int32), first

    def _learn(self, text: np.ndarray, label: int, rate: float) -> None:
        """One step down the slope of the logistic loss; only each filter's best place has a part in it."""
        x = self.vectors[text[0]] + self.vectors[text[1]]
        n, best, at = len(x), [], []
        for f in self.filters:
            z = x @ f[0]
            for o in range(1, min(len(f), n)):
                z[:n - o] += x[o:] @ f[o]
            at.append(z.argmax(axis=0))
            best.append(z[at[-1], np.arange(FILTERS)])
        value = np.maximum(np.concatenate(best), 0)
        miss = 1 / (1 + np.exp(-np.clip(value @ self.out + self.bias, -30, 30))) - label
        back = (miss * self.out * (value > 0)).reshape(len(WIDTHS), FILTERS)
        self.out -= rate * miss * value
        self.bias -= rate * miss
        for f, where, slope in zip(self.filters, at, back, strict=True):
            for o in range(len(f)):
                inside = where + o < n
                word, s = where[inside] + o, slope[inside]
                change = rate * s[:, None] * f[o][:, inside].T
                f[o][:, inside] -= rate * s * x[word].T
                np.subtract.at(self.vectors, text[0][word], change)
                np.subtract.at(self.vectors, text[1][word], change)

    def _logits(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        texts = len(first) - 1
        best = np.zeros((texts, len(self.out)), np.float32)  # filters that match nowhere count as zero
        for lo in range(0, words.shape[1], _WORDS):
            hi = min(lo + _WORDS, words.shape[1])
            part = words[:, lo:hi + max(WIDTHS) - 1]
            x = self.vectors[part[0]] + self.vectors[part[1]]
            rows = np.arange(np.searchsorted(first, lo, "right") - 1, np.searchsorted(first, hi, "left"))
            starts, ends = np.maximum(first[rows], lo) - lo, first[rows + 1] - lo
            rows, starts, ends = (v[np.minimum(ends, hi - lo) > starts] for v in (rows, starts, ends))
            for k, f in enumerate(self.filters):
                z = x[:hi - lo] @ f[0]
                for o in range(1, len(f)):
                    more = x[o:hi - lo + o] @ f[o]
                    for i in range(1, o + 1):  # words of the next text have no part
                        cut = ends - i
                        more[cut[(cut >= 0) & (cut < len(more))]] = 0
                    z[:len(more)] += more
                found = np.maximum.reduceat(z, starts, axis=0)
                of = best[rows, k * FILTERS:(k + 1) * FILTERS]
                best[rows, k * FILTERS:(k + 1) * FILTERS] = np.maximum(of, found)
        return best @ self.out + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score of every whole text."""
        return to_score(np.concatenate([np.zeros(0), *(self._logits(*self._buckets(part)) for part in slices(texts))]), self.cut)


def language_thresholds(scored: DataFrame, labels: DataFrame, model: ToxicityModel, label_col: str = "toxic", usable: Column | None = None,
                        id_col: str = "doc_id") -> dict[str, float]:
    """The score from which on a text counts as toxic, for each language with labelled texts of both labels.

    It lies between what separates the language's own labels best and the common threshold, nearer to the former the more labels there are.

    ``scored`` has ``(id_col, lang, score)``.  All ``usable`` labels count, except those the filters have learned from; only
    counts by language and step of the score are collected.
    """
    rows = labels.where(F.col(label_col).isin(0, 1) & (F.lit(True) if usable is None else usable)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"))
    learned = scored.sparkSession.createDataFrame([(x,) for x in model.learned], "turn long")
    least = F.lit(1e-16)
    step = F.floor(F.log(F.greatest("score", least) / F.greatest(1 - F.col("score"), least)) / ODDS_STEP)
    fresh = scored.where("lang is not null").select(F.col(id_col).alias("id"), "lang", step.alias("step"), F.xxhash64(id_col).alias("turn")).join(
        F.broadcast(learned), "turn", "left_anti")
    counts = fresh.join(rows, "id").groupBy("lang", "step").agg(F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic"))
    thresholds = {}
    for lang, steps in groupby(counts.orderBy("lang", "step").collect(), key=lambda r: r.lang):
        x, clean, toxic = np.array([(r.step, r.clean, r.toxic) for r in steps], float).T
        if texts := min(clean.sum(), toxic.sum()):
            rate = np.concatenate([[0], clean.cumsum()]) / clean.sum() - np.concatenate([[0], toxic.cumsum()]) / toxic.sum()
            edges = np.concatenate([x[:1], (x[:-1] + 1 + x[1:]) / 2, x[-1:] + 1])
            best = np.flatnonzero(rate >= rate.max() - 1e-12)
            odds = (texts * edges[best[len(best) // 2]] * ODDS_STEP + COMMON_TEXTS * np.log(CUT / (1 - CUT))) / (texts + COMMON_TEXTS)
            thresholds[lang] = float(1 / (1 + np.exp(-odds)))
    return thresholds


def flag_toxic(scored: DataFrame, model: ToxicityModel, lang_col: str = "lang", score_col: str = "score") -> DataFrame:
    """Adds ``toxic``: whether the score reaches the threshold of the row's language; unknown and null languages have the common one."""
    least = F.lit(CUT)
    for lang, threshold in sorted(model.thresholds.items()):
        least = F.when(F.col(lang_col) == lang, threshold).otherwise(least)
    return scored.withColumn("toxic", F.col(score_col) >= least)
