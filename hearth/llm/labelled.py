"""What the trained classifiers share: a bounded labelled sample, and scores cut at a fixed place."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A classifier's ``score`` decides at this value.
CUT = 0.3


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int, usable: Column | None = None,
                    id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = None) -> pa.Table:
    """``(turn, text, label, lang)`` of at most ``per_class`` documents of either label, 0 or 1, in the order of ``turn``, a hash of the id.

    ``usable`` limits the labels to learn from.  Only the chosen ids are joined with the texts, so the sample
    and the broadcast stay as small at any size of the corpus.
    """
    rows = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & (F.lit(True) if usable is None else usable))
    turn = F.xxhash64(F.col(id_col))
    chosen = [rows.where(F.col(label_col) == k).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).orderBy(
        F.xxhash64("id"), "id").limit(per_class) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                        (F.col(lang_col) if lang_col else F.lit(None)).cast("string").alias("lang"), turn.alias("turn"))
    joined = texts.join(F.broadcast(chosen[0].union(chosen[1]).distinct()), "id")
    one = joined.groupBy("id", "turn", "label").agg(F.min(F.struct("text", "lang")).alias("doc"))  # however often an id is repeated
    found = one.select("turn", "doc.text", "label", "doc.lang").toArrow()
    return found.sort_by([("turn", "ascending"), ("label", "ascending")]).slice(0, 4 * per_class).combine_chunks()


def best_cut(logits: np.ndarray, labels: np.ndarray) -> float:
    """The value that separates the labels with the best mean of both hit rates; in the middle of the gap."""
    order = np.argsort(logits, kind="stable")
    x, y = logits[order], labels[order].astype(float)
    below, above = np.concatenate([[0], np.cumsum(1 - y)]), y.sum() - np.concatenate([[0], np.cumsum(y)])
    rate = below / max(1, (1 - y).sum()) + above / max(1, y.sum())
    edges = np.concatenate([x[:1] - 1, (x[1:] + x[:-1]) / 2, x[-1:] + 1])
    best = np.flatnonzero(rate >= rate.max() - 1e-12)
    return float(edges[best[len(best) // 2]])


def to_score(logits: np.ndarray, cut: float = 0.0) -> np.ndarray:
    """Scores from 0 to 1 that reach ``CUT`` where the logit reaches ``cut``."""
    return 1 / (1 + np.exp(-np.clip(logits - cut + np.log(CUT / (1 - CUT)), -60, 60)))


class TextModel(Protocol):
    """A trained classifier of texts."""

    def scores(self, texts: pa.Array) -> np.ndarray: ...


def score_documents(docs: DataFrame, model: TextModel, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = None) -> DataFrame:
    """``(id_col, score)`` per row, from 0 to 1, higher where label 1 is likelier; with ``lang_col`` that column too, as ``lang``.

    Null and empty texts get a score too, repeated rows one each; other columns are left out, so their names cannot clash.
    """
    names = [id_col, *(["lang"] if lang_col else []), "score"]
    rows = docs.select(text_col, id_col, *([docs[lang_col].cast("string").alias("lang")] if lang_col else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column(0)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], scores], names)

    return rows.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:]) + ", score double")
