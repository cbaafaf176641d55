"""Token counts of whole texts without tokenizing most of their words.

The vocabulary is tried once: which of its strings, standing alone, encode as exactly one token.
A word of a text that is such a string counts one.  All other words are merged by the tokenizer
itself, each spelling once as long as a worker remembers it.  White space always separates
tokens in this kind of vocabulary, so counts of words add up to the count of the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.text_arrays import row_groups, utf8_bytes

#: A worker remembers the counts of about this many spellings besides the proven ones.
REMEMBERED = 1_000_000

#: Texts with more tokens than this are over the limit.
LIMIT = 2048

_WORD_END = "</w>"
_TEXT_BYTES = 1 << 21


class WordCounter:
    """Token counts of single words, given as UTF-8 bytes without white space."""

    def __init__(self, vocabulary_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(vocabulary_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if self._lengths([f"a{s}a" for s in " \t\n\r\v\f"]) != [2 * self._lengths(["a"])[0]] * 6:
            raise ValueError("white space has to separate words in this vocabulary and to have no tokens of its own")
        normalizer = self._tokenizer.normalizer
        self._caseless = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        words = [w.removesuffix(_WORD_END) for w in self._tokenizer.get_vocab() if w.endswith(_WORD_END) and w.isascii()]
        words = [w for w in words if w and not w.isspace()]
        self._proven = {w.encode(): 1 for w, n in zip(words, self._lengths(words), strict=True) if n == 1}
        self._counts = dict(self._proven)

    def _lengths(self, words: list[str]) -> list[int]:
        return [len(e) for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def counts(self, texts: list[bytes]) -> list[int]:
        """The number of tokens of each whole text."""
        words = [text.split() for text in texts]
        new = set(chain.from_iterable(words)).difference(self._counts)
        if len(self._counts) + len(new) > REMEMBERED + len(self._proven):
            self._counts = dict(self._proven)
            new = set(chain.from_iterable(words)).difference(self._counts)
        self._learn(new)
        return [sum(map(self._counts.__getitem__, w)) for w in words]

    def _learn(self, words: set[bytes]) -> None:
        """Adds words: proven ones in other letter case count one, the rest is merged."""
        rest = []
        for w in words:
            if self._caseless and w.isascii() and w.lower() in self._proven:
                self._counts[w] = 1
            else:
                rest.append(w)
        self._counts.update(zip(rest, self._lengths([w.decode() for w in rest]), strict=True))


@lru_cache(maxsize=2)
def _counter(path: str) -> WordCounter:
    return WordCounter(path)


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None, id_col: str = "doc_id", text_col: str = "text", limit: int = LIMIT) -> DataFrame:
    """``(id_col, n_bytes, n_tokens, over_limit)`` per row, as the tokenizer counts without begin and end tokens.

    Null and empty texts have none.  Repeated rows are counted each; other columns are left out, so their names cannot clash.
    The vocabulary is a tokenizer file with word ends that all workers can open; by default the 49k one in ``TOKENIZER_DIR``.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(1))
            raw, edges = memoryview(data), offsets.tolist()
            n = [x for a, b in row_groups(offsets, _TEXT_BYTES) for x in counter.counts([bytes(raw[edges[i]:edges[i + 1]]) for i in range(a, b)])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), pa.array(n, pa.int64())], [id_col, "n_bytes", "n_tokens"])

    counted = docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
