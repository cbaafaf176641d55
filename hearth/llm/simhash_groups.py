"""Near-duplicate documents by SimHash: 64-bit fingerprints, linked at a few differing bits.

Two fingerprints that differ in d bits share at least 8 - d of their eight bytes in place.
An inverted index therefore lists each fingerprint under sets of (position, byte) chosen so
that every such pair meets in some list.  Where two meet, their shared bytes are counted,
and only pairs with enough of them have their bits compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import connected_components, spanning_links
from hearth.llm.text_arrays import utf8_bytes
from hearth.session import checkpoint_root

#: Words in a shingle and the most bits in which linked fingerprints differ.
SHINGLE_WORDS, MAX_BITS = 4, 4

#: A list of the index with more fingerprints than this is split, and its parts are compared two by two.
LIST_ROWS = 1 << 16

_SEED = 42
_SHINGLES = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingles' XXH64; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    flat = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    bits = np.zeros(64, np.int64)
    first, last, one = starts[:n].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist(), xxhash.xxh64_intdigest
    for k in range(0, n, _SHINGLES):
        h = np.array([one(flat[a:b], _SEED) for a, b in zip(first[k:k + _SHINGLES], last[k:k + _SHINGLES], strict=True)], ">u8")
        bits += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id_col, bits)`` per row, the fingerprint as a signed long; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(1))
            raw, edges = memoryview(data), offsets.tolist()
            found = np.array([fingerprint(bytes(raw[a:b]), shingle_words) for a, b in zip(edges[:-1], edges[1:], strict=True)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], [id_col, "bits"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, bits long")


def byte_sets(shared: int, size: int = 3) -> list[tuple[int, ...]]:
    """Sets of byte positions, so that any ``shared`` of the eight positions hold one of them whole."""
    size = min(size, shared)
    open_, chosen = {frozenset(c) for c in combinations(range(8), shared)}, []
    while open_:
        best = max(combinations(range(8), size), key=lambda s: sum(set(s) <= c for c in open_))
        chosen.append(best)
        open_ = {c for c in open_ if not set(best) <= c}
    return chosen


def _close(differ: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs are near, given their differing bits: shared bytes are counted first, then bits where enough are shared."""
    enough = np.flatnonzero((differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= 8 - max_bits)
    return enough[np.bitwise_count(differ[enough]) <= max_bits]


def _list_links(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what one list of the index connects; what is reached needs no further comparison."""
    a, b, left = [], [], bits
    while len(left) > 1:
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            x = todo.pop()
            hit = _close(left ^ x, max_bits)
            if len(hit):
                a.append(np.full(len(hit), x))
                b.append(left[hit])
                todo.extend(left[hit])
                left = np.delete(left, hit)
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, list_rows: int = LIST_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct fingerprints ``bits`` within ``max_bits`` of each other.

    Chains of links stand for pairs: two near fingerprints are always connected, though not always by a link of their own.
    """
    if not 0 < max_bits < 8:
        raise ValueError("max_bits is 1 to 7")
    sets = byte_sets(8 - max_bits)
    masks = [sum(255 << (8 * p) for p in s) for s in sets]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("set"), F.col("bits").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(signed)))
    index = distinct.select("bits", F.explode(keys).alias("key")).select("bits", "key.set", "key.value")
    crowded = index.groupBy("set", "value").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / list_rows).cast("int")
    own = F.pmod(F.xxhash64("bits"), parts).cast("int")
    listed = index.join(crowded, ["set", "value"]).select("set", "value", "bits", own.alias("own"), F.explode(
        F.sequence(F.lit(0), parts - 1)).alias("other")).select(
        "set", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            ends = _list_starts(table)
            rest = table.slice(ends[-1])
            yield from links_of(table.slice(0, ends[-1]), ends)
        if rest is not None:
            yield from links_of(rest, np.array([0, len(rest)]))

    def links_of(table: pa.Table, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(table):
            return
        bits = table["bits"].to_numpy().view(np.uint64)
        size = np.diff(edges)
        first = edges[:-1][size == 2]
        first = first[_close(bits[first] ^ bits[first + 1], max_bits)]
        a, b = [bits[first]], [bits[first + 1]]
        for start, n in zip(edges[:-1][size > 2], size[size > 2], strict=True):
            x, y = _list_links(bits[start:start + n], max_bits)
            a.append(x)
            b.append(y)
        x, y = spanning_links(np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], ["a", "b"])

    lists = ["set", "value", "low", "high"]
    return listed.repartition(*lists).sortWithinPartitions(*lists).mapInArrow(run, "a long, b long")


def _list_starts(table: pa.Table) -> np.ndarray:
    """Where each list begins in sorted rows."""
    new = np.zeros(len(table), bool)
    new[:1] = True
    for name in ("set", "value", "low", "high"):
        values = table[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` per row: 16 hex digits and the smallest id that links reach.

    Equal texts share a fingerprint and count as one in the search, so a group of copies costs
    no more than a single document.  Null and empty texts have fingerprint zero and link like any other; repeated
    rows are returned as often as they come; other columns are left out, so their names cannot clash.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min(id_col).alias("first_id"))
    groups = connected_components(fingerprint_links(distinct.select("bits"), max_bits))
    joined = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(least, "component").select("bits", "component_id")
    return prints.join(named, "bits").select(
        F.col(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
