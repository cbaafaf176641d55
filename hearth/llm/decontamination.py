"""Benchmark items in documents, whole or with some words changed: edit-distance search by random-walk embedding.

A random walk reads a word sequence and stays on a word or moves on, as a random bit of that word says.  Two sequences
with few edits soon read the same words again, so edit distance becomes a count of
differing steps.  A few steps, drawn at random and repeated with new walks, make the keys of a hash
table of the items; windows of a document are looked up in it, and every hit is verified by its
exact edit distance.  Walks run forwards from a window's beginning and backwards from its end, so
that edits crowded at one end don't hide an item.  Long items are looked up in pieces: wherever the edits
fall, some piece has no more than its share of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.text_arrays import hashed_words, row_groups, slices

#: A document holds an item if some passage has at least this share of its words unedited.
SIMILARITY = 0.8

#: Items with fewer words allow no edit and are looked up word for word.
LEAST_WORDS = 5

#: Walks in each direction, keys drawn from each, and steps in a key.  Measured recall at the full edit allowance is in the tests.
WALKS, KEYS, STEPS = 8, 4, 2

#: Walks in both directions cover a piece of this many words; longer items are cut into equal pieces.
PIECE_WORDS = 64

#: Items are searched in blocks of this many words, so that what is sent to the workers has a fixed bound.
BLOCK_WORDS = 1_000_000

_WORDS = 1 << 18
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def edits_allowed(words: int, similarity: float = SIMILARITY) -> int:
    return int((1 - similarity) * words + 1e-9)


def _spaced(texts: pa.Array | pa.Scalar) -> pa.Array | pa.Scalar:
    """Makes a word of every character in scripts that put no spaces between words."""
    return pc.replace_substring_regex(texts, _UNSPACED, r" \1 ")


class ItemIndex:
    """Hash tables of one direction for items of ``PIECE_WORDS`` at most, given as hashed words end to end."""

    def __init__(self, words: np.ndarray, first: np.ndarray, similarity: float, seed: int):
        self.words, self.first, self.sizes = words, first, np.diff(first)
        self.allowed = np.array([edits_allowed(n, similarity) for n in self.sizes], np.int64)
        rng = np.random.default_rng(seed)
        self._salts = rng.integers(0, 1 << 63, (WALKS, 256), dtype=np.uint64) | np.uint64(1)
        # However the allowed edits fall, a run of words between two of them stays whole; windows without one can't match.
        whole = np.minimum(3, (self.sizes - self.allowed) // (self.allowed + 1)).clip(1)
        self._runs = []
        for n in np.unique(whole[self.sizes > 0]):
            at = np.concatenate([np.arange(first[i], first[i + 1] - n + 1) for i in np.flatnonzero((whole == n) & (self.sizes >= n))])
            item = np.searchsorted(first, at, "right") - 1
            key = _run_hashes(words, n)[at]
            # (run, place in the item, reach of its walks) tells where a window may begin and which tables to try
            rows = np.unique(np.stack([key, (at - first[item]).astype(np.uint64), _reach(self.sizes[item]).astype(np.uint64)]), axis=1)
            seen = np.zeros(1 << 20, bool)
            seen[rows[0] & np.uint64((1 << 20) - 1)] = True
            self._runs.append((int(n), seen, *rows))
        self._tables = {}
        for reach in np.unique(_reach(self.sizes)):
            items = np.flatnonzero(_reach(self.sizes) == reach)
            steps = [[np.sort(rng.choice(reach, min(STEPS + (reach > 8), reach), replace=False)) for _ in range(KEYS)] for _ in range(WALKS)]
            keys = self._keys(words, first[items], int(reach), steps)
            order = np.argsort(keys, axis=1)
            self._tables[int(reach)] = steps, np.take_along_axis(keys, order, 1), items[order]

    def _keys(self, words: np.ndarray, starts: np.ndarray, reach: int, steps: list) -> np.ndarray:
        """One row per key with a value for each start; a walk of so many steps never leaves its window."""
        out = np.zeros((WALKS * KEYS, len(starts)), np.uint64)
        for w in range(WALKS):
            at = starts.copy()
            for j in range(reach):
                word = words[np.minimum(at, len(words) - 1)]
                for k, drawn in enumerate(steps[w]):
                    if j in drawn:
                        row = out[w * KEYS + k]
                        row ^= word
                        row *= _ODD
                        row ^= row >> np.uint64(29)
                at += ((word * self._salts[w, j % 256]) >> np.uint64(63)).astype(np.int64)
        return out

    def candidates(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window beginnings and the items whose keys they share, each pair once."""
        starts: dict[int, list] = {reach: [] for reach in self._tables}
        for n, seen, key, place, reach in self._runs:
            if len(words) < n:
                continue
            runs = _run_hashes(words, n)
            at = np.flatnonzero(seen[runs & np.uint64((1 << 20) - 1)])
            low, high = np.searchsorted(key, runs[at]), np.searchsorted(key, runs[at], "right")
            at, low, n_places = at[high > low], low[high > low], (high - low)[high > low]
            row = np.repeat(low - np.concatenate([[0], np.cumsum(n_places)[:-1]]), n_places) + np.arange(n_places.sum())
            at = np.repeat(at, n_places)
            begin = np.maximum(at - place[row].astype(np.int64), first[np.searchsorted(first, at, "right") - 1])
            for r in self._tables:
                starts[r].append(begin[reach[row] == r])
        found = [np.zeros(0, np.int64)]
        for reach, (steps, keys, items) in self._tables.items():
            begin = np.unique(np.concatenate(starts[reach])) if starts[reach] else np.zeros(0, np.int64)
            for lo in range(0, len(begin), _WORDS):
                part = begin[lo:lo + _WORDS]
                for k, value in enumerate(self._keys(words, part, reach, steps)):
                    low, high = np.searchsorted(keys[k], value), np.searchsorted(keys[k], value, "right")
                    while (hit := np.flatnonzero(high > low)).size:
                        found.append(part[hit] * len(self.sizes) + items[k][low[hit]])
                        low[hit] += 1
        pair = np.unique(np.concatenate(found))
        return pair // len(self.sizes), pair % len(self.sizes)


def _reach(sizes: np.ndarray) -> np.ndarray:
    """How many steps the walks over an item have: its length rounded down to 5, 6, 8, 11, 16, 22, 32, ... words."""
    levels = np.unique((LEAST_WORDS * 2 ** (np.arange(60) / 2)).astype(np.int64))[:48]
    return np.minimum(levels[np.maximum(0, np.searchsorted(levels, sizes, "right") - 1)], PIECE_WORDS)


def _run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every word and its n - 1 followers."""
    out = words[:len(words) - n + 1].copy()
    for i in range(1, n):
        out = (out ^ (out >> np.uint64(31))) * _ODD + words[i:len(words) - n + 1 + i]
    return out


def edit_distances(items: list[np.ndarray], regions: list[np.ndarray]) -> np.ndarray:
    """For each item the fewest words to insert, delete or replace to make it a passage of its region."""
    rows, width = max(map(len, items)), max(map(len, regions))
    a, b = np.zeros((len(items), rows), np.uint64), np.full((len(items), width), 1, np.uint64)
    for i, (x, y) in enumerate(zip(items, regions, strict=True)):
        a[i, :len(x)], b[i, :len(y)] = x, y
    inside = np.arange(width + 1) <= np.array([len(y) for y in regions])[:, None]
    along, last = np.arange(width + 1), np.zeros((len(items), width + 1), np.int64)
    sizes, out = np.array([len(x) for x in items]), np.zeros(len(items), np.int64)
    for r in range(1, rows + 1):
        now = last + 1
        now[:, 1:] = np.minimum(now[:, 1:], last[:, :-1] + (a[:, r - 1:r] != b))
        last = np.minimum.accumulate(now - along, axis=1) + along
        done = sizes == r
        out[done] = np.where(inside[done], last[done], rows + width).min(axis=1)
    return out


class ItemSearch:
    """Finds the items of one block in the documents of a batch."""

    def __init__(self, ids: list, texts: pa.Array, similarity: float):
        words, first, _ = hashed_words(_spaced(pc.utf8_lower(texts)))
        enough = np.diff(first) >= LEAST_WORDS
        self.ids = [x for x, e in zip(ids, enough, strict=True) if e]
        self._items = [words[a:b] for a, b, e in zip(first[:-1], first[1:], enough, strict=True) if e]
        self._short: dict[int, list[tuple[int, int]]] = {}  # by number of words: hash and number of each item
        for x, a, b in zip(ids, first[:-1], first[1:], strict=True):
            if 0 < b - a < LEAST_WORDS:
                self._short.setdefault(int(b - a), []).append((int(_run_hashes(words[a:b], int(b - a))[0]), len(self.ids)))
                self.ids.append(x)
        self._sizes = np.array([len(x) for x in self._items], np.int64)
        self._lengths = dict(enumerate(self._sizes.tolist())) | {i: n for n, short in self._short.items() for _, i in short}
        cuts = [np.linspace(0, n, -(-n // PIECE_WORDS) + 1).astype(np.int64) for n in self._sizes]
        pieces = [x[a:b] for x, cut in zip(self._items, cuts, strict=True) for a, b in pairwise(cut)]
        self._item_of = np.repeat(np.arange(len(cuts)), [len(cut) - 1 for cut in cuts])
        self._offsets = np.concatenate([np.zeros(0, np.int64), *(cut[:-1] for cut in cuts)])
        edges = np.cumsum([0, *map(len, pieces)])
        self._indexes = [ItemIndex(np.concatenate(x), edges, similarity, seed) for seed, x in enumerate((pieces, [i[::-1] for i in pieces]))] if pieces else []
        self._allowed = np.array([edits_allowed(n, similarity) for n in self._sizes], np.int64)

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """``(row, item, first word, edits)`` for every item a text holds, at the passage with the fewest edits."""
        words, first, _ = hashed_words(_spaced(pc.utf8_lower(texts)))
        for n in self._short:
            yield from self._word_for_word(words, first, n)
        for lo, hi in row_groups(first, _WORDS) if self._indexes else ():
            part, edges = words[first[lo]:first[hi]], first[lo:hi + 1] - first[lo]
            begin, piece = self._indexes[0].candidates(part, edges)
            back, other = self._indexes[1].candidates(part[::-1], len(part) - edges[::-1])
            row = np.concatenate([np.searchsorted(edges, begin, "right") - 1, np.searchsorted(edges, len(part) - 1 - back, "right") - 1])
            begin = np.concatenate([begin, len(part) - back - self._indexes[1].sizes[other]])
            piece = np.concatenate([piece, other])
            item, begin = self._item_of[piece], np.maximum(begin - self._offsets[piece], edges[row])
            # Pieces of one passage place its beginning up to the allowed edits apart; one comparison does for all that are so near.
            long = self._sizes[item] > PIECE_WORDS
            near = np.where(long, begin // (self._allowed[item] + 1), begin)
            found = np.stack([row, item, near, self._offsets[piece], begin])
            found = found[:, np.lexsort(found[::-1])]
            found = found[:, np.any(np.diff(found[:3], axis=1, prepend=-1), axis=0)]
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for some in self._alike(found):
                row, item, _, offset, begin = some
                slack = self._allowed[item]
                around = np.where(self._sizes[item] > PIECE_WORDS, 2 * slack, slack)
                regions = [part[max(edges[r], b - s):min(edges[r + 1], b + self._sizes[i] + s)] for r, i, b, s in zip(row, item, begin, around, strict=True)]
                edits = edit_distances([self._items[i] for i in item], regions)
                for j in np.flatnonzero(edits <= slack):
                    place = int(edits[j]), int(offset[j]), int(begin[j] - edges[row[j]])
                    key = int(row[j]) + lo, int(item[j])
                    best[key] = min(best.get(key, place), place)
            for (r, i), (edits, _, at) in best.items():
                yield r, i, at, edits

    def _word_for_word(self, words: np.ndarray, first: np.ndarray, n: int) -> Iterator[tuple[int, int, int, int]]:
        """The first place of every item of ``n`` words in each text; the hashes of single words and of runs are as long as those of all other comparisons."""
        hashes, items = (np.array(x) for x in zip(*sorted(self._short[n]), strict=True))
        if len(words) < n:
            return
        hashes, runs = hashes.astype(np.uint64), _run_hashes(words, n)
        at = np.flatnonzero(np.isin(runs, hashes))
        row = np.searchsorted(first, at, "right") - 1
        at, row = (x[at + n <= first[row + 1]] for x in (at, row))
        low, high = np.searchsorted(hashes, runs[at]), np.searchsorted(hashes, runs[at], "right")
        seen: set[tuple[int, int]] = set()
        for r, place, a, b in zip(row.tolist(), (at - first[row]).tolist(), low, high, strict=True):
            for item in items[a:b].tolist():
                if (r, item) not in seen:
                    seen.add((r, item))
                    yield r, item, place, 0

    def words_of(self, item: int) -> int:
        return self._lengths[item]

    def _alike(self, found: np.ndarray) -> Iterator[np.ndarray]:
        """Candidates in groups of about equally long items, fewer at a time where items are long."""
        level = np.ceil(np.log2(np.maximum(self._sizes[found[1]], PIECE_WORDS))).astype(np.int64)
        for n in np.unique(level):
            of, step = found[:, level == n], max(1, 512 * PIECE_WORDS >> int(n))
            for k in range(0, of.shape[1], step):
                yield of[:, k:k + step]


def _blocks(benchmark: DataFrame, item_id_col: str, item_text_col: str) -> Iterator[tuple[list, list]]:
    """Ids and texts of the benchmark, ``BLOCK_WORDS`` words at a time; one empty block if there are none."""
    block, size, any_block = ([], []), 0, False
    for i, text in benchmark.select(item_id_col, item_text_col).where(F.col(item_text_col).isNotNull()).toLocalIterator():
        block[0].append(i)
        block[1].append(text)
        size += len(_spaced(pa.scalar(text)).as_py().split())
        if size >= BLOCK_WORDS:
            yield block
            block, size, any_block = ([], []), 0, True
    if block[0] or not any_block:
        yield block


def _found(search: ItemSearch, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
    before = 0
    for part in slices(texts):
        yield from ((before + row, *rest) for row, *rest in search.find(part))
        before += len(part)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                         item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``(id_col, item_id_col, first_word, n_words, edits)``: the items that documents hold, each at its closest passage.

    Words are runs of letters and digits, upper and lower case alike; in scripts without spaces every character is one.  An item of n words is found where at most
    (1 - ``similarity``) n words have to be inserted, deleted or replaced; one under ``LEAST_WORDS`` words where it stands word for word.
    Null and empty items and documents match nothing.  Repeated rows of either table give repeated rows; other columns are left out, so their names cannot
    clash.  Documents are read once for each ``BLOCK_WORDS`` words of the benchmark and never shuffled.
    """
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, `{item_id_col}` {item_type}, first_word int, n_words int, edits int"

    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "smallint": pa.int16()}

    def search_for(block: tuple[list, list]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(block[0], pa.array(block[1], pa.string()), similarity)
            for batch in batches:
                found = list(_found(search, batch.column(1)))
                row, item, at, edits = zip(*found, strict=True) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array([search.ids[i] for i in item], kinds[item_type]), pa.array(at, pa.int32()),
                     pa.array([search.words_of(i) for i in item], pa.int32()), pa.array(edits, pa.int32())],
                    [id_col, item_id_col, "first_word", "n_words", "edits"])
        return run

    parts = [docs.select(id_col, text_col).mapInArrow(search_for(block), schema) for block in _blocks(benchmark, item_id_col, item_text_col)]
    return reduce(DataFrame.union, parts)


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                            similarity: float = SIMILARITY) -> DataFrame:
    """The documents in which :func:`find_benchmark_items` finds nothing, with all their columns; every task drops its own, so nothing is shuffled."""
    at = docs.columns.index(text_col)

    def keep_for(block: tuple[list, list]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(block[0], pa.array(block[1], pa.string()), similarity)
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[row for row, *_ in _found(search, batch.column(at))]] = False
                yield batch.filter(pa.array(keep))
        return run

    return reduce(lambda kept, block: kept.mapInArrow(keep_for(block), docs.schema), _blocks(benchmark, item_id_col, item_text_col), docs)
