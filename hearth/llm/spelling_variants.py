"""Groups the spelling variants of a corpus's words: each word points at the far commoner word one edit away.

One inserted, deleted or replaced letter changes how often each letter occurs by two at most in
all.  A k-d tree over these letter counts therefore cuts the words of one length into boxes, and
a word is compared only with the boxes that one edit can reach: words of its own length, and words one letter
longer.  What agrees in its letter counts has the order of its letters compared.  The same kind of tree deals
words to tasks and narrows the search inside a task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.text_arrays import slices
from hearth.session import checkpoint_root

#: Words have at least this many letters and occurrences; a word's form occurs at least ``FORM_RATIO`` times as often.
MIN_LETTERS, MIN_COUNT, FORM_RATIO = 6, 5, 5

#: Words in a task's box on average, words in a box inside a task, and the most words that trees are grown from.
TASK_WORDS, BOX_WORDS, SAMPLE_WORDS = 1 << 14, 256, 1 << 17

_LETTER = "a-zÀ-ÿ"
_COUNTED = 32
_PIECE, _HELD = 1 << 20, 1 << 18


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``(word, n)``: runs of letters (A to Z and U+00C0 to U+00FF) with A to Z in lower case; null texts hold none.

    Tasks count before anything is shuffled, so a word in every text costs one row a task.
    """
    words = re.compile(f"[{_LETTER}]{{{min_letters},}}")
    pieces = re.compile(f"[\\s\\S]{{1,{_PIECE}}}[{_LETTER}]*")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in slices(batch.column(0)):
                text = "\n".join(filter(None, part.to_pylist())).encode().lower().decode()  # bytes only lower A to Z
                for piece in pieces.finditer(text):
                    counts.update(words.findall(piece[0]))
                if len(counts) > _HELD:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row; letters whose code points agree modulo 32 share a count."""
    at = np.arange(len(letters))[:, None] * _COUNTED + letters % _COUNTED
    return np.bincount(at.ravel(), minlength=len(letters) * _COUNTED).reshape(-1, _COUNTED).astype(np.float32)


def grow_tree(counts: np.ndarray, box_words: float) -> tuple | None:
    """Splits ``(letter, limit, least, most, left, right)`` down to boxes of ``box_words``; None is a box.

    ``least`` and ``most`` bound the letter's count before the split; rows with at most ``limit`` go left.
    """
    def grow(rows: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple | None:
        if len(rows) <= box_words:
            return None
        letter = int(rows.std(axis=0).argmax())
        limit = np.floor(np.median(rows[:, letter]))
        left = rows[:, letter] <= limit
        if left.all():
            limit -= 1
            left = rows[:, letter] <= limit
        if not left.any():
            return None
        below, above = most.copy(), least.copy()
        below[letter], above[letter] = limit, limit + 1
        return letter, limit, least[letter], most[letter], grow(rows[left], least, below), grow(rows[~left], above, most)

    return grow(counts, np.zeros(_COUNTED), np.full(_COUNTED, np.inf))


def reached_boxes(tree: tuple | None, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(box, rows)``: which rows reach each box if up to ``more`` letters are added and ``fewer`` taken away."""
    zero = np.zeros(len(counts), np.float32)
    open_ = [(1, tree, np.arange(len(counts)), zero, zero)]
    while open_:
        box, node, rows, up, down = open_.pop()
        if not len(rows):
            continue
        if node is None:
            yield box, rows
            continue
        letter, limit, least, most, left, right = node
        x = counts[rows, letter]
        lower = down + np.maximum(x - limit, 0) - np.maximum(x - most, 0)
        higher = up + np.maximum(limit + 1 - x, 0) - np.maximum(least - x, 0)
        keep, other = lower <= fewer, higher <= more
        open_ += [(2 * box, left, rows[keep], up[keep], lower[keep]), (2 * box + 1, right, rows[other], higher[other], down[other])]


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` turn into those of ``b`` by one replaced letter or, if ``b`` is longer, by one inserted."""
    same = a == b[:, :a.shape[1]]
    if a.shape[1] == b.shape[1]:
        return (~same).sum(axis=1) == 1
    return (np.logical_and.accumulate(same, axis=1) | (a == b[:, 1:])).all(axis=1)


def near_words(seekers: list[str], words: list[str], box_words: int = BOX_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the seekers and the words one edit away; both of one length, that of ``words`` equal or greater by one."""
    ours, theirs = _letters(seekers), _letters(words)
    own, other = _letter_counts(ours), _letter_counts(theirs)
    longer = theirs.shape[1] - ours.shape[1]
    tree = grow_tree(other, box_words)
    boxes = dict(reached_boxes(tree, other, 0, 0))
    norm, other_norm = (own * own).sum(axis=1), (other * other).sum(axis=1)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for box, reach in reached_boxes(tree, own, 1, 1 - longer):
        held = boxes.get(box, a[0])
        step = max(1, (1 << 22) // max(1, len(held)))
        for k in range(0, len(reach) if len(held) else 0, step):
            some = reach[k:k + step]
            # Counts that differ by one at most have the same squared as plain distance; a matrix product gives the former.
            apart = norm[some][:, None] + other_norm[held] - 2 * own[some] @ other[held].T
            row, col = np.nonzero(apart <= 2 - longer)
            row, col = some[row], held[col]
            edit = _one_edit(ours[row], theirs[col])
            a.append(row[edit])
            b.append(col[edit])
    return np.concatenate(a), np.concatenate(b)


def _nearest(words: DataFrame, task_words: int) -> DataFrame:
    """``(word, n_near, form)`` for the words with near ones; ``form`` holds the commonest as ``(-n, word)``."""
    sizes = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()}
    share = min(1.0, SAMPLE_WORDS / max(1, sum(sizes.values())))
    sample: dict[int, list[str]] = {}
    for (word,) in words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < share * (1 << 20)).select("word").limit(2 * SAMPLE_WORDS).collect():
        sample.setdefault(len(word), []).append(word)
    trees = {size: grow_tree(_letter_counts(_letters(some)), task_words * share) for size, some in sample.items() if sizes[size] > task_words}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word to its own box and, as a seeker, to the boxes that one edit reaches."""
        for batch in batches:
            length = np.array(batch.column(2))
            for size in np.unique(length).tolist():
                rows = np.flatnonzero(length == size)
                counts = _letter_counts(_letters(batch.column(0).take(pa.array(rows)).to_pylist()))
                for other, sought, more, fewer in ((size, True, 0, 0), (size, False, 1, 1), (size + 1, False, 1, 0)):
                    for box, some in reached_boxes(trees.get(other), counts, more, fewer) if other in sizes else ():
                        held = batch.take(pa.array(rows[some]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(some), other)), pa.array(np.full(len(some), box)), pa.array(np.full(len(some), sought)), *held.columns[:2]],
                            ["length", "box", "sought", "word", "n"])

    def search(key: tuple, table: pa.Table) -> pa.Table:
        every, n = np.array(table["word"].to_pylist(), object), table["n"].to_numpy()
        sought, length = table["sought"].to_numpy(), np.fromiter(map(len, every), np.int64, len(every))
        words, a, b = np.flatnonzero(sought), [], []
        for size in (key[0].as_py() - 1, key[0].as_py()):
            seekers = np.flatnonzero(~sought & (length == size))
            if len(seekers) and len(words):
                x, y = near_words(every[seekers].tolist(), every[words].tolist())
                a += [seekers[x]] if size == key[0].as_py() else [seekers[x], words[y]]
                b += [words[y]] if size == key[0].as_py() else [words[y], seekers[x]]
        a, b = (np.concatenate(x) if x else words[:0] for x in (a, b))
        rank = np.empty(len(every), np.int64)
        rank[np.argsort(every, kind="stable")] = np.arange(len(every))
        order = np.lexsort((rank[b], -n[b], a))
        first, count = np.unique(a[order], return_index=True, return_counts=True)[1:]
        a, b = a[order][first], b[order][first]
        return pa.table({"word": pa.array(every[a], pa.string()), "n_near": count, "less": -n[b], "near": pa.array(every[b], pa.string())})

    dealt = words.select("word", "n", F.length("word").alias("length")).mapInArrow(deal, "length long, box long, sought boolean, word string, n long")
    groups = max(words.sparkSession.sparkContext.defaultParallelism, 2 * sum(ceil(n / task_words) for n in sizes.values()))
    found = dealt.repartition(groups, "length", "box").groupBy("length", "box").applyInArrow(search, "word string, n_near long, less long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("form"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      form_ratio: int = FORM_RATIO, task_words: int = TASK_WORDS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` per word with at least ``min_letters`` letters and ``min_count`` occurrences.

    ``n_near`` counts the words one edit away.  ``form`` is the commonest of them (ties: the first in code-point order) if it occurs
    at least ``form_ratio`` times as often as the word, else null; ``root`` is where following forms ends, or the word itself.
    Null and empty texts hold no words, repeated rows count as often as they come, an empty table gives no rows;
    other columns are not read, so their names cannot clash.
    """
    if form_ratio < 2 or min_letters < 1:
        raise ValueError("form_ratio is 2 at least, min_letters 1")
    checkpoint_root(docs.sparkSession)
    words = word_counts(docs, text_col, min_letters).where(F.col("n") >= min_count).checkpoint()
    most = words.agg(F.max("n")).first()[0]
    if most is None:
        return words.select("word", F.lit(None).cast("string").alias("form"), F.col("word").alias("root"), "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("form_n"))
    near = _nearest(words, task_words)
    commoner = -F.col("form.less") >= form_ratio * F.col("n")
    linked = words.join(near, "word", "left").select(
        "word", F.when(commoner, F.col("form.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(commoner, -F.col("form.less")).alias("form_n")).checkpoint()
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"))
    # Every form is form_ratio times as common as the last, which bounds the chain; each turn doubles how far a word sees.
    for _ in range(ceil(log2(1 + log(most, form_ratio)))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
