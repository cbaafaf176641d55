"""Spelling variants, inner product search and conversation tries against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.llm.inner_products import largest_inner_products
from hearth.llm.prefix_trie import prefix_trie
from hearth.llm.spelling_variants import near_words, spelling_variants, word_counts


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_words_with_small_boxes():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abcá", k=7)) for _ in range(600)})
    longer = sorted({"".join(rng.choices("abcá", k=8)) for _ in range(300)})
    for other in (words, longer):
        for box in (8, 10**6):
            a, b = near_words(words, other, box)
            assert Counter(zip(a.tolist(), b.tolist(), strict=True)) == Counter((i, j) for i, x in enumerate(words) for j, y in enumerate(other) if _one_edit(x, y))


@pytest.mark.parametrize("task_words", [1 << 14, 40])
def test_spelling_variants(spark, task_words):
    rng = random.Random(4)
    counts = {"".join(rng.choices("abç", k=rng.randrange(5, 9))): rng.choice([1, 3, 9, 40, 200]) for _ in range(500)}
    counts |= {"kitten": 50, "kitte": 9, "mitten": 50, "sitten": 2, "ittens": 3}
    texts = [f"{w.upper() if w.isascii() and k % 2 else w}-" * n for k, (w, n) in enumerate(counts.items())] + [None, "", "ab 12"]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    words = {w: n for w, n in counts.items() if n >= 2}
    want = {}
    for w, n in words.items():
        near = [x for x in words if _one_edit(w, x)]
        best = min(near, key=lambda x: (-words[x], x), default=None)
        want[w] = (best if best and words[best] >= 4 * n else None, n, len(near))
    def root(w):
        return root(want[w][0]) if want[w][0] else w
    got = {r.word: r for r in spelling_variants(docs, min_letters=5, min_count=2, form_ratio=4, task_words=task_words).collect()}
    assert {w: (r.form, r.n, r.n_near) for w, r in got.items()} == want
    assert all(r.root == root(w) and r.form_n == words.get(r.form) for w, r in got.items())
    assert any(r.root != r.form for r in got.values() if r.form)


def test_spelling_of_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    long = "words " * 300_000 + "ÀB" * 5
    assert {tuple(r) for r in word_counts(spark.createDataFrame([(long,)], "text string"), min_letters=5).collect()} == {("words", 300_000), ("Àb" * 5, 1)}


def _best(rows: list, k: int) -> Counter:
    found = Counter()
    usable = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    for i, v in {(i, tuple(v)) for i, v in usable if i % 7 == 0}:
        scores = sorted((-max(-(1 << 63), min((1 << 63) - 1, sum(x * y for x, y in zip(v, w, strict=False)))), j) for j, w in usable if j != i)
        found.update((i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1))
    return found


@pytest.mark.parametrize("block_values", [1 << 19, 400])
def test_largest_inner_products(spark, block_values):
    rng = np.random.default_rng(3)
    skewed = rng.normal(size=(300, 12)) * np.geomspace(300, 1, 12) * rng.choice([0.1, 1, 10], size=(300, 1))
    vectors = [*skewed.astype(int).tolist(), *[[5] * 12] * 60, None, [], [0] * 12, [1, None], [7, -7]]
    rows = [*enumerate(vectors), (3, vectors[3]), (7, vectors[7]), (7, [1] * 12), (None, [1] * 12)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<long>, score int")
    got = largest_inner_products(table, F.col("vec_id") % 7 == 0, 4, block_values=block_values).collect()
    assert Counter(map(tuple, got)) == _best(rows, 4)


def test_inner_products_of_few_and_of_huge_vectors(spark):
    rows = [(0, [1 << 40, -(1 << 40)]), (1, [(1 << 62), 3]), (2, [1 << 40, 1]), (3, [-(1 << 62), 0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    assert Counter(map(tuple, largest_inner_products(table, F.col("vec_id") % 7 == 0, 9).collect())) == _best(rows, 9)
    assert largest_inner_products(table.limit(0), F.lit(True), 3).count() == 0
    assert largest_inner_products(table.limit(1), F.lit(True), 3).count() == 0


def _trie(chats: dict) -> set:
    """Nodes as (conv_id, depth, parent, n_convs, n_children, n_leaves, saved)."""
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for p in members:
        children[p[:-1]] += bool(p)
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1]) if p else 0
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p]) for p, m in members.items()}


@pytest.mark.parametrize("ranges", [None, 1, 7, 40])
def test_prefix_trie(spark, ranges):
    # Made-up turns.
    rng = random.Random(6)
    chats = {c: tuple((("user", "assistant")[d % 2], rng.choice(["yes", "no", "", "é🙂"])) for d in range(rng.choice([1, 2, 3, 9, 60]))) for c in range(200)}
    common = tuple(("user", f"turn {d}") for d in range(30))
    chats |= {c: common[:rng.choice([30, 12, 29])] + (() if c % 3 else (("user", str(c % 11)),)) for c in range(200, 330)} | {500: (), 501: ()}
    rows = [(c, 10 * d if d else None, r if t else None, t or None, "clash") for c, turns in chats.items() for d, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, sequence string"), ids, ranges=ranges, fan_in=3)
    want = {c: tuple((r if t else "", t) for r, t in turns) for c, turns in chats.items()}
    got = trie.nodes.collect()
    assert len(got) == len({tuple(r)[:7] for r in got}) and {tuple(r)[:7] for r in got} == _trie(want)
    first, depth = {}, {r.sequence: r.depth for r in got if r.sequence}
    ends = {r.conv_id: r.sequence for r in trie.ends.collect()}
    assert ends.keys() == chats.keys() and all(depth[s] == len(chats[c]) for c, s in ends.items())
    assert all(want[first.setdefault(s, c)] == want[c] for c, s in ends.items()) and len(first) == len(set(want.values()))


def test_prefix_trie_of_odd_rows(spark):
    # Made-up turns.
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, 1, "user", "a"), (4, 1, "user", "a"), (4, 1, "user", "a"), (None, 2, "user", "b")]
    got = {tuple(r)[:7] for r in prefix_trie(spark.createDataFrame(rows, schema)).nodes.collect()}
    assert got == {(4, 0, None, 2, 1, 2, 1), (4, 1, 4, 2, 2, 2, 1), (4, 2, 4, 1, 0, 1, 0), (None, 2, 4, 1, 0, 1, 0)}
    assert prefix_trie(spark.createDataFrame([], schema)).nodes.count() == 0
