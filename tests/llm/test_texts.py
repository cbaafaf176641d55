"""Token codec, token counts, classifiers and benchmark search against plain versions and held-out labels."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.llm.bpe_codec import ChunkCodec, cut_points, encode_documents
from hearth.llm.decontamination import ItemSearch, edit_distances, edits_allowed, find_benchmark_items, without_benchmark_items
from hearth.llm.labelled import CUT, labelled_sample, score_documents
from hearth.llm.quality import QualityModel, keep_good_documents
from hearth.llm.text_arrays import ALPHANUMERIC, NOT_SPACE, hashed_words
from hearth.llm.token_counts import count_tokens
from hearth.llm.toxicity import ToxicityModel, flag_toxic, language_thresholds

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("n_tokens", T.StringType()),
                     T.StructField("score", T.StringType()), T.StructField("lang", T.StringType())])

#: Made up for the tests: scripts, white space, control strings, repeats and one long text.
ODD = [None, "", " ", "a", "<|endoftext|> the end<|endoftext|>", "it's  we'LL\n\n x1y22", "日本語 é é 🙂🙂 \u00a0 Straße", "x" * 5000,
       "the same passage over again. " * 400, "the same passage over again. " * 400, "\t\r\n"]


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _docs(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, "clash", None, lang) for i, t in enumerate(texts)], DOCS)


def _library(name: str, texts: list) -> list[list[int]]:
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(_file(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_codec_equals_library_and_round_trips(spark):
    rows = encode_documents(_docs(spark, ODD), chunk_bytes=32).orderBy("doc_id").collect()
    assert [list(r.ids) for r in rows] == _library("byte_bpe_50k.json", ODD)
    assert [r.decoded for r in rows] == [t or "" for t in ODD]
    assert encode_documents(_docs(spark, [])).count() == 0


def test_chunk_joins_are_repaired_wherever_a_text_is_cut():
    codec, rng = ChunkCodec(_file("byte_bpe_50k.json")), random.Random(5)
    parts = ["a", "b", " ", "  ", "\n", "'s", "'ll", "1", "é", "Zq", "<|endoftext|>", "!", "..", "日", "the ", "🙂"]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randrange(80)))
        raw = text.encode()
        cuts = sorted({i for i in rng.sample(range(1, len(raw) + 1), min(5, len(raw))) if i < len(raw) and raw[i] & 0xC0 != 0x80})
        assert list(codec.encode(raw, cuts)) == codec.plain(text)


def test_chunks_are_reused_in_every_script(monkeypatch):
    # Made-up passages.
    codec, rng = ChunkCodec(_file("byte_bpe_50k.json"), 64), random.Random(8)
    for letters, gap in (("абвгдежзик", " "), ("αβγδεζηθ", " "), ("ابتثجحخ", " "), ("가나다라마바", " "), ("七艘小船在第一声钟响", "，"), ("abcdefgh", ", ")):
        passage = gap.join("".join(rng.choices(letters, k=5)) for _ in range(600))
        encoded = []
        plain = codec.plain
        monkeypatch.setattr(codec, "plain", lambda text, plain=plain, encoded=encoded: encoded.append(len(text)) or plain(text))
        for k, text in enumerate((passage, f"{passage}{gap}{passage[:9]}", f"{letters}{gap}{passage}")):
            encoded.clear()
            raw = np.frombuffer(text.encode(), np.uint8)
            got = codec.encode(text.encode(), cut_points(raw, np.array([0, len(raw)]), 64)[0])
            assert k == 0 or sum(encoded) < 0.6 * len(text), letters
            assert list(got) == plain(text)
        monkeypatch.undo()


def test_joins_between_scripts_and_white_space():
    codec, rng = ChunkCodec(_file("byte_bpe_50k.json")), random.Random(6)
    parts = ["я", " ", "  ", "\u00a0", "\u3000", "\u2003", "船", "䷀", "，", "。", "٣", "ก", "'s", "\n", "<|endoftext|>", "é", "x", "7", "\x1f", "\ufeff"]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randrange(60)))
        raw = text.encode()
        cuts = sorted({i for i in rng.sample(range(1, len(raw) + 1), min(5, len(raw))) if i < len(raw) and raw[i] & 0xC0 != 0x80})
        assert list(codec.encode(raw, cuts)) == codec.plain(text), text


def test_token_counts_equal_library(spark):
    rows = count_tokens(_docs(spark, ODD), limit=100).orderBy("doc_id").collect()
    want = [len(i) for i in _library("word_bpe_49k.json", ODD)]
    assert [r.n_tokens for r in rows] == want
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in ODD]
    assert [r.over_limit for r in rows] == [n > 100 for n in want]


def test_hashed_words_do_not_depend_on_place():
    texts = ["one two", None, "", "two, one", "x" * 3_000_000 + " two", " one"]
    words, first, _ = hashed_words(pa.array(texts), ALPHANUMERIC)
    of = [words[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)]
    assert of[0] == of[3][::-1] and of[1] == of[2] == [] and of[4][-1] == of[0][1] and of[5] == of[0][:1]
    assert len(set(hashed_words(pa.array(["two two, Two"]), NOT_SPACE)[0].tolist())) == 3


def _labelled(n: int, bad: list[str], seed: int) -> pa.Table:
    """Made-up texts; those with label 1 hold words of ``bad``."""
    rng = random.Random(seed)
    label = [int(rng.random() < 0.3) for _ in range(n)]
    plain = [f"{a}{b}" for a in ("ta", "mo", "ri", "sel") for b in ("ka", "ne", "lo", "du", "min")]
    texts = [" ".join(rng.choices(plain, k=rng.randrange(5, 80)) + rng.choices(bad, k=3) * y) for y in label]
    return pa.table({"text": texts, "label": pa.array(label, pa.int32()), "lang": ["xx"] * n})


@pytest.mark.parametrize("model", [ToxicityModel, QualityModel])
def test_classifiers_on_held_out_texts(spark, model):
    learned, held = model(_labelled(500, ["GRUMP!!", "zonkish", "blarg"], 1)), _labelled(300, ["GRUMP!!", "zonkish", "blarg"], 2)
    right = (learned.scores(held["text"].combine_chunks()) >= CUT) == held["label"].to_numpy()
    assert right.mean() > 0.95
    odd = score_documents(_docs(spark, ODD), learned).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    nothing = model(_labelled(0, [], 1))
    assert len(set(nothing.scores(pa.array(["a", None, "b c"])).tolist())) == 1


def test_pieces_of_long_texts_score_like_the_whole(monkeypatch):
    from hearth.llm import quality, text_arrays, toxicity

    sample = _labelled(200, ["grump"], 3)
    models, texts = [ToxicityModel(sample), QualityModel(sample)], pa.array([*sample["text"].to_pylist()[:20], "", "taka grump " * 500])
    whole = [m.scores(texts) for m in models]
    monkeypatch.setattr(toxicity, "_WORDS", 7)
    monkeypatch.setattr(quality, "PIECE_BYTES", 11)
    for m, want in zip(models, whole, strict=True):
        np.testing.assert_allclose(m.scores(texts), want, rtol=1e-4)
    assert text_arrays.PIECE_BYTES > 11


def test_sample_is_bounded_and_filter_keeps_columns(spark):
    docs = _docs(spark, [f"text {i}" for i in range(50)], "xx")
    labels = spark.createDataFrame([(i, i % 2 if i != 7 else None) for i in range(60)], "doc_id long, quality int")
    sample = labelled_sample(docs, labels, "quality", 10, lang_col="lang")
    assert len(sample) <= 20 and set(sample["label"].to_pylist()) == {0, 1}
    model = QualityModel(sample)
    assert keep_good_documents(docs, model, least=0.0).columns == docs.columns
    assert keep_good_documents(docs, model, least=0.0).count() == 50 and keep_good_documents(docs, model, least=1.1).count() == 0
    toxic = ToxicityModel(sample)
    toxic.thresholds = {"xx": 0.0}
    assert flag_toxic(score_documents(docs, toxic, lang_col="lang"), toxic).where("toxic").count() == 50


def test_thresholds_come_from_all_labels_not_learned_from(spark):
    # Made-up scores: labels part at 0.55 in one language and at 0.15 in the other, which few texts of the sample are in.
    rows = [(i, lang, low + 0.1 * (i % 2) + i / 1e5, i % 2) for lang, low, ids in (("xx", 0.5, range(200)), ("yy", 0.1, range(200, 260)), ("zz", 0.1, range(260, 280))) for i in ids]
    rows += [(i, "yy", 0.9, 0) for i in range(300, 400)]  # learned from
    table = spark.createDataFrame(rows, "doc_id long, lang string, score double, toxic int")
    sample = labelled_sample(table.withColumn("text", F.lit("some text")), table.where("doc_id >= 300 or doc_id = 1"), "toxic", 200, lang_col="lang")
    model = ToxicityModel(sample)
    assert len(model.learned) == 75 and not model.thresholds
    model.learned = sample["turn"].to_pylist()
    found = language_thresholds(table.drop("toxic"), table.select("doc_id", "toxic"), model)
    assert found.keys() == {"xx", "yy", "zz"} and 0.502 < found["xx"] < 0.6 and 0.103 < found["yy"] < 0.2
    assert found["yy"] < found["zz"] < CUT  # few labels: between its own and the common threshold


def _edits(item: list, region: list) -> int:
    last = [0] * (len(region) + 1)
    for i, x in enumerate(item, 1):
        now = [i]
        for j, y in enumerate(region, 1):
            now.append(min(last[j - 1] + (x != y), last[j] + 1, now[-1] + 1))
        last = now
    return min(last)


def test_edit_distances_equal_plain_version():
    rng = random.Random(1)
    items = [[rng.randrange(4, 8) for _ in range(rng.randrange(1, 12))] for _ in range(100)]
    regions = [[rng.randrange(4, 8) for _ in range(rng.randrange(0, 15))] for _ in items]
    got = edit_distances([np.array(x, np.uint64) for x in items], [np.array(x, np.uint64) for x in regions])
    assert got.tolist() == [_edits(x, y) for x, y in zip(items, regions, strict=True)]


def test_benchmark_items_are_found_at_the_full_edit_allowance():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    items = [" ".join(rng.choices(words, k=rng.randrange(8, 60))) for _ in range(100)]
    docs = []
    for k in range(600):
        item = items[k % 100].split()
        n = edits_allowed(len(item))
        for p in sorted(rng.sample(range(len(item)), n) if k % 2 else range(n), reverse=True):
            item[p:p + 1] = rng.choice([[], [rng.choice(words)], [item[p], rng.choice(words)]]) if k % 3 else [rng.choice(words)]
        docs.append(" ".join(rng.choices(words, k=50) + item + rng.choices(words, k=50)))
    found = {(row, item) for row, item, _, _ in ItemSearch(list(range(100)), pa.array(items), 0.8).find(pa.array(docs))}
    assert sum((k, k % 100) in found for k in range(600)) >= 0.95 * 600
    assert len(found) <= 600


def test_long_benchmark_items_are_found_wherever_their_edits_fall():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    items = [" ".join(rng.choices(words, k=n)) for n in (65, 100, 160, 240, 320, 1000) for _ in range(10)]
    docs = []
    for k in range(180):
        item = items[k % 60].split()
        n = edits_allowed(len(item))
        ends = [*range(n // 2), *range(len(item) - n + n // 2, len(item))]
        for p in sorted((ends, rng.sample(range(len(item)), n), range(n))[k // 60], reverse=True):
            item[p:p + 1] = [rng.choice(words)] if k % 2 else rng.choice([[], [rng.choice(words)], [item[p], rng.choice(words)]])
        docs.append(" ".join(rng.choices(words, k=50) + item + rng.choices(words, k=50)))
    docs += [f"before it {item} after" for item in items]
    found = {(row, item): (at, edits) for row, item, at, edits in ItemSearch(list(range(60)), pa.array(items), 0.8).find(pa.array(docs))}
    assert all(sum((k, k % 60) in found for k in range(lo, lo + 60)) >= 0.95 * 60 for lo in (0, 60, 120))
    assert all(found[180 + i, i] == (2, 0) for i in range(60)) and len(found) <= 240


def test_benchmark_items_without_spaces_are_found():
    items = ["七艘小船在第一声钟响之前离开了旧港口", "最初の鐘が鳴る前に七隻の小舟が古い港を出た", "เรือเล็กเจ็ดลำออกจากท่าเรือเก่า"]
    docs = [f"前文{item}后文 and more" for item in items] + [items[0].replace("小", "大"), "七艘小船"]
    found = {(row, item, edits) for row, item, _, edits in ItemSearch([0, 1, 2], pa.array(items), 0.8).find(pa.array(docs))}
    assert found == {(0, 0, 0), (1, 1, 0), (2, 2, 0), (3, 0, 1)}


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = ["The answer is forty", "forty", "seven small boats left the harbour", "no"]
    docs = ["so the ANSWER, is: forty!", "the answer is four", "seven small boats left the harbour", "is forty", "", "the answer", "forty forty"]
    found = sorted((row, item, at, edits) for row, item, at, edits in ItemSearch([0, 1, 2, 3], pa.array(items), 0.8).find(pa.array(docs)))
    ids = ItemSearch([0, 1, 2, 3], pa.array(items), 0.8).ids
    assert [(r, ids[i], at, e) for r, i, at, e in found if ids[i] != 0] == [(0, 1, 4, 0), (2, 2, 0, 0), (3, 1, 1, 0), (6, 1, 0, 0)]
    assert [(r, at, e) for r, i, at, e in found if ids[i] == 0] == [(0, 1, 0)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = _docs(spark, docs)
    assert {(r.doc_id, r.item_id, r.n_words) for r in find_benchmark_items(rows, table).collect()} == {(0, 0, 4), (0, 1, 1), (2, 2, 6), (3, 1, 1), (6, 1, 1)}
    kept = without_benchmark_items(rows, table)
    assert kept.columns == rows.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4, 5]


def test_benchmark_search_on_odd_rows(spark):
    item = "Seven small boats left the old harbour before the first bell rang."
    docs = _docs(spark, [*ODD, f"intro text {item.upper()} and more", item.replace("small", "big"), "Seven small boats"])
    benchmark = spark.createDataFrame([(1, item, 0), (2, None, 0), (3, "", 0), (4, "too short", 0)], "item_id long, text string, doc_id int")
    n = len(ODD)
    assert {(r.doc_id, r.item_id, r.edits) for r in find_benchmark_items(docs, benchmark).collect()} == {(n, 1, 0), (n + 1, 1, 1)}
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0
