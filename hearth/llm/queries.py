"""The operators applied to the tables of a dataset folder, one function per job, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.bpe_codec import encode_documents
from hearth.llm.chat_format import digest_chats, format_chats
from hearth.llm.decontamination import find_benchmark_items
from hearth.llm.embedding_links import linked_vectors
from hearth.llm.inner_products import largest_inner_products
from hearth.llm.labelled import CUT, labelled_sample, score_documents
from hearth.llm.prefix_trie import prefix_trie
from hearth.llm.quality import PER_CLASS as QUALITY_PER_CLASS
from hearth.llm.quality import QualityModel
from hearth.llm.secret_scan import CREDENTIALS, scan_secrets
from hearth.llm.simhash_groups import near_duplicate_groups
from hearth.llm.spelling_variants import spelling_variants
from hearth.llm.token_counts import count_tokens
from hearth.llm.toxicity import PER_CLASS as TOXICITY_PER_CLASS
from hearth.llm.toxicity import ToxicityModel, flag_toxic, language_thresholds
from hearth.llm.url_filter import filter_urls
from hearth.session import checkpoint_root

#: Hosts and paths that are allowed or blocked whatever the model says.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the labels that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document and digests of its token ids and of the text decoded from them."""
    return encode_documents(_table(spark, root, "documents"), keep=())


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """How many near-duplicates every embedding has, and which one of each group to keep."""
    return linked_vectors(_table(spark, root, "embeddings"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near-duplicates."""
    return near_duplicate_groups(_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; ``toxic`` decides by the threshold of the document's language."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = ToxicityModel(labelled_sample(docs, labels, "toxic", TOXICITY_PER_CLASS, ~_held_out(4, 2), lang_col="lang"))
    checkpoint_root(spark)
    scored = score_documents(docs, model, lang_col="lang").checkpoint()
    model.thresholds = language_thresholds(scored, labels, model, usable=~_held_out(4, 2))
    return flag_toxic(scored, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"), "toxic")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep or block every page, by rules on host and path or else by a model of the URL."""
    return filter_urls(_table(spark, root, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds credentials; ``spans`` adds key-like strings that only one owner uses."""
    found = scan_secrets(_table(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(kind) for kind, *_ in CREDENTIALS), F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "owned")), 256).alias("base_sha256"), listed(
        F.col("spans")).alias("spans"))


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The quality classifier, trained on the labels that are not held out."""
    return QualityModel(labelled_sample(docs, labels, "quality", QUALITY_PER_CLASS, ~_held_out(5, 0)))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    docs = _table(spark, root, "documents")
    return score_documents(docs, quality_model(docs, _table(spark, root, "labels"))).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and which documents are over the context length."""
    return count_tokens(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document holds, word for word or with a few words changed."""
    return find_benchmark_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations for training and reports what can be read back from the result."""
    return digest_chats(format_chats(conversations))


def word_variants(docs: DataFrame) -> DataFrame:
    """Every word of the documents with the commoner word that it is probably a misspelling of."""
    return spelling_variants(docs)


def nearest_by_product(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth embedding the five others with the largest inner products, in steps of 1/256 a component."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    steps = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))
    vectors = _table(spark, root, "embeddings").select("vec_id", steps.alias("steps"))
    return largest_inner_products(vectors, F.col("vec_id") % 50 == 0, 5, vector_col="steps")


def _id_digests(ends: DataFrame) -> DataFrame:
    """``(sequence, ends_sha256)``: a digest of the ids of all conversations that end alike, in ascending order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, hashlib.sha256()
        for batch in batches:
            names, ids = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            starts = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1])] if names else []
            done = []
            for lo, hi in zip(starts, [*starts[1:], len(names)], strict=True):
                listed = ",".join(map(str, ids[lo:hi].tolist()))
                if names[lo] == current:
                    digest.update(f",{listed}".encode())
                    continue
                done.append((current, digest.hexdigest()))
                current, digest = names[lo], hashlib.sha256(listed.encode())
            done = [d for d in done if d[0] is not None]
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["sequence", "ends_sha256"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["sequence", "ends_sha256"])

    return ends.where("conv_id is not null").select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id").mapInArrow(
        run, "sequence string, ends_sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, how much repeated text it stands for, and a digest of the conversations that end there."""
    trie = prefix_trie(turns, conversations)
    return trie.nodes.join(_id_digests(trie.ends), "sequence", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))).select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
