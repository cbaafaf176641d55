"""From raw documents to token ids: a run of filters, each stage written as Parquet before the next one reads it.

``STAGES`` lists the stages in order; each function takes ``(spark, docs, sf_dir)`` and works on
all documents that the stages before it kept.  All but the last return the columns of ``documents``.
What a stage decides holds for a row, not for an id, so null and repeated ids are treated like any other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.bpe_codec import encode_documents
from hearth.llm.decontamination import without_benchmark_items
from hearth.llm.quality import keep_good_documents
from hearth.llm.queries import quality_model
from hearth.llm.secret_scan import redact, scan_secrets
from hearth.llm.simhash_groups import near_duplicate_groups
from hearth.session import checkpoint_root


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a unique ``row_key``; written out, so that every later read finds the same keys."""
    folder = f"{checkpoint_root(spark)}/rows-{uuid.uuid4().hex}"
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_documents(docs, quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates; one of them if several rows have that id."""
    rows = _with_row_keys(spark, docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")  # documents without an id come last
    groups = near_duplicate_groups(rows.select(place.alias("place"), "text"), id_col="place")
    others = groups.where("place.row_key != component_id.row_key").select("place.row_key")
    return rows.join(others, "row_key", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every credential; ``n_chars`` follows the new text."""
    rows = _with_row_keys(spark, docs)
    found = scan_secrets(rows, id_col="row_key").where(F.size("spans") > 0)
    text = redact("text", "spans")
    return rows.join(found, "row_key", "left").withColumn("text", text).withColumn(
        "n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, keep=("ids",))


STAGES = [
    ("quality", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark items", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a dataset folder; what each keeps is written to the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
