"""Finds what cannot be read in full in landed files, so that a load can stop before it replaces a good table.

Every check returns ``(file, reason, record)``, no rows for sound files.  ``incomplete`` is a document without a readable
list of records (it breaks off, or holds something else) or quoted text that never ends; ``fields`` is a line with more fields
than the table has columns, or a row with more than its header.  Lines with fewer fields are read with nulls in their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.sources.files import NO_FIELD, delimited_reader

INCOMPLETE, FIELDS = "incomplete", "fields"

#: Characters kept from the end of a document that breaks off.
EXCERPT = 200


def damaged_lines(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = False, line_breaks: bool = False) -> DataFrame:
    """Lines of delimited text files with too many fields, and text in quotes that runs to the end of its file."""
    text = T.StructType([*(T.StructField(name, T.StringType()) for name in schema.names), T.StructField("_line", T.StringType())])
    lines = delimited_reader(spark, text, sep, header, line_breaks).option("columnNameOfCorruptRecord", "_line").csv(path)
    outside = F.regexp_replace("_line", '"[^"]*"', "")
    reason = F.when(F.contains(outside, F.lit('"')), INCOMPLETE).when(F.length(outside) - F.length(F.replace(outside, F.lit(sep), F.lit(""))) >= len(schema), FIELDS)
    # Spark does not read the odd lines alone, so the first field is looked at as well; it always passes.
    any_field = F.coalesce(F.col(f"`{schema.names[0]}`"), F.lit("")) != NO_FIELD
    return lines.where(F.col("_line").isNotNull() & any_field).select(F.col("_metadata.file_path").alias("file"), reason.alias("reason"), F.col("_line").alias("record")).where("reason is not null")


def _documents(spark: SparkSession, path: str, content: T.DataType) -> DataFrame:
    """``(file, content, end)`` of every file; Spark passes over empty ones, so these are added from the listing."""
    texts = spark.read.text(path, wholetext=True)
    one_slash = lambda file: F.regexp_replace(file, ":/+", ":/").alias("file")  # a scheme's slashes vary
    read = texts.select(one_slash("_metadata.file_path"), "value")
    every = spark.createDataFrame([(file,) for file in texts.inputFiles()], "file string").select(one_slash("file"))
    return every.join(read, "file", "left").select("file", F.from_json("value", content).alias("content"), F.substring("value", -EXCERPT, EXCERPT).alias("end"))


def _incomplete(documents: DataFrame, records: str) -> DataFrame:
    return documents.where(F.col(records).isNull()).select("file", F.lit(INCOMPLETE).alias("reason"), F.col("end").alias("record"))


def damaged_record_documents(spark: SparkSession, path: str, field: str) -> DataFrame:
    """JSON documents without a readable list of records at ``field``."""
    content: T.DataType = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
    for name in reversed(field.split(".")):
        content = T.StructType([T.StructField(name, content)])
    return _incomplete(_documents(spark, path, content), f"content.{field}")


def damaged_header_arrays(spark: SparkSession, path: str) -> DataFrame:
    """JSON arrays of arrays that are not readable or lack a header, and their rows with more cells than the header."""
    documents = _documents(spark, path, T.ArrayType(T.ArrayType(T.StringType()))).withColumn("header", F.get("content", F.lit(0)))
    rows = documents.select("file", F.size("header").alias("cells"), F.explode("content").alias("row"))
    return _incomplete(documents, "header").union(rows.where(F.size("row") > F.col("cells")).select("file", F.lit(FIELDS), F.to_json("row")))
