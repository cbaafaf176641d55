"""Scans of landed files in the shapes the upstream providers ship them.

Downloads are not part of this package: files are landed (by whatever transfer tool
the platform uses) and these readers turn them into DataFrames with declared
schemas.  Row-oriented text formats are read by Spark's own CSV, JSON and text
sources.  A JSON document that is one array cannot be split inside a file, so one task reads
each file; such exports scale with the number of files, and should be converted to
Parquet once after landing.  Archives have to be unpacked where they land.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Read as null.  Stands for an empty field without quotes, so that an empty text in quotes stays a text; files do not hold it.
NO_FIELD = "\u0001"


def read_catalog(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A catalogue shipped as CSV with a header row, read with its declared schema."""
    return read_delimited(spark, path, schema, header=True)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = False, line_breaks: bool = False) -> DataFrame:
    """A delimited text file (headerless county list, tab-separated metro list, quoted
    lookup, CSV exports of spreadsheets) with a declared schema; codes stay text.

    Empty fields are null, ``""`` is an empty text, and a quote inside quotes is doubled.  With
    ``line_breaks`` quoted text may hold some, lines end in a line feed, and one task reads each file.
    """
    return delimited_reader(spark, schema, sep, header, line_breaks).csv(path)


def delimited_reader(spark: SparkSession, schema: T.StructType, sep: str, header: bool, line_breaks: bool) -> DataFrameReader:
    """How delimited text is read, see :func:`read_delimited`."""
    reader = spark.read.schema(schema).option("sep", sep).option("header", header).option("quote", '"').option("escape", '"').option(
        "nullValue", NO_FIELD).option("mode", "PERMISSIVE")
    return reader.option("multiLine", True).option("lineSep", "\n") if line_breaks else reader


def cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` in its order and types; cells that do not parse and missing columns are null."""
    return df.select(*(
        (F.col(f"`{field.name}`") if field.name in df.columns else F.lit(None)).try_cast(field.dataType).alias(field.name) for field in schema.fields))


def read_json_records(spark: SparkSession, path: str, field: str, schema: T.StructType) -> DataFrame:
    """Records nested in a JSON document at ``field`` (for example ``data.results`` or
    ``observations``), one output row per record, cast to ``schema``.  Each file is read whole by one task."""
    nested: T.DataType = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in schema.names]))
    for name in reversed(field.split(".")):
        nested = T.StructType([T.StructField(name, nested)])
    # Read as one line: Spark's multi-line reader goes back to the file for every cell that is not in quotes.
    doc = spark.read.schema(nested).option("lineSep", NO_FIELD).json(path)
    return cast_to(doc.select(F.inline(F.col(field))), schema)


def read_header_array_json(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A JSON array of arrays whose first row is the header, as text columns.

    The header is matched by name; when a name repeats, its first occurrence wins.
    Each file is read whole by one task (the document is a single array).
    """
    docs = spark.read.text(path, wholetext=True)
    arr = F.from_json(F.col("value"), "array<array<string>>")
    parsed = docs.select(arr.alias("_a")).select(
        F.get(F.col("_a"), 0).alias("_header"),
        F.explode(F.slice(F.col("_a"), 2, F.greatest(F.size(F.col("_a")) - 1, F.lit(0)))).alias("_row"),
    )

    def pick(name: str):
        pos = F.array_position(F.col("_header"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("_row"), F.greatest(pos, F.lit(1)))).alias(name)

    return parsed.select(*[pick(c) for c in columns])


def read_history(spark: SparkSession, path: str, schema: T.StructType, indicators: Sequence[str] | None = None,
                 regions: DataFrame | None = None, fmt: str = "parquet") -> DataFrame:
    """The value history for chosen indicators and, optionally, only listed regions.

    The indicator filter reaches the scan; the region list is applied as a semi-join,
    so only listed regions are kept without fetching them in chunks.
    """
    reader = spark.read.schema(schema)
    df = reader.option("header", True).csv(path) if fmt == "csv" else reader.format(fmt).load(path)
    if indicators is not None:
        df = df.where(F.col("indicator_id").isin(*indicators))
    if regions is not None:
        df = df.join(regions.select("region_id").distinct(), "region_id", "left_semi")
    return df
