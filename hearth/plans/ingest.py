"""Loading the landed source files: every source in the shape its provider ships, checked in as a typed table.

A delivery is checked before it is loaded.  A table is replaced only if all files of its source can be read in full; otherwise
it stays as it was, and what is damaged goes to a quarantine with its file and the reason.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.session import output_root
from hearth.sources.damage import damaged_header_arrays, damaged_lines, damaged_record_documents
from hearth.sources.files import cast_to, read_delimited, read_header_array_json, read_json_records
from hearth.sources.schemas import SCHEMAS
from hearth.sources.sinks import VersionedTable

Reader = Callable[[SparkSession, str, T.StructType], DataFrame]


class DamagedSources(RuntimeError):
    """Files of a delivery cannot be read in full."""


class Shape(NamedTuple):
    """How the files of a source are read, and how what is damaged in them is found."""

    read: Reader
    damaged: Reader


def _records(field: str) -> Shape:
    return Shape(lambda spark, path, schema: read_json_records(spark, path, field, schema), lambda spark, path, schema: damaged_record_documents(spark, path, field))


def _delimited(sep: str, header: bool) -> Shape:
    return Shape(partial(read_delimited, sep=sep, header=header, line_breaks=True), partial(damaged_lines, sep=sep, header=header, line_breaks=True))


_HEADER_ARRAY = Shape(lambda spark, path, schema: cast_to(read_header_array_json(spark, path, schema.names), schema), lambda spark, path, schema: damaged_header_arrays(spark, path))

_SHAPES = {
    "region_catalog": _delimited(",", header=True),
    "indicator_catalog": _delimited(",", header=True),
    "zip_crosswalk": _records("data.results"),
    "county_codes": _delimited(",", header=False),
    "metro_map": _delimited("\t", header=True),
    "acs_vacancy": _HEADER_ARRAY,
    "acs_tenure": _HEADER_ARRAY,
    "price_index": _records("observations"),
}

#: How each source is read.
SOURCE_SHAPES: dict[str, Reader] = {source: shape.read for source, shape in _SHAPES.items()}


def source_table(spark: SparkSession, tables: str, source: str) -> VersionedTable:
    """The table that a source is loaded into."""
    return VersionedTable(spark, f"{tables}/{source}")


def quarantine(spark: SparkSession, tables: str, source: str) -> VersionedTable:
    """``(file, reason, record)`` for what was damaged in the last delivery of a source that had damage."""
    return VersionedTable(spark, f"{tables}/quarantine/{source}")


def load_delivery(spark: SparkSession, landed: str, tables: str, sources: Iterable[str] = tuple(_SHAPES)) -> DataFrame:
    """Loads ``<landed>/<source>`` of each source over its table in ``tables``, unless something in it is damaged.

    Returns ``(source, status, reason, row_count)``: ``replaced``, or ``kept`` with the reason (the first in alphabetical order) and the table as it was before;
    ``row_count`` is null for a source that was never loaded.
    """
    outcome = []
    for source in sources:
        shape, schema, path = _SHAPES[source], SCHEMAS[source], f"{landed}/{source}"
        table, damaged = source_table(spark, tables, source), shape.damaged(spark, path, schema)
        reason = damaged.agg(F.min("reason")).first()[0]
        if reason is None:
            table.replace(shape.read(spark, path, schema), note=landed)
        else:
            quarantine(spark, tables, source).replace(damaged, note=landed)
        held = table.latest()
        rows = None if held is None else spark.read.schema(schema).parquet(held["path"]).count()
        outcome.append((source, "kept" if reason else "replaced", reason, rows))
    return spark.createDataFrame(outcome, "source string, status string, reason string, row_count long")


def control_totals(source: str, rows: DataFrame) -> DataFrame:
    """One row: the table's rows, its null cells (NaN is null), and the characters of all its text columns."""
    fields = rows.schema.fields
    empty = [F.col(f.name).isNull() | (F.isnan(f.name) if isinstance(f.dataType, T.DoubleType) else F.lit(False)) for f in fields]
    chars = [F.coalesce(F.length(f.name), F.lit(0)) for f in fields if isinstance(f.dataType, T.StringType)]
    per_row = rows.select(sum((e.cast("long") for e in empty), F.lit(0)).alias("nulls"), sum(chars, F.lit(0)).cast("long").alias("chars"))
    return per_row.agg(F.count("*").alias("row_count"), F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_cells"),
                       F.coalesce(F.sum("chars"), F.lit(0)).alias("text_chars")).select(F.lit(source).alias("source"), "*")


def ingest_sources(spark: SparkSession, landed: str) -> DataFrame:
    """Load the files of every source from ``<landed>/<source>`` and publish each as a table of its own.

    Returns the control totals ``(source, row_count, null_cells, text_chars)``, counted on what was written.  Raises
    :class:`DamagedSources` if any file cannot be read in full; sound sources are loaded all the same.
    """
    tables = output_root(spark, landed, "sources")
    kept = [f"{r.source} ({r.reason})" for r in load_delivery(spark, landed, tables).where("status = 'kept'").collect()]
    if kept:
        raise DamagedSources(f"not loaded from {landed}: {', '.join(kept)}")
    totals = None
    for source in _SHAPES:
        row = control_totals(source, spark.read.schema(SCHEMAS[source]).parquet(source_table(spark, tables, source).current_path()))
        totals = row if totals is None else totals.union(row)
    return totals
