"""Publishing jobs: history ingest, fact table, warehouse load, staging view, mart, refresh.

Published tables live under the session warehouse, one folder per input dataset, and
are replaced atomically (:class:`hearth.sources.sinks.VersionedTable`).  Each version
records the fingerprint of the inputs it was built from, so a job that needs an
upstream table reuses the committed version when its inputs are unchanged and
rebuilds it otherwise.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans import history as hist
from hearth.plans import warehouse as wh
from hearth.plans.stages import HousingStages, Scope, input_fingerprint
from hearth.session import dataset_tag, dealt, output_root, tasks_for
from hearth.sources.sinks import VersionedTable, clustered_by_day, publish_table, publish_view
from hearth.sources.tables import SourceTables

def _table(spark: SparkSession, root: str, name: str, scope: Scope | None = None) -> VersionedTable:
    """A published table; a scope other than the default has tables of its own."""
    return VersionedTable(spark, output_root(spark, root, "-".join(filter(None, [name, (scope or Scope()).tag]))))


def relation_name(root: str, relation: str, scope: Scope | None = None) -> str:
    """The catalogue name of a dataset's ``warehouse``, ``partitioned``, ``staging`` or ``mart`` relation."""
    return "_".join(filter(None, ["housing", dataset_tag(root), (scope or Scope()).tag, relation]))


# history ingest -----------------------------------------------------------------
def ingest_history(spark: SparkSession, root: str) -> DataFrame:
    """Land the value export: enforce its schema, write the distinct valid rows as Parquet
    and every failing row to a quarantine with the first rule it failed.

    The validated rows are published as a new version of the ``history_validated``
    table and the failures as a version of ``history_quarantine``.  Each output is its
    own scan of the export rather than a cached copy of it: at full scale a cache
    would be as large as the export and would be lost with its executors, while a
    second column-pruned scan is cheap to repeat.
    """
    src = SourceTables(spark, root)
    stamp = str(int(time.time() * 1000))
    # Written first, so that its true size decides how it is joined.
    unknown = spark.read.parquet(_table(spark, root, "history_unknown_regions").replace(
        hist.unknown_regions(src.value_history, src.region_catalog), note=stamp))
    flagged = hist.validate_history(src.value_history, src.indicator_catalog, unknown)
    valid = flagged.where(F.col("reason").isNull()).drop("reason").distinct()
    quarantined = flagged.where(F.col("reason").isNotNull())
    valid_path = _table(spark, root, "history_validated").replace(valid, note=stamp)
    _table(spark, root, "history_quarantine").replace(quarantined, note=stamp)
    return spark.read.parquet(valid_path)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "history_quarantine").read()


# fact, warehouse, staging, mart ---------------------------------------------------
def publish_fact(spark: SparkSession, root: str, fingerprint: str | None = None, scope: Scope | None = None) -> str:
    """Compute the valuation fact table and publish it as a new version; return its path."""
    fingerprint = fingerprint or input_fingerprint(spark, root, scope=scope)
    return _table(spark, root, "fact", scope).replace(HousingStages(spark, root, scope=scope).fact, note=fingerprint)


def fact_path(spark: SparkSession, root: str, fingerprint: str, scope: Scope | None = None) -> str:
    """The committed fact version for these inputs, building it when there is none."""
    return _table(spark, root, "fact", scope).current_for(fingerprint) or publish_fact(spark, root, fingerprint, scope)


def load_warehouse(spark: SparkSession, root: str, fact_version: str, fingerprint: str, scope: Scope | None = None) -> tuple[str, str]:
    """Fully replace the warehouse table from a fact version, and its day-partitioned copy.

    Column names are made warehouse-safe first; a collision raises before anything is
    written.  Both are then found in the catalogue under their names.  Returns the paths of the new warehouse and
    partitioned versions.
    """
    rows = wh.warehouse_rows(spark.read.parquet(fact_version))
    table_version = _table(spark, root, "warehouse", scope).replace(rows, note=fingerprint)
    published = publish_table(spark, relation_name(root, "warehouse", scope), table_version, rows.schema)

    tasks = tasks_for(spark, spark.read.parquet(table_version).count())  # files know their number of rows

    def write_copy(path: str) -> None:
        (clustered_by_day(published, "date", "zip_code", tasks).write.mode("overwrite")
         .option("compression", "gzip").partitionBy("date").parquet(path))

    copy_version = _table(spark, root, "warehouse_by_day", scope).publish(write_copy, note=fingerprint)
    publish_table(spark, relation_name(root, "partitioned", scope), copy_version, rows.schema, ["date"])
    return table_version, copy_version


def published_copy(spark: SparkSession, root: str, fingerprint: str, scope: Scope | None = None) -> str:
    """The committed partitioned warehouse copy for these inputs, loading it when needed."""
    whole, copy = (_table(spark, root, name, scope).current_for(fingerprint) for name in ("warehouse", "warehouse_by_day"))
    return copy if whole and copy else load_warehouse(spark, root, fact_path(spark, root, fingerprint, scope), fingerprint, scope)[1]


def staging_view(spark: SparkSession, root: str, fingerprint: str | None = None, scope: Scope | None = None) -> DataFrame:
    """Publish the staging view over the partitioned warehouse copy and return it.

    The view lasts in the catalogue under a name of its own for each dataset, and other sessions read it by that name.
    """
    fingerprint = fingerprint or input_fingerprint(spark, root, scope=scope)
    copy = published_copy(spark, root, fingerprint, scope)
    return publish_view(spark, relation_name(root, "staging", scope), wh.staging_query(f"parquet.`{copy}`"))


def build_core_mart(spark: SparkSession, root: str, legacy_numerator: bool = False, fingerprint: str | None = None,
                    scope: Scope | None = None) -> str:
    """Build the core mart over the published staging view and materialise it as a table.

    Every file is sorted by date and ZIP, which narrows later scans; the order over all files is made once, when the mart is
    read.  Returns the committed version's path."""
    fingerprint = fingerprint or input_fingerprint(spark, root, scope=scope)
    staged = staging_view(spark, root, fingerprint, scope)
    growth = wh.aggregate_growth(wh.zip_month_wealth(staged), legacy_numerator=legacy_numerator)
    rows = _table(spark, root, "warehouse", scope).read().count()
    mart = wh.core_mart(dealt(staged, rows, "date", "zip_code"), SourceTables(spark, root).state_divisions, growth).sortWithinPartitions("date", "zip_code")
    name = "core_mart_legacy" if legacy_numerator else "core_mart"
    path = _table(spark, root, name, scope).replace(mart, note=fingerprint)
    publish_table(spark, relation_name(root, "mart_legacy" if legacy_numerator else "mart", scope), path, mart.schema)
    return path


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The mart table in its published order: by date, then ZIP."""
    mart = spark.read.parquet(path)
    return mart.repartitionByRange(tasks_for(spark, mart.count()), "date", "zip_code").orderBy("date", "zip_code")


def published_relations(spark: SparkSession, root: str, scope: Scope | None = None) -> DataFrame:
    """Refreshes all tables, then reads the four relations by name from a new session: rows, columns, dates and total value of each."""
    monthly_refresh(spark, root, scope=scope)
    other, out = spark.newSession(), None
    for relation in ("warehouse", "partitioned", "staging", "mart"):
        rows = other.table(relation_name(root, relation, scope))
        total = "AVM_Tot" if relation in ("warehouse", "partitioned") else "agg_AVM_tot"
        row = rows.agg(
            F.count("*").alias("row_count"), F.lit(len(rows.columns)).alias("column_count"), F.min(F.col("date").cast("date")).alias("first_date"),
            F.max(F.col("date").cast("date")).alias("last_date"), F.sum(total).alias("wealth_total")).select(
            F.lit(relation).alias("relation"), F.lit("view" if relation == "staging" else "table").alias("kind"), "*")
        out = row if out is None else out.union(row)
    return out


# restartable monthly refresh ------------------------------------------------------
class RefreshStopped(RuntimeError):
    """Raised when a refresh is asked to stop after a given table (used to rehearse restarts)."""


def monthly_refresh(spark: SparkSession, root: str, stop_after: str | None = None, scope: Scope | None = None) -> DataFrame:
    """Build fact, warehouse and mart in order and return the mart.

    A table is left as it is only if its newest version was made from the same inputs, scope and
    plan; the tables' own commits are the record of what is finished.  A stop at any point
    leaves each table at its previous complete version, and a restart goes on with the first outdated one.
    """
    fingerprint = input_fingerprint(spark, root, scope=scope)

    def done(table: str) -> None:
        if stop_after == table:
            raise RefreshStopped(table)

    fact_path(spark, root, fingerprint, scope)
    done("fact")
    copy = published_copy(spark, root, fingerprint, scope)
    whole = _table(spark, root, "warehouse", scope).current_path()
    columns = spark.read.parquet(whole).schema
    publish_table(spark, relation_name(root, "warehouse", scope), whole, columns)
    publish_table(spark, relation_name(root, "partitioned", scope), copy, columns, ["date"])
    done("warehouse_by_day")
    mart = _table(spark, root, "core_mart", scope).current_for(fingerprint)
    if mart is None:
        mart = build_core_mart(spark, root, False, fingerprint, scope)
    else:
        staging_view(spark, root, fingerprint, scope)
        publish_table(spark, relation_name(root, "mart", scope), mart, spark.read.parquet(mart).schema)
    return read_mart(spark, mart)
