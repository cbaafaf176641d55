"""Writers: Parquet files, atomically replaced tables, partitioned copies and views.

A published table must never be seen half written, and a load must replace it, never
append.  Without a table format on the classpath this is done with plain Spark
writes: each load writes a complete new version folder, and only after that job has
committed is a one-row entry appended to the table's ``manifest`` folder.  Readers
resolve the newest manifest entry, so they see either the previous complete version
or the new one.  A load that dies part-way leaves an unreferenced folder that no
reader ever opens.  Old versions are left in place for an external retention policy;
nothing here deletes data.  Where Delta Lake or Iceberg is available, ``CREATE OR
REPLACE TABLE`` gives the same guarantee.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Compression of published Parquet files.
COMPRESSION = "gzip"


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def write_parquet(df: DataFrame, path: str, compression: str = COMPRESSION,
                  partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what is there."""
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def clustered_by_day(df: DataFrame, day: str, cluster: str, tasks: int | None = None) -> DataFrame:
    """Rows laid out for a copy partitioned by ``day`` and clustered by ``cluster``.

    Range-partitioning on (day, cluster) spreads one busy day over several tasks (so
    no single task writes a whole day) and leaves every file sorted by the cluster
    key, which gives tight Parquet min/max statistics for pruning on ``cluster``.
    ``tasks`` sets how many tasks sort the rows.
    """
    ranged = df.repartitionByRange(day, cluster) if tasks is None else df.repartitionByRange(tasks, day, cluster)
    return ranged.sortWithinPartitions(day, cluster)


def write_partitioned(df: DataFrame, path: str, day: str, cluster: str, compression: str = COMPRESSION) -> None:
    """A copy partitioned by day and clustered by ``cluster``, replacing ``path``."""
    write_parquet(clustered_by_day(df, day, cluster), path, compression, partition_by=[day])


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace the catalogue view ``name``, which other sessions read by name, and return it."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def publish_table(spark: SparkSession, name: str, path: str, columns: StructType, partition_by: Sequence[str] = ()) -> DataFrame:
    """Point the catalogue table ``name`` at the Parquet files of a committed version.

    A table that exists has its location changed, which is one step in the catalogue: readers find all old rows or all new ones, and
    a stop leaves the old ones.  A name that already points there is left alone.  Only a change of columns creates the table anew.
    Partitions are found in the folders and not listed in the catalogue, so a location says everything there is to know about a version.
    The table is external: replacing its entry never deletes files.  A session that has read the name before may keep
    reading the version it knows until it runs ``REFRESH TABLE``.
    """
    fields = sorted(columns.fields, key=lambda f: f.name in partition_by)
    if spark.catalog.tableExists(name):
        held = [(c.name, c.dataType, c.isPartition) for c in spark.catalog.listColumns(name)]
        if held == [(f.name, f.dataType.simpleString(), f.name in partition_by) for f in fields]:
            place = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()[1]
            if place.rstrip("/").rsplit("/", 1)[-1] != path.rstrip("/").rsplit("/", 1)[-1]:  # a version's folder has a name of its own
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    listed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    maker = spark.newSession()
    maker.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    maker.sql(f"CREATE TABLE {name} ({listed}) USING parquet {parts} LOCATION '{path}'")
    return spark.table(name)


class VersionedTable:
    """A folder-backed table replaced atomically by versions (see module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/manifest"

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version long, path string, committed_ms long, note string").json(
                self.manifest_path
            )
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return None

    def latest(self) -> dict | None:
        """The newest committed entry (``version``, ``path``, ``note``) or None."""
        manifest = self._manifest()
        if manifest is None:
            return None
        row = manifest.orderBy(F.col("version").desc(), F.col("committed_ms").desc()).first()
        return None if row is None else row.asDict()

    def current_for(self, note: str) -> str | None:
        """The newest version's path if it was committed with this note."""
        entry = self.latest()
        return entry["path"] if entry is not None and entry.get("note") == note else None

    def current_path(self) -> str:
        entry = self.latest()
        if entry is None:
            raise FileNotFoundError(f"table at {self.root} has no committed version")
        return entry["path"]

    def read(self, reader: Callable[[str], DataFrame] | None = None) -> DataFrame:
        path = self.current_path()
        return reader(path) if reader else self.spark.read.parquet(path)

    def publish(self, write: Callable[[str], None], note: str = "") -> str:
        """Write a new version with ``write(path)``, then commit it; return its path.

        ``write`` must replace the folder it is given (mode ``overwrite``).
        """
        entry = self.latest()
        version = 1 if entry is None else int(entry["version"]) + 1
        path = f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        write(path)
        commit = self.spark.createDataFrame(
            [(version, path, int(time.time() * 1000), note)],
            "version long, path string, committed_ms long, note string",
        )
        commit.coalesce(1).write.mode("append").json(self.manifest_path)
        return path

    def replace(self, df: DataFrame, note: str = "", configure: Callable[[DataFrameWriter], DataFrameWriter] | None = None
                ) -> str:
        """Fully replace the table with ``df`` (Parquet)."""

        def write(path: str) -> None:
            writer = df.write.mode("overwrite").option("compression", COMPRESSION)
            if configure is not None:
                writer = configure(writer)
            writer.parquet(path)

        return self.publish(write, note)
