"""Tables by name whose days are replaced one by one, with readers always on one whole version.

Rows lie in ``rows/written=<write>/date=<day>``.  A version says for each day which write holds it, so an update writes the days
that changed and goes on using the files of all others.  The table's name is a view that picks these days; replacing the view is
one step in the catalogue, so a reader finds all of the old version or all of the new one, and a stop before that step
leaves the old one.  Files are only ever added, so a query that has begun on an older version can finish.
"""

from __future__ import annotations

import uuid
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def day_digests(rows: DataFrame, day: str = "date") -> DataFrame:
    """``row_count`` and an order-free ``digest`` of each day's rows; repeated rows count as often as they occur.

    Combined on the map side, so one small row a day is shuffled.
    """
    columns = sorted(c for c in rows.columns if c != day)
    # A hash skips nulls, so where they stand has to be hashed too.
    row_hash = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")
    return rows.groupBy(day).agg(F.count(F.lit(1)).alias("row_count"), F.sum(row_hash).alias("digest"))


def differing_days(earlier: DataFrame, later: DataFrame, day: str = "date") -> list:
    """Days whose digests differ or that only one side has, in order; as many values as the calendar has days."""
    before = earlier.select(day, F.col("row_count").alias("_n"), F.col("digest").alias("_digest"))
    both = later.join(before, day, "full")
    same = F.col("row_count").eqNullSafe(F.col("_n")) & F.col("digest").eqNullSafe(F.col("_digest"))
    return sorted(r[0] for r in both.where(~same).select(day).collect())


class DailyTable:
    """A table read as ``name``, its files under ``root``; rows need a ``date`` that is never null."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark, self.name, self.root = spark, name, root.rstrip("/")

    def version(self) -> str | None:
        """The version that readers find now, or None."""
        return self.spark.catalog.getTable(self.name).description if self.spark.catalog.tableExists(self.name) else None

    def days(self, version: str) -> DataFrame:
        """``date``, ``written``, ``row_count`` and ``digest`` of a version's days."""
        return self.spark.read.parquet(f"{self.root}/days/{version}")

    def _query(self, version: str) -> str:
        days = self.days(version)
        listed = sorted((r["written"], r["date"]) for r in days.select("written", "date").collect())
        columns = self.spark.read.parquet(f"{self.root}/columns/{version}").schema
        if not listed:
            return f"SELECT {', '.join(f'CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`' for c in columns)} WHERE false"
        parts = []
        for written, pairs in groupby(listed, key=lambda pair: pair[0]):
            dates = ", ".join(f"DATE'{day}'" for _, day in pairs)
            parts.append(f"(written = '{written}' AND date IN ({dates}))")
        names = ", ".join(f"`{c.name}`" for c in columns)
        return f"SELECT {names} FROM parquet.`{self.root}/rows` WHERE {' OR '.join(parts)}"

    def read(self, version: str | None = None) -> DataFrame:
        """The rows of a version, the one published last unless another is given."""
        return self.spark.table(self.name) if version is None else self.spark.sql(self._query(version))

    def publish(self, rows: DataFrame, version: str | None = None, replaced: Column | None = None) -> str:
        """Publishes ``rows`` as a new version and returns it.

        With ``replaced``, a condition on ``date``, only the days it holds for are taken from ``rows``; all others stay those of
        the version published last.  A day without rows leaves the table.
        """
        version = version or f"v{uuid.uuid4().hex}"
        taken = rows if replaced is None else rows.where(replaced)
        target = f"{self.root}/rows/written={version}"
        taken.hint("rebalance", "date").write.partitionBy("date").parquet(target)
        written = self.spark.read.schema(rows.schema).parquet(target)
        days = day_digests(written).select("date", F.lit(version).alias("written"), "row_count", "digest")
        if replaced is not None:
            days = days.unionByName(self.days(self.version()).where(~replaced))
        days.coalesce(1).write.parquet(f"{self.root}/days/{version}")
        rows.limit(0).write.parquet(f"{self.root}/columns/{version}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} COMMENT '{version}' AS {self._query(version)}")
        return version
