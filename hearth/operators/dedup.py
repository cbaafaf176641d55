"""Keep-one-row-per-key operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order``.  ``order`` must be a total order.

    Written as ``row_number() == 1`` so Spark inserts a partial window group limit
    before the shuffle: each map task keeps only its best row per key, so a key with
    very many rows does not move them all.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dominant_mapping(df: DataFrame, key: str, weight: str, tie_break: str) -> DataFrame:
    """Per ``key`` the row with the largest ``weight``; a null weight loses to any number,
    and ties (or all-null weights) go to the smallest ``tie_break`` value."""
    return keep_first(df, [key], [F.col(weight).desc_nulls_last(), F.col(tie_break).asc_nulls_last()])


def latest_per_period(df: DataFrame, keys: Sequence[str], date: str, value: str, period: str = "month",
                      tasks: int | None = None) -> DataFrame:
    """One row per ``keys`` and calendar period: the latest-dated row, keeping its own date.

    Among rows sharing that latest date the largest non-null value wins; the value is
    null only when all of them are null.  Rows with a null date are dropped.  NaN
    counts as null.  File order never matters.

    One aggregation of ``max(struct(date, value))`` per (keys, period): structs compare
    field by field with null below any number, which is exactly the rule above.  Each
    map task combines its rows to one per series and period before the only shuffle,
    so a region reporting daily or repeating a date sends one row per month.  (A
    struct buffer makes this a sort-based aggregate; splitting it into two hash
    aggregations would shuffle nearly every raw row, since most series have a single
    row per date.)

    Combining sorts all rows that a task reads, and one file may hold most of a region that reports daily.  With ``tasks``, rows
    are dealt by key and period over that many tasks first, which then sort an even share each.
    """
    clean = df.where(F.col(date).isNotNull()).withColumn(
        value, F.when(~F.isnan(F.col(value)), F.col(value))
    ).withColumn("_period", F.trunc(F.col(date), period))
    if tasks is not None:
        clean = clean.repartition(tasks, *keys, "_period")
    best = F.max(F.struct(F.col(date).alias("d"), F.col(value).alias("v"))).alias("_best")
    return (
        clean.groupBy(*keys, "_period")
        .agg(best)
        .select(*keys, F.col("_best.d").alias(date), F.col("_best.v").alias(value))
    )
