"""Nearest as-of join.

Each left row takes the right row (within the same ``by`` key, if any) whose time is
nearest to its own, earlier or later, with no distance limit; at equal distance the
earlier right row wins.  A left row with a null time or no right row for its key keeps
its columns and gets nulls.

Spark has no as-of join, so it is composed from a window and an equi-join.  On the
right side, sorted per key, row ``i`` owns the left times ``t`` with
``t[i-1] + t[i] < 2t <= t[i] + t[i+1]`` (open at both ends of the series).  Doubling
the integer time avoids rounding, and the ``<=`` gives ties to the earlier row.  The
window runs over the right side only, which must be the small side per key (survey
vintages per ZIP, months of a price index); the left side is never sorted or gathered.

* With ``by`` keys the left side joins the intervals on the keys plus a range
  condition: an equi-join whose fan-out per key is the handful of right rows.
* Without keys the distinct left times (bounded by the calendar) are resolved against
  the intervals first, and the result is joined back to the left side on the time
  column.  Dates are broadcast for that, so the large side is not shuffled.

Where keys have long series on the right too (daily prices, sensor readings), every left row would be compared with its
whole series.  :func:`asof_nearest_merged` gives the same rows by merging both sides in time order instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.operators.joins import broadcast_lookup


def _ordinal(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(col)).cast("long")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp"))
    return F.col(col).cast("long")


def _intervals(right: DataFrame, by: Sequence[str], on: str, values: Sequence[str]) -> DataFrame:
    r = right.select(*by, on, *values).withColumn("_t", _ordinal(right, on)).where(F.col("_t").isNotNull())
    w = Window.partitionBy(*by).orderBy("_t") if by else Window.orderBy("_t")
    return (
        r.withColumn("_lo2", F.lag("_t").over(w) + F.col("_t"))
        .withColumn("_hi2", F.col("_t") + F.lead("_t").over(w))
        .drop("_t")
    )


def _in_interval(t2: Column, lo2: Column, hi2: Column) -> Column:
    return (lo2.isNull() | (t2 > lo2)) & (hi2.isNull() | (t2 <= hi2))


def asof_nearest(
    left: DataFrame,
    right: DataFrame,
    on: str,
    values: Sequence[str],
    by: Sequence[str] = (),
    left_time: Column | None = None,
    left_times: DataFrame | None = None,
) -> DataFrame:
    """Left rows with ``values`` of the nearest right row (see module docstring).

    ``right`` must hold at most one row per (``by``, ``on``).  ``left_time`` overrides
    the left side's time (for example to give null dates a default); it must have the
    type of ``right[on]``.  Without ``by``, ``left_times`` may give the distinct times of the left
    side as its one column, so that a costly left side is not computed twice to find them.
    """
    by = list(by)
    iv = _intervals(right, by, on, values).drop(on)
    t_expr = left_time if left_time is not None else F.col(on)
    probe = left.withColumn("_asof_t", t_expr)
    t2 = _ordinal(probe, "_asof_t") * 2

    if by:
        iv = iv.select(*[F.col(k).alias(f"_r_{k}") for k in by], *values, "_lo2", "_hi2")
        cond = [probe[k] == iv[f"_r_{k}"] for k in by] + [_in_interval(t2, iv["_lo2"], iv["_hi2"])]
        out = probe.join(iv, on=cond, how="left")
        return out.drop("_asof_t", "_lo2", "_hi2", *[f"_r_{k}" for k in by])

    times = (probe.select("_asof_t") if left_times is None else left_times.toDF("_asof_t")).where(F.col("_asof_t").isNotNull()).distinct()
    tt2 = _ordinal(times, "_asof_t") * 2
    resolved = times.join(broadcast_lookup(iv), _in_interval(tt2, iv["_lo2"], iv["_hi2"]), "inner").drop("_lo2", "_hi2")
    if isinstance(probe.schema["_asof_t"].dataType, T.DateType):  # no more than the calendar has days
        resolved = broadcast_lookup(resolved)
    return probe.join(resolved, on="_asof_t", how="left").drop("_asof_t")


def asof_nearest_merged(
    left: DataFrame,
    right: DataFrame,
    on: str,
    values: Sequence[str],
    by: Sequence[str],
    left_time: Column | None = None,
    span: int | None = None,
) -> DataFrame:
    """The rows of :func:`asof_nearest`, for right sides with many rows a key.

    Both sides are put in time order per key, and each left row takes the nearer of the last right row up to it and the next
    one from it on, so the work grows with the rows and not with their pairs.

    ``span``, in days for dates and microseconds for timestamps, cuts each key's series into segments of that length, which are
    worked on apart: a key with very many rows is then spread over tasks.  Each segment is handed the last right row before it
    and the first one after it.
    """
    by, names = list(by), left.columns
    keyed = F.lit(True)
    for k in by:
        keyed = keyed & F.col(k).isNotNull()

    def timed(rows: DataFrame, time: Column) -> DataFrame:
        placed = rows.withColumn("_time", time)
        ordinal = _ordinal(placed, "_time")
        return placed.withColumn("_t", ordinal).withColumn("_segment", F.lit(0).cast("long") if span is None else F.floor(ordinal / span))

    place = [*by, "_segment", "_t"]
    probes = timed(left, left_time if left_time is not None else F.col(on))
    matchable = F.col("_t").isNotNull() & keyed
    known = timed(right.select(*by, on, *values), F.col(on)).where(matchable).select(*place, F.struct("_t", *values).alias("_right"))
    asked = probes.where(matchable).select(*place, F.struct(*[F.col(c) for c in names]).alias("_left"))

    if span is not None:
        segments = known.select(*by, "_segment", "_right").unionByName(
            asked.select(*by, "_segment").distinct(), allowMissingColumns=True).groupBy(*by, "_segment").agg(
            F.min("_right").alias("_first"), F.max("_right").alias("_last"))
        series = Window.partitionBy(*by)
        before = F.last("_last", ignorenulls=True).over(series.orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1))
        after = F.last("_first", ignorenulls=True).over(series.orderBy(F.desc("_segment")).rowsBetween(Window.unboundedPreceding, -1))
        around = segments.select(*by, "_segment", F.array(before, after).alias("_around"))
        handed = around.select(*by, "_segment", F.explode("_around").alias("_right")).where("_right is not null")
        known = known.unionByName(handed.withColumn("_t", F.col("_right._t")))

    merged = known.unionByName(asked, allowMissingColumns=True)
    segment, right_first = Window.partitionBy(*by, "_segment"), F.col("_left").isNotNull()
    until_now = (Window.unboundedPreceding, Window.currentRow)
    last = F.last("_right", ignorenulls=True).over(segment.orderBy("_t", right_first).rowsBetween(*until_now))
    following = F.last("_right", ignorenulls=True).over(segment.orderBy(F.desc("_t"), right_first).rowsBetween(*until_now))
    found = merged.withColumn("_before", last).withColumn("_after", following).where("_left is not null")
    earlier = F.col("_after").isNull() | (F.col("_t") - F.col("_before._t") <= F.col("_after._t") - F.col("_t"))
    nearest = F.when(earlier, F.col("_before")).otherwise(F.col("_after"))
    matched = found.withColumn("_nearest", nearest).select("_left.*", *[F.col(f"_nearest.{v}").alias(v) for v in values])
    unmatched = probes.where(~F.coalesce(matchable, F.lit(False))).select(
        *names, *[F.lit(None).cast(right.schema[v].dataType).alias(v) for v in values])
    return matched.unionByName(unmatched)
