"""Completing a sparse panel to a dense grid of its observed members.

The grid itself is never shuffled.  Each unit (ZIP) gathers the numbers of the cells it has been observed in, one
compact row a unit, and the task that holds this row writes out the cells that are missing from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.operators.joins import broadcast_lookup


def _members(df: DataFrame, dim: str) -> DataFrame:
    return df.select(dim).where(F.col(dim).isNotNull()).distinct()


def _spread(units: DataFrame, large_dim: str) -> DataFrame:
    """Deals units over all shuffle partitions.

    They are few bytes, which adaptive execution would merge into one task that then writes every cell.  (They are dealt by a hash:
    dealt by the column itself they would count as dealt already, by the aggregation.)
    """
    parts = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return units.repartition(parts, F.xxhash64(large_dim))


def grid_cells(df: DataFrame, small_dims: Sequence[str], large_dim: str) -> DataFrame:
    """Every combination of the distinct non-null values of the grid dimensions.

    No member is invented: a date observed for one ZIP enters the grid for all.  The
    small dimensions are bounded, dates by the calendar and indicators by the requested
    list, and are broadcast one after the other.
    """
    cells = _spread(_members(df, large_dim), large_dim)
    for d in small_dims:
        cells = cells.crossJoin(broadcast_lookup(_members(df, d)))
    return cells.select(*small_dims, large_dim)


def missing_cells(df: DataFrame, small_dims: Sequence[str], large_dim: str, observed: Column, within: Column | None = None) -> DataFrame:
    """Grid cells of ``df`` without a row for which ``observed`` holds; ``within``, a condition on the small dimensions, keeps part of the grid.

    The bounded combinations of the small dimensions are read and numbered at once, so ``df`` should be stored.
    """
    combined = reduce(DataFrame.crossJoin, (broadcast_lookup(_members(df, d)) for d in small_dims))
    if within is not None:
        combined = combined.where(within)
    cells = [(n, *cell) for n, cell in enumerate(sorted(combined.select(*small_dims).collect()), 1)]
    numbered = broadcast_lookup(df.sparkSession.createDataFrame(cells, T.StructType([T.StructField("_cell", T.IntegerType()), *(df.schema[d] for d in small_dims)])))
    seen = df.where(F.col(large_dim).isNotNull()).join(numbered, list(small_dims), "left").groupBy(large_dim).agg(
        F.collect_set(F.when(observed, F.col("_cell"))).alias("_seen"))
    absent = F.array_except(F.sequence(F.lit(1), F.lit(max(len(cells), 1))), F.col("_seen"))
    return _spread(seen, large_dim).select(
        large_dim, F.explode(absent).alias("_cell")).join(numbered, "_cell").select(*small_dims, large_dim)


def complete_grid(df: DataFrame, small_dims: Sequence[str], large_dim: str, value: str) -> DataFrame:
    """One row per grid cell: ``observed_rows`` (rows with a non-null value) and ``value``
    (their mean, null when none).  NaN counts as null."""
    keys = [*small_dims, large_dim]
    clean = F.when(~F.isnan(F.col(value)), F.col(value))
    observed = (
        df.where(clean.isNotNull()).dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("observed_rows"), F.avg(clean).alias(value))
    )
    absent = missing_cells(df, small_dims, large_dim, clean.isNotNull())
    return observed.union(absent.select(*keys, F.lit(0).cast("long"), F.lit(None).cast(observed.schema[value].dataType)))
