"""Filling missing panel cells from the means of a geographic hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.operators.dedup import keep_first
from hearth.operators.grid import missing_cells
from hearth.session import dealt


def group_means(observed: DataFrame, cell_keys: Sequence[str], levels: Sequence[tuple[str, Sequence[str]]],
                value: str) -> DataFrame:
    """Unweighted means of ``value`` per ``cell_keys`` within each hierarchy level.

    ``levels`` is a list of ``(name, keys)`` from the finest level to the coarsest.  A
    group needs every one of its level keys non-null.  Each row counts once.  Output:
    ``level``, the cell keys, the union of all level keys (null where a level does
    not use them), ``mean_value`` and ``n``.  All levels come from one aggregation over
    grouping sets, so the observations are shuffled once, after map-side combining.
    """
    all_keys: list[str] = []
    for _, keys in levels:
        for k in keys:
            if k not in all_keys:
                all_keys.append(k)
    sets = [[*cell_keys, *keys] for _, keys in levels]
    agg = observed.groupingSets(sets, *cell_keys, *all_keys).agg(
        F.avg(value).alias("mean_value"),
        F.count(F.lit(1)).alias("n"),
        F.grouping_id().alias("_gid"),
    )
    level_col: Column | None = None
    conds = []
    for name, keys in levels:
        gid = 0
        for i, k in enumerate(all_keys):
            if k not in keys:
                gid |= 1 << (len(all_keys) - 1 - i)
        nonnull = F.lit(True)
        for k in keys:
            nonnull = nonnull & F.col(k).isNotNull()
        conds.append((F.col("_gid") == gid) & nonnull)
        level_col = F.when(conds[-1], F.lit(name)) if level_col is None else level_col.when(conds[-1], F.lit(name))
    return (
        agg.withColumn("level", level_col)
        .where(F.col("level").isNotNull())
        .select("level", *cell_keys, *all_keys, "mean_value", "n")
    )


def carry_attributes(cells: DataFrame, panel: DataFrame, unit: str, order: Sequence[Column],
                     replace: Sequence[str]) -> DataFrame:
    """Give each cell every other column of its unit's first row in ``order`` (the newest).

    The attribute table has one row per unit; ``replace`` names the columns the cells
    already carry (their own keys and the value), which are not taken from it.
    """
    attributes = keep_first(panel, [unit], order).drop(*replace)
    return cells.join(attributes, on=unit, how="inner")


def impute_hierarchical(
    panel: DataFrame,
    *,
    small_dims: Sequence[str],
    unit: str,
    value: str,
    levels: Sequence[tuple[str, Sequence[str]]],
    newest_order: Sequence[Column],
    require: str,
    flag: str = "imputed_from",
    within: Column | None = None,
    rows: int = 0,
) -> DataFrame:
    """Observed rows plus one filled row for each empty cell of the panel's grid.

    * Observed rows: rows with a non-null ``value`` (NaN is null), unchanged, ``flag`` =
      ``'observed'``.
    * Grid: every combination of the distinct non-null ``small_dims`` and ``unit`` values.
    * A cell with no observed row takes every other column from its unit's newest row
      (``newest_order``) and is dropped when that row's ``require`` column is null.
    * Its value is the mean of observed rows of the same cell keys in the first level
      whose keys are all non-null and that has observations; ``flag`` names the level.
      Cells no level can fill are dropped.  Filled values never feed the means.
    * ``within``, a condition on ``small_dims``, gives only that part of the result, without computing the rest.
    * ``rows``: about how many rows the result has.  Where means are too many to broadcast, cells meet them in as many tasks as that asks for.
    """
    clean = F.when(~F.isnan(F.col(value)), F.col(value))
    observed = panel.where(clean.isNotNull() if within is None else clean.isNotNull() & within)
    means = group_means(observed, small_dims, levels, value)

    missing = missing_cells(panel, small_dims, unit, clean.isNotNull(), within)
    filled = carry_attributes(missing, panel, unit, newest_order, [*small_dims, value]).where(F.col(require).isNotNull())

    fill_value: Column | None = None
    fill_flag: Column | None = None
    for name, keys in levels:
        m = means.where(F.col("level") == name).select(
            *small_dims, *keys, F.col("mean_value").alias(f"_mean_{name}")
        )
        filled = filled.join(dealt(m, rows, *small_dims, *keys), on=[*small_dims, *keys], how="left")
        mcol = F.col(f"_mean_{name}")
        fill_value = mcol if fill_value is None else F.coalesce(fill_value, mcol)
        fill_flag = (
            F.when(mcol.isNotNull(), F.lit(name)) if fill_flag is None else fill_flag.when(mcol.isNotNull(), F.lit(name))
        )
    filled = (
        filled.withColumn(value, fill_value)
        .withColumn(flag, fill_flag)
        .where(F.col(value).isNotNull())
        .drop(*[f"_mean_{name}" for name, _ in levels])
    )
    kept = observed.withColumn(value, clean).withColumn(flag, F.lit("observed"))
    return kept.unionByName(filled.select(*kept.columns))
