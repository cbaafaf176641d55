"""Period-over-period growth counted in rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.numeric import growth


def row_lag_growth(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    value: str,
    lags: Mapping[str, int],
    carry_forward: bool = True,
    numerator: str | None = None,
) -> DataFrame:
    """Add one column per ``lags`` entry: ``value / value k rows earlier - 1``.

    Lags count rows, not calendar periods, so gaps shift them.  With ``carry_forward``
    the value used is the group's last non-null value so far (leading nulls stay null);
    the ``value`` column itself is unchanged.  ``numerator`` names another column to
    divide instead of the current value.  Null when either side is null, fewer than
    ``k`` rows precede, or the earlier value is 0.

    All lags share one partitioning and ordering, so Spark sorts the data once.  A
    null partition key forms its own group.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    base = F.col(value)
    if carry_forward:
        base = F.last(F.col(value), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = df.withColumn("_g_base", base)
    num = F.col("_g_base") if numerator is None else F.col(numerator)
    for name, k in lags.items():
        out = out.withColumn(name, growth(num, F.lag("_g_base", k).over(w)))
    return out.drop("_g_base")
