"""Top-k per group and shares of a group total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.numeric import safe_ratio


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order), numbered 1..k.

    ``row_number() <= k`` lets Spark apply a partial group limit on the map side, so
    at most ``k`` rows per group and task cross the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def share_of_total(df: DataFrame, group: Sequence[str], value: str, share: str = "share") -> DataFrame:
    """``value`` divided by its sum over ``group``; null when that total is 0.

    ``df`` should already be aggregated (one row per member), so the window sees a
    small number of rows per group.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy(*group))
    return df.withColumn(share, safe_ratio(F.col(value), total))
