"""Census survey tables: numeric survey table, tenure shares and own-use housing units.

Survey tables hold one row per ZIP tabulation area and vintage, so they are small
next to the value panel; they are joined to it by ZIP with the nearest-vintage as-of
join, whose per-ZIP fan-out is the number of vintages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.numeric import add_skipping_nulls, add_strict, is_plain_decimal, parse_decimal, safe_ratio
from hearth.functions.regions import zip_from_area_name
from hearth.operators.asof import asof_nearest
from hearth.sources.schemas import TENURE_ESTIMATES, VACANCY_ESTIMATES

#: Survey vintages (five-year estimates) used by default.
DEFAULT_VINTAGES = (2013, 2017, 2021)
#: Date a panel row with no date is matched at.
UNDATED_PANEL_DATE = dt.date(2021, 12, 31)

V_COLUMNS = [f"v{i}" for i in range(1, 9)]
T_COLUMNS = [f"t{i}" for i in range(1, 24)]


def survey_table(vacancy: DataFrame, tenure: DataFrame) -> DataFrame:
    """One numeric row per (area name, vintage) present in either table.

    ``v1..v8`` are the vacancy estimates and ``t1..t23`` the tenure estimates as
    doubles; text that is not a plain decimal number, and columns of the absent side,
    become null.  ``date`` is 31 December of the vintage.
    """
    v = vacancy.select("NAME", "vintage", *[parse_decimal(F.col(c)).alias(n) for c, n in zip(VACANCY_ESTIMATES, V_COLUMNS)])
    t = tenure.select("NAME", "vintage", *[parse_decimal(F.col(c)).alias(n) for c, n in zip(TENURE_ESTIMATES, T_COLUMNS)])
    joined = v.join(t, ["NAME", "vintage"], "full")
    return joined.select(
        zip_from_area_name(F.col("NAME")).alias("zip_code"),
        "vintage",
        F.make_date(F.col("vintage"), F.lit(12), F.lit(31)).alias("date"),
        *V_COLUMNS,
        *T_COLUMNS,
    )


def _count_columns() -> list:
    t = {n: F.col(n) for n in T_COLUMNS}
    return [
        add_strict(t["t3"], t["t4"]).alias("own_sf"),
        add_strict(*[t[f"t{i}"] for i in range(5, 11)]).alias("own_mf"),
        add_strict(t["t14"], t["t15"]).alias("rent_sf"),
        add_strict(*[t[f"t{i}"] for i in range(16, 22)]).alias("rent_mf"),
    ]


def structure_counts(survey: DataFrame) -> DataFrame:
    """Owner and renter occupied units in single- and multi-family structures.

    Mobile homes and boats (t11, t12, t22, t23) enter no count; a null term nulls its sum.
    """
    return survey.select("zip_code", "vintage", *_count_columns())


def _with_shares(counts: DataFrame) -> DataFrame:
    own_sf, own_mf, rent_sf, rent_mf = (F.col(c) for c in ("own_sf", "own_mf", "rent_sf", "rent_mf"))
    occupied = add_skipping_nulls(own_sf, own_mf, rent_sf, rent_mf)
    return counts.withColumn("p_own", safe_ratio(add_skipping_nulls(own_sf, own_mf), occupied)).withColumn(
        "p_sf", safe_ratio(add_skipping_nulls(own_sf, rent_sf), occupied)
    )


def tenure_shares(counts: DataFrame) -> DataFrame:
    """Owner-occupied and single-family shares of occupied units (null counts as 0 in the
    sums; both shares are null when nothing is occupied)."""
    return _with_shares(counts).select("zip_code", "vintage", "p_own", "p_sf")


def _fill_undefined_shares(shares: DataFrame) -> DataFrame:
    """Replace null ``p_own`` / ``p_sf`` by the vintage's mean share weighted by ``_w``.

    The means are one row per vintage, so they are broadcast back to the areas.
    """
    w = F.col("_w")

    def weighted_mean(share: str):
        both = F.col(share).isNotNull() & w.isNotNull()
        return safe_ratio(F.sum(F.when(both, w * F.col(share))), F.sum(F.when(both, w))).alias(f"_mean_{share}")

    means = shares.groupBy("vintage").agg(weighted_mean("p_own"), weighted_mean("p_sf"))
    return (
        shares.join(F.broadcast(means), "vintage", "left")
        .withColumn("p_own", F.coalesce("p_own", "_mean_p_own"))
        .withColumn("p_sf", F.coalesce("p_sf", "_mean_p_sf"))
        .drop("_mean_p_own", "_mean_p_sf")
    )


def tenure_shares_filled(survey: DataFrame) -> DataFrame:
    """Tenure shares with undefined shares replaced by the vintage's mean share weighted by
    total occupied units (t1), over rows where both share and weight are present."""
    shares = _with_shares(survey.select("zip_code", "vintage", F.col("t1").alias("_w"), *_count_columns()))
    return _fill_undefined_shares(shares).select("zip_code", "vintage", "p_own", "p_sf")


def own_use_units(survey: DataFrame, fill_undefined: bool = False) -> DataFrame:
    """Own-use units per area and vintage by property type.

    Vacant units for sale or sold (v4, v5) count as owner units; seasonal, migrant and
    other vacant units (v6..v8) are allocated by the owner share; all vacant owner units
    are split by the single-family share.  Any null term nulls the result, so an area
    with nothing occupied has no units unless ``fill_undefined`` gives it the vintage's
    weighted mean shares.
    """
    full = _with_shares(survey.select(
        "zip_code", "vintage", "date", "v4", "v5", "v6", "v7", "v8", F.col("t1").alias("_w"), *_count_columns()
    ))
    if fill_undefined:
        full = _fill_undefined_shares(full)
    p_own, p_sf = F.col("p_own"), F.col("p_sf")
    vacant_own = add_strict(F.col("v4"), F.col("v5")) + add_strict(F.col("v6"), F.col("v7"), F.col("v8")) * p_own
    return full.select(
        "zip_code", "vintage", "date",
        (F.col("own_sf") + vacant_own * p_sf).alias("units_sf"),
        (F.col("own_mf") + vacant_own * (F.lit(1.0) - p_sf)).alias("units_mf"),
    )


def attach_units_nearest(panel: DataFrame, units: DataFrame) -> DataFrame:
    """Each panel row with the own-use units of its ZIP's nearest vintage, keeping only rows
    with some units.

    A null panel date is matched at 31 December 2021.  Ties go to the earlier vintage;
    an unknown or null ZIP gets null units.  Rows survive when either count is above 0.
    """
    matched = asof_nearest(
        panel, units.select("zip_code", "date", "units_sf", "units_mf"), on="date",
        values=["units_sf", "units_mf"], by=["zip_code"],
        left_time=F.coalesce(F.col("date"), F.lit(UNDATED_PANEL_DATE)),
    )
    return matched.where((F.col("units_sf") > 0) | (F.col("units_mf") > 0))


def attach_units_last_vintage(panel: DataFrame, units: DataFrame, area_geography: DataFrame,
                              level: str = "county") -> DataFrame:
    """County- or state-level variant: panel rows joined to units of the last vintage
    summed per county (state and county name) or per state, without imputation.

    ``area_geography`` maps each survey ZIP to ``state`` and ``county``.
    """
    keys = {"county": ["state", "county"], "state": ["state"]}[level]
    last = units.agg(F.max("vintage").alias("_last"))
    latest_units = units.join(F.broadcast(last), units["vintage"] == F.col("_last"), "inner")
    per_area = (
        latest_units.join(area_geography, "zip_code", "inner")
        .groupBy(*keys)
        .agg(F.sum("units_sf").alias("units_sf"), F.sum("units_mf").alias("units_mf"))
    )
    return panel.join(per_area, keys, "left").select(*panel.columns, "units_sf", "units_mf")


def units_by_state_vintage(units: DataFrame, dominant_county: DataFrame) -> DataFrame:
    """Own-use units by property type per state and vintage (state from the ZIP's county)."""
    both_null = F.col("units_sf").isNull() & F.col("units_mf").isNull()
    return (
        units.join(dominant_county.select("zip", "state"), units["zip_code"] == F.col("zip"), "inner")
        .groupBy("state", "vintage")
        .agg(
            F.sum("units_sf").alias("units_sf"),
            F.sum("units_mf").alias("units_mf"),
            F.count(F.lit(1)).alias("areas"),
            F.sum(F.when(both_null, 1).otherwise(0)).cast("long").alias("areas_without_units"),
        )
    )


def survey_quality_report(vacancy: DataFrame, tenure: DataFrame) -> DataFrame:
    """Per vintage: areas, unreadable estimate cells, all-zero areas and one-sided areas."""

    def per_area(df: DataFrame, estimates: list[str], side: str) -> DataFrame:
        unreadable = sum((F.when(~is_plain_decimal(F.col(c)), 1).otherwise(0) for c in estimates), F.lit(0))
        readable = sum((F.when(is_plain_decimal(F.col(c)), 1).otherwise(0) for c in estimates), F.lit(0))
        nonzero = sum((F.when(parse_decimal(F.col(c)) != 0, 1).otherwise(0) for c in estimates), F.lit(0))
        return df.groupBy("NAME", "vintage").agg(
            F.sum(unreadable).alias(f"unreadable_{side}"),
            F.sum(readable).alias(f"readable_{side}"),
            F.sum(nonzero).alias(f"nonzero_{side}"),
        )

    v = per_area(vacancy, VACANCY_ESTIMATES, "v")
    t = per_area(tenure, TENURE_ESTIMATES, "t")
    both = v.join(t, ["NAME", "vintage"], "full")
    in_v, in_t = F.col("readable_v").isNotNull(), F.col("readable_t").isNotNull()
    all_zero = in_v & in_t & ((F.col("readable_v") + F.col("readable_t")) > 0) & (
        (F.col("nonzero_v") + F.col("nonzero_t")) == 0
    )
    return both.groupBy("vintage").agg(
        F.count(F.lit(1)).alias("areas"),
        (F.sum(F.coalesce("unreadable_v", F.lit(0))) + F.sum(F.coalesce("unreadable_t", F.lit(0))))
        .cast("long").alias("unreadable_cells"),
        F.sum(F.when(all_zero, 1).otherwise(0)).cast("long").alias("all_zero_areas"),
        F.sum(F.when(in_v & ~in_t, 1).otherwise(0)).cast("long").alias("vacancy_only"),
        F.sum(F.when(in_t & ~in_v, 1).otherwise(0)).cast("long").alias("tenure_only"),
    )


__all__ = [
    "DEFAULT_VINTAGES", "attach_units_last_vintage", "attach_units_nearest", "own_use_units",
    "structure_counts", "survey_quality_report", "survey_table", "tenure_shares", "tenure_shares_filled",
    "units_by_state_vintage",
]
