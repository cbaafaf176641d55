"""Value history: validation, month-end thinning, panels and history reports.

The value export is the largest input and is skewed: one region can report daily and
hold a large share of all rows.  Every step here is therefore an aggregation that
combines rows on the map side before shuffling (or a broadcast join against a small
catalogue), never a per-key sort of the raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.numeric import safe_ratio
from hearth.functions.regions import strip_space
from hearth.operators.dedup import latest_per_period
from hearth.operators.growth import row_lag_growth
from hearth.operators.joins import broadcast_lookup

#: Indicators valued by default: single-family homes and condos / co-ops.
SINGLE_FAMILY = "ZSFH"
CONDO = "ZCON"
DEFAULT_INDICATORS = (SINGLE_FAMILY, CONDO)
#: Default inclusive date range of the monthly panel.
DEFAULT_START = dt.date(1980, 1, 1)
DEFAULT_END = dt.date(2025, 1, 1)
#: Default series of the price-to-rent ratio: all-homes value and observed rent.
HOME_VALUE_SERIES = "ZALH"
RENT_SERIES = "RNTA"

SERIES_KEYS = ["indicator_id", "region_id"]

#: Quarantine reasons, in the order the rules are checked.
REASON_NULL_DATE = "null date"
REASON_MISSING_VALUE = "missing value"
REASON_UNKNOWN_INDICATOR = "unknown indicator"
REASON_UNKNOWN_REGION = "unknown region"


def unknown_regions(history: DataFrame, regions: DataFrame) -> DataFrame:
    """The export's region ids that the catalogue lacks, each once."""
    return history.select("region_id").distinct().join(regions.select("region_id"), "region_id", "left_anti")


def validate_history(history: DataFrame, indicators: DataFrame, unknown: DataFrame) -> DataFrame:
    """Every history row with ``reason``: null when valid, else the first failed rule.

    ``unknown`` lists the region ids that are not catalogued (:func:`unknown_regions`): a short list
    where the catalogue is long, so the export need not be shuffled by region to be checked.
    """
    known = indicators.select("indicator_id").distinct().withColumn("_known", F.lit(True))
    checked = history.join(broadcast_lookup(known), "indicator_id", "left").join(unknown.withColumn("_unknown", F.lit(True)), "region_id", "left")
    reason = (
        F.when(F.col("date").isNull(), F.lit(REASON_NULL_DATE))
        .when(F.col("value").isNull() | F.isnan("value"), F.lit(REASON_MISSING_VALUE))
        .when(F.col("_known").isNull(), F.lit(REASON_UNKNOWN_INDICATOR))
        .when(F.col("_unknown") | F.col("region_id").isNull(), F.lit(REASON_UNKNOWN_REGION))
    )
    return checked.select("indicator_id", "region_id", "date", "value", reason.alias("reason"))


def month_end_values(history: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per series and calendar month: the latest-dated row, ties to the largest value."""
    return latest_per_period(history, SERIES_KEYS, "date", "value", "month", tasks)


def filtered_month_end(history: DataFrame, indicators: Sequence[str] | None, start: dt.date | None,
                       end: dt.date | None, tasks: int | None = None) -> DataFrame:
    """Month-end values of the listed indicators within ``[start, end]`` (null bounds are open).

    The filters run before thinning, so a month cut by the end bound keeps its latest
    row inside the range; they reach the Parquet scan as pushed filters.
    """
    rows = history.where(F.col("date").isNotNull())
    if indicators is not None:
        rows = rows.where(F.col("indicator_id").isin(*indicators))
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end))
    return month_end_values(rows, tasks)


def monthly_panel(history: DataFrame, geography: DataFrame, indicators: Sequence[str] | None = DEFAULT_INDICATORS,
                  start: dt.date | None = DEFAULT_START, end: dt.date | None = DEFAULT_END, tasks: int | None = None) -> DataFrame:
    """Month-end values of ZIP regions with their geography (inner join on region id).

    Rows of other regions, most of an export, are left out before thinning, which sorts and shuffles what it is given.
    """
    geo = geography.where(F.col("region_id").isNotNull())
    thinned = filtered_month_end(history.join(geo.select("region_id"), "region_id", "left_semi"), indicators, start, end, tasks)
    return thinned.join(geo, "region_id", "inner").select(
        "indicator_id", "region_id", "date", "value", "metro", "metro_state", "region_type", "size_rank",
        "zip_code", "state", "county", "city", "RUCA1",
    )


def region_panel(history: DataFrame, parsed_regions: DataFrame, indicators: Sequence[str] | None = None,
                 region_types: Sequence[str] | None = None, start: dt.date | None = DEFAULT_START,
                 end: dt.date | None = DEFAULT_END) -> DataFrame:
    """Month-end panel of any indicators at any region level with parsed region attributes."""
    thinned = filtered_month_end(history, indicators, start, end)
    regions = parsed_regions
    if region_types is not None:
        regions = regions.where(F.col("region_type").isin(*region_types))
    return thinned.join(regions, "region_id", "inner").select(
        "indicator_id", "region_id", "date", "value", "region_type", "zip_code", "state", "county", "city", "metro",
    )


def indicator_coverage(history: DataFrame, regions: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per indicator and region type: distinct regions, rows and date span, with the description.

    Two-phase: rows are first combined per (indicator, region), which collapses a
    daily-reporting region to one row, then per (indicator, region type).
    """
    per_region = history.groupBy("indicator_id", "region_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    typed = per_region.join(
        regions.select("region_id", "region_type"), "region_id", "left"
    )
    observed = typed.groupBy("indicator_id", "region_type").agg(
        F.count(F.lit(1)).alias("regions"), F.sum("rows").alias("rows"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
    )
    catalogue = indicators.select("indicator_id", strip_space(F.col("indicator")).alias("indicator"))
    return observed.join(catalogue, "indicator_id", "full").select(
        "indicator_id", "region_type", "indicator", F.coalesce("regions", F.lit(0)).cast("long").alias("regions"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "first_date", "last_date")


def history_quality_report(history: DataFrame, regions: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per indicator: rows, exact repeats, conflicting revisions, missing values and dates,
    unknown regions, and whether the indicator is catalogued.

    One scan and four aggregation levels, each smaller than the last: distinct rows
    with their multiplicity (NaN grouped with NaN), then per (indicator, region, date)
    with its number of distinct non-missing values, then per (indicator, region), which is
    joined with the catalogue, then per indicator.  Repeated rows
    and daily-reporting regions are combined on the map side before each shuffle.
    """
    missing = F.col("value").isNull() | F.isnan("value")
    distinct_rows = history.groupBy("indicator_id", "region_id", "date", "value").agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct_rows.groupBy("indicator_id", "region_id", "date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("null_values"),
        F.sum(F.when(~missing, 1).otherwise(0)).alias("values"),
    )
    counts = ("rows", "exact_repeats", "conflicting_keys", "null_values", "null_dates")
    per_region = per_key.groupBy("indicator_id", "region_id").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("exact_repeats"),
        F.sum(F.when(F.col("date").isNotNull() & (F.col("values") >= 2), 1).otherwise(0)).alias("conflicting_keys"),
        F.sum("null_values").alias("null_values"),
        F.sum(F.when(F.col("date").isNull(), F.col("rows")).otherwise(0)).alias("null_dates"),
    )
    known = regions.select("region_id").distinct().withColumn("_known", F.lit(True))
    base = per_region.join(known, "region_id", "left").groupBy("indicator_id").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.sum(F.when(F.col("_known").isNull(), F.col("rows")).otherwise(0)).alias("unknown_region_rows"),
    )
    catalogued = indicators.select("indicator_id").distinct().withColumn("in_catalog", F.lit(True))
    return base.join(broadcast_lookup(catalogued), "indicator_id", "left").select(
        "indicator_id",
        *[F.col(c).cast("long").alias(c) for c in
          ("rows", "exact_repeats", "conflicting_keys", "null_values", "null_dates", "unknown_region_rows")],
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
    )


def price_to_rent_ratio(history: DataFrame, home_value: str = HOME_VALUE_SERIES,
                        rent: str = RENT_SERIES) -> DataFrame:
    """Per region and month with both series: home value / (12 x monthly rent)."""
    thinned = filtered_month_end(history, [home_value, rent], None, None).where(F.col("value").isNotNull())
    paired = thinned.groupBy("region_id", F.trunc("date", "month").alias("month")).agg(
        F.max(F.when(F.col("indicator_id") == home_value, F.col("value"))).alias("home_value"),
        F.max(F.when(F.col("indicator_id") == rent, F.col("value"))).alias("rent"),
    )
    return paired.where(F.col("home_value").isNotNull() & F.col("rent").isNotNull()).withColumn(
        "price_to_rent", safe_ratio(F.col("home_value"), F.col("rent") * 12)
    )


def weekly_series_monthly(history: DataFrame, indicators: DataFrame) -> DataFrame:
    """Month-end view of the weekly series (catalogue description mentions "weekly")
    with month and year changes, counting rows."""
    weekly = indicators.where(F.lower("indicator").contains("weekly")).select("indicator_id").distinct()
    ids = [r[0] for r in weekly.collect()]  # a few of a fixed catalogue; as values they reach the scan
    thinned = month_end_values(history.where(F.col("indicator_id").isin(ids)))
    return row_lag_growth(
        thinned, SERIES_KEYS, [F.col("date")], "value", {"mom_change": 1, "yoy_change": 12}
    ).select("indicator_id", "region_id", "date", "value", "mom_change", "yoy_change")


__all__ = [
    "DEFAULT_END", "DEFAULT_INDICATORS", "DEFAULT_START", "history_quality_report",
    "indicator_coverage", "month_end_values", "monthly_panel", "price_to_rent_ratio", "region_panel",
    "unknown_regions", "validate_history", "weekly_series_monthly",
]
