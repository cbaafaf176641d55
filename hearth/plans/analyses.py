"""Analyses of home values and of the valued stock: downturns, inequality, survey margins, and value by area."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.numeric import parse_decimal, safe_ratio
from hearth.functions.regions import zip_from_area_name
from hearth.operators.asof import asof_nearest
from hearth.operators.dedup import keep_first
from hearth.operators.joins import broadcast_lookup
from hearth.plans.changes import month_end_rows, type_units
from hearth.plans.geography import CBSA_XWALK, COUNTY_XWALK
from hearth.plans.history import CONDO, SERIES_KEYS, SINGLE_FAMILY
from hearth.plans.valuation import newest_order

#: Catalogue category of the series that are home values.
HOME_VALUES = "Home values"
#: Margins of error of owner-occupied units, by property type of the rows they apply to.
MARGINS = {SINGLE_FAMILY: [f"B25032_{i:03d}M" for i in (3, 4)], CONDO: [f"B25032_{i:03d}M" for i in range(5, 11)]}
#: Part of all homes whose share of the value is reported, the dearest ones.
TOP_SHARE = 0.1


def value_downturns(month_end: DataFrame, indicators: DataFrame) -> DataFrame:
    """Every fall of a home-value series from a peak, until the peak is regained or still open.

    A row at or above all earlier ones opens a stretch that the rows below it belong to; a stretch with such rows is a downturn, and
    the next stretch begins with its recovery.  Series are monthly, so each window holds at most one row a month.
    """
    chosen = indicators.where(F.col("category") == HOME_VALUES).select("indicator_id").distinct()
    rows = month_end.join(broadcast_lookup(chosen), "indicator_id", "left_semi").where((F.col("value") > 0) & ~F.isnan("value"))
    in_order = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretch = F.sum(F.when(F.col("value") == F.col("_peak"), 1).otherwise(0)).over(so_far)
    below = F.when(F.col("value") < F.col("_peak"), F.struct("value", "date"))
    stretches = rows.withColumn("_peak", F.max("value").over(so_far)).withColumn("_stretch", stretch).groupBy(*SERIES_KEYS, "_stretch").agg(
        F.min("date").alias("peak_date"), F.max("value").alias("peak_value"), F.min(below).alias("_trough"))
    return stretches.withColumn("recovery_date", F.lead("peak_date").over(Window.partitionBy(*SERIES_KEYS).orderBy("_stretch"))).where(
        F.col("_trough").isNotNull()).select(
        *SERIES_KEYS, "peak_date", "peak_value", F.col("_trough.date").alias("trough_date"), F.col("_trough.value").alias("trough_value"),
        (1 - F.col("_trough.value") / F.col("peak_value")).alias("depth"), "recovery_date")


def home_value_inequality(stock: DataFrame, top_share: float = TOP_SHARE) -> DataFrame:
    """Gini coefficient of value over homes, and the part of the value that the dearest homes hold, per month, by state and nationally.

    A cell of one ZIP and property type stands for its homes at their mean value.  Windows run over cells, of which a month has at
    most one for each ZIP and type.
    """
    cell = ["state", "zip_code", "indicator_id", "month"]
    cells = month_end_rows(stock).groupBy(*cell).agg(F.sum("avm_tot").alias("v"), F.sum(type_units()).alias("u")).where("u > 0 and v >= 0")
    levels = F.when(F.col("state").isNull(), F.array(F.lit("national"))).otherwise(F.array(F.lit("national"), F.lit("state")))
    rows = cells.withColumn("level", F.explode(levels)).withColumn("area", F.when(F.col("level") == "state", F.col("state")))
    group = ["level", "area", "month"]
    whole = Window.partitionBy(*group)
    cheapest_first = whole.orderBy(F.col("v") / F.col("u"), "state", "zip_code", "indicator_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = rows.select(*group, "u", "v", F.sum("u").over(whole).alias("homes"), F.sum("u").over(cheapest_first).alias("_homes"),
                         F.sum("v").over(cheapest_first).alias("_value"))
    dearer = F.col("homes") - F.col("_homes")
    in_top = F.greatest(F.lit(0.0), F.least(F.col("u"), F.col("homes") * top_share - dearer))
    total = F.sum("v")
    return ranked.groupBy(*group).agg(
        F.max("homes").alias("homes"), (total / F.max("homes")).alias("mean_value"),
        (1 - safe_ratio(F.sum(F.col("u") * (2 * F.col("_value") - F.col("v"))), F.max("homes") * total)).alias("gini"),
        safe_ratio(F.sum(in_top * F.col("v") / F.col("u")), total).alias("top_tenth_share"),
    ).select("level", F.col("area").alias("state"), "month", "homes", "mean_value", "gini", "top_tenth_share")


def unit_margins(vacancy: DataFrame, tenure: DataFrame, vintages: Sequence[int] | None) -> DataFrame:
    """Margin of error of the owner-occupied units of every surveyed area and vintage, by property type; null where no margin is a number.

    Areas that only the vacancy table has are kept, as their vintage may be the nearest one all the same.
    """
    def margin(columns: Sequence[str]):
        read = [F.when(parse_decimal(F.col(c)) >= 0, parse_decimal(F.col(c))) for c in columns]
        squares = sum((F.coalesce(m * m, F.lit(0.0)) for m in read), F.lit(0.0))
        return F.when(F.coalesce(*read).isNotNull(), F.sqrt(squares))

    measured = tenure.select("NAME", "vintage", *[margin(columns).alias(f"margin_{kind}") for kind, columns in MARGINS.items()])
    areas = vacancy.select("NAME", "vintage").join(measured, ["NAME", "vintage"], "full")
    if vintages is not None:
        areas = areas.where(F.col("vintage").isin(*vintages))
    return areas.select(zip_from_area_name(F.col("NAME")).alias("zip_code"), F.make_date("vintage", F.lit(12), F.lit(31)).alias("date"),
                        *[f"margin_{kind}" for kind in MARGINS])


def value_survey_margins(stock: DataFrame, attached: DataFrame, margins: DataFrame) -> DataFrame:
    """Each state's value with the margin of error that the survey's unit counts give it.

    A filled row has the units of its ZIP's newest row in ``attached``, hence also the margin of that row's vintage.
    """
    newest = keep_first(attached.where(F.col("zip_code").isNotNull()), ["zip_code"], newest_order()).select(
        "zip_code", F.col("date").alias("_newest"))
    rows = stock.where(F.col("state").isNotNull()).join(newest, "zip_code", "left")
    surveyed = F.when(F.col("imputed_from") == "observed", F.col("date")).otherwise(F.col("_newest"))
    rows = asof_nearest(rows, margins, on="date", values=[f"margin_{kind}" for kind in MARGINS], by=["zip_code"], left_time=surveyed)
    single = F.col("indicator_id") == SINGLE_FAMILY
    margin = F.when(single, F.col(f"margin_{SINGLE_FAMILY}")).otherwise(F.col(f"margin_{CONDO}"))
    units = F.when(single, F.col("units_sf")).otherwise(F.col("units_mf"))
    row_margin = F.coalesce(F.when(units.isNotNull(), F.col("value_inf_adj") * margin), F.lit(0.0))
    return rows.groupBy("state", "date").agg(
        F.sum("avm_tot").alias("avm_tot"), F.sqrt(F.sum(row_margin * row_margin)).alias("margin"),
        F.count(F.when(margin.isNull(), 1)).alias("unmeasured"))


def area_value_apportioned(stock: DataFrame, crosswalk: DataFrame, counties: DataFrame, metros: DataFrame) -> DataFrame:
    """Value of every county and metro area per month; a ZIP in several areas is split by its share of addresses.

    Rows are summed by date and ZIP before they meet the crosswalk, so the rows that fan out are as few as they can be.
    A ZIP without a usable share at a level goes whole to a null area, so a date's areas always add up to its value.
    """
    level = F.when(F.col("xwalk_type") == COUNTY_XWALK, "county").when(F.col("xwalk_type") == CBSA_XWALK, "metro")
    ratios = crosswalk.where((F.col("tot_ratio") > 0) & ~F.isnan("tot_ratio") & F.col("zip").isNotNull()).withColumn("level", level).where(
        "level is not null").groupBy("level", "zip", F.col("geoid").alias("area")).agg(F.sum("tot_ratio").alias("_part"))
    shares = ratios.withColumn("_share", F.col("_part") / F.sum("_part").over(Window.partitionBy("level", "zip"))).drop("_part")
    per_zip = stock.groupBy("date", F.col("zip_code").alias("zip")).agg(F.sum("avm_tot").alias("v")).withColumn(
        "level", F.explode(F.array(F.lit("county"), F.lit("metro"))))
    areas = per_zip.join(shares, ["level", "zip"], "left").groupBy("level", "date", "area").agg(
        F.sum(F.col("v") * F.coalesce("_share", F.lit(1.0))).alias("avm_tot"), F.count("zip").alias("zips"))
    names = counties.select(F.lit("county").alias("level"), F.col("stcountyFP").alias("area"), F.col("county").alias("name")).union(
        metros.select(F.lit("metro"), "cbsa_code", "cbsa_title")).groupBy("level", "area").agg(F.min("name").alias("name"))
    return areas.join(broadcast_lookup(names), ["level", "area"], "left").select("level", "date", "area", "name", "avm_tot", "zips")
