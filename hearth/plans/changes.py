"""Reports on how values change: national series, yearly change by cause, imputation error, export revisions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.numeric import safe_ratio
from hearth.plans.history import CONDO, SERIES_KEYS, SINGLE_FAMILY

#: The earlier export ends with this date, the later one begins with that.
EARLIER_END, LATER_START = dt.date(2024, 11, 20), dt.date(2000, 1, 1)


def month_end_rows(stock: DataFrame) -> DataFrame:
    """Rows of the latest date of each calendar month, with ``month``; the dates are few and broadcast."""
    dates = stock.where(F.col("date").isNotNull()).groupBy(F.trunc("date", "month").alias("month")).agg(F.max("date").alias("date"))
    return stock.join(F.broadcast(dates), "date")


def type_units() -> Column:
    """Units of the row's property type."""
    return F.coalesce(F.when(F.col("indicator_id") == SINGLE_FAMILY, F.col("units_sf")).when(F.col("indicator_id") == CONDO, F.col("units_mf")), F.lit(0.0))


def national_value_month(stock: DataFrame) -> DataFrame:
    """National value per month in current and constant dollars, with growth over the same month a year earlier."""
    nominal = F.coalesce(F.col("value") * type_units(), F.lit(0.0))
    months = month_end_rows(stock).groupBy("month").agg(
        F.sum(nominal).alias("nominal_tot"), F.sum("avm_sf").alias("real_sf"), F.sum("avm_mf").alias("real_mf"), F.sum("avm_tot").alias("real_tot"),
        F.countDistinct("zip_code").alias("zips"))
    before = months.select(F.add_months("month", 12).alias("month"), F.col("nominal_tot").alias("_nominal"), F.col("real_tot").alias("_real"))
    return months.join(before, "month", "left").select(
        *months.columns, (safe_ratio(F.col("nominal_tot"), F.col("_nominal")) - 1).alias("nominal_yoy"),
        (safe_ratio(F.col("real_tot"), F.col("_real")) - 1).alias("real_yoy"))


def value_change_split(stock: DataFrame) -> DataFrame:
    """Each state's yearly change in value: through prices, through unit counts, and through ZIPs that enter or leave.

    A month's cells meet those of the year before in one aggregation by cell and month, so no side is sorted or broadcast.
    """
    cell = ["state", "indicator_id", "zip_code", "month"]
    cells = month_end_rows(stock.where(F.col("state").isNotNull())).groupBy(*cell).agg(
        F.sum("avm_tot").alias("v"), F.sum(type_units()).alias("u")).where("u != 0")
    nothing = F.lit(None).cast("double")
    both = cells.select(*cell, "v", "u", nothing.alias("v0"), nothing.alias("u0")).union(cells.select(
        *cell[:3], F.add_months("month", 12), nothing, nothing, "v", "u")).groupBy(*cell).agg(*[F.max(c).alias(c) for c in ("v", "u", "v0", "u0")])
    shared = F.col("v").isNotNull() & F.col("v0").isNotNull()
    return both.groupBy("state", "month").agg(
        F.sum("v0").alias("start_value"), F.sum("v").alias("end_value"),
        F.sum(F.when(shared, F.expr("u0 * (v / u - v0 / u0)")).otherwise(0.0)).alias("price_effect"),
        F.sum(F.when(shared, F.expr("v / u * (u - u0)")).otherwise(0.0)).alias("units_effect"),
        F.sum(F.when(shared, 0.0).otherwise(F.coalesce("v", F.lit(0.0)) - F.coalesce("v0", F.lit(0.0)))).alias("entry_exit"),
    ).where("start_value is not null and end_value is not null").select(
        "state", "month", "start_value", "end_value", "price_effect", "units_effect", "entry_exit")


def imputation_backtest(attached: DataFrame) -> DataFrame:
    """How well the mean of the other ZIPs of a county, else of a state, tells an observed value.

    A group's sum and count less those of the row's own ZIP give the mean without it, so rows never meet each other.
    """
    rows = attached.where(F.col("state").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
    keys, zip_code = ["date", "indicator_id", "state"], F.coalesce("zip_code", F.lit(""))
    rows = rows.select(*keys, "county", zip_code.alias("zip"), "value")
    for level, group in (("county", [*keys, "county"]), ("state", keys)):
        own = rows.groupBy(*group, "zip").agg(F.sum("value").alias("own_sum"), F.count("*").alias("own_n"))
        total = own.groupBy(*group).agg(F.sum("own_sum").alias("sum"), F.sum("own_n").alias("n"))
        others = own.alias("o").join(total.alias("t"), [F.col(f"o.{k}").eqNullSafe(F.col(f"t.{k}")) for k in group]).where("n > own_n").select(
            *[F.col(f"o.{k}").alias(f"_{k}") for k in group], F.col("o.zip").alias("_zip"), ((F.col("sum") - F.col("own_sum")) / (F.col("n") - F.col("own_n"))).alias(level + "_mean"))
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) if k == "date" else F.col(k) == F.col(f"_{k}") for k in [*group, "zip"]]
        rows = rows.join(others, same, "left").drop(*[f"_{k}" for k in [*group, "zip"]])
    guess = F.coalesce("county_mean", "state_mean")
    scored = guess.isNotNull() & (F.col("value") != 0)
    level = F.when(F.col("county_mean").isNotNull(), "county").when(F.col("state_mean").isNotNull(), "state").otherwise("none")
    return rows.groupBy("indicator_id", "state", level.alias("level")).agg(
        F.count("*").alias("row_count"), F.count(F.when(scored, 1)).alias("scored"),
        F.avg(F.when(scored, F.abs(guess - F.col("value")) / F.abs("value"))).alias("mean_abs_error"),
        F.avg(F.when(scored, guess / F.col("value"))).alias("mean_ratio"))


def export_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Months of series that were ``added``, ``withdrawn`` or ``revised`` between two exports.

    Each month counts with its latest-dated row.  Rows that repeat a date count with their smallest value in the earlier export and
    with their largest in the later one; null only if all are null.  Both exports meet in one aggregation, so each sends one row
    per series and month through a single shuffle.
    """
    def rows(export: DataFrame, old: bool) -> DataFrame:
        value = F.when(~F.isnan("value"), F.col("value"))
        last = F.struct(F.col("date").alias("date"), (-value if old else value).alias("value"))  # the largest of -value is the smallest value
        nothing = F.lit(None).cast("struct<date: date, value: double>")
        return export.where(F.col("date").isNotNull()).select(
            *SERIES_KEYS, F.trunc("date", "month").alias("month"), (last if old else nothing).alias("old"), (nothing if old else last).alias("new"))

    both = rows(earlier, True).union(rows(later, False)).groupBy(*SERIES_KEYS, "month").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    status = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").when(
        ~F.col("old_value").eqNullSafe(F.col("new_value")), "revised")
    return both.withColumn("old_value", -F.col("old.value")).withColumn("new_value", F.col("new.value")).withColumn("status", status).where(
        "status is not null").select(*SERIES_KEYS, "month", "status", "old_value", "new_value")


def export_change_log(history: DataFrame, earlier_end: dt.date = EARLIER_END, later_start: dt.date = LATER_START) -> DataFrame:
    """The changes between two exports cut from one history: repeats count with their smallest value in the earlier, their largest in the later."""
    return export_changes(history.where(F.col("date") <= earlier_end), history.where(F.col("date") >= later_start))
